"""Data quality checks that fail a job before it processes an invalid table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from morrowatt.operators.parcels import get_partition_columns


class DataError(ValueError):
    """Raised when a table violates a constraint that the job relies on."""


def require_schema(df: DataFrame, schema: str, table_name: str) -> None:
    """Validate that ``df`` has every column in ``schema`` with its declared type. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'absent')} but should be {field.dataType.simpleString()}"
        for field in StructType.fromDDL(schema)
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise DataError(f"{table_name}: {'; '.join(mismatches)}")


def _require_empty(violations_df: DataFrame, message: str) -> None:
    example = violations_df.first()
    if example is not None:
        raise DataError(f"{message}, for example {example.asDict()}")


def require_unique(df: DataFrame, keys: Sequence[str], *context_cols: str) -> None:
    """Validate that ``keys`` are unique. The error shows one duplicate key with sample values of ``context_cols``."""
    partition_cols = get_partition_columns(df)
    context_aggs = (F.max(name).alias(name) for name in context_cols)
    counts_df = (
        df.groupBy(*keys, *partition_cols)
        .agg(F.count("*").alias("count"), *context_aggs)
        .drop(*partition_cols)
    )
    _require_empty(
        counts_df.where(F.col("count") > 1), f"several rows share {', '.join(keys)}"
    )


def require_same_keys(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> None:
    """Validate that every key occurs exactly once in each DataFrame."""
    union_df = left_df.select(*keys, F.lit(True).alias("is_left")).union(
        right_df.select(*keys, F.lit(False))
    )
    counts_df = union_df.groupBy(*keys).agg(
        F.count_if("is_left").alias("n_left"),
        F.count_if(~F.col("is_left")).alias("n_right"),
    )
    _require_empty(
        counts_df.where((F.col("n_left") != 1) | (F.col("n_right") != 1)),
        "the tables hold different keys",
    )
