"""Skew-aware group operations that avoid processing a large group in a single task."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from morrowatt.workspace import materialize

# Maximum number of values per group that a task holds in memory: 8 MB of doubles.
MAX_GROUP_ROWS = 1_000_000


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's summary. With no keys, the whole DataFrame is treated as one group.

    Spark knows the size of a materialized summary, so it broadcasts a small one before any row is shuffled.
    A large one uses a shuffle join, where adaptive query execution (AQE) splits skewed groups.
    """
    return df.join(summary_df, list(keys) or None, how)


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], group_limit: int = MAX_GROUP_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups of at most ``group_limit`` rows and larger groups (None if there are none)."""
    oversized_df = df.groupBy(*keys).count().where(F.col("count") > group_limit)
    if oversized_df.isEmpty():
        return df, None
    oversized_df = materialize(oversized_df)
    return join_summary(df, oversized_df, keys, "left_anti"), join_summary(
        df, oversized_df, keys, "left_semi"
    )


def apply_to_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[..., Mapping[str, Sequence]],
    schema: str,
    cogroup_df: DataFrame | None = None,
) -> DataFrame:
    """Apply ``func`` to each group as an Arrow table and prepend the group's keys to the columns it returns.

    If ``cogroup_df`` is given, ``func`` also receives its rows for the same group. The caller must choose keys
    that bound the group size.
    """
    output_schema = StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def apply_func(group: pa.Table, *cogroups: pa.Table) -> pa.Table:
        columns = func(group, *cogroups)
        key_indices = np.zeros(len(next(iter(columns.values()))), dtype=np.int64)
        return pa.table(
            {**{key: group[key].take(key_indices) for key in keys}, **columns},
            schema=arrow_schema,
        )

    grouped = df.groupBy(*keys)
    if cogroup_df is None:
        return grouped.applyInArrow(lambda group: apply_func(group), output_schema)
    return grouped.cogroup(cogroup_df.groupBy(*keys)).applyInArrow(
        lambda left, right: apply_func(left, right), output_schema
    )
