"""Test helpers for building small DataFrames and comparing results."""

from contextlib import suppress
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from morrowatt.sources.tables import SCHEMAS

BASE_TIMESTAMP = datetime(2017, 11, 27, tzinfo=UTC)


def timestamp_at(hours: float) -> datetime:
    """Add ``hours`` to ``BASE_TIMESTAMP``, which is 00:00 UTC on a Monday four days before month end."""
    return BASE_TIMESTAMP + timedelta(hours=hours)


def create_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``, padding rows shorter than the schema with trailing nulls."""
    return spark.createDataFrame(create_arrow_table(rows, SCHEMAS.get(schema, schema)))


def collect_sorted_rows(df: DataFrame, *cols: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls last and timestamps in UTC."""
    table = (df.select(*cols) if cols else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def sql(data_dir: str | Path, statement: str) -> pd.DataFrame:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return to_pandas(connection.sql(statement).to_arrow_table())


def to_pandas(result: DataFrame | pa.Table | pd.DataFrame) -> pd.DataFrame:
    """Convert a Spark or Arrow result to pandas with timezone-naive UTC timestamps."""
    if isinstance(result, pd.DataFrame):
        return result
    table = result.toArrow() if isinstance(result, DataFrame) else result
    naive_type = pa.timestamp("us")
    fields = [
        field.with_type(naive_type) if pa.types.is_timestamp(field.type) else field
        for field in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pandas()


def _is_array(values: pd.Series) -> bool:
    return values.dtype == object and any(
        isinstance(value, np.ndarray) for value in values.dropna().head(1)
    )


def assert_frames_equal(
    actual, expected, rtol: float = 1e-9, atol: float = 1e-9
) -> None:
    """Assert that both results have the same columns in the same order and the same rows in any order."""
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    sort_keys = [
        name
        for name, values in actual.items()
        if values.dtype.kind != "f" and not _is_array(values)
    ]
    actual, expected = (
        result.sort_values(sort_keys, kind="stable", ignore_index=True)
        for result in (actual, expected)
    )
    for name, values in actual.items():
        expected_values = expected[name]
        if _is_array(values):
            assert list(map(np.shape, values)) == list(
                map(np.shape, expected_values)
            ), name
            values, expected_values = np.concatenate(values), np.concatenate(
                expected_values
            )
        if values.dtype.kind in "fi":
            np.testing.assert_allclose(
                values, expected_values.astype(float), rtol, atol, err_msg=name
            )
        else:
            mismatch_mask = ~(
                (values == expected_values) | (values.isna() & expected_values.isna())
            )
            assert (
                not mismatch_mask.any()
            ), f"{name}:\n{actual[mismatch_mask].head()}\n{expected[mismatch_mask].head()}"


def get_shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    """Return the size in bytes of each shuffle file currently on disk for a local Spark session."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    sizes = {}
    for file in (
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    ):
        with suppress(FileNotFoundError):
            sizes[file] = file.stat().st_size
    return sizes
