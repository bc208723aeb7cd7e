"""Pack long series into arrays to reduce shuffle size.

Each shuffled row repeats its keys and has a header, which together are larger than the reading itself. A packed row
holds a task's local rows for one key, as one array per column: the keys are shuffled once, and similar values are
stored contiguously, so they compress well. Input rows may be in any order. Packing blocks predicate pushdown and
column pruning, so filter and select first.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from morrowatt.functions import verbatim
from morrowatt.functions.times import HOURS_PER_WEEK, MICROS_PER_HOUR
from morrowatt.workspace import input_bytes

WEEK, PART = "_week", "_part"
MICROS_PER_WEEK = HOURS_PER_WEEK * MICROS_PER_HOUR

# Approximate number of bytes that a task packs at a time, which also bounds the size of a packed row.
CHUNK_BYTES = 8 << 20

# A stored reading takes a few bytes, so this much input is at most 1-2 million rows, which a task can sort in memory.
TASK_INPUT_BYTES = 4 << 20

# Above this task count, the overhead of many small shuffle blocks exceeds the cost of spilling sorts to disk.
MAX_TASKS = 20_000

# If a key has more rows than this, a PruneFn first drops unneeded rows from the chunk or reorders it to pack better.
PRUNE_THRESHOLD_ROWS = 2_000
PruneFn = Callable[[pa.Table], pa.Table]


def week_number() -> Column:
    """Return the number of whole weeks from the Unix epoch to ``ds``."""
    return F.floor(F.unix_seconds("ds") / (MICROS_PER_WEEK // 1_000_000))


def micros_into_week() -> Column:
    return F.unix_micros("ds") - week_number() * MICROS_PER_WEEK


def get_partition_columns(df: DataFrame) -> list[str]:
    """Return the partition columns of unpacked rows. Adding them to the grouping keys avoids another shuffle."""
    return [name for name in (WEEK, PART) if name in df.columns]


def pack(df: DataFrame, keys: Sequence[str], thin: PruneFn | None = None) -> DataFrame:
    """Pack rows by ``keys`` into one array per non-key column. There is no shuffle, so a key may yield several rows."""
    array_fields = [
        StructField(field.name, ArrayType(field.dataType))
        for field in df.schema
        if field.name not in keys
    ]
    schema = StructType([*(df.schema[key] for key in keys), *array_fields]).toNullable()
    # Use positional names, since mapInArrow treats a dot in a column name as nested field access.
    renamed_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    return renamed_df.mapInArrow(
        partial(_pack_batches, names=df.columns, keys=list(keys), thin=thin), schema
    )


def pack_weeks(
    df: DataFrame, keys: Sequence[str], thin: PruneFn | None = None
) -> DataFrame:
    """:func:`pack` by ``keys`` and ``_week``. ``ds`` becomes an offset into the week, so it repeats across packed rows."""
    return pack(
        df.withColumns({WEEK: week_number(), "ds": micros_into_week()}),
        [*keys, WEEK],
        thin,
    )


def unpack_weeks(packed_df: DataFrame, scalar_cols: Sequence[str]) -> DataFrame:
    """Explode the output of :func:`pack_weeks` into rows, repeating ``_week`` and ``scalar_cols`` on each."""
    array_cols = packed_df.drop(*scalar_cols, WEEK).columns
    exploded_df = packed_df.select(
        *map(verbatim, scalar_cols),
        WEEK,
        F.inline(F.arrays_zip(*map(verbatim, array_cols))),
    )
    ds = F.timestamp_micros(F.col(WEEK) * MICROS_PER_WEEK + F.col("ds"))
    return exploded_df.toDF(*scalar_cols, WEEK, *array_cols).withColumn("ds", ds)


def pack_doubles(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Pack ``cols`` into compressed blobs of doubles, with NaN for null. Decode them with :func:`unpack_doubles`.

    The blobs are smaller than arrays, where shuffle compression only removes repeats, and Spark need not parse them.
    """
    values = F.array(*(verbatim(col).cast("double") for col in cols))
    renamed_df = df.select(*map(verbatim, keys), values).toDF(
        *(f"_{i}" for i in range(len(keys) + 1))
    )
    schema = StructType(
        [
            *(df.schema[key] for key in keys),
            *StructType.fromDDL("_rows bigint, _numbers binary"),
        ]
    )
    return renamed_df.mapInArrow(
        partial(_pack_double_batches, keys=list(keys), width=len(cols)),
        schema.toNullable(),
    )


def unpack_doubles(packed_table: pa.Table, cols: Sequence[str]) -> pa.Table:
    """Decode the output of :func:`pack_doubles` into an Arrow table of ``cols``. Runs on executors."""
    blocks = [
        np.frombuffer(pa.decompress(blob, 8 * n_rows * len(cols), "zstd")).reshape(
            len(cols), n_rows
        )
        for n_rows, blob in zip(
            packed_table["_rows"].to_pylist(), packed_table["_numbers"].to_pylist()
        )
    ]
    return pa.table(dict(zip(cols, np.hstack(blocks))))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_tasks(df: DataFrame) -> int:
    """Estimate the task count from the input size of ``df``, so that data per task does not grow with the input."""
    return min(input_bytes(df) // TASK_INPUT_BYTES + 1, MAX_TASKS)


def repartition_packed(
    packed_df: DataFrame, cols: Sequence[str], min_tasks: int = 1
) -> DataFrame:
    """Repartition packed rows into a multiple of the session's shuffle partitions, scaled to the input size.

    Their byte size understates the unpacked row count, so AQE must not coalesce the partitions.
    """
    n_partitions = get_shuffle_partitions(packed_df)
    return packed_df.repartition(
        max(
            min_tasks,
            math.ceil(estimate_num_tasks(packed_df) / n_partitions) * n_partitions,
        ),
        *cols,
    )


def shuffle_by_keys(
    df: DataFrame, keys: Sequence[str], thin: PruneFn | None = None
) -> DataFrame:
    """Repartition hourly rows by ``keys``, so that all downstream per-key aggregates and windows share one shuffle."""
    return unpack_weeks(
        repartition_packed(pack_weeks(df, keys, thin), keys), keys
    ).select(*map(verbatim, df.columns))


def shuffle_by_week(
    df: DataFrame,
    keys: Sequence[str],
    static_cols: Sequence[str] = (),
    thin: PruneFn | None = None,
) -> DataFrame:
    """Repartition rows by ``keys`` and ``_week``, for keys with many rows per hour.

    ``static_cols`` lists additional columns whose values rarely change.
    """
    return unpack_weeks(
        repartition_packed(pack_weeks(df, [*keys, *static_cols], thin), [*keys, WEEK]),
        [*keys, *static_cols],
    )


def members(table: pa.Table, keys: Sequence[str]) -> pa.ListArray:
    """Return the row indices for each key, in input order. Runs on executors."""
    indexed_table = table.select(keys).append_column(
        "_row", pa.array(np.arange(table.num_rows))
    )
    return (
        indexed_table.group_by(keys, use_threads=False)
        .aggregate([("_row", "list")])["_row_list"]
        .combine_chunks()
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (n_bytes := n_bytes + batch.nbytes) >= CHUNK_BYTES:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _pack_batches(
    batches: Iterator[pa.RecordBatch],
    names: list[str],
    keys: list[str],
    thin: PruneFn | None,
) -> Iterator[pa.RecordBatch]:
    for table in _coalesce_batches(batch.rename_columns(names) for batch in batches):
        groups = members(table, keys)
        if thin and np.diff(groups.offsets).max() > PRUNE_THRESHOLD_ROWS:
            table = thin(table)
            groups = members(table, keys)
        first_indices = pc.list_element(groups, 0)
        # Emit groups in order of first appearance, since adjacent groups tend to have similar values.
        order = pc.sort_indices(first_indices)
        groups, first_indices = groups.take(order), first_indices.take(order)
        columns = {key: table[key].take(first_indices).combine_chunks() for key in keys}
        for name in table.drop_columns(keys).column_names:
            columns[name] = pa.ListArray.from_arrays(
                groups.offsets, table[name].take(groups.values).combine_chunks()
            )
        yield pa.record_batch(columns)


def _pack_double_batches(
    batches: Iterator[pa.RecordBatch], keys: list[str], width: int
) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec("zstd")
    for table in _coalesce_batches(
        batch.rename_columns([*keys, "_numbers"]) for batch in batches
    ):
        groups, matrix = members(table, keys), pc.list_flatten(
            table["_numbers"]
        ).to_numpy().reshape(-1, width)
        group_indices = np.split(
            groups.values.to_numpy(), groups.offsets.to_numpy()[1:-1]
        )
        blobs = [
            codec.compress(matrix[indices].tobytes("F"), asbytes=True)
            for indices in group_indices
        ]
        columns = {
            key: table[key].take(pc.list_element(groups, 0)).combine_chunks()
            for key in keys
        }
        yield pa.record_batch(
            {**columns, "_rows": list(map(len, group_indices)), "_numbers": blobs}
        )
