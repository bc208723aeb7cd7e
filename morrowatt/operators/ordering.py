"""Row numbering within a series, without sorting the whole series in a single task.

A series is split into time buckets, and oversized buckets are subdivided. Cumulative bucket counts
give each bucket's starting row number, so every bucket can be sorted independently.
The input is scanned at least twice, so pass a materialized table.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from morrowatt.defaults import SERIES_KEYS
from morrowatt.operators.groups import MAX_GROUP_ROWS
from morrowatt.workspace import materialize

# About 13 days, 18 minutes, a second and a millisecond. Each width evenly divides the previous one.
BUCKET_WIDTHS_MICROS = (2**40, 2**30, 2**20, 2**10)


def _bucket_by_time(
    df: DataFrame, keys: Sequence[str], group_limit: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their bucket start ``_stretch``, and each bucket's row number range ``[_first, _end)``."""
    bucket_keys = [*keys, "_stretch"]
    coarsest, *finer = (
        F.unix_micros("ds") - F.pmod(F.unix_micros("ds"), F.lit(width))
        for width in BUCKET_WIDTHS_MICROS
    )
    bucketed_df = df.withColumn("_stretch", coarsest)
    while True:
        sizes_df = materialize(
            bucketed_df.groupBy(bucket_keys).agg(F.count("*").alias("_size"))
        )
        oversized_df = sizes_df.where(F.col("_size") > group_limit)
        if not finer or oversized_df.isEmpty():
            break
        new_bucket = F.when(F.col("_size").isNull(), F.col("_stretch")).otherwise(
            finer.pop(0)
        )
        bucketed_df = (
            bucketed_df.join(materialize(oversized_df), bucket_keys, "left")
            .withColumn("_stretch", new_bucket)
            .drop("_size")
        )
    ranges_df = sizes_df.withColumn(
        "_end", F.sum("_size").over(Window.partitionBy(*keys).orderBy("_stretch"))
    )
    return bucketed_df, ranges_df.withColumn(
        "_first", F.col("_end") - F.col("_size")
    ).drop("_size")


def _row_number(keys: Sequence[str]) -> Column:
    return (
        F.col("_first")
        + F.row_number().over(Window.partitionBy(*keys, "_stretch").orderBy("ds"))
        - 1
    )


def add_row_numbers(
    df: DataFrame, keys: Sequence[str] = SERIES_KEYS, group_limit: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Add ``row_no``, the 0-based row number within each series, ordered by time."""
    bucketed_df, ranges_df = _bucket_by_time(df, keys, group_limit)
    return bucketed_df.join(ranges_df, [*keys, "_stretch"]).select(
        *df.columns, _row_number(keys).alias("row_no")
    )


def preview(
    df: DataFrame,
    sections: Mapping[str, slice],
    keys: Sequence[str] = SERIES_KEYS,
    group_limit: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return named slices of every series, such as ``{"head": slice(5), "tail": slice(-5, None)}``.

    Adds ``section`` and ``row_no``. Only the time buckets that overlap a section are sorted.
    """
    if any(section.step not in (None, 1) for section in sections.values()):
        raise ValueError("a section must consist of consecutive rows")
    total_rows = F.col("_total")

    def resolve_index(index: int | None) -> Column:
        if index is None:
            return total_rows
        return total_rows + index if index < 0 else F.lit(index).cast("long")

    bounds = [
        F.struct(
            F.lit(name), resolve_index(section.start or 0), resolve_index(section.stop)
        )
        for name, section in sections.items()
    ]
    bucketed_df, ranges_df = _bucket_by_time(df, keys, group_limit)
    overlapping_df = (
        ranges_df.withColumn("_total", F.max("_end").over(Window.partitionBy(*keys)))
        .select(
            "*",
            F.inline(
                F.array(
                    [
                        entry.cast("struct<section string, _from long, _to long>")
                        for entry in bounds
                    ]
                )
            ),
        )
        .where((F.col("_first") < F.col("_to")) & (F.col("_end") > F.col("_from")))
    )
    return (
        bucketed_df.join(materialize(overlapping_df), [*keys, "_stretch"])
        .withColumn("row_no", _row_number([*keys, "section"]))
        .where((F.col("row_no") >= F.col("_from")) & (F.col("row_no") < F.col("_to")))
        .select(
            *keys,
            "section",
            "row_no",
            *(name for name in df.columns if name not in keys)
        )
    )


def split_into_overlapping_blocks(
    numbered_df: DataFrame, block_rows: int, overlap: int
) -> DataFrame:
    """Split rows into blocks by ``row_no``, prefixing each block with copies of the preceding ``overlap`` rows.

    Adds ``_block`` and ``_place``, the position in the block, which is negative for the copies. A
    window over one block can then look back ``overlap`` rows from any of the block's original rows.
    """
    row_no = F.col("row_no")
    block_ids = F.sequence(
        F.floor(row_no / block_rows), F.floor((row_no + overlap) / block_rows)
    )
    return numbered_df.withColumn("_block", F.explode(block_ids)).withColumn(
        "_place", row_no - F.col("_block") * block_rows
    )
