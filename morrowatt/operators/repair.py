"""Gap filling for hourly series: reindex to a continuous grid and flag every value that was not measured."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from morrowatt.defaults import SERIES_KEYS
from morrowatt.functions.times import (
    HOURS_PER_WEEK,
    HOURS_PER_YEAR,
    epoch_hour,
    from_epoch_hour,
)
from morrowatt.operators.filters import drop_missing, filter_whole_hours
from morrowatt.operators.ordering import split_into_overlapping_blocks
from morrowatt.operators.parcels import shuffle_by_keys

MAX_INTERPOLATION_HOURS = 3


def hourly_grid(
    df: DataFrame, keys: Sequence[str] = SERIES_KEYS, block_hours: int = HOURS_PER_YEAR
) -> DataFrame:
    """Generate ``(keys, ds)`` for every whole hour in each series' time range. Long ranges are split across tasks."""
    time_ranges = df.groupBy(*keys).agg(
        F.min(epoch_hour()).alias("first"), F.max(epoch_hour()).alias("last")
    )
    blocks = time_ranges.withColumn(
        "first", F.explode(F.sequence("first", "last", F.lit(block_hours)))
    )
    hours = F.explode(
        F.sequence("first", F.least(F.col("first") + block_hours - 1, "last"))
    ).alias("hour")
    # Each block is one small row here, so adaptive query execution would otherwise coalesce them into one partition.
    blocks = blocks.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys, "first"
    )
    return blocks.select(*keys, hours).select(
        *keys, from_epoch_hour("hour").alias("ds")
    )


def _loads_on_grid(
    hourly: DataFrame, keys: Sequence[str], block_hours: int, overlap: int
) -> DataFrame:
    """Return the hourly grid in overlapping blocks, with ``raw_y`` and the valid loads as ``y``.

    The grid and the loads are merged in the same shuffle that partitions by block.
    """
    loads = filter_whole_hours(drop_missing(hourly, keys)).select(
        *keys, "ds", "y", "good"
    )
    grid_and_loads = hourly_grid(hourly, keys, block_hours).unionByName(
        loads, allowMissingColumns=True
    )
    blocks = split_into_overlapping_blocks(
        grid_and_loads.withColumn("row_no", epoch_hour()), block_hours, overlap
    )
    return (
        shuffle_by_keys(blocks.drop("row_no", "_place"), [*keys, "_block"])
        .groupBy(*keys, "_block", "ds")
        .agg(
            F.max("y").alias("raw_y"),
            F.max(F.when(F.col("good"), F.col("y"))).alias("y"),
        )
        .withColumns(
            {
                "row_no": epoch_hour(),
                "_place": epoch_hour() - F.col("_block") * block_hours,
            }
        )
    )


def repair_hours(
    hourly: DataFrame,
    max_gap_hours: int = MAX_INTERPOLATION_HOURS,
    keys: Sequence[str] = SERIES_KEYS,
    block_hours: int = HOURS_PER_YEAR,
) -> DataFrame:
    """Impute missing and invalid loads in a materialized table with ``y`` and the validity flag ``good``.

    Returns ``(keys, ds, raw_y, y, status)`` on the :func:`hourly_grid`. The first matching rule sets ``y`` and ``status``:

    - ``measured``: the load is valid.
    - ``interpolated``: linear interpolation across a gap of at most ``max_gap_hours`` between two valid loads.
    - ``weekly``: the valid load at the same hour a week before or after, or their mean if both are valid.
    - ``unfilled``: ``y`` stays null.

    Imputation uses only valid loads, never other imputed values. Each series is sorted in blocks of ``block_hours``.
    """
    if max_gap_hours < 0:
        raise ValueError("the longest run to interpolate cannot be negative")
    context_hours = max(HOURS_PER_WEEK, max_gap_hours)
    blocks = _loads_on_grid(hourly, keys, block_hours, 2 * context_hours)

    hour = F.col("row_no")
    y = F.col("y")
    block_window = Window.partitionBy(*keys, "_block")
    nearest_valid = F.last(F.when(y.isNotNull(), F.struct(hour, y)), ignorenulls=True)
    neighbours = {
        "before": nearest_valid.over(block_window.orderBy(hour)),
        "after": nearest_valid.over(block_window.orderBy(hour.desc())),
        "week_before": F.lag(y, HOURS_PER_WEEK).over(block_window.orderBy(hour)),
        "week_after": F.lead(y, HOURS_PER_WEEK).over(block_window.orderBy(hour)),
    }
    before, after, week_before, week_after = map(F.col, neighbours)
    distance = after.row_no - before.row_no
    interpolated = before.y + (after.y - before.y) * F.try_divide(
        hour - before.row_no, distance
    )
    rules = {
        "measured": y,
        "interpolated": F.when(distance <= max_gap_hours + 1, interpolated),
        "weekly": F.coalesce((week_before + week_after) / 2, week_before, week_after),
    }
    status = F.coalesce(
        *(F.when(value.isNotNull(), name) for name, value in rules.items()),
        F.lit("unfilled")
    )
    # Drop the overlap: each block keeps only the hours with full context on both sides.
    trimmed = blocks.withColumns(neighbours).where(
        F.col("_place").between(-context_hours, block_hours - context_hours - 1)
    )
    return trimmed.select(
        *keys,
        "ds",
        "raw_y",
        F.coalesce(*rules.values()).alias("y"),
        status.alias("status")
    )
