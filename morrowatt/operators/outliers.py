"""Per-group outlier detection and sigma clipping.

Both operators compute group sizes first. Small groups are processed within a single task. Large groups
use distributed passes that shuffle only aggregates. The input is scanned several times, so pass a
materialized table.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from morrowatt.functions import verbatim
from morrowatt.functions.numbers import standard_deviation
from morrowatt.operators.groups import (
    MAX_GROUP_ROWS,
    apply_to_groups,
    join_summary,
    split_by_group_size,
)
from morrowatt.operators.quantiles import narrowed_quantiles
from morrowatt.workspace import materialize, release

# Scale factor from median absolute deviation (MAD) to standard deviation for normally distributed data.
MAD_TO_SIGMA = 1.4826

# Prevents floating-point error from removing a value that lies exactly on the clipping threshold.
THRESHOLD_TOLERANCE_FACTOR = 1 + 1e-12

# Small groups are processed together in hash buckets of about this many rows.
ROWS_PER_BUCKET = 100_000

CLIPPED_SCHEMA = "n bigint, n_kept bigint, n_rounds int, mean_y double, std_y double, min_y double, max_y double"


def find_robust_outliers(
    df: DataFrame,
    keys: Sequence[str],
    threshold: float = 5.0,
    group_limit: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return the rows whose ``y`` is more than ``threshold`` robust standard deviations from their group's median.

    Adds ``median_y``, ``mad`` (the median absolute deviation) and ``score``. A group with zero MAD has no outliers.
    """
    input_df = df.select(*keys, *map(verbatim, df.drop(*keys).columns))
    small_df, large_df = split_by_group_size(input_df, keys, group_limit)
    candidates_df = _small_group_candidates(
        small_df, keys, threshold, n_parts=df.count() // ROWS_PER_BUCKET + 1
    )
    if large_df is not None:
        stats_df = materialize(_distributed_median_mad(large_df, keys, group_limit))
        candidates_df = candidates_df.unionByName(
            join_summary(large_df, stats_df, keys)
        )
    score = F.try_divide(
        F.abs(F.col("y") - F.col("median_y")), MAD_TO_SIGMA * F.col("mad")
    )
    return candidates_df.withColumn("score", score).where(F.col("score") > threshold)


def _small_group_candidates(
    df: DataFrame, keys: Sequence[str], threshold: float, n_parts: int
) -> DataFrame:
    """Return the outlier candidates in small groups, with their group's median and MAD.

    Rows are shuffled once, into hash buckets that each hold many complete groups.
    """
    schema = StructType(
        [*df.schema, *StructType.fromDDL("median_y double, mad double")]
    ).toNullable()
    for name in (*keys, "y"):
        df = df.where(F.col(name).isNotNull())
    buckets = df.withColumn(
        "_part", F.pmod(F.xxhash64(*keys, F.lit(0)), F.lit(n_parts))
    ).groupBy("_part")
    # Timestamps arrive in the session time zone and must be returned in UTC.
    arrow_schema = to_arrow_schema(schema)
    return buckets.applyInArrow(
        lambda table: _filter_outlier_candidates(
            table.drop_columns("_part"), keys, threshold
        ).cast(arrow_schema),
        schema,
    )


def _filter_outlier_candidates(
    table: pa.Table, keys: Sequence[str], threshold: float
) -> pa.Table:
    group_ids = np.zeros(table.num_rows, np.int64)
    for key in keys:
        codes = table[key].combine_chunks().dictionary_encode().indices.to_numpy()
        group_ids = (
            pa.array(group_ids * table.num_rows + codes)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    sizes = np.bincount(group_ids)
    offsets = sizes.cumsum() - sizes

    def compute_group_medians(values: np.ndarray) -> np.ndarray:
        value_order = np.argsort(values)
        order = value_order[
            np.sort(group_ids[value_order] << 32 | np.arange(len(values))) & 0xFFFFFFFF
        ]
        lower = values[order[offsets + (sizes - 1) // 2]]
        upper = values[order[offsets + sizes // 2]]
        return (lower + (sizes - 1) % 2 / 2 * (upper - lower))[group_ids]

    y = table["y"].to_numpy().astype(float)
    with np.errstate(all="ignore"):
        median = compute_group_medians(y)
        mad = compute_group_medians(np.abs(y - median))
        mask = (mad != 0) & ~(np.abs(y - median) / (MAD_TO_SIGMA * mad) <= threshold)
    return (
        table.filter(mask)
        .append_column("median_y", pa.array(median[mask]))
        .append_column("mad", pa.array(mad[mask]))
    )


def _distributed_median_mad(
    df: DataFrame, keys: Sequence[str], group_limit: int
) -> DataFrame:
    medians_df = narrowed_quantiles(
        df, "y", {"median_y": 0.5}, keys, group_limit=group_limit
    ).drop("n")
    deviations_df = join_summary(df, materialize(medians_df), keys).withColumn(
        "y", F.abs(F.col("y") - F.col("median_y"))
    )
    median = F.max("median_y").alias("median_y")
    return narrowed_quantiles(
        deviations_df, "y", {"mad": 0.5}, keys, [median], group_limit
    ).drop("n")


def clipped_statistics(
    df: DataFrame,
    keys: Sequence[str],
    sigmas: float = 3.0,
    group_limit: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute summary statistics of each group's ``y`` after sigma clipping.

    Values more than ``sigmas`` population standard deviations from the mean are removed iteratively until
    convergence. ``n_rounds`` counts the iterations that removed at least one value.
    """
    if sigmas <= 1:
        raise ValueError("clipping at one deviation or less could remove every value")
    sigmas *= THRESHOLD_TOLERANCE_FACTOR
    small_df, large_df = split_by_group_size(df.select(*keys, "y"), keys, group_limit)
    stats_df = apply_to_groups(
        small_df, keys, partial(_clip_group, sigmas=sigmas), CLIPPED_SCHEMA
    )
    return (
        stats_df
        if large_df is None
        else stats_df.unionByName(_clip_distributed(large_df, keys, sigmas))
    )


def _clip_group(group: pa.Table, sigmas: float) -> dict[str, list]:
    values = np.sort(group["y"].to_numpy())
    n_rounds = 0
    while (
        values[0] < values[-1]
        and (is_outlier := np.abs(values - values.mean()) > sigmas * values.std()).any()
    ):
        values = values[~is_outlier]
        n_rounds = n_rounds + 1
    is_constant = values[0] == values[-1]
    return {
        "n": [group.num_rows],
        "n_kept": [len(values)],
        "n_rounds": [n_rounds],
        "mean_y": [values[0] if is_constant else values.mean()],
        "std_y": [0.0 if is_constant else values.std()],
        "min_y": [values[0]],
        "max_y": [values[-1]],
    }


def _clip_distributed(df: DataFrame, keys: Sequence[str], sigmas: float) -> DataFrame:
    """Sigma-clip large groups using distributed aggregations.

    The retained values always form a contiguous range, so each iteration needs only one row of state per group.
    """
    y = F.col("y")
    agg_exprs = [
        F.count("*").alias("n_kept"),
        F.avg(y).alias("mean_y"),
        standard_deviation(y, sample=False).alias("std_y"),
        F.min(y).alias("min_y"),
        F.max(y).alias("max_y"),
    ]

    def is_outlier(col: str) -> Column:
        return (F.col("std_y") > 0) & (
            F.abs(F.col(col) - F.col("mean_y")) > sigmas * F.col("std_y")
        )

    has_outliers = is_outlier("min_y") | is_outlier("max_y")
    values_df = materialize(df)
    stats_df = materialize(
        values_df.groupBy(*keys).agg(
            F.count("*").alias("n"), F.lit(0).alias("n_rounds"), *agg_exprs
        )
    )
    while not stats_df.where(has_outliers).isEmpty():
        clipped_stats_df = (
            join_summary(values_df, stats_df.where(has_outliers), keys)
            .where(y.between(F.col("min_y"), F.col("max_y")) & ~is_outlier("y"))
            .groupBy(*keys, "n", (F.col("n_rounds") + 1).alias("n_rounds"))
            .agg(*agg_exprs)
        )
        previous_df = stats_df
        stats_df = materialize(
            stats_df.where(~has_outliers).unionByName(clipped_stats_df)
        )
        release(previous_df)
    release(values_df)
    return stats_df
