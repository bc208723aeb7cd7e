"""Load autocorrelation, and correlations between stations and between load and stations.

Joining a zone's members (series or stations) to each other by hour would produce a row per pair and hour.
Instead, members are hash-partitioned into tiles of about :data:`TILE_SIZE`. Each task pivots one year of
two tiles into two matrices, whose products give the sums for all their pairs at once. This distributes
a zone of any size across many tasks and produces only one row per pair and year.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from morrowatt.defaults import SERIES_KEYS, STATION_KEYS, ZONE_KEYS
from morrowatt.functions.numbers import correlation, correlation_from_sums
from morrowatt.functions.times import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    epoch_hour,
    season_code,
    year_of,
)
from morrowatt.operators.filters import drop_missing
from morrowatt.operators.groups import apply_to_groups
from morrowatt.operators.lags import add_lags, lag_name
from morrowatt.workspace import materialize

TILE_SIZE = 64
MOMENTS = [
    "products",
    *(f"{stat}_{side}" for side in "ab" for stat in ("mean", "squares", "min", "max")),
]


def lag_correlation(
    df: DataFrame,
    lags: Sequence[int] = (1, HOURS_PER_DAY, HOURS_PER_WEEK),
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Return ``(keys, lag_hours, n, corr)``, the load autocorrelation at each lag in hours."""
    lag_structs = [
        F.struct(
            F.lit(hours).alias("lag_hours"),
            F.regr_count("y", lag_name("y", hours)).alias("n"),
            correlation("y", lag_name("y", hours)).alias("corr"),
        )
        for hours in lags
    ]
    lagged_df = add_lags(df, "y", lags, keys=keys)
    return (
        lagged_df.groupBy(*keys)
        .agg(F.array(*lag_structs).alias("lags"))
        .select(*keys, F.inline("lags"))
    )


def station_correlation(
    weather_df: DataFrame,
    stations_df: DataFrame,
    group_cols: Sequence[str] = (),
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each zone's correlation matrix of hourly observations, with one row per ordered station pair.

    Each pair uses the hours observed by both stations. One triangle is computed and then mirrored.
    ``group_cols`` lists extra grouping columns, with one matrix per group.
    """
    tile = F.col("tile")
    partner = F.col("partner")
    station = F.col("station_id")
    tile_counts_df = _tile_counts(stations_df, tile_size)
    tile_pairs_df = _tile_pairs(
        stations_df.select(*STATION_KEYS, *ZONE_KEYS),
        "station_id",
        tile_counts_df,
        tile_counts_df,
    )
    tiled_df = (
        drop_missing(weather_df, ["temp_obs"])
        .join(tile_pairs_df, list(STATION_KEYS))
        .withColumns(
            {"tile_a": F.least(tile, partner), "tile_b": F.greatest(tile, partner)}
        )
        .withColumns(
            {
                "a": F.when(tile <= partner, station),
                "b": F.when(tile >= partner, station),
            }
        )
        .withColumnRenamed("temp_obs", "value")
    )
    a, b, corr = F.col("a"), F.col("b"), F.col("corr")
    triangle_df = _yearly_moments(tiled_df, [*ZONE_KEYS, *group_cols]).where(
        (F.col("tile_a") < F.col("tile_b")) | (a <= b)
    )
    ordered_pairs = [
        F.struct(left.alias("station_a"), right.alias("station_b"))
        for left, right in ((a, b), (b, a))
    ]
    return _merge_moments(triangle_df, [*ZONE_KEYS, *group_cols]).select(
        *ZONE_KEYS,
        *group_cols,
        F.inline(F.array_distinct(F.array(*ordered_pairs))),
        "n",
        F.when(a == b, F.signum(corr)).otherwise(corr).alias("corr"),
    )


def seasonal_correlation(
    weather_df: DataFrame, stations_df: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Compute :func:`station_correlation` for each of the four seasons, pooled across years."""
    return station_correlation(
        weather_df.withColumn("season", season_code()),
        stations_df,
        ["season"],
        tile_size,
    )


def load_station_correlation(
    load_df: DataFrame,
    series_df: DataFrame,
    weather_df: DataFrame,
    stations_df: DataFrame,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``n``, ``corr`` and ``slope`` (MW per degree) of hourly load against each station in the series' zone."""
    series_df = series_df.select(*SERIES_KEYS, *ZONE_KEYS)
    stations_df = stations_df.select(*STATION_KEYS, *ZONE_KEYS)
    series_tiles_df = _tile_counts(series_df, tile_size)
    station_tiles_df = _tile_counts(stations_df, tile_size)
    tiled_load_df = load_df.join(
        _tile_pairs(series_df, "series_id", series_tiles_df, station_tiles_df),
        list(SERIES_KEYS),
    )
    tiled_weather_df = drop_missing(weather_df, ["temp_obs"]).join(
        _tile_pairs(stations_df, "station_id", station_tiles_df, series_tiles_df),
        list(STATION_KEYS),
    )
    left_df = tiled_load_df.withColumnsRenamed(
        {"series_id": "a", "y": "value", "tile": "tile_a", "partner": "tile_b"}
    )
    right_df = tiled_weather_df.withColumnsRenamed(
        {"station_id": "b", "temp_obs": "value", "tile": "tile_b", "partner": "tile_a"}
    )
    merged_df = _merge_moments(
        _yearly_moments(
            left_df.unionByName(right_df, allowMissingColumns=True), ZONE_KEYS
        ),
        ZONE_KEYS,
    )
    return merged_df.select(
        F.col("a").alias("series_id"),
        F.col("b").alias("station_id"),
        "n",
        "corr",
        "slope",
    )


def _tile_counts(members_df: DataFrame, tile_size: int) -> DataFrame:
    return members_df.groupBy(*ZONE_KEYS).agg(
        F.ceil(F.count("*") / tile_size).alias("n_tiles")
    )


def _tile_pairs(
    members_df: DataFrame,
    id_col: str,
    tile_counts_df: DataFrame,
    partner_counts_df: DataFrame,
) -> DataFrame:
    """Hash each member to a ``tile`` and replicate it for every ``partner`` tile in its zone."""
    return materialize(
        members_df.join(tile_counts_df, list(ZONE_KEYS))
        .select(*ZONE_KEYS, id_col, F.pmod(F.xxhash64(id_col), "n_tiles").alias("tile"))
        .join(partner_counts_df, list(ZONE_KEYS))
        .select(
            *ZONE_KEYS,
            id_col,
            "tile",
            F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)).alias("partner"),
        )
    )


def _yearly_moments(tiled_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute centred sums per year and pair. Each input row holds the ``value`` of member ``a``, ``b`` or both."""
    dtypes = dict(tiled_df.dtypes)
    schema = ", ".join(
        [
            f"a {dtypes['a']}",
            f"b {dtypes['b']}",
            "n bigint",
            *(f"{name} double" for name in MOMENTS),
        ]
    )
    tile_keys = [*group_cols, "tile_a", "tile_b"]
    hourly_df = tiled_df.select(
        *tile_keys,
        year_of().alias("year"),
        epoch_hour().alias("epoch_hour"),
        "a",
        "b",
        "value",
    )
    return apply_to_groups(hourly_df, [*tile_keys, "year"], _pair_moments, schema)


class _Tile:
    """One side of a tile pair as an hours-by-members matrix, with NaN for missing values."""

    def __init__(self, group: pa.Table, side: str):
        hours = group["epoch_hour"].to_numpy()
        mask = pc.is_valid(group[side]).to_numpy()
        members = group[side].drop_null().combine_chunks().dictionary_encode()
        self.members = members.dictionary
        self.values = np.full((np.ptp(hours) + 1, len(self.members)), np.nan)
        self.values[hours[mask] - hours.min(), members.indices.to_numpy()] = group[
            "value"
        ].to_numpy()[mask]
        self.present = ~np.isnan(self.values)
        self.centre = np.nanmean(self.values, axis=0)
        self.centred = np.nan_to_num(self.values - self.centre)

    def figures(self, other: "_Tile", n: np.ndarray) -> dict[str, np.ndarray]:
        """Return statistics per member (rows) over the ``n`` hours shared with each member of ``other`` (columns)."""
        other_present = other.present.astype(float)
        mean_offset = self.centred.T @ other_present / np.maximum(n, 1)
        min_values = np.empty(n.shape)
        max_values = np.empty(n.shape)
        for column, hour_mask in enumerate(other.present.T):
            values = self.values[hour_mask]
            min_values[:, column], max_values[:, column] = np.fmin.reduce(
                values
            ), np.fmax.reduce(values)
        squares = (self.centred**2).T @ other_present - n * mean_offset**2
        return {
            "mean": self.centre[:, None] + mean_offset,
            "squares": squares,
            "min": min_values,
            "max": max_values,
        }


def _pair_moments(group: pa.Table) -> dict[str, Sequence]:
    a, b = _Tile(group, "a"), _Tile(group, "b")
    n = a.present.T.astype(float) @ b.present.astype(float)
    moments = {f"{name}_a": stat for name, stat in a.figures(b, n).items()}
    moments |= {f"{name}_b": stat.T for name, stat in b.figures(a, n.T).items()}
    offset_product = (moments["mean_a"] - a.centre[:, None]) * (
        moments["mean_b"] - b.centre
    )
    moments["products"] = a.centred.T @ b.centred - n * offset_product
    pairs = np.nonzero(n)
    pair_cols = {
        "a": a.members.take(pairs[0]),
        "b": b.members.take(pairs[1]),
        "n": n[pairs].astype(np.int64),
    }
    return pair_cols | {name: stat[pairs] for name, stat in moments.items()}


def _merge_moments(yearly_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Recentre each pair's yearly sums on the overall means and aggregate them into ``n``, ``corr`` and ``slope``."""
    n = F.col("n")
    pair_window = Window.partitionBy(*group_cols, "a", "b")

    def compute_offset(side: str) -> Column:
        mean = F.col(f"mean_{side}")
        return mean - F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window)

    def sum_recentred(moment_col: str, left: str, right: str) -> Column:
        return F.sum(
            F.col(moment_col) + n * F.col(f"off_{left}") * F.col(f"off_{right}")
        )

    products = sum_recentred("products", "a", "b")
    squares_a = sum_recentred("squares_a", "a", "a")
    squares_b = sum_recentred("squares_b", "b", "b")
    both_vary = (F.min("min_a") < F.max("max_a")) & (F.min("min_b") < F.max("max_b"))
    return (
        yearly_df.withColumns(
            {"off_a": compute_offset("a"), "off_b": compute_offset("b")}
        )
        .groupBy(*group_cols, "a", "b")
        .agg(
            F.sum(n).alias("n"),
            F.when(
                both_vary, correlation_from_sums(products, squares_a, squares_b)
            ).alias("corr"),
            F.when(both_vary, F.try_divide(products, squares_b)).alias("slope"),
        )
    )
