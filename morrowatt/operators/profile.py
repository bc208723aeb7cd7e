"""Profiling summaries of tables and load curves for exploratory data analysis."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from morrowatt.defaults import SERIES_KEYS
from morrowatt.functions import verbatim
from morrowatt.functions.numbers import standard_deviation
from morrowatt.functions.temperature import (
    cap_temperature,
    cooling_degrees,
    heating_degrees,
)
from morrowatt.functions.times import (
    hour_of,
    month_of,
    month_start,
    shift_days,
    utc_date,
    weekday_of,
    workday_flag,
)
from morrowatt.operators.columns import coerce_numeric, project, select_family
from morrowatt.operators.filters import (
    SUMMER_MONTHS,
    WINTER_MONTHS,
    drop_missing,
    filter_months,
    is_missing,
    is_nan,
)
from morrowatt.operators.quantiles import QUARTILES, exact_quantiles
from morrowatt.workspace import materialize

WEEKDAY_NAMES = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
SKETCH_BITS = 14


def table_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type and counts of null, NaN and populated values, in a single scan."""
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count_if(verbatim(field.name).isNull()).alias("n_null"),
            F.count_if(is_nan(field)).alias("n_nan"),
        )
        for field in df.schema
    ]
    counts = df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
    return counts.withColumn(
        "n_filled", F.col("n_rows") - F.col("n_null") - F.col("n_nan")
    )


def null_counts(
    df: DataFrame, cols: Sequence[str], keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return each group's row count and its null or NaN count per column, as ``n_missing_<col>``."""
    missing_counts = (
        F.count_if(is_missing(df.schema[col])).alias(f"n_missing_{col}") for col in cols
    )
    return df.groupBy(*keys).agg(F.count("*").alias("n_rows"), *missing_counts)


def describe_numeric(
    df: DataFrame, col: str, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles for a column of a materialized table."""
    mean_col, std_col, min_col, max_col = (
        f"{stat}_{col}" for stat in ("mean", "std", "min", "max")
    )
    aggregates = [
        F.avg(col).alias(mean_col),
        standard_deviation(col).alias(std_col),
        F.min(col).alias(min_col),
        F.max(col).alias(max_col),
    ]
    return exact_quantiles(df, col, QUARTILES, keys, aggregates).select(
        *keys, "n", mean_col, std_col, min_col, *QUARTILES, max_col
    )


class Family(NamedTuple):
    """A group of related columns, selected by exact name (``names``) or by substring (``parts``)."""

    names: Sequence[str] = ()
    parts: Sequence[str] = ()

    @classmethod
    def parse(cls, spec: str) -> "Family":
        """Parse a comma-separated list such as ``y,*y_lag_*``, where entries wrapped in asterisks match substrings."""
        entries = spec.split(",")
        patterns = [
            entry
            for entry in entries
            if len(entry) > 1 and entry[0] == entry[-1] == "*"
        ]
        return cls(
            [entry for entry in entries if entry not in patterns],
            [pattern[1:-1] for pattern in patterns],
        )

    def columns(self, df: DataFrame) -> list[str]:
        if missing_cols := [name for name in self.names if name not in df.columns]:
            raise ValueError(f"there is no column named {', '.join(missing_cols)}")
        return [
            *self.names,
            *(
                name
                for substring in self.parts
                for name in select_family(df, contains=substring).columns
            ),
        ]


def describe_families(
    df: DataFrame, families: Mapping[str, Family], keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Apply :func:`describe_numeric` to many columns, returning a row per group and ``column_name`` with its ``family``.

    Matching is case-sensitive, and a column is assigned to the first family that matches it. Each column is summarized
    independently of missing values in the others. Strings are cast to numbers, and non-numeric strings fail the job.
    """
    family_by_col = {}
    for name, family in families.items():
        family_by_col = (
            dict.fromkeys(family.columns(df.drop(*keys)), name) | family_by_col
        )
    if not family_by_col:
        raise ValueError("the families pick no column")
    numeric_df = materialize(
        coerce_numeric(project(df, [*keys, *family_by_col]), list(family_by_col)),
        compact=True,
    )
    unpivoted = numeric_df.unpivot(
        list(keys), [verbatim(name) for name in family_by_col], "column_name", "value"
    )
    stats = describe_numeric(unpivoted, "value", [*keys, "column_name"])

    family_map = F.map_from_arrays(
        F.lit(list(family_by_col)), F.lit(list(family_by_col.values()))
    )
    columns_per_group = (
        numeric_df.groupBy(*keys)
        .count()
        .select(*keys, F.explode(family_map).alias("column_name", "family"))
    )
    return columns_per_group.join(stats, [*keys, "column_name"], "left").fillna(
        {"n": 0}
    )


def describe_time(
    df: DataFrame, keys: Sequence[str] = SERIES_KEYS, also: Sequence[Column] = ()
) -> DataFrame:
    """Return each series' row count, non-null and distinct timestamp counts, and first and last timestamps."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.count("ds").alias("n_timed"),
        F.count_distinct("ds").alias("n_instants"),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        *also,
    )


def approx_coverage(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Count rows and estimate distinct series and readings per month, per year and overall (``all``).

    Each row is added only to its month's HyperLogLog sketches, which are merged for the yearly and overall estimates.
    """
    key_hashes = {"n_series": F.xxhash64(*keys), "n_readings": F.xxhash64(*keys, "ds")}
    monthly_sketches = (
        df.where(F.col("ds").isNotNull())
        .groupBy(month_start().alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.hll_sketch_agg(expr, SKETCH_BITS).alias(name)
                for name, expr in key_hashes.items()
            ),
        )
    )
    periods = F.array(
        F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in key_hashes
            ),
        )
    )


def _mean_min_max(col: str) -> list[Column]:
    return [
        F.avg(col).alias(f"mean_{col}"),
        F.min(col).alias(f"min_{col}"),
        F.max(col).alias(f"max_{col}"),
    ]


def load_profile(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Compute winter and summer daily load curves, with the mean, min and max for each hour.

    ``day_type`` covers each day of the week, plus ``workday`` and ``weekend``, which are rolled up from those days.
    """
    weekday_stats = (
        filter_months(df, WINTER_MONTHS + SUMMER_MONTHS)
        .groupBy(
            *keys,
            F.when(month_of().isin(*WINTER_MONTHS), "winter")
            .otherwise("summer")
            .alias("season"),
            weekday_of().alias("weekday"),
            workday_flag().alias("is_workday"),
            hour_of().alias("hour"),
        )
        .agg(
            F.count("y").alias("n"),
            F.sum("y").alias("total"),
            F.min("y").alias("least"),
            F.max("y").alias("most"),
        )
    )
    day_types = F.array(
        F.get(F.lit(WEEKDAY_NAMES), "weekday"),
        F.get(F.lit(["weekend", "workday"]), "is_workday"),
    )
    return (
        weekday_stats.withColumn("day_type", F.explode(day_types))
        .groupBy(*keys, "season", "day_type", "hour")
        .agg(
            F.sum("n").alias("n"),
            F.try_divide(F.sum("total"), F.sum("n")).alias("mean_y"),
            F.min("least").alias("min_y"),
            F.max("most").alias("max_y"),
        )
    )


def temperature_response(
    df: DataFrame,
    bin_width: float = 1.0,
    keys: Sequence[str] = SERIES_KEYS,
    cols: Sequence[str] = ("y",),
) -> DataFrame:
    """Compute mean, min and max of ``cols`` per forecast temperature bin. Bin ``k`` starts at ``k * bin_width`` degrees."""
    return (
        drop_missing(df, ["temp_fcst"])
        .groupBy(
            *keys, F.floor(F.col("temp_fcst") / bin_width).cast("int").alias("temp_bin")
        )
        .agg(
            F.count("*").alias("n"),
            *(stat for col in cols for stat in _mean_min_max(col)),
        )
    )


def degree_hours(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Aggregate hourly load into monthly energy, with degree-hours for the hours that have a forecast temperature."""
    return df.groupBy(*keys, month_start().alias("month_start")).agg(
        F.count("*").alias("n_hours"),
        F.sum("y").alias("energy_mwh"),
        F.count("temp_fcst").alias("n_with_temp"),
        F.sum(heating_degrees("temp_fcst")).alias("heat_degree_hours"),
        F.sum(cooling_degrees("temp_fcst")).alias("cool_degree_hours"),
        F.avg(cap_temperature("temp_fcst")).alias("mean_capped_temp"),
    )


def comparison_days(holidays: DataFrame) -> DataFrame:
    """Return ``(day, holiday, on_holiday)`` for each holiday and the day a week earlier, unless both are holidays."""
    date_pairs = holidays.withColumn("week_before", F.date_sub("holiday_date", 7))
    comparable = date_pairs.join(
        holidays.select(F.col("holiday_date").alias("week_before")),
        "week_before",
        "left_anti",
    )
    days = comparable.withColumn(
        "day", F.explode(F.array("holiday_date", "week_before"))
    )
    return days.select(
        "day", "holiday", (F.col("day") == F.col("holiday_date")).alias("on_holiday")
    )


def holiday_effect(
    df: DataFrame, days: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Compare each holiday's load with the same hours a week earlier. ``days`` comes from :func:`comparison_days`."""
    on_holiday, y = F.col("on_holiday"), F.col("y")
    load_pairs = (
        df.join(days, utc_date() == F.col("day"))
        .groupBy(
            *keys,
            "holiday",
            F.when(on_holiday, F.col("ds")).otherwise(shift_days("ds", 7)).alias("ds"),
        )
        .agg(
            F.max(F.when(on_holiday, y)).alias("y"),
            F.max(F.when(~on_holiday, y)).alias("y_before"),
        )
    )
    return (
        drop_missing(load_pairs, ["y", "y_before"])
        .groupBy(*keys, "holiday")
        .agg(
            F.count("*").alias("n_hours"),
            F.count_distinct(utc_date()).alias("n_days"),
            F.avg("y").alias("mean_y"),
            F.avg("y_before").alias("mean_y_week_before"),
            F.try_divide(F.avg("y"), F.avg("y_before")).alias("load_ratio"),
        )
    )


def colour_profile(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Compute mean load per tariff ``colour`` and hour, and its ratio to the cheapest colour, blue."""
    means = df.groupBy(
        *keys,
        F.coalesce("colour", F.lit("NONE")).alias("colour"),
        hour_of().alias("hour"),
    ).agg(F.count("*").alias("n"), F.avg("y").alias("mean_y"))
    blue_mean = F.max(F.when(F.col("colour") == "BLUE", F.col("mean_y"))).over(
        Window.partitionBy(*keys, "hour")
    )
    return means.withColumn("ratio_to_blue", F.try_divide("mean_y", blue_mean))


def reconcile_totals(df: DataFrame, total_region: str) -> DataFrame:
    """Summarize the absolute difference between ``total_region`` and the sum of the other regions, per zone and day."""
    is_total = F.col("region") == total_region
    y = F.col("y")
    region_counts = df.groupBy("zone_id").agg(
        F.count_distinct(F.when(~is_total, F.col("region"))).alias("n_regions")
    )
    gaps_by_timestamp = df.groupBy("zone_id", "ds").agg(
        F.count_if(~is_total).alias("n_parts"),
        F.abs(
            F.max(F.when(is_total, y)) - F.sum(F.when(is_total, 0.0).otherwise(y))
        ).alias("gap"),
    )
    gap = F.when(F.col("n_parts") == F.col("n_regions"), F.col("gap"))
    return (
        gaps_by_timestamp.join(region_counts, "zone_id")
        .groupBy("zone_id", utc_date().alias("load_date"))
        .agg(
            F.count("*").alias("n_instants"),
            F.count(gap).alias("n_complete"),
            F.avg(gap).alias("mean_gap"),
            F.max(gap).alias("max_gap"),
        )
    )
