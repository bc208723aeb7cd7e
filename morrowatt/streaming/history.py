"""Hourly load history, with consolidated files merged in as corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrowatt.defaults import SERIES_KEYS
from morrowatt.operators.filters import filter_whole_hours
from morrowatt.operators.revisions import filter_valid_readings
from morrowatt.sources.keyed_table import KeyedTable, Layout

SCHEMA = (
    "series_id bigint, ds timestamp, y double, received_at timestamp, received_y double,"
    " file_id bigint, corrected_y double"
)


class LoadHistory:
    """Stores received and corrected loads separately, so merges are order-independent. Corrections take precedence."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout = Layout()):
        self.table = KeyedTable(
            spark, path, SCHEMA, [*SERIES_KEYS, "ds"], self._settle, layout
        )

    def add_readings(self, readings: DataFrame) -> None:
        self.table.upsert(
            filter_valid_readings(filter_whole_hours(readings)).withColumnRenamed(
                "y", "received_y"
            )
        )

    def correct(self, corrections: DataFrame) -> None:
        """Upsert ``(series_id, ds, y, file_id)`` corrections, keeping the highest ``file_id`` per series and hour."""
        self.table.upsert(
            filter_valid_readings(filter_whole_hours(corrections)).withColumnRenamed(
                "y", "corrected_y"
            )
        )

    @staticmethod
    def _settle(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*SERIES_KEYS, "ds")
            .agg(
                F.max(F.struct("received_at", "received_y")).alias("received"),
                F.max(F.struct("file_id", "corrected_y")).alias("corrected"),
            )
            .select(*SERIES_KEYS, "ds", "received.*", "corrected.*")
            .withColumn("y", F.coalesce("corrected_y", "received_y"))
        )

    def outcome(self) -> DataFrame:
        """Return each hour's current load, its load before any correction, and the merge action applied."""
        received = F.col("received_y")
        corrected = F.col("corrected_y")
        action = (
            F.when(corrected.isNull(), "kept")
            .when(received.isNull(), "inserted")
            .when(received == corrected, "confirmed")
            .otherwise("updated")
        )
        return self.table.read().select(
            *SERIES_KEYS,
            "ds",
            "y",
            received.alias("previous_y"),
            action.alias("action")
        )
