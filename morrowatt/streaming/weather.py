"""Streaming aggregation of station weather into zone forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrowatt.defaults import STATION_KEYS, ZONE_KEYS
from morrowatt.functions.numbers import is_finite
from morrowatt.operators.filters import drop_missing, filter_whole_hours
from morrowatt.operators.revisions import deduplicate_by_max
from morrowatt.operators.weather import weighted_temperature
from morrowatt.sources.keyed_table import Layout
from morrowatt.streaming.runner import StreamJob
from morrowatt.workspace import cached

STATION_KEY = [*ZONE_KEYS, *STATION_KEYS, "ds"]
STATION_SCHEMA = (
    "zone_id bigint, station_id string, ds timestamp, temp_fcst double,"
    " received_at timestamp, first_received_at timestamp"
)
ZONE_KEY = [*ZONE_KEYS, "ds"]
ZONE_SCHEMA = "zone_id bigint, ds timestamp, temp_fcst double, complete_at timestamp"


class ZoneTemperatureStream(StreamJob):
    """Publishes a zone's hourly forecast once all its stations have reported, and updates it on station revisions."""

    def __init__(
        self,
        spark: SparkSession,
        stations: DataFrame,
        output_dir: str | None = None,
        layout: Layout = Layout(),
    ):
        super().__init__(spark, output_dir, layout)
        self.stations = stations
        self.station_hours = self.keyed_table(
            "station_forecasts", STATION_SCHEMA, STATION_KEY, self._standing
        )
        self.zone_hours = self.derived_table("zone_temperature", ZONE_SCHEMA, ZONE_KEY)

    @staticmethod
    def _standing(df: DataFrame) -> DataFrame:
        first_received = F.min("first_received_at").alias("first_received_at")
        return deduplicate_by_max(
            df, STATION_KEY, ["received_at", "temp_fcst"], first_received
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        reports = (
            filter_whole_hours(batch)
            .where(is_finite("temp_fcst"))
            .join(self.stations, list(STATION_KEYS))
        )
        self.station_hours.upsert(
            reports.withColumn("first_received_at", F.col("received_at"))
        )

        with cached(reports.select(ZONE_KEY).distinct()) as affected_hours:
            # Aggregate whole days where they are read, so only zone aggregates are joined to the affected hours.
            station_forecasts = self.station_hours.read(affected_hours)
            complete_at = F.max("first_received_at").alias("complete_at")
            zones = weighted_temperature(
                station_forecasts.drop(*ZONE_KEYS),
                self.stations,
                ["temp_fcst"],
                [complete_at],
            )
            complete = drop_missing(zones, ["temp_fcst"]).join(
                affected_hours, ZONE_KEY, "left_semi"
            )
            self.zone_hours.upsert(complete.withColumn("batch_id", F.lit(batch_id)))

    def result(self) -> DataFrame:
        return self.zone_hours.read().drop("batch_id")
