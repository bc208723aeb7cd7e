"""Daily forecast errors from load and forecast streams, either of which may arrive first or be revised."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrowatt.defaults import DAILY_ERROR_THRESHOLD, FORECAST_KEYS, SERIES_KEYS
from morrowatt.functions.times import start_of_day, utc_date
from morrowatt.operators.evaluation import error_metrics
from morrowatt.operators.joins import join_on_time
from morrowatt.operators.revisions import (
    current_forecasts,
    deduplicate_by_max,
    filter_valid_readings,
)
from morrowatt.sources.keyed_table import Layout
from morrowatt.streaming.runner import StreamJob
from morrowatt.workspace import cached, run_concurrently


def union_feeds(readings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Union both feeds into one stream, so that they share a checkpoint and their batches never race."""
    return readings.drop("remark").unionByName(forecasts, allowMissingColumns=True)


class DailyErrorStream(StreamJob):
    """Maintains the current loads and forecasts, and recomputes errors for each series and day affected by a batch.

    Run it on the output of :func:`union_feeds`.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        layout: Layout = Layout(),
        alert: float = DAILY_ERROR_THRESHOLD,
    ):
        super().__init__(spark, output_dir, layout)
        self.alert = alert
        self.loads = self.keyed_table(
            "loads",
            "series_id bigint, ds timestamp, y double, received_at timestamp",
            [*SERIES_KEYS, "ds"],
            lambda df: deduplicate_by_max(
                df, [*SERIES_KEYS, "ds"], ["received_at", "y"]
            ),
        )
        self.forecasts = self.keyed_table(
            "forecasts",
            "series_id bigint, model_name string, ds timestamp, yhat double, issued_at timestamp",
            [*FORECAST_KEYS, "ds"],
            current_forecasts,
        )
        self.days = self.derived_table(
            "daily_errors",
            "series_id bigint, model_name string, error_date date,"
            " n bigint, mape double, max_ape double, alert boolean",
            [*FORECAST_KEYS, "error_date"],
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        upserts = [
            lambda: self.loads.upsert(filter_valid_readings(batch)),
            lambda: self.forecasts.upsert(batch),
        ]
        run_concurrently(self.output.spark, upserts)

        # Days without a forecast have no join matches, so skip reading their loads.
        batch_days = batch.select(
            *SERIES_KEYS, start_of_day(utc_date()).alias("ds")
        ).distinct()
        with cached(self.forecasts.on_stored_days(batch_days)) as affected_days:
            joined = join_on_time(
                self.forecasts.read(affected_days), self.loads.read(affected_days)
            )
            daily_errors = error_metrics(
                joined.withColumn("error_date", utc_date()),
                [*FORECAST_KEYS, "error_date"],
            )
            alert = F.coalesce(F.col("max_ape") >= self.alert, F.lit(False))
            self.days.upsert(
                daily_errors.withColumns({"alert": alert, "batch_id": F.lit(batch_id)})
            )

    def result(self) -> DataFrame:
        return self.days.read().drop("batch_id")
