"""Input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from morrowatt.operators.checks import require_schema

SCHEMAS = {
    "load_readings": "series_id bigint, ds timestamp, y double, received_at timestamp, remark string",
    "load_series": (
        "series_id bigint, zone_id bigint, station_id string, series_name string, grid_tier string, size_ratio double"
    ),
    "station_weather": "station_id string, ds timestamp, temp_obs double, temp_fcst double, received_at timestamp",
    "weather_stations": (
        "station_id string, zone_id bigint, station_name string, longitude double, latitude double, weight double"
    ),
    "issued_forecasts": "series_id bigint, model_name string, ds timestamp, yhat double, issued_at timestamp",
    "holidays": "holiday_date date, holiday string",
    "hourly_files": "file_id bigint, series_id bigint, file_name string, csv_text string",
    "regional_files": "file_id bigint, zone_id bigint, file_name string, csv_text string",
    "weather_archives": "file_id bigint, zone_id bigint, file_name string, payload binary",
    "target_weather_archives": "file_id bigint, zone_id bigint, file_name string, payload binary",
    "tariff_files": "file_id bigint, file_name string, payload binary",
}


class Tables:
    """Reader for input tables, each stored in ``data_dir`` as a Parquet file or directory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def check(self, *names: str) -> None:
        """Validate the stored schemas against the declared ones; a missing column would otherwise read as null."""
        for name in names:
            require_schema(
                self.spark.read.parquet(self.path(name)), SCHEMAS[name], name
            )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's directory as a streaming file source."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(self.path(name))
