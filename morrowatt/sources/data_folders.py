"""Ingestion of user data folders, each holding the load files, weather archives, stations and holidays of one zone."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrowatt.defaults import SERIES_KEYS, STATION_KEYS, ZONE_KEYS
from morrowatt.functions.times import utc_date
from morrowatt.operators.checks import DataError, require_unique
from morrowatt.operators.filters import filter_whole_hours
from morrowatt.operators.joins import left_join_on_time
from morrowatt.operators.weather import (
    align_weather,
    check_weights,
    weighted_temperature,
)
from morrowatt.sources import load_files, weather_archives
from morrowatt.sources.deliveries import KINDS, Kind, open_files
from morrowatt.sources.lines import filter_accepted, rejected
from morrowatt.sources.listing import FileListing, NamePattern, stray_files
from morrowatt.sources.registers import (
    HOLIDAYS_SCHEMA,
    ReferenceFileConfig,
    read_reference_table,
)
from morrowatt.sources.weather_archives import (
    FORECAST_COLUMN,
    OBSERVED_COLUMN,
    TARGET_MEMBER,
)
from morrowatt.workspace import materialize, release, run_concurrently

_WEIGHTS_SCHEMA = "station_id string NOT NULL, weight double NOT NULL"


@dataclass(frozen=True)
class FolderNames(ReferenceFileConfig):
    """File name templates (see :class:`~morrowatt.sources.listing.NamePattern`) and column names for a data folder.

    Load files have a timestamp and a load column, and the weather table starts with a timestamp. These can have any name.
    """

    load_files: str = "hourly_files/{series_id}_{file_id}.*"
    weather_archives: str = "target_weather_archives/{file_id}.*"
    weather_member: str = TARGET_MEMBER
    weather_separator: str = ","
    observed_column: str = OBSERVED_COLUMN
    forecast_column: str = FORECAST_COLUMN


class DataFolders:
    """Reads and validates one folder or a glob of folders. Each folder is an independent zone.

    Unmatched files, unreadable archives and malformed lines are skipped and reported. Raises :class:`DataError` for an
    invalid reference file, a folder with load files but a missing reference file, or a series in multiple folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        names: FolderNames = FolderNames(),
        password: str | None = None,
    ):
        self._listing = FileListing(spark, root)
        self._names = names
        self._files = materialize(
            self._listing.files().withColumn("zone_id", F.xxhash64("folder"))
        )
        load_pattern, archive_pattern, station_pattern, holiday_pattern = (
            self._patterns
        ) = (
            NamePattern(names.load_files, [*SERIES_KEYS, "file_id"]),
            NamePattern(names.weather_archives, ["file_id"]),
            NamePattern(names.station_file),
            NamePattern(names.holiday_file),
        )
        layout = weather_archives.target_format(
            names.observed_column, names.forecast_column, names.weather_separator
        )
        validate_lines = partial(weather_archives.judge_target_lines, layout=layout)
        weather_kind = KINDS["target_weather_archives"]._replace(
            member=names.weather_member, judge=validate_lines
        )
        steps = [
            partial(
                self._require_whole_folders,
                load_pattern,
                station_pattern,
                holiday_pattern,
            ),
            partial(
                self._register,
                station_pattern,
                _WEIGHTS_SCHEMA,
                names.station_columns(),
            ),
            partial(
                self._register,
                holiday_pattern,
                HOLIDAYS_SCHEMA,
                names.holiday_columns(),
            ),
            partial(self._judge, load_pattern, KINDS["hourly_files"]),
            partial(self._judge, archive_pattern, weather_kind, password),
        ]
        _, self.stations, self.holidays, self._loads, self._weather = run_concurrently(
            spark, steps
        )

    def hours(self) -> DataFrame:
        """Return each whole hour in the accepted load lines with its nullable load, aligned weather and ``holiday``."""
        keys = [*ZONE_KEYS, *SERIES_KEYS]
        hourly_lines = filter_whole_hours(self._loads.lines)
        loads = load_files.hourly_values(hourly_lines, keys).drop("file_id")
        hours = left_join_on_time(
            filter_accepted(hourly_lines).select(*keys, "ds").distinct(), loads, keys
        )
        hours = left_join_on_time(hours, self._zone_weather(), ZONE_KEYS).withColumn(
            "day", utc_date()
        )
        calendar = self.holidays.select(*ZONE_KEYS, F.col("ds").alias("day"), "holiday")
        return hours.join(calendar, [*ZONE_KEYS, "day"], "left").drop(*ZONE_KEYS, "day")

    def findings(self) -> dict[str, DataFrame]:
        """Return data quality reports by name: skipped files, rejected lines and whether station weights sum to 1."""
        weight_checks = (
            check_weights(self.stations)
            .select("file_name", "zone_stations", "weights_ok")
            .distinct()
        )
        return {
            "stray_files": stray_files(self._files, self._patterns),
            "failed_archives": weather_archives.failed_archives(
                self._weather.opened
            ).drop(*ZONE_KEYS),
            "rejected_load_lines": self._loads.rejected(),
            "rejected_weather_lines": self._weather.rejected(),
            "station_weights": weight_checks.withColumnRenamed(
                "zone_stations", "n_stations"
            ),
        }

    def release(self) -> None:
        """Release the materialized file contents. Call after saving the results of :meth:`hours` and :meth:`findings`."""
        release(
            self._files,
            self._loads.opened,
            self._loads.lines,
            self._weather.opened,
            self._weather.lines,
        )

    def _require_whole_folders(
        self, load_pattern: NamePattern, *reference_patterns: NamePattern
    ) -> None:
        missing_file = F.coalesce(
            *(
                F.when(~F.bool_or(pattern.fits()), pattern.template)
                for pattern in reference_patterns
            )
        )
        folders = self._files.groupBy("folder").agg(
            F.when(F.bool_or(load_pattern.fits()), missing_file).alias("lacking")
        )
        if incomplete_folder := folders.dropna().first():
            raise DataError("{} has load files but no {}".format(*incomplete_folder))
        require_unique(
            load_pattern.pick(self._files).select("folder", *SERIES_KEYS).distinct(),
            SERIES_KEYS,
            "folder",
        )

    def _register(
        self, pattern: NamePattern, schema: str, columns: dict[str, str]
    ) -> DataFrame:
        files = self._listing.read(self._files.where(pattern.fits())).select(
            *ZONE_KEYS, "file_name", "payload"
        )
        reference_table = read_reference_table(
            files, schema, columns, **self._names.dialect()
        )
        require_unique(
            reference_table, [*ZONE_KEYS, reference_table.columns[0]], "file_name"
        )
        return reference_table

    def _judge(
        self, pattern: NamePattern, kind: Kind, password: str | None = None
    ) -> "_Judged":
        matched_files = materialize(
            filter_accepted(pattern.pick(self._files)).drop("reason")
        )
        file_contents = open_files(self._listing.read(matched_files), kind, password)
        release(matched_files)
        return _Judged(file_contents, materialize(kind.judge(file_contents)))

    def _zone_weather(self) -> DataFrame:
        # Qualify station IDs by zone, since two folders may use the same ID for different stations.
        qualified_id = {"station_id": F.struct(*ZONE_KEYS, *STATION_KEYS)}
        values = (
            weather_archives.target_values(filter_whole_hours(self._weather.lines))
            .withColumns(qualified_id)
            .drop(*ZONE_KEYS)
        )
        return align_weather(
            weighted_temperature(values, self.stations.withColumns(qualified_id))
        )


@dataclass(frozen=True)
class _Judged:
    """The materialized contents and validated lines for one file type."""

    opened: DataFrame
    lines: DataFrame

    def rejected(self) -> DataFrame:
        paths = self.opened.select(*ZONE_KEYS, "file_id", "file_name").distinct()
        return rejected(
            self.lines.join(paths, [*ZONE_KEYS, "file_id"]), ["file_name", "file_id"]
        )
