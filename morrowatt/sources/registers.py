"""Readers for the station and holiday reference files.

An error in either would silently corrupt every temperature or a whole day's features. Unlike a load file, a reference
file is therefore rejected entirely if any record is invalid.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from morrowatt.operators.checks import DataError, require_unique
from morrowatt.sources.listing import FileListing, as_text
from morrowatt.sources.records import CsvFiles, exact_text
from morrowatt.workspace import Folder, materialize

STATIONS_SCHEMA = (
    "station_id string NOT NULL, zone_id bigint, station_name string, longitude double, latitude double,"
    " weight double NOT NULL"
)
HOLIDAYS_SCHEMA = "ds date NOT NULL, holiday string NOT NULL"
UTF_8 = "UTF-8"

_ERROR_MESSAGES = {
    "field_count": "has not as many fields as the header",
    "bad_value": "has an unreadable {}",
    "no_value": "has no {}",
    "garbled": "is not UTF-8; name the file's encoding",
}


@dataclass(frozen=True)
class ReferenceFileConfig:
    """File names, required column names and CSV dialect of the station and holiday files."""

    station_file: str = "stations.csv"
    station_column: str = "station_id"
    weight_column: str = "weight"
    holiday_file: str = "holidays.csv"
    date_column: str = "ds"
    holiday_column: str = "holiday"
    register_separator: str = ";"
    register_encoding: str = UTF_8

    def station_columns(self) -> dict[str, str]:
        return {"station_id": self.station_column, "weight": self.weight_column}

    def holiday_columns(self) -> dict[str, str]:
        return {"ds": self.date_column, "holiday": self.holiday_column}

    def dialect(self) -> dict[str, str]:
        return {"sep": self.register_separator, "encoding": self.register_encoding}


def read_reference_table(
    files: DataFrame,
    schema: str,
    names: dict[str, str] | None = None,
    sep: str = ";",
    encoding: str = UTF_8,
) -> DataFrame:
    """Parse each file's ``payload`` into a materialized table with ``schema``, keeping the file's other columns.

    Columns are matched by name against each file's header, regardless of order or extra columns. ``names`` maps
    schema names to header names where they differ. A column not declared NOT NULL may be missing or empty.
    ``encoding`` can be any charset that Spark supports, such as ``ISO-8859-1`` or ``UTF-16``.

    Raises :class:`DataError`, with the ``file_name``, if a header has a missing or duplicate column, or if a record
    has the wrong field count or a missing, unparseable or undecodable value in a selected column.
    """
    target_schema = StructType.fromDDL(schema)
    labels = files.drop("payload").columns
    csv_schema = StructType()
    for column in target_schema:
        csv_schema.add(
            (names or {}).get(column.name, column.name),
            column.dataType,
            column.nullable,
        )
    csv_files = CsvFiles(_decode_files(files, encoding), [*labels, "decodes"], sep)
    _require_headers(csv_files, csv_schema)

    rows = materialize(
        csv_files.judged_rows(
            csv_schema, [col.name for col in csv_schema if col.nullable], exact_text
        )
    )
    undecodable = ~F.col("decodes") & F.col("row").cast("string").contains(
        "\N{REPLACEMENT CHARACTER}"
    )
    invalid = rows.withColumn(
        "reason", F.coalesce("reason", F.when(undecodable, "garbled"))
    ).dropna(subset="reason")
    if error := invalid.orderBy("file_name", "record_no").first():
        message = _ERROR_MESSAGES[error.reason].format(error.column_name)
        raise DataError(
            f"{error.file_name}: record {error.record_no} {message}: {error.record_text or error.row.asDict()!r}"
        )
    return rows.select("row.*", *labels).toDF(*target_schema.names, *labels)


def _decode_files(files: DataFrame, encoding: str) -> DataFrame:
    """Decode each payload into ``text``; ``decodes`` is false if invalid UTF-8 required replacement characters."""
    if encoding.upper() == UTF_8:
        text = as_text()
        is_decodable = F.is_valid_utf8(F.col("payload").cast("string"))
    else:
        text = F.decode("payload", encoding)
        is_decodable = F.lit(True)
    return files.withColumns({"text": text, "decodes": is_decodable}).drop("payload")


def _require_headers(csv_files: CsvFiles, schema: StructType) -> None:
    errors = []
    for column in schema:
        n_found = F.size("header") - F.size(F.array_remove("header", column.name))
        errors.append(F.when(n_found > 1, f"has {column.name} twice in its header"))
        if not column.nullable:
            errors.append(F.when(n_found == 0, f"has no header with {column.name}"))
    invalid = (
        csv_files.headers()
        .select("file_name", F.coalesce(*errors).alias("fault"))
        .dropna()
    )
    if error := invalid.orderBy("file_name").first():
        raise DataError(" ".join(error))


def _files(spark: SparkSession, path: str) -> DataFrame:
    if not Folder(spark, path).has_matches():
        raise FileNotFoundError(path)
    files = FileListing(spark, path).contents()
    if files.isEmpty():
        raise DataError(f"{path} has no header")
    return files


def read_holidays(
    spark: SparkSession,
    path: str,
    names: dict[str, str] | None = None,
    sep: str = ";",
    encoding: str = UTF_8,
) -> DataFrame:
    """Read ``ds;holiday`` records from a file, directory or glob using :func:`read_reference_table`.

    Duplicate dates are rejected because they would duplicate that day's loads in a join.
    """
    holidays = read_reference_table(
        _files(spark, path), HOLIDAYS_SCHEMA, names, sep, encoding
    )
    holidays = holidays.withColumnRenamed("ds", "holiday_date")
    require_unique(holidays, ["holiday_date"], "file_name")
    return holidays.drop("file_name")


def read_stations(
    spark: SparkSession,
    path: str,
    names: dict[str, str] | None = None,
    sep: str = ";",
    encoding: str = UTF_8,
) -> DataFrame:
    """Read the stations using :func:`read_reference_table`. Only ``station_id`` and ``weight`` are required.

    If no station has a zone, all default to zone 0. The input is rejected if only some stations have a zone or if
    it contains duplicate stations.
    """
    stations = read_reference_table(
        _files(spark, path), STATIONS_SCHEMA, names, sep, encoding
    )
    require_unique(stations, ["station_id"], "file_name")
    first_without_zone = F.min(
        F.when(F.col("zone_id").isNull(), F.struct("file_name", "station_id"))
    )
    n_with_zone, example = stations.agg(F.count("zone_id"), first_without_zone).first()
    if n_with_zone and example:
        raise DataError(
            f"{example.file_name}: station {example.station_id} has no zone_id"
        )
    return stations.drop("file_name").fillna({"zone_id": 0})
