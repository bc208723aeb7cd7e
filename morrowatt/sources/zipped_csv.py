"""Read CSV files with arbitrary schemas from zip archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from morrowatt.operators.checks import DataError
from morrowatt.sources.archives import CHUNK_BYTES, unzip_member
from morrowatt.sources.listing import FileListing
from morrowatt.sources.records import CsvFiles, record_pattern
from morrowatt.workspace import materialize, release


def extract_csv_files(
    archives: DataFrame,
    member: str,
    sep: str = ",",
    password: str | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> CsvFiles:
    """Decompress ``member`` from each ``payload`` into materialized, record-aligned chunks for parallel parsing.

    The other columns of ``archives`` are passed through as labels.
    """
    labels = archives.drop("payload").columns
    chunks = unzip_member(
        archives, member, password, chunk_bytes, record_pattern(sep, closed=True)
    )
    return CsvFiles(
        materialize(chunks.repartition(*labels, "lines_skipped")), labels, sep
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(file_name, payload)`` from a file, directory or glob, including empty files."""
    listing = FileListing(spark, path)
    return listing.read(materialize(listing.files())).select("file_name", "payload")


def failed_archives(csv_files: CsvFiles) -> DataFrame:
    """Return the labels and ``status`` of archives that failed extraction."""
    return csv_files.files.where(F.col("status") != "ok").select(
        *csv_files.labels, "status"
    )


def rejected_records(validated: DataFrame) -> DataFrame:
    """Return rejected records from :meth:`CsvFiles.judged_rows`, with details a supplier needs to find and fix them."""
    return validated.where(F.col("reason").isNotNull()).drop("row")


def read_zipped_csv(
    spark: SparkSession,
    path: str,
    member: str,
    schema: str,
    sep: str = ",",
    password: str | None = None,
) -> DataFrame:
    """Read the CSV ``member`` of the archives at ``path``, matching the columns of ``schema`` by name.

    Raises :class:`DataError`, with the file name, if an archive fails extraction or a record is invalid.
    """
    csv_files = extract_csv_files(read_archives(spark, path), member, sep, password)
    if csv_files.files.isEmpty():
        raise FileNotFoundError(path)
    validated = materialize(csv_files.judged_rows(StructType.fromDDL(schema)))
    error = failed_archives(csv_files).first() or rejected_records(validated).first()
    release(csv_files.files)
    if error:
        raise DataError(f"{member} cannot be read: {error.asDict()}")
    return validated.select("row.*")
