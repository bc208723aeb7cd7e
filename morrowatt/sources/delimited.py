"""Delimited text files with a header. Schemas are explicit, since inference would turn station ``002`` into 2."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 quoting, with surrounding whitespace preserved and timestamps in UTC.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}

# With a null marker that never occurs in the data, an empty field reads as null and a quoted one as an empty string.
_READ_OPTIONS = CSV_DIALECT | {"nullValue": "\0"}


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    sep: str = ",",
    **options: str | bool
) -> DataFrame:
    """Read files whose header lists the columns of ``schema`` in order. A mismatch or malformed line fails the job.

    Spark splits a large file across tasks. If quoted fields can contain newlines, pass ``multiLine=True``, which
    reads each file in a single task.
    """
    strict_options = {"enforceSchema": False, "mode": "FAILFAST"}
    return spark.read.options(**_READ_OPTIONS | strict_options | options).csv(
        str(path), schema, sep=sep
    )
