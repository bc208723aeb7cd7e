"""Writers for job results."""

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from morrowatt.functions import verbatim
from morrowatt.functions.times import utc_date
from morrowatt.sources.delimited import CSV_DIALECT
from morrowatt.workspace import Folder, cached, run_concurrently, scratch_path

CSV_TIMESTAMP = "yyyy-MM-dd HH:mm:ss.SSSSSSxxx"
CSV_OPTIONS = {**CSV_DIALECT, "timestampFormat": CSV_TIMESTAMP}
FORMAT_OPTIONS = {
    "csv": CSV_OPTIONS,
    "csv.gz": {**CSV_OPTIONS, "compression": "gzip", "zlib.compress.level": "FOUR"},
    "parquet": {"compression": "zstd"},
}


def write_dataset(
    df: DataFrame,
    path: str,
    fmt: str = "csv",
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
) -> None:
    """Write a DataFrame in any Spark format. CSV output has a header and UTC timestamps with microsecond precision.

    The ``csv.gz`` format is the same CSV with gzip compression.
    """
    options = FORMAT_OPTIONS.get(fmt, {})
    fmt = fmt.removesuffix(".gz")
    if partition_by:
        # Rebalance to avoid small files while still splitting partitions that are too large for one task.
        df = df.hint("rebalance", *partition_by)
    df.write.options(**options).save(str(path), fmt, mode, list(partition_by) or None)


def replace_partitions(
    df: DataFrame, table: Folder, column: str, values: Collection
) -> None:
    """Overwrite the given partitions of a Parquet table with ``df``, leaving all others untouched."""
    with cached(df) as cached_df:
        writer = cached_df.hint("rebalance", column).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(table.path, "overwrite", partitionBy=column)
        empty_partitions = set(values) - {
            value for (value,) in cached_df.select(column).distinct().collect()
        }
    for value in empty_partitions:
        df.drop(column).limit(0).write.parquet(
            (table / f"{column}={value}").path, "overwrite"
        )


class JobOutput:
    """Output directory for a job's named results. Defaults to a scratch directory.

    Each result has a subdirectory, which Spark fully overwrites and marks with ``_SUCCESS``. An interrupted
    job can therefore be rerun without producing duplicate rows.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = str(output_dir).rstrip("/") if output_dir else scratch_path(spark)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write(
        self,
        parquet: Mapping[str, DataFrame] | None = None,
        csv: Mapping[str, DataFrame] | None = None,
        text: Mapping[str, DataFrame] | None = None,
        gzipped_csv: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Write independent results concurrently."""
        writes = [
            partial(write_dataset, df, self.path(name), fmt, "overwrite")
            for fmt, results in (
                ("parquet", parquet),
                ("csv", csv),
                ("text", text),
                ("csv.gz", gzipped_csv),
            )
            for name, df in (results or {}).items()
        ]
        run_concurrently(self.spark, writes)

    def store(
        self, name: str, df: DataFrame, by_date_of: str | None = None
    ) -> DataFrame:
        """Write a Parquet table, optionally partitioned by UTC date, and read it back for downstream steps."""
        output_df = df.withColumn("date", utc_date(by_date_of)) if by_date_of else df
        write_dataset(
            output_df,
            self.path(name),
            "parquet",
            "overwrite",
            ["date"] if by_date_of else [],
        )
        return (
            self.spark.read.schema(output_df.schema)
            .parquet(self.path(name))
            .select(*map(verbatim, df.columns))
        )
