"""Base class for micro-batch streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from morrowatt.operators.revisions import deduplicate_by_max
from morrowatt.sources.keyed_table import KeyedTable, Layout, Reducer
from morrowatt.sources.sinks import JobOutput


class StreamJob(ABC):
    """Merges a stream into tables in ``output_dir``. The checkpoint is stored there too and must stay with them."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        layout: Layout = Layout(),
    ):
        self.output = JobOutput(spark, output_dir)
        self.layout = layout

    def keyed_table(
        self, name: str, schema: str, keys: Sequence[str], reducer: Reducer
    ) -> KeyedTable:
        path = self.output.path(name)
        has_timestamp_key = keys[-1] == "ds"
        return KeyedTable(
            self.output.spark,
            path,
            schema,
            keys,
            reducer,
            self.layout,
            packed=has_timestamp_key,
        )

    def derived_table(self, name: str, schema: str, keys: Sequence[str]) -> KeyedTable:
        """Return a table for recomputed rows that adds a ``batch_id`` column and keeps the latest batch per key."""
        order_by = [
            "batch_id",
            *(
                column
                for column in StructType.fromDDL(schema).names
                if column not in keys
            ),
        ]
        return self.keyed_table(
            name,
            f"{schema}, batch_id bigint",
            keys,
            lambda df: deduplicate_by_max(df, keys, order_by),
        )

    @abstractmethod
    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the tables. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current state of the output table."""

    def run(self, stream: DataFrame, trigger_interval: str | None = None) -> DataFrame:
        """Process new data since the last run, or keep running every ``trigger_interval``, such as ``"5 minutes"``."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(self.absorb).trigger(**trigger)
        query = writer.option(
            "checkpointLocation", self.output.path("checkpoint")
        ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()
