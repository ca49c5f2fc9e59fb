"""Base class for streaming jobs, providing the directory layout, checkpointing and idempotent writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moodtide.scaling.partitions import compute_partition_count
from moodtide.session import settings
from moodtide.sources.versioned import VersionedTable
from moodtide.streaming.feeds import as_stream

_MAX_STATE_ROWS = 2_000_000
# Per-post state eventually exceeds the heap, so keep it on disk in RocksDB unless the session overrides this.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """A streaming job that stores its output tables and checkpoint in one directory on shared storage.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Every write is keyed by that ID,
    which gives exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def start(
        self, stream: DataFrame, interval: str | None = None, n_tasks: int | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``; if omitted, process available data and stop.

        The number of state partitions is fixed on the first start: ``n_tasks`` if given, otherwise the session's
        shuffle partition count.
        """
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        query_conf = {
            name: self.spark.conf.get(name, default)
            for name, default in _STATE_STORE_DEFAULTS.items()
        }
        if n_tasks:
            query_conf["spark.sql.shuffle.partitions"] = str(n_tasks)
        # A streaming query copies the session config when it starts.
        with settings(self.spark, query_conf):
            return (
                writer.option("checkpointLocation", f"{self.folder}/progress")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, stream: DataFrame, n_tasks: int | None = None) -> DataFrame:
        """Process all available data in the stream and return ``result()``."""
        self.start(stream, n_tasks=n_tasks).awaitTermination()
        return self.result()

    def replay(self, df: DataFrame) -> DataFrame:
        """Simulate a streaming run by feeding a static DataFrame through the job in several micro-batches."""
        return self.catch_up(
            as_stream(df),
            compute_partition_count(self.spark, df.count(), _MAX_STATE_ROWS),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, which may be stateful, that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch of new or changed rows from ``prepare``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def _append(self, table_name: str, df: DataFrame, batch_id: int) -> None:
        df.write.parquet(
            f"{self.folder}/{table_name}/batch={batch_id}", mode="overwrite"
        )

    def _appended(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table_name}").drop("batch")

    def _table(self, table_name: str, *key_columns: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{table_name}", key_columns)


def is_replayed(table: VersionedTable, batch_df: DataFrame, batch_id: int) -> bool:
    """Return whether a stateful stream's micro-batch was committed before a restart and must not be written again."""
    if is_committed := table.has_version(batch_id):
        # Spark commits the batch's state only if the batch is evaluated, so force evaluation with a no-op write.
        batch_df.write.format("noop").mode("append").save()
    return is_committed
