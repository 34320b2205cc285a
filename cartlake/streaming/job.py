"""Base class and sinks for streaming jobs: inbox source, checkpointing, execution and archive replay."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartlake import schemas
from cartlake.session import default_settings, is_local
from cartlake.sources import files, scratch, tables
from cartlake.sources.keyed import KeyedTable
from cartlake.sources.raw import split_into_arrival_batches

MAX_BATCH_BYTES = 64 * 2**30

# Late rows must never be dropped, so there are no watermarks. RocksDB lets the state grow beyond memory.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Streams Parquet files from an inbox folder, storing its tables and checkpoints under one root."""

    feed: ClassVar[str]
    arrival_column: ClassVar[str] = "landed_at"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""

    def folder(self, name: str) -> str:
        return files.join(self.root, name)

    def start(
        self,
        inbox: str,
        interval: str | None = None,
        batch_bytes: int = MAX_BATCH_BYTES,
    ) -> list[StreamingQuery]:
        """Start the queries from their checkpoints, triggering every `interval` or, if unset, with `availableNow`.

        A backlog is processed in micro-batches of about `batch_bytes`.
        """
        reader = self.spark.readStream.schema(schemas.RAW[self.feed]).option(
            "maxBytesPerTrigger", batch_bytes
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        defaults = dict(STATE_STORE_DEFAULTS)
        if is_local(self.spark):
            # State partitions are never coalesced, and local mode gains nothing from Spark's default of 200.
            defaults["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with default_settings(self.spark, defaults):
            return [
                sink.trigger(**trigger).start(
                    checkpointLocation=files.join(self.root, "_checkpoints", name)
                )
                for name, sink in self.sinks(reader.parquet(inbox)).items()
            ]

    def run(self, inbox: str, interval: str | None = None) -> None:
        """Start the job and block until it terminates. If any query fails, the others are stopped."""
        queries = running = self.start(inbox, interval)
        try:
            while running:
                running = [
                    query for query in running if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()

    def replay(self, archive: DataFrame, inbox: str, deliveries: int = 3) -> Self:
        """Append an archived feed to the inbox in arrival-ordered batches, running the job after each one."""
        for batch in split_into_arrival_batches(
            archive, deliveries, self.arrival_column
        ):
            tables.write_table(batch, inbox, "append")
            self.run(inbox)
        return self


def upsert_sink(aggregated: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Return a writer that upserts the updated rows of a streaming aggregate into a table with the same key."""

    def upsert(updates: DataFrame, batch_id: int) -> None:
        if batch_id > table.last_commit():
            table.replace(updates, commit=batch_id)
        else:
            # The batch is already written, but Spark commits its state only when the rows are consumed.
            updates.write.format("noop").mode("append").save()

    return aggregated.writeStream.outputMode("update").foreachBatch(upsert)


def foreach_batch_sink(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls `process_batch` with each micro-batch and its id, then deletes its scratch tables."""

    def process_in_scope(batch: DataFrame, batch_id: int) -> None:
        with scratch.scope(batch.sparkSession):
            process_batch(batch, batch_id)

    return stream.writeStream.foreachBatch(process_in_scope)
