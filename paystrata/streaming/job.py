"""Base class and helpers for starting, stopping and resuming streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paystrata.filesystem import exists
from paystrata.functions.amounts import cast_decimals_to_double
from paystrata.session import temporary_defaults
from paystrata.sinks.topics import RecordSink
from paystrata.sources.topic import parse_message_payments
from paystrata.workspace import unique_folder_path

BATCH_SECONDS = 5

# Spark's default state store holds every key on the executors' heaps; RocksDB spills to disk.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming query over messages that stores its checkpoint and data under one folder.

    After a restart, Spark replays the unfinished micro-batch with the same batch ID and rows.
    ``write_batch`` keys its writes by that ID, so replays are idempotent.
    """

    output_mode = "append"
    # Whether the plan keeps state that grows with the stream.
    has_growing_state = False

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or unique_folder_path(spark, type(self).__name__)
        self.progress_folder = f"{self.folder}/progress"

    def plan(self, messages: DataFrame) -> DataFrame:
        """Build the streaming DataFrame that feeds ``write_batch``; trimmed payments by default."""
        return parse_message_payments(messages)

    @abstractmethod
    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write the output of one micro-batch. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results written so far."""

    def publishes_to(self) -> list[RecordSink]:
        """Return the job's topic and text sinks, which may be outside its folder."""
        return []

    def start(
        self, messages: DataFrame, *, keep_running: bool = True
    ) -> StreamingQuery:
        """Start or resume the query, with a 5-second trigger or an ``availableNow`` trigger."""
        # A new run's batch IDs start at 0, so it would mistake another run's output for its own.
        if not exists(self.spark, self.progress_folder):
            for sink in self.publishes_to():
                if sink.batches.has(0):
                    raise FileExistsError(
                        f"output belongs to another run: {sink.batches.path(0)}"
                    )
        interval_trigger = {"processingTime": f"{BATCH_SECONDS} seconds"}
        writer = (
            self.plan(messages)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.progress_folder)
            .trigger(**(interval_trigger if keep_running else {"availableNow": True}))
            .foreachBatch(self.write_batch)
        )
        with temporary_defaults(
            self.spark, _ROCKSDB_STATE_SETTINGS if self.has_growing_state else {}
        ):
            return writer.start()

    def catch_up(self, messages: DataFrame) -> None:
        """Process all available unprocessed messages, then stop."""
        self.start(messages, keep_running=False).awaitTermination()

    def report(self, messages: DataFrame) -> DataFrame:
        """Process available messages and return the result with decimals cast to double."""
        self.catch_up(messages)
        return cast_decimals_to_double(self.result())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch while writing to multiple sinks, so that it is read and parsed once."""
    rows.persist()
    try:
        # Warm the cache first, or each write would populate it separately on different executors.
        consume(rows.select())
        yield rows
    finally:
        rows.unpersist()


def consume(rows: DataFrame) -> None:
    """Force evaluation with a no-op write, which a replayed micro-batch needs to update state."""
    rows.write.format("noop").mode("append").save()
