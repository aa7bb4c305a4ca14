"""Archive every raw message of the topic, compacted into a few large files per day.

Micro-batches are appended as they arrive. Compaction rewrites the day partitions with new messages
and writes a manifest recording which compaction holds each day and which micro-batches are covered.
Data files and manifest are committed in one atomic rename, so readers see a consistent snapshot.
"""

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paystrata.functions.times import HOUR
from paystrata.session import run_in_background
from paystrata.sinks.folders import FolderSeries
from paystrata.sinks.tables import AppendTable, conform_to_schema, empty_dataframe
from paystrata.sources.topic import read_message_table
from paystrata.streaming.backfill import backfill
from paystrata.streaming.job import BATCH_SECONDS, StreamJob

_HISTORY_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, received_day date, received_at timestamp_ntz,"
    " msg_value string"
)
# The manifest has one row per day, so it stays small, plus a null-day row so it is never empty.
_CONTENTS_SCHEMA = "received_day date, compaction bigint, next_batch bigint"


class MessageHistory(StreamJob):
    """Archives all messages unchanged, with at most ``file_messages`` per compacted file.

    Compaction runs after each ``catch_up``, and in the background after every ``compact_every``
    micro-batches (hourly by default).
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        file_messages: int = 2_000_000,
        compact_every: int = HOUR // BATCH_SECONDS,
    ):
        super().__init__(spark, folder)
        self._landed = AppendTable(spark, f"{self.folder}/landed", _HISTORY_SCHEMA)
        self._compactions = FolderSeries(spark, f"{self.folder}/days/compaction=")
        self._file_messages = file_messages
        self._compact_every = compact_every
        self._compacting = Lock()

    def plan(self, messages: DataFrame) -> DataFrame:
        return messages.withColumn("received_day", col("received_at").cast("date"))

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        self._landed.append(rows, batch_id)
        if (batch_id + 1) % self._compact_every == 0:
            run_in_background(self.spark, self.compact)

    def catch_up(self, messages: DataFrame) -> None:
        super().catch_up(messages)
        self.compact()

    def compact(self) -> bool:
        """Compact only the day partitions with new messages. Return False if no batches are new."""
        with self._compacting:
            return self._compact()

    def result(self) -> DataFrame:
        day_versions, start_batch = self._contents(self._compactions.next_number() - 1)
        uncompacted_df = self._landed.batch(
            *range(start_batch, self._landed.batches.next_number())
        )
        return self._read_days(day_versions).unionByName(uncompacted_df)

    def _compact(self) -> bool:
        new_version = self._compactions.next_number()
        end_batch = self._landed.batches.next_number()
        day_versions, start_batch = self._contents(new_version - 1)
        if start_batch == end_batch:
            return False
        uncompacted_df = self._landed.batch(*range(start_batch, end_batch))
        days = [
            day for (day,) in uncompacted_df.select("received_day").distinct().collect()
        ]
        existing_df = self._read_days(
            {day: day_versions[day] for day in days if day in day_versions}
        )
        day_versions |= dict.fromkeys([*days, None], new_version)
        manifest_rows = [
            (day, version, end_batch) for day, version in day_versions.items()
        ]

        def write(folder: str) -> None:
            # Rebalancing yields few files per day while splitting a skewed day across tasks.
            writer = (
                uncompacted_df.unionByName(existing_df)
                .hint("rebalance", "received_day")
                .write
            )
            writer.option("maxRecordsPerFile", self._file_messages)
            writer.parquet(folder, partitionBy="received_day")
            manifest_df = self.spark.createDataFrame(manifest_rows, _CONTENTS_SCHEMA)
            manifest_df.coalesce(1).write.parquet(f"{folder}/_contents")

        return self._compactions.publish(new_version, write)

    def _contents(self, version: int) -> tuple[dict, int]:
        """Read a manifest: each day's compaction version and the first uncompacted batch ID."""
        if version < 0:
            return {}, 0
        manifest_path = f"{self._compactions.path(version)}/_contents/*.parquet"
        rows = self.spark.read.schema(_CONTENTS_SCHEMA).parquet(manifest_path).collect()
        return {day: day_version for day, day_version, _ in rows if day}, rows[
            0
        ].next_batch

    def _read_days(self, day_versions: dict) -> DataFrame:
        if not day_versions:
            return empty_dataframe(self.spark, _HISTORY_SCHEMA)
        paths = [
            f"{self._compactions.path(version)}/received_day={day}"
            for day, version in day_versions.items()
        ]
        reader = self.spark.read.schema(_HISTORY_SCHEMA).option(
            "basePath", f"{self.folder}/days"
        )
        return conform_to_schema(reader.parquet(*paths), _HISTORY_SCHEMA)


def topic_history_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive every raw message, compacting small micro-batch files into day partitions."""
    history = MessageHistory(spark, output)
    backfill(history, read_message_table(spark, data_dir), instalments=3)
    return history.result()
