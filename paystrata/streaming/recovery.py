"""Repair and replay messages that the other streaming jobs reject."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paystrata.plans.loading.repairs import with_repairs
from paystrata.schemas import DEAD_LETTER_SCHEMA
from paystrata.sinks.tables import AppendTable, conform_to_schema
from paystrata.sources.records import filter_rejected
from paystrata.sources.topic import (
    MESSAGE_SCHEMA,
    parse_message_records,
    read_message_stream,
)
from paystrata.streaming.job import StreamJob

_ATTEMPT_SCHEMA = f"{DEAD_LETTER_SCHEMA}, repaired_text string"


class MessageRepairs(StreamJob):
    """Logs every invalid message and repairs those that only have formatting errors.

    Repaired messages are written to ``repaired.root``, which any streaming job can subscribe to.
    Each keeps its partition, offset and arrival time, so it is counted in its original window.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.repaired = AppendTable(spark, f"{self.folder}/repaired", MESSAGE_SCHEMA)
        self._attempts = AppendTable(spark, f"{self.folder}/attempts", _ATTEMPT_SCHEMA)

    def plan(self, messages: DataFrame) -> DataFrame:
        return conform_to_schema(
            filter_rejected(parse_message_records(messages)), DEAD_LETTER_SCHEMA
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._attempts.append(with_repairs(batch_df, "msg_value"), batch_id)
        repaired_df = self._attempts.batch(batch_id).where(
            col("repaired_text").isNotNull()
        )
        self.repaired.append(
            repaired_df.withColumn("msg_value", col("repaired_text")), batch_id
        )

    def result(self) -> DataFrame:
        return self._attempts.read()


def stream_message_repairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Log invalid messages, then repair and republish those that only have formatting errors."""
    return MessageRepairs(spark, output).report(read_message_stream(spark, data_dir))
