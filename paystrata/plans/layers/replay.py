"""Replay archived payments through the speed layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, pmod, xxhash64

from paystrata.functions import fields
from paystrata.functions.csv_line import join_line
from paystrata.functions.times import MINUTE, interval_literal
from paystrata.schemas import RECORD_FIELDS
from paystrata.session import get_setting
from paystrata.sinks.tables import AppendTable
from paystrata.sinks.topics import KafkaTopicSink
from paystrata.sources.archive import read_archive_records
from paystrata.sources.topic import MESSAGE_SCHEMA, is_kafka_topic
from paystrata.workspace import resumable_folder_path, unique_folder_path

REPLAY_PARTITIONS = 16


def to_messages(records: DataFrame, n_partitions: int = REPLAY_PARTITIONS) -> DataFrame:
    """Serialize each valid record as a CSV message with a normalized timestamp and amount.

    The offset is the payment ID. Its hash determines the partition and the arrival second within
    the minute of the payment. Line breaks in fields are preserved and quoted; the streaming jobs
    reject such messages.
    """
    paid_at = fields.parse_timestamp(col("fecha"))
    csv_fields = {name: col(name) for name in RECORD_FIELDS} | {
        "fecha": fields.format_timestamp(paid_at),
        "importe": fields.parse_amount(col("importe")).cast("string"),
    }
    hash_bucket = pmod(xxhash64("payment_id"), lit(MINUTE * n_partitions))
    return records.where(fields.is_valid_payment()).select(
        col("payment_id").alias("msg_offset"),
        floor(hash_bucket / MINUTE).alias("msg_partition"),
        (paid_at + interval_literal(1) * (hash_bucket % MINUTE)).alias("received_at"),
        join_line(list(csv_fields.values())).alias("msg_value"),
    )


def replay_to_folder(messages: DataFrame, folder: str) -> AppendTable:
    """Append messages to a folder that streaming jobs can read, skipping existing offsets."""
    topic = AppendTable(messages.sparkSession, folder, MESSAGE_SCHEMA)
    if batch_id := topic.batches.next_number():
        messages = messages.join(topic.read().hint("merge"), "msg_offset", "left_anti")
    topic.append(messages, batch_id)
    return topic


def replay_to_kafka(messages: DataFrame, name: str) -> AppendTable:
    """Publish unsent messages to a Kafka topic through an outbox table."""
    spark = messages.sparkSession
    state_dir = resumable_folder_path(
        spark, "replay", get_setting(spark, "kafka.bootstrapServers"), name
    )
    outbox = replay_to_folder(messages, f"{state_dir}/outbox")
    sink = KafkaTopicSink(spark, name, f"{state_dir}/receipts")
    for batch_id in range(sink.batches.next_number(), outbox.batches.next_number()):
        sink.publish(
            outbox.batch(batch_id).select(col("msg_value").alias("value")), batch_id
        )
    return outbox


def archive_replay_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the archive to a Kafka topic or a folder that the streaming jobs can read.

    Rerunning with the same output publishes only new payments.
    """
    output = output or unique_folder_path(spark, "replay")
    replay_fn = replay_to_kafka if is_kafka_topic(output) else replay_to_folder
    published = replay_fn(
        to_messages(read_archive_records(spark, data_dir)), output
    ).read()
    return published.select(col("msg_offset").alias("payment_id"), "msg_value")
