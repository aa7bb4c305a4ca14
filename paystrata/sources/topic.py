"""The payment topic, as rows of ``msg_partition``, ``msg_offset``, ``received_at``, ``msg_value``.

A topic is backed by either Kafka or Parquet files with these columns.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paystrata.filesystem import glob_paths
from paystrata.functions.times import instant_to_ntz
from paystrata.schemas import TABLE_SCHEMAS
from paystrata.session import get_setting
from paystrata.sources.records import parse_records, to_typed_payments
from paystrata.sources.tables import read_table, table_path

MESSAGE_SCHEMA = TABLE_SCHEMAS["payment_messages"]

_KAFKA_TOPIC_NAME = re.compile(r"[A-Za-z0-9._-]+")
_KAFKA_CLIENT_CONFIG_PREFIX = "spark.paystrata.kafka.client."

# By default Spark skips files more than a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "36500d"


def is_kafka_topic(location: str) -> bool:
    """Return whether ``location`` is a Kafka topic name. Anything containing a slash is a path."""
    return _KAFKA_TOPIC_NAME.fullmatch(location) is not None


def subscribe(
    spark: SparkSession, location: str, *, in_offset_order: bool = False
) -> DataFrame:
    """Read a Kafka topic or a message folder as a stream, from its earliest message.

    Kafka delivers each partition in order. Files have no ordering guarantee, so with
    ``in_offset_order`` each micro-batch reads all available files.
    """
    if is_kafka_topic(location):
        reader = spark.readStream.format("kafka").options(
            **kafka_options(spark, location)
        )
        return messages_from_kafka(reader.load())
    if not glob_paths(spark, location):
        raise FileNotFoundError(f"there is no topic at {location}")
    # The file stream source accepts a single file only if its path is a glob pattern.
    pattern = re.sub(r"\.parquet$", "[.]parquet", location)
    rate_limit_options = (
        {}
        if in_offset_order
        else {"maxBytesPerTrigger": _batch_limit(spark, "maxBytesPerCore")}
    )
    return (
        spark.readStream.schema(MESSAGE_SCHEMA)
        .options(**rate_limit_options)
        .option("maxFileAge", _UNLIMITED_FILE_AGE)
        .option("recursiveFileLookup", "true")
        .parquet(pattern)
    )


def kafka_client_options(spark: SparkSession) -> dict[str, str]:
    """Return the bootstrap servers and any extra Kafka client options, such as authentication."""
    extra_options = {
        f"kafka.{key.removeprefix(_KAFKA_CLIENT_CONFIG_PREFIX)}": value
        for key, value in spark.conf.getAll.items()
        if key.startswith(_KAFKA_CLIENT_CONFIG_PREFIX)
    }
    return {
        "kafka.bootstrap.servers": get_setting(spark, "kafka.bootstrapServers"),
        **extra_options,
    }


def kafka_options(spark: SparkSession, topic: str) -> dict[str, str]:
    """Return the options for reading ``topic`` with Spark's Kafka connector."""
    return {
        **kafka_client_options(spark),
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": _batch_limit(spark, "maxMessagesPerCore"),
        # Partitions may be skewed; this splits a partition's offset range across several tasks.
        "minPartitions": str(spark.sparkContext.defaultParallelism),
    }


def messages_from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to the message schema, with ``received_at`` in UTC."""
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("bigint").alias("msg_partition"),
        instant_to_ntz(col("timestamp")).alias("received_at"),
        col("value").cast("string").alias("msg_value"),
    )


def read_message_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages in ``data_dir`` as a batch DataFrame."""
    return read_table(spark, data_dir, "payment_messages")


def read_message_stream(
    spark: SparkSession, data_dir: str, **options: bool
) -> DataFrame:
    """Read the messages in ``data_dir`` as a stream, forwarding ``options`` to ``subscribe``."""
    return subscribe(spark, table_path(data_dir, "payment_messages"), **options)


def parse_message_records(messages: DataFrame) -> DataFrame:
    """Parse each message into a raw record with a validation ``verdict``."""
    return parse_records(messages, "msg_value")


def parse_message_payments(messages: DataFrame, *, trim: bool = True) -> DataFrame:
    """Parse messages into typed payments, dropping invalid records."""
    return to_typed_payments(parse_message_records(messages), trim=trim)


def _batch_limit(spark: SparkSession, per_core_setting: str) -> str:
    return str(
        int(get_setting(spark, per_core_setting))
        * spark.sparkContext.defaultParallelism
    )
