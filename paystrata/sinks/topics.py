"""Sinks for text records: Kafka topics, folder-backed topics, and series of text folders.

Records are rows with a string ``value`` and an optional ``record_id`` that is unique within
their batch. Ranked records also have a ``ranking`` name and a ``rank``.
"""

from collections.abc import Iterator, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    inline,
    lit,
    md5,
    struct,
    to_json,
    zeroifnull,
)

from paystrata.session import get_setting
from paystrata.sinks.folders import FolderSeries
from paystrata.sinks.tables import empty_dataframe
from paystrata.sources.topic import is_kafka_topic, kafka_client_options
from paystrata.workspace import materialize

_ID_HEADER = "record-id"


class RecordSink(Protocol):
    """Interface for sinks that publish records in batches."""

    batches: FolderSeries

    def publish(self, records: DataFrame, batch_id: int) -> bool:
        """Publish a batch of records. Return False if the batch was already published."""

    def records(self) -> DataFrame:
        """Return the ``value`` of every published record."""

    def decoded(self, schema: str) -> DataFrame:
        """Deserialize all published records into the rows originally passed to ``encode``."""


def encode(
    df: DataFrame,
    id_columns: Sequence[str] = ("*",),
    value: Column | None = None,
    **extra_columns: Column,
) -> DataFrame:
    """Serialize each row as a record identified by ``id_columns``, adding ``extra_columns``.

    The payload is ``value`` if given. It defaults to the row as JSON, which preserves padding,
    quotes, line breaks and nulls.
    """
    payload = _as_json("*") if value is None else value.cast("string")
    columns = {"value": payload, "record_id": _as_json(*id_columns), **extra_columns}
    return df.select([column.alias(name) for name, column in columns.items()])


def decode(records: DataFrame, schema: str) -> DataFrame:
    """Deserialize JSON records produced by ``encode`` back into rows."""
    return records.select(inline(array(from_json("value", schema))))


class TextFolderSink:
    """Writes each batch to a folder of text files, one line per record, preserving order.

    Provides exactly-once delivery.
    """

    def __init__(self, spark: SparkSession, prefix: str, suffix: str = ""):
        self._spark = spark
        self.batches = FolderSeries(spark, prefix, suffix)

    def publish(self, records: DataFrame, batch_id: int) -> bool:
        return self.batches.publish(batch_id, records.select("value").write.text)

    def records(self) -> DataFrame:
        if not self.batches.has(0):
            return empty_dataframe(self._spark, "value string")
        return self._spark.read.text(self.batches.pattern)

    def decoded(self, schema: str) -> DataFrame:
        if not self.batches.has(0):
            return empty_dataframe(self._spark, schema)
        return self._spark.read.json(self.batches.pattern, schema)


class KafkaTopicSink:
    """Writes to a Kafka topic using Spark's connector, which must be on the classpath.

    A commit marker (receipt) is written for each published batch, and batches that have one are
    skipped. The connector is not transactional, so an interrupted write can duplicate records of
    that batch. Duplicates share a ``record-id`` header, which ``records`` uses to deduplicate.

    Kafka only guarantees order within a partition, so ranked records are keyed by ranking name.
    """

    def __init__(self, spark: SparkSession, name: str, receipts_folder: str):
        self._spark = spark
        self._name = name
        self._client = kafka_client_options(spark)
        self.batches = FolderSeries(spark, f"{receipts_folder}/{name}/batch=")

    def publish(self, records: DataFrame, batch_id: int) -> bool:
        def send_and_commit(marker_path: str) -> None:
            for block in (
                _split_into_rank_blocks(records)
                if "ranking" in records.columns
                else [records]
            ):
                writer = _to_kafka_records(block, batch_id).write.format("kafka")
                writer.options(**self._client, topic=self._name).mode("append").save()
            empty_dataframe(self._spark, "value string").write.text(marker_path)

        return self.batches.publish(batch_id, send_and_commit)

    def records(self) -> DataFrame:
        reader = self._spark.read.format("kafka").options(
            **self._client, includeHeaders=True
        )
        id_headers = F.filter("headers", lambda header: header["key"] == _ID_HEADER)
        fallback_id = concat_ws("@", "partition", "offset").cast("binary")
        dedup_key = coalesce(get(id_headers, 0)["value"], fallback_id).alias("identity")
        published = reader.load(subscribe=self._name).select(
            dedup_key, col("value").cast("string")
        )
        return published.distinct().select("value")

    def decoded(self, schema: str) -> DataFrame:
        return decode(self.records(), schema)


def open_topic(spark: SparkSession, location: str, receipts_folder: str) -> RecordSink:
    """Return a Kafka sink if ``location`` is a topic name, or a folder sink if it is a path."""
    if is_kafka_topic(location):
        return KafkaTopicSink(spark, location, receipts_folder)
    return TextFolderSink(spark, f"{location.rstrip('/')}/batch=")


def open_text_series(spark: SparkSession, prefix: str) -> TextFolderSink:
    """Return a sink that writes to folders named ``<prefix>-<batch>.txt``."""
    return TextFolderSink(spark, f"{prefix}-", ".txt")


def _as_json(*columns: str) -> Column:
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def _split_into_rank_blocks(records: DataFrame) -> Iterator[DataFrame]:
    """Yield blocks of consecutive ranks to send sequentially, so each ranking arrives in order.

    Within a block, each ranking is sent by a single task, so the block size limits how much of
    a long ranking one task handles.
    """
    block_size = int(get_setting(records.sparkSession, "kafka.ranksPerSend"))
    records = materialize(records)
    (max_rank,) = records.agg(zeroifnull(F.max("rank"))).first()
    for start_rank in range(1, max_rank + 1, block_size):
        block = records.where(
            col("rank").between(start_rank, start_rank + block_size - 1)
        )
        yield block.repartition("ranking").sortWithinPartitions("ranking", "rank")


def _to_kafka_records(records: DataFrame, batch_id: int) -> DataFrame:
    columns = [col("value")]
    if "ranking" in records.columns:
        columns.append(col("ranking").cast("string").alias("key"))
    if "record_id" in records.columns:
        dedup_key = concat(lit(f"{batch_id}:"), md5("record_id")).cast("binary")
        header = struct(lit(_ID_HEADER).alias("key"), dedup_key.alias("value"))
        columns.append(array(header).alias("headers"))
    return records.select(columns)
