"""Streaming deduplication jobs that emit each key only on its first occurrence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, first, isnull, sha2, unhex

from paystrata.operators.metrics import rent_payments
from paystrata.schemas import MESSAGE_ID_COLUMNS
from paystrata.sinks.tables import AppendTable, conform_to_schema
from paystrata.sinks.topics import RecordSink, encode, open_topic
from paystrata.sources.topic import parse_message_payments, read_message_stream
from paystrata.streaming.job import StreamJob, cached, consume

_DEDUPLICATED_SCHEMA = (
    "msg_value string, fecha timestamp_ntz, importe decimal(11,2), cuentacorriente string,"
    " msg_partition bigint, msg_offset bigint"
)
_NEW_RENTER_SCHEMA = (
    "cuentacorriente string, nombre string, msg_partition bigint, msg_offset bigint"
)


def deduplicate_stream(messages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each key once, with the ID of a message that contains it. Requires update mode.

    ``dropDuplicates`` would send all duplicates of a key to one task; an aggregation combines them
    before the shuffle. A key is new if its first and last occurrence are in the same micro-batch.
    Duplicates can arrive arbitrarily late, so there is no watermark and state is never evicted.
    """
    return (
        messages.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(
            *[first(name).alias(name) for name in MESSAGE_ID_COLUMNS],
            (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"),
        )
        .where("_is_new")
        .drop("_is_new")
    )


class ResendFilter(StreamJob):
    """Appends valid payments to a table, deduplicated by exact message payload.

    State holds a SHA-256 digest per payment instead of the payload, and excludes invalid messages.
    """

    output_mode = "update"
    has_growing_state = True

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._payments = AppendTable(
            spark, f"{self.folder}/payments", _DEDUPLICATED_SCHEMA
        )

    def plan(self, messages: DataFrame) -> DataFrame:
        """Union valid payments with ID-only rows (null ``msg_value``) marking first occurrences."""
        payments = conform_to_schema(
            parse_message_payments(messages), _DEDUPLICATED_SCHEMA
        )
        digests = payments.select(
            *MESSAGE_ID_COLUMNS, unhex(sha2("msg_value", 256)).alias("digest")
        )
        first_seen_ids = deduplicate_stream(digests, ["digest"]).drop("digest")
        return payments.unionByName(first_seen_ids, allowMissingColumns=True)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        with cached(rows):
            first_seen_ids = rows.where(isnull("msg_value")).hint("merge")
            new_df = rows.dropna(subset="msg_value").join(
                first_seen_ids, list(MESSAGE_ID_COLUMNS), "left_semi"
            )
            self._payments.append(new_df, batch_id)

    def result(self) -> DataFrame:
        return self._payments.read()


class NewRenters(StreamJob):
    """Publishes each (account, name) pair once, on its first rent payment."""

    output_mode = "update"
    has_growing_state = True

    def __init__(
        self, spark: SparkSession, folder: str | None = None, topic: str | None = None
    ):
        super().__init__(spark, folder)
        topic = topic or f"{self.folder}/announcements"
        self._topic = open_topic(spark, topic, f"{self.folder}/receipts")

    def publishes_to(self) -> list[RecordSink]:
        return [self._topic]

    def plan(self, messages: DataFrame) -> DataFrame:
        rent_df = rent_payments(parse_message_payments(messages))
        return deduplicate_stream(rent_df, ["cuentacorriente", "nombre"])

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        if not self._topic.publish(
            encode(conform_to_schema(rows, _NEW_RENTER_SCHEMA)), batch_id
        ):
            consume(rows)

    def result(self) -> DataFrame:
        return self._topic.decoded(_NEW_RENTER_SCHEMA)


def stream_drop_resends(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the payment stream by dropping messages resent by gateways."""
    return ResendFilter(spark, output).report(read_message_stream(spark, data_dir))


def stream_new_renters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each client on their first rent payment in the stream."""
    return NewRenters(spark, output).report(read_message_stream(spark, data_dir))
