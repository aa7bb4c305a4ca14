"""Create a client record with a sequential id for every streamed payment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from paystrata.operators.numbering import dense_row_id
from paystrata.schemas import CLIENT_SCHEMA, MESSAGE_ID_COLUMNS
from paystrata.session import get_setting
from paystrata.sinks.tables import AppendTable, SnapshotTable
from paystrata.sources.topic import parse_message_payments, read_message_stream
from paystrata.streaming.job import StreamJob, cached

_RECORD_SCHEMA = f"msg_partition bigint, msg_offset bigint, {CLIENT_SCHEMA}"


class ClientRecords(StreamJob):
    """Stores a client record per payment, with sequential ids from 1, and prints a preview.

    Each micro-batch assigns ids in partition and offset order, continuing from the previous
    batch's last id. That id is persisted with each batch, so ids stay stable and gap-free across
    restarts. Text fields are not trimmed. Messages carry no balance, so it is set to 0.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._records = AppendTable(spark, f"{self.folder}/clients", _RECORD_SCHEMA)
        self._last_ids = SnapshotTable(spark, f"{self.folder}/last_id", "id bigint")
        self._preview_rows = int(get_setting(spark, "previewRows"))

    def plan(self, messages: DataFrame) -> DataFrame:
        payments = parse_message_payments(messages, trim=False)
        return payments.select(
            *MESSAGE_ID_COLUMNS, "nombre", "cuentacorriente", "tarjeta", "ciudad"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        (last_id,) = self._last_ids.read(batch_id - 1).first() or [0]
        with cached(batch_df):
            numbered = dense_row_id(batch_df, MESSAGE_ID_COLUMNS, "id")
            new_records = numbered.withColumns(
                {"id": col("id") + last_id, "balance": lit(0)}
            )
            self._records.append(new_records, batch_id)
        records = self._records.batch(batch_id).drop(*MESSAGE_ID_COLUMNS)
        self._last_ids.write(records.agg((count("*") + last_id).alias("id")), batch_id)
        if self._preview_rows:
            preview = records.where(col("id") <= last_id + self._preview_rows)
            preview.orderBy("id").show(self._preview_rows)

    def result(self) -> DataFrame:
        return self._records.read()


def stream_client_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert streamed payments to numbered client records, printing ten per batch by default."""
    messages = read_message_stream(spark, data_dir, in_offset_order=True)
    return ClientRecords(spark, output).report(messages)
