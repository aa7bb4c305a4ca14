"""Ingest the topic's messages as typed rows, one row per message."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from paystrata.functions.rules import category
from paystrata.operators.lookup import Lookup
from paystrata.schemas import DEAD_LETTER_SCHEMA, MESSAGE_ID_COLUMNS
from paystrata.session import run_concurrently
from paystrata.sinks.tables import AppendTable
from paystrata.sources.records import (
    VALID,
    filter_accepted,
    if_rejected,
    filter_rejected,
    to_typed_records,
)
from paystrata.sources.register import get_current_holders, read_registrations
from paystrata.sources.topic import (
    parse_message_payments,
    parse_message_records,
    read_message_stream,
)
from paystrata.streaming.job import StreamJob, cached

_LANDED_FIELDS = (
    "fecha",
    "importe",
    "nombre",
    "cuentacorriente",
    "tarjeta",
    "ciudad",
    "descripcion",
)
_LANDED_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, fecha timestamp_ntz, importe decimal(11,2),"
    " nombre string, cuentacorriente string, tarjeta string, ciudad string, descripcion string,"
    " categoria string"
)
_ENRICHED_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, cuentacorriente string, importe decimal(11,2),"
    " holder_id bigint, holder_name string, home_city string, away boolean"
)


class TypedLanding(StreamJob):
    """Appends valid payments to a typed table, and all other messages to a dead-letter table."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.payments = AppendTable(spark, f"{self.folder}/payments", _LANDED_SCHEMA)
        self.dead_letters = AppendTable(
            spark, f"{self.folder}/dead_letters", DEAD_LETTER_SCHEMA
        )

    def plan(self, messages: DataFrame) -> DataFrame:
        return to_typed_records(parse_message_records(messages)).select(
            *MESSAGE_ID_COLUMNS,
            *_LANDED_FIELDS,
            "verdict",
            "received_at",
            if_rejected("msg_value"),
        )

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        with cached(rows):
            write_valid = partial(
                self.payments.append,
                filter_accepted(rows).select("*", category()),
                batch_id,
            )
            write_rejected = partial(
                self.dead_letters.append, filter_rejected(rows), batch_id
            )
            run_concurrently(self.spark, [write_valid, write_rejected])

    def result(self) -> DataFrame:
        valid_df = self.payments.read().withColumn("verdict", lit(VALID))
        combined_df = valid_df.unionByName(
            self.dead_letters.read(), allowMissingColumns=True
        )
        return combined_df.select(
            *MESSAGE_ID_COLUMNS, "verdict", *_LANDED_FIELDS, "categoria"
        )


class HolderEnrichment(StreamJob):
    """Enriches payments with the account holder, flagging those outside the home city as ``away``.

    The holder lookup is built once, when the job is created. If it is too large to broadcast, it
    is filtered to each micro-batch's accounts to avoid shuffling the full register.
    """

    def __init__(
        self, spark: SparkSession, holders: DataFrame, folder: str | None = None
    ):
        super().__init__(spark, folder)
        self._enriched = AppendTable(spark, f"{self.folder}/payments", _ENRICHED_SCHEMA)
        holder_name = col("nombre").alias("holder_name")
        home_city = col("ciudad").alias("home_city")
        lookup_df = holders.select(
            "cuentacorriente", "holder_id", holder_name, home_city
        )
        self._holders = Lookup(lookup_df, ["cuentacorriente"])

    def plan(self, messages: DataFrame) -> DataFrame:
        payments = parse_message_payments(messages)
        return payments.select(
            *MESSAGE_ID_COLUMNS, "cuentacorriente", "importe", "ciudad"
        )

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        if self._holders.is_small:
            self._enrich(rows, self._holders, batch_id)
        else:
            with cached(rows):
                self._enrich(rows, self._holders.narrowed_to(rows), batch_id)

    def result(self) -> DataFrame:
        return self._enriched.read()

    def _enrich(self, payments: DataFrame, holders: Lookup, batch_id: int) -> None:
        enriched = holders.attach(payments, spread_by="msg_offset")
        is_away = col("ciudad") != col("home_city")
        self._enriched.append(enriched.withColumn("away", is_away), batch_id)


def stream_typed_landing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the topic as typed records, routing invalid messages to a dead-letter table."""
    return TypedLanding(spark, output).report(read_message_stream(spark, data_dir))


def stream_enrich_holders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich each streamed payment with its registered account holder."""
    holders = get_current_holders(read_registrations(spark, data_dir))
    return HolderEnrichment(spark, holders, output).report(
        read_message_stream(spark, data_dir)
    )
