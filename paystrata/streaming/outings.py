"""Sessionize each account's payments into sessions ("outings") separated by an inactivity gap.

Spark's session windows need a watermark and process each account in one task. Here a session is a
time range with totals, and sessions can merge in any order. Each micro-batch builds its own
sessions, which merge with the stored ones, so a late payment can still bridge two sessions.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from paystrata.functions.amounts import TOTAL_TYPE, sum_columns
from paystrata.functions.rules import is_leisure
from paystrata.functions.times import MINUTE, interval_literal, period_number
from paystrata.sinks.tables import RollupTable
from paystrata.sources.records import filter_has_account
from paystrata.sources.topic import parse_message_payments, read_message_stream
from paystrata.streaming.job import StreamJob

SESSION_GAP_SECONDS = 30 * MINUTE

_SESSION_SCHEMA = (
    "cuentacorriente string, first_fecha timestamp_ntz, last_fecha timestamp_ntz, n bigint,"
    f" n_leisure bigint, total {TOTAL_TYPE}"
)


def merge_outings(
    outings: DataFrame, pause_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge each account's sessions that are at most ``pause_seconds`` apart."""
    # Sessions that start in the same gap-sized time bucket always merge. Pre-aggregating them
    # limits the window function to one row per bucket, however many payments the account has.
    bucket = period_number(col("first_fecha"), pause_seconds).alias("slot")
    bucketed_df = outings.groupBy("cuentacorriente", bucket).agg(
        *_session_merge_aggregates()
    )
    account_window = Window.partitionBy("cuentacorriente").orderBy("slot")
    previous_end = F.max("last_fecha").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_id = count_if("after_pause").over(
        account_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed_df.withColumn(
            "after_pause",
            col("first_fecha") - previous_end > interval_literal(pause_seconds),
        )
        .withColumn("outing_no", session_id)
        .groupBy("cuentacorriente", "outing_no")
        .agg(*_session_merge_aggregates())
        .drop("outing_no")
    )


def _session_merge_aggregates() -> list[Column]:
    time_bounds = [
        F.min("first_fecha").alias("first_fecha"),
        F.max("last_fecha").alias("last_fecha"),
    ]
    return [*time_bounds, *sum_columns("n", "n_leisure", "total")]


class AccountSessions(StreamJob):
    """Maintains each account's sessions, including those that are still open."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        pause_seconds: int = SESSION_GAP_SECONDS,
    ):
        super().__init__(spark, folder)
        merge = partial(merge_outings, pause_seconds=pause_seconds)
        self._outings = RollupTable(
            spark, f"{self.folder}/outings", _SESSION_SCHEMA, merge
        )

    def plan(self, messages: DataFrame) -> DataFrame:
        return filter_has_account(parse_message_payments(messages)).select(
            "cuentacorriente",
            col("fecha").alias("first_fecha"),
            col("fecha").alias("last_fecha"),
            lit(1).alias("n"),
            is_leisure().cast("int").alias("n_leisure"),
            col("importe").alias("total"),
        )

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        self._outings.add(rows, batch_id)

    def result(self) -> DataFrame:
        return self._outings.read()


def stream_account_outings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group each account's streamed payments into sessions, split by gaps of over 30 minutes."""
    return AccountSessions(spark, output).report(read_message_stream(spark, data_dir))
