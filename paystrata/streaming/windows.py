"""Streaming aggregations over time windows.

A watermark drops late data, and which records count as late depends on how the topic is read.
Jobs that must count every message therefore avoid watermarks: each micro-batch adds its partial
aggregates to a ``RollupTable``, so no state accumulates in memory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from paystrata.functions import times
from paystrata.functions.amounts import TOTAL_TYPE, sum_columns, sum_amount_where
from paystrata.functions.rules import is_late
from paystrata.schemas import MESSAGE_ID_COLUMNS
from paystrata.session import run_concurrently
from paystrata.sinks.tables import AppendTable, RollupTable
from paystrata.sources.records import filter_has_account
from paystrata.sources.topic import (
    MESSAGE_SCHEMA,
    parse_message_payments,
    read_message_stream,
)
from paystrata.streaming.job import StreamJob, cached

_HOURLY_SCHEMA = f"window_start timestamp_ntz, ciudad string, n bigint, total {TOTAL_TYPE}, n_late bigint"
_DAILY_SCHEMA = f"cuentacorriente string, pay_day date, n bigint, total {TOTAL_TYPE}"


class HourlyCityWindows(StreamJob):
    """Totals per city and event-time hour. Late payments are counted and stored separately."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._windows = RollupTable(
            spark, f"{self.folder}/windows", _HOURLY_SCHEMA, self._add_up
        )
        self.late_messages = AppendTable(
            spark, f"{self.folder}/late_messages", MESSAGE_SCHEMA
        )

    def plan(self, messages: DataFrame) -> DataFrame:
        return parse_message_payments(messages).select(
            times.period_start(col("fecha"), times.HOUR).alias("window_start"),
            "ciudad",
            "importe",
            is_late().alias("is_late"),
            *MESSAGE_ID_COLUMNS,
            "received_at",
            when(is_late(), col("msg_value")).alias("msg_value"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        late = col("is_late")
        with cached(batch_df):
            window_totals = batch_df.groupBy("window_start", "ciudad").agg(
                count_if(~late).alias("n"),
                sum_amount_where(~late).alias("total"),
                count_if(late).alias("n_late"),
            )
            append_late = partial(
                self.late_messages.append, batch_df.where(late), batch_id
            )
            run_concurrently(
                self.spark,
                [partial(self._windows.add, window_totals, batch_id), append_late],
            )

    def result(self) -> DataFrame:
        return self._windows.read()

    @staticmethod
    def _add_up(partials: DataFrame) -> DataFrame:
        return partials.groupBy("window_start", "ciudad").agg(
            *sum_columns("n", "total", "n_late")
        )


class SlidingAccountWindows(StreamJob):
    """Payment totals per account over multi-day sliding windows, one starting every midnight.

    Only daily totals are stored and shuffled. They are expanded into windows at read time.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, days: int = 10):
        super().__init__(spark, folder)
        self._daily = RollupTable(
            spark, f"{self.folder}/daily", _DAILY_SCHEMA, self._add_up
        )
        self._days = days

    def plan(self, messages: DataFrame) -> DataFrame:
        payments = filter_has_account(parse_message_payments(messages))
        return payments.select("cuentacorriente", times.pay_day(), "importe")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._daily.add(
            batch_df.withColumns({"n": lit(1), "total": col("importe")}), batch_id
        )

    def result(self) -> DataFrame:
        window = F.window(
            col("pay_day").cast("timestamp_ntz"), f"{self._days} days", "1 day"
        )
        start = col("window.start")
        end = col("window.end")
        # Each account has at most one row per calendar day, so its rows fit in a single task.
        return (
            self._daily.read()
            .repartition("cuentacorriente")
            .groupBy("cuentacorriente", window)
            .agg(*sum_columns("n", "total"))
            .withColumns({"window_start": start, "window_end": end})
            .select("cuentacorriente", "window_start", "window_end", "n", "total")
        )

    @staticmethod
    def _add_up(partials: DataFrame) -> DataFrame:
        return partials.groupBy("cuentacorriente", "pay_day").agg(
            *sum_columns("n", "total")
        )


def stream_hourly_city_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sum streamed payments per city and hour, storing those over an hour late separately."""
    return HourlyCityWindows(spark, output).report(read_message_stream(spark, data_dir))


def stream_sliding_ten_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain payment totals per account over ten-day windows that slide by one day."""
    return SlidingAccountWindows(spark, output).report(
        read_message_stream(spark, data_dir)
    )
