"""Final city counts per five-second arrival window, for consumers that cannot handle revisions.

Spark's built-in watermark advances after every micro-batch. When a backlog spans several batches,
it can pass on-time messages that have not been read yet and silently drop them. The watermark
here advances only after all available input has been read, and late messages are retained.
"""

import time
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from paystrata.functions.amounts import sum_columns
from paystrata.functions.times import MINUTE, period_number
from paystrata.operators.metrics import city_counts
from paystrata.schemas import MESSAGE_ID_COLUMNS
from paystrata.session import run_concurrently
from paystrata.sinks.tables import AppendTable, SnapshotTable
from paystrata.sources.topic import (
    MESSAGE_SCHEMA,
    parse_message_payments,
    read_message_stream,
)
from paystrata.streaming.feeds import batch_start
from paystrata.streaming.job import BATCH_SECONDS, StreamJob, cached

_COUNT_SCHEMA = "batch_start timestamp_ntz, ciudad string, n bigint"
# A watermark snapshot covers the micro-batches before ``next_batch`` and closes the windows that
# start before ``watermark``, which is in epoch seconds and is null until the first payment.
_WATERMARK_SCHEMA = "next_batch bigint, watermark bigint"


class FinalCityCounts(StreamJob):
    """Appends each window to ``closed`` once, after a watermark delay of ``patience`` seconds.

    Every valid payment is counted in a closed window or an open one, or is in ``late_messages``.
    Windows close in ``catch_up`` and ``keep_up``; ``start`` alone only counts.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, patience: int = MINUTE
    ):
        super().__init__(spark, folder)
        self.closed = AppendTable(spark, f"{self.folder}/closed", _COUNT_SCHEMA)
        self.late_messages = AppendTable(
            spark, f"{self.folder}/late_messages", MESSAGE_SCHEMA
        )
        self._counts = AppendTable(spark, f"{self.folder}/counts", _COUNT_SCHEMA)
        self._closings = SnapshotTable(
            spark, f"{self.folder}/closings", _WATERMARK_SCHEMA
        )
        self._left_open = SnapshotTable(
            spark, f"{self.folder}/left_open", _COUNT_SCHEMA
        )
        self._patience = patience

    def plan(self, messages: DataFrame) -> DataFrame:
        payments = parse_message_payments(messages)
        return payments.select(
            *MESSAGE_ID_COLUMNS, "received_at", "msg_value", "ciudad", batch_start()
        )

    def write_batch(self, rows: DataFrame, batch: int) -> None:
        is_late = _is_behind_watermark(
            self._closing(self._closings.batches.next_number() - 1)
        )
        with cached(rows):
            counts = city_counts(rows.where(~is_late), ["batch_start"])
            write_late = partial(self.late_messages.append, rows.where(is_late), batch)
            run_concurrently(
                self.spark, [partial(self._counts.append, counts, batch), write_late]
            )

    def catch_up(self, messages: DataFrame) -> None:
        self._carry_out_closing()
        super().catch_up(messages)
        self._decide_closing()
        self._carry_out_closing()

    def keep_up(self, messages: DataFrame) -> None:
        """Process all available messages every five seconds, until interrupted."""
        while True:
            self.catch_up(messages)
            time.sleep(-time.time() % BATCH_SECONDS)

    def open_windows(self) -> DataFrame:
        """Return the running counts for windows that are still open."""
        windows = self._open_after(self._left_open.batches.next_number() - 1)
        return windows.where(
            ~_is_behind_watermark(self._closing(self.closed.batches.next_number() - 1))
        )

    def result(self) -> DataFrame:
        closed = self.closed.read().withColumn("is_final", lit(True))
        return closed.unionByName(
            self.open_windows().withColumn("is_final", lit(False))
        )

    def _decide_closing(self) -> None:
        """Persist the new watermark before closing windows, so that retries are deterministic."""
        version = self._closings.batches.next_number()
        next_batch = self._counts.batches.next_number()
        if next_batch > self._closing(version - 1).next_batch:
            watermark = (F.max(_window_start_seconds()) - self._patience).alias(
                "watermark"
            )
            snapshot = self.open_windows().agg(
                lit(next_batch).alias("next_batch"), watermark
            )
            self._closings.write(snapshot, version)

    def _carry_out_closing(self) -> None:
        version = self._left_open.batches.next_number()
        if self._closings.batches.has(version):
            snapshot = self._closing(version)
            windows = self._open_after(version - 1, snapshot.next_batch)
            self.closed.append(windows.where(_is_behind_watermark(snapshot)), version)
            self._left_open.write(
                windows.where(~_is_behind_watermark(snapshot)), version
            )

    def _closing(self, version: int) -> Row:
        snapshot = self._closings.read(version).first() if version >= 0 else None
        return snapshot or Row(next_batch=0, watermark=None)

    def _open_after(self, version: int, next_batch: int | None = None) -> DataFrame:
        """Merge a snapshot's open-window counts with the counts from later micro-batches."""
        if next_batch is None:
            next_batch = self._counts.batches.next_number()
        new_counts = self._counts.batch(
            *range(self._closing(version).next_batch, next_batch)
        )
        all_counts = self._left_open.read(version).unionByName(new_counts)
        return all_counts.groupBy("batch_start", "ciudad").agg(*sum_columns("n"))


def stream_final_city_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count payments per city and five-second window, writing each window once it is final."""
    return FinalCityCounts(spark, output).report(read_message_stream(spark, data_dir))


def _window_start_seconds() -> Column:
    return period_number(col("batch_start"), 1)


def _is_behind_watermark(snapshot: Row) -> Column:
    return (
        lit(False)
        if snapshot.watermark is None
        else _window_start_seconds() < snapshot.watermark
    )
