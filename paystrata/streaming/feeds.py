"""The seven speed-layer metrics, defined as feeds of text records.

Totals are aggregated per *window*: a five-second tumbling window on arrival time, identified by
``batch_start``. Unlike micro-batches, windows do not depend on how the messages are read. When a
later micro-batch adds messages to a window, the whole window is republished with a higher
``revision``, which supersedes its earlier records.

A bare (value-only) record has no window or revision, so it cannot supersede another. Bare totals
are therefore per-micro-batch deltas that sum to the overall total.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, max_by
from pyspark.sql.types import StructType

from paystrata.functions.amounts import sum_columns
from paystrata.functions.fields import format_timestamp
from paystrata.functions.times import period_start
from paystrata.operators import metrics
from paystrata.operators.hot_keys import may_be_hot
from paystrata.operators.lookup import broadcast_by_row_count
from paystrata.operators.ordered import OrderedGroups, row_number
from paystrata.schemas import MESSAGE_ID_COLUMNS
from paystrata.sinks.tables import conform_to_schema
from paystrata.sinks.topics import RecordSink, encode
from paystrata.streaming.history import (
    PartialResultStore,
    TimeRange,
    get_hourly_time_ranges,
)
from paystrata.streaming.job import BATCH_SECONDS
from paystrata.terms import Terms
from paystrata.workspace import materialize


def batch_start() -> Column:
    """Return the start of the five-second window in which a message arrived."""
    return period_start(col("received_at"), BATCH_SECONDS).alias("batch_start")


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch of payments to publish, with metadata about its windows."""

    number: int
    payments: DataFrame
    # Upper bound on payments per window, including those from earlier batches.
    largest_window: int = 0
    # Time ranges of this batch's windows, and those that also have payments from earlier batches.
    spans: Sequence[TimeRange] = ()
    revised: Sequence[TimeRange] = ()

    def in_own_windows(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``batch_start`` occurs in this micro-batch."""
        max_windows = sum(
            (span.last - span.first) // BATCH_SECONDS + 1 for span in self.spans
        )
        windows = broadcast_by_row_count(
            self.payments.select("batch_start").distinct(), max_windows
        )
        return df.join(windows, "batch_start", "left_semi")


class WindowSizes:
    """Tracks the running payment count per window, looked up once for all feeds."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = "batch_start timestamp_ntz, n bigint"
        self._history = PartialResultStore(
            spark, folder, schema, "batch_start", self._add_up
        )

    def describe(
        self, payments: DataFrame, batch_id: int, *, looks_back: bool
    ) -> MicroBatch:
        """Compute a micro-batch's window metadata, including earlier batches if ``looks_back``."""
        spans, revised = (
            get_hourly_time_ranges(
                self._add_up(self._ones(payments)), "batch_start", "n"
            ),
            [],
        )
        if looks_back and batch_id > 0 and spans:
            previous_counts = self._add_up(self._history.partials(batch_id - 1, spans))
            revised = get_hourly_time_ranges(previous_counts, "batch_start", "n")
        max_window_size = sum(
            max((span.n for span in ranges), default=0) for ranges in (spans, revised)
        )
        return MicroBatch(batch_id, payments, max_window_size, spans, revised)

    def remember(self, batch: MicroBatch) -> None:
        """Add a micro-batch's payment counts to the store."""
        self._history.add(self._ones(batch.payments), batch.number)

    @staticmethod
    def _ones(payments: DataFrame) -> DataFrame:
        return payments.select("batch_start", lit(1).alias("n"))

    @staticmethod
    def _add_up(partials: DataFrame) -> DataFrame:
        return partials.groupBy("batch_start").agg(*sum_columns("n"))


@dataclass(frozen=True)
class Feed(ABC):
    """A metric, its record schema, and the expression used for value-only output."""

    metric: Callable[..., DataFrame]
    schema: str
    bare_value: Callable[[], Column]

    def on(self, rules: Terms) -> Feed:
        """Return a copy of this feed that uses the given business rules."""
        return replace(self, metric=rules.applied_to(self.metric))

    @abstractmethod
    def records(
        self, batch: MicroBatch, history: PartialResultStore | None, *, bare: bool
    ) -> DataFrame:
        """Return the records for a micro-batch, in publish order."""

    @abstractmethod
    def current(self, sink: RecordSink) -> DataFrame:
        """Reconstruct the current result from all published records."""


@dataclass(frozen=True)
class MessageFeed(Feed):
    """Publishes one record for each message that the metric selects."""

    def records(
        self, batch: MicroBatch, history: PartialResultStore | None, *, bare: bool
    ) -> DataFrame:
        records_df = conform_to_schema(self.metric(batch.payments), self.schema)
        return encode(
            records_df, MESSAGE_ID_COLUMNS, self.bare_value() if bare else None
        )

    def current(self, sink: RecordSink) -> DataFrame:
        return sink.decoded(self.schema)


@dataclass(frozen=True)
class WindowFeed(Feed):
    """Publishes the metric's ``measure``, grouped by window and ``keys``."""

    keys: tuple[str, ...]
    measure: str

    @property
    def record_schema(self) -> str:
        return self.schema

    def history(self, spark: SparkSession, folder: str) -> PartialResultStore:
        """Return the store for ``own_totals``, needed when a later micro-batch updates a window."""
        return PartialResultStore(
            spark, folder, self.schema, "batch_start", self._add_up
        )

    def own_totals(self, batch: MicroBatch) -> DataFrame:
        """Aggregate this micro-batch's payments by window, excluding earlier batches."""
        return self.metric(batch.payments, ["batch_start"])

    def records(
        self, batch: MicroBatch, history: PartialResultStore | None, *, bare: bool
    ) -> DataFrame:
        totals = self.own_totals(batch)
        if batch.revised:
            previous_totals = history.partials(batch.number - 1, batch.revised)
            totals = self._add_up(
                totals.unionByName(batch.in_own_windows(previous_totals))
            )
        records_df = conform_to_schema(
            self._arrange(totals, batch.largest_window), self.record_schema
        )
        return encode(
            records_df.withColumn("revision", lit(batch.number)),
            ["batch_start", *self.keys],
            self.bare_value() if bare else None,
            **self._sending_order(),
        )

    def current(self, sink: RecordSink) -> DataFrame:
        keys = ["batch_start", *self.keys]
        value_cols = [
            name
            for name in StructType.fromDDL(self.record_schema).names
            if name not in keys
        ]
        revisions = sink.decoded(f"{self.record_schema}, revision bigint").groupBy(
            *keys
        )
        return revisions.agg(
            *[max_by(name, "revision").alias(name) for name in value_cols]
        )

    def _arrange(self, totals: DataFrame, max_rows: int) -> DataFrame:
        """Prepare totals for publishing. Each window has at most ``max_rows`` rows."""
        return totals

    def _sending_order(self) -> dict[str, Column]:
        return {}

    def _add_up(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy("batch_start", *self.keys).agg(
            *sum_columns(self.measure)
        )


@dataclass(frozen=True)
class RankingFeed(WindowFeed):
    """Publishes each window by descending measure with ``batch_rank``; ties sort by key, nulls last."""

    @property
    def record_schema(self) -> str:
        return f"{self.schema}, batch_rank bigint"

    def _arrange(self, totals: DataFrame, max_rows: int) -> DataFrame:
        sort_keys = {"_descending": -col(self.measure)}
        for key in self.keys:
            sort_keys |= {f"_no_{key}": col(key).isNull(), key: col(key)}
        keyed_df = totals.withColumns(sort_keys)
        if may_be_hot(keyed_df.sparkSession, max_rows):
            windows = OrderedGroups.of(
                materialize(keyed_df), ["batch_start"], list(sort_keys)
            )
        else:
            windows = OrderedGroups.of_small(keyed_df, ["batch_start"], list(sort_keys))
        return windows.annotate(batch_rank=row_number()).rows_in_order

    def _sending_order(self) -> dict[str, Column]:
        return {"ranking": col("batch_start"), "rank": col("batch_rank")}


# Columns shared by all per-payment records: message ID, arrival window and amount.
_PAYMENT_SCHEMA = "msg_partition bigint, msg_offset bigint, batch_start timestamp_ntz, importe decimal(11,2)"

# Feeds keyed by task number.
FEEDS: dict[int, Feed] = {
    1: RankingFeed(
        metrics.city_counts,
        "batch_start timestamp_ntz, ciudad string, n bigint",
        lambda: col("n"),
        keys=("ciudad",),
        measure="n",
    ),
    2: MessageFeed(
        metrics.large_payments,
        f"{_PAYMENT_SCHEMA}, nombre string",
        lambda: col("importe").cast("double"),
    ),
    3: RankingFeed(
        metrics.client_city_counts,
        "batch_start timestamp_ntz, nombre string, ciudad string, n bigint",
        lambda: col("n"),
        keys=("nombre", "ciudad"),
        measure="n",
    ),
    4: MessageFeed(
        metrics.leisure_payments,
        f"{_PAYMENT_SCHEMA}, descripcion string, categoria string",
        lambda: concat_ws(":", "msg_partition", "msg_offset"),
    ),
    5: MessageFeed(
        metrics.payments_since,
        f"{_PAYMENT_SCHEMA}, nombre string, fecha timestamp_ntz",
        lambda: format_timestamp(col("fecha")),
    ),
    6: WindowFeed(
        metrics.card_commissions,
        "batch_start timestamp_ntz, tarjeta string, commission decimal(30,6)",
        lambda: col("commission").cast("double"),
        keys=("tarjeta",),
        measure="commission",
    ),
    7: MessageFeed(
        metrics.rent_payments,
        f"{_PAYMENT_SCHEMA}, nombre string",
        lambda: coalesce("nombre", lit("")),
    ),
}
