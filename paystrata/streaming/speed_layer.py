"""End-to-end speed layer: reads one topic and writes five topics and two text series."""

import sys
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paystrata.functions.amounts import cast_decimals_to_double
from paystrata.operators.stacking import union_with_label
from paystrata.schemas import DEAD_LETTER_SCHEMA, MESSAGE_ID_COLUMNS
from paystrata.session import build_session, run_concurrently, get_setting
from paystrata.sinks.tables import AppendTable, empty_dataframe
from paystrata.sinks.topics import RecordSink, open_topic, open_text_series
from paystrata.sources.records import (
    filter_accepted,
    if_rejected,
    filter_rejected,
    to_typed_records,
)
from paystrata.sources.topic import (
    parse_message_records,
    read_message_stream,
    subscribe,
)
from paystrata.streaming.feeds import (
    FEEDS,
    MicroBatch,
    WindowFeed,
    WindowSizes,
    batch_start,
)
from paystrata.streaming.job import StreamJob, cached
from paystrata.terms import DEFAULT_BUSINESS_RULES, Terms
from paystrata.workspace import resumable_folder_path

USAGE = (
    "usage: paystrata speed INPUT_TOPIC CITY_COUNTS_TOPIC LARGE_PAYMENTS_TOPIC"
    " CLIENT_CITY_COUNTS_TOPIC LEISURE_TOPIC RECENT_TOPIC COMMISSION_PREFIX RENT_PREFIX"
)

# Tasks written as a series of text directories; all other tasks publish to topics.
SERIES_TASKS = (6, 7)

_INPUT_FIELDS = (
    "fecha",
    "importe",
    "tarjeta",
    "nombre",
    "ciudad",
    "cuentacorriente",
    "descripcion",
)

_OVERVIEW_SCHEMA = (
    "task int, batch_start timestamp_ntz, msg_partition bigint, msg_offset bigint, nombre string,"
    " ciudad string, tarjeta string, fecha timestamp_ntz, n bigint, amount decimal(30,6)"
)
_OVERVIEW_COLUMNS = {
    1: ("batch_start", "ciudad", "n"),
    2: ("batch_start", *MESSAGE_ID_COLUMNS, "nombre", "importe AS amount"),
    3: ("batch_start", "nombre", "ciudad", "n"),
    4: ("batch_start", *MESSAGE_ID_COLUMNS),
    5: ("batch_start", *MESSAGE_ID_COLUMNS, "fecha"),
    6: ("batch_start", "tarjeta", "commission AS amount"),
    7: ("batch_start", *MESSAGE_ID_COLUMNS, "nombre"),
}


class SpeedLayer(StreamJob):
    """Reads and parses each micro-batch once and publishes the results of the selected tasks.

    ``outputs`` maps each task to run to its topic or file prefix; None uses a path in the job's
    directory. Strings are not trimmed, and invalid messages go to ``dead_letters``. Records are
    JSON, or just the count, amount, ID, time or name if ``values_only`` is set. The first
    ``preview_rows`` client records of every micro-batch are printed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        outputs: Mapping[int, str | None] | None = None,
        *,
        terms: Terms = DEFAULT_BUSINESS_RULES,
        values_only: bool = False,
        preview_rows: int = 0,
    ):
        super().__init__(spark, folder)
        outputs = outputs or dict.fromkeys(FEEDS)
        self.feeds = {task: FEEDS[task].on(terms) for task in outputs}
        self.sinks = {
            task: self._open(task, location) for task, location in outputs.items()
        }
        self.dead_letters = AppendTable(
            spark, f"{self.folder}/dead_letters", DEAD_LETTER_SCHEMA
        )
        self._sizes = WindowSizes(spark, f"{self.folder}/history/sizes")
        self._histories = {
            task: feed.history(spark, f"{self.folder}/history/task{task}")
            for task, feed in self.feeds.items()
            if isinstance(feed, WindowFeed)
        }
        self._values_only = values_only
        self._preview_rows = preview_rows

    def publishes_to(self) -> list[RecordSink]:
        return list(self.sinks.values())

    def plan(self, messages: DataFrame) -> DataFrame:
        records = to_typed_records(parse_message_records(messages), trim=False)
        validation_columns = ("verdict", "received_at", if_rejected("msg_value"))
        return records.select(
            *MESSAGE_ID_COLUMNS, batch_start(), *_INPUT_FIELDS, *validation_columns
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            payments = filter_accepted(batch_df)
            micro_batch = MicroBatch(batch_id, payments)
            if self._histories:
                micro_batch = self._sizes.describe(
                    payments, batch_id, looks_back=not self._values_only
                )
            steps = [partial(self._publish, task, micro_batch) for task in self.feeds]
            if self._histories and not self._values_only:
                steps += [
                    partial(self._remember, task, micro_batch)
                    for task in self._histories
                ]
                steps.append(partial(self._sizes.remember, micro_batch))
            steps.append(
                partial(self.dead_letters.append, filter_rejected(batch_df), batch_id)
            )
            run_concurrently(self.spark, steps)
            if self._preview_rows:
                client_columns = [
                    "nombre",
                    "cuentacorriente",
                    "0D AS balance",
                    "tarjeta",
                    "ciudad",
                ]
                payments.selectExpr(*MESSAGE_ID_COLUMNS, *client_columns).show(
                    self._preview_rows
                )

    def published(self, task: int) -> DataFrame:
        """Return the current result of a task, decoded from its JSON records."""
        return self.feeds[task].current(self.sinks[task])

    def result(self) -> DataFrame:
        """Union all task results, with nulls in the columns that do not apply to a task."""
        task_dfs = {
            task: self.published(task).selectExpr(*_OVERVIEW_COLUMNS[task])
            for task in self.sinks
        }
        empty_df = empty_dataframe(self.spark, _OVERVIEW_SCHEMA)
        return empty_df.unionByName(
            union_with_label(task_dfs, "task"), allowMissingColumns=True
        )

    def _open(self, task: int, location: str | None) -> RecordSink:
        location = location or f"{self.folder}/outputs/task{task}"
        if task in SERIES_TASKS:
            return open_text_series(self.spark, location)
        return open_topic(self.spark, location, f"{self.folder}/receipts/task{task}")

    def _publish(self, task: int, batch: MicroBatch) -> None:
        records = self.feeds[task].records(
            batch, self._histories.get(task), bare=self._values_only
        )
        self.sinks[task].publish(records, batch.number)

    def _remember(self, task: int, batch: MicroBatch) -> None:
        self._histories[task].add(self.feeds[task].own_totals(batch), batch.number)


def speed_layer_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full speed layer on the input topic and return the union of its seven outputs."""
    return SpeedLayer(spark, output).report(read_message_stream(spark, data_dir))


def stream_city_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish cities ranked by payment count for each five-second window."""
    return _run_task(spark, data_dir, output, 1)


def stream_large_payments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each payment above 5000, with its client, as it arrives."""
    return _run_task(spark, data_dir, output, 2).select(
        *MESSAGE_ID_COLUMNS, "nombre", "importe"
    )


def stream_client_city_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish (client, city) pairs ranked by payment count for each five-second window."""
    return _run_task(spark, data_dir, output, 3)


def stream_leisure_payments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each leisure payment as it arrives."""
    return _run_task(spark, data_dir, output, 4).select(
        *MESSAGE_ID_COLUMNS, "descripcion", "categoria"
    )


def stream_recent_payments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each payment made after the cutoff as it arrives."""
    return _run_task(spark, data_dir, output, 5).select(
        *MESSAGE_ID_COLUMNS, "nombre", "fecha"
    )


def stream_card_commission(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each card company's commission per five-second window to text directories."""
    return _run_task(spark, data_dir, output, 6)


def stream_rent_payers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the payer's name to text directories as each rent payment arrives."""
    return _run_task(spark, data_dir, output, 7).select(
        *MESSAGE_ID_COLUMNS, "batch_start", "nombre"
    )


def main(arguments: Sequence[str]) -> int:
    """Run the speed layer with an input topic, five output topics and two file prefixes.

    Resumes from its checkpoint when restarted with the same arguments and ``spark.checkpoint.dir``.
    """
    if len(arguments) != 1 + len(FEEDS):
        print(USAGE, file=sys.stderr)
        return 2
    source, *outputs = arguments
    spark = build_session("paystrata speed layer")
    layer = SpeedLayer(
        spark,
        resumable_folder_path(spark, "speed-layer", *arguments),
        dict(zip(FEEDS, outputs)),
        terms=Terms.from_settings(spark),
        values_only=get_setting(spark, "valuesOnly") == "true",
        preview_rows=int(get_setting(spark, "previewRows")),
    )
    print(f"Progress and dead letters: {layer.folder}")
    keep_running = get_setting(spark, "keepRunning") == "true"
    layer.start(subscribe(spark, source), keep_running=keep_running).awaitTermination()
    return 0


def _run_task(
    spark: SparkSession, data_dir: str, output: str | None, task: int
) -> DataFrame:
    layer = SpeedLayer(spark, output, {task: None})
    layer.catch_up(read_message_stream(spark, data_dir))
    return cast_decimals_to_double(layer.published(task))
