"""Alerts on large payments made while the same account was paying in another city.

A *witness* of a large payment is a payment from the same account in another city within the
trailing hour. A stream self-join would produce every such pair. Instead, the witness count is the
account's payment count for that hour minus its count in the same city, both computed from
per-minute counts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from paystrata.functions.amounts import sum_columns
from paystrata.functions.rules import is_large
from paystrata.functions.times import HOUR, period_number
from paystrata.operators.lookup import Lookup
from paystrata.operators.trailing import trailing_sums
from paystrata.schemas import MESSAGE_ID_COLUMNS
from paystrata.session import run_concurrently
from paystrata.sinks.tables import conform_to_schema
from paystrata.sinks.topics import RecordSink, encode, open_topic
from paystrata.sources.records import filter_has_account
from paystrata.sources.topic import parse_message_payments, read_message_stream
from paystrata.streaming.history import PartialResultStore, get_hourly_time_ranges
from paystrata.streaming.job import StreamJob, cached
from paystrata.workspace import materialize

_ACCOUNT_CITY_TIME_KEYS = ["cuentacorriente", "ciudad", "fecha"]
_COUNT_SCHEMA = "cuentacorriente string, ciudad string, fecha timestamp_ntz, n bigint"
_PAYMENT_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, cuentacorriente string, ciudad string,"
    " importe decimal(11,2)"
)
_ALERT_SCHEMA = f"{_PAYMENT_SCHEMA}, n_witnesses bigint"


def witness_counts(counts: DataFrame) -> DataFrame:
    """Count total and new witnesses per account, city and minute, omitting rows with none.

    ``counts`` holds the payment count ``n`` per account, city and minute, of which ``n_new``
    are new.
    """
    measures = ["n", "n_new"]
    city_totals = trailing_sums(
        counts, ["cuentacorriente", "ciudad"], "fecha", 60, measures
    )
    account_totals = trailing_sums(counts, ["cuentacorriente"], "fecha", 60, measures)
    account_totals = account_totals.withColumnsRenamed(
        {"n": "n_anywhere", "n_new": "n_new_anywhere"}
    )
    return (
        city_totals.join(account_totals, ["cuentacorriente", "fecha"])
        .select(
            *_ACCOUNT_CITY_TIME_KEYS,
            (col("n_anywhere") - col("n")).alias("n_witnesses"),
            (col("n_new_anywhere") - col("n_new")).alias("n_new_witnesses"),
        )
        .where(col("n_witnesses") > 0)
    )


class ElsewhereAlerts(StreamJob):
    """Publishes an alert when a large payment gets its first witness, and again when it gets more.

    Either can arrive arbitrarily late, so both are stored by event time. Each micro-batch looks
    up state only for its own accounts, within an hour of its own payments.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, topic: str | None = None
    ):
        super().__init__(spark, folder)
        self.topic = open_topic(
            spark, topic or f"{self.folder}/alerts", f"{self.folder}/receipts"
        )
        self._counts = PartialResultStore(
            spark, f"{self.folder}/counts", _COUNT_SCHEMA, "fecha", _add_up
        )
        large_payment_schema = f"{_PAYMENT_SCHEMA}, fecha timestamp_ntz"
        self._large = PartialResultStore(
            spark, f"{self.folder}/large", large_payment_schema, "fecha"
        )

    def publishes_to(self) -> list[RecordSink]:
        return [self.topic]

    def plan(self, messages: DataFrame) -> DataFrame:
        payments = filter_has_account(parse_message_payments(messages)).where(
            col("ciudad").isNotNull()
        )
        return payments.select(*MESSAGE_ID_COLUMNS, *_ACCOUNT_CITY_TIME_KEYS, "importe")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            counts = batch_df.select(*_ACCOUNT_CITY_TIME_KEYS, lit(1).alias("n"))
            large_payments = batch_df.where(is_large())
            write_tasks = [
                lambda: self._counts.add(counts, batch_id),
                lambda: self._large.add(large_payments, batch_id),
                lambda: self.topic.publish(
                    encode(self._alerts(counts, large_payments, batch_id)), batch_id
                ),
            ]
            run_concurrently(self.spark, write_tasks)

    def result(self) -> DataFrame:
        alerts = self.topic.decoded(_ALERT_SCHEMA)
        payment_columns = [name for name in alerts.columns if name != "n_witnesses"]
        return alerts.groupBy(*payment_columns).agg(
            F.max("n_witnesses").alias("n_witnesses")
        )

    def _alerts(
        self, counts: DataFrame, large_payments: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the new or stored large payments whose witness count changes in this batch."""
        counts = counts.withColumn("n_new", col("n"))
        large_payments = large_payments.withColumn("is_new", lit(True))
        if batch_id > 0:
            time_ranges = [
                time_range.widened(HOUR)
                for time_range in get_hourly_time_ranges(counts, "fecha")
            ]
            history = _filter_by_hour_offset(
                self._large.partials(batch_id - 1, time_ranges),
                counts,
                [0, 1],
                "msg_offset",
            )
            large_payments = materialize(
                large_payments.unionByName(history, allowMissingColumns=True)
            )
            history = self._counts.partials(batch_id - 1, time_ranges).withColumn(
                "n_new", lit(0)
            )
            counts = counts.unionByName(history)

        grouped_counts = _filter_by_hour_offset(
            counts, large_payments, [-1, 0], "ciudad"
        ).groupBy(*_ACCOUNT_CITY_TIME_KEYS)
        witness_totals = witness_counts(
            materialize(grouped_counts.agg(*sum_columns("n", "n_new")))
        )
        alerts = Lookup(witness_totals, _ACCOUNT_CITY_TIME_KEYS).attach(
            large_payments, spread_by="msg_offset", how="inner"
        )
        return conform_to_schema(
            alerts.where("is_new OR n_new_witnesses > 0"), _ALERT_SCHEMA
        )


def stream_large_payment_elsewhere(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on payments above 5000 whose account paid in another city in the preceding hour."""
    return ElsewhereAlerts(spark, output).report(read_message_stream(spark, data_dir))


def _add_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_ACCOUNT_CITY_TIME_KEYS).agg(*sum_columns("n"))


def _filter_by_hour_offset(
    df: DataFrame, reference_df: DataFrame, hour_offsets: list[int], spread_by: str
) -> DataFrame:
    """Semi-join on account and clock hour, shifting ``reference_df`` by each ``hour_offsets`` value."""
    hour = period_number(col("fecha"), HOUR)
    join_keys = reference_df.withColumn("step", explode(lit(hour_offsets))).select(
        "cuentacorriente", (hour + col("step")).alias("hour")
    )
    return (
        Lookup(join_keys.distinct(), ["cuentacorriente", "hour"])
        .attach(df.withColumn("hour", hour), spread_by=spread_by, how="left_semi")
        .drop("hour")
    )
