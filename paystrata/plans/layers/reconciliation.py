"""Reconcile the archive with the topic and backfill payments missing from the archive.

The layers share no ID, so payments are matched on timestamp, amount, account and card company.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, min_by, struct, when

from paystrata.functions.amounts import cast_decimals_to_double, sum_amount_where
from paystrata.functions.times import pay_day, payment_month
from paystrata.operators.ordered import OrderedGroups, group_sum, row_number
from paystrata.operators.stacking import union_with_label
from paystrata.schemas import MESSAGE_ID_COLUMNS
from paystrata.sinks.files import write_files
from paystrata.sinks.tables import AppendTable
from paystrata.sources.archive import read_archive_payments
from paystrata.sources.topic import parse_message_payments, read_message_table
from paystrata.workspace import materialize, unique_folder_path

MATCH_KEYS = ("fecha", "importe", "cuentacorriente", "tarjeta")

_ARCHIVE_SCHEMA = (
    "payment_id bigint, msg_partition bigint, msg_offset bigint, fecha timestamp_ntz, c1 string,"
    " importe decimal(11,2), tarjeta string, nombre string, ciudad string, cuentacorriente string,"
    " c7 string, latitud double, longitud double, descripcion string, pay_month date"
)


def union_layers(archive: DataFrame, topic: DataFrame) -> DataFrame:
    """Union both layers' IDs and match keys, labelled by ``side``.

    The result is materialized so that the inputs are parsed only once.
    """
    layers = {
        "archive": archive.select("payment_id", *MATCH_KEYS),
        "topic": topic.select(*MESSAGE_ID_COLUMNS, *MATCH_KEYS),
    }
    return materialize(union_with_label(layers, "side"))


def find_unmatched_payments(combined: DataFrame) -> DataFrame:
    """Return the payments from ``union_layers`` that have no match in the other layer.

    Payments with equal keys are matched one-to-one in ID order. If one layer has more duplicates,
    those with the highest IDs remain unmatched.
    """
    in_archive = col("side") == "archive"
    ranked = OrderedGroups.of(
        combined, MATCH_KEYS, ["side", "payment_id", *MESSAGE_ID_COLUMNS]
    ).annotate(
        place=row_number(),
        n_archive=group_sum(in_archive.cast("int")),
        n_topic=group_sum((~in_archive).cast("int")),
    )
    # Archive rows sort first, so topic row numbers start at n_archive + 1.
    last_matched_row = when(in_archive, col("n_topic")).otherwise(2 * col("n_archive"))
    return ranked.rows.where(col("place") > last_matched_row).select(*combined.columns)


def summarize_daily_reconciliation(
    combined: DataFrame, unmatched: DataFrame
) -> DataFrame:
    """Return the daily match count and each layer's unmatched count and amount.

    The match count is the number of topic payments minus the unmatched ones.
    """
    in_topic = col("side") == "topic"
    is_unmatched = col("part") == "left"
    archive_only = is_unmatched & ~in_topic
    topic_only = is_unmatched & in_topic
    labelled = union_with_label(
        {"topic": combined.where(in_topic), "left": unmatched}, "part"
    )
    return labelled.groupBy(pay_day()).agg(
        (count_if(~is_unmatched) - count_if(topic_only)).alias("n_matched"),
        count_if(archive_only).alias("n_archive_only"),
        count_if(topic_only).alias("n_topic_only"),
        sum_amount_where(archive_only).alias("archive_only_total"),
        sum_amount_where(topic_only).alias("topic_only_total"),
    )


class TypedArchive:
    """Typed archive table, partitioned by month, that supports merging in streamed payments."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = AppendTable(spark, root, _ARCHIVE_SCHEMA, divided_by="pay_month")

    def create(self, payments: DataFrame) -> bool:
        """Write the archived payments as batch 0. Return False without changes if it exists."""
        rows = payments.withColumns({name: lit(None) for name in MESSAGE_ID_COLUMNS})
        return self._table.append(rows.select("*", payment_month()), 0)

    def merge(self, streamed_payments: DataFrame) -> None:
        """Insert the earliest message of each missing payment, leaving existing rows unchanged."""
        if not self._table.batches.has(0):
            raise FileNotFoundError(
                f"no archive has been created at {self._table.root}"
            )
        message = struct(
            *[name for name in streamed_payments.columns if name != "msg_value"]
        )
        incoming = materialize(
            streamed_payments.groupBy(*MATCH_KEYS)
            .agg(
                min_by(message, struct("received_at", *MESSAGE_ID_COLUMNS)).alias(
                    "first"
                )
            )
            .select("first.*")
            .select("*", payment_month(), lit(None).alias("payment_id"))
        )
        # Collect the incoming months for partition pruning. Two-digit years cap the list at 1,200.
        months = [
            month for (month,) in incoming.select("pay_month").distinct().collect()
        ]
        existing_keys = (
            self.read()
            .where(col("pay_month").isin(months))
            .select(*MATCH_KEYS)
            .distinct()
        )
        join_condition = [
            incoming[name].eqNullSafe(existing_keys[name]) for name in MATCH_KEYS
        ]
        new_payments = incoming.join(existing_keys, join_condition, "left_anti")
        self._table.append(new_payments, self._table.batches.next_number())

    def read(self) -> DataFrame:
        """Return all payments in the table."""
        return self._table.read()

    def inserted(self) -> DataFrame:
        """Return the payments inserted by merges."""
        return self._table.read(first_batch=1)


def layer_reconciliation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the unmatched payments and return a daily reconciliation summary of the two layers."""
    topic = parse_message_payments(read_message_table(spark, data_dir))
    combined = union_layers(read_archive_payments(spark, data_dir), topic)
    unmatched = write_files(
        find_unmatched_payments(combined),
        output or unique_folder_path(spark, "leftovers"),
        "parquet",
    )
    return cast_decimals_to_double(summarize_daily_reconciliation(combined, unmatched))


def archive_catch_up_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create the typed archive, backfill it from the topic and return the inserted payments."""
    archive = TypedArchive(spark, output or unique_folder_path(spark, "typed-archive"))
    archive.create(read_archive_payments(spark, data_dir))
    archive.merge(parse_message_payments(read_message_table(spark, data_dir)))
    return cast_decimals_to_double(
        archive.inserted().select(*MESSAGE_ID_COLUMNS, *MATCH_KEYS, "nombre", "ciudad")
    )
