"""Match refunds to the payments they reverse.

Refund records do not reference the original payment. An unmatched refund indicates an error or
fraud, and deducts commission that the card company never earned.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from paystrata.functions.amounts import cast_decimals_to_double
from paystrata.operators.lookup import Lookup
from paystrata.operators.ordered import OrderedGroups, lag_struct, running_sum
from paystrata.schemas import PAYMENT_ORDER
from paystrata.sources.archive import read_archive_payments
from paystrata.sources.records import filter_has_account
from paystrata.workspace import materialize

_REFUND_MATCH_KEYS = ("cuentacorriente", "amount")
# Timestamps have minute precision, so break ties by sorting payments before refunds.
_SORT_COLUMNS = ("fecha", "is_refund", "payment_id")


def match_refunds(payments: DataFrame) -> DataFrame:
    """Match each refund that has an account to its original payment, or null if there is none.

    A refund matches the account's latest earlier payment of the same amount that has not already
    been refunded. As in bracket matching, payments and refunds alternate at each nesting depth,
    so the original payment is the previous row at the refund's depth.
    """
    entries = filter_has_account(payments).select(
        *PAYMENT_ORDER,
        "cuentacorriente",
        F.abs("importe").alias("amount"),
        (col("importe") < 0).alias("is_refund"),
    )
    refund_keys = Lookup(
        entries.where("is_refund").select(*_REFUND_MATCH_KEYS).distinct(),
        _REFUND_MATCH_KEYS,
    )
    entries = materialize(
        refund_keys.attach(entries, spread_by="payment_id", how="left_semi")
    )

    refund_flag = col("is_refund").cast("int")
    open_counts = OrderedGroups.of(entries, _REFUND_MATCH_KEYS, _SORT_COLUMNS).annotate(
        n_open=running_sum(1 - 2 * refund_flag)
    )
    with_depth = materialize(
        open_counts.rows.withColumn("depth", col("n_open") + refund_flag)
    )
    depth_groups = OrderedGroups.of(
        with_depth, [*_REFUND_MATCH_KEYS, "depth"], _SORT_COLUMNS
    )
    refunds = depth_groups.annotate(paid=lag_struct(*PAYMENT_ORDER)).rows.where(
        "is_refund"
    )
    return refunds.select(
        col("payment_id").alias("refund_id"),
        *_REFUND_MATCH_KEYS,
        col("fecha").alias("refunded_at"),
        "paid.payment_id",
        col("paid.fecha").alias("paid_at"),
    )


def refund_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its original payment to identify unmatched refunds."""
    return cast_decimals_to_double(
        match_refunds(read_archive_payments(spark, data_dir))
    )
