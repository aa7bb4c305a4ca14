"""Spending per account: overall totals and rolling ten-day and one-hour windows."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    struct,
    unix_date,
    when,
)

from paystrata.functions import rules
from paystrata.functions.amounts import (
    cast_decimals_to_double,
    count_and_total,
    sum_columns,
)
from paystrata.functions.times import pay_day
from paystrata.operators.lookup import Lookup
from paystrata.operators.trailing import trailing_sums
from paystrata.sources.archive import read_archive_payments
from paystrata.sources.records import filter_has_account


def build_account_profiles(payments: DataFrame) -> DataFrame:
    """Return one row per account with all seven metrics and its most frequent payment city."""
    city_metrics = (
        filter_has_account(payments)
        .groupBy("cuentacorriente", "ciudad")
        .agg(
            *count_and_total(),
            count_if(rules.is_large()).alias("n_large"),
            count_if(rules.is_leisure()).alias("n_leisure"),
            count_if(rules.is_after()).alias("n_recent"),
            bool_or(rules.is_rent()).alias("pays_rent"),
        )
    )
    city_sort_key = when(col("ciudad").isNotNull(), struct(-col("n"), "ciudad"))
    return city_metrics.groupBy("cuentacorriente").agg(
        *sum_columns("n", "total"),
        rules.commission(F.sum("total")).alias("commission"),
        *sum_columns("n_large", "n_leisure", "n_recent"),
        bool_or("pays_rent").alias("pays_rent"),
        count("ciudad").alias("n_cities"),
        F.min(city_sort_key)["ciudad"].alias("main_city"),
    )


def ten_day_spend(payments: DataFrame) -> DataFrame:
    """Aggregate each account's payments over every payment date and the nine preceding days."""
    daily_totals = (
        filter_has_account(payments)
        .groupBy("cuentacorriente", pay_day())
        .agg(*count_and_total())
    )
    # Pre-aggregation limits each window partition to one row per calendar day.
    window = (
        Window.partitionBy("cuentacorriente")
        .orderBy(unix_date("pay_day"))
        .rangeBetween(-9, 0)
    )
    return daily_totals.select(
        "cuentacorriente",
        "pay_day",
        col("n").alias("n_day"),
        F.sum("n").over(window).alias("n_ten_days"),
        F.sum("total").over(window).alias("total_ten_days"),
    )


def detect_threshold_evasions(
    payments: DataFrame, threshold: Decimal | int = rules.LARGE_AMOUNT
) -> DataFrame:
    """Return non-large payments whose trailing one-hour sum per account exceeds ``threshold``.

    Both window bounds are inclusive, so all payments in the same minute count. Refunds are ignored.
    """
    small_payments = filter_has_account(payments).where(
        (col("importe") > 0) & ~rules.is_large(threshold)
    )
    entries = small_payments.withColumns(
        {"n_in_hour": lit(1), "hour_total": col("importe")}
    )
    rolling_totals = trailing_sums(
        entries, ["cuentacorriente"], "fecha", 60, ["n_in_hour", "hour_total"]
    )
    over_threshold = Lookup(
        rolling_totals.where(col("hour_total") > threshold),
        ["cuentacorriente", "fecha"],
    )
    return over_threshold.attach(
        small_payments, spread_by="payment_id", how="inner"
    ).select("payment_id", "cuentacorriente", "fecha", "n_in_hour", "hour_total")


def client_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per account that combines all seven metrics."""
    return cast_decimals_to_double(
        build_account_profiles(read_archive_payments(spark, data_dir))
    )


def rolling_ten_day_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling ten-day spending per account and payment date."""
    return cast_decimals_to_double(
        ten_day_spend(read_archive_payments(spark, data_dir))
    )


def split_large_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect possible split payments: smaller payments that total over 5000 within an hour."""
    return cast_decimals_to_double(
        detect_threshold_evasions(read_archive_payments(spark, data_dir))
    )
