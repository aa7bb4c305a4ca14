"""Reports by card company and category."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    get,
    grouping,
    lit,
    percentile_approx,
    posexplode,
)

from paystrata.functions.amounts import (
    cast_decimals_to_double,
    count_and_total,
    sum_columns,
)
from paystrata.functions.rules import category, commission
from paystrata.functions.times import payment_month
from paystrata.sources.archive import read_archive_payments

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

_SUBTOTAL_FLAGS = {
    "ciudad": "all_cities",
    "tarjeta": "all_cards",
    "categoria": "all_categories",
}


def monthly_commissions(payments: DataFrame) -> DataFrame:
    """Compute count, total, commission and cumulative commission per card company and month."""
    # The window runs after aggregation, so each partition has one row per calendar month.
    cumulative_window = Window.partitionBy("tarjeta").orderBy("pay_month")
    return (
        payments.groupBy("tarjeta", payment_month())
        .agg(*count_and_total())
        .withColumn("commission", commission(col("total")))
        .withColumn("commission_to_date", F.sum("commission").over(cumulative_window))
    )


def compute_subtotals(payments: DataFrame) -> DataFrame:
    """Cube payment count, account count, total and commission by city, card and category.

    Grouping flags distinguish subtotal rows from rows with a null dimension value.
    """
    # Pre-aggregate per account so that only those rows are expanded into the eight grouping sets.
    per_account = payments.groupBy(
        "ciudad", "tarjeta", category(), "cuentacorriente"
    ).agg(*count_and_total())
    grouping_flags = [
        (grouping(column) == 1).alias(flag) for column, flag in _SUBTOTAL_FLAGS.items()
    ]
    n_accounts = count_distinct("cuentacorriente").alias("n_accounts")
    return (
        per_account.cube(*_SUBTOTAL_FLAGS)
        .agg(*grouping_flags, n_accounts, *sum_columns("n", "total"))
        .select(*_SUBTOTAL_FLAGS.values(), *_SUBTOTAL_FLAGS, "n", "n_accounts", "total")
        .withColumn("commission", commission(col("total")))
    )


def estimate_quantiles(
    payments: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate amount percentiles per card company and category using mergeable sketches."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(
        col("importe").cast("double"), probabilities, _QUANTILE_ACCURACY
    )
    percentile = get(lit(list(percentiles)), col("index")).alias("pct")
    return (
        payments.groupBy("tarjeta", category())
        .agg(count("*").alias("n"), quantiles.alias("amounts"))
        .select("*", posexplode("amounts").alias("index", "amount"))
        .select("tarjeta", "categoria", percentile, "n", "amount")
    )


def card_commission_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly commission statement for each card company."""
    return cast_decimals_to_double(
        monthly_commissions(read_archive_payments(spark, data_dir))
    )


def spend_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by city, card company and category, including all subtotals."""
    return cast_decimals_to_double(
        compute_subtotals(read_archive_payments(spark, data_dir))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of amounts per card company and category."""
    return estimate_quantiles(read_archive_payments(spark, data_dir))
