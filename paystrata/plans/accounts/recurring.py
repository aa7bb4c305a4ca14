"""Detect standing orders: monthly payments with the same amount and description.

Rent can be identified by its description. This module detects other standing orders from the
interval between payments and estimates each one's next due date.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_diff,
    lag,
    try_divide,
)

from paystrata.functions.amounts import cast_decimals_to_double
from paystrata.functions.times import pay_day
from paystrata.sources.archive import read_archive_payments
from paystrata.sources.records import filter_has_account

# Minimum and maximum days between instalments, allowing for weekends and short months.
MONTHLY_INTERVAL_DAYS = (25, 35)

_STANDING_ORDER_KEYS = ("cuentacorriente", "descripcion", "importe")


def detect_standing_orders(
    payments: DataFrame,
    interval_days: tuple[int, int] = MONTHLY_INTERVAL_DAYS,
    min_instalments: int = 3,
) -> DataFrame:
    """Return one row per series of matching payments whose gaps are all within ``interval_days``.

    Matching payments are deduplicated per day, so duplicate loads do not split a series.
    ``next_due`` is the last payment date plus the mean interval, rounded down. Refunds are ignored.
    """
    charges = filter_has_account(payments).where(col("importe") > 0)
    instalments = charges.select(*_STANDING_ORDER_KEYS, pay_day()).distinct()
    # Deduplication limits each window partition to one row per calendar day.
    window = Window.partitionBy(*_STANDING_ORDER_KEYS).orderBy("pay_day")
    gap_days = date_diff("pay_day", lag("pay_day").over(window))
    mean_interval = try_divide(
        date_diff("last_day", "first_day"), col("n_instalments") - 1
    )
    return (
        instalments.withColumn("is_off_beat", ~gap_days.between(*interval_days))
        .withColumn("series", count_if("is_off_beat").over(window))
        .groupBy(*_STANDING_ORDER_KEYS, "series")
        .agg(
            F.min("pay_day").alias("first_day"),
            F.max("pay_day").alias("last_day"),
            count("*").alias("n_instalments"),
        )
        .where(col("n_instalments") >= min_instalments)
        .withColumn("next_due", date_add("last_day", mean_interval.cast("int")))
        .drop("series")
    )


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's monthly recurring payments, such as rent, and their next due dates."""
    return cast_decimals_to_double(
        detect_standing_orders(read_archive_payments(spark, data_dir))
    )
