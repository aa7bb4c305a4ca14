"""Reports on clients identified as renters by their rent payments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    explode,
    lead,
    lit,
    max_by,
    months_between,
    sequence,
    struct,
)

from paystrata.functions.amounts import (
    cast_decimals_to_double,
    count_and_total,
    sum_columns,
    sum_amount_where,
)
from paystrata.functions.rules import is_leisure, is_rent
from paystrata.functions.times import payment_month
from paystrata.operators.lookup import Lookup
from paystrata.operators.metrics import rent_payments
from paystrata.schemas import PAYMENT_ORDER
from paystrata.sources.archive import read_archive_payments
from paystrata.sources.records import filter_has_account
from paystrata.workspace import materialize


def summarize_renters(payments: DataFrame) -> DataFrame:
    """Aggregate rent payments by account and name: count, total, date range and latest amount."""
    return (
        rent_payments(payments)
        .groupBy("cuentacorriente", "nombre")
        .agg(
            *count_and_total(),
            F.min("fecha").alias("first_fecha"),
            F.max("fecha").alias("last_fecha"),
            max_by("importe", struct(*PAYMENT_ORDER)).alias("last_rent"),
        )
    )


def find_rent_gaps(payments: DataFrame) -> DataFrame:
    """Return the missed months between rent payments, with the last amount paid before each gap."""
    paid_months = (
        rent_payments(filter_has_account(payments))
        .where(col("importe") > 0)
        .groupBy("cuentacorriente", payment_month())
        .agg(max_by("importe", struct(*PAYMENT_ORDER)).alias("expected_rent"))
    )
    # Pre-aggregation limits each window partition to one row per calendar month.
    next_paid_month = lead("pay_month").over(
        Window.partitionBy("cuentacorriente").orderBy("pay_month")
    )
    return (
        paid_months.withColumn(
            "n_missed", months_between(next_paid_month, "pay_month").cast("int") - 1
        )
        .where(col("n_missed") > 0)
        .withColumn("months_on", explode(sequence(lit(1), "n_missed")))
        .select(
            "cuentacorriente",
            add_months("pay_month", "months_on").alias("missed_month"),
            "expected_rent",
        )
    )


def leisure_share_by_renter_status(payments: DataFrame) -> DataFrame:
    """Compute the leisure share of non-rent payments by city and renter status."""
    account_city_totals = materialize(
        filter_has_account(payments)
        .groupBy("cuentacorriente", "ciudad", is_rent().alias("is_rent"))
        .agg(
            count("*").alias("n"),
            count_if(is_leisure()).alias("n_leisure"),
            sum_amount_where(is_leisure()).alias("leisure_total"),
        )
    )
    renters = account_city_totals.where("is_rent").select(
        "cuentacorriente", lit(True).alias("renter")
    )
    return (
        Lookup(renters.distinct(), ["cuentacorriente"])
        .attach(account_city_totals.where(~col("is_rent")), spread_by="ciudad")
        .groupBy("ciudad", col("renter").isNotNull().alias("renter"))
        .agg(
            count("*").alias("n_accounts"),
            *sum_columns("n"),
            (F.sum("n_leisure") / F.sum("n")).alias("leisure_share"),
            *sum_columns("leisure_total"),
        )
    )


def renting_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rent payments, with one row per renting client."""
    return cast_decimals_to_double(
        summarize_renters(read_archive_payments(spark, data_dir))
    )


def missed_rent_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months in which a renter missed a rent payment."""
    return cast_decimals_to_double(
        find_rent_gaps(read_archive_payments(spark, data_dir))
    )


def renter_leisure_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the leisure spending of renters and non-renters by city."""
    return cast_decimals_to_double(
        leisure_share_by_renter_status(read_archive_payments(spark, data_dir))
    )
