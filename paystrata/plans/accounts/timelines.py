"""Reports computed over each account's payments in chronological order."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from paystrata.functions.amounts import cast_decimals_to_double
from paystrata.functions.rules import CLOSING_END, CLOSING_START
from paystrata.operators import ordered
from paystrata.operators.metrics import payments_between
from paystrata.schemas import PAYMENT_ORDER
from paystrata.sources.archive import read_archive_payments
from paystrata.sources.records import filter_has_account
from paystrata.sources.register import get_current_holders, read_registrations
from paystrata.workspace import materialize


def build_account_timelines(
    payments: DataFrame, *extra_columns: str
) -> ordered.OrderedGroups:
    """Group payments by account in chronological order, including ``extra_columns``."""
    # Splitting skewed accounts scans the input three times, so materialize it to parse only once.
    df = materialize(payments.select("cuentacorriente", *PAYMENT_ORDER, *extra_columns))
    return ordered.OrderedGroups.of(df, ["cuentacorriente"], PAYMENT_ORDER)


def running_balances(payments: DataFrame, holders: DataFrame) -> DataFrame:
    """Compute the balance after each payment from the holder's opening balance (default 0)."""
    # Opening balances have a null timestamp and sort first, so a union avoids a join.
    opening_balances = holders.select("cuentacorriente", "balance")
    entries = filter_has_account(payments).unionByName(
        opening_balances, allowMissingColumns=True
    )
    ledger = build_account_timelines(entries, "importe", "balance").annotate(
        opening=ordered.running_sum("balance"), spent=ordered.running_sum("importe")
    )
    balance_after = coalesce("opening", lit(0.0)) - col("spent")
    return ledger.rows.where(col("payment_id").isNotNull()).select(
        "payment_id",
        "cuentacorriente",
        "fecha",
        "importe",
        balance_after.alias("balance_after"),
    )


def card_periods(payments: DataFrame) -> DataFrame:
    """Return one row per run of an account's consecutive payments with the same card company."""
    card_payments = filter_has_account(payments).where(col("tarjeta").isNotNull())
    period_starts = (
        build_account_timelines(card_payments, "tarjeta")
        .annotate(
            place=ordered.row_number(),
            last_place=ordered.group_sum(lit(1)),
            before=ordered.lag_struct("tarjeta"),
        )
        .where(~col("tarjeta").eqNullSafe(col("before.tarjeta")))
        .annotate(
            period_no=ordered.row_number(), after=ordered.lead_struct("fecha", "place")
        )
    )
    return period_starts.rows.select(
        "cuentacorriente",
        "period_no",
        "tarjeta",
        col("fecha").alias("valid_from"),
        col("after.fecha").alias("valid_to"),
        (coalesce("after.place", col("last_place") + 1) - col("place")).alias("n"),
    )


def period_statements(payments: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return a period's payments, ranked newest first per account, with the account's total.

    Payments with a null account are treated as a single group.
    """
    columns = ("payment_id", "cuentacorriente", "nombre", "fecha", "importe")
    statements = build_account_timelines(
        payments_between(payments, start, end), "nombre", "importe"
    ).annotate(
        place=ordered.row_number(),
        last_place=ordered.group_sum(lit(1)),
        period_total=ordered.group_sum("importe"),
    )
    recency = col("last_place") - col("place") + 1
    return statements.rows.select(*columns, recency.alias("recency"), "period_total")


def account_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running account balance after each archived payment."""
    holders = get_current_holders(read_registrations(spark, data_dir))
    return cast_decimals_to_double(
        running_balances(read_archive_payments(spark, data_dir), holders)
    )


def account_card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in which each account used each card company."""
    return card_periods(read_archive_payments(spark, data_dir))


def client_last_ten_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each client's payments from 21 to 31 January 2009, newest first."""
    payments = read_archive_payments(spark, data_dir)
    return cast_decimals_to_double(
        period_statements(payments, CLOSING_START, CLOSING_END)
    )
