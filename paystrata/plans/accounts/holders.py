"""Reconcile payments with the client register and upsert the register from payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from paystrata.functions.amounts import (
    cast_decimals_to_double,
    count_and_total,
    sum_amount_where,
)
from paystrata.functions.rules import is_large
from paystrata.operators.lookup import Lookup
from paystrata.sinks.tables import SnapshotTable
from paystrata.sources.archive import read_archive_payments
from paystrata.sources.exports import read_export_lines, parse_export_records
from paystrata.sources.records import to_typed_payments, filter_has_account
from paystrata.sources.register import get_current_holders, read_registrations
from paystrata.workspace import unique_folder_path

_REGISTER_SCHEMA = (
    "cuentacorriente string, holder_id bigint, nombre string, tarjeta string, ciudad string,"
    " balance double"
)
_HOLDER_ATTRIBUTES = ("nombre", "tarjeta", "ciudad")


def counts_per_holder_city(payments: DataFrame, holders: DataFrame) -> DataFrame:
    """Aggregate payment count, large payment count and total by current holder and payment city."""
    city_totals = (
        filter_has_account(payments)
        .groupBy("cuentacorriente", "ciudad")
        .agg(*count_and_total(), count_if(is_large()).alias("n_large"))
    )
    return (
        Lookup(
            holders.select("cuentacorriente", "holder_id", "nombre"),
            ["cuentacorriente"],
        )
        .attach(city_totals, spread_by="ciudad", how="inner")
        .select("holder_id", "ciudad", "nombre", "n", "n_large", "total")
    )


def find_unmatched_accounts(payments: DataFrame, register: DataFrame) -> DataFrame:
    """Return accounts only in payments (``unregistered``) or only in the register (``dormant``)."""
    account_payments = filter_has_account(payments).select("cuentacorriente", "importe")
    registrations = register.select("cuentacorriente", "holder_id")
    finding = when(col("n") == 0, "dormant").when(
        col("n_register_rows") == 0, "unregistered"
    )
    return (
        account_payments.unionByName(registrations, allowMissingColumns=True)
        .groupBy("cuentacorriente")
        .agg(
            count("holder_id").alias("n_register_rows"),
            count("importe").alias("n"),
            sum_amount_where(col("importe").isNotNull()).alias("total"),
        )
        .select(
            "cuentacorriente", finding.alias("finding"), "n_register_rows", "n", "total"
        )
        .where(col("finding").isNotNull())
    )


class ClientRegisterTable:
    """Versioned snapshot table of the client register, with one row per account."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = SnapshotTable(spark, root, _REGISTER_SCHEMA)

    def create(self, holders: DataFrame) -> bool:
        """Write the current holders as version 0. If it exists, do nothing and return False."""
        return self._table.write(holders, 0)

    def upsert(self, payments: DataFrame) -> None:
        """Upsert each account's latest payment (by timestamp, then ``line_id``) as a new version.

        Name, card company and city are updated from that payment's non-null values. New accounts
        are inserted with a balance of 0 and a null ``holder_id``.
        """
        latest = (
            filter_has_account(payments)
            .groupBy("cuentacorriente")
            .agg(
                max_by(struct(*_HOLDER_ATTRIBUTES), struct("fecha", "line_id")).alias(
                    "latest"
                )
            )
        )
        merged = (
            self.read()
            .withColumn("is_known", lit(True))
            .join(latest, "cuentacorriente", "full")
            .withColumns(
                {name: coalesce(f"latest.{name}", name) for name in _HOLDER_ATTRIBUTES}
            )
            .withColumn("balance", when(col("is_known"), col("balance")).otherwise(0))
        )
        self._table.write(merged, self._table.batches.next_number())

    def read(self) -> DataFrame:
        """Read the latest version of the register."""
        return self._table.read()

    def changes_since(self, version: int) -> DataFrame:
        """Return current rows with ``outcome``: inserted, updated or unchanged since a version."""
        attributes = struct(*_HOLDER_ATTRIBUTES)
        baseline = self._table.read(version).select(
            "cuentacorriente", attributes.alias("earlier")
        )
        outcome = (
            when(col("earlier").isNull(), "inserted")
            .when(col("earlier").eqNullSafe(attributes), "unchanged")
            .otherwise("updated")
        )
        joined = self.read().join(baseline, "cuentacorriente", "left")
        return joined.withColumn("outcome", outcome).drop("earlier")


def holder_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments per registered client and city, keyed by account as names are not unique."""
    holders = get_current_holders(read_registrations(spark, data_dir))
    return cast_decimals_to_double(
        counts_per_holder_city(read_archive_payments(spark, data_dir), holders)
    )


def unmatched_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unregistered accounts with payments and registered accounts without payments."""
    payments = read_archive_payments(spark, data_dir)
    return cast_decimals_to_double(
        find_unmatched_accounts(payments, read_registrations(spark, data_dir))
    )


def holder_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create the client register table and upsert it from the payments in the CSV exports."""
    register = ClientRegisterTable(
        spark, output or unique_folder_path(spark, "register")
    )
    register.create(get_current_holders(read_registrations(spark, data_dir)))
    register.upsert(
        to_typed_payments(parse_export_records(read_export_lines(spark, data_dir)))
    )
    return register.changes_since(0)
