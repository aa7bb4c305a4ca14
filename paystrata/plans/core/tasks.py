"""The five batch tasks as standalone jobs over the archive. Text is not trimmed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paystrata.functions.amounts import cast_decimals_to_double
from paystrata.operators import metrics
from paystrata.sinks.files import write_files
from paystrata.sources.archive import read_archive_payments, read_archive_records
from paystrata.sources.records import to_typed_payments
from paystrata.workspace import unique_folder_path

PREVIEW_CITY = "Amsterdam"
PREVIEW_CLIENTS = 5


def payments_per_city(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count payments per city and write ``count,city`` rows as CSV."""
    counts = metrics.city_counts(read_archive_payments(spark, data_dir, trim=False))
    output = output or unique_folder_path(spark, "city-counts")
    return write_files(counts.select("n", "ciudad"), output, "csv").select(
        "ciudad", "n"
    )


def large_payment_clients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write payments above 5000 and their client names as Parquet."""
    large_payments = metrics.large_payments(
        read_archive_payments(spark, data_dir, trim=False)
    )
    df = large_payments.select("payment_id", "nombre", "importe")
    return cast_decimals_to_double(
        write_files(
            df, output or unique_folder_path(spark, "large-payments"), "parquet"
        )
    )


def payments_per_client_city(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count payments per client name and city and write the counts as JSON Lines."""
    counts = metrics.client_city_counts(
        read_archive_payments(spark, data_dir, trim=False)
    )
    return write_files(
        counts, output or unique_folder_path(spark, "client-city-counts"), "json"
    )


def leisure_payments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Categorize payments and write the leisure payments as CSV."""
    leisure = metrics.leisure_payments(
        read_archive_payments(spark, data_dir, trim=False)
    )
    df = leisure.select("payment_id", "categoria")
    return write_files(
        df, output or unique_folder_path(spark, "leisure-payments"), "csv"
    )


def payments_since_cutoff(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write payments made after 00:00 on 20 January 2009 as Parquet."""
    recent_payments = metrics.payments_since(
        read_archive_payments(spark, data_dir, trim=False)
    )
    df = recent_payments.select("payment_id", "nombre", "fecha")
    return write_files(
        df, output or unique_folder_path(spark, "recent-payments"), "parquet"
    )


def city_client_preview(
    spark: SparkSession,
    data_dir: str,
    city: str = PREVIEW_CITY,
    rows: int = PREVIEW_CLIENTS,
) -> DataFrame:
    """Preview the first few client records for a city."""
    # Filter before cleaning the text so that the city predicate is pushed down to the scan.
    records = read_archive_records(spark, data_dir).where(col("ciudad") == city)
    city_payments = to_typed_payments(records, trim=False)
    return (
        city_payments.select("payment_id", "nombre", "ciudad")
        .orderBy("payment_id")
        .limit(rows)
    )
