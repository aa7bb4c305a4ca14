"""Readers for the payment archive, which holds raw records with a unique ``payment_id``."""

from pyspark.sql import DataFrame, SparkSession

from paystrata.sources.records import to_typed_payments
from paystrata.sources.tables import read_table


def read_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all archived records, including invalid ones, with their fields as strings."""
    return read_table(spark, data_dir, "card_payments")


def read_archive_payments(
    spark: SparkSession, data_dir: str, *, trim: bool = True
) -> DataFrame:
    """Read the valid archived records as typed payments."""
    return to_typed_payments(read_archive_records(spark, data_dir), trim=trim)
