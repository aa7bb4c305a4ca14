"""Readers for the client register, which may contain multiple registrations per account."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from paystrata.functions.text import trimmed
from paystrata.sources.tables import read_table


def read_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read registrations, trimming text fields and dropping rows without an account."""
    trimmed_columns = {
        name: trimmed(name)
        for name in ("cuentacorriente", "nombre", "tarjeta", "ciudad")
    }
    registrations = read_table(spark, data_dir, "account_holders").withColumns(
        trimmed_columns
    )
    return registrations.where(col("cuentacorriente").isNotNull())


def get_current_holders(registrations: DataFrame) -> DataFrame:
    """Return the latest registration (highest ``holder_id``) for each account."""
    holder = struct("holder_id", "nombre", "tarjeta", "ciudad", "balance")
    return (
        registrations.groupBy("cuentacorriente")
        .agg(max_by(holder, "holder_id").alias("holder"))
        .select("cuentacorriente", "holder.*")
    )
