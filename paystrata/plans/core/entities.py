"""Split payments into client, transaction and location entity tables.

Each payment produces one row in each table, keyed by the payment's ``id``.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from paystrata.filesystem import assert_paths_absent
from paystrata.functions.amounts import cast_decimals_to_double
from paystrata.functions.rules import LEISURE_DESCRIPTIONS, NOT_AVAILABLE, category
from paystrata.plans.core.tasks import PREVIEW_CITY, PREVIEW_CLIENTS
from paystrata.schemas import CLIENT_SCHEMA, LOCATION_SCHEMA, TRANSACTION_SCHEMA
from paystrata.session import run_concurrently, get_setting
from paystrata.sinks.files import write_files
from paystrata.sinks.tables import conform_to_schema
from paystrata.sources.archive import read_archive_records
from paystrata.sources.records import record_verdict, filter_rejected, to_typed_payments
from paystrata.workspace import unique_folder_path


def clients(payments: DataFrame) -> DataFrame:
    """Build the client table. Source records have no balance, so it defaults to 0."""
    return conform_to_schema(payments.withColumn("balance", lit(0)), CLIENT_SCHEMA)


def transactions(payments: DataFrame) -> DataFrame:
    """Build the transaction table with a placeholder category."""
    return conform_to_schema(
        payments.withColumn("categoria", lit(NOT_AVAILABLE)), TRANSACTION_SCHEMA
    )


def with_category(
    df: DataFrame, leisure_descriptions: Sequence[str] = LEISURE_DESCRIPTIONS
) -> DataFrame:
    """Derive ``categoria`` from the description of each transaction or payment."""
    return df.withColumn("categoria", category(leisure_descriptions))


def locations(payments: DataFrame) -> DataFrame:
    """Build the location table with a placeholder country, which the geography jobs populate."""
    return conform_to_schema(
        payments.withColumn("pais", lit(NOT_AVAILABLE)), LOCATION_SCHEMA
    )


def print_previews(
    payments: DataFrame, payment_locations: DataFrame, city: str = PREVIEW_CITY
) -> None:
    """Print the first rows of each entity table and of the clients in ``city``."""
    n_rows = int(get_setting(payments.sparkSession, "previewRows"))
    city_clients = (
        clients(payments).where(col("ciudad") == city).select("id", "nombre", "ciudad")
    )
    previews = {
        "Clients": (clients(payments), n_rows),
        "Transactions": (transactions(payments), n_rows),
        "Locations": (payment_locations, n_rows),
        f"Clients in {city}": (city_clients, PREVIEW_CLIENTS),
    }
    for title, (df, row_limit) in previews.items():
        print(title)
        df.limit(row_limit).show(row_limit)


def write_entities(records: DataFrame, output: str) -> dict[str, DataFrame]:
    """Write the entity tables and a rejects table from raw records that have an ``id`` column."""
    spark = records.sparkSession
    assert_paths_absent(spark, [output])
    payments = to_typed_payments(records, trim=False)
    tables = {
        "clients": clients(payments),
        "transactions": with_category(transactions(payments)),
        "locations": locations(payments),
        "rejects": filter_rejected(records.withColumn("verdict", record_verdict())),
    }
    writers = [
        partial(write_files, df, f"{output}/{name}", "parquet")
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, writers)))


def entity_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the archive as client, transaction and location tables; return them joined on id."""
    records = read_archive_records(spark, data_dir).withColumnRenamed(
        "payment_id", "id"
    )
    tables = write_entities(records, output or unique_folder_path(spark, "entities"))
    # Each table has one row per payment and must not be broadcast, even if it compresses well.
    return cast_decimals_to_double(
        tables["clients"]
        .join(tables["transactions"].drop("tarjeta", "ciudad").hint("merge"), "id")
        .join(tables["locations"].drop("ciudad").hint("merge"), "id")
    )
