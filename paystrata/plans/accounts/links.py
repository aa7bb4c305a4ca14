"""Link accounts that likely belong to the same person or household."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower

from paystrata.functions.rules import has_gps_fix
from paystrata.operators.components import with_component_totals
from paystrata.operators.lookup import Lookup
from paystrata.schemas import POSITION_COLUMNS
from paystrata.sources.archive import read_archive_payments
from paystrata.sources.records import filter_has_account
from paystrata.workspace import materialize


def group_linked_accounts(payments: DataFrame) -> DataFrame:
    """Group linked accounts into connected components, each labeled by its smallest account.

    Two accounts are linked if they have payments with the same position and name, ignoring case.
    """
    link_keys = ["name", *POSITION_COLUMNS]
    node = col("cuentacorriente").alias("node")
    name = lower("nombre").alias("name")
    observations = materialize(
        filter_has_account(payments).select(node, name, *POSITION_COLUMNS).distinct()
    )
    candidates = observations.where(col("name").isNotNull() & has_gps_fix())
    # Link each account to the smallest account with the same key to avoid generating all pairs.
    shared_keys = (
        candidates.groupBy(*link_keys)
        .agg(F.min("node").alias("first"), count("*").alias("n"))
        .where(col("n") > 1)
    )
    edges = Lookup(shared_keys, link_keys).attach(
        candidates, spread_by="node", how="inner"
    )
    components = with_component_totals(
        observations.select("node").distinct(),
        edges.select(col("first").alias("a"), col("node").alias("b")),
        group_account=F.min("node"),
        group_size=count("*"),
    )
    return components.withColumnRenamed("node", "cuentacorriente")


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share a payer name and position to find households and duplicates."""
    return group_linked_accounts(read_archive_payments(spark, data_dir))
