"""Register the entities as ``global_temp`` SQL views, shared by all sessions in the application."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paystrata.functions.amounts import cast_decimals_to_double
from paystrata.functions.rules import LEISURE_DESCRIPTIONS
from paystrata.plans.core.entities import (
    with_category,
    clients,
    locations,
    transactions,
)
from paystrata.sources.archive import read_archive_payments
from paystrata.workspace import materialize_clustered

# Each view has one row per payment and must not be broadcast, even if its size estimate is small.
_CARD_REPORT_SQL = """
    SELECT /*+ MERGE(c, g) */
           :stage AS view_stage, t.tarjeta, t.categoria,
           count(*) AS n,
           sum(t.importe) AS total,
           count(DISTINCT c.nombre) AS n_names,
           count(g.latitud) AS n_located
    FROM global_temp.TRANSACCIONES t
    JOIN global_temp.CLIENTES c USING (id)
    JOIN global_temp.GEOLOC g USING (id)
    GROUP BY t.tarjeta, t.categoria
"""


def register_views(payments: DataFrame) -> None:
    """Register CLIENTES, TRANSACCIONES and GEOLOC over typed payments with an ``id``."""
    views = {"CLIENTES": clients, "TRANSACCIONES": transactions, "GEOLOC": locations}
    for name, build_entity in views.items():
        build_entity(payments).createOrReplaceGlobalTempView(name)


def register_categorized_view(
    payments: DataFrame, leisure_descriptions: Sequence[str] = LEISURE_DESCRIPTIONS
) -> None:
    """Replace TRANSACCIONES with a categorized view. Existing queries keep the old definition."""
    with_category(
        transactions(payments), leisure_descriptions
    ).createOrReplaceGlobalTempView("TRANSACCIONES")


def card_report(spark: SparkSession, stage: str) -> DataFrame:
    """Query the views for totals and payment, name and position counts by card and category."""
    return spark.sql(_CARD_REPORT_SQL, args={"stage": stage})


def sql_views_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the archive as SQL views and report on them before and after categorization."""
    payments = read_archive_payments(spark, data_dir, trim=False).withColumnRenamed(
        "payment_id", "id"
    )
    payments = materialize_clustered(payments.drop("c1", "c7"), "id")
    register_views(payments)
    uncategorized_report = card_report(spark, "loaded")
    register_categorized_view(payments)
    return cast_decimals_to_double(
        uncategorized_report.unionByName(card_report(spark, "categorized"))
    )
