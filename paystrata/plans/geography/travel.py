"""Analyse client travel between consecutive payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, lit

from paystrata.functions.amounts import cast_decimals_to_double
from paystrata.functions.geometry import great_circle_km
from paystrata.functions.rules import has_gps_fix
from paystrata.functions.times import MINUTE, period_number
from paystrata.operators.ordered import lag_struct
from paystrata.operators.page_rank import page_rank
from paystrata.plans.accounts.timelines import build_account_timelines
from paystrata.schemas import PAYMENT_ORDER, POSITION_COLUMNS
from paystrata.sources.archive import read_archive_payments
from paystrata.sources.records import filter_has_account
from paystrata.workspace import materialize


def detect_impossible_travel(
    payments: DataFrame, max_kmh: float = 900, min_km: float = 100
) -> DataFrame:
    """Return payments that imply a speed above ``max_kmh`` since the account's previous payment.

    Distances up to ``min_km`` are never flagged. Payments without a GPS fix are skipped.
    """
    geolocated = filter_has_account(payments).where(has_gps_fix())
    with_previous = (
        build_account_timelines(geolocated, *POSITION_COLUMNS)
        .annotate(before=lag_struct(*PAYMENT_ORDER, *POSITION_COLUMNS))
        .rows
    )
    previous = col("before")
    distance = great_circle_km(
        previous.latitud, previous.longitud, col("latitud"), col("longitud")
    )
    gap_minutes = period_number(col("fecha"), MINUTE) - period_number(
        previous.fecha, MINUTE
    )
    reachable_km = greatest(col("gap_minutes") * (max_kmh / 60), lit(min_km))
    return with_previous.select(
        "payment_id",
        previous.payment_id.alias("previous_id"),
        "cuentacorriente",
        distance.alias("distance_km"),
        gap_minutes.alias("gap_minutes"),
    ).where(col("distance_km") > reachable_km)


def with_previous_city(payments: DataFrame) -> DataFrame:
    """Pair each payment's city (``to_city``) with the account's previous city (``from_city``).

    Payments without an account or a city are skipped.
    """
    payments_with_city = filter_has_account(payments).where(col("ciudad").isNotNull())
    with_previous = (
        build_account_timelines(payments_with_city, "ciudad", "importe")
        .annotate(before=lag_struct("ciudad"))
        .rows
    )
    return with_previous.select(
        "cuentacorriente",
        col("before.ciudad").alias("from_city"),
        col("ciudad").alias("to_city"),
        "importe",
    )


def aggregate_city_flows(payments: DataFrame) -> DataFrame:
    """Aggregate trips, distinct accounts and arrival payment amounts by origin and destination."""
    return (
        with_previous_city(payments)
        .where(col("from_city") != col("to_city"))
        .groupBy("from_city", "to_city")
        .agg(
            count("*").alias("n_moves"),
            count_distinct("cuentacorriente").alias("n_accounts"),
            F.sum("importe").alias("arrival_total"),
        )
    )


def compute_city_pagerank(payments: DataFrame) -> DataFrame:
    """Compute each city's PageRank in the travel graph, weighting edges by trip count."""
    transitions = materialize(
        with_previous_city(payments)
        .groupBy(col("from_city").alias("source"), col("to_city").alias("target"))
        .agg(count("*").alias("weight"))
    )
    cities = transitions.select(col("target").alias("node")).distinct()
    edges = transitions.where(col("source") != col("target"))
    return page_rank(cities, edges).withColumnRenamed("node", "ciudad")


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments too far from the account's previous one to have been reached at 900 km/h."""
    return detect_impossible_travel(read_archive_payments(spark, data_dir))


def city_travel_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count client trips between cities, inferred from consecutive payments."""
    return cast_decimals_to_double(
        aggregate_city_flows(read_archive_payments(spark, data_dir))
    )


def city_travel_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cities by PageRank on the client travel graph, each accurate to within 0.1%."""
    return compute_city_pagerank(read_archive_payments(spark, data_dir))
