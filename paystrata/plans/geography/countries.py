"""Reverse geocode payments to a country or place without calling external services."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from paystrata.functions.amounts import (
    cast_decimals_to_double,
    count_and_total,
    sum_columns,
)
from paystrata.functions.rules import commission
from paystrata.operators.lookup import Lookup, broadcast_if_small
from paystrata.operators.nearest import nearest_places
from paystrata.operators.territories import (
    lookup_countries_by_polygon,
    with_box_country,
)
from paystrata.schemas import POSITION_COLUMNS
from paystrata.sinks.files import write_files
from paystrata.sources.archive import read_archive_payments
from paystrata.sources.records import filter_has_account
from paystrata.sources.replies import parse_reply_countries
from paystrata.sources.tables import read_table
from paystrata.workspace import materialize, unique_folder_path

MAX_DISTANCE_KM = 50.0


def distinct_positions(payments: DataFrame) -> DataFrame:
    """Return distinct non-null payment positions so expensive lookups run once per position."""
    # Materialize to stop Spark from pushing lookup predicates down and evaluating them per payment.
    return materialize(payments.select(*POSITION_COLUMNS).distinct()).where(
        col("latitud").isNotNull()
    )


def join_by_position(payments: DataFrame, position_lookup: DataFrame) -> DataFrame:
    """Left join payments to ``position_lookup``, which must have at most one row per position."""
    return Lookup(position_lookup, POSITION_COLUMNS).attach(
        payments, spread_by="payment_id"
    )


def with_polygon_country(payments: DataFrame, territories: DataFrame) -> DataFrame:
    """Add ``box_id`` and ``pais`` of the territory whose polygon contains each payment."""
    country_lookup = lookup_countries_by_polygon(
        distinct_positions(payments), territories
    )
    return join_by_position(payments, country_lookup)


def with_nearest_place(
    payments: DataFrame, places: DataFrame, max_distance_km: float = MAX_DISTANCE_KM
) -> DataFrame:
    """Add ``place_id``, ``place_name``, ``pais`` and ``distance_km`` of the nearest place."""
    place_names = places.select("place_id", col("ciudad").alias("place_name"), "pais")
    nearest = nearest_places(distinct_positions(payments), places, max_distance_km)
    return join_by_position(
        payments, nearest.join(broadcast_if_small(place_names), "place_id")
    )


def with_geocoded_country(payments: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``pais`` from the latest valid geocoder response for each position, and an ``outcome``.

    The outcome is ``found``, ``no_position``, ``not_asked``, or ``unanswered`` if every response
    for the position is invalid. Timestamp ties are broken by country, ascending.
    """
    age = lit("1970-01-01").cast("timestamp_ntz") - col("fetched_at")
    recency_sort_key = when(col("pais").isNotNull(), struct(age, "pais"))
    country_lookup = (
        parse_reply_countries(responses)
        .groupBy(*POSITION_COLUMNS)
        .agg(F.min(recency_sort_key)["pais"].alias("pais"))
        .withColumn(
            "outcome", when(col("pais").isNull(), "unanswered").otherwise("found")
        )
    )
    fallback_outcome = when(col("latitud").isNull(), "no_position").otherwise(
        "not_asked"
    )
    geocoded = join_by_position(payments, country_lookup)
    return geocoded.withColumn("outcome", coalesce("outcome", fallback_outcome))


def geocoding_backlog(geocoded: DataFrame) -> DataFrame:
    """Return the distinct positions that still need geocoding."""
    is_pending = col("outcome").isin("not_asked", "unanswered")
    return geocoded.where(is_pending).select(*POSITION_COLUMNS, "outcome").distinct()


def commission_by_countries(payments: DataFrame, territories: DataFrame) -> DataFrame:
    """Compute commission per card company, home country and payment country.

    An account's home country is the one with the most payments. Ties are broken by name, ascending.
    """
    spending = materialize(
        with_box_country(filter_has_account(payments), territories)
        .groupBy("cuentacorriente", "tarjeta", "pais")
        .agg(*count_and_total())
    ).where(col("pais").isNotNull())
    home_countries = (
        spending.groupBy("cuentacorriente", "pais")
        .agg(*sum_columns("n"))
        .groupBy("cuentacorriente")
        .agg(F.min(struct(-col("n"), "pais"))["pais"].alias("home_country"))
    )
    is_abroad = (col("pais") != col("home_country")).alias("abroad")
    # Accounts are pre-aggregated by card company and country, so this join is not skewed.
    return (
        spending.join(home_countries, "cuentacorriente")
        .groupBy("tarjeta", "home_country", "pais", is_abroad)
        .agg(*sum_columns("n", "total"))
        .withColumn("commission", commission(col("total")))
    )


def country_by_box(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each payment's location with the country whose bounding box contains it."""
    territories = read_table(spark, data_dir, "country_boxes")
    payments = read_archive_payments(spark, data_dir).select(
        "payment_id", *POSITION_COLUMNS
    )
    output = output or unique_folder_path(spark, "locations")
    return write_files(with_box_country(payments, territories), output, "parquet")


def country_by_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each payment's country from border polygons to resolve overlapping bounding boxes."""
    territories = read_table(spark, data_dir, "country_boxes")
    geocoded = with_polygon_country(read_archive_payments(spark, data_dir), territories)
    return geocoded.select("payment_id", "box_id", "pais")


def country_from_replies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Look up each payment's country in saved geocoder responses; write unresolved positions."""
    responses = read_table(spark, data_dir, "geocode_replies")
    geocoded = with_geocoded_country(read_archive_payments(spark, data_dir), responses)
    write_files(
        geocoding_backlog(geocoded),
        output or unique_folder_path(spark, "backlog"),
        "parquet",
    )
    return geocoded.select("payment_id", "pais", "outcome")


def nearest_known_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each payment to the nearest known place within 50 km, ignoring its recorded city."""
    places = read_table(spark, data_dir, "known_places")
    geocoded = with_nearest_place(read_archive_payments(spark, data_dir), places)
    return geocoded.select(
        "payment_id", "place_id", "place_name", "pais", "distance_km"
    )


def cross_border_commission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each card company's commission by client home country and payment country."""
    territories = read_table(spark, data_dir, "country_boxes")
    return cast_decimals_to_double(
        commission_by_countries(read_archive_payments(spark, data_dir), territories)
    )
