"""Reports grouped by city."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, when

from paystrata.functions.amounts import cast_decimals_to_double
from paystrata.functions.rules import is_large
from paystrata.operators.metrics import client_city_counts
from paystrata.operators.percentiles import cumulative_counts, nearest_rank
from paystrata.sources.archive import read_archive_payments
from paystrata.workspace import materialize


def top_clients_by_city(payments: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each city's top client names by payment count, with their share of its payments."""
    counts = materialize(client_city_counts(payments.where(col("ciudad").isNotNull())))
    city_totals = counts.groupBy("ciudad").agg(F.sum("n").alias("n_city"))
    # Filtering on the rank lets each task keep only its local top N rows before the shuffle.
    rank_window = Window.partitionBy("ciudad").orderBy(desc("n"), "nombre")
    top_clients = (
        counts.where(col("nombre").isNotNull())
        .withColumn("city_rank", row_number().over(rank_window))
        .where(col("city_rank") <= top_n)
    )
    share = (col("n") / col("n_city")).alias("city_share")
    return top_clients.join(city_totals, "ciudad").select(
        "ciudad", "nombre", "city_rank", "n", share
    )


def amount_percentiles(payments: DataFrame) -> DataFrame:
    """Compute the exact p50, p90 and p99 amounts and the share of large payments per city."""
    n_large = F.sum(when(is_large(), col("n_equal")).otherwise(0))
    return (
        cumulative_counts(payments, ["ciudad"], "importe")
        .groupBy("ciudad")
        .agg(
            F.sum("n_equal").alias("n"),
            *[
                nearest_rank("importe", percentile).alias(f"p{percentile}")
                for percentile in (50, 90, 99)
            ],
            (n_large / F.sum("n_equal")).alias("large_share"),
        )
    )


def top_clients_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten client names with the most payments in each city."""
    return top_clients_by_city(read_archive_payments(spark, data_dir))


def city_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact amount percentiles per city to check whether one threshold suits all cities."""
    return cast_decimals_to_double(
        amount_percentiles(read_archive_payments(spark, data_dir))
    )
