"""Segment accounts by payment behavior using k-means clustering."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log,
    log1p,
    stddev_pop,
)

from paystrata.functions.rules import is_leisure
from paystrata.sources.archive import read_archive_payments
from paystrata.sources.records import filter_has_account
from paystrata.workspace import materialize

FEATURES = ("log_n", "log_amount", "leisure_share", "city_spread")

_SEED = 7
_MAX_ATTEMPTS = 10


def build_account_features(payments: DataFrame) -> DataFrame:
    """Compute each account's log count, log mean amount, leisure share and distinct city ratio."""
    return (
        filter_has_account(payments)
        .groupBy("cuentacorriente")
        .agg(
            log(count("*")).alias("log_n"),
            log1p(F.sum(F.abs("importe")).cast("double") / count("*")).alias(
                "log_amount"
            ),
            (count_if(is_leisure()) / count("*")).alias("leisure_share"),
            (count_distinct("ciudad") / count("*")).alias("city_spread"),
        )
    )


def with_segments(accounts: DataFrame, n_segments: int = 5) -> DataFrame:
    """Add a zero-based ``segment`` column by running k-means on the standardized features.

    The number of segments is capped at the number of distinct feature vectors.
    """
    accounts = materialize(accounts)
    k = accounts.select(*FEATURES).distinct().limit(n_segments).count()
    if k < 2:
        return accounts.withColumn("segment", lit(0))
    points = _standardize_features(accounts)
    return _fit_kmeans_with_retries(points, k).transform(points).drop("point")


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five segments by payment frequency, amount, location and category."""
    return with_segments(build_account_features(read_archive_payments(spark, data_dir)))


def _standardize_features(accounts: DataFrame) -> DataFrame:
    """Add a ``point`` vector of features scaled to mean 0 and variance 1; constants become 0."""
    feature_stats = accounts.agg(
        *[array(avg(name), stddev_pop(name)) for name in FEATURES]
    ).first()
    scaled = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    ]
    return accounts.withColumn("point", array_to_vector(array(*scaled)))


def _fit_kmeans_with_retries(points: DataFrame, k: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed and more initialization steps if a cluster is empty."""
    for attempt in range(_MAX_ATTEMPTS):
        model = KMeans(
            k=k,
            featuresCol="point",
            predictionCol="segment",
            initSteps=2 + attempt * k,
            maxIter=100,
            tol=0.01,
            seed=_SEED + attempt,
        ).fit(points)
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"k-means found fewer than {k} segments in {_MAX_ATTEMPTS} attempts"
    )
