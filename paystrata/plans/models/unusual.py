"""Score how anomalous each payment is for its account.

The anomaly score is the sum of three components. Each is a negative log-likelihood ratio: 0 for
the account's typical behavior, plus 1 for every factor of e by which the payment is less likely:

* amount: log-scale distance from the account's *other* amounts, adjusted for the description's
  price level so that rent is not flagged just for costing more than a bus ticket;
* hour: how rarely the account's other payments fall in that part of the day;
* place: how rare the city is for the account compared with its typical cities.

Profiles are smoothed toward global statistics, which dominate for accounts with few payments.
Payments without an account are scored as a single group.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expm1,
    get,
    greatest,
    hour,
    lit,
    log,
    log1p,
    lower,
    struct,
    when,
    zeroifnull,
)

from paystrata.functions.amounts import cast_decimals_to_double, sum_columns
from paystrata.operators.lookup import Lookup
from paystrata.sources.archive import read_archive_payments
from paystrata.workspace import materialize

# About a thousand times less likely than the account's typical payments.
ALERT_SCORE_THRESHOLD = 7.0

_OUTPUT_COLUMNS = ("payment_id", "cuentacorriente", "fecha", "importe")
_HOURS_PER_DAY_PART = 3
_DAY_PART_COLUMNS = [f"n_part_{part}" for part in range(24 // _HOURS_PER_DAY_PART)]
_PROFILE_SUM_COLUMNS = ["n", "size_sum", "size_squares", *_DAY_PART_COLUMNS]

# Pseudo-count used to smooth each account's profile toward the global statistics.
_PRIOR_PAYMENTS = 3
# Variance floor, so a 10% difference is never anomalous even if the account's amount is constant.
_MIN_VARIANCE = 0.01
# Minimum number of payments for a description to get its own price level.
_MIN_PRICED_PAYMENTS = 30


def compute_anomaly_scores(
    payments: DataFrame, alert_threshold: float = ALERT_SCORE_THRESHOLD
) -> DataFrame:
    """Return each payment with three component scores, their sum ``score`` and ``main_reason``.

    ``is_unusual`` is true when the score is at least ``alert_threshold``, regardless of amount.
    """
    features = _extract_features(payments)
    place_stats = materialize(_aggregate_by_payer_and_place(features))
    profile_lookup = Lookup(_build_payer_profiles(place_stats), ["payer"])
    global_stats = (
        profile_lookup.table.agg(*sum_columns(*_PROFILE_SUM_COLUMNS)).fillna(1).first()
    )
    place_lookup = Lookup(
        place_stats.select("payer", "place", col("n").alias("n_here")),
        ["payer", "place"],
    )
    enriched = profile_lookup.attach(
        place_lookup.attach(features, spread_by="payment_id"), spread_by="payment_id"
    )

    expected_size = _smoothed_leave_one_out_mean(
        col("size_sum") - col("size"), global_stats.size_sum / global_stats.n
    )
    score_exprs = {
        "amount": _amount_anomaly_score(expected_size, global_stats),
        "hour": _hour_anomaly_score(global_stats),
        "place": _place_anomaly_score(),
    }
    score_columns = {reason: col(f"{reason}_surprise") for reason in score_exprs}
    scored_reasons = [
        struct(column.alias("size"), lit(reason).alias("reason"))
        for reason, column in score_columns.items()
    ]
    score = reduce(add, score_columns.values())
    result_columns = {
        "score": score,
        "main_reason": greatest(*scored_reasons).reason,
        "is_unusual": score >= alert_threshold,
    }
    return enriched.select(
        *_OUTPUT_COLUMNS,
        expm1(expected_size + col("price_level")).alias("usual_amount"),
        *[expr.alias(f"{reason}_surprise") for reason, expr in score_exprs.items()],
    ).withColumns(result_columns)


def unusual_payment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each payment's amount, hour and place deviate from its account's profile."""
    return cast_decimals_to_double(
        compute_anomaly_scores(read_archive_payments(spark, data_dir))
    )


def _extract_features(payments: DataFrame) -> DataFrame:
    """Extract scoring features. ``size`` is the log amount minus the description's price level."""
    text_columns = lower("ciudad").alias("place"), lower("descripcion").alias("kind")
    normalized = materialize(payments.select(*_OUTPUT_COLUMNS, *text_columns))
    log_amount = log1p(F.abs("importe"))
    description_stats = materialize(
        normalized.groupBy("kind").agg(
            count("*").alias("n"), F.sum(log_amount).alias("log_sum")
        )
    )
    (global_mean,) = description_stats.agg(
        zeroifnull(F.sum("log_sum") / F.sum("n"))
    ).first()
    price_levels = description_stats.where(col("n") >= _MIN_PRICED_PAYMENTS).select(
        "kind", (col("log_sum") / col("n") - global_mean).alias("price_level")
    )
    enriched = Lookup(price_levels, ["kind"]).attach(normalized, spread_by="payment_id")
    return enriched.fillna(0.0, ["price_level"]).withColumns(
        {
            "payer": coalesce("cuentacorriente", lit("")),
            "size": log_amount - col("price_level"),
            "day_part": (hour("fecha") / _HOURS_PER_DAY_PART).cast("int"),
        }
    )


def _aggregate_by_payer_and_place(features: DataFrame) -> DataFrame:
    return features.groupBy("payer", "place").agg(
        count("*").alias("n"),
        F.sum("size").alias("size_sum"),
        F.sum(col("size") ** 2).alias("size_squares"),
        *[
            count_if(col("day_part") == i).alias(name)
            for i, name in enumerate(_DAY_PART_COLUMNS)
        ],
    )


def _build_payer_profiles(place_stats: DataFrame) -> DataFrame:
    place_count = when(col("place").isNotNull(), col("n"))
    mean_log_count = F.sum(place_count * log(place_count)) / F.sum(place_count)
    return place_stats.groupBy("payer").agg(
        *sum_columns(*_PROFILE_SUM_COLUMNS), mean_log_count.alias("typical_log_visits")
    )


def _smoothed_leave_one_out_mean(
    leave_one_out_sum: Column, prior_mean: Column | float
) -> Column:
    """Return the mean over the account's other payments, smoothed toward ``prior_mean``."""
    return (leave_one_out_sum + _PRIOR_PAYMENTS * prior_mean) / (
        col("n") - 1 + _PRIOR_PAYMENTS
    )


def _amount_anomaly_score(expected_size: Column, global_stats: Row) -> Column:
    leave_one_out_squares = col("size_squares") - col("size") ** 2
    variance = (
        _smoothed_leave_one_out_mean(
            leave_one_out_squares, global_stats.size_squares / global_stats.n
        )
        - expected_size**2
    )
    return (col("size") - expected_size) ** 2 / (
        2 * greatest(variance, lit(_MIN_VARIANCE))
    )


def _hour_anomaly_score(global_stats: Row) -> Column:
    shares = [
        _smoothed_leave_one_out_mean(
            col(name) - (col("day_part") == part).cast("int"),
            global_stats[name] / global_stats.n,
        )
        for part, name in enumerate(_DAY_PART_COLUMNS)
    ]
    return log(greatest(*shares) / get(array(*shares), col("day_part")))


def _place_anomaly_score() -> Column:
    return greatest(col("typical_log_visits") - log("n_here"), lit(0.0))
