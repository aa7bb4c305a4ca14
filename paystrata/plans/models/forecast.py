"""Forecast each card company's daily commission from its trend and weekly seasonality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    dayofweek,
    explode,
    lit,
    regr_slope,
    sequence,
    unix_date,
    when,
    zeroifnull,
)

from paystrata.functions.times import pay_day
from paystrata.operators.metrics import card_commissions
from paystrata.sources.archive import read_archive_payments
from paystrata.workspace import materialize

FIRST_TRAINING_DAY = date(2008, 10, 1)
LAST_TRAINING_DAY = date(2009, 1, 20)
LAST_FORECAST_DAY = date(2009, 1, 31)


def forecast_commissions(
    payments: DataFrame,
    first_training_day: date,
    last_training_day: date,
    last_forecast_day: date,
) -> DataFrame:
    """Return daily ``forecast`` and ``actual`` commission after training, to ``last_forecast_day``.

    For each company with payments in the training period, fit a least-squares model with one slope
    and an intercept per weekday, treating days without payments as 0. The fit has a closed form:
    the slope comes from regressing commission on time after centring both within each weekday.
    """
    if (last_training_day - first_training_day).days < 7:
        raise ValueError(
            "a slope and seven weekday constants need at least eight training days"
        )
    day = col("pay_day")
    is_training = day <= last_training_day
    daily_commissions = materialize(
        card_commissions(payments, [pay_day()]).where(col("tarjeta").isNotNull())
    ).where(day.between(first_training_day, last_forecast_day))
    date_range = explode(
        sequence(lit(first_training_day), lit(last_forecast_day))
    ).alias("pay_day")
    date_spine = (
        daily_commissions.where(is_training)
        .select("tarjeta")
        .distinct()
        .select("tarjeta", date_range)
    )
    series = date_spine.join(
        daily_commissions, ["tarjeta", "pay_day"], "left"
    ).withColumns(
        {"time": unix_date(day), "actual": zeroifnull("commission").cast("double")}
    )

    # Window partitions stay small: one row per calendar day.
    company_window = Window.partitionBy("tarjeta")
    weekday_window = Window.partitionBy("tarjeta", dayofweek(day))
    centred = series.withColumns(
        {
            "level": avg(when(is_training, col("actual"))).over(weekday_window),
            "elapsed": col("time")
            - avg(when(is_training, col("time"))).over(weekday_window),
        }
    )
    deviation = when(is_training, col("actual") - col("level"))
    slope = regr_slope(deviation, "elapsed").over(company_window)
    return (
        centred.withColumn("forecast", col("level") + slope * col("elapsed"))
        .where(~is_training)
        .select("tarjeta", "pay_day", "forecast", "actual")
    )


def commission_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card company's forecast and actual commission for 21 to 31 January 2009."""
    payments = read_archive_payments(spark, data_dir)
    return forecast_commissions(
        payments, FIRST_TRAINING_DAY, LAST_TRAINING_DAY, LAST_FORECAST_DAY
    )
