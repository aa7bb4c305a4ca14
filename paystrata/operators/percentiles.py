"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from paystrata.operators.ordered import OrderedGroups, group_sum, running_sum
from paystrata.workspace import materialize


def cumulative_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return a cumulative histogram with one row per group and distinct value.

    ``n_equal`` is the value's row count, ``n_up_to`` the inclusive cumulative count and ``n_all``
    the group size. Unlike Spark's exact percentile, this does not hold a group's values in memory.
    """
    histogram = materialize(
        df.groupBy(*keys, value_col).agg(count("*").alias("n_equal"))
    )
    groups = OrderedGroups.of(histogram, keys, [value_col])
    return groups.annotate(
        n_up_to=running_sum("n_equal"), n_all=group_sum("n_equal")
    ).rows


def nearest_rank(value_col: str, percent: int) -> Column:
    """Aggregate ``cumulative_counts`` output to the value at rank ``ceil(percent * n / 100)``."""
    return F.min(when(col("n_up_to") * 100 >= col("n_all") * percent, col(value_col)))
