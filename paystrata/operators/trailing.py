"""Rolling sums over a trailing time window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, sequence

from paystrata.functions.amounts import sum_columns
from paystrata.functions.times import MINUTE, period_number

# Block size in window lengths, chosen so that few rows are replicated into the next block.
_SPANS_PER_BLOCK = 24


def trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    window_minutes: int,
    measures: Sequence[str],
) -> DataFrame:
    """Sum ``measures`` over the ``window_minutes`` up to each timestamp, both bounds inclusive.

    The result has one row per key and timestamp; timestamps must be whole minutes. Rows are
    pre-aggregated per minute and then windowed in time blocks, each overlapping the end of the
    previous block. This bounds the number of rows per key in a task, regardless of skew.
    """
    block_minutes = max(window_minutes, 1) * _SPANS_PER_BLOCK
    current_block = floor(col("_minute") / block_minutes)
    last_block = floor((col("_minute") + window_minutes) / block_minutes)
    window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_minute")
        .rangeBetween(-window_minutes, 0)
    )
    return (
        df.groupBy(*keys, time_col)
        .agg(*sum_columns(*measures))
        .withColumn("_minute", period_number(col(time_col), MINUTE))
        .withColumn("_block", explode(sequence(current_block, last_block)))
        .withColumns({name: F.sum(name).over(window) for name in measures})
        .where(col("_block") == current_block)
        .select(*keys, time_col, *measures)
    )
