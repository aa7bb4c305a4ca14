"""Approximate frequent items using a fixed number of counters.

This is the Misra-Gries summary in its mergeable form (Agarwal et al., "Mergeable summaries", 2012).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc


def merge_counters(counters: DataFrame, item_col: str, capacity: int) -> DataFrame:
    """Merge exact counts and earlier summaries (``item_col``, ``n``) into up to ``capacity`` rows.

    After any number of merges over N total occurrences, an item's counter (0 if it has none) is
    never above its true count and at most N / (capacity + 1) below it. The counters are read twice.
    """
    totals = counters.groupBy(item_col).agg(F.sum("n").alias("n"))
    top_items = totals.orderBy(desc("n"), item_col).limit(capacity + 1)
    n_items, min_count = top_items.agg(count("*"), F.min("n")).first()
    decrement = min_count if n_items > capacity else 0
    return top_items.withColumn("n", col("n") - decrement).where(col("n") > 0)
