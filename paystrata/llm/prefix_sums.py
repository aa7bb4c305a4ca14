"""Distributed prefix sums ordered by a hash key.

Hash keys are uniformly distributed, so their leading bits partition a group of any size into
balanced ranges. The ranges need no sampling and are deterministic across retries. Only the
per-range subtotals are sorted across a group; rows are shuffled once and sorted within each range.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, struct

from paystrata.llm.frames import shuffle_partitions, stage_table

_RANGES_PER_PARTITION = 8


class PrefixSums:
    """Prefix sums of ``size`` per non-null ``group``, ordered by the 64-bit hash ``key``."""

    def __init__(self, df: DataFrame):
        range_bits = (_RANGES_PER_PARTITION * shuffle_partitions(df) - 1).bit_length()
        self._rows = df.withColumn(
            "range", struct("group", shiftright("key", 64 - range_bits))
        )
        range_sums = self._rows.groupBy("range").agg(F.sum("size").alias("size"))
        self._ranges = stage_table(range_sums, "range-sums")

    def totals(self) -> DataFrame:
        """Return the ``total`` size of each ``group``."""
        grouped = self._ranges.select("range.group", "size").groupBy("group")
        return grouped.agg(F.sum("size").alias("total"))

    def rows(self, group_attributes: DataFrame | None = None) -> DataFrame:
        """Return the rows with their exclusive prefix sum in ``before``.

        If given, ``group_attributes`` is inner-joined on ``group``. The order of rows with equal
        keys is unspecified.
        """
        ranges = self._ranges.withColumn("group", col("range.group"))
        range_offsets = ranges.withColumn(
            "start", _exclusive_prefix_sum("group", "range")
        ).drop("size")
        if group_attributes is not None:
            range_offsets = range_offsets.join(group_attributes, "group")
        joined = self._rows.join(range_offsets.drop("group"), "range")
        prefix_sum = col("start") + _exclusive_prefix_sum("range", "key")
        return joined.withColumn("before", prefix_sum).drop("range", "start")


def _exclusive_prefix_sum(partition_by: str, order_by: str):
    window_spec = (
        Window.partitionBy(partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window_spec) - col("size")
