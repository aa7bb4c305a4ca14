"""Consecutive row ids without shuffling all rows into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from paystrata.operators.lookup import Lookup
from paystrata.operators.ordered import OrderedGroups, running_sum
from paystrata.workspace import materialize, materialize_as_parquet

# monotonically_increasing_id stores a row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_MASK = 2**33 - 1


def dense_row_id(df: DataFrame, order_by: Sequence[str], id_col: str) -> DataFrame:
    """Assign consecutive ids starting at 1, sorted by ``order_by``, which must have no ties.

    Rows are range-partitioned, then sorted and numbered within each partition. Only the row count
    of each partition is collected to the driver, to compute its starting id.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # Range boundaries vary between evaluations, so materialize before counting.
    indexed = materialize(
        partitioned.select(
            "*",
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK).alias("_place"),
        )
    )
    counts = dict(indexed.groupBy("_range").count().collect())
    ordered_counts = [counts.get(i, 0) for i in range(max(counts, default=0))]
    start_ids = lit(list(accumulate(ordered_counts, initial=1)))
    row_id = get(start_ids, col("_range")) + col("_place")
    return indexed.withColumn(id_col, row_id).drop("_range", "_place")


def read_order_id(df: DataFrame, block_cols: Sequence[str], id_col: str) -> DataFrame:
    """Assign consecutive ids starting at 0, sorted by ``block_cols`` and then by read order.

    A block's rows must be read contiguously by one task, as in a file split. Only the blocks are
    sorted; their rows are not shuffled as long as the block offsets can be broadcast.
    """
    indexed = materialize_as_parquet(
        df.withColumn("_place", monotonically_increasing_id()), "read-order"
    )
    blocks = indexed.groupBy(*block_cols).agg(
        count("*").alias("_size"), F.min("_place").alias("_first"), lit(0).alias("_all")
    )
    ordered_blocks = OrderedGroups.of(materialize(blocks), ["_all"], block_cols)
    block_ends = ordered_blocks.annotate(_end=running_sum("_size"))
    offset = (col("_end") - col("_size") - col("_first")).alias("_shift")
    joined = Lookup(block_ends.rows.select(*block_cols, offset), block_cols).attach(
        indexed, spread_by="_place"
    )
    return joined.select(*df.columns, (col("_place") + col("_shift")).alias(id_col))
