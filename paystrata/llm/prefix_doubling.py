"""Distributed suffix ranking by prefix doubling, discarding unique suffixes along the way.

A suffix is represented by its ``position`` and first ``symbol``. Its rank over ``2h`` symbols is
derived from the ``h``-symbol ranks at ``position`` and ``position + h`` (Manber and Myers, 1993).
A suffix with a unique rank can never tie again, nor can one whose prefix extends into it, so both
are discarded (Dementiev, Kärkkäinen, Mehnert and Sanders, 2008).

Rank pairs are aggregated before sorting, and ranks are mapped back to positions with a join that
Spark can split on skew, so no task has to hold all occurrences of a frequent prefix.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit, monotonically_increasing_id

from paystrata.llm.frames import stage_table


def rank_tied_suffixes(suffixes: DataFrame) -> DataFrame:
    """Rank the suffix at each ``position`` of a staged table by its first ``depth`` symbols.

    ``position + depth`` must be non-decreasing across rows. Returns ``position``, ``depth`` and
    ``rank``. Within a depth, ranks follow suffix order, and two suffixes are equal if and only if
    their ranks are. Unique suffixes may be omitted.
    """
    ranks = _rerank_suffixes(suffixes, ["symbol"])
    prefix_length = 1
    final_ranks = [ranks.where(col("depth") == 1)]
    while not ranks.where(col("depth") > prefix_length).isEmpty():
        # The last step may use a smaller offset, so the two halves overlap and end at the depth.
        offset = least(lit(prefix_length), col("depth") - prefix_length)
        heads = ranks.where(col("depth") > prefix_length).withColumns(
            {"offset": offset, "later": col("position") + offset}
        )
        tails = ranks.where(col("depth") >= prefix_length).select(
            col("position").alias("later"), col("rank").alias("later_rank")
        )
        pairs = stage_table(heads.join(tails, "later").drop("later"), "rank-pairs")
        ranks = _rerank_suffixes(pairs, ["rank", "later_rank", "offset"])
        prefix_length = 2 * prefix_length
        final_ranks.append(ranks.where(col("depth") <= prefix_length))
    return reduce(DataFrame.union, final_ranks)


def _rerank_suffixes(suffixes: DataFrame, key_columns: list[str]) -> DataFrame:
    """Assign each suffix a ``rank`` in key order, dropping suffixes whose key is unique."""
    duplicate_keys = suffixes.groupBy(*key_columns).count().where(col("count") > 1)
    key_ranks = duplicate_keys.orderBy(*key_columns).select(
        *key_columns, monotonically_increasing_id().alias("place")
    )
    ranked = suffixes.join(key_ranks, key_columns).select(
        "position", "depth", col("place").alias("rank")
    )
    return stage_table(ranked, "ranks")
