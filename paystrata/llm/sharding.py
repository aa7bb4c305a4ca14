"""Deterministic shuffling into evenly sized shards, using only DataFrame functions.

Rows are numbered from 0, and a keyed Feistel network maps each row number to its position in the
shuffled order (Black and Rogaway, "Ciphers with arbitrary finite domains", 2002). Shard and slot
are derived from that position, so they can be recomputed from the row number, row count and seed,
and reshuffling for another epoch does not require renumbering.
"""

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from paystrata.llm.frames import PassthroughColumns, total
from paystrata.llm.prefix_sums import PrefixSums

_FEISTEL_ROUNDS = 8


def assign_shards(docs: DataFrame, n_shards: int, *, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` to documents with a ``doc_id`` and a ``text``.

    Shard sizes differ by at most one row, and slots within a shard are consecutive from 0. Rows
    are numbered by a hash of id and text, independently of the seed and partitioning. Null ids and
    texts are treated like any other value. Rows with the same id and text get distinct positions,
    in unspecified order. Empty input produces an empty result.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    passthrough = PassthroughColumns(
        docs, group=lit(0), key=xxhash64("doc_id", "text"), size=lit(1)
    )
    prefix_sums = PrefixSums(passthrough.rows)
    n_rows = total(prefix_sums.totals(), col("total"))
    numbered = prefix_sums.rows().withColumnRenamed("before", "row_number")
    shuffled = numbered.withColumn(
        "position", permute_index(col("row_number"), n_rows, seed)
    )
    sharded = shuffled.withColumns(
        {
            "shard": (col("position") % n_shards).cast("int"),
            "slot": call_function("div", col("position"), lit(n_shards)),
        }
    )
    return passthrough.restore(sharded, "row_number", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files by name yields slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def permute_index(index: Column, n_rows: int, seed: int = 0) -> Column:
    """Map an index to its position in a seeded permutation of ``0 .. n_rows - 1``.

    The Feistel domain size is the smallest perfect square that covers all rows. Out-of-range
    results are permuted again (cycle walking). Fewer than ``2 * sqrt(n_rows)`` values are out of
    range, which bounds both the number and length of walks, so every walk runs to completion.
    """
    radix = isqrt(max(n_rows, 1) - 1) + 1
    steps = array_repeat(lit(0), radix * radix - n_rows)

    def walk_step(position: Column, _: Column) -> Column:
        return when(position < n_rows, position).otherwise(
            _feistel(position, radix, seed)
        )

    def cycle_walk(position: Column) -> Column:
        return when(position < n_rows, position).otherwise(
            aggregate(steps, position, walk_step)
        )

    return transform(array(_feistel(index.cast("bigint"), radix, seed)), cycle_walk)[0]


def _feistel(index: Column, radix: int, seed: int) -> Column:
    """Permute ``0 .. radix**2 - 1``, using the index's two base-``radix`` digits as the halves."""

    def make_state(left: Column, right: Column) -> Column:
        return struct(left.alias("left"), right.alias("right"))

    def apply_round(state: Column, round_number: Column) -> Column:
        round_hash = pmod(xxhash64(lit(seed), round_number, state["right"]), lit(radix))
        return make_state(state["right"], (state["left"] + round_hash) % radix)

    return aggregate(
        sequence(lit(1), lit(_FEISTEL_ROUNDS)),
        make_state(call_function("div", index, lit(radix)), index % radix),
        apply_round,
        lambda state: state["left"] * radix + state["right"],
    )
