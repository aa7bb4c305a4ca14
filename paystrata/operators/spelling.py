"""Fuzzy string matching within edit distance 1, without pairwise comparisons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    explode,
    floor,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    monotonically_increasing_id,
    right,
    sequence,
    sha2,
    struct,
    substr,
    transform,
    unhex,
)

from paystrata.operators.numbering import dense_row_id
from paystrata.workspace import materialize

_BLOCK_LENGTH = 128


def best_within_one_edit(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """For each ``text``, return the smallest ``choice`` among candidates within edit distance 1.

    An edit is the insertion, deletion or substitution of one code point; exact matches also
    count. Texts without a matching candidate are omitted.

    Two texts match if and only if both fit a pattern "prefix, at most one character, suffix". A
    text of length n fits 2n + 1 patterns. The best candidate is chosen per pattern and then per
    text, so the cost does not depend on how many texts are similar to each other.
    """
    # Use numeric ids on both sides to avoid copying a text into each of its pattern rows.
    ranked = dense_row_id(candidates, ["choice", "text"], "rank")
    queries = materialize(
        texts.select("text").distinct().withColumn("id", monotonically_increasing_id())
    )
    best_rank = F.min("rank").alias("rank")
    per_pattern = _patterns(ranked, "rank").groupBy("pattern").agg(best_rank)
    per_text = (
        _patterns(queries, "id")
        .join(per_pattern.hint("merge"), "pattern")
        .groupBy("id")
    )
    best_matches = per_text.agg(best_rank).join(ranked.drop("text"), "rank")
    return best_matches.join(queries, "id").select("text", "choice")


def _patterns(df: DataFrame, id_col: str) -> DataFrame:
    """Return one row per pattern of ``text``, with the pattern hashed to a fixed-size digest."""
    prefix_length = (col("variant") / 2).cast("int")
    prefix = left("middle", prefix_length)
    suffix = substr("middle", col("variant") - prefix_length + 1)
    # Wildcard positions with a full block on either side belong to another middle segment.
    first_variant = greatest(lit(0), 2 * (length("middle") - _BLOCK_LENGTH) + 1)
    last_variant = least(2 * length("middle"), lit(2 * _BLOCK_LENGTH - 1))
    return (
        df.select(id_col, inline(_middle_segments()))
        .withColumn("variant", explode(sequence(first_variant, last_variant)))
        .select(id_col, unhex(_digest(concat("ends", prefix), suffix)).alias("pattern"))
    )


def _middle_segments() -> Column:
    """List the ways to trim full blocks from the ends of ``text``, leaving less than two blocks.

    Each pattern's wildcard falls in one such ``middle``. The trimmed ``ends`` are hashed once per
    segment, which avoids rescanning a long text for each of its characters.
    """
    n_blocks = floor(length("text") / _BLOCK_LENGTH)

    def build_segment(index: Column) -> Column:
        prefix_length = floor(index / 2) * _BLOCK_LENGTH
        suffix_length = (n_blocks - ceil(index / 2)) * _BLOCK_LENGTH
        middle = substr(
            "text", prefix_length + 1, length("text") - prefix_length - suffix_length
        )
        ends_digest = _digest(left("text", prefix_length), right("text", suffix_length))
        return struct(middle.alias("middle"), ends_digest.alias("ends"))

    return transform(sequence(lit(0), 2 * n_blocks), build_segment)


def _digest(prefix: Column, suffix: Column) -> Column:
    return sha2(concat(length(prefix).cast("string"), lit(":"), prefix, suffix), 256)
