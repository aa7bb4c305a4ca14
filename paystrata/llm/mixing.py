"""Source mixing by target weights, using only built-in DataFrame functions.

Each source gets a word budget. Its documents are ordered by a seeded hash, a distributed prefix sum
computes the number of words preceding each one, and the sequence is truncated at the budget. If the
budget exceeds the source's size, full epochs are taken first and the last epoch is truncated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from paystrata.llm.frames import PassthroughColumns, stage_table, total
from paystrata.llm.prefix_sums import PrefixSums
from paystrata.operators.numbering import dense_row_id

_WORD = r"[^\x20\x09-\x0D]+"
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select("source", isnull("source").alias("is_null")).distinct()
    numbered = dense_row_id(sources, ["is_null", "source"], "number")
    index = ((col("number") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", get(lit(list(map(float, cycle))), index).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document (``doc_id``, ``text``, ``source``).

    The total budget, ``share`` of all words, is split across sources by their ``weight`` in
    ``weights``. Each source is capped at ``max_epochs`` times its size, and any excess is
    redistributed to the others by weight. Adds ``size`` (in words), ``source_size``, the source's
    ``target``, and ``taken``, which includes repeats and sums to the rounded target per source.

    A null source is treated as its own source. Sources without a positive weight get no budget, and
    multiple weights for one source are summed. Null or blank texts contribute no words. Duplicate
    rows and rows with a null id count as separate documents. The result depends on the seed, not on
    the partitioning. Empty input returns an empty result.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "share must not be negative, and max_epochs must be at least 1"
        )
    passthrough = PassthroughColumns(
        docs,
        group=_source_group(),
        key=xxhash64(lit(seed), "doc_id", "text"),
        size=coalesce(regexp_count("text", lit(_WORD)), lit(0)).cast("bigint"),
    )
    prefix_sums = PrefixSums(passthrough.rows)
    source_weights = weights.groupBy(_source_group().alias("group")).agg(
        F.sum("weight").alias("weight")
    )
    sources = prefix_sums.totals().join(source_weights, "group", "left")
    sources = sources.select(
        "group",
        col("total").alias("source_size"),
        greatest(col("weight").cast("double"), lit(0.0)).alias("weight"),
    )
    with_offsets = prefix_sums.rows(
        _allocate_word_budgets(stage_table(sources, "sources"), share, max_epochs)
    )

    budget = F.round("target").cast("bigint")
    epoch_size = greatest("source_size", lit(1))
    last_epoch_words = least(
        "size", greatest(budget % epoch_size - col("before"), lit(0))
    )
    sampled_words = (
        call_function("div", budget, epoch_size) * col("size") + last_epoch_words
    )
    plan = with_offsets.withColumn("taken", sampled_words)
    return passthrough.restore(plan, "size", "source_size", "target", "taken")


def mix_documents(docs: DataFrame, weights: DataFrame, **options: float) -> DataFrame:
    """Apply ``plan_mix``, emitting each document with its original columns once per sampled epoch.

    In each source, the copy that crosses the budget is truncated after the last word that fits, and
    its ``n_chars`` column, if present, is updated.
    """
    updated_cols = [name for name in ("text", "n_chars") if name in docs.columns]
    passthrough = PassthroughColumns(docs, "doc_id", "source", *updated_cols)
    plan = plan_mix(passthrough.rows, weights, **options).where(col("taken") > 0)
    words_left = explode(sequence("taken", lit(1), -col("size")))
    is_truncated = col("words_left") < col("size")
    words = F.slice(split("text", _WORD_END), 1, col("words_left").cast("int"))
    truncated = {
        "text": array_join(words, ""),
        "n_chars": length(array_join(words, "")),
    }
    mixed = plan.withColumn("words_left", words_left).withColumns(
        {
            name: when(is_truncated, truncated[name]).otherwise(col(name))
            for name in updated_cols
        }
    )
    return passthrough.restore(mixed)


def _source_group() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct(col("source").alias("source"))


def _allocate_word_budgets(
    sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate words by weight, redistributing the excess until no more sources hit their cap."""
    total_budget = share * total(sources, col("source_size"))
    cap = col("source_size") * max_epochs
    allocation, prev_n_capped = lit(0.0), -1
    while True:
        is_capped = cap <= allocation
        n_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            target = least(cap.cast("double"), allocation)
            return sources.select("group", "source_size", target.alias("target"))
        allocation = col("weight") * (total_budget - capped_words) / uncapped_weight
        prev_n_capped = n_capped
