"""Document scoring with a context-tree weighting model trained on the corpus itself.

1. Count every byte of the training texts together with its ``depth`` preceding bytes.
2. Partition the counts into *subtrees* that span the deepest three levels. Subtrees are
   independent, so tasks compute their weighted probabilities separately.
3. Aggregate the subtree roots into the *upper trees*, the remaining levels, one per binary
   decision. Tasks weight those and give each subtree its upper tree's contribution to a prediction.
4. Compute the code length of every context and byte within each subtree.
5. Join the code lengths back to the texts and sum them per text.

Subtrees and upper trees each have at most 2**24 leaves, and the model is never collected in one
place. Word counts go through the same exchange to provide a unigram baseline.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, shiftright, when

from paystrata.llm.arrays import (
    sizes_to_offsets,
    batch_slices,
    run_offsets,
    sorted_unique,
    sum_by_key,
)
from paystrata.llm.context_tree import (
    upper_tree_mixture,
    get_leaf_and_bit,
    leaves,
    parents,
    build_weighted_level,
)
from paystrata.llm.exchange import Exchange, LookupFn
from paystrata.llm.frames import (
    PassthroughColumns,
    cogroup_by_keys,
    hash_bucket,
    stage_with_cleanup,
    group_count,
    stage_table,
    total,
)
from paystrata.llm.texts import distinct_texts, join_text_results
from paystrata.llm.words import Words, split_words

_SUBTREE_LEVELS = 3
_GRAMS_PER_TASK = 2**19
_END_BYTE = ord("\n")
# Key of the end-of-text token; all larger keys are hashed words.
_END_TOKEN = 2**62
# Code lengths are stored as integer multiples of this many bits, so sums are order-independent.
_BIT_UNIT = 2.0**-20

_NODE_SUMS = ("zeros", "ones", "log_weighted")
_UPPER_TREE_COLUMNS = ["node", "for_zero", "for_one", "rest"]
_SCORE_TYPES = {
    "n_tokens": "bigint",
    "n_known": "bigint",
    "train_tokens": "bigint",
    "base_score": "double",
    "score": "double",
    "bits_per_byte": "double",
}


def score_documents(
    docs: DataFrame, learn_from: Column, *, depth: int = 5
) -> DataFrame:
    """Score the full ``text`` of every document, training on rows where ``learn_from`` is true.

    Each text is normalized to its words, with A to Z lowercased and one space after each word,
    followed by an end marker. Adds ``score``, the log10 probability of that sequence using contexts
    of up to ``depth`` bytes, and the equivalent ``bits_per_byte``. As a baseline, ``base_score`` is
    the log10 probability under a unigram model with add-0.5 smoothing; ``n_known`` of the text's
    ``n_tokens`` (words plus the end marker) occur among the ``train_tokens``.

    A null or blank text consists of the end marker only. A null ``learn_from`` is treated as false.
    Duplicate rows each count in training and get the same scores. With no training data, each byte
    costs eight bits and the base score is 0. Empty input returns an empty result.
    """
    if not _SUBTREE_LEVELS <= depth <= 6:
        raise ValueError(f"depth must be from {_SUBTREE_LEVELS} to 6")
    passthrough = PassthroughColumns(docs, "text", learn_from=learn_from)
    scores = stage_with_cleanup(
        docs.sparkSession, lambda: _text_scores(passthrough.rows, depth), "scores"
    )
    return passthrough.restore(
        join_text_results(passthrough.rows, scores), *_SCORE_TYPES
    )


def _text_scores(docs: DataFrame, depth: int) -> DataFrame:
    """Compute the scores of each distinct text, keyed by ``digest``."""
    texts = distinct_texts(docs, lessons=count_if("learn_from"))
    exchange = Exchange(
        texts.select("digest", "text", "lessons"),
        ["digest"],
        total(texts, col("n_bytes") + depth),
        chunk_bytes=2**24,
        bucket_bytes=2**24,
    )
    partial_counts = stage_table(
        exchange.tallies(lambda chunk: _count_grams_and_tokens(chunk, depth)), "tallies"
    )
    counts = stage_table(exchange.counts(partial_counts), "counts")

    is_token = col("key") >= _END_TOKEN
    train_tokens, vocab_size, n_grams = counts.agg(
        coalesce(F.sum(when(is_token, col("count"))), lit(0)),
        count_if(is_token & (col("count") > 0)),
        count_if(~is_token),
    ).first()
    code_lengths = _code_lengths(counts.where(~is_token), n_grams, depth)
    model = stage_table(code_lengths.union(counts.where(is_token)), "model")
    lookup_results = stage_table(exchange.values(partial_counts, model), "replies")

    def score_chunk(chunk: pa.Table, lookup: LookupFn) -> pa.Table:
        batches = [batch for _, batch in _iter_batches(chunk, depth)]
        keys = sorted_unique(
            np.concatenate(
                [k for batch in batches for k in (batch.grams, batch.tokens)]
            )
        )
        values = lookup(keys)
        scored = [
            batch.scores(
                lambda batch_keys: values[keys.searchsorted(batch_keys)],
                train_tokens,
                vocab_size,
            )
            for batch in batches
        ]
        return pa.concat_tables(scored).append_column("digest", chunk["digest"])

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _SCORE_TYPES.items()
    )
    return exchange.revisit(lookup_results, score_chunk, f"{schema}, digest binary")


def _code_lengths(grams: DataFrame, n_grams: int, depth: int) -> DataFrame:
    """Compute each n-gram's code length, as ``value``, from its ``key`` and ``count``."""
    subtree = shiftright(col("key") % 256**depth, 8 * (_SUBTREE_LEVELS - 1))
    grams = grams.withColumn(
        "task", hash_bucket(group_count(grams, n_grams, _GRAMS_PER_TASK), subtree)
    )

    def compute_subtree_roots(gram_counts: pa.Table) -> pa.Table:
        columns = ["node", *_NODE_SUMS]
        roots = pa.concat_tables(
            pa.table([*level[:4]], columns)
            for level, *_ in _evaluate_subtrees(gram_counts, depth)
        )
        return roots.append_column(
            "task", pa.repeat(gram_counts["task"][0], len(roots))
        )

    def compute_upper_tree(node_sums: pa.Table) -> pa.Table:
        node_sums = node_sums.sort_by("node")
        leaf_level = build_weighted_level(
            *(node_sums[name].to_numpy() for name in ("node", *_NODE_SUMS))
        )
        return pa.table(
            [
                leaf_level.nodes,
                *upper_tree_mixture(leaf_level, depth - _SUBTREE_LEVELS),
            ],
            _UPPER_TREE_COLUMNS,
        )

    def compute_code_lengths(gram_counts: pa.Table, upper_trees: pa.Table) -> pa.Table:
        upper_trees = upper_trees.sort_by("node")
        nodes, p_zero, p_one, subtree_weight = (
            upper_trees[name].to_numpy() for name in _UPPER_TREE_COLUMNS
        )
        code_lengths = np.zeros(len(gram_counts))
        for roots, root_idx, bits, probabilities in _evaluate_subtrees(
            gram_counts, depth
        ):
            parent_idx = nodes.searchsorted(roots.nodes >> 8)[root_idx]
            p_upper = np.where(bits, p_one[parent_idx], p_zero[parent_idx])
            code_lengths -= np.log2(
                p_upper + subtree_weight[parent_idx] * probabilities
            )
        quantized = np.rint(code_lengths / _BIT_UNIT).astype(np.int64)
        return pa.table({"key": gram_counts["key"], "value": quantized})

    roots = grams.groupBy("task").applyInArrow(
        compute_subtree_roots,
        "node bigint, zeros double, ones double, log_weighted double, task int",
    )
    roots = stage_table(
        roots.withColumn("node", shiftright("node", 8)), "subtree-roots"
    )
    upper_trees = (
        roots.groupBy("node")
        .agg(*[F.sum(name).alias(name) for name in _NODE_SUMS])
        .withColumn("decision", shiftright("node", 8 * (depth - _SUBTREE_LEVELS)))
        .groupBy("decision")
        .applyInArrow(
            compute_upper_tree,
            "node bigint, for_zero double, for_one double, rest double",
        )
    )
    task_mixtures = stage_table(
        roots.select("node", "task").distinct().join(upper_trees, "node"), "crowns"
    )
    return cogroup_by_keys(grams, task_mixtures, "task").applyInArrow(
        compute_code_lengths, "key bigint, value bigint"
    )


def _evaluate_subtrees(gram_counts: pa.Table, depth: int) -> Iterator[tuple]:
    """Yield subtree roots and each n-gram's root index, bit and probability, per bit position."""
    grams = gram_counts["key"].to_numpy()
    counts = gram_counts["count"].to_numpy()
    for bit_position in range(8):
        nodes, bits = get_leaf_and_bit(grams, depth, bit_position)
        level, node_idx = leaves(nodes, bits, counts)
        probabilities = level.mix(node_idx, bits, 0.0)
        for _ in range(_SUBTREE_LEVELS - 1):
            level, parent_idx = parents(level)
            node_idx = parent_idx[node_idx]
            probabilities = level.mix(node_idx, bits, probabilities)
        yield level, node_idx, bits, probabilities


class _TextBatch:
    """Byte n-grams and tokens for a batch of texts."""

    def __init__(self, texts: pa.ChunkedArray, depth: int):
        words = split_words(texts)
        self.grams, self._runs, self._gram_text = _sorted_grams(words, depth)
        word_keys = (words.vocabulary >> np.uint64(2)).astype(np.int64) | _END_TOKEN | 1
        self.tokens = np.append(word_keys, _END_TOKEN)
        self._entries = np.insert(words.entries, words.bounds[1:], len(word_keys))
        self._n_tokens = np.diff(words.bounds) + 1

    def counts(self, sample_weights: np.ndarray) -> list[np.ndarray]:
        """Return n-gram and token counts, weighted by how often each text occurs in training."""
        token_counts = np.bincount(
            self._entries, np.repeat(sample_weights, self._n_tokens)
        )
        return [
            np.add.reduceat(sample_weights[self._gram_text], self._runs[:-1]),
            token_counts,
        ]

    def scores(self, lookup: LookupFn, train_tokens: int, vocab_size: int) -> pa.Table:
        """Score each text, using ``lookup`` for n-gram code lengths and token counts."""
        code_lengths = np.repeat(lookup(self.grams) * _BIT_UNIT, np.diff(self._runs))
        bits = np.bincount(self._gram_text, code_lengths)
        counts = lookup(self.tokens)
        log_probs = np.log10((counts + 0.5) / (train_tokens + 0.5 * (vocab_size + 1)))
        starts = sizes_to_offsets(self._n_tokens)[:-1]
        return pa.table(
            {
                "n_tokens": self._n_tokens,
                "n_known": np.add.reduceat(
                    (counts > 0)[self._entries], starts, dtype=np.int64
                ),
                "train_tokens": np.full(len(starts), train_tokens),
                "base_score": np.add.reduceat(log_probs[self._entries], starts),
                "score": -bits * np.log10(2),
                "bits_per_byte": bits / np.bincount(self._gram_text),
            }
        )


def _iter_batches(chunk: pa.Table, depth: int) -> Iterator[tuple[slice, _TextBatch]]:
    for row_slice in batch_slices(
        chunk["text"], most_rows=2 ** min(_spare_bits(depth), 16)
    ):
        yield row_slice, _TextBatch(chunk["text"][row_slice], depth)


def _count_grams_and_tokens(
    chunk: pa.Table, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all n-gram and token keys in a chunk with their training counts, which may be 0."""
    sample_weights = chunk["lessons"].to_numpy()
    keys = []
    counts = []
    for row_slice, batch in _iter_batches(chunk, depth):
        keys += [batch.grams, batch.tokens]
        counts += batch.counts(sample_weights[row_slice])
    return sum_by_key(np.concatenate(keys), np.concatenate(counts))[:2]


def _spare_bits(depth: int) -> int:
    """Return the number of unused bits when an n-gram is packed into 64 bits."""
    return 64 - 8 * (depth + 1)


def _sorted_grams(
    words: Words, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted distinct n-grams, their run offsets, and the text index of each occurrence."""
    offsets = words.offsets[words.bounds]
    spare_bits = _spare_bits(depth)
    sizes = np.diff(offsets) + depth
    text_ids = np.arange(len(offsets) - 1, dtype=np.uint64)
    # Prefix each text with end markers as its initial context, so no context spans two texts.
    stream = np.pad(
        np.insert(words.spelling, np.repeat(offsets, depth), _END_BYTE), (0, 8)
    )
    packed = np.ndarray(sizes.sum(), "<u8", stream, strides=(1,)) << spare_bits
    packed |= np.repeat(text_ids, sizes)
    # Only the first end marker after a text belongs to it; the rest are padding.
    packed = np.delete(
        packed, (np.cumsum(sizes)[:, None] - np.arange(1, depth)).ravel()
    )
    packed.sort()
    gram_text_ids = (packed & 2**spare_bits - 1).astype(np.uint16)
    packed >>= spare_bits
    runs = run_offsets(packed)
    return packed[runs[:-1]].astype(np.int64), runs, gram_text_ids
