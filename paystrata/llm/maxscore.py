"""Exact top-k search by inner product, with MaxScore pruning (Turtle and Flood, 1995).

Vectors are hash-partitioned into shards and queries into blocks, and each task searches one shard
for one block. It scans the shard's postings in segments, in ascending id order. For each query, the
terms whose score upper bounds sum to at most its current k-th score are non-essential: no vector
can reach the top k on them alone. Essential postings are scanned in full. The others are probed in
descending order of upper bound, only for vectors that can still exceed the k-th score. The
per-shard results are then merged.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    desc,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    struct,
    transform,
    zip_with,
)

from paystrata.llm.arrays import flatten_lists, parent_indices
from paystrata.llm.frames import cogroup_by_keys, hash_bucket, total

# Weights and scores that overflow 64 bits are clamped to plus or minus this value.
INT64_MAX = 2**63 - 1

_QUERY_BATCH_SIZE = 256
_SEGMENT_ROWS = 1024
# Maximum cells in a dense query or postings matrix, unless a single vector exceeds it.
_CELLS_AT_ONCE = 2**21
_NO_SCORE = -INT64_MAX - 1
_MATCH_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)


def quantize_embeddings(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Quantize each ``embedding`` to ``terms`` (dimensions) and ``weights`` (floor of scale * x).

    ``vec_id`` is the only other column returned. A vector is dropped if it is null, or has a null
    or non-finite component.
    """

    def quantize(x: Column) -> Column:
        return floor(least(greatest(x * scale, lit(-INT64_MAX)), lit(INT64_MAX)))

    components = col("embedding").cast("array<double>")
    return embeddings.where(forall(components, lambda x: F.abs(x) < math.inf)).select(
        "vec_id",
        transform(components, lambda _, dimension: dimension).alias("terms"),
        transform(components, quantize).alias("weights"),
    )


def top_matches(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    exclude_own: bool = True,
    shard_postings: int = 2**19,
    block_postings: int = 2**17,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs contain sparse vectors: an integer ``vec_id``, distinct integer ``terms`` and their
    signed integer ``weights``. Missing terms have weight 0, and zero or negative scores are ranked
    normally. Ties go to the smaller id. With ``exclude_own``, a query does not match its own id.

    Rows with a null id, array, term or weight, or with mismatched array lengths, are dropped.
    Duplicate vectors are matched once per row; queries are deduplicated by id, keeping the smallest
    ``(terms, weights)``. Other columns are ignored. A query has fewer than ``k`` matches only if
    there are fewer vectors. Empty input returns an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors = _filter_valid_vectors(vectors)
    min_query = F.min(struct("terms", "weights")).alias("query")
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(min_query)
        .select("vec_id", "query.*")
    )
    n_shards = total(vectors, F.size("terms") + 1) // shard_postings + 1
    n_blocks = total(queries, F.size("terms") + 1) // block_postings + 1

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        replicated = df.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        return replicated.withColumn(bucket_col, hash_bucket(n_buckets, "vec_id"))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        matches = [
            _search_shard(shard, block.slice(start, _QUERY_BATCH_SIZE), k, exclude_own)
            for start in range(0, len(block), _QUERY_BATCH_SIZE)
        ]
        return pa.concat_tables([_MATCH_SCHEMA.empty_table(), *matches])

    shards = bucket_and_replicate(vectors, "shard", n_shards, "block", n_blocks)
    blocks = bucket_and_replicate(queries, "block", n_blocks, "shard", n_shards)
    matches = cogroup_by_keys(shards, blocks, "shard", "block").applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("bigint").alias("vec_id"),
        col("terms").alias("terms"),
        col("weights").cast("array<bigint>").alias("weights"),
    )
    # zip_with pads the shorter array with nulls, so this also catches length mismatches.
    is_valid_pair = zip_with(
        "terms", "weights", lambda a, b: a.isNotNull() & b.isNotNull()
    )
    return typed.where(
        col("vec_id").isNotNull() & ~array_contains(is_valid_pair, False)
    )


def _search_shard(
    shard: pa.Table, queries: pa.Table, k: int, exclude_own: bool
) -> pa.Table:
    query_ids = queries["vec_id"].to_numpy()
    terms = np.unique(flatten_lists(queries["terms"])[0])
    max_rows = max(_CELLS_AT_ONCE // max(len(terms), 1), 1)
    if len(queries) > max_rows:
        halves = queries[: len(queries) // 2], queries[len(queries) // 2 :]
        return pa.concat_tables(
            _search_shard(shard, half, k, exclude_own) for half in halves
        )
    weights = _by_term(queries, terms).T
    thresholds = np.full(len(queries), _NO_SCORE)
    top_k = np.zeros((3, 0), np.int64)
    for segment in _segments(shard, k, min(max_rows, _SEGMENT_ROWS)):
        ids = segment["vec_id"].to_numpy()
        query, row, score = _score_above_threshold(
            weights, _by_term(segment, terms), thresholds
        )
        candidates = np.stack([query, ids[row], score])
        if exclude_own:
            candidates = candidates[:, ids[row] != query_ids[query]]
        top_k = np.concatenate([top_k, candidates], axis=1)
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0]) + 1
        thresholds[top_k[0, rank == k]] = top_k[2, rank == k]
        top_k = top_k[:, rank <= k]
    return pa.table([query_ids[top_k[0]], top_k[1], top_k[2]], schema=_MATCH_SCHEMA)


def _segments(shard: pa.Table, k: int, most_rows: int) -> Iterator[pa.Table]:
    """Yield segments of the shard, starting small to establish a pruning threshold early."""
    start = 0
    while start < len(shard):
        size = min(start + 2 * k, most_rows)
        yield shard.slice(start, size)
        start += size


def _by_term(vectors: pa.Table, terms: np.ndarray) -> np.ndarray:
    """Return the postings of the given terms as a dense term-by-vector matrix."""
    flat_terms, offsets = flatten_lists(vectors["terms"])
    mask = np.isin(flat_terms, terms)
    postings = np.zeros((len(terms), len(vectors)), np.int64)
    weights = flatten_lists(vectors["weights"])[0]
    postings[terms.searchsorted(flat_terms[mask]), parent_indices(offsets)[mask]] = (
        weights[mask]
    )
    return postings


def _score_above_threshold(
    weights: np.ndarray, postings: np.ndarray, to_beat: np.ndarray
):
    """Return the query index, row index and exact score of each pair scoring above ``to_beat``."""
    if _product_bound(weights, postings) >= INT64_MAX / 4:
        # Score bounds could overflow, so treat all terms as essential and sum with Python integers.
        scores = (
            (weights.astype(object) @ postings)
            .clip(-INT64_MAX, INT64_MAX)
            .astype(np.int64)
        )
        query, row = np.nonzero(scores > to_beat[:, None])
        return query, row, scores[query, row]

    term_max = postings.max(axis=1, initial=0)
    term_min = postings.min(axis=1, initial=0)
    upper_bounds = np.maximum(weights * term_max, weights * term_min)
    term_order = np.lexsort((upper_bounds, weights == 0))
    upper_bounds = np.take_along_axis(upper_bounds, term_order, axis=1)
    cumulative_bounds = np.pad(np.cumsum(upper_bounds, axis=1), [(0, 0), (1, 0)])
    is_in_query = np.take_along_axis(weights, term_order, axis=1) != 0
    is_nonessential = is_in_query & (cumulative_bounds[:, 1:] <= to_beat[:, None])
    n_nonessential = is_nonessential.sum(axis=1)

    essential_weights = weights.copy()
    essential_weights[np.nonzero(is_nonessential)[0], term_order[is_nonessential]] = 0
    scores = _exact_product(essential_weights, postings)
    essential_thresholds = (
        to_beat - cumulative_bounds[np.arange(len(weights)), n_nonessential]
    )
    query, row = np.nonzero(scores > essential_thresholds[:, None])
    score = scores[query, row]
    n_remaining = n_nonessential[query]

    results = []
    while True:
        done = n_remaining == 0
        results.append((query[done], row[done], score[done]))
        if done.all():
            return map(np.concatenate, zip(*results))
        n_remaining = n_remaining - 1
        term = term_order[query, n_remaining]
        score = score + weights[query, term] * postings[term, row]
        active = np.flatnonzero(
            ~done & (score + cumulative_bounds[query, n_remaining] > to_beat[query])
        )
        query = query[active]
        row = row[active]
        score = score[active]
        n_remaining = n_remaining[active]


def _exact_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply integer matrices, using faster floating point when the result is still exact."""
    if _product_bound(left, right) < 2**52:
        return (left.astype(float) @ right.astype(float)).astype(np.int64)
    return left @ right


def _product_bound(left: np.ndarray, right: np.ndarray) -> float:
    """Return an upper bound on the absolute value of any partial sum in the matrix product."""
    return np.abs(left, dtype=float).sum(axis=1).max() * np.abs(right, dtype=float).max(
        initial=0
    )
