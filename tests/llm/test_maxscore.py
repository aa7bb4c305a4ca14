import math
import random

import numpy as np
import pyarrow as pa
import pytest

from paystrata.llm import maxscore
from paystrata.llm.maxscore import quantize_embeddings, top_matches
from tests.llm.corpus import sorted_rows, with_clashing_columns

VECTOR_SCHEMA = "vec_id bigint, terms array<int>, weights array<bigint>"
EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_top_k(vectors, queries, k):
    for query_id, terms, weights in queries:
        query = dict(zip(terms, weights))
        scores = sorted(
            (-sum(query.get(term, 0) * weight for term, weight in zip(*vector)), vec_id)
            for vec_id, *vector in vectors
            if vec_id != query_id
        )
        for rank, (score, vec_id) in enumerate(scores[:k], 1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize(
    ("n_terms", "sizes", "weights"),
    [
        (24, (24, 24), (-20, 20)),
        (300, (0, 12), (1, 50)),
        (4, (0, 4), (-1, 1)),
        (6, (6, 6), (2**29 - 3, 2**29)),
    ],
    ids=["dense", "sparse", "ties", "beyond floats"],
)
@pytest.mark.side_by_side
def test_matches_brute_force_across_shards_and_blocks(spark, n_terms, sizes, weights):
    rng, vectors = random.Random(n_terms), []
    for vec_id in rng.sample(range(-500, 5000), 900):
        terms = rng.sample(range(n_terms), rng.randint(*sizes))
        vectors.append((vec_id, terms, [rng.randint(*weights) for _ in terms]))
    queries = vectors[:60]
    n_postings = sum(len(terms) + 1 for _, terms, _ in vectors)
    matches = top_matches(
        spark.createDataFrame(vectors, VECTOR_SCHEMA),
        spark.createDataFrame(queries, VECTOR_SCHEMA),
        7,
        shard_postings=n_postings // 3,
        block_postings=n_postings // 30,
    )
    assert sorted_rows(matches.collect()) == sorted_rows(
        brute_force_top_k(vectors, queries, 7)
    )


def test_non_essential_terms_are_probed_not_traversed(monkeypatch):
    traversed = []
    monkeypatch.setattr(
        maxscore, "_exact_product", lambda a, b: traversed.append(a) or a @ b
    )
    weights = np.array([[10, 1, -1]])
    postings = np.array([[5, 4, 0], [1, 3, 3], [0, -3, -3]])
    _, rows, scores = maxscore._score_above_threshold(
        weights, postings, to_beat=np.array([45])
    )
    assert traversed[0].tolist() == [[10, 0, 0]]
    assert (rows.tolist(), scores.tolist()) == ([0, 1], [51, 46])


def test_large_vocabulary_is_unpacked_in_bounded_batches(monkeypatch):
    def checked_by_term(vectors, terms, original=maxscore._by_term):
        assert len(vectors) * len(terms) <= 500
        return original(vectors, terms)

    monkeypatch.setattr(maxscore, "_CELLS_AT_ONCE", 500)
    monkeypatch.setattr(maxscore, "_by_term", checked_by_term)
    rng = random.Random(0)
    rows = [
        (n, rng.sample(range(900), 20), rng.choices(range(-3, 9), k=20))
        for n in range(80)
    ]
    shard = pa.table(list(zip(*rows)), ["vec_id", "terms", "weights"])
    matches = maxscore._search_shard(shard, shard[:25], 5, exclude_own=True)
    expected = [
        (query, *match) for query, _, *match in brute_force_top_k(rows, rows[:25], 5)
    ]
    assert list(zip(*matches.to_pydict().values())) == expected


def test_ignores_vectors_with_nulls_or_mismatched_lengths(spark):
    rows = [
        (1, [0], [2]),
        (2, [0], [3]),
        (3, [0, None], [9, 9]),
        (4, [0, 1], [9, None]),
    ]
    rows += [(5, [0], [9, 9]), (6, [0, 1], [9]), (7, None, [9]), (8, [0], None)]
    vectors = spark.createDataFrame(rows, VECTOR_SCHEMA)
    assert sorted_rows(top_matches(vectors, vectors, 5).collect()) == [
        (1, 1, 2, 6),
        (2, 1, 1, 6),
    ]


def test_handles_edge_case_embeddings(spark):
    rows = [
        (0, [1.0, -0.01]),
        (0, [1.0, -0.01]),
        (1, [0.5]),
        (2, []),
        (3, [-1.0, 0.0] * 20_000),
    ]
    rows += [(4, None), (5, [None, 1.0]), (6, [math.nan]), (7, [-math.inf])]
    rows += [(None, [1.0])]
    vectors = quantize_embeddings(
        with_clashing_columns(spark.createDataFrame(rows, EMBEDDING_SCHEMA), "terms")
    )
    matches = top_matches(
        with_clashing_columns(vectors, "shard"), vectors.where("vec_id < 2"), 20
    )
    assert sorted_rows(matches.collect()) == [
        (0, 1, 1, 2048),
        (0, 2, 2, 0),
        (0, 3, 3, -4096),
        (1, 1, 0, 2048),
        (1, 2, 0, 2048),
        (1, 3, 2, 0),
        (1, 4, 3, -2048),
    ]


def test_scores_large_components_and_saturates_on_int64_overflow(spark):
    rows = [
        (0, [1 / 64, 0.0]),
        (1, [2.0**50, 0.0]),
        (2, [-1e30, 1e30]),
        (3, [0.0, 1.0]),
    ]
    vectors = quantize_embeddings(spark.createDataFrame(rows, EMBEDDING_SCHEMA))
    matches = top_matches(vectors, vectors.where("vec_id IN (1, 3)"), 3).orderBy(
        "query_id", "rank"
    )
    assert [(row.vec_id, row.score) for row in matches.collect()] == [
        *[(0, 2**56), (3, 0), (2, -maxscore.INT64_MAX)],
        *[(2, maxscore.INT64_MAX), (0, 0), (1, 0)],
    ]


def test_empty_tables(spark):
    vectors = spark.createDataFrame([(1, [0], [1]), (2, [0], [1])], VECTOR_SCHEMA)
    assert not top_matches(vectors.limit(0), vectors, 3).collect()
    assert not top_matches(vectors, vectors.limit(0), 3).collect()
