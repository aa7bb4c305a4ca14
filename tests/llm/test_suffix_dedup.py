import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from paystrata.llm.jobs import repeated_passages
from paystrata.llm.minimizers import minimizers
from paystrata.llm.prefix_doubling import rank_tied_suffixes
from paystrata.llm.suffix_dedup import _spans, remove_repeats
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    make_documents,
    replace_random_words,
    sorted_rows,
    random_text,
    read_table_rows,
    with_clashing_columns,
)


def brute_force_dedup(docs, length):
    """Yield (doc_id, removed spans, remaining bytes) for each document."""
    texts = [(text or "").encode() for _, text in docs]
    window_counts = Counter(
        hash(t[i : i + length]) for t in texts for i in range(len(t) - length + 1)
    )
    for (doc_id, _), text in zip(docs, texts):
        removed_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[hash(text[start : start + length])] > 1:
                removed_mask[start : start + length] = b"\1" * length
        spans = [run.span() for run in re.finditer(b"\1+", removed_mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )


def assert_matches_brute_force(rows, docs, length):
    actual = [
        (row.doc_id, list(map(tuple, row.spans)), bytes(row.kept)) for row in rows
    ]
    assert sorted_rows(actual) == sorted_rows(brute_force_dedup(docs, length))


def test_handles_edge_case_rows_and_repeats_near_length_threshold(spark):
    passage = random_text("passage", 90)
    base = random_text("base", 400)
    docs = [
        (n, f"{random_text(n, n % 9)}{passage}{random_text(-n, n % 7)}")
        for n in range(1, 60)
    ]
    docs += [(60 + n, replace_random_words(base, n, 1 + n % 12)) for n in range(30)]
    for size in (199, 200, 201, 263):
        shared = random_text(f"size{size}", 80)[:size]
        docs += [
            (size, f"{random_text(size, 50)}<{shared}>"),
            (1000 + size, f"[{shared}]é"),
        ]
    repeated = random_text("twice", 60, "aéü日本")
    docs += [
        (None, f"{repeated} and {repeated}"),
        (None, random_text("other", 90)),
        (2000, None),
        (2001, ""),
    ]
    docs += [(2002, "x" * 200), (2003, "y" * 201), (2004, "ab" * 900)]
    docs += [(2005, "\0" * 150 + "z" * 150)]
    docs += [(2006, random_text("row", 70))] * 2 + [(2007, "short")] * 2
    docs += [
        (2008, f"{random_text('long', 40_000)}{passage}{random_text('longer', 900)}")
    ]
    df = with_clashing_columns(make_documents(spark, docs), "spans", "start")
    rows = remove_repeats(df, piece_bytes=1500, family_limit=5).collect()
    assert_matches_brute_force(rows, docs, 200)
    assert_clashing_columns_survive(rows)


@pytest.mark.parametrize(
    ("length", "alphabet"), [(2, "abcdefghijklmnopqrstuvwxyzÀ日"), (23, "ab")]
)
@pytest.mark.side_by_side
def test_matches_brute_force_on_frequent_random_repeats(spark, length, alphabet):
    rng = random.Random(length)
    sizes = (rng.randrange(20 * length) for _ in range(3 * length))
    docs = list(enumerate("".join(rng.choices(alphabet, k=size)) for size in sizes))
    rows = remove_repeats(make_documents(spark, docs), length=length).collect()
    assert any(row.spans and row.kept for row in rows)
    assert_matches_brute_force(rows, docs, length)


def test_matches_do_not_cross_document_boundaries(spark):
    passage = random_text(1, 60)[:300]
    docs = [
        (1, passage),
        (2, random_text(2, 50) + passage[:150]),
        (3, passage[150:] + random_text(3, 50)),
    ]
    assert not any(
        row.spans for row in remove_repeats(make_documents(spark, docs)).collect()
    )


def test_spans_merge_across_duplicate_windows(spark):
    rows = [(1, 0, 0, 50), (1, 0, 10, 20), (1, 0, 250, 250), (1, 0, 451, 451)]
    windows = spark.createDataFrame(rows, ["text_id", "start", "first", "last"])
    assert _spans(windows, 200).first().spans == [(0, 450), (451, 651)]


def test_empty_table(spark):
    assert not remove_repeats(make_documents(spark, [])).collect()


def test_tied_suffixes_are_ranked_lexicographically(spark):
    text = "".join(random.Random(1).choices("ab", k=120))
    rows = [
        (position, symbol, min(7, len(text) - position))
        for position, symbol in enumerate(text)
    ]
    df = spark.createDataFrame(rows, "position int, symbol string, depth int")
    ranked = rank_tied_suffixes(df).where("depth = 7").orderBy("rank").collect()
    counts = Counter(text[position : position + 7] for position in range(len(text)))
    prefixes = [text[row.position : row.position + 7] for row in ranked]
    assert prefixes == sorted(
        prefix for prefix in counts.elements() if counts[prefix] > 1
    )
    assert len({row.rank for row in ranked}) == len(set(prefixes))


def test_minimizers_are_shift_invariant():
    data = np.frombuffer(random_text(1, 20_000).encode(), np.uint8)
    positions, hashes, _ = minimizers(data, 8, 64)
    shifted, shifted_hashes, _ = minimizers(data[5000:], 8, 64)
    assert 0 < np.diff(positions).min() and np.diff(positions).max() <= 64
    assert (positions[-len(shifted) :] == shifted + 5000).all()
    assert (hashes[-len(shifted) :] == shifted_hashes).all()


def test_repeated_passages_job_on_sample_data(spark, sample_data):
    docs = read_table_rows(sample_data, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(remaining) + n_removed,
            n_removed,
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, spans, remaining in brute_force_dedup(docs, 200)
        for n_removed in [sum(end - start for start, end in spans)]
    ]
    assert sorted_rows(repeated_passages(spark, sample_data).collect()) == sorted_rows(
        expected
    )
