import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, median

from paystrata.llm.jobs import language_model_scores
from paystrata.llm.lm_scoring import score_documents
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    make_documents,
    random_text,
    with_clashing_columns,
)


def tokens(text):
    return [*(text or "").encode().lower().split(), b"\n"]


def bit_contexts(text, depth):
    """Yield (bit prefix within the byte, preceding bytes in reverse order, bit) for each bit."""
    stream = b"\n" * depth + b" ".join(tokens(text))
    for offset in range(depth, len(stream)):
        bits, context = f"{stream[offset]:08b}", stream[offset - depth : offset][::-1]
        yield from ((bits[:i], context, int(bits[i])) for i in range(8))


def build_reference_model(texts, depth):
    """Train a reference context tree weighting (CTW) model and return its scoring function.

    Each bit is scored by how the root's weighted probability would change if the model
    were updated with that bit.
    """
    counts = defaultdict(lambda: [0, 0])
    log_estimate = Counter()
    children = defaultdict(set)

    def log_kt_prob(node, bit):
        return math.log((counts[node][bit] + 0.5) / (sum(counts[node]) + 1))

    for text in texts:
        for prefix, context, bit in bit_contexts(text, depth):
            for order in range(depth + 1):
                node = prefix, context[:order]
                log_estimate[node] += log_kt_prob(node, bit)
                counts[node][bit] += 1
                children[node].add(context[: order + 1])

    @cache
    def log_weighted_prob(prefix, path, context=None, bit=None):
        node = prefix, path
        log_node = log_estimate[node] + (
            0 if context is None else log_kt_prob(node, bit)
        )
        if len(path) == depth:
            return log_node
        next_path = context and context[: len(path) + 1]
        log_children = sum(
            log_weighted_prob(prefix, child) for child in children[node] - {next_path}
        )
        log_children += (
            log_weighted_prob(prefix, next_path, context, bit) if next_path else 0
        )
        return (
            max(log_node, log_children)
            + math.log1p(math.exp(-abs(log_node - log_children)))
            - math.log(2)
        )

    def score(text):
        return sum(
            log_weighted_prob(prefix, b"", context, bit)
            - log_weighted_prob(prefix, b"")
            for prefix, context, bit in bit_contexts(text, depth)
        ) / math.log(10)

    return score


@pytest.mark.parametrize("depth", [3, 5, 6])
@pytest.mark.side_by_side
def test_scores_match_reference_model(spark, depth):
    rng = random.Random(depth)
    vocabulary = ["the", "The", "cat", "that", "été", "a\0b", "hat,"]
    docs = [(n, " \t".join(rng.choices(vocabulary, k=3 * n))) for n in range(30)]
    docs += [
        (30, None),
        (31, " "),
        (33, "unseen 日本"),
        (None, "no id"),
        docs[7],
        (36, docs[7][1]),
    ]
    df = with_clashing_columns(make_documents(spark, docs), "score", "learn_from")
    rows = score_documents(df, col("doc_id") % 3 != 0, depth=depth).collect()

    train_texts = [text for doc_id, text in docs if doc_id and doc_id % 3]
    counts = Counter(token for text in train_texts for token in tokens(text))
    score = build_reference_model(train_texts, depth)
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    assert len(rows) == len(docs)
    for row in rows:
        token_counts = [counts[token] for token in tokens(row.text)]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.train_tokens == counts.total()
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 0.5) / smoothed_total) for n in token_counts)
        )
        assert row.score == pytest.approx(score(row.text), rel=1e-5)
    assert_clashing_columns_survive(rows)


def test_scores_long_text_in_full_without_training_data(spark):
    text = random_text(1, 400_000, "abc")
    [row] = score_documents(make_documents(spark, [(1, text)]), lit(False)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
        400_001,
        0,
        0,
        0,
    )
    assert row.bits_per_byte == 8
    assert row.score == pytest.approx(-(len(text) + 2) * math.log10(256))


def test_empty_table(spark):
    assert not score_documents(make_documents(spark, []), lit(True)).collect()


def test_held_out_text_has_low_bits_per_byte(spark, sample_data):
    scores = language_model_scores(spark, sample_data).where("held_out")
    count, median_bits = scores.agg(F.count("*"), median("bits_per_byte")).first()
    assert count > 100 and median_bits < 2.5
