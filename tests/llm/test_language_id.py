import math
from collections import Counter

import pytest

from paystrata.llm.jobs import document_languages
from paystrata.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    make_documents,
    random_text,
    read_table_rows,
    with_clashing_columns,
)

ALPHABETS = {"aa": "abcdef", "bb": "defghé", "cc": "日本語の"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, random_text(n, 60, ALPHABETS[lang]), lang)
        for n in range(9)
        for lang in ALPHABETS
    ]
    rows += [
        (10, None, "only null"),
        (11, "123", "no letters"),
        (12, "unlabelled", None),
        rows[0],
    ]
    return train_language_model(
        with_clashing_columns(make_documents(spark, rows), "count", "cell")
    )


def test_scores_are_naive_bayes_posteriors(spark):
    def extract_ngrams(text):
        text = f" {text.lower()} "
        return [text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)]

    train_rows = [(1, "abab É", "x"), (2, "ba", "x"), (3, "bbc", "y")]
    texts = ["b", "Cb", "éa", "ab c", "q"]
    model = train_language_model(
        make_documents(spark, train_rows), orders=(1, 2, 3), feature_bits=20
    )
    for row in identify_languages(
        make_documents(spark, list(enumerate(texts))), model
    ).collect():
        joint = {}
        for lang, prior in [("x", 2 / 3), ("y", 1 / 3)]:
            counts = Counter(
                g
                for _, text, label in train_rows
                if label == lang
                for g in extract_ngrams(text)
            )
            likelihoods = [
                (counts[ngram] + 0.1) / (counts.total() + 0.1 * 2**20)
                for ngram in extract_ngrams(row.text)
            ]
            joint[lang] = prior * math.prod(likelihoods)
        assert row.lang_pred == max(joint, key=joint.get)
        evidence = sum(joint.values()) + 0.01 / 2 ** (
            20 * len(extract_ngrams(row.text))
        )
        assert row.score == pytest.approx(max(joint.values()) / evidence, rel=1e-4)


def test_handles_edge_case_rows(spark, model):
    assert model.languages == list(ALPHABETS)
    mostly_bb = f"{random_text(1, 50_000, ALPHABETS['aa'])} {random_text(2, 250_000, ALPHABETS['bb'])}"
    docs = [(1, None), (2, ""), (3, "12 + ½ 😀"), (None, "語", "aa")]
    docs += [(4, "CAB"), (4, "CAB"), (5, mostly_bb)]
    df = with_clashing_columns(make_documents(spark, docs), "score")
    rows = identify_languages(df, model).collect()
    assert [row.lang_pred for row in rows] == [
        "und",
        "und",
        "und",
        "cc",
        "aa",
        "aa",
        "bb",
    ]
    assert all(0.5 < row.score <= 1 for row in rows[3:]) and not any(
        r.score for r in rows[:3]
    )
    assert_clashing_columns_survive(rows)


def test_filter_drops_low_confidence_and_unselected_languages(spark, model):
    texts = ["cab fab", "héhé", "42", None, "z", random_text(1, 500, "абвгдеж")]
    df = make_documents(spark, list(enumerate(texts, 1)))
    assert [row.doc_id for row in filter_by_language(df, model).collect()] == [1, 2]
    assert (
        filter_by_language(df, model, languages=["bb"]).collect() == df.collect()[1:2]
    )


def test_empty_tables(spark, model):
    assert not identify_languages(make_documents(spark, []), model).collect()
    empty_model = train_language_model(make_documents(spark, []))
    [row] = identify_languages(
        make_documents(spark, [(1, "words")]), empty_model
    ).collect()
    assert (row.lang_pred, row.score) == ("und", 0)


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="over 2 languages"):
        train_language_model(
            make_documents(spark, [(1, "a", lang) for lang in "xyz"]), feature_bits=23
        )


def test_model_size_is_bounded_with_hundreds_of_languages(spark):
    scripts = {
        f"l{n}": "".join(chr(0x4E00 + 5 * n + i) for i in range(5)) for n in range(300)
    }
    train_df, test_df = (
        make_documents(
            spark,
            [
                (1, random_text(seed, 40, script), lang)
                for lang, script in scripts.items()
            ],
        )
        for seed in (1, 2)
    )
    model = train_language_model(train_df)
    assert model.log_likelihoods.shape == (300, 2**15)
    assert all(
        row.lang_pred == row.lang
        for row in identify_languages(test_df, model).collect()
    )


def test_held_out_accuracy(spark, sample_data):
    labels = dict(read_table_rows(sample_data, "documents", "doc_id", "lang"))
    rows = document_languages(spark, sample_data).where("held_out").collect()
    assert 0.2 < len(rows) / len(labels) < 0.3
    assert sum(row.lang_pred == labels[row.doc_id] for row in rows) / len(rows) > 0.95
