import random
import re

import numpy as np
import pyarrow as pa
import pytest

from paystrata.llm import decontamination
from paystrata.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from paystrata.llm.words import NOT_ALPHANUMERIC, split_words
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    make_documents,
    sorted_rows,
    random_text,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"


def reference_tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items, window):
    words = reference_tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = reference_tokenize(item)
        width = min(window, len(item))
        ngrams = {tuple(item[i : i + width]) for i in range(len(item) - width + 1)} - {
            ()
        }
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                item_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, item_ids - {None}))


@pytest.mark.parametrize("part_bytes", [2**23, 150])
@pytest.mark.side_by_side
def test_matches_brute_force_with_single_or_multiple_parts(spark, part_bytes):
    rng = random.Random(1)

    def generate_text(n_words):
        vocabulary = ["a", "B", "b", "É", "é", "c1", "d "]
        separators = rng.choices([" ", ", ", "_", "\n"], k=n_words)
        return "".join(rng.choice(vocabulary) + separator for separator in separators)

    items = [(n, generate_text(n)) for n in range(2, 14)]
    items += [
        (20, None),
        (21, "?!"),
        (None, "only here"),
        (12, generate_text(9)),
        items[0],
    ]
    docs = [(n, generate_text(n)) for n in range(80)]
    docs += [
        (80, None),
        (81, ""),
        (None, "...Only  HERE"),
        docs[40],
        (82, generate_text(30_000)),
    ]
    result_df = find_contamination(
        make_documents(spark, docs),
        spark.createDataFrame(items, ITEM_SCHEMA),
        window=4,
        part_bytes=part_bytes,
    )
    assert sorted_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids").collect()
    ) == (
        sorted_rows(
            (doc_id, *brute_force_contamination(text, items, 4))
            for doc_id, text in docs
        )
    )


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs = make_documents(spark, [(1, "x one two"), (2, "three y")]).coalesce(1)
    benchmark = spark.createDataFrame([(1, "one two three")], ITEM_SCHEMA)
    assert drop_contaminated(docs, benchmark).count() == 2


def test_removes_contaminated_spans_or_documents(spark):
    item = random_text(1, 12)
    long_text = random_text(2, 300_000)
    docs = [
        (1, f"Déjà: {item.upper()}! End"),
        (2, "clean"),
        (3, None),
        (4, f"{long_text} {item}"),
    ]
    df = with_clashing_columns(make_documents(spark, docs), "n_hit", "spans")
    benchmark = spark.createDataFrame([(7, item)], ITEM_SCHEMA)

    cleaned_df = remove_contaminated_spans(df, benchmark)
    assert cleaned_df.columns == df.columns
    texts = dict(cleaned_df.select("doc_id", "text").collect())
    assert texts == {1: "Déjà: ! End", 2: "clean", 3: None, 4: f"{long_text} "}
    clean_rows = drop_contaminated(df, benchmark).collect()
    assert {(row.doc_id, row.n_hit) for row in clean_rows} == {(2, "mine"), (3, "mine")}
    assert_clashing_columns_survive(clean_rows)


def test_hash_collision_is_not_a_match():
    index = decontamination._build_index(
        pa.table({"item_id": ["1"], "text": ["one two"]}), 2
    )
    matching = split_words(pa.array(["one two"]), NOT_ALPHANUMERIC)
    colliding = matching._replace(spelling=np.frombuffer(b"six ten ", np.uint8))
    assert list(decontamination._verified_hits(matching, index)) == [(0, 2, {"1"})]
    assert not list(decontamination._verified_hits(colliding, index))


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "a b")], ITEM_SCHEMA)
    assert not find_contamination(make_documents(spark, []), items).collect()
    [row] = find_contamination(
        make_documents(spark, [(1, "a b")]), items.limit(0)
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.spans) == (2, 0, [], [])
