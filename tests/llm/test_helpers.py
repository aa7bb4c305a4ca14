from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import floor, length, lit, sqrt, unhex, upper

from paystrata.llm.exchange import Exchange
from paystrata.llm.frames import PassthroughColumns, stage_with_cleanup, stage_table
from paystrata.llm.html_extraction import extract_main_text
from paystrata.llm.words import split_words


@settings(database=None, deadline=None)
@given(st.lists(st.none() | st.text("aB \t\n\0é\xa0😀"), min_size=1))
def test_split_words_matches_python_bytes_split(texts):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    word_bytes = words.spelling.tobytes()
    for text, start, end in zip(texts, words.bounds, words.bounds[1:]):
        lowered = (text or "").encode().lower()
        assert (
            word_bytes[words.offsets[start] : words.offsets[end]].split()
            == lowered.split()
        )
        assert all(map(lowered.startswith, lowered.split(), words.origins[start:end]))
    assert len(set(words.hashes)) == len(set(word_bytes.split()))


def test_exchange_returns_global_key_counts_to_each_chunk(spark):
    df = spark.range(500).withColumn("key", floor(sqrt("id")) - 9)

    def count_keys(chunk):
        return np.unique(chunk["key"].to_numpy(), return_counts=True)

    def attach_counts(chunk, lookup):
        keys, inverse = np.unique(chunk["key"].to_numpy(), return_inverse=True)
        return pa.table({"key": chunk["key"], "n": lookup(keys)[inverse]})

    exchange = Exchange(df, ["id"], 900, chunk_bytes=30, bucket_bytes=3)
    partial_counts = stage_table(exchange.tallies(count_keys), "tallies")
    global_counts = exchange.values(
        partial_counts, exchange.counts(partial_counts).toDF("key", "value")
    )
    rows = exchange.revisit(
        stage_table(global_counts, "replies"), attach_counts, "key bigint, n bigint"
    ).collect()
    counts = Counter(key for key, _ in rows)
    assert len(rows) == 500 and all(n == counts[key] for key, n in rows)


def test_restores_passthrough_columns_with_arbitrary_names(spark):
    df = spark.createDataFrame(
        [(1, 2, 3, "a", 5)], ["twice", "twice", "`a.b", "Text", "SIZE"]
    )
    passthrough = PassthroughColumns(df, "text", size=length("text"))
    restored = passthrough.restore(
        passthrough.rows.withColumn("new", upper("text")), "size", "new"
    )
    assert restored.columns == ["twice", "twice", "`a.b", "Text", "size", "new"]
    assert restored.collect() == [(1, 2, 3, "a", 1, "A")]


def test_invalid_utf8_does_not_fail_task(spark):
    pages = spark.range(1).select(unhex(lit("61C3")).cast("string").alias("html"))
    assert extract_main_text(pages).first().text == "a\ufffd"


def test_cleanup_removes_intermediate_tables_and_keeps_results(spark):
    def list_staged_tables():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("paystrata/*"))

    existing_df = stage_table(spark.range(3), "earlier")
    tables_before = list_staged_tables()
    result_df = stage_with_cleanup(
        spark, lambda: stage_table(stage_table(existing_df, "one"), "two"), "result"
    )
    with pytest.raises(ZeroDivisionError):
        stage_with_cleanup(
            spark, lambda: stage_table(existing_df, "three").limit(1 // 0), "failed"
        )
    assert [
        path.name.split("-")[0] for path in list_staged_tables() ^ tables_before
    ] == ["result"]
    assert result_df.count() == existing_df.count() == 3
