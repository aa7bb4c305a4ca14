import pytest

import corpus_pipeline
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    make_documents,
    replace_random_words,
    sorted_rows,
    random_text,
    with_clashing_columns,
)

BENCHMARK_ITEM = random_text("item", 15, "abcdef")


def write_data_folder(spark, path, docs):
    docs.write.parquet(f"{path}/documents.parquet")
    items = spark.createDataFrame([(1, BENCHMARK_ITEM)], "item_id bigint, text string")
    items.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [(n, random_text(n, 200, "abcdef"), "aa", "web") for n in range(12)]
    clean += [(n, random_text(n, 200, "uvwxyz"), "zz", None) for n in range(12, 15)]
    clean += [
        (15, random_text(15, 20_000, "uvwxyz"), None, "books"),
        (None, "a fab cab", "aa", "web"),
    ]
    unclassifiable = [
        (20, None, "aa", "web"),
        (21, "", "aa", "web"),
        (22, "1 2 3", "aa", "web"),
    ]
    duplicates = [clean[0], (30, clean[1][1], "aa", "web")]
    duplicates += [(31, replace_random_words(clean[2][1], 1, 2), "aa", "web")]
    contaminated = [
        (40, f"{random_text(40, 90, 'abcdef')} {BENCHMARK_ITEM}", "aa", "web")
    ]
    docs = with_clashing_columns(
        make_documents(spark, clean + unclassifiable + duplicates + contaminated),
        "size",
    )
    data_dir = write_data_folder(spark, tmp_path, docs)
    outputs = {}

    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        input_dtypes, docs = docs.dtypes, spark.read.parquet(f"{tmp_path}/{name}")
        assert (
            docs.dtypes[: len(input_dtypes) if name == "sharding" else None]
            == input_dtypes
        )
        outputs[name] = sorted_rows(row[:4] for row in docs.collect())

    assert outputs["language_id"] == sorted_rows(clean + duplicates + contaminated)
    assert outputs["near_duplicates"] == sorted_rows(clean + contaminated)
    assert outputs["decontamination"] == sorted_rows(clean)
    word_counts = {source: 0 for *_, source in clean}
    for _, text, _, source in outputs["mixing"]:
        word_counts[source] += len(text.split())
    assert word_counts == {
        "books": round(21_203 * 5 / 7),
        "web": round(21_203 * 2 / 7),
        None: 3 * 600,
    }
    assert outputs["sharding"] == outputs["mixing"]
    end_to_end_df = corpus_pipeline.run(spark, data_dir)
    assert sorted_rows(end_to_end_df.collect()) == sorted_rows(docs.collect())


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("language_id", [3, 3, 4, None]),
        ("near_duplicates", [1, 2, 3, 4, None, None]),
        ("decontamination", [1, 2, 3, 3, None, None]),
        ("mixing", [3, 3, 4, None]),
        ("sharding", [1, 2, 3, 3, 4, None, None]),
    ],
)
@pytest.mark.side_by_side
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, name, kept_ids
):
    rows = [
        (None, None),
        (1, None, "aa"),
        (2, ""),
        (3, "a fab cab", "aa"),
        (3, "a fab cab", "aa"),
    ]
    rows += [
        (None, "bad deaf face"),
        (4, f"{random_text(4, 200_000, 'abcdef')} {BENCHMARK_ITEM}", "aa"),
    ]
    docs = with_clashing_columns(
        make_documents(spark, rows), "score", "n_hit", "taken", "slot"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs, write_data_folder(spark, tmp_path, docs)
    )
    output_rows = result_df.collect()
    assert sorted((row.doc_id for row in output_rows), key=str) == kept_ids
    assert result_df.columns[: len(docs.columns)] == docs.columns
    assert_clashing_columns_survive(output_rows)


def test_empty_corpus_yields_empty_output(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_data_folder(spark, tmp_path, make_documents(spark, []))
    )
    assert result_df.isEmpty() and result_df.columns[-2:] == ["shard", "slot"]
