from collections import Counter
from statistics import correlation

import pyarrow.parquet as pq
from pyspark.sql.functions import col, when

from paystrata.llm.jobs import document_shards
from paystrata.llm.sharding import assign_shards, permute_index, write_shards
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    make_documents,
    sorted_rows,
    with_clashing_columns,
)


def assert_fills_shards_evenly(rows, n_shards):
    expected = [
        (position % n_shards, position // n_shards) for position in range(len(rows))
    ]
    assert Counter((row.shard, row.slot) for row in rows) == Counter(expected)


def test_permute_index_is_bijective_for_each_size(spark):
    sizes = [*range(1, 19), 99, 100, 101, 1025]
    index = col("id")
    columns = [
        when(index < size, permute_index(index, size, seed=size)) for size in sizes
    ]
    for size, positions in zip(
        sizes, zip(*spark.range(max(sizes)).select(columns).collect())
    ):
        assert sorted(positions[:size]) == list(range(size))


def test_permutation_is_well_shuffled_without_lookup_table(spark):
    domain_size = 10**12 + 1
    permutations = [permute_index(col("id"), domain_size, seed) for seed in (0, 1)]
    first, second = zip(*spark.range(3000).select(permutations).collect())
    assert (
        len(set(first)) == 3000
        and 0 <= min(first)
        and 0.99 * domain_size < max(first) < domain_size
    )
    for other in (range(3000), second, first[1:] + first[:1]):
        assert abs(correlation(first, other)) < 0.07


def test_shard_assignment_of_edge_case_rows_is_independent_of_partitioning(
    spark, configure
):
    docs = [(n, "one hot text") for n in range(200)]
    docs += [
        (None, None),
        (None, None),
        (7, "one hot text"),
        (300, ""),
        (301, "x" * 3_000_000),
    ]
    df = with_clashing_columns(make_documents(spark, docs), "shard", "position")
    rows = assign_shards(df, 8).collect()
    assert_fills_shards_evenly(rows, 8)
    assert sorted(row.row_number for row in rows) == list(range(len(docs)))
    assert_clashing_columns_survive(rows)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert sorted_rows(assign_shards(df.repartition(5), 8).collect()) == sorted_rows(
        rows
    )


def test_writes_shards_in_slot_order(spark, tmp_path):
    docs = make_documents(spark, [(n, "x") for n in range(90)])
    write_shards(assign_shards(docs, 3), f"{tmp_path}/out")
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(30))


def test_empty_table(spark):
    assert not assign_shards(make_documents(spark, []), 8).collect()


def test_document_shards_job_on_sample_data(spark, sample_data):
    assert_fills_shards_evenly(document_shards(spark, sample_data).collect(), 8)
