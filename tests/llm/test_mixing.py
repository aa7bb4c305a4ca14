import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from paystrata.llm.jobs import source_mix
from paystrata.llm.mixing import assign_cyclic_weights, mix_documents, plan_mix
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    make_documents,
    sorted_rows,
    random_text,
    with_clashing_columns,
)


def redistribute_targets(sizes):
    """Compute source targets for cyclic weights 5, 2, 1, redistributing any excess over 3 epochs."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[index % 3] for index, name in enumerate(names)}
    targets, excess = dict.fromkeys(names, 0), sum(sizes.values())
    while excess > 1e-9:
        shares = {
            name: excess * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        targets |= {
            name: min(targets[name] + shares[name], 3 * sizes[name]) for name in weights
        }
        weights = {
            name: weights[name] for name in weights if targets[name] < 3 * sizes[name]
        }
        excess = sum(sizes.values()) - sum(targets.values())
    return targets


def assert_is_exact_mix(rows):
    sizes, sampled_words = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = redistribute_targets(sizes)
    for row in rows:
        epochs = sampled_words[row.source] // max(sizes[row.source], 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_words[row.source] - row.target) <= 0.5
    truncated_counts = Counter(
        row.source for row in rows if row.size and row.taken % row.size
    )
    assert set(truncated_counts.values()) <= {1}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = ["hot"] * 12 + ["Z", "a", "a", "", "￿", "😀", None]
    rows = [
        (n, random_text(n, rng.randrange(40)), "en", rng.choice(sources))
        for n in range(600)
    ]
    rows += [
        (600, None, None, "blank"),
        (601, " \v", None, "blank"),
        (None, "a b c", None, "A"),
    ]
    return make_documents(
        spark, [*rows, rows[3], rows[3], (602, random_text(0, 20_000), None, "hot")]
    )


def test_every_source_gets_its_exact_budget(docs):
    df = with_clashing_columns(docs, "size", "weight", "before")
    rows = plan_mix(df, assign_cyclic_weights(df, (5, 2, 1))).collect()
    assert len(rows) == docs.count()
    assert all(row.size == len((row.text or "").encode().split()) for row in rows)
    assert_is_exact_mix(rows)
    assert_clashing_columns_survive(rows)


def test_sampling_depends_on_seed_not_partitioning(docs, configure):
    weights = assign_cyclic_weights(docs, (5, 2, 1))

    def collect_sample(df, seed):
        return sorted_rows(
            plan_mix(df, weights, seed=seed).select("doc_id", "taken").collect()
        )

    baseline = collect_sample(docs, 0)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert collect_sample(docs.repartition(5), 0) == baseline != collect_sample(docs, 1)


def test_mixed_documents_contain_planned_words(spark):
    rows = [(1, " a  b\nc d e f g h i", "en", "cut"), (2, "x y z", "en", "again")]
    rows += [(3, "q", "en", "without a weight")]
    weights = spark.createDataFrame(
        [("cut", 2), ("again", 7), ("cut", 4)], ["source", "weight"]
    )
    df = with_clashing_columns(make_documents(spark, rows), "taken")
    mixed = mix_documents(df, weights)
    assert mixed.schema.simpleString() == df.schema.simpleString()
    assert sorted_rows(mixed.select("doc_id", "text", "n_chars").collect()) == [
        (1, " a  b\nc d e f", 13),
        (2, "x y z", 5),
        (2, "x y z", 5),
        (2, "x", 1),
    ]


def test_oversampling_is_capped_at_max_epochs(docs):
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), share=9.0, max_epochs=2
    )
    assert plan.where(col("taken") != 2 * col("size")).isEmpty()


def test_empty_table(spark):
    docs = make_documents(spark, [])
    assert not mix_documents(docs, assign_cyclic_weights(docs, (1,))).collect()


def test_source_mix_job_on_sample_data(spark, sample_data):
    assert_is_exact_mix(source_mix(spark, sample_data).collect())
