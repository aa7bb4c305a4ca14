"""Compare operators with brute-force references and check partition balance under key skew."""

from collections import Counter
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    lag,
    lead,
    lit,
    nullif,
    repeat,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from paystrata.operators import ordered
from paystrata.operators.components import with_component_totals
from paystrata.operators.frequent import merge_counters
from paystrata.operators.lookup import Lookup, fits_broadcast
from paystrata.operators.nearest import nearest_places
from paystrata.operators.numbering import dense_row_id
from paystrata.operators.page_rank import page_rank
from paystrata.operators.spelling import best_within_one_edit
from paystrata.operators.trailing import trailing_sums
from tests.brute_force import edit_distance, stationary_distribution
from tests.building import frame
from tests.comparing import assert_rows_equal

N_ROWS = 120_000


@pytest.fixture
def skewed(spark, configure):
    """Return skewed data: a third of the rows share one key and time, and a third have a null key."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    bucket = col("id") % 3
    return spark.range(N_ROWS).select(
        "id",
        when(bucket == 0, -1).when(bucket == 1, col("id") % 1000).alias("key"),
        when(bucket == 0, 0).otherwise(nullif(F.hash("id") % 50, lit(7))).alias("time"),
        nullif(F.hash("id", "id") % 1000, lit(3)).alias("value"),
    )


def largest_task_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def assert_same_rows(left, right):
    assert left.columns == right.columns
    assert left.exceptAll(right).union(right.exceptAll(left)).take(5) == []


def test_ordered_groups_match_native_windows_and_reduce_skew(skewed):
    groups = ordered.OrderedGroups.of(skewed, ["key"], ["time", "id"]).annotate(
        place=ordered.row_number(),
        so_far=ordered.running_sum("value"),
        overall=ordered.group_sum("value"),
        peak=ordered.max_before("value"),
        before=ordered.lag_struct("id", "value"),
        after=ordered.lead_struct("value"),
    )
    window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = skewed.withColumns(
        {
            "place": row_number().over(window),
            "so_far": F.sum("value").over(window),
            "overall": F.sum("value").over(Window.partitionBy("key")),
            "peak": F.max("value").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "before": lag(struct("id", "value")).over(window),
            "after": lead(struct("value")).over(window),
        }
    )
    assert_same_rows(groups.rows, expected_df)
    assert largest_task_share(groups.rows) < 0.25 < largest_task_share(expected_df)


def test_ordered_groups_handle_empty_slices_after_filtering(skewed):
    is_rare = col("value") > 995
    groups = ordered.OrderedGroups.of(skewed, ["key"], ["time", "id"]).where(is_rare)
    window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = skewed.where(is_rare).withColumn(
        "before", lag(struct("id")).over(window)
    )
    assert_same_rows(groups.annotate(before=ordered.lag_struct("id")).rows, expected_df)


def test_uniform_keys_have_no_hot_groups(spark):
    df = spark.range(N_ROWS).withColumn("key", col("id") % 20_000)
    assert not ordered.OrderedGroups.of(df, ["key"], ["id"]).has_hot_groups


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_large_lookup_matches_native_join_and_reduces_skew(
    spark, skewed, as_if_huge, how
):
    lookup_df = spark.range(-1, 700).select(
        col("id").alias("key"), (col("id") * 2).alias("extra")
    )
    joined_df = Lookup(lookup_df, ["key"]).attach(skewed, spread_by="id", how=how)
    expected_df = skewed.join(lookup_df, "key", how)
    assert_same_rows(joined_df, expected_df)
    assert largest_task_share(joined_df) < 0.25 < largest_task_share(expected_df)


def test_broadcast_size_is_measured_in_bytes(spark, configure):
    configure({"spark.paystrata.broadcastBytes": "10000"})
    assert fits_broadcast(spark.range(100))
    assert not fits_broadcast(spark.range(1000))
    assert not fits_broadcast(
        spark.range(1).select(repeat(lit("x"), 10_000).alias("text"))
    )
    assert not fits_broadcast(
        spark.range(1).select(array_repeat("id", 10_000).alias("list"))
    )


def test_dense_ids_ignore_gaps_and_partitioning(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    keys = Random(3).sample(range(-(2**60), 2**60), 3000)
    df = frame(spark, "key bigint", [(key,) for key in keys]).repartition(5)
    expected = [(key, row_id) for row_id, key in enumerate(sorted(keys), 1)]
    assert_rows_equal(dense_row_id(df, ["key"], "row_id"), expected)
    assert_rows_equal(dense_row_id(df.limit(0), ["key"], "row_id"), [])


@pytest.mark.parametrize("minutes", [0, 3, 60])
def test_trailing_sums_across_block_boundaries(spark, minutes):
    rng, start = Random(4), datetime(2009, 3, 7, 22)
    rows = [
        (rng.choice(["a", None]), start + timedelta(minutes=rng.randrange(330)), n)
        for n in range(400)
    ]
    lookback = timedelta(minutes=minutes)
    expected = {
        (
            key,
            time,
            sum(n for k, t, n in rows if k == key and time - lookback <= t <= time),
        )
        for key, time, _ in rows
    }
    df = frame(spark, "key string, time timestamp_ntz, n bigint", rows)
    assert_rows_equal(trailing_sums(df, ["key"], "time", minutes, ["n"]), expected)


@pytest.mark.parametrize(
    "arrow_batch", ["10000", "1"], ids=["one chunk", "many chunks"]
)
def test_connected_components_of_long_chain_star_and_isolated_nodes(
    spark, configure, arrow_batch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": arrow_batch})
    chain = [(n, n + 1) for n in range(1999)]
    star = [(n, 5000) for n in range(3000, 5001)]
    edges_df = frame(
        spark, "a bigint, b bigint", chain + chain[:9] + star + [(2500, 2500)]
    )
    nodes_df = spark.range(5001).toDF("node")
    expected = [(n, 0, 2000) for n in range(2000)] + [
        (n, n, 1) for n in range(2000, 3000)
    ]
    expected += [(n, 3000, 2001) for n in range(3000, 5001)]
    components_df = with_component_totals(
        nodes_df, edges_df, first=F.min("node"), size=F.count("*")
    )
    assert_rows_equal(components_df.select("node", "first", "size"), expected)


def test_page_rank_with_hub_dangling_nodes_and_rank_sink(spark):
    rng = Random(6)
    weights = Counter((rng.randrange(40), rng.randrange(50)) for _ in range(90))
    weights.update(
        {(n, 0): 5 for n in range(1, 30)} | {(3, 50): 1, (50, 51): 1, (51, 50): 1}
    )
    edges_df = frame(
        spark,
        "source bigint, target bigint, weight bigint",
        [(*e, w) for e, w in weights.items()],
    )
    scores = dict(page_rank(spark.range(55).toDF("node"), edges_df).collect())
    assert scores == pytest.approx(
        stationary_distribution(range(55), weights), rel=0.001
    )
    assert sum(scores.values()) == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize("ring", [0, 2, 60])
def test_page_rank_on_ring_with_many_incoming_edges(spark, ring):
    weights = {(n, (n + 1) % ring): 1 for n in range(ring)} | {
        (n, 0): 1 for n in range(60, 99)
    }
    edges_df = frame(
        spark, "source bigint, target bigint, weight bigint", [(*e, 1) for e in weights]
    )
    scores = dict(page_rank(spark.range(100).toDF("node"), edges_df).collect())
    assert scores == pytest.approx(
        stationary_distribution(range(100), weights), rel=0.001
    )


def test_best_within_one_edit_matches_brute_force(spark):
    rng = Random(7)
    words = sorted(
        {"".join(rng.choices("1:é🌿", k=rng.randrange(7))) for _ in range(500)}
    )
    rng.shuffle(words)
    candidates = list(zip(words[:120], range(120)))
    matching_ranks = {
        w: [rank for c, rank in candidates if edit_distance(w, c) <= 1] for w in words
    }
    matches_df = best_within_one_edit(
        frame(spark, "text string", [(word,) for word in [*words, None]]),
        frame(spark, "text string, choice int", candidates),
    )
    assert_rows_equal(
        matches_df,
        [(word, min(ranks)) for word, ranks in matching_ranks.items() if ranks],
    )


def test_single_edit_matches_at_any_position_in_long_text(spark):
    rng = Random(11)
    expected, non_matches, candidates = {}, [], []
    for length in (127, 128, 129, 256, 300, 30_000):
        text = "".join(rng.choices("abé🌿", k=length))
        candidates.append((text, length))
        positions = range(length + 1) if length < 1000 else [0, 12_345]
        for prefix, suffix in [
            (text[:position], text[position:]) for position in positions
        ]:
            variants = [
                prefix + suffix[1:],
                f"{prefix}x{suffix}",
                f"{prefix}x{suffix[1:]}",
            ]
            expected |= dict.fromkeys(variants, length)
        non_matches += [f"x{text[1:-1]}x", f"x{text}x", text[1:-1]]
    matches_df = best_within_one_edit(
        frame(spark, "text string", zip([*expected, *non_matches])),
        frame(spark, "text string, choice int", candidates),
    )
    assert dict(matches_df.collect()) == expected


@pytest.mark.parametrize("reach_km", [0.01, 50, 3000])
def test_nearest_places_near_poles_and_antimeridian(spark, reach_km):
    rng = np.random.default_rng(8)

    def sample_coordinates(count):
        lat = rng.choice([-88.9, 0, 60, 88.9], count) + rng.uniform(-1, 1, count)
        return np.column_stack([lat, rng.normal(0, 2, count) % 360 - 180])

    def to_unit_vectors(points):
        lat, lon = np.radians(points).T
        return np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    places = sample_coordinates(150)
    positions = np.vstack([sample_coordinates(600), places[:5]])
    chord_lengths = np.linalg.norm(
        to_unit_vectors(positions)[:, None] - to_unit_vectors(places), axis=2
    )
    distances = 2 * 6371 * np.arcsin(chord_lengths / 2)
    expected = [
        (*position, int(row.argmin()), float(row.min()))
        for position, row in zip(positions.tolist(), distances)
        if row.min() <= reach_km
    ]
    place_rows = [(*place, place_id) for place_id, place in enumerate(places.tolist())]
    nearest_df = nearest_places(
        frame(spark, "latitud double, longitud double", positions.tolist()),
        frame(spark, "latitud double, longitud double, place_id bigint", place_rows),
        reach_km,
    )
    assert_rows_equal(nearest_df, expected)


def test_repeated_counter_merges_stay_within_capacity_and_error_bound(spark):
    rng, capacity = Random(9), 9
    exact_counts, summary = Counter(), []
    for heavy_hitter in "aaabbc":
        batch_counts = Counter(
            rng.choice([heavy_hitter, str(rng.random())]) for _ in range(200)
        )
        exact_counts += batch_counts
        combined_df = frame(
            spark, "item string, n bigint", [*summary, *batch_counts.items()]
        )
        summary = merge_counters(combined_df, "item", capacity).collect()
        assert len(summary) <= capacity
    estimates = dict(summary)
    for item, count in exact_counts.items():
        assert (
            0 <= count - estimates.get(item, 0) <= exact_counts.total() / (capacity + 1)
        )
