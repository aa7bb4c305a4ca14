"""Tests for approximate and model-based jobs against error bounds and held-out data."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, concat, desc, expr, lit, when

from paystrata.functions.rules import CLOSING_START, is_large
from paystrata.plans.geography.travel import city_travel_flows, city_travel_rank
from paystrata.plans.layers.reach import approx_clients_per_city
from paystrata.plans.models.forecast import commission_forecast
from paystrata.plans.models.leisure import leisure_category_model, predict_categories
from paystrata.plans.models.name_matching import client_name_matching, match_clients
from paystrata.plans.models.segments import FEATURES, client_segments, with_segments
from paystrata.plans.models.unusual import (
    compute_anomaly_scores,
    unusual_payment_scores,
)
from paystrata.plans.reports.cards import approx_amount_quantiles
from paystrata.sources.archive import read_archive_payments
from paystrata.sources.register import get_current_holders, read_registrations
from paystrata.statements import sql_statement, with_typed_inputs
from paystrata.streaming.frequent_names import stream_frequent_clients
from tests.brute_force import stationary_distribution
from tests.building import frame, payments, make_record, table
from tests.comparing import assert_rows_equal, run_query


@pytest.fixture(params=["sample_data", "awkward_data"])
def any_data(request):
    if request.param == "awkward_data":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(request.param)


def query_exact_result(sql, data_dir):
    return run_query(with_typed_inputs(sql), data_dir)


def test_approx_accounts_per_city_are_within_error_bounds(spark, any_data):
    exact = query_exact_result(
        "SELECT ciudad, count(*), count(DISTINCT cuentacorriente) FROM trimmed_payments"
        " WHERE origin <> 'export' AND cuentacorriente IS NOT NULL GROUP BY ciudad",
        any_data,
    )
    estimates = {
        row.ciudad: row for row in approx_clients_per_city(spark, any_data).collect()
    }
    assert len(estimates) == len(exact)
    for city, n, n_accounts in exact:
        assert estimates[city].n == n
        assert abs(estimates[city].approx_accounts - n_accounts) <= max(
            2, 0.05 * n_accounts
        )


def test_approx_quantiles_are_within_error_bounds(spark, any_data):
    sql = "SELECT (tarjeta, categoria), list(importe::DOUBLE ORDER BY importe) FROM archive"
    groups = dict(query_exact_result(f"{sql} GROUP BY ALL", any_data))
    estimates = approx_amount_quantiles(spark, any_data).collect()
    assert_rows_equal(
        [r[:3] for r in estimates], [(*g, pct) for g in groups for pct in (50, 90, 99)]
    )
    for card, category, pct, n, amount in estimates:
        amounts = groups[card, category]
        min_rank = int(n * (pct - 0.5) / 100)
        max_rank = int(n * (pct + 0.5) / 100 + 1)
        assert n == len(amounts)
        assert amounts[max(min_rank, 1) - 1] <= amount <= amounts[min(max_rank, n) - 1]


def test_frequent_client_counts_are_within_error_bounds(spark, any_data):
    sql = "SELECT nombre, count(*) FROM topic WHERE nombre IS NOT NULL GROUP BY nombre"
    counts = Counter(dict(query_exact_result(sql, any_data)))
    error_bound = counts.total() / 1000
    estimates = {
        row.nombre: row for row in stream_frequent_clients(spark, any_data).collect()
    }
    assert {
        name for name, n in counts.items() if n >= 2 * error_bound
    } <= estimates.keys()
    for name, row in estimates.items():
        assert row.n_all == counts.total()
        assert (
            counts[name] >= error_bound
            and abs(row.approx_n - counts[name]) <= error_bound
        )


def test_travel_rank_matches_stationary_distribution(spark, sample_data):
    sql = "SELECT DISTINCT ciudad FROM archive WHERE cuentacorriente || ciudad IS NOT NULL"
    cities = [city for (city,) in query_exact_result(sql, sample_data)]
    transition_counts = {
        row[:2]: row[2]
        for row in run_query(sql_statement(city_travel_flows), sample_data)
    }
    scores = dict(city_travel_rank(spark, sample_data).collect())
    assert scores == pytest.approx(
        stationary_distribution(cities, transition_counts), rel=0.001
    )


def test_forecast_matches_least_squares_fit(spark, awkward_data):
    sql = "SELECT (tarjeta, pay_day - DATE '2008-10-01'), sum(importe)::DOUBLE / 50 FROM archive"
    commissions = dict(query_exact_result(f"{sql} GROUP BY ALL", awkward_data))
    days = np.arange(123)
    design_matrix = np.column_stack([days, np.eye(7)[days % 7]])
    forecasts = commission_forecast(spark, awkward_data).orderBy("pay_day").collect()
    assert forecasts
    for card in {row.tarjeta for row in forecasts}:
        observed = [commissions.get((card, day), 0) for day in range(112)]
        expected = (
            design_matrix[112:] @ np.linalg.lstsq(design_matrix[:112], observed)[0]
        )
        assert [
            row.forecast for row in forecasts if row.tarjeta == card
        ] == pytest.approx(expected)


def test_segments_form_compact_converged_clusters(spark, any_data):
    accounts = client_segments(spark, any_data).collect()
    features = query_exact_result(
        "SELECT cuentacorriente, ln(count(*)), ln(1 + avg(abs(importe))),"
        " avg((categoria = 'Ocio')::INTEGER), count(DISTINCT ciudad) / count(*)"
        " FROM archive WHERE cuentacorriente IS NOT NULL GROUP BY cuentacorriente",
        any_data,
    )
    assert_rows_equal([row[:-1] for row in accounts], features)

    points = np.array([row[1:-1] for row in accounts])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([row.segment for row in accounts])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.7 * (points**2).sum()


@pytest.mark.parametrize("n_kinds", [0, 1, 3, 5])
def test_one_segment_per_distinct_feature_vector_at_low_cardinality(spark, n_kinds):
    feature_values = [0.0] * 500 + [1e-3, 2e-3, 1.0, 50.0]
    distinct_values = sorted(set(feature_values))[:n_kinds]
    rows = [
        (value, 0.1, 0.1, 0.1) for value in feature_values if value in distinct_values
    ]
    accounts = frame(spark, ", ".join(f"{name} double" for name in FEATURES), rows)
    assert {row.segment for row in with_segments(accounts).collect()} == set(
        range(n_kinds)
    )


def test_leisure_model_beats_hourly_baseline_on_held_out_payments(spark, sample_data):
    reference_rows = query_exact_result(
        "SELECT payment_id, CASE WHEN descripcion IS NOT NULL THEN (categoria = 'Ocio')::INTEGER"
        " END AS label, avg(label) FILTER (fecha < '2009-01-21') OVER (PARTITION BY hour(fecha))"
        " FROM archive QUALIFY label IS NULL OR fecha >= '2009-01-21'",
        sample_data,
    )
    predictions = {
        row.payment_id: row
        for row in leisure_category_model(spark, sample_data).collect()
    }
    expected_splits = {
        key: "unlabelled" if label is None else "test"
        for key, label, _ in reference_rows
    }
    assert {key: row.row_kind for key, row in predictions.items()} == expected_splits
    assert all(
        (row.categoria == "Ocio") == (row.p_leisure >= 0.5)
        for row in predictions.values()
    )

    eval_rows = [
        (predictions[key].p_leisure, hourly_rate, label)
        for key, label, hourly_rate in reference_rows
    ]
    model_probs, baseline_probs, labels = np.array(
        [row for row in eval_rows if row[2] is not None]
    ).T
    assert ((model_probs - labels) ** 2).mean() < 0.9 * (
        (baseline_probs - labels) ** 2
    ).mean()


@pytest.mark.parametrize(
    ("seen", "expected"), [([], 0.0), (["Fuel"], 0.0), (["Cinema"], 1.0)]
)
def test_leisure_model_handles_empty_or_single_class_training_data(
    spark, seen, expected
):
    training_records = [
        make_record(fecha="1/1/09 9:00", descripcion=text) for text in seen
    ]
    predictions = predict_categories(
        payments(spark, [*training_records, make_record()]), CLOSING_START
    )
    assert_rows_equal(predictions.select("row_kind", "p_leisure"), [("test", expected)])


def test_anomaly_scores_use_per_account_baselines(spark):
    rng = Random(3)

    def make_payment(account, amount, hour, city):
        return make_record(
            cuentacorriente=account,
            importe=f"{amount * rng.uniform(0.7, 1.4):.2f}",
            fecha=f"1/{rng.randrange(1, 29)}/09 {hour}:15",
            ciudad=city,
        )

    anomalies = [
        make_payment("A", 900, 9, "Alba"),
        make_payment("A", 20, 22, "Alba"),
        make_payment("A", 20, 9, "Elba"),
    ]
    baseline = [
        make_payment(*profile)
        for profile in [("A", 20, 9, "Alba"), ("B", 9000, 22, "Elba")]
        for _ in range(200)
    ]
    scores = (
        compute_anomaly_scores(payments(spark, anomalies + baseline))
        .orderBy(desc("score"))
        .collect()
    )
    reasons = {row.payment_id: row.main_reason for row in scores[:3]}
    assert reasons == {1: "amount", 2: "hour", 3: "place"}
    assert scores[2].score > 10 * scores[3].score


def test_anomaly_scores_outperform_fixed_threshold_on_injected_fraud(
    spark, sample_data
):
    # Synthetic fraud: ten times the amount, at night, in a city with no other payments.
    is_injected = col("payment_id") % 100 == 0
    night_timestamp = col("fecha").cast("date").cast("timestamp_ntz") + expr(
        "INTERVAL 3 HOURS"
    )
    fraud_overrides = {
        "importe": col("importe") * 10,
        "fecha": night_timestamp,
        "ciudad": lit("Far away"),
    }
    payments_with_fraud = read_archive_payments(spark, sample_data).withColumns(
        {
            name: when(is_injected, value).otherwise(col(name))
            for name, value in fraud_overrides.items()
        }
    )
    alert_rate_exprs = [
        avg(flag.cast("int")) for flag in (col("is_unusual"), is_large())
    ]
    rates = (
        compute_anomaly_scores(payments_with_fraud)
        .groupBy(is_injected)
        .agg(*alert_rate_exprs)
        .collect()
    )
    (_, model_fpr, threshold_fpr), (_, model_recall, threshold_recall) = sorted(rates)
    assert model_fpr < threshold_fpr
    assert model_recall > 3 * threshold_recall


def test_every_payment_has_finite_anomaly_score(spark, any_data):
    scores = unusual_payment_scores(spark, any_data).collect()
    assert_rows_equal(
        [row[:1] for row in scores],
        query_exact_result("SELECT payment_id FROM archive", any_data),
    )
    assert all(0 <= row.score < float("inf") for row in scores)


def test_matching_recovers_holders_for_masked_accounts(spark, sample_data):
    holders = get_current_holders(read_registrations(spark, sample_data))
    archive = read_archive_payments(spark, sample_data)
    is_masked = col("payment_id") % 10 == 0
    masked = archive.withColumn(
        "cuentacorriente", when(~is_masked, col("cuentacorriente"))
    )
    # Exclude employees, who pay from a company account under their own names.
    holder_payments = archive.where(is_masked).join(
        holders, ["cuentacorriente", "nombre"]
    )
    expected_holders = dict(holder_payments.select("payment_id", "holder_id").collect())
    matches = [
        row
        for row in match_clients(masked, holders).collect()
        if row.payment_id in expected_holders
    ]
    correct = [row.holder_id == expected_holders[row.payment_id] for row in matches]
    assert len(correct) == len(expected_holders) > 1000
    assert np.mean(correct) > 0.95


def test_matches_secondary_accounts_but_not_unregistered_clients_with_same_name(
    spark, sample_data
):
    holders = get_current_holders(read_registrations(spark, sample_data))
    owners = holders.select(
        "cuentacorriente", "nombre", col("holder_id").alias("owner")
    )
    holder_payments = read_archive_payments(spark, sample_data).join(
        owners, ["cuentacorriente", "nombre"]
    )
    is_unregistered = col("owner") % 5 == 0
    uses_secondary_account = (col("owner") % 5 == 1) & (col("payment_id") % 3 == 0)
    account = concat(
        "cuentacorriente", when(uses_secondary_account, "-second").otherwise("")
    )
    matches = match_clients(
        holder_payments.withColumn("cuentacorriente", account).drop("owner"),
        holders.where(col("holder_id") % 5 != 0),
    )
    is_correct_match = col("holder_id").eqNullSafe(col("owner"))
    is_unmatched = col("holder_id").isNull()
    rates = holder_payments.join(matches, "payment_id").agg(
        avg(when(uses_secondary_account, is_correct_match.cast("int"))).alias("found"),
        avg(when(is_unregistered, is_unmatched.cast("int"))).alias("left_alone"),
    )
    assert all(rate > 0.9 for rate in rates.first()), rates.first()


def test_disambiguates_same_name_holders_and_leaves_unknown_clients_unmatched(spark):
    holders = table(
        spark,
        "account_holders",
        [
            (1, "Ana Ríos", "A1", 0.0, "Bluecard", "Alba"),
            (2, "Ana Ríos", "A2", 0.0, "Bluecard", "Elba"),
            (3, "Bo", "A3", 0.0, "Redcard", "Ria"),
        ],
    )
    null_fields = {"cuentacorriente": None, "latitud": None}
    records = [
        make_record(nombre="RIOS, ana", ciudad="Elba", **null_fields),
        make_record(nombre="Ana Rioz", ciudad="Alba", **null_fields),
        make_record(nombre="Ana Ríos", ciudad="Alba", cuentacorriente="a2"),
        make_record(
            nombre="Ana Ríos", ciudad="Alba", cuentacorriente=None, latitud="1"
        ),
        make_record(nombre="Bo", **null_fields),
        make_record(nombre="Cyril", **null_fields),
        make_record(nombre=None, **null_fields),
        make_record(nombre="Ana Ríos", ciudad="Far", cuentacorriente="A2", latitud="1"),
    ]
    matches = match_clients(payments(spark, records), holders)
    expected = [
        (1, 2, "card_and_city"),
        (2, 1, "card_and_city"),
        (3, 2, "account_spelling"),
    ]
    expected += [
        (4, 2, "card_and_terminal"),
        (5, None, None),
        (6, None, None),
        (7, None, None),
    ]
    assert_rows_equal(matches.select("payment_id", "holder_id", "evidence"), expected)


def test_matching_returns_one_row_per_payment_with_unknown_account(spark, any_data):
    unmatched_query = (
        "SELECT payment_id FROM archive ANTI JOIN holders USING (cuentacorriente)"
    )
    assert_rows_equal(
        client_name_matching(spark, any_data).select("payment_id"),
        query_exact_result(unmatched_query, any_data),
    )
