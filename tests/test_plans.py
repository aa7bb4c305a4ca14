"""Physical plan tests for the seven metrics: column pruning, shuffle counts and repeated parsing."""

import re

import pytest

from paystrata.operators import metrics
from paystrata.plans.core.tasks import city_client_preview
from paystrata.plans.core.views import sql_views_report
from paystrata.sources.archive import read_archive_payments
from paystrata.sources.records import to_typed_records
from paystrata.sources.topic import (
    parse_message_payments,
    parse_message_records,
    read_message_table,
)
from tests.comparing import physical_plan
from tests.plan_guard import start_recording_plans, watching_actions

# Metric -> (required columns, shuffle count). Every metric also reads the timestamp and amount,
# which are needed to validate a payment.
PLAN_EXPECTATIONS = {
    metrics.city_counts: ({"ciudad"}, 1),
    metrics.large_payments: ({"payment_id"}, 0),
    metrics.client_city_counts: ({"nombre", "ciudad"}, 1),
    metrics.leisure_payments: ({"payment_id", "descripcion"}, 0),
    metrics.payments_since: ({"payment_id"}, 0),
    metrics.card_commissions: ({"tarjeta"}, 1),
    metrics.rent_payments: ({"payment_id", "descripcion"}, 0),
}


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})


@pytest.mark.parametrize(
    "metric", PLAN_EXPECTATIONS, ids=lambda metric: metric.__name__
)
def test_metric_prunes_columns_and_shuffles_only_partial_aggregates(
    spark, sample_data, metric
):
    expected_columns, expected_shuffles = PLAN_EXPECTATIONS[metric]
    result_df = metric(read_archive_payments(spark, sample_data, trim=False))
    plan = physical_plan(
        result_df if expected_shuffles else result_df.select("payment_id")
    )
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == expected_columns | {
        "fecha",
        "importe",
    }
    assert (
        plan.count("Exchange hashpartitioning")
        == plan.count("Exchange")
        == expected_shuffles
    )
    assert plan.count("functions=[partial_") == expected_shuffles


def test_preview_pushes_down_city_filter_and_avoids_global_sort(spark, sample_data):
    plan = physical_plan(city_client_preview(spark, sample_data))
    assert re.search(r"PushedFilters: .*EqualTo\(ciudad,Amsterdam\)", plan)
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_line_is_split_once_regardless_of_fields_used(spark, sample_data):
    messages_df = read_message_table(spark, sample_data)
    filtered_df = metrics.large_payments(parse_message_payments(messages_df))
    for df in (filtered_df, to_typed_records(parse_message_records(messages_df))):
        assert physical_plan(df).count("split(msg_value") == 1


def test_views_report_scans_archive_once_and_joins_without_shuffling(
    spark, sample_data
):
    session = spark.newSession()
    with watching_actions():
        plans = start_recording_plans(session)
        report_plan = physical_plan(sql_views_report(session, sample_data))
    assert sum(plan.count("FileScan") for plan in [*plans, report_plan]) == 1
    assert report_plan.count("SortMergeJoin") == 4
    assert not re.search(r"hashpartitioning\(id#|Sort \[id#", report_plan)
