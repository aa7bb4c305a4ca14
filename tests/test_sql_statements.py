"""Check that each job with a reference SQL statement matches its result and uses scalable plans."""

from contextlib import nullcontext
from threading import Lock

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import count, rank

from paystrata.catalog import JOBS
from paystrata.statements import sql_statement
from paystrata.workspace import materialize, materialize_as_parquet
from tests.comparing import assert_matches_sql
from tests.plan_guard import (
    start_recording_plans,
    find_unscalable_operators,
    watching_actions,
)

parametrize_sql_jobs = pytest.mark.parametrize(
    "job",
    [job for job in JOBS.values() if sql_statement(job)],
    ids=lambda job: job.__name__,
)

# These jobs define the same global views, so they share a lock to avoid running concurrently.
_JOB_LOCKS = dict.fromkeys([JOBS["batch_layer_job"], JOBS["sql_views_report"]], Lock())


@pytest.fixture(scope="module", autouse=True)
def watched():
    with watching_actions():
        yield


@parametrize_sql_jobs
@pytest.mark.side_by_side
def test_job_matches_sql_on_sample_data_with_scalable_plans(spark, sample_data, job):
    plans = start_recording_plans(spark)
    with _JOB_LOCKS.get(job, nullcontext()):
        assert_matches_sql(job(spark, sample_data), sql_statement(job), sample_data)
    assert plans and not find_unscalable_operators(plans)


@parametrize_sql_jobs
@pytest.mark.side_by_side
def test_job_matches_sql_on_edge_cases_with_large_scale_config(
    spark, awkward_data, as_if_huge, job
):
    assert spark.conf.get("spark.paystrata.broadcastBytes") == "0"
    with _JOB_LOCKS.get(job, nullcontext()):
        assert_matches_sql(job(spark, awkward_data), sql_statement(job), awkward_data)


@pytest.mark.parametrize(
    "hide",
    [materialize, lambda df: materialize_as_parquet(df, "planted")],
    ids=["checkpoint", "table"],
)
@pytest.mark.parametrize(
    ("plant", "step"),
    [
        (lambda df: df.crossJoin(df.toDF("other")), "BroadcastNestedLoopJoin"),
        (lambda df: df.select(rank().over(Window.orderBy("id")).alias("n")), "Single"),
    ],
    ids=["cross join", "one task"],
)
def test_plan_guard_detects_unscalable_operator_upstream_of_materialization(
    spark, hide, plant, step
):
    session = spark.newSession()
    plans = start_recording_plans(session)
    hide(plant(session.range(9))).agg(count("*")).collect()
    (violation,) = find_unscalable_operators(plans)
    assert step in violation
