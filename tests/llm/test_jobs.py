import pytest

from paystrata.llm import jobs
from paystrata.statements import sql_statement
from tests.comparing import assert_matches_sql
from tests.plan_guard import (
    start_recording_plans,
    find_unscalable_operators,
    watching_actions,
)


@pytest.mark.parametrize(
    "job", [jobs.benchmark_overlap, jobs.archived_pages, jobs.nearest_embeddings]
)
@pytest.mark.side_by_side
def test_job_matches_reference_sql(spark, sample_data, job):
    assert_matches_sql(job(spark, sample_data), sql_statement(job), sample_data)


@pytest.mark.parametrize("job", [jobs.source_mix, jobs.document_shards])
def test_mixing_and_sharding_use_no_python_udfs(spark, sample_data, job):
    session = spark.newSession()
    with watching_actions():
        plans = start_recording_plans(session)
        job(session, sample_data).collect()
    assert not find_unscalable_operators(plans)
    assert not [plan for plan in plans if "Arrow" in plan or "Python" in plan]
