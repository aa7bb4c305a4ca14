"""Detect unscalable operators in the physical plans of a job's writes, checkpoints and collects."""

import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from tests.comparing import physical_plan

_UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "InPandas",
)
# A single-partition shuffle is allowed if each task sends one partial aggregate or limits its rows.
_REDUCTION_PATTERN = re.compile(
    r"keys?=\[\], functions=\[partial_|LocalLimit|WindowGroupLimit"
)
_RECORDING_CONF_KEY = "spark.paystrata.tests.recording"

_plans: dict[str, list[str]] = defaultdict(list)


@contextmanager
def watching_actions() -> Iterator[None]:
    """Patch actions so ``start_recording_plans`` captures plans from any thread or micro-batch."""

    def with_plan_recording(action):
        def wrapper(df, *args, **kwargs):
            if recording_id := df.sparkSession.conf.get(_RECORDING_CONF_KEY, None):
                _plans[recording_id].append(physical_plan(df))
            return action(df, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame, "write", property(with_plan_recording(DataFrame.write.fget))
        )
        for name in ("checkpoint", "collect", "toArrow"):
            patch.setattr(
                DataFrame, name, with_plan_recording(getattr(DataFrame, name))
            )
        yield


def start_recording_plans(spark: SparkSession) -> list[str]:
    """Return a list that accumulates the physical plans of the session's subsequent actions."""
    recording_id = uuid.uuid4().hex
    spark.conf.set(_RECORDING_CONF_KEY, recording_id)
    return _plans[recording_id]


def find_unscalable_operators(plans: list[str]) -> list[str]:
    """Find cross joins, row-at-a-time Python, and single-partition shuffles of unreduced rows."""
    violations = []
    for plan in plans:
        operators = plan.splitlines()
        for operator, child in zip(operators, [*operators[1:], ""]):
            is_bottleneck = (
                "Exchange SinglePartition" in operator
                and not _REDUCTION_PATTERN.search(child)
            )
            if is_bottleneck or any(name in operator for name in _UNSCALABLE_OPERATORS):
                violations.append(f"{operator.strip(' :+-')} <- {child.strip(' :+-')}")
    return violations
