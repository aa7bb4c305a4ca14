"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack
from inspect import signature

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from paystrata.session import build_session, overriding
from tests.awkward import build_edge_case_tables
from tests.building import write_tables

_MAX_CONCURRENT_CASES = 6
_OUTCOME_KEY = pytest.StashKey[Future]()


def pytest_pyfunc_call(pyfuncitem):
    """Run all selected cases of a ``side_by_side`` test concurrently when pytest reaches the first.

    Small Spark jobs spend most of their time waiting, so several can run at once. Each case gets
    its own ``tmp_path`` and its own session with the current settings, and is reported separately.
    """
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    if _OUTCOME_KEY not in pyfuncitem.stash:
        test_func = pyfuncitem.function
        cases = [item for item in pyfuncitem.session.items if item.obj is test_func]
        with ThreadPoolExecutor(_MAX_CONCURRENT_CASES) as pool:
            for case_index, case in enumerate(cases):
                arguments = (
                    _isolate_fixtures(pyfuncitem.funcargs, case_index)
                    | case.callspec.params
                )
                test_kwargs = {
                    name: arguments[name] for name in signature(test_func).parameters
                }
                case.stash[_OUTCOME_KEY] = pool.submit(test_func, **test_kwargs)
    pyfuncitem.stash[_OUTCOME_KEY].result()
    return True


def _isolate_fixtures(fixtures: dict, case_index: int) -> dict:
    shared_session = fixtures["spark"]
    ensure_callback_server_started(shared_session.sparkContext._gateway)
    isolated = {"spark": shared_session.newSession()}
    for key, value in (
        shared_session.conf.getAll.items() - isolated["spark"].conf.getAll.items()
    ):
        if key.startswith("spark.paystrata.") or shared_session.conf.isModifiable(key):
            isolated["spark"].conf.set(key, value)
    if "tmp_path" in fixtures:
        isolated["tmp_path"] = fixtures["tmp_path"] / f"case{case_index}"
        isolated["tmp_path"].mkdir()
    return fixtures | isolated


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session in a DST time zone; results must not depend on the time zone."""
    session = build_session(
        "paystrata tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            # The many small test queries finish too quickly to benefit from the optimizing JIT.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # Lets streaming queries share generated code, instead of each compiling its own.
            "spark.sql.artifact.isolation.enabled": "false",
            # Without its native library, Hadoop spawns a process per file, so skip checksum files.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing"
                ".FileSystemBasedCheckpointFileManager"
            ),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(
                tmp_path_factory.getbasetemp() / "warehouse"
            ),
            "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "shared"),
        },
    )
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(overriding(spark, settings))


@pytest.fixture
def as_if_huge(configure):
    """Force the large-input code paths by disabling broadcast joins and treating keys as hot."""
    configure(
        {
            "spark.paystrata.broadcastBytes": "0",
            "spark.paystrata.hotKeyProbeRate": "1.0",
            "spark.paystrata.hotKeyMinRows": "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the directory of realistic sample tables."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    """Return a directory of small tables with dirty data, ties, boundary values and key skew."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())
