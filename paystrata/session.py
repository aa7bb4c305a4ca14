"""Spark session creation, library settings and helpers for running actions concurrently."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from paystrata.functions import rules

Result = TypeVar("Result")

_BACKGROUND = "paystrata-background"

# Library settings and their defaults; override them like any other Spark setting.
DEFAULT_SETTINGS = {
    # Maximum measured size of a table to broadcast.
    "spark.paystrata.broadcastBytes": str(64 * 1024 * 1024),
    # Fraction of rows sampled to detect hot keys.
    "spark.paystrata.hotKeyProbeRate": "0.005",
    # Minimum rows for a hot key; smaller keys fit in one task regardless of their input share.
    "spark.paystrata.hotKeyMinRows": "25000",
    "spark.paystrata.kafka.bootstrapServers": "localhost:9092",
    # Number of ranking rows that one task sends to Kafka per sequential chunk.
    "spark.paystrata.kafka.ranksPerSend": "100000",
    # Per-core input limits for a micro-batch; a larger backlog is split across micro-batches.
    "spark.paystrata.maxMessagesPerCore": "2000000",
    "spark.paystrata.maxBytesPerCore": str(128 * 1024 * 1024),
    # Whether the speed command keeps waiting for messages, or stops once it has caught up.
    "spark.paystrata.keepRunning": "true",
    # Whether the speed command publishes bare values instead of JSON records.
    "spark.paystrata.valuesOnly": "false",
    # Number of rows the CLI prints for each result.
    "spark.paystrata.previewRows": "10",
    # Business rule parameters for the batch, speed and sql commands.
    "spark.paystrata.largeAmount": str(rules.LARGE_AMOUNT),
    "spark.paystrata.leisureDescriptions": ",".join(rules.LEISURE_DESCRIPTIONS),
    "spark.paystrata.cutoff": rules.CUTOFF.isoformat(),
    "spark.paystrata.commissionRate": str(rules.COMMISSION_RATE),
    "spark.paystrata.rentDescription": rules.RENT_DESCRIPTION,
}

# These can only be set before a session starts. They matter most for streaming queries, which
# repeat checkpointing, planning and code generation for every micro-batch.
_STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Prevent background jobs from blocking micro-batches.
    "spark.scheduler.mode": "FAIR",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and parallelism are left to spark-submit."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=_STARTUP_SETTINGS | (settings or {}))
        .getOrCreate()
    )
    if spark.conf.get("spark.sql.session.timeZone", None) is None:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply the settings that are not already set on the session."""
    missing_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    return overriding(spark, missing_settings)


def get_setting(spark: SparkSession, name: str) -> str:
    """The value of the library setting ``spark.paystrata.<name>``."""
    key = f"spark.paystrata.{name}"
    return spark.conf.get(key, DEFAULT_SETTINGS[key])


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def run_in_background(
    spark: SparkSession, action: Callable[[], object]
) -> threading.Thread:
    """Run a maintenance action in a background thread, using a separate scheduler pool.

    Failures are printed but not propagated, so the action must not affect any results.
    """

    def run() -> None:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", _BACKGROUND)
        action()

    thread = threading.Thread(target=run, name=_BACKGROUND, daemon=False)
    thread.start()
    return thread
