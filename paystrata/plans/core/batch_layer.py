"""End-to-end batch layer: read CSV exports, register SQL views and write five task outputs."""

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paystrata.filesystem import assert_paths_absent
from paystrata.operators import metrics
from paystrata.operators.stacking import union_with_label
from paystrata.plans.core.entities import locations, print_previews
from paystrata.plans.core.views import register_categorized_view, register_views
from paystrata.session import build_session, run_concurrently, get_setting
from paystrata.sinks.files import write_files
from paystrata.sources.exports import export_location, read_typed_records
from paystrata.sources.records import filter_accepted, filter_rejected
from paystrata.terms import DEFAULT_BUSINESS_RULES, Terms
from paystrata.workspace import unique_folder_path

USAGE = (
    "usage: paystrata batch INPUT"
    " CITY_COUNTS LARGE_PAYMENTS CLIENT_CITY_COUNTS LEISURE_PAYMENTS RECENT_PAYMENTS"
)


@dataclass(frozen=True)
class BatchTask:
    """A metric with its output columns and file format."""

    metric: Callable[[DataFrame], DataFrame]
    columns: tuple[str, ...]
    file_format: str

    def write(self, payments: DataFrame, rules: Terms, output: str) -> DataFrame:
        """Compute the metric, write it to a new directory and return the output read back."""
        result = rules.applied_to(self.metric)(payments)
        return write_files(result.select(*self.columns), output, self.file_format)


TASKS = {
    1: BatchTask(metrics.city_counts, ("n", "ciudad"), "csv"),
    2: BatchTask(metrics.large_payments, ("id", "nombre"), "parquet"),
    3: BatchTask(metrics.client_city_counts, ("n", "nombre", "ciudad"), "json"),
    4: BatchTask(metrics.leisure_payments, ("id",), "csv"),
    5: BatchTask(metrics.payments_since, ("id",), "parquet"),
}


@dataclass(frozen=True)
class BatchRun:
    """A batch run's valid payments, plus its task outputs and rejects read back from storage."""

    payments: DataFrame
    tasks: dict[int, DataFrame]
    rejects: DataFrame


def run_batch(
    spark: SparkSession,
    source: str,
    output_paths: Sequence[str],
    work_dir: str,
    rules: Terms = DEFAULT_BUSINESS_RULES,
) -> BatchRun:
    """Run the five tasks on CSV exports and write each result to its own new directory.

    Text is not trimmed, and ``line_id`` is used as the payment id. Invalid lines are quarantined
    in ``work_dir``. The SQL views remain registered after the run.
    """
    if len(output_paths) != len(TASKS) or len(set(output_paths)) != len(TASKS):
        raise ValueError(f"expected {len(TASKS)} different output locations")
    assert_paths_absent(spark, output_paths)

    records = read_typed_records(spark, source)
    payments = _register_payment_views(records, rules)
    invalid_lines = filter_rejected(records).select(
        "line_id", "file_name", "verdict", "line_text"
    )
    writers = [
        partial(TASKS[n].write, payments, rules, path)
        for n, path in zip(TASKS, output_paths)
    ]
    write_rejects = partial(
        write_files, invalid_lines, f"{work_dir}/rejects", "parquet"
    )
    *task_results, rejects = run_concurrently(spark, [*writers, write_rejects])
    return BatchRun(payments, dict(zip(TASKS, task_results)), rejects)


def query_exports(
    spark: SparkSession,
    source: str,
    statement: str,
    rules: Terms = DEFAULT_BUSINESS_RULES,
) -> DataFrame:
    """Register the same views as ``run_batch`` over CSV exports and run a SQL statement."""
    _register_payment_views(read_typed_records(spark, source), rules)
    return spark.sql(statement)


def batch_layer_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full batch layer on the CSV exports and return the union of its five outputs."""
    output = output or unique_folder_path(spark, "batch-layer")
    output_paths = [f"{output}/task{task_number}" for task_number in TASKS]
    run = run_batch(spark, export_location(spark, data_dir), output_paths, output)
    return union_with_label(run.tasks, "task").select(
        "task", "id", "nombre", "ciudad", "n"
    )


def main(arguments: Sequence[str]) -> int:
    """Run the batch layer with one input path and five output paths; return the exit status."""
    if len(arguments) != 1 + len(TASKS):
        print(USAGE, file=sys.stderr)
        return 2
    source, *output_paths = arguments
    spark = build_session("paystrata batch layer")
    rules = Terms.from_settings(spark)
    work_dir = unique_folder_path(spark, "batch-layer")
    run = run_batch(spark, source, output_paths, work_dir, rules)
    print_previews(run.payments, locations(run.payments))
    for (task_number, df), path in zip(run.tasks.items(), output_paths):
        print(f"Task {task_number}: {path}")
        df.show(int(get_setting(spark, "previewRows")))
    print(f"Invalid lines: {run.rejects.count()}, set aside in {work_dir}/rejects")
    return 0


def _register_payment_views(records: DataFrame, rules: Terms) -> DataFrame:
    payments = filter_accepted(records).withColumn("id", col("line_id"))
    register_views(payments)
    register_categorized_view(payments, rules.leisure_descriptions)
    return payments
