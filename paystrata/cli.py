"""Command-line interface."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paystrata.catalog import JOBS, JOBS_BY_TOPIC, summary
from paystrata.filesystem import assert_paths_absent
from paystrata.plans.core import batch_layer
from paystrata.session import build_session, get_setting
from paystrata.sinks.files import FILE_FORMATS, write_files
from paystrata.streaming import speed_layer
from paystrata.terms import Terms
from paystrata.workspace import NoSharedFolder

USAGE = """usage: paystrata COMMAND [ARGUMENTS]

  batch   run the batch layer: CSV exports in, five folders out
  speed   run the speed layer: one topic in, five topics and two text series out
  sql     run a SQL statement over the views of some CSV exports
  run     run one job over a data folder
  list    list the jobs"""


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    command, *command_args = (sys.argv[1:] if arguments is None else arguments) or [
        None
    ]
    commands = {
        "batch": batch_layer.main,
        "speed": speed_layer.main,
        "sql": _sql,
        "run": _run,
        "list": _list,
    }
    if command not in commands:
        print(USAGE, file=sys.stderr)
        return 2
    try:
        return commands[command](command_args)
    except NoSharedFolder as exc:
        print(f"paystrata {command}: {exc}", file=sys.stderr)
        return 2


def _list(_: Sequence[str]) -> int:
    width = max(map(len, JOBS))
    for topic, jobs in JOBS_BY_TOPIC.items():
        print(topic)
        for job in jobs:
            print(f"  {job.__name__:{width}}  {summary(job)}")
    return 0


def _run(arguments: Sequence[str]) -> int:
    parser = argparse.ArgumentParser("paystrata run", description="Run one job.")
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="a name from 'paystrata list'"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of the input tables"
    )
    parser.add_argument(
        "--output", help="where a job that stores files or state keeps them"
    )
    options = _parse_args(parser, arguments)

    job = JOBS[options.job]
    if options.output and "output" not in inspect.signature(job).parameters:
        parser.error(
            f"{options.job} stores nothing of its own; use --save to keep its result"
        )
    spark = _create_session(options.job, options)
    result = job(
        spark,
        options.data_dir,
        **({"output": options.output} if options.output else {}),
    )
    return _output_result(result, options)


def _sql(arguments: Sequence[str]) -> int:
    description = (
        "Query global_temp.CLIENTES, global_temp.TRANSACCIONES and global_temp.GEOLOC."
    )
    parser = argparse.ArgumentParser("paystrata sql", description=description)
    parser.add_argument("source", metavar="INPUT", help="a CSV file, folder or glob")
    parser.add_argument("statement", metavar="STATEMENT", help="a query in Spark SQL")
    options = _parse_args(parser, arguments)

    spark = _create_session("sql", options)
    rules = Terms.from_settings(spark)
    result = batch_layer.query_exports(spark, options.source, options.statement, rules)
    return _output_result(result, options)


def _parse_args(
    parser: argparse.ArgumentParser, arguments: Sequence[str]
) -> argparse.Namespace:
    parser.add_argument("--save", help="a new folder to write the result to")
    parser.add_argument(
        "--format", choices=FILE_FORMATS, default="parquet", help="for --save"
    )
    return parser.parse_args(arguments)


def _create_session(job_name: str, options: argparse.Namespace) -> SparkSession:
    spark = build_session(f"paystrata {job_name}")
    if options.save:
        assert_paths_absent(spark, [options.save])
    return spark


def _output_result(result: DataFrame, options: argparse.Namespace) -> int:
    if options.save:
        result = write_files(result, options.save, options.format)
    result.show(int(get_setting(result.sparkSession, "previewRows")))
    return 0
