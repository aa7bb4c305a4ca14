"""Reference SQL queries that define the jobs' expected results.

A job whose result can be specified exactly has a ``<job>.sql`` file next to its code. The SQL uses
DuckDB's dialect and is written for clarity rather than scale. Tests compare the job against it.
"""

from collections.abc import Callable
from importlib.resources import files


def sql_statement(job: Callable) -> str | None:
    """Return the job's full query over views named after the input tables, or None if absent."""
    package = job.__module__.rpartition(".")[0]
    if (
        not package
        or not (sql_file := files(package) / f"{job.__name__}.sql").is_file()
    ):
        return None
    return with_typed_inputs(sql_file.read_text(encoding="utf-8"))


def with_typed_inputs(sql: str) -> str:
    """Prepend the definitions of the cleaned inputs (``archive``, ``exports``, ``topic``, etc.)."""
    inputs_sql = (files("paystrata.sources") / "typed_inputs.sql").read_text(
        encoding="utf-8"
    )
    return f"{inputs_sql}\nSELECT * FROM (\n{sql})"
