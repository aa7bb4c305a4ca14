"""Builders for small test input tables. All people, accounts and places are fictional."""

import csv
import io
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paystrata.schemas import RECORD_FIELDS, TABLE_SCHEMAS
from paystrata.sources.records import to_typed_payments

HEADER = ",".join(RECORD_FIELDS)

CUSTOM_RULE_SETTINGS = {
    "spark.paystrata.largeAmount": "700",
    "spark.paystrata.leisureDescriptions": "Zoo,Opera",
    "spark.paystrata.cutoff": "2009-01-22T08:42",
    "spark.paystrata.commissionRate": "0.0175",
    "spark.paystrata.rentDescription": "rent",
}

_DEFAULT_RECORD = {
    "fecha": "1/22/09 8:42",
    "c1": "chip",
    "importe": "10.00",
    "tarjeta": "Bluecard",
    "nombre": "Ana",
    "ciudad": "Alba",
    "cuentacorriente": "A1",
    "c7": None,
    "latitud": "10.5",
    "longitud": "20.5",
    "descripcion": "Groceries",
}


def make_record(**overrides: str | None) -> dict:
    """Return the default valid record with the given field overrides."""
    return _DEFAULT_RECORD | overrides


def csv_text(fields: dict) -> str:
    """Serialize a record as a CSV line."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow([fields[name] for name in RECORD_FIELDS])
    return buffer.getvalue().removesuffix("\r\n")


def make_line(**overrides: str | None) -> str:
    """Return the default valid record as a CSV line, with the given field overrides."""
    return csv_text(make_record(**overrides))


def make_archive_rows(records: Iterable[dict]) -> list[dict]:
    """Add sequential payment IDs to the records, starting at 1."""
    return [
        {"payment_id": payment_id} | fields
        for payment_id, fields in enumerate(records, 1)
    ]


def make_line_rows(files: dict[str, Sequence[str]]) -> list[dict]:
    """Build one row per line of the given files, with sequential line IDs starting at 1."""
    file_lines = [(name, text) for name, lines in files.items() for text in lines]
    return [
        {"line_id": line_id, "file_name": name, "line_text": text}
        for line_id, (name, text) in enumerate(file_lines, 1)
    ]


def make_message(
    offset: int, payload: str | None, received_at: str = "2009-01-22 08:42:01"
) -> dict:
    """Build a message in partition 0."""
    return {
        "msg_partition": 0,
        "msg_offset": offset,
        "received_at": datetime.fromisoformat(received_at),
        "msg_value": payload,
    }


def frame(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def table(spark: SparkSession, name: str, rows: Iterable[Sequence | dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return frame(spark, TABLE_SCHEMAS[name], rows)


def payments(
    spark: SparkSession, records: Iterable[dict], *, trim: bool = True
) -> DataFrame:
    """Convert records to typed payments with sequential IDs starting at 1."""
    return to_typed_payments(
        table(spark, "card_payments", make_archive_rows(records)), trim=trim
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence | dict]) -> str:
    """Write the given input tables as Parquet, creating empty tables for any still missing."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        path = data_dir / f"{name}.parquet"
        if name in tables or not path.exists():
            pq.write_table(_to_arrow_table(schema, tables.get(name, [])), path)
    return str(data_dir)


def publish_messages(topic_dir: Path, messages: Iterable[dict]) -> str:
    """Add one Parquet file of messages to a directory that simulates a topic."""
    topic_dir.mkdir(exist_ok=True)
    path = topic_dir / f"delivery-{len(list(topic_dir.iterdir()))}.parquet"
    pq.write_table(_to_arrow_table(TABLE_SCHEMAS["payment_messages"], messages), path)
    return str(topic_dir)


def _to_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)
