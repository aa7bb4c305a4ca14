"""Lossless readers and writers for CSV, JSON Lines and Parquet folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FILE_FORMATS = ("csv", "json", "parquet")

# By default Spark's CSV writer trims whitespace and treats the backslash as an escape character.
_LOSSLESS_CSV_OPTIONS = {
    "header": "false",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    "csv": _LOSSLESS_CSV_OPTIONS,
    "json": {"ignoreNullFields": "false"},
    "parquet": {},
}
_READ_OPTIONS = {
    "csv": _LOSSLESS_CSV_OPTIONS | {"multiLine": "true"},
    "json": {},
    "parquet": {},
}


def write_files(rows: DataFrame, path: str, file_format: str) -> DataFrame:
    """Write ``rows`` to ``path`` and read them back. Fails if the path already exists."""
    writer = rows.write.format(file_format).options(**_WRITE_OPTIONS[file_format])
    writer.mode("errorifexists").save(path)
    return read_files(rows.sparkSession, path, file_format, rows.schema)


def write_csv_with_headers(rows: DataFrame, path: str) -> None:
    """Write ``rows`` to a new folder of CSV files, each with a header row."""
    rows.write.options(**_LOSSLESS_CSV_OPTIONS).csv(
        path, mode="errorifexists", header=True
    )


def read_files(
    spark: SparkSession, path: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Read a folder written by ``write_files`` using an explicit schema."""
    reader = spark.read.format(file_format).options(**_READ_OPTIONS[file_format])
    return reader.schema(schema).load(path)
