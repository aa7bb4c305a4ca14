"""Parquet input tables, each stored in the data folder as a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from paystrata.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
    # Incrementally loaded tables have a folder per batch, so partition discovery adds a column.
    return df.drop("batch")
