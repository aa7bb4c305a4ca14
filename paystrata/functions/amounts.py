"""Monetary aggregations. Amounts stay exact decimals, so sums do not depend on row order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.types import DecimalType

# Enough precision to sum 10^15 maximum-value amounts without overflow.
TOTAL_TYPE = "decimal(26,2)"


def count_and_total() -> list[Column]:
    """Return the aggregates ``n`` (payment count) and ``total`` (sum of amounts)."""
    return [count("*").alias("n"), F.sum("importe").alias("total")]


def sum_amount_where(condition: Column) -> Column:
    """Sum the amounts of rows that match a condition, counting other rows as 0."""
    return F.sum(when(condition, col("importe")).otherwise(0))


def sum_columns(*names: str) -> list[Column]:
    """Return aggregates that sum partial counts or totals, preserving the column names."""
    return [F.sum(name).alias(name) for name in names]


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns of a final result to double."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
