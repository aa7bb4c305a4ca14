"""Estimate distinct accounts per city using HyperLogLog sketches.

Unlike exact counts, sketches can be merged across layers or periods without double-counting
accounts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from paystrata.functions.amounts import sum_columns
from paystrata.operators.stacking import union_with_label
from paystrata.sinks.files import write_files
from paystrata.sources.archive import read_archive_payments
from paystrata.sources.records import filter_has_account
from paystrata.sources.topic import parse_message_payments, read_message_table
from paystrata.workspace import unique_folder_path

# 2 ** 13 buckets: at most 8 KB per sketch, and a standard error of about 1.2%.
_SKETCH_BITS = 13


def build_account_sketches(payments: DataFrame) -> DataFrame:
    """Return the count of payments with an account and an HLL sketch of accounts for each city."""
    sketch = hll_sketch_agg("cuentacorriente", _SKETCH_BITS).alias("sketch")
    return (
        filter_has_account(payments)
        .groupBy("ciudad")
        .agg(count("*").alias("n"), sketch)
    )


def estimate_distinct_accounts(sketches: DataFrame) -> DataFrame:
    """Merge sketches from ``build_account_sketches`` into one distinct-count estimate per city."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_accounts")
    return sketches.groupBy("ciudad").agg(*sum_columns("n"), estimate)


def approx_clients_per_city(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a sketch per layer and city, then estimate distinct accounts from those sketches."""
    sketches_by_layer = {
        "archive": build_account_sketches(read_archive_payments(spark, data_dir)),
        "topic": build_account_sketches(
            parse_message_payments(read_message_table(spark, data_dir))
        ),
    }
    output = output or unique_folder_path(spark, "account-sketches")
    return estimate_distinct_accounts(
        write_files(union_with_label(sketches_by_layer, "layer"), output, "parquet")
    )
