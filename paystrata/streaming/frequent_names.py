"""Approximate the most frequent client names (heavy hitters) with a fixed number of counters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from paystrata.operators.frequent import merge_counters
from paystrata.sinks.tables import SnapshotTable
from paystrata.sources.topic import parse_message_payments, read_message_stream
from paystrata.streaming.job import StreamJob, cached


class FrequentNames(StreamJob):
    """Reports names whose estimated share of payments is at least 1 / ``one_in``.

    Given N payments with a name and s = N / one_in, names with at least 2s payments are always
    reported and names with fewer than s never are. ``approx_n`` never overestimates, and
    underestimates by at most s / 2. State is bounded at 2 * one_in counters plus one null-name row
    that holds N, regardless of name cardinality.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, one_in: int = 1000
    ):
        super().__init__(spark, folder)
        self.counters = SnapshotTable(
            spark, f"{self.folder}/counters", "nombre string, n bigint"
        )
        self._one_in = one_in

    def plan(self, messages: DataFrame) -> DataFrame:
        return parse_message_payments(messages).select("nombre").dropna()

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        state = self.counters.read(batch_id - 1)
        is_total_row = col("nombre").isNull()
        with cached(rows.groupBy("nombre").agg(count("*").alias("n"))) as batch_counts:
            counters = batch_counts.union(state.where(~is_total_row))
            name_counts = merge_counters(counters, "nombre", 2 * self._one_in)
            total = batch_counts.union(state.where(is_total_row)).agg(
                F.sum("n").alias("n")
            )
            self.counters.write(
                name_counts.unionByName(total, allowMissingColumns=True), batch_id
            )

    def result(self) -> DataFrame:
        state = self.counters.read()
        total = state.where(col("nombre").isNull()).select("n").scalar()
        name_counts = state.dropna().select(
            "nombre", col("n").alias("approx_n"), total.alias("n_all")
        )
        return name_counts.where(col("approx_n") * self._one_in >= col("n_all"))


def stream_frequent_clients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the most frequent client names without keeping a counter for every name."""
    return FrequentNames(spark, output).report(read_message_stream(spark, data_dir))
