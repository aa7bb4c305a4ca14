"""Streaming running totals, stored as small snapshot tables rewritten after every micro-batch."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from paystrata.functions.amounts import (
    TOTAL_TYPE,
    cast_decimals_to_double,
    count_and_total,
    sum_columns,
)
from paystrata.functions.rules import commission
from paystrata.functions.times import pay_day, time_literal
from paystrata.operators.territories import with_box_country
from paystrata.sinks.tables import SnapshotTable
from paystrata.sources.archive import read_archive_payments
from paystrata.sources.tables import read_table
from paystrata.sources.topic import (
    parse_message_payments,
    read_message_table,
    read_message_stream,
)
from paystrata.streaming.backfill import backfill
from paystrata.streaming.job import StreamJob, consume

# Payments made before this time are served from the archive, and the rest from the stream.
CUTOVER_TIME = datetime(2009, 2, 1)

_AMOUNTS_SCHEMA = f"n bigint, total {TOTAL_TYPE}"
_COMMISSION_SCHEMA = "commission decimal(28,4)"


class RunningCommission(StreamJob):
    """Running payment count, total and commission per card company. Version n includes batch n."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        schema = f"tarjeta string, {_AMOUNTS_SCHEMA}, {_COMMISSION_SCHEMA}, last_fecha timestamp_ntz"
        self._totals = SnapshotTable(spark, f"{self.folder}/totals", schema)

    def plan(self, messages: DataFrame) -> DataFrame:
        return parse_message_payments(messages).select("tarjeta", "importe", "fecha")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = batch_df.groupBy("tarjeta").agg(
            *count_and_total(), F.max("fecha").alias("last_fecha")
        )
        merged = (
            batch_totals.unionByName(self._totals.read(batch_id - 1).drop("commission"))
            .groupBy("tarjeta")
            .agg(*sum_columns("n", "total"), F.max("last_fecha").alias("last_fecha"))
        )
        self._totals.write(
            merged.withColumn("commission", commission(col("total"))), batch_id
        )

    def result(self) -> DataFrame:
        return self._totals.read()


class ServingTotals(StreamJob):
    """City totals across both layers. Version 0 holds archive totals; each batch adds a version."""

    def __init__(
        self,
        spark: SparkSession,
        archive: DataFrame,
        folder: str | None = None,
        cutover_time: datetime = CUTOVER_TIME,
    ):
        super().__init__(spark, folder)
        schema = f"ciudad string, n_batch bigint, n_speed bigint, {_AMOUNTS_SCHEMA}"
        self._totals = SnapshotTable(spark, f"{self.folder}/totals", schema)
        self._is_archived = col("fecha") < time_literal(cutover_time)
        self._archived = archive.where(self._is_archived)

    def start(
        self, messages: DataFrame, *, keep_running: bool = True
    ) -> StreamingQuery:
        self._totals.write(self._city_totals(self._archived), 0)
        return super().start(messages, keep_running=keep_running)

    def plan(self, messages: DataFrame) -> DataFrame:
        post_cutover_df = parse_message_payments(messages).where(~self._is_archived)
        return post_cutover_df.select("ciudad", "importe", "fecha")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        merged = (
            self._city_totals(batch_df)
            .unionByName(self._totals.read(batch_id))
            .groupBy("ciudad")
            .agg(*sum_columns("n_batch", "n_speed", "n", "total"))
        )
        self._totals.write(merged, batch_id + 1)

    def result(self) -> DataFrame:
        return self._totals.read()

    def _city_totals(self, payments: DataFrame) -> DataFrame:
        return payments.groupBy("ciudad").agg(
            count_if(self._is_archived).alias("n_batch"),
            count_if(~self._is_archived).alias("n_speed"),
            *count_and_total(),
        )


class CountryTotals(StreamJob):
    """Payment count, total and commission per day and country.

    The (day, country) key has low cardinality, so all groups fit in Spark's state store.
    """

    output_mode = "complete"

    def __init__(
        self, spark: SparkSession, territories: DataFrame, folder: str | None = None
    ):
        super().__init__(spark, folder)
        schema = f"pay_day date, pais string, {_AMOUNTS_SCHEMA}, {_COMMISSION_SCHEMA}"
        self._totals = SnapshotTable(spark, f"{self.folder}/totals", schema)
        self._territories = territories

    def plan(self, messages: DataFrame) -> DataFrame:
        return (
            with_box_country(parse_message_payments(messages), self._territories)
            .groupBy(pay_day(), "pais")
            .agg(*count_and_total())
            .withColumn("commission", commission(col("total")))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._totals.write(batch_df, batch_id):
            consume(batch_df)

    def result(self) -> DataFrame:
        return self._totals.read()


def stream_running_commission(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each card company's running commission, stopping and resuming halfway through."""
    job = RunningCommission(spark, output)
    backfill(job, read_message_table(spark, data_dir))
    return cast_decimals_to_double(job.result())


def serving_city_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Serve city totals using the archive before 1 February 2009 and the stream from then on."""
    job = ServingTotals(spark, read_archive_payments(spark, data_dir), output)
    return job.report(read_message_stream(spark, data_dir))


def stream_country_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reverse geocode streamed payments and maintain daily totals and commission per country."""
    job = CountryTotals(spark, read_table(spark, data_dir, "country_boxes"), output)
    return job.report(read_message_stream(spark, data_dir))
