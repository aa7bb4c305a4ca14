"""Running account balances, updated from the payment stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from paystrata.functions.amounts import TOTAL_TYPE, sum_columns
from paystrata.sinks.tables import RollupTable
from paystrata.sources.records import filter_has_account
from paystrata.sources.register import get_current_holders, read_registrations
from paystrata.sources.topic import parse_message_payments, read_message_stream
from paystrata.streaming.job import StreamJob

_SPENDING_SCHEMA = (
    f"cuentacorriente string, n bigint, spent {TOTAL_TYPE}, last_fecha timestamp_ntz"
)


class AccountBalances(StreamJob):
    """Tracks the holder's opening balance minus total spending for each account with payments.

    An account without a holder or an opening balance starts from 0. Each micro-batch stores only
    its partial aggregates per account. The register is joined at read time, when both sides have
    one row per account, so it adds no streaming overhead and corrections to it appear immediately.
    """

    def __init__(
        self, spark: SparkSession, holders: DataFrame, folder: str | None = None
    ):
        super().__init__(spark, folder)
        self._spending = RollupTable(
            spark, f"{self.folder}/spending", _SPENDING_SCHEMA, _add_up
        )
        self._openings = holders.select("cuentacorriente", "holder_id", "balance")

    def plan(self, messages: DataFrame) -> DataFrame:
        return filter_has_account(parse_message_payments(messages)).select(
            "cuentacorriente",
            lit(1).alias("n"),
            col("importe").alias("spent"),
            col("fecha").alias("last_fecha"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._spending.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        return (
            self._spending.read()
            .join(self._openings.hint("merge"), "cuentacorriente", "left")
            .withColumn("balance", zeroifnull("balance") - col("spent"))
            .withColumn("is_overdrawn", col("balance") < 0)
        )


def stream_account_balances(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update account balances from the stream and flag overdrawn accounts."""
    holders = get_current_holders(read_registrations(spark, data_dir))
    return AccountBalances(spark, holders, output).report(
        read_message_stream(spark, data_dir)
    )


def _add_up(partials: DataFrame) -> DataFrame:
    last_payment_time = F.max("last_fecha").alias("last_fecha")
    return partials.groupBy("cuentacorriente").agg(
        *sum_columns("n", "spent"), last_payment_time
    )
