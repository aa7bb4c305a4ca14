"""Reconcile the speed layer's output with the batch metrics for the same messages."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from paystrata.functions.amounts import cast_decimals_to_double, sum_columns
from paystrata.operators.stacking import union_with_label
from paystrata.sinks.tables import conform_to_schema
from paystrata.sources.topic import parse_message_payments, read_message_table
from paystrata.streaming.backfill import backfill
from paystrata.streaming.feeds import Feed, WindowFeed, batch_start
from paystrata.streaming.speed_layer import SpeedLayer
from paystrata.workspace import materialize_as_parquet


def compare_layers(messages: DataFrame, speed_layer: SpeedLayer) -> DataFrame:
    """Return each layer's row count and total, and the number of unmatched rows, per task.

    Rows are compared on all columns, counting duplicates. Windowed results are first summed by key.
    """
    payments = parse_message_payments(messages, trim=False).select("*", batch_start())
    payments = materialize_as_parquet(
        payments.drop("msg_value", "c1", "c7", "latitud", "longitud"), "payments"
    )

    def get_batch_result(task: int, feed: Feed) -> DataFrame:
        df = feed.metric(payments)
        return (
            df if isinstance(feed, WindowFeed) else conform_to_schema(df, feed.schema)
        )

    def get_stream_result(task: int, feed: Feed) -> DataFrame:
        df = speed_layer.published(task)
        if isinstance(feed, WindowFeed):
            return df.groupBy(*feed.keys).agg(*sum_columns(feed.measure))
        return df

    def union_tasks(get_result: Callable[[int, Feed], DataFrame]) -> DataFrame:
        return union_with_label(
            {task: get_result(task, feed) for task, feed in speed_layer.feeds.items()},
            "task",
        )

    combined_df = union_with_label(
        {
            "batch": union_tasks(get_batch_result),
            "stream": union_tasks(get_stream_result),
        },
        "side",
    )
    is_batch = col("side") == "batch"
    measure = coalesce("n", "commission", "importe").cast("decimal(26,6)")
    row_stats = combined_df.groupBy(
        *[name for name in combined_df.columns if name != "side"]
    ).agg(
        count_if(is_batch).alias("batch_rows"),
        count_if(~is_batch).alias("stream_rows"),
        F.sum(when(is_batch, measure)).alias("batch_total"),
        F.sum(when(~is_batch, measure)).alias("stream_total"),
    )
    summary = row_stats.groupBy("task").agg(
        *sum_columns("batch_rows", "stream_rows", "batch_total", "stream_total"),
        F.sum(F.abs(col("batch_rows") - col("stream_rows"))).alias("n_different"),
    )
    tasks_df = messages.sparkSession.tvf.explode(lit(list(speed_layer.feeds))).toDF(
        "task"
    )
    return cast_decimals_to_double(tasks_df.join(summary, "task", "left")).fillna(0)


def batch_stream_parity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the topic through the batch and speed layers and count mismatched result rows."""
    messages = read_message_table(spark, data_dir)
    speed_layer = SpeedLayer(spark, output)
    backfill(speed_layer, messages)
    return compare_layers(messages, speed_layer)
