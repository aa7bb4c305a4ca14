"""Measure late and out-of-order payment arrivals in the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from paystrata.functions.amounts import cast_decimals_to_double
from paystrata.functions.rules import LATE_AFTER_SECONDS, is_late
from paystrata.functions.times import interval_literal, seconds_between
from paystrata.operators.ordered import OrderedGroups, max_before
from paystrata.schemas import MESSAGE_ID_COLUMNS
from paystrata.sources.records import to_typed_records
from paystrata.sources.topic import parse_message_records, read_message_table
from paystrata.workspace import materialize


def arrival_delays(
    messages: DataFrame, threshold_seconds: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Count the payments that exceed a lateness threshold, by partition and arrival date.

    ``n_late`` counts payments that arrived more than the threshold after their event time.
    ``n_behind`` counts those whose event time lags that of an earlier offset in the same partition
    by more than the threshold; a watermark would drop these.
    """
    timestamps = to_typed_records(parse_message_records(messages)).select(
        *MESSAGE_ID_COLUMNS, "received_at", "fecha"
    )
    partitions = OrderedGroups.of(
        materialize(timestamps), ["msg_partition"], ["msg_offset"]
    )
    is_behind_watermark = col("latest_seen") - col("fecha") > interval_literal(
        threshold_seconds
    )
    return (
        partitions.annotate(latest_seen=max_before("fecha"))
        .rows.groupBy(
            "msg_partition", col("received_at").cast("date").alias("received_day")
        )
        .agg(
            count("*").alias("n_messages"),
            count("fecha").alias("n_valid"),
            count_if(is_late(threshold_seconds)).alias("n_late"),
            count_if(is_behind_watermark).alias("n_behind"),
            F.max(seconds_between(col("fecha"), col("received_at"))).alias("max_delay"),
        )
    )


def topic_delay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the topic's arrival delays to help choose a lateness threshold for streaming jobs."""
    return cast_decimals_to_double(arrival_delays(read_message_table(spark, data_dir)))
