"""Backfill a streaming job by replaying a stored topic in chunks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from paystrata.functions.times import period_number
from paystrata.schemas import MESSAGE_ID_COLUMNS
from paystrata.sinks.tables import AppendTable
from paystrata.sources.topic import MESSAGE_SCHEMA, subscribe
from paystrata.streaming.job import StreamJob


def backfill(job: StreamJob, messages: DataFrame, instalments: int = 2) -> None:
    """Replay messages unchanged, in ``instalments`` chunks covering equal arrival time ranges.

    The job processes each chunk and then stops, so partial results are available early and a
    failure loses at most one chunk of work. Reruns skip messages that were already delivered.
    """
    staging_table = AppendTable(job.spark, f"{job.folder}/inbox", MESSAGE_SCHEMA)
    if next_batch_id := staging_table.batches.next_number():
        messages = messages.join(
            staging_table.read().hint("merge"), list(MESSAGE_ID_COLUMNS), "left_anti"
        )
    arrival_second = period_number(col("received_at"), 1)
    min_second, max_second = (
        messages.agg(F.min(arrival_second), F.max(arrival_second)).fillna(0).first()
    )
    chunk_index = floor(
        (arrival_second - min_second) * instalments / (max_second - min_second + 1)
    )
    for index in range(instalments):
        staging_table.append(
            messages.where(chunk_index == index), next_batch_id + index
        )
        job.catch_up(subscribe(job.spark, staging_table.root))
