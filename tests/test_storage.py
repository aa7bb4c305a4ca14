"""Tests for file sinks, batch tables, topics and the shared working directory."""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from threading import Thread
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from paystrata.filesystem import glob_paths
from paystrata.sinks import tables
from paystrata.sinks.files import FILE_FORMATS, write_files
from paystrata.sinks.folders import FolderSeries
from paystrata.sinks.tables import AppendTable, RollupTable, SnapshotTable
from paystrata.sinks.topics import (
    KafkaTopicSink,
    TextFolderSink,
    decode,
    encode,
    open_topic,
)
from paystrata.sources.topic import kafka_options, messages_from_kafka
from paystrata.streaming.history import PartialResultStore, get_hourly_time_ranges
from paystrata.workspace import resumable_folder_path, unique_folder_path
from tests.building import frame
from tests.comparing import assert_rows_equal, physical_plan

SCHEMA = "id bigint, time timestamp_ntz, amount decimal(11,2), text string"
TEXTS = [
    " padded ",
    " ",
    "a,b",
    '"',
    '""',
    'a"b',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "a\r",
]
TEXTS += ["null", "NULL", "\\N", "#hash", "\ttab", "é é Юля 🌿", "﻿", "a\0b", None]
ROWS = [
    (n, datetime(2009, 3, 8, 2, 30), Decimal("-0.10"), text)
    for n, text in enumerate(TEXTS)
]


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_write_files_round_trips_and_rejects_overwrite(spark, tmp_path, file_format):
    df = frame(spark, SCHEMA, ROWS)
    path = str(tmp_path / "out")
    assert_rows_equal(write_files(df, path, file_format), ROWS)
    with pytest.raises(AnalysisException, match="already exists"):
        write_files(df, path, file_format)


def test_published_records_decode_without_loss(spark, tmp_path):
    topic = open_topic(spark, str(tmp_path / "topic"), str(tmp_path / "receipts"))
    assert_rows_equal(topic.records(), [])
    assert topic.publish(encode(frame(spark, SCHEMA, ROWS)), 0)
    assert not topic.publish(encode(frame(spark, SCHEMA, ROWS)), 0)
    assert_rows_equal(decode(topic.records(), SCHEMA), ROWS)
    assert_rows_equal(topic.decoded(SCHEMA), ROWS)


def test_append_table_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(2), 0)

    def fail_after_writing(folder):
        spark.range(100).write.parquet(folder)
        raise ConnectionError

    with pytest.raises(ConnectionError):
        table.batches.publish(1, fail_after_writing)
    assert_rows_equal(table.read(), [(0,), (1,)])
    assert table.append(spark.range(2, 3), 1)
    assert not table.append(spark.range(50), 1)
    assert_rows_equal(spark.read.parquet(str(tmp_path)), [(0, 0), (1, 0), (2, 1)])


def test_folder_series_with_similar_prefixes_do_not_collide(spark, tmp_path):
    first, second = (
        FolderSeries(spark, f"{tmp_path}/{name}-", ".txt") for name in ("m", "m-2")
    )
    for number in range(9):
        assert first.next_number() == number
        first.publish(number, lambda folder: Path(urlparse(folder).path).mkdir())
    second.publish(0, spark.range(1).write.json)
    assert (first.next_number(), second.next_number()) == (9, 1)
    assert [len(glob_paths(spark, series.pattern)) for series in (first, second)] == [
        9,
        1,
    ]


def test_next_number_needs_few_existence_checks_for_long_series(spark):
    series = FolderSeries(spark, "unused")
    checked_numbers = []
    series.has = lambda number: checked_numbers.append(number) or number < 6_000_000
    assert series.next_number() == 6_000_000 and len(checked_numbers) < 50


def test_snapshot_table_retains_previous_versions(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "table"), "id bigint")
    assert_rows_equal(table.read(), [])
    table.write(spark.range(1), 0)
    table.write(spark.range(5, 6), 1)
    assert not table.write(spark.range(9), 1)
    assert_rows_equal(table.read(), [(5,)])
    assert_rows_equal(table.read(0), [(0,)])


def test_rollup_counts_each_batch_once_and_reads_few_folders(spark, tmp_path):
    def sum_counts(df):
        return df.agg(F.sum("n").alias("n"))

    table = RollupTable(
        spark, str(tmp_path / "table"), "n bigint", sum_counts, fan_in=3
    )
    for batch_id in range(11):
        batch_df = spark.range(1).select(lit(2**batch_id).alias("n"))
        assert table.add(batch_df, batch_id)
        assert not table.add(batch_df, batch_id)
        assert_rows_equal(table.read(), [(2 ** (batch_id + 1) - 1,)])
    table.await_merges()
    assert len({Path(name).parent for name in table.read().inputFiles()}) == 3


def test_rollup_add_writes_only_new_rows_and_defers_merges(
    spark, tmp_path, monkeypatch
):
    deferred_merges = []

    def defer_merge(_, merge):
        deferred_merges.append(merge)
        return Thread()

    monkeypatch.setattr(tables, "run_in_background", defer_merge)
    table = RollupTable(spark, str(tmp_path), "id bigint", lambda df: df, fan_in=2)
    for batch_id in range(8):
        table.add(
            spark.range(10 * batch_id, 10 * batch_id + 10, numPartitions=1), batch_id
        )
        rows_written = sum(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
        )
        assert rows_written == 10 * (batch_id + 1)

    # Background merges may complete out of order or not at all.
    for merge in (deferred_merges[0], deferred_merges[3], deferred_merges[2]):
        merge()
        assert_rows_equal(table.read(), zip(range(80)))
    assert len({Path(name).parent for name in table.read().inputFiles()}) == 1


def test_partial_result_store_reads_only_requested_weeks(spark, tmp_path):
    schema = "time timestamp_ntz"
    store = PartialResultStore(spark, str(tmp_path / "with space"), schema, "time")
    pre_epoch = datetime(1969, 12, 31, 23, 30)
    for batch_id in range(17):
        store.add(
            frame(spark, schema, [(datetime(2009, 1, 1 + batch_id),), (pre_epoch,)]),
            batch_id,
        )
    store.await_merges()

    def read_partials(*times):
        return store.partials(
            16, get_hourly_time_ranges(frame(spark, schema, zip(times)), "time")
        )

    target = datetime(2009, 1, 3)
    assert_rows_equal(read_partials(target).select("time"), [(target,)])
    assert len({Path(name).parent for name in read_partials(target).inputFiles()}) == 1
    assert_rows_equal(
        read_partials(target, pre_epoch).select("time"),
        [(target,), *[(pre_epoch,)] * 17],
    )
    assert_rows_equal(read_partials(datetime(2030, 1, 1)), [])
    assert_rows_equal(read_partials(), [])


def test_partial_result_store_pushes_down_time_filter_without_losing_rows(
    spark, tmp_path
):
    schema = "time timestamp_ntz"
    times = [datetime(2009, 1, 1) + timedelta(seconds=5 * n * n) for n in range(500)]
    store = PartialResultStore(spark, str(tmp_path / "history"), schema, "time")
    store.add(frame(spark, schema, zip(times)), 0)

    def read_partials(requested_times):
        return store.partials(
            0,
            get_hourly_time_ranges(frame(spark, schema, zip(requested_times)), "time"),
        )

    sparse_times = [times[3], times[400]]
    dense_times = times[::3]
    assert_rows_equal(read_partials(sparse_times), zip(sparse_times))
    assert "GreaterThanOrEqual(second," in physical_plan(read_partials(sparse_times))
    assert (
        set(dense_times)
        <= {time for (time,) in read_partials(dense_times).collect()}
        < set(times)
    )


def test_open_topic_uses_kafka_sink_for_names_and_folder_sink_for_paths(
    spark, tmp_path
):
    assert isinstance(open_topic(spark, "payments.v1", str(tmp_path)), KafkaTopicSink)
    assert isinstance(open_topic(spark, "./payments", str(tmp_path)), TextFolderSink)


def test_kafka_source_starts_from_earliest_offset(spark, configure):
    configure({"spark.paystrata.kafka.bootstrapServers": "broker.invalid:9092"})
    options = kafka_options(spark, "payments")
    assert options["kafka.bootstrap.servers"] == "broker.invalid:9092"
    assert (options["subscribe"], options["startingOffsets"]) == (
        "payments",
        "earliest",
    )


def test_kafka_client_settings_are_passed_through(spark, configure):
    configure({"spark.paystrata.kafka.client.security.protocol": "SSL"})
    assert kafka_options(spark, "payments")["kafka.security.protocol"] == "SSL"


def test_kafka_records_convert_to_messages_with_utc_timestamps(spark):
    kafka_df = spark.sql(
        "SELECT encode('Zoé', 'UTF-8') AS value, 3 AS partition, 7L AS offset,"
        " TIMESTAMP '2009-03-08 02:30:00.123Z' AS timestamp"
    )
    received_at = datetime(2009, 3, 8, 2, 30, 0, 123000)
    assert_rows_equal(messages_from_kafka(kafka_df), [(7, 3, received_at, "Zoé")])


def test_working_folders_are_unique_and_under_checkpoint_dir(spark):
    first = unique_folder_path(spark, "work")
    second = unique_folder_path(spark, "work")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(conf={}, sparkContext=SimpleNamespace(master=master))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        unique_folder_path(session, "work")


def test_local_mode_falls_back_to_warehouse_dir_except_for_resumable_paths():
    settings = {"spark.sql.warehouse.dir": "file:/warehouse"}
    session = SimpleNamespace(
        conf=settings, sparkContext=SimpleNamespace(master="local[2]")
    )
    assert unique_folder_path(session, "work").startswith("file:/warehouse/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resumable_folder_path(session, "stream", "topic")
