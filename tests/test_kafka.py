"""Tests for the speed command on Kafka topics, using a fake of Spark's Kafka connector.

The fake has the same options and columns as the connector. It treats the broker address as a
directory and stores each topic there as one file, with one line per record in arrival order.
"""

import json
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import lit
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)
from pyspark.sql.streaming import DataStreamReader

from paystrata import cli
from paystrata.plans.layers.replay import archive_replay_lines
from paystrata.sinks.topics import KafkaTopicSink
from paystrata.sources.topic import subscribe
from paystrata.streaming.speed_layer import SpeedLayer
from tests.building import (
    make_archive_rows,
    publish_messages,
    make_line,
    make_message,
    make_record,
    write_tables,
)
from tests.comparing import assert_rows_equal


def read_topic_field(topic_path, field="value"):
    return [
        json.loads(line).get(field) for line in topic_path.read_bytes().splitlines()
    ]


def stub_kafka_format(spark, original_format):
    def patched_format(builder, name):
        # Python data sources are looked up in the active session, which is unset in a new thread.
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return original_format(builder, "stand-in" if name == "kafka" else name)

    return patched_format


@pytest.fixture
def broker(spark, configure, monkeypatch, tmp_path):
    """Register the fake Kafka connector and return the directory that holds its topics.

    The classes are defined locally so that workers do not need to import them.
    """

    class FakeKafkaStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, topic):
            self.topic = topic

        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            end = {"offset": len(self.topic.read_bytes().splitlines())}
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start, end):
            values = self.topic.read_bytes().splitlines()
            arrival_time = datetime(2009, 1, 22, 8, 42, 7, tzinfo=timezone.utc)
            return iter(
                [
                    (values[n], 0, n, arrival_time)
                    for n in range(start["offset"], end["offset"])
                ]
            )

    class FakeKafkaWriter(DataSourceWriter):
        def __init__(self, topic):
            self.topic = topic

        def write(self, rows):
            outage_marker = self.topic.with_suffix(".outage")
            for row in rows:
                if outage_marker.exists() and outage_marker.read_text() == row.value:
                    raise ConnectionError("made-up outage")
                record = row.asDict()
                headers = [
                    (key, value.decode()) for key, value in record.get("headers", [])
                ]
                with self.topic.open("a", encoding="utf-8") as topic_file:
                    topic_file.write(json.dumps(record | {"headers": headers}) + "\n")
            return WriterCommitMessage()

    class FakeKafkaBatchReader(DataSourceReader):
        def __init__(self, topic):
            self.topic = topic

        def read(self, partition):
            for offset, record in enumerate(
                map(json.loads, self.topic.read_bytes().splitlines())
            ):
                headers = [(key, value.encode()) for key, value in record["headers"]]
                yield record["value"].encode(), 0, offset, None, headers

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "stand-in"

        def schema(self):
            columns = "value binary, partition int, offset bigint, timestamp timestamp"
            headers = ", headers array<struct<key: string, value: binary>>"
            return columns + headers * (self.options.get("includeHeaders") == "true")

        def reader(self, schema):
            return FakeKafkaBatchReader(self.topic("subscribe"))

        def simpleStreamReader(self, schema):
            return FakeKafkaStreamReader(self.topic("subscribe"))

        def writer(self, schema, overwrite):
            return FakeKafkaWriter(self.topic("topic"))

        def topic(self, option):
            return Path(self.options["kafka.bootstrap.servers"]) / self.options[option]

    spark.dataSource.register(FakeKafkaDataSource)
    for builder in (DataStreamReader, DataFrameReader, DataFrameWriter):
        monkeypatch.setattr(builder, "format", stub_kafka_format(spark, builder.format))
    configure({"spark.paystrata.kafka.bootstrapServers": str(tmp_path)})
    return tmp_path


def test_speed_command_reads_one_topic_and_writes_to_five(configure, broker):
    configure({"spark.paystrata.keepRunning": "false"})
    payment = make_line(importe="6000", nombre="Zoé", descripcion="Cinema")
    (broker / "payments").write_text(f"junk\n{payment}\n", encoding="utf-8")
    topics = ["cities", "large", "clients", "leisure", "recent"]

    assert (
        cli.main(
            ["speed", "payments", *topics, f"{broker}/commission", f"{broker}/rent"]
        )
        == 0
    )

    assert [len(read_topic_field(broker / topic)) for topic in topics] == [1] * 5
    assert json.loads(read_topic_field(broker / "large")[0]) == {
        "msg_partition": 0,
        "msg_offset": 1,
        "batch_start": "2009-01-22T08:42:05.000",
        "importe": 6000,
        "nombre": "Zoé",
    }


def test_committed_batch_is_not_republished(spark, broker):
    sink = KafkaTopicSink(spark, "alerts", f"{broker}/receipts")
    batch_df = spark.range(1).select(lit("first").alias("value"))
    assert [sink.publish(batch_df, 0), sink.publish(batch_df, 0)] == [True, False]
    assert read_topic_field(broker / "alerts") == ["first"]


@pytest.mark.parametrize("is_hot", [False, True])
def test_ranking_is_published_in_rank_order_with_or_without_hot_keys(
    spark, configure, broker, is_hot
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    if is_hot:
        configure(
            {
                "spark.paystrata.hotKeyProbeRate": "1.0",
                "spark.paystrata.hotKeyMinRows": "0",
            }
        )
        configure({"spark.paystrata.kafka.ranksPerSend": "150"})
    messages = [
        make_message(n, make_line(ciudad=f"City {n % 400}")) for n in range(900)
    ]
    job = SpeedLayer(spark, outputs={1: "cities"})
    job.catch_up(subscribe(spark, publish_messages(broker / "in", messages)))

    ranking = [json.loads(value) for value in read_topic_field(broker / "cities")]
    assert [entry["batch_rank"] for entry in ranking] == list(range(1, 401))
    assert [entry["n"] for entry in ranking] == [3] * 100 + [2] * 300
    assert set(read_topic_field(broker / "cities", "key")) == {"2009-01-22 08:42:00"}


def test_deduplicates_resent_records_after_restart_but_keeps_equal_values(
    spark, broker
):
    messages = [
        make_message(n, make_line(ciudad=city)) for n, city in enumerate("AABBCD")
    ]
    stream = subscribe(spark, publish_messages(broker / "in", messages))
    job = SpeedLayer(spark, outputs={1: "cities"}, values_only=True)
    (broker / "cities.outage").write_text("1")
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        job.catch_up(stream)
    (broker / "cities.outage").write_text("over")
    job.catch_up(stream)

    assert read_topic_field(broker / "cities") == ["2", "2", "2", "2", "1", "1"]
    assert_rows_equal(job.sinks[1].records(), zip("2211"))


def test_replay_publishes_each_payment_once_without_key_or_headers(spark, broker):
    data_dir = write_tables(
        broker / "data", card_payments=make_archive_rows([make_record(), make_record()])
    )
    for _ in range(2):
        archive_replay_lines(spark, data_dir, "replay")
    expected_line = make_line(fecha="01/22/09 08:42")
    fields = [
        read_topic_field(broker / "replay", field)
        for field in ("value", "key", "headers")
    ]
    assert list(zip(*fields)) == [(expected_line, None, [])] * 2
    assert_rows_equal(
        KafkaTopicSink(spark, "replay", str(broker)).records(), [(expected_line,)] * 2
    )
