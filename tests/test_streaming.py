"""Tests for streaming job outputs, including out-of-order input, restarts and crash recovery."""

import json
import os
import time
from collections import Counter
from datetime import datetime
from itertools import groupby
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from paystrata import cli
from paystrata.catalog import JOBS
from paystrata.functions.amounts import cast_decimals_to_double
from paystrata.schemas import MESSAGE_ID_COLUMNS
from paystrata.sinks import folders
from paystrata.sources.archive import read_archive_payments
from paystrata.sources.register import get_current_holders, read_registrations
from paystrata.sources.tables import read_table
from paystrata.sources.topic import (
    parse_message_records,
    read_message_table,
    read_message_stream,
    subscribe,
)
from paystrata.statements import sql_statement, with_typed_inputs
from paystrata.streaming import (
    alerts,
    balances,
    final_counts,
    first_sightings,
    landing,
    outings,
    totals,
    windows,
)
from paystrata.streaming.client_records import ClientRecords
from paystrata.streaming.final_counts import FinalCityCounts
from paystrata.streaming.frequent_names import FrequentNames
from paystrata.streaming.message_history import MessageHistory, topic_history_compaction
from paystrata.streaming.parity import compare_layers
from paystrata.streaming.recovery import MessageRepairs
from paystrata.streaming.speed_layer import SpeedLayer, speed_layer_job
from tests.awkward import build_edge_case_tables
from tests.building import (
    CUSTOM_RULE_SETTINGS,
    publish_messages,
    make_line,
    make_message,
    write_tables,
)
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    parse_printed_tables,
    run_query,
    read_text_lines,
)

JOB_FACTORIES = {
    speed_layer_job: lambda spark, _: SpeedLayer(spark),
    alerts.stream_large_payment_elsewhere: lambda spark, _: alerts.ElsewhereAlerts(
        spark
    ),
    landing.stream_typed_landing: lambda spark, _: landing.TypedLanding(spark),
    landing.stream_enrich_holders: lambda spark, data_dir: landing.HolderEnrichment(
        spark, get_current_holders(read_registrations(spark, data_dir))
    ),
    balances.stream_account_balances: lambda spark, data_dir: balances.AccountBalances(
        spark, get_current_holders(read_registrations(spark, data_dir))
    ),
    outings.stream_account_outings: lambda spark, _: outings.AccountSessions(spark),
    totals.stream_running_commission: lambda spark, _: totals.RunningCommission(spark),
    totals.serving_city_totals: lambda spark, data_dir: totals.ServingTotals(
        spark, read_archive_payments(spark, data_dir)
    ),
    totals.stream_country_totals: lambda spark, data_dir: totals.CountryTotals(
        spark, read_table(spark, data_dir, "country_boxes")
    ),
    windows.stream_hourly_city_windows: lambda spark, _: windows.HourlyCityWindows(
        spark
    ),
    windows.stream_sliding_ten_days: lambda spark, _: windows.SlidingAccountWindows(
        spark
    ),
    topic_history_compaction: lambda spark, _: MessageHistory(spark, compact_every=2),
}


def process_messages(job, topic_dir, *messages):
    job.catch_up(subscribe(job.spark, publish_messages(topic_dir, messages)))


def run_with_crash_recovery(job, topic_dir, messages):
    """Process messages in three random chunks, crashing once between batch write and commit."""
    messages = Random(1).sample(messages, len(messages))
    process_messages(job, topic_dir, *messages[0::3])

    def write_then_crash(batch_df, batch_id):
        type(job).write_batch(job, batch_df, batch_id)
        raise ConnectionError("made-up crash")

    job.write_batch = write_then_crash
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        process_messages(job, topic_dir, *messages[1::3])
    del job.write_batch
    process_messages(job, topic_dir, *messages[2::3])
    return cast_decimals_to_double(job.result())


@pytest.mark.parametrize("stated", JOB_FACTORIES, ids=lambda job: job.__name__)
@pytest.mark.side_by_side
def test_result_matches_sql_after_reordering_restarts_and_crash(
    spark, awkward_data, tmp_path, stated
):
    job = JOB_FACTORIES[stated](spark, awkward_data)
    result_df = run_with_crash_recovery(
        job, tmp_path, build_edge_case_tables()["payment_messages"]
    )
    assert_matches_sql(result_df, sql_statement(stated), awkward_data)


@pytest.mark.parametrize(
    ("job", "columns", "condition"),
    [
        (
            first_sightings.ResendFilter,
            "csv_text, fecha, importe::DOUBLE, cuentacorriente",
            "true",
        ),
        (
            first_sightings.NewRenters,
            "cuentacorriente, nombre",
            "descripcion = 'leasing'",
        ),
    ],
    ids=["resends", "renters"],
)
@pytest.mark.side_by_side
def test_deduplication_emits_one_source_record_per_key(
    spark, awkward_data, tmp_path, job, columns, condition
):
    result_rows = run_with_crash_recovery(
        job(spark), tmp_path, build_edge_case_tables()["payment_messages"]
    ).collect()
    sql = f"SELECT {columns}, msg_partition, msg_offset FROM topic WHERE {condition}"
    source_rows = run_query(with_typed_inputs(sql), awkward_data)
    assert set(map(tuple, result_rows)) <= set(source_rows)
    assert_rows_equal(
        [row[:-2] for row in result_rows], {row[:-2] for row in source_rows}
    )


def test_frequent_names_stay_within_error_bounds_with_few_counters(spark, tmp_path):
    names = (
        ["Ana"] * 300 + ["Bo"] * 110 + ["Cy"] * 40 + [f"Rare {n}" for n in range(550)]
    )
    messages = [
        make_message(n, make_line(nombre=name))
        for n, name in enumerate([*names, None, " "])
    ]
    job = FrequentNames(spark, one_in=20)
    heavy_hitters = run_with_crash_recovery(job, tmp_path, messages).collect()
    assert {(row.nombre, row.n_all) for row in heavy_hitters} == {
        ("Ana", 1000),
        ("Bo", 1000),
    }
    assert all(
        0 <= Counter(names)[row.nombre] - row.approx_n <= 25 for row in heavy_hitters
    )
    assert all(job.counters.read(version).count() <= 41 for version in range(3))


@pytest.mark.parametrize("hot", [False, True])
def test_counts_are_published_in_descending_order_and_updated(
    spark, configure, tmp_path, hot
):
    configure(
        {
            "spark.paystrata.hotKeyProbeRate": "1.0" if hot else "0.0",
            "spark.paystrata.hotKeyMinRows": "0",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    job = SpeedLayer(spark, outputs={1: f"{tmp_path}/cities"})
    first_batch = [
        make_message(n, make_line(ciudad=city)) for n, city in enumerate("ABBCCCDEF")
    ]
    process_messages(job, tmp_path / "in", *first_batch)
    process_messages(
        job,
        tmp_path / "in",
        *[make_message(20 + n, make_line(ciudad="F")) for n in range(3)],
    )

    def read_counts(batch_id):
        records = map(
            json.loads, read_text_lines(tmp_path / "cities" / f"batch={batch_id:010}")
        )
        return " ".join(f"{record['ciudad']}{record['n']}" for record in records)

    assert (read_counts(0), read_counts(1)) == (
        "C3 B2 A1 D1 E1 F1",
        "F4 C3 B2 A1 D1 E1",
    )


def test_speed_command_publishes_values_only_and_resumes(spark, configure, tmp_path):
    configure(
        {"spark.paystrata.keepRunning": "false", "spark.paystrata.valuesOnly": "true"}
    )
    topic = tmp_path / "in"
    arguments = [
        "speed",
        str(topic),
        *[f"{tmp_path}/out{task}" for task in range(1, 8)],
    ]
    rent_line = make_line(
        importe="1200", nombre="Bo ", descripcion="leasing", fecha="1/2/09 6:17"
    )
    publish_messages(
        topic, [make_message(0, rent_line), make_message(1, "not a payment")]
    )
    assert cli.main(arguments) == 0
    publish_messages(
        topic,
        [
            make_message(
                2, make_line(importe="6000", descripcion="Sports"), "2009-01-22 09:00"
            )
        ],
    )
    assert cli.main(arguments) == 0

    topic_outputs = [read_text_lines(tmp_path / f"out{task}") for task in range(1, 6)]
    assert topic_outputs == [
        ["1", "1"],
        ["6000.0"],
        ["1", "1"],
        ["0:2"],
        ["01/22/09 08:42"],
    ]
    file_outputs = [
        read_text_lines(folder) for folder in sorted(tmp_path.glob("out[67]-*.txt"))
    ]
    assert file_outputs == [["24.0"], ["120.0"], ["Bo "], []]


def test_large_backlog_is_split_into_micro_batches(
    spark, configure, awkward_data, tmp_path
):
    configure({"spark.paystrata.maxBytesPerCore": "1"})
    messages = build_edge_case_tables()["payment_messages"]
    for chunk in range(3):
        publish_messages(tmp_path / "payment_messages.parquet", messages[chunk::3])
    result_df = speed_layer_job(spark, str(tmp_path), f"{tmp_path}/job")
    assert_matches_sql(result_df, sql_statement(speed_layer_job), awkward_data)
    assert len(list(tmp_path.glob("job/outputs/task6-*.txt"))) == 3


@pytest.mark.parametrize("stated", JOB_FACTORIES, ids=lambda job: job.__name__)
@pytest.mark.side_by_side
def test_micro_batches_without_valid_payments_do_not_affect_results(
    spark, tmp_path, stated
):
    payloads = [
        "junk",
        make_line(importe="6000"),
        None,
        make_line(ciudad="Elba", descripcion="leasing"),
    ]
    messages = [
        make_message(offset, payload) for offset, payload in enumerate(payloads)
    ]
    data_dir = write_tables(tmp_path / "data", payment_messages=messages)
    job = JOB_FACTORIES[stated](spark, data_dir)
    for message in messages:
        process_messages(job, tmp_path / "in", message)
    assert_matches_sql(
        cast_decimals_to_double(job.result()), sql_statement(stated), data_dir
    )


@pytest.mark.parametrize(
    "new_job",
    [
        lambda spark, topic: SpeedLayer(spark, outputs={2: topic}),
        first_sightings.NewRenters,
        alerts.ElsewhereAlerts,
    ],
    ids=["speed layer", "renters", "alerts"],
)
@pytest.mark.side_by_side
def test_new_run_fails_if_output_belongs_to_another_run(spark, tmp_path, new_job):
    topic = f"{tmp_path}/out"
    process_messages(
        new_job(spark, topic=topic), tmp_path / "in", make_message(0, make_line())
    )
    with pytest.raises(FileExistsError):
        process_messages(
            new_job(spark, topic=topic), tmp_path / "in", make_message(1, make_line())
        )


def test_running_query_processes_new_messages(spark, tmp_path):
    job = SpeedLayer(spark, outputs={2: None})
    query = job.start(
        subscribe(spark, publish_messages(tmp_path, [make_message(0, "junk")]))
    )
    try:
        for offset in (1, 2):
            publish_messages(
                tmp_path, [make_message(offset, make_line(importe="6000"))]
            )
            deadline = time.monotonic() + 60
            while job.published(2).count() < offset and time.monotonic() < deadline:
                time.sleep(0.5)
    finally:
        query.stop()
    assert_rows_equal(job.published(2).select("msg_offset"), [(1,), (2,)])
    assert_rows_equal(
        job.dead_letters.read().select("msg_value", "verdict"), [("junk", "malformed")]
    )


def test_late_messages_are_stored_unchanged(spark, tmp_path):
    job = windows.HourlyCityWindows(spark)
    on_time_message = make_message(0, make_line(), "2009-01-22 09:42:00")
    late_message = make_message(
        1, make_line(ciudad=" Alba"), "2009-01-22 09:42:00.000001"
    )
    process_messages(job, tmp_path, on_time_message, late_message)
    assert [row.asDict() for row in job.late_messages.read().collect()] == [
        late_message
    ]
    assert_rows_equal(
        cast_decimals_to_double(job.result()),
        [(datetime(2009, 1, 22, 8), "Alba", 1, 10.0, 1)],
    )


def test_late_payment_merges_two_sessions(spark, tmp_path):
    job = outings.AccountSessions(spark)
    process_messages(
        job,
        tmp_path,
        *[make_message(h, make_line(fecha=f"1/22/09 {h}:00")) for h in (8, 9)],
    )
    assert job.result().count() == 2
    process_messages(
        job,
        tmp_path,
        make_message(10, make_line(fecha="1/22/09 8:30", descripcion="Cinema")),
    )
    merged_session = (
        "A1",
        datetime(2009, 1, 22, 8),
        datetime(2009, 1, 22, 9),
        3,
        1,
        30.0,
    )
    assert_rows_equal(cast_decimals_to_double(job.result()), [merged_session])


def test_alert_is_published_only_when_matching_payments_change(spark, tmp_path):
    job = alerts.ElsewhereAlerts(spark, topic=f"{tmp_path}/alerts")
    payloads = [
        make_line(importe="6000", fecha="1/22/09 0:10"),
        make_line(ciudad="Elba", fecha="1/21/09 23:10"),
        make_line(ciudad="Elba", fecha="1/21/09 23:09"),
        make_line(ciudad="Ria", fecha="1/22/09 0:10"),
    ]
    for offset, payload in enumerate(payloads):
        process_messages(job, tmp_path / "in", make_message(offset, payload))
    assert [
        json.loads(line)["n_witnesses"] for line in read_text_lines(tmp_path / "alerts")
    ] == [1, 2]


def make_message_at(offset, time_of_day):
    return make_message(offset, make_line(), f"2009-03-08 {time_of_day}")


def test_windows_close_once_and_late_messages_are_stored_separately(spark, tmp_path):
    job = FinalCityCounts(spark)
    late_message = make_message_at(3, "02:00:02")
    process_messages(
        job,
        tmp_path,
        make_message_at(0, "02:00:01"),
        make_message_at(1, "02:00:04"),
        make_message_at(2, "02:02:00"),
    )
    process_messages(
        job,
        tmp_path,
        late_message,
        make_message_at(4, "02:02:03"),
        make_message_at(5, "02:05:00"),
    )
    closed_windows = [
        (datetime(2009, 3, 8, 2, 0), "Alba", 2),
        (datetime(2009, 3, 8, 2, 2), "Alba", 2),
    ]
    assert_rows_equal(job.closed.read(), closed_windows)
    assert_rows_equal(job.open_windows(), [(datetime(2009, 3, 8, 2, 5), "Alba", 1)])
    assert [row.asDict() for row in job.late_messages.read().collect()] == [
        late_message
    ]


def test_running_job_closes_windows_as_stream_advances(spark, tmp_path, monkeypatch):
    job = FinalCityCounts(spark)
    pending_messages = [make_message_at(1, "02:02:00")]
    fake_time = SimpleNamespace(
        time=time.time,
        sleep=lambda _: publish_messages(tmp_path, [pending_messages.pop()]),
    )
    monkeypatch.setattr(final_counts, "time", fake_time)
    with pytest.raises(IndexError):
        job.keep_up(
            subscribe(
                spark, publish_messages(tmp_path, [make_message_at(0, "02:00:01")])
            )
        )
    assert_rows_equal(job.closed.read(), [(datetime(2009, 3, 8, 2, 0), "Alba", 1)])


def test_closed_open_and_late_counts_reconcile_with_out_of_order_input(
    spark, awkward_data, tmp_path
):
    job = FinalCityCounts(spark)
    window_counts = run_with_crash_recovery(
        job, tmp_path, build_edge_case_tables()["payment_messages"]
    ).collect()
    ((valid_count,),) = run_query(
        with_typed_inputs("SELECT count(*) FROM topic"), awkward_data
    )
    assert (
        0
        < job.late_messages.read().count()
        == valid_count - sum(row.n for row in window_counts)
    )
    assert len({(row.batch_start, row.ciudad) for row in window_counts}) == len(
        window_counts
    )


def test_interrupted_window_finalization_completes_on_restart(
    spark, tmp_path, monkeypatch
):
    job = FinalCityCounts(spark)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(job._left_open, "write", lambda *_: 1 / 0)
        process_messages(
            job,
            tmp_path,
            make_message_at(0, "02:00:01"),
            make_message_at(1, "02:02:00"),
        )
    assert sum(row.n for row in job.result().collect()) == 2
    process_messages(
        job, tmp_path, make_message_at(2, "02:00:02"), make_message_at(3, "02:02:01")
    )
    assert_rows_equal(job.result().select("n", "is_final"), [(1, True), (2, False)])
    assert job.late_messages.read().count() == 1


def test_client_ids_stay_sequential_across_batches_and_crash(spark, tmp_path, capsys):
    messages = [
        make_message(n, make_line(nombre=f"N{n} ") if n % 4 else "junk")
        for n in range(60)
    ]
    records = run_with_crash_recovery(
        ClientRecords(spark), tmp_path, messages
    ).collect()
    assert sorted(row.id for row in records) == list(range(1, 46))
    expected = [
        (0, n, f"N{n} ", "A1", 0.0, "Bluecard", "Alba") for n in range(60) if n % 4
    ]
    assert_rows_equal([row[:2] + row[3:] for row in records], expected)

    names_by_id = {str(row.id): row.nombre for row in records}
    previews = parse_printed_tables(capsys.readouterr().out)
    assert [row["id"] for row in previews[0]] == [str(n) for n in range(1, 11)]
    assert (
        " ".join(previews[0][0]) == "id nombre cuentacorriente balance tarjeta ciudad"
    )
    assert all(
        names_by_id[row["id"]] == row["nombre"]
        for preview in previews
        for row in preview
    )


def test_compaction_rewrites_only_partitions_with_new_messages(
    spark, tmp_path, monkeypatch
):
    def list_files_by_day():
        paths = sorted(Path(name) for name in history.result().inputFiles())
        return {
            day: list(files)
            for day, files in groupby(paths, lambda p: p.parent.name[-2:])
        }

    history = MessageHistory(spark, file_messages=4)
    payloads = ["", None, "a\r\nb"]
    messages = [
        make_message(n, payloads[n % 3], f"2009-01-2{n % 2} 23:59") for n in range(9)
    ]
    for message in messages[:4]:
        stream_df = subscribe(spark, publish_messages(tmp_path, [message]))
        history.start(stream_df, keep_running=False).awaitTermination()
    assert history.compact() and not history.compact()
    files_before = list_files_by_day()
    assert [len(files) for files in files_before.values()] == [1, 1]

    stream_df = subscribe(spark, publish_messages(tmp_path, messages[4::2]))
    history.start(stream_df, keep_running=False).awaitTermination()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(folders, "rename", lambda *_: False)
        history.compact()
    expected = [tuple(message.values()) for message in messages[:4] + messages[4::2]]
    assert_rows_equal(history.result().drop("received_day"), expected)
    assert history.compact()
    assert_rows_equal(history.result().drop("received_day"), expected)
    assert (
        list_files_by_day()["21"] == files_before["21"]
        and len(list_files_by_day()["20"]) == 2
    )


def test_values_only_outputs_sum_correctly_when_window_spans_batches(spark, tmp_path):
    outputs = {task: f"{tmp_path}/out{task}/x" for task in (1, 3, 6)}
    job = SpeedLayer(spark, outputs=outputs, values_only=True)
    payloads = [make_line(importe="700"), make_line(importe="100", tarjeta="Other")]
    process_messages(
        job,
        tmp_path / "in",
        *[make_message(offset, payload) for offset, payload in enumerate(payloads)],
    )
    process_messages(job, tmp_path / "in", make_message(2, make_line(importe="150")))
    sums = [
        sum(map(float, read_text_lines(tmp_path / f"out{task}"))) for task in outputs
    ]
    assert sums == [3, 3, 19]


def test_speed_layer_previews_client_records(spark, tmp_path, capsys):
    process_messages(
        SpeedLayer(spark, outputs={2: None}, preview_rows=10),
        tmp_path,
        make_message(0, make_line()),
    )
    ((client,),) = parse_printed_tables(capsys.readouterr().out)
    assert (client["nombre"], client["cuentacorriente"], client["balance"]) == (
        "Ana",
        "A1",
        "0.0",
    )


@pytest.fixture(scope="module")
def topic_by_partition(spark, tmp_path_factory):
    """Write the edge-case tables with one message file per partition, in descending offset order."""
    data_dir = tmp_path_factory.mktemp("partitioned")
    tables = build_edge_case_tables()
    messages = sorted(
        tables.pop("payment_messages"), key=lambda message: -message["msg_offset"]
    )
    for partition in {message["msg_partition"] for message in messages}:
        partition_messages = [
            message for message in messages if message["msg_partition"] == partition
        ]
        publish_messages(data_dir / "payment_messages.parquet", partition_messages)
    return write_tables(data_dir, **tables)


# Columns that may vary between runs, e.g. depending on which duplicate a job retains.
_TIEBREAK_COLUMNS = {
    "stream_drop_resends": MESSAGE_ID_COLUMNS,
    "stream_new_renters": MESSAGE_ID_COLUMNS,
    "stream_client_records": ["id"],
}


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, job in JOBS.items()
        if job.__module__.startswith("paystrata.streaming")
    ],
)
@pytest.mark.side_by_side
def test_results_are_independent_of_file_layout_and_read_limit(
    spark, awkward_data, topic_by_partition, name
):
    def run_job(data_dir):
        return (
            JOBS[name](spark, data_dir).drop(*_TIEBREAK_COLUMNS.get(name, [])).collect()
        )

    single_file_rows = run_job(awkward_data)
    assert single_file_rows
    assert_rows_equal(run_job(topic_by_partition), single_file_rows)
    spark.conf.set("spark.paystrata.maxBytesPerCore", "1")
    assert_rows_equal(run_job(topic_by_partition), single_file_rows)


def test_parity_check_detects_message_missing_from_stream(spark, tmp_path):
    messages = [
        make_message(0, make_line()),
        make_message(1, make_line(importe="6000")),
    ]
    full_data_dir = write_tables(tmp_path / "all", payment_messages=messages)
    layer = SpeedLayer(spark)
    partial_data_dir = write_tables(tmp_path / "seen", payment_messages=messages[:1])
    layer.catch_up(read_message_stream(spark, partial_data_dir))
    comparison_df = compare_layers(read_message_table(spark, full_data_dir), layer)
    differences = dict(comparison_df.select("task", "n_different").collect())
    assert differences == {1: 2, 2: 1, 3: 2, 4: 0, 5: 1, 6: 2, 7: 0}


@pytest.mark.parametrize("name", ["missing", "missing.parquet"])
def test_subscribe_raises_for_missing_topic(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError):
        subscribe(spark, str(tmp_path / name))


def test_file_with_old_modification_time_is_ingested(spark, tmp_path):
    job = totals.RunningCommission(spark)
    process_messages(job, tmp_path, make_message(0, make_line()))
    publish_messages(tmp_path, [make_message(1, make_line())])
    one_year_ago = time.time() - 365 * 24 * 3600
    os.utime(tmp_path / "delivery-1.parquet", (one_year_ago, one_year_ago))
    job.catch_up(subscribe(spark, str(tmp_path)))
    assert_rows_equal(job.result().select("n"), [(2,)])


def test_deduplicator_uses_rocksdb_state_store_without_changing_session_conf(
    spark, tmp_path
):
    job = first_sightings.ResendFilter(spark)
    stream_df = subscribe(
        spark, publish_messages(tmp_path, [make_message(0, make_line())])
    )
    query = job.start(stream_df, keep_running=False)
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_speed_command_applies_configured_business_rules(spark, configure, tmp_path):
    configure(
        {"spark.paystrata.keepRunning": "false", "spark.paystrata.valuesOnly": "true"}
    )
    configure(CUSTOM_RULE_SETTINGS)
    rent_line = make_line(
        importe="700.01", nombre="Bo", descripcion="rent", fecha="1/25/09 6:17"
    )
    payloads = [
        rent_line,
        make_line(descripcion="Zoo"),
        make_line(descripcion="Cinema"),
        make_line(descripcion="leasing"),
    ]
    topic = publish_messages(
        tmp_path / "in",
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
    )
    assert (
        cli.main(["speed", topic, *[f"{tmp_path}/out{task}/x" for task in range(1, 8)]])
        == 0
    )

    published_values = [
        read_text_lines(tmp_path / f"out{task}") for task in (2, 4, 5, 6, 7)
    ]
    assert published_values == [
        ["700.01"],
        ["0:1"],
        ["01/25/09 06:17"],
        ["12.775175"],
        ["Bo"],
    ]


def test_repaired_messages_are_aggregated_into_their_original_window(spark, tmp_path):
    # Synthetic, deliberately corrupted payloads; the last two cannot be repaired.
    corrupt_payloads = [
        make_line().replace(",", ";"),
        make_line(importe="1,200"),
        f"[{make_line()}",
        make_line()[:30],
        None,
    ]
    messages = [
        make_message(offset, payload)
        for offset, payload in enumerate([make_line(), *corrupt_payloads])
    ]
    repair_job = MessageRepairs(spark)
    attempts_df = run_with_crash_recovery(repair_job, tmp_path, messages)
    expected = [make_line(), make_line(importe="1200"), make_line(), None, None]
    assert_rows_equal(
        attempts_df.select("msg_value", "repaired_text"),
        zip(corrupt_payloads, expected),
    )

    layer = SpeedLayer(spark, outputs={6: None})
    layer.catch_up(
        subscribe(spark, str(tmp_path)).union(
            subscribe(spark, repair_job.repaired.root)
        )
    )
    assert_rows_equal(
        cast_decimals_to_double(layer.published(6)),
        [(datetime(2009, 1, 22, 8, 42), "Bluecard", 24.6)],
    )


def test_repair_job_logs_all_invalid_messages_and_emits_only_valid_repairs(
    spark, sample_data
):
    repair_job = MessageRepairs(spark)
    attempts_df = repair_job.report(read_message_stream(spark, sample_data))
    invalid_sql = (
        "SELECT msg_offset, msg_partition, received_at, csv_text, verdict"
        " FROM judged_records WHERE origin = 'topic' AND verdict <> 'valid'"
    )
    assert_rows_equal(
        attempts_df.drop("repaired_text"),
        run_query(with_typed_inputs(invalid_sql), sample_data),
    )
    status_counts_df = (
        parse_message_records(repair_job.repaired.read()).groupBy("verdict").count()
    )
    assert_rows_equal(
        status_counts_df,
        [("valid", attempts_df.dropna(subset="repaired_text").count())],
    )


def test_frequent_names_does_not_leak_checkpoints_or_cached_rdds(
    spark, tmp_path, monkeypatch
):
    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    monkeypatch.setattr(type(spark.range(0)), "checkpoint", None)
    job = FrequentNames(spark)
    rdd_ids_before = get_cached_rdd_ids()
    for offset in range(2):
        process_messages(job, tmp_path, make_message(offset, make_line()))
    assert_rows_equal(job.result().select("approx_n", "n_all"), [(2, 2)])
    assert get_cached_rdd_ids() <= rdd_ids_before


def test_repeated_backfill_processes_only_new_messages(spark, tmp_path):
    topic = tmp_path / "payment_messages.parquet"
    publish_messages(
        topic,
        [make_message(0, make_line()), make_message(1, make_line(), "2009-01-23")],
    )
    totals.stream_running_commission(spark, str(tmp_path), f"{tmp_path}/job")
    publish_messages(topic, [make_message(2, make_line())])
    result_df = totals.stream_running_commission(
        spark, str(tmp_path), f"{tmp_path}/job"
    )
    assert_rows_equal(result_df.select("n", "total"), [(3, 30.0)])
