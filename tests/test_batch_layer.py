"""Tests for the batch layer, its views and the CLI, using real CSV files."""

import gzip
import json
from pathlib import Path

import pytest

from paystrata import cli
from paystrata.catalog import JOBS, summary
from paystrata.plans.core.batch_layer import query_exports, run_batch
from paystrata.plans.core.entities import entity_tables
from paystrata.plans.core.export import export_three_formats
from paystrata.plans.core.tasks import payments_per_city
from paystrata.plans.loading.unloading import write_exports
from paystrata.schemas import RECORD_FIELDS
from paystrata.sources.exports import (
    read_export_lines,
    export_location,
    parse_export_records,
    mark_headers,
    read_lines,
)
from paystrata.terms import Terms
from tests.building import (
    HEADER,
    CUSTOM_RULE_SETTINGS,
    make_archive_rows,
    make_line,
    make_line_rows,
    make_record,
    table,
    write_tables,
)
from tests.comparing import (
    assert_rows_equal,
    physical_plan,
    parse_printed_tables,
    read_text_lines,
)
from tests.plan_guard import start_recording_plans, watching_actions


def test_batch_command_writes_five_task_outputs_from_csv(spark, tmp_path, capsys):
    lines = [
        HEADER,
        make_line(
            ciudad="Alba  ", importe="5000.01", nombre="Po, Ed", descripcion="Cinema"
        ),
        make_line(fecha="01/20/09 00:00"),
        make_line(importe="1,200"),
        HEADER,
        make_line(ciudad="", descripcion="Sports"),
    ]
    source = tmp_path / "export.csv"
    source.write_bytes("\r\n".join(lines).encode())
    outputs = [tmp_path / f"task{number}" for number in range(1, 6)]

    assert cli.main(["batch", str(source), *map(str, outputs)]) == 0

    assert sorted(read_text_lines(outputs[0])) == ["1,", "1,Alba", "1,Alba  "]
    assert_rows_equal(spark.read.parquet(str(outputs[1])), [(1, "Po, Ed")])
    client_city_counts = list(map(json.loads, read_text_lines(outputs[2])))
    assert (
        len(client_city_counts) == 3
        and {"n": 1, "nombre": "Po, Ed", "ciudad": "Alba  "} in client_city_counts
    )
    assert sorted(read_text_lines(outputs[3])) == ["1", "5"]
    assert_rows_equal(spark.read.parquet(str(outputs[4])), [(1,), (5,)])
    stdout = capsys.readouterr().out
    assert "Invalid lines: 1" in stdout
    *entities, city_clients = parse_printed_tables(stdout)[:4]
    assert [[row["id"] for row in entity] for entity in entities] == [
        ["1", "2", "5"]
    ] * 3
    assert "Clients in Amsterdam" in stdout and city_clients == []

    from_another_session = spark.newSession().sql(
        "SELECT id, balance, categoria, pais FROM global_temp.CLIENTES"
        " JOIN global_temp.TRANSACCIONES USING (id) JOIN global_temp.GEOLOC USING (id)"
    )
    expected = [
        (1, 0.0, "Ocio", "N/A"),
        (2, 0.0, "N/A", "N/A"),
        (5, 0.0, "Ocio", "N/A"),
    ]
    assert_rows_equal(from_another_session, expected)


def test_csv_input_is_scanned_and_materialized_once_without_sorting(spark, tmp_path):
    # The first line is this file's header, although it looks like a payment.
    (tmp_path / "a.csv").write_text(
        "\n".join([make_line(), make_line(ciudad="Elba"), make_line(), "junk"])
    )
    session = spark.newSession()
    outputs = [f"{tmp_path}/task{task}" for task in range(1, 6)]
    with watching_actions():
        plans = start_recording_plans(session)
        run = run_batch(session, f"{tmp_path}/a.csv", outputs, f"{tmp_path}/work")

    assert_rows_equal(run.tasks[1], [(1, "Elba")])
    assert_rows_equal(run.rejects.select("line_id", "line_text"), [(3, "junk")])
    assert sum("FileScan text" in plan for plan in plans) == 1
    assert len({Path(name).parent for name in run.payments.inputFiles()}) == 1
    assert not [plan for plan in plans if "Sort" in plan and "line_text" in plan]


def test_line_ids_are_sequential_across_split_and_compressed_files(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    (tmp_path / "a.csv").write_text("".join(f"line {n}\n" for n in range(1500)))
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"line 1500\nline 1501"))
    lines = read_lines(spark, str(tmp_path))
    assert_rows_equal(
        lines.select("line_id", "line_text"), [(n, f"line {n}") for n in range(1502)]
    )


def test_line_ids_are_sequential_with_many_file_splits(
    spark, configure, as_if_huge, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for name, line_ids in [
        ("b.csv", range(3, 400)),
        ("a.csv", range(3)),
        ("empty.csv", []),
    ]:
        (tmp_path / name).write_text("".join(f"line {n}\n" for n in line_ids))
    lines = read_lines(spark, str(tmp_path))
    assert_rows_equal(
        lines.select("line_id", "line_text"), [(n, f"line {n}") for n in range(400)]
    )


def test_shuffles_only_header_candidates_above_broadcast_threshold(spark, configure):
    configure({"spark.paystrata.broadcastBytes": "1000"})
    header_variants = [HEADER, HEADER.upper()]
    files = {
        f"{n}.csv": [header_variants[n % 2], make_line(), *header_variants]
        for n in range(50)
    }
    rows = make_line_rows(files)
    marked = mark_headers(table(spark, "payment_lines", rows))
    expected = [
        (row["line_id"], row["line_text"] == files[row["file_name"]][0]) for row in rows
    ]
    assert_rows_equal(marked.select("line_id", "is_header"), expected)
    assert "LeftAnti, BuildRight" in physical_plan(marked)


def test_batch_fails_fast_if_any_output_path_exists(spark, tmp_path):
    outputs = [tmp_path / f"task{number}" for number in range(1, 6)]
    outputs[-1].mkdir()
    with pytest.raises(FileExistsError):
        cli.main(["batch", str(tmp_path / "missing.csv"), *map(str, outputs)])
    assert list(tmp_path.iterdir()) == [outputs[-1]]


def test_export_fails_fast_if_any_output_path_exists(spark, awkward_data, tmp_path):
    (tmp_path / "json").mkdir()
    with pytest.raises(FileExistsError):
        export_three_formats(spark, awkward_data, str(tmp_path))
    assert list(tmp_path.iterdir()) == [tmp_path / "json"]


@pytest.mark.parametrize(
    ("command", "count"),
    [("batch", 0), ("batch", 5), ("batch", 7), ("speed", 7), ("speed", 9)],
)
def test_wrong_argument_count_prints_usage_and_writes_nothing(
    tmp_path, capsys, command, count
):
    assert cli.main([command, *[str(tmp_path / str(n)) for n in range(count)]]) == 2
    assert f"usage: paystrata {command}" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_list_command_prints_every_job(capsys):
    assert cli.main(["list"]) == 0
    job_names = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line[0] == " "
    ]
    assert job_names == list(JOBS)


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name for name, job in JOBS.items() if f"`{name}`: {summary(job)}" not in readme
    ] == []


def test_run_command_writes_job_output_and_saves_result(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        card_payments=make_archive_rows([make_record(), make_record()]),
    )
    output_args = ["--output", str(tmp_path / "own"), "--save", str(tmp_path / "saved")]
    assert (
        cli.main(
            ["run", "payments_per_city", data_dir, *output_args, "--format", "json"]
        )
        == 0
    )
    assert read_text_lines(tmp_path / "own") == ["2,Alba"]
    assert read_text_lines(tmp_path / "saved") == ['{"ciudad":"Alba","n":2}']


def test_entities_and_rejects_are_written_separately(spark, tmp_path):
    rows = make_archive_rows([make_record(), make_record(fecha="soon")])
    entity_tables(
        spark, write_tables(tmp_path / "data", card_payments=rows), f"{tmp_path}/out"
    )
    for name in ("clients", "transactions", "locations"):
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/out/{name}").select("id"), [(1,)]
        )
    rejects = spark.read.parquet(f"{tmp_path}/out/rejects")
    assert_rows_equal(
        rejects.select("id", "fecha", "verdict"), [(2, "soon", "bad_fecha")]
    )


def test_archive_without_valid_payments_produces_empty_output(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, card_payments=make_archive_rows([make_record(importe=None)])
    )
    assert_rows_equal(payments_per_city(spark, data_dir), [])


def test_batch_and_sql_commands_apply_configured_business_rules(
    spark, configure, tmp_path
):
    configure(CUSTOM_RULE_SETTINGS)
    lines = [
        make_line(importe="700.01", descripcion="Cinema"),
        make_line(descripcion="Zoo"),
    ]
    source = tmp_path / "export.csv"
    source.write_text("\n".join([HEADER, *lines, make_line(fecha="1/22/09 8:43")]))
    outputs = [f"{tmp_path}/task{number}" for number in range(1, 6)]
    assert cli.main(["batch", str(source), *outputs]) == 0
    assert_rows_equal(spark.read.parquet(outputs[1]), [(1, "Ana")])
    assert read_text_lines(tmp_path / "task4") == ["2"]
    assert_rows_equal(spark.read.parquet(outputs[4]), [(3,)])

    leisure_query = (
        "SELECT id, descripcion FROM global_temp.TRANSACCIONES WHERE categoria = 'Ocio'"
    )
    save_args = ["--save", f"{tmp_path}/saved", "--format", "csv"]
    assert cli.main(["sql", str(source), leisure_query, *save_args]) == 0
    assert read_text_lines(tmp_path / "saved") == ["2,Zoo"]


@pytest.mark.parametrize(
    ("name", "value"),
    [("commissionRate", "0.01755"), ("cutoff", "2009-01-20T00:00+01:00")],
)
def test_rejects_business_rules_that_cannot_be_applied_exactly(
    spark, configure, name, value
):
    configure({f"spark.paystrata.{name}": value})
    with pytest.raises(ValueError):
        Terms.from_settings(spark)


def test_sql_on_views_matches_batch_task_results(spark, awkward_data, tmp_path):
    clients = "global_temp.CLIENTES"
    transactions = "global_temp.TRANSACCIONES"
    statements = {
        1: f"SELECT count(*), ciudad FROM {clients} GROUP BY ALL",
        2: f"SELECT id, nombre FROM {clients} JOIN {transactions} USING (id) WHERE importe > 5000",
        3: f"SELECT count(*), nombre, ciudad FROM {clients} GROUP BY ALL",
        4: f"SELECT id FROM {transactions} WHERE categoria = 'Ocio'",
        5: f"SELECT id FROM {transactions} WHERE fecha > '2009-01-20'",
    }
    source = export_location(spark, awkward_data)
    outputs = [f"{tmp_path}/task{task}" for task in statements]
    run = run_batch(spark, source, outputs, f"{tmp_path}/work")
    for task, statement in statements.items():
        assert_rows_equal(
            query_exports(spark, source, statement), run.tasks[task].collect()
        )


def test_csv_export_round_trip_preserves_fields(spark, tmp_path):
    texts = [
        " padded ",
        "a,b",
        '"',
        'a"b',
        '\\"',
        "\\",
        "#hash",
        "",
        None,
        "null",
        "Юля 🌿",
        "\t",
    ]
    records = [dict.fromkeys(RECORD_FIELDS, text) for text in texts] + [
        make_record(),
        make_record(),
    ]
    archive = table(
        spark,
        "card_payments",
        make_archive_rows([*records, make_record(c7="two\nlines")]),
    )
    rejects = write_exports(archive.repartition(3), f"{tmp_path}/data")
    reloaded = parse_export_records(
        read_export_lines(spark, f"{tmp_path}/data")
    ).select(*RECORD_FIELDS)
    assert_rows_equal(
        reloaded, [[text or "" for text in fields.values()] for fields in records]
    )
    assert_rows_equal(rejects.select("c7"), [("two\nlines",)])
