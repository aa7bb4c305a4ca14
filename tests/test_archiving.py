"""Tests for loading CSV exports into the archive read by downstream jobs."""

from pyspark.sql.functions import col

from paystrata.plans.geography.countries import country_by_box
from paystrata.plans.loading.archiving import Archive, csv_archive_job
from paystrata.plans.loading.line_checks import find_invalid_lines
from paystrata.sources.archive import read_archive_records
from paystrata.sources.exports import read_export_lines
from paystrata.statements import sql_statement
from tests.building import HEADER, make_line, make_line_rows, write_tables
from tests.comparing import assert_matches_sql, assert_rows_equal, parse_printed_tables


def test_archive_load_is_resumable_and_idempotent(spark, awkward_data, tmp_path):
    lines = read_export_lines(spark, awkward_data)
    archive = Archive(spark, str(tmp_path))
    archive.load(lines.where(col("file_name") == "LARGE.csv"))
    csv_archive_job(spark, awkward_data, str(tmp_path))
    loaded = csv_archive_job(spark, awkward_data, str(tmp_path))

    assert_matches_sql(loaded, sql_statement(csv_archive_job), awkward_data)
    malformed = find_invalid_lines(lines).where(col("verdict") == "malformed")
    assert_rows_equal(archive.malformed_lines(), malformed.collect())
    actual, expected = (
        read_archive_records(spark, data_dir)
        for data_dir in (str(tmp_path), awkward_data)
    )
    assert actual.dtypes == expected.dtypes
    countries = loaded.where("is_valid").select("payment_id", "pais").collect()
    assert_rows_equal(
        country_by_box(spark, str(tmp_path)).select("payment_id", "pais"), countries
    )


def test_archive_job_prints_entity_previews(spark, tmp_path, capsys):
    cities = ["Amsterdam ", "amsterdam", *["Amsterdam", "Alba"] * 6]
    lines = make_line_rows(
        {"a.csv": [HEADER, *[make_line(ciudad=city) for city in cities]]}
    )
    bounding_box = (1, "Norland", 0.0, 50.0, 0.0, 50.0, None)
    csv_archive_job(
        spark, write_tables(tmp_path, payment_lines=lines, country_boxes=[bounding_box])
    )

    clients, transactions, locations, city_clients = parse_printed_tables(
        capsys.readouterr().out
    )
    assert [row["balance"] for row in clients] == ["0.0"] * 10
    assert [row["importe"] for row in transactions] == ["10.00"] * 10
    assert [row["pais"] for row in locations] == ["Norland"] * 10
    expected_ids = map(str, range(4, 14, 2))
    assert city_clients == [
        {"id": client_id, "nombre": "Ana", "ciudad": "Amsterdam"}
        for client_id in expected_ids
    ]
