"""Tests for persisted tables: incremental loads, idempotent reruns and rejected records."""

import gzip
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from paystrata.functions.amounts import cast_decimals_to_double
from paystrata.functions.csv_line import has_line_break
from paystrata.plans.accounts.holders import holder_upsert
from paystrata.plans.core.tasks import payments_per_city
from paystrata.plans.geography.countries import country_from_replies
from paystrata.plans.layers.reconciliation import (
    archive_catch_up_merge,
    layer_reconciliation,
)
from paystrata.plans.layers.replay import archive_replay_lines
from paystrata.plans.loading.archive_checks import (
    drop_repeated_payments,
    deduplicate_records,
)
from paystrata.plans.loading.ingest import (
    DailyTotals,
    PaymentTable,
    csv_typed_ingest,
    incremental_daily_totals,
)
from paystrata.plans.loading.line_checks import find_invalid_lines
from paystrata.session import overriding
from paystrata.sources.archive import read_archive_payments
from paystrata.sources.exports import read_export_lines
from paystrata.sources.topic import subscribe
from paystrata.statements import sql_statement
from paystrata.streaming.landing import TypedLanding
from paystrata.streaming.speed_layer import SpeedLayer
from tests.building import (
    HEADER,
    make_archive_rows,
    make_line,
    make_message,
    make_record,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_rows_equal


@pytest.mark.parametrize(
    "job",
    [csv_typed_ingest, incremental_daily_totals, holder_upsert, archive_catch_up_merge],
    ids=lambda job: job.__name__,
)
def test_job_is_idempotent(spark, awkward_data, tmp_path, job):
    job(spark, awkward_data, str(tmp_path))
    assert_matches_sql(
        job(spark, awkward_data, str(tmp_path)), sql_statement(job), awkward_data
    )


def test_incremental_loads_support_overlapping_date_partitions(
    spark, awkward_data, tmp_path
):
    lines = read_export_lines(spark, awkward_data)
    table = PaymentTable(spark, str(tmp_path))
    assert table.load(lines.where(col("file_name") == "LARGE.csv"))
    assert table.load(lines)
    assert not table.load(lines)

    assert_matches_sql(
        cast_decimals_to_double(table.read()),
        sql_statement(csv_typed_ingest),
        awkward_data,
    )
    assert_rows_equal(table.rejects(), find_invalid_lines(lines).collect())
    assert_rows_equal(
        table.ledger.loaded_files(), lines.select("file_name").distinct().collect()
    )
    assert len(list(tmp_path.glob("*/pay_day=2009-01-22"))) == 2
    partition_filter = col("pay_day") == date(2009, 1, 22)
    parquet_df = spark.read.parquet(str(tmp_path))
    assert (
        parquet_df.where(partition_filter).count()
        == table.read().where(partition_filter).count()
    )


def test_new_csv_files_are_loaded_incrementally(spark, tmp_path):
    exports_dir = tmp_path / "data" / "exports"
    exports_dir.mkdir(parents=True)
    for n_files, name in enumerate(["second.csv", "first.csv"], 1):
        (exports_dir / name).write_text(
            "\n".join([HEADER, make_line(), "junk", HEADER])
        )
        totals = incremental_daily_totals(
            spark, str(exports_dir.parent), f"{tmp_path}/totals"
        )
        assert_rows_equal(
            totals, [(date(2009, 1, 22), "Alba", n_files, 10.0 * n_files, n_files)]
        )


def test_uncommitted_load_is_excluded_from_totals(spark, awkward_data, tmp_path):
    class FailingDailyTotals(DailyTotals):
        def _write(self, lines, output_dir):
            super()._write(lines, output_dir)
            raise ConnectionError

    lines = read_export_lines(spark, awkward_data)
    totals = DailyTotals(spark, str(tmp_path))
    totals.load(lines.where(col("file_name") == "no header.csv"))
    with pytest.raises(ConnectionError):
        FailingDailyTotals(spark, str(tmp_path)).load(
            lines.where(col("file_name") == "large.csv")
        )
    totals.load(lines)
    expected_sql = sql_statement(incremental_daily_totals)
    assert_matches_sql(
        cast_decimals_to_double(totals.read()), expected_sql, awkward_data
    )


def test_deduplicated_payments_contain_no_duplicates(spark, awkward_data, tmp_path):
    drop_repeated_payments(spark, awkward_data, f"{tmp_path}/kept")
    deduplicated = spark.read.parquet(f"{tmp_path}/kept")
    assert_rows_equal(
        deduplicate_records(deduplicated),
        deduplicated.withColumn("n_copies", lit(1)).collect(),
    )


def test_reconciliation_reports_last_duplicates_as_unmatched(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        card_payments=make_archive_rows(
            [make_record(tarjeta=None)] * 3 + [make_record(importe="7")]
        ),
        payment_messages=[
            make_message(n, make_line(tarjeta=" ", importe="10")) for n in (0, 1)
        ]
        + [make_message(n, make_line(importe="7.0")) for n in (2, 3)],
    )
    layer_reconciliation(spark, data_dir, f"{tmp_path}/leftovers")
    unmatched = spark.read.parquet(f"{tmp_path}/leftovers")
    expected = [("archive", 3, None), ("topic", None, 3)]
    assert_rows_equal(unmatched.select("side", "payment_id", "msg_offset"), expected)


def test_unresolved_coordinates_are_added_to_backlog_once(
    spark, awkward_data, tmp_path
):
    country_from_replies(spark, awkward_data, f"{tmp_path}/backlog")
    backlog = spark.read.parquet(f"{tmp_path}/backlog").collect()
    outcomes = {(row.latitud, row.longitud): row.outcome for row in backlog}
    assert len(outcomes) == len(backlog)
    assert (outcomes[15, 25], outcomes[0, 0]) == ("unanswered", "not_asked")
    assert not {(10.5, 20.5), (None, None)} & outcomes.keys()


def test_replayed_archive_can_be_streamed(spark, tmp_path):
    names = ['Ed "Eddy" Po', "Po, Ed", None]
    rows = make_archive_rows(
        [*[make_record(nombre=name) for name in names], make_record(fecha="soon")]
    )
    data_dir = write_tables(tmp_path / "data", card_payments=rows)
    topic = f"{tmp_path}/topic"
    archive_replay_lines(spark, data_dir, topic)
    landed = TypedLanding(spark).report(subscribe(spark, topic))
    assert_rows_equal(
        landed.select("verdict", "nombre"), [("valid", name) for name in names]
    )


def test_repeated_replay_matches_archive_counts_across_micro_batches(
    spark, configure, awkward_data, tmp_path
):
    configure({"spark.paystrata.maxBytesPerCore": "1"})
    expected = payments_per_city(spark, awkward_data).collect()
    n_payments = sum(row.n for row in expected)
    with overriding(spark, {"spark.sql.files.maxRecordsPerFile": str(n_payments // 4)}):
        for _ in range(2):
            assert (
                archive_replay_lines(spark, awkward_data, str(tmp_path)).count()
                == n_payments
            )
    assert (
        spark.read.parquet(str(tmp_path)).select("msg_partition").distinct().count() > 8
    )

    layer = SpeedLayer(spark, outputs={1: None})
    layer.catch_up(subscribe(spark, str(tmp_path)))
    assert layer.sinks[1].batches.next_number() >= 4
    # Records with a line break in a field are also replayed, but produce malformed messages.
    dead_letters = layer.dead_letters.read().withColumnRenamed(
        "msg_offset", "payment_id"
    )
    assert dead_letters.where(~has_line_break(col("msg_value"))).isEmpty()
    rejected_payments = dead_letters.join(
        read_archive_payments(spark, awkward_data, trim=False), "payment_id"
    )
    counts = (
        layer.published(1)
        .select("ciudad", "n")
        .union(rejected_payments.select("ciudad", lit(1)))
    )
    assert_rows_equal(counts.groupBy("ciudad").sum("n"), expected)
    window_counts = dict(layer.published(1).groupBy("batch_start").sum("n").collect())
    assert max(window_counts.values()) < n_payments / 4


def test_loads_all_new_files_in_bounded_batches(spark, tmp_path):
    (tmp_path / "exports").mkdir()
    for name in "abcde":
        text = "" if name in "ab" else f"{HEADER}\n{make_line(nombre=name)}"
        (tmp_path / "exports" / f"{name}.csv").write_text(text)
    table = PaymentTable(spark, f"{tmp_path}/table")
    batch_sizes = []
    for lines in table.ledger.lines_on_offer(str(tmp_path), files_at_once=2):
        batch_sizes.append(lines.select("file_name").distinct().count())
        table.load(lines)
    assert max(batch_sizes) == 2
    assert_rows_equal(
        table.read().select("line_id", "nombre"), [(1, "c"), (3, "d"), (5, "e")]
    )


def test_skips_loaded_files_and_continues_line_id_sequence(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    output_dir = f"{tmp_path}/table"
    exports_dir.mkdir()
    (exports_dir / "z.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{make_line(nombre='Zed')}".encode())
    )
    csv_typed_ingest(spark, str(tmp_path), output_dir)

    # Corrupt the file so that the load fails if it is read again.
    (exports_dir / "z.csv.gz").write_bytes(b"no longer gzip")
    (exports_dir / "a [1] {2}* 50%.csv").write_text(f"{HEADER}\n{make_line()}")
    (exports_dir / "empty.csv").touch()
    for _ in range(2):
        loaded = csv_typed_ingest(spark, str(tmp_path), output_dir)
        assert_rows_equal(loaded.select("line_id", "nombre"), [(1, "Zed"), (3, "Ana")])
