"""Tests for repairing invalid CSV lines. The inputs are synthetic and deliberately corrupted."""

from pyspark.sql.functions import col

from paystrata.plans.loading.line_checks import csv_line_quarantine
from paystrata.plans.loading.repairs import csv_line_repairs, with_repairs
from paystrata.sources.records import parse_records
from paystrata.statements import sql_statement, with_typed_inputs
from tests.building import frame, make_line
from tests.comparing import assert_matches_sql, assert_rows_equal, run_query


def get_repairs(spark, lines):
    lines_df = frame(spark, "line_text string", [(line,) for line in lines])
    return dict(with_repairs(lines_df).collect())


def test_repairs_nonstandard_formats(spark):
    timestamps = [
        "[1/22/09 8:42",
        "1/22/2009 8:42",
        " 1/22/09 8:42:59 ",
        "[1/22/2009 8:42:00",
    ]
    amounts = {
        "+5600": "5600",
        ".5": "0.5",
        "-.5": "-0.5",
        "５２００": "5200",
        "1,200": "1200",
    }
    amounts |= {"-1,200,300.25": "-1200300.25"}
    expected = {
        **{make_line(fecha=text): make_line() for text in timestamps},
        **{
            make_line(importe=text): make_line(importe=value)
            for text, value in amounts.items()
        },
        make_line(fecha="2009-01-23T14:02"): make_line(fecha="01/23/09 14:02"),
        make_line().replace(",", ";"): make_line(),
        make_line().replace("chip", '"chip'): make_line(),
        make_line().replace("10.00", "1,200.50"): make_line(importe="1200.50"),
        make_line(importe="+1", nombre='Po, "Ed"; jr '): make_line(
            importe="1", nombre='Po, "Ed"; jr '
        ),
    }
    assert get_repairs(spark, expected) == expected


def test_ambiguous_or_unrecoverable_lines_are_not_repaired(spark):
    timestamps = [
        "1/22/09",
        "2/30/09 8:42",
        "1/22/1999 8:42",
        "1/22/09 8:4",
        "pending",
        None,
    ]
    amounts = [
        "1,20",
        "0,200",
        "1,2000",
        "1.234",
        "+-1",
        "10 USD",
        "NaN",
        ".",
        "1.2.3",
        None,
    ]
    lines = [
        *[make_line(fecha=text) for text in timestamps],
        *[make_line(importe=text) for text in amounts],
    ]
    lines += [
        "",
        None,
        make_line()[:30],
        make_line() + ",twelfth",
        make_line() * 2,
        make_line(nombre="two\nlines"),
    ]
    assert get_repairs(spark, lines) == dict.fromkeys(lines)


def test_lines_truncated_inside_quotes_are_not_repaired(spark):
    lines = [
        make_line().replace("Ana", 'O"Neil'),
        make_line().replace("Ana", 'Ana"'),
        make_line() + '"',
    ]
    for full_line in (
        make_line(descripcion="Sports, bar"),
        make_line(c7="one, two, three, four, five"),
    ):
        lines += [
            full_line[:end]
            for end in range(full_line.index('"') + 1, full_line.rindex('"') + 1)
        ]
    assert get_repairs(spark, lines) == dict.fromkeys(lines)


def test_restores_corrupted_export_lines(spark, sample_data):
    clean_line_pattern = r"""'\d+/\d+/\d+ \d+:\d+,\w+,[\d.]+,[^";]*'"""
    sql = f"SELECT csv_text FROM exports WHERE regexp_full_match(csv_text, {clean_line_pattern})"
    original_lines = [
        line for (line,) in run_query(with_typed_inputs(sql), sample_data)
    ]
    expected = {
        corrupted_line: line
        for line in original_lines
        for corrupted_line in (
            f"[{line}",
            line.replace(",", ";"),
            line.replace(",", ',"', 1),
        )
    }
    assert len(original_lines) > 1000
    assert get_repairs(spark, expected) == expected


def test_job_keeps_all_quarantined_lines_and_suggests_only_valid_repairs(
    spark, sample_data
):
    result_df = csv_line_repairs(spark, sample_data)
    quarantine_sql = sql_statement(csv_line_quarantine)
    assert_matches_sql(result_df.drop("repaired_text"), quarantine_sql, sample_data)
    repaired_df = parse_records(
        result_df.where(col("repaired_text").isNotNull()), "repaired_text"
    )
    assert_rows_equal(repaired_df.select("verdict").distinct(), [("valid",)])
