"""Tests for splitting CSV lines and parsing record fields."""

import csv
import re
from datetime import datetime
from decimal import Decimal
from itertools import product
from math import floor
from random import Random

from pyspark.sql.functions import col, when

from paystrata.functions import fields
from paystrata.functions.csv_line import join_line
from paystrata.schemas import RECORD_FIELDS
from paystrata.sources.records import parse_records, to_typed_records
from tests.building import frame, make_line, payments, make_record
from tests.comparing import assert_rows_equal


def evaluate_expression(spark, texts, expression):
    df = frame(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", expression(col("text"))).collect())


def read_time(text):
    return when(fields.is_parseable("fecha", text), fields.parse_timestamp(text))


def datetime_or_none(*parts):
    try:
        return datetime(*parts)
    except ValueError:
        return None


def test_date_parsing_matches_python_datetime_for_full_century(spark):
    expected = {
        f"{month:0{width}}/{day:0{width}}/{year:02} 2:30": datetime_or_none(
            2000 + year, month, day, 2, 30
        )
        for year, month, day, width in product(range(100), range(14), range(33), (1, 2))
    }
    assert evaluate_expression(spark, expected, read_time) == expected


def test_time_of_day_parsing_matches_python_datetime(spark):
    expected = {
        f"3/8/09 {hour:0{width}}:{minute:02}": datetime_or_none(
            2009, 3, 8, hour, minute
        )
        for hour, minute, width in product(range(31), range(62), (1, 2))
    }
    assert evaluate_expression(spark, expected, read_time) == expected


def test_unsupported_timestamp_formats_parse_to_null(spark):
    texts = ["1/5/09 8:4", "001/5/09 8:42", "1/5/9 8:42", "1/5/09 8:42:07"]
    texts += ["1/5/09", "[1/5/09 8:42"]
    texts += [
        "1/5/09 8:42\n",
        "\t1/5/09 8:42",
        "1/5/09 8:42",
        "１/5/09 8:42",
        " ",
        None,
    ]
    assert set(evaluate_expression(spark, texts, read_time).values()) == {None}


def test_formats_timestamp_in_session_time_zone_dst_gap(spark):
    formatted = evaluate_expression(
        spark, [" 3/8/09 2:30"], lambda text: fields.format_timestamp(read_time(text))
    )
    assert list(formatted.values()) == ["03/08/09 02:30"]


def test_parses_only_valid_amounts(spark):
    valid_amounts = {
        " 007.1 ": "7.10",
        "-0": "0",
        "999999999.99": "999999999.99",
        "-3.05": "-3.05",
    }
    invalid_amounts = [
        "1000000000",
        "1.",
        ".5",
        "1.234",
        "+1",
        "6e3",
        "1,200",
        "NaN",
        "５",
        "1\n",
        "",
    ]
    expected = {text: Decimal(value) for text, value in valid_amounts.items()}
    expected |= dict.fromkeys(invalid_amounts)

    def try_parse_amount(text):
        return when(fields.is_parseable("importe", text), fields.parse_amount(text))

    assert evaluate_expression(spark, expected, try_parse_amount) == expected


def test_coordinate_range_checks_are_exact(spark):
    fractions = ["", ".0", ".5", ".000000000000000000001"]
    texts = [
        "".join(p) for p in product(["", "-", "00"], map(str, range(201)), fractions)
    ]
    for name, limit in [("latitud", 90), ("longitud", 180)]:
        expected = {text: abs(Decimal(text)) <= limit for text in texts}
        assert (
            evaluate_expression(
                spark, texts, lambda t, name=name: fields.is_parseable(name, t)
            )
            == expected
        )


def test_grid_cells_are_computed_without_precision_loss(spark):
    texts = [
        "0.29",
        "-0.29",
        "-0.2900",
        "-0.29000000000000000000001",
        "0.28999999999999999999999",
    ]
    texts += ["-0", "-0.001", "180", "-180.0", " 00012.3 ", "-7"]
    expected = {text: floor(Decimal(text.strip()) * 100) for text in texts}
    assert evaluate_expression(spark, texts, fields.hundredths_floor) == expected


def test_position_is_null_unless_both_coordinates_are_valid(spark):
    df = payments(
        spark, [make_record(), make_record(latitud="91"), make_record(longitud=None)]
    )
    assert_rows_equal(
        df.select("latitud", "longitud"), [(10.5, 20.5), (None, None), (None, None)]
    )


def test_text_is_trimmed_only_when_trim_is_enabled(spark):
    cities = [" Alba ", "\tAlba ", " ", "", "null"]

    def parse_cities(trim):
        df = payments(spark, [make_record(ciudad=city) for city in cities], trim=trim)
        return [row.ciudad for row in df.orderBy("payment_id").collect()]

    assert parse_cities(trim=True) == ["Alba", "\tAlba ", None, None, "null"]
    assert parse_cities(trim=False) == [" Alba ", "\tAlba ", " ", None, "null"]


def parse_csv_strict(text):
    field_pattern = '(?:[^",\r\n]*|"(?:[^"\r\n]|"")*")'
    well_formed = re.fullmatch(f"{field_pattern}(?:,{field_pattern}){{10}}", text)
    return tuple(next(csv.reader([text], strict=True))) if well_formed else (None,) * 11


def test_parsing_matches_strict_csv_reader_on_random_lines(spark):
    # The lines are generated from fragments, and many are deliberately malformed.
    rng = Random(1)
    valid_fragments = [
        "",
        "a",
        " b ",
        "\\",
        "$1",
        "#",
        "﻿",
        "\0",
        " ",
        '""',
        '"a,b"',
        '"\\"',
    ]
    valid_fragments += ['""""', '""""""', '"a""b"', '""","""', '","']
    fragments = valid_fragments * 6 + [
        '"',
        'a"b',
        '"a"b',
        ' "a"',
        '"a" ',
        '"""',
        "\n",
        '"\r"',
    ]
    texts = {
        ",".join(rng.choices(fragments, k=rng.choice([10, 11, 11, 11, 12])))
        for _ in range(5000)
    }
    parsed_df = parse_records(
        frame(spark, "text string", [(text,) for text in texts]), "text"
    )
    expected = [(text, *parse_csv_strict(text)) for text in texts]
    assert 1000 < sum(row[1] is not None for row in expected) < 4000
    assert_rows_equal(parsed_df.select("text", *RECORD_FIELDS), expected)


def test_very_long_quoted_field_is_not_truncated(spark):
    long_value = 'say "hi", ' * 100_000
    parsed_df = parse_records(
        frame(spark, "text string", [(make_line(c7=long_value),)]), "text"
    )
    assert_rows_equal(
        parsed_df.select("c7", "descripcion", "verdict"),
        [(long_value, "Groceries", "valid")],
    )


def test_csv_round_trip_preserves_fields(spark):
    rng = Random(2)
    rows = [
        ["".join(rng.choices('a ,"\\é', k=rng.randrange(4))) for _ in RECORD_FIELDS]
        for _ in range(500)
    ]
    original_df = frame(
        spark, ", ".join(f"{name} string" for name in RECORD_FIELDS), rows
    )
    lines_df = original_df.select(
        join_line([col(name) for name in RECORD_FIELDS]).alias("text")
    )
    assert_rows_equal(parse_records(lines_df, "text").select(*RECORD_FIELDS), rows)


def test_verdict_reports_first_validation_error(spark):
    expected = [
        (None, "malformed", None),
        (make_line().replace("10.00", "1,200"), "malformed", None),
        (make_line(fecha="soon", importe="much"), "bad_fecha", None),
        (make_line(importe="1,200"), "bad_importe", None),
        (make_line(latitud="north", ciudad=None), "valid", "Ana"),
    ]
    lines_df = frame(spark, "text string", [row[:1] for row in expected])
    records_df = to_typed_records(parse_records(lines_df, "text"))
    assert_rows_equal(records_df.select("text", "verdict", "nombre"), expected)
