"""Tests for timestamp arithmetic, name normalization and geocoder response parsing."""

import json
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from paystrata.functions import times
from paystrata.functions.text import normalize_name
from paystrata.sources.replies import parse_reply_countries
from tests.awkward import make_reply
from tests.building import frame
from tests.comparing import assert_rows_equal


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamp_arithmetic_is_independent_of_session_time_zone(
    spark, configure, zone
):
    configure({"spark.sql.session.timeZone": zone})
    timestamp = datetime(2009, 3, 8, 2, 30, 9, 999999)
    time_col = col("time")
    actual = frame(spark, "time timestamp_ntz", [(timestamp,)]).select(
        times.period_start(time_col, 5),
        times.period_start(time_col, times.HOUR),
        times.period_number(time_col, times.MINUTE),
        times.seconds_between(
            times.time_literal(datetime(2009, 3, 8, 3, 30)), time_col
        ),
        times.instant_to_ntz(times.ntz_to_instant(time_col)),
    )
    expected = (
        datetime(2009, 3, 8, 2, 30, 5),
        datetime(2009, 3, 8, 2),
        (timestamp - datetime(1970, 1, 1)) // timedelta(minutes=1),
        Decimal("-3590.000001"),
        timestamp,
    )
    assert_rows_equal(actual, [expected])


def test_normalizes_names(spark):
    spellings = ["Zoé Sørn", "SØRN,  ZOÉ", "\tzoe sorn 🌿"]
    expected = [(name, "sorn zoe") for name in spellings] + [
        ("Юля", "юля"),
        ("-", None),
    ]
    names = frame(spark, "name string", [row[:1] for row in expected])
    assert_rows_equal(names.select("name", normalize_name("name")), expected)


def test_parses_country_only_from_complete_replies_matching_schema(spark):
    # The replies are synthetic, and most are intentionally invalid.
    country = {"name": "Aria", "types": ["area", None, "country"], "code": 7}

    def make_reply_json(*components, **extra_fields):
        results = [None, {}, {"components": list(components)}]
        return json.dumps({"status": "OK", "results": results} | extra_fields, indent=1)

    valid_replies = [
        make_reply("Aria", "Boria"),
        make_reply(None, "Aria"),
        f"\n {make_reply('Aria')} \r\n",
        make_reply("Aria").replace("Aria", "\\u0041ria"),
        make_reply_json(
            None, {}, {"types": ["country"]}, country, extra={"status": "NO"}
        ),
    ]
    invalid_replies = [
        *[None, "", "null", "{}", "<html>", make_reply(), make_reply(None)],
        *[make_reply("Aria", status=status) for status in ("ok", "OK ", "OVER_LIMIT")],
        *[
            make_reply("Aria") + suffix
            for suffix in (" x", "}", "]}", ",", make_reply("Boria"), ", {}")
        ],
        *[make_reply("Aria")[:-n_truncated] for n_truncated in range(1, 6)],
        f"[{make_reply('Aria')}]",
        make_reply("Aria").replace('"', "'"),
        make_reply_json({"name": 7, "types": ["country"]}),
        make_reply_json({"name": {"en": "Aria"}, "types": ["country"]}),
        make_reply_json({"name": "Aria", "types": "country"}),
        make_reply_json({"name": "Aria", "types": ["Country", "country "]}),
        make_reply_json(country, "stray text"),
        make_reply_json(country, score=float("nan")),
    ]
    expected = [(text, "Aria") for text in valid_replies] + [
        (text, None) for text in invalid_replies
    ]
    replies = frame(spark, "reply_json string", [row[:1] for row in expected])
    assert_rows_equal(
        parse_reply_countries(replies).select("reply_json", "pais"), expected
    )
