"""Tests for the seven metrics, covering edge cases and non-default parameters."""

from datetime import datetime
from decimal import Decimal

from paystrata.operators import metrics
from tests.building import payments, make_record
from tests.comparing import assert_rows_equal


def ids(df):
    return sorted(row.payment_id for row in df.collect())


def test_city_counts_groups_padded_names_only_when_trimmed(spark):
    records = [make_record(ciudad=city) for city in ("Alba", "Alba  ", "", None)]
    assert_rows_equal(
        metrics.city_counts(payments(spark, records)), [("Alba", 2), (None, 2)]
    )
    untrimmed_counts_df = metrics.city_counts(payments(spark, records, trim=False))
    assert_rows_equal(untrimmed_counts_df, [("Alba", 1), ("Alba  ", 1), (None, 2)])


def test_large_payments_threshold_is_exclusive(spark):
    df = payments(
        spark, [make_record(importe=amount) for amount in ("5000", "5000.01", "-9000")]
    )
    assert ids(metrics.large_payments(df)) == [2]
    assert ids(metrics.large_payments(df, Decimal("4999.99"))) == [1, 2]


def test_client_city_counts_can_group_same_name_by_account(spark):
    df = payments(
        spark, [make_record(cuentacorriente=account) for account in ("A1", "A1", "A2")]
    )
    assert_rows_equal(metrics.client_city_counts(df), [("Ana", "Alba", 3)])
    by_account_df = metrics.client_city_counts(df, ["cuentacorriente"])
    assert_rows_equal(
        by_account_df, [("A1", "Ana", "Alba", 2), ("A2", "Ana", "Alba", 1)]
    )


def test_leisure_payments_matches_any_listed_description(spark):
    descriptions = [
        "Cinema",
        "Restaurant",
        "Sports",
        "cinema",
        "Sports bar",
        "leasing",
        None,
    ]
    df = payments(spark, [make_record(descripcion=text) for text in descriptions])
    assert ids(metrics.leisure_payments(df)) == [1, 2, 3]
    assert ids(metrics.leisure_payments(df, ["Sports bar"])) == [5]


def test_filters_by_open_ended_and_bounded_time_ranges(spark):
    timestamps = [
        "01/20/09 00:00",
        "1/20/09 0:01",
        "1/21/09 0:00",
        "1/31/09 23:59",
        "2/1/09 0:00",
    ]
    df = payments(spark, [make_record(fecha=timestamp) for timestamp in timestamps])
    assert ids(metrics.payments_since(df)) == [2, 3, 4, 5]
    in_range_df = metrics.payments_between(
        df, datetime(2009, 1, 21), datetime(2009, 2, 1)
    )
    assert ids(in_range_df) == [3, 4]


def test_commission_is_exact_and_unrounded(spark):
    amounts = [("X", "1000"), ("X", "200"), ("Y", "0.01"), (None, "-50")]
    df = payments(
        spark, [make_record(tarjeta=card, importe=amount) for card, amount in amounts]
    )
    assert dict(metrics.card_commissions(df).collect()) == {
        "X": 24,
        "Y": Decimal("0.0002"),
        None: -1,
    }
    assert (
        dict(metrics.card_commissions(df, rate=Decimal("0.015")).collect())["X"] == 18
    )


def test_rent_payments_returns_one_row_per_matching_payment(spark):
    descriptions = ["leasing", "leasing", "Leasing", "car leasing", None]
    df = payments(spark, [make_record(descripcion=text) for text in descriptions])
    assert ids(metrics.rent_payments(df)) == [1, 2]
