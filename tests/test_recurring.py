"""Tests for standing order detection on synthetic payments."""

from datetime import date, timedelta

from paystrata.plans.accounts.recurring import detect_standing_orders
from tests.building import payments, make_record
from tests.comparing import assert_rows_equal

SERIES_COLUMNS = ("first_day", "last_day", "n_instalments", "next_due")


def date_from_offset(day_offset):
    return date(2008, 1, 1) + timedelta(days=day_offset)


def make_payments(day_offsets, **overrides):
    return [
        make_record(fecha=f"{date_from_offset(offset):%m/%d/%y} 8:00", **overrides)
        for offset in day_offsets
    ]


def test_series_ends_when_gap_is_out_of_range(spark):
    orders_df = detect_standing_orders(
        payments(spark, make_payments([0, 25, 25, 60, 96, 126, 157, 181, 211]))
    )
    expected = [
        (date_from_offset(0), date_from_offset(60), 3, date_from_offset(90)),
        (date_from_offset(96), date_from_offset(157), 3, date_from_offset(187)),
    ]
    assert_rows_equal(orders_df.select(*SERIES_COLUMNS), expected)


def test_series_requires_same_account_and_same_positive_amount(spark):
    monthly_offsets = [0, 30, 60]
    records = make_payments(monthly_offsets, descripcion=None) + make_payments(
        monthly_offsets, importe="-10"
    )
    records += make_payments(monthly_offsets, cuentacorriente=" ") + make_payments(
        [0, 30]
    )
    records += make_payments([60], importe="10.01") + make_payments(
        [60], cuentacorriente="A2"
    )
    orders_df = detect_standing_orders(payments(spark, records))
    assert_rows_equal(
        orders_df.select("cuentacorriente", "descripcion"), [("A1", None)]
    )


def test_supports_custom_interval_and_single_instalment_series(spark):
    orders_df = detect_standing_orders(
        payments(spark, make_payments([0, 7, 40])), (7, 7), min_instalments=1
    )
    assert_rows_equal(
        orders_df.select(*SERIES_COLUMNS),
        [
            (date_from_offset(0), date_from_offset(7), 2, date_from_offset(14)),
            (date_from_offset(40), date_from_offset(40), 1, None),
        ],
    )
