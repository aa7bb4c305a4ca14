"""Compare refund matching with a brute-force reference implementation."""

from collections import defaultdict
from random import Random

import pytest

from paystrata.plans.accounts.refunds import match_refunds
from tests.building import payments, make_record
from tests.comparing import assert_rows_equal


def match_refunds_sequentially(rows):
    unmatched_payments = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row.fecha, row.importe < 0, row.payment_id)
    ):
        payment_stack = unmatched_payments[row.cuentacorriente, abs(row.importe)]
        if row.importe >= 0:
            payment_stack.append(row.payment_id)
        elif row.cuentacorriente is not None:
            yield row.payment_id, payment_stack.pop() if payment_stack else None


@pytest.mark.parametrize("huge", [False, True])
def test_refund_matches_latest_unmatched_payment(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    rng = Random(10)
    records = [
        make_record(
            cuentacorriente=rng.choice(["HOT"] * 5 + ["A1", " A1", "a1", " ", None]),
            importe=rng.choice(
                ["10", "10.00", "-10", "-10.0", "7.5", "-7.50", "0", "-0", "-"]
            ),
            fecha=f"1/22/09 8:{rng.randrange(10, 40)}",
        )
        for _ in range(1500)
    ]
    df = payments(spark, records)
    expected = list(match_refunds_sequentially(df.collect()))
    assert {payment_id is None for _, payment_id in expected} == {True, False}
    assert_rows_equal(match_refunds(df).select("refund_id", "payment_id"), expected)
