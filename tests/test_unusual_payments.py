"""Compare payment outlier detection with a brute-force reference that uses exact fractions."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from statistics import mean, variance

import pytest

from audiencemill.jobs.quality.unusual import unusual_payments
from tests.support import write_tables

START = datetime(2024, 1, 1)
HISTORY = timedelta(days=90)
TICK = timedelta(microseconds=1)


def reference_unusual_payments(payments):
    for client_id, paid_at, amount in payments:
        history = [
            Fraction(x)
            for c, t, x in payments
            if c == client_id and paid_at - HISTORY <= t < paid_at
        ]
        if len(history) >= 5 and (deviation := Fraction(amount) - mean(history)) > 0:
            if deviation**2 > 9 * variance(history):
                stats = float(mean(history)), float(variance(history)) ** 0.5
                yield client_id, paid_at, amount, len(history), *stats


def make_edge_case_payments():
    """Yield payments for one client per case: (historical amounts, new amount, delay after START)."""
    large_amount = Decimal("999999999000.01")
    cases = [
        ([9, 9, 10, 11, 11], 13, TICK),
        ([9, 9, 10, 11, 11], Decimal("13.01"), HISTORY),
        ([9, 9, 10, 11, 11], 99, HISTORY + TICK),
        ([9, 9, 10, 11, 11], 99, 0 * TICK),
        ([9, 9, 10, 11], 99, TICK),
        ([large_amount + n for n in (9, 9, 10, 11, 11)], large_amount + 13, TICK),
        ([large_amount] * 7, large_amount, TICK),
        ([large_amount] * 7, large_amount + Decimal("0.01"), TICK),
    ]
    for client_id, (history, amount, delay) in enumerate(cases):
        yield from ((client_id, START, Decimal(past_amount)) for past_amount in history)
        yield from [(client_id, START + delay, Decimal(amount))] * 2


def test_outlier_detection_matches_exact_arithmetic(spark, tmp_path, either_size):
    rng = random.Random(1)
    payments = list(make_edge_case_payments())
    for _ in range(600):
        paid_at = START + timedelta(days=rng.randrange(0, 400, 5))
        amount = Decimal(int(100 * rng.paretovariate(1))) / 100
        payments.append((rng.choice([100, 100, 100, 101, 102, 103]), paid_at, amount))
    invalid_payments = [
        (None, START, 5),
        (1, None, 5),
        (1, START, None),
        (1, START, 0),
        (1, START, -5),
    ]
    records = [
        (client_id, *[None] * 3, amount, paid_at)
        for client_id, paid_at, amount in payments + invalid_payments
    ]

    actual = unusual_payments(
        spark, write_tables(tmp_path, {"financial_records": records})
    )
    actual, expected = sorted(actual.collect()), sorted(
        reference_unusual_payments(payments)
    )
    assert [row[0] for row in expected if row[0] < 100] == [1, 1, 7, 7]
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4:] for row in actual] == [
        pytest.approx(row[4:], 1e-12, 0) for row in expected
    ]
