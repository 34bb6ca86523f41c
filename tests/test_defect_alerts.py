"""Mass-defect alerts against exact arithmetic, in one go and batch by batch."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction
from math import comb

import pytest

from fraudlens.operators.defect_alerts import chance_of_at_least
from fraudlens.streaming.defect_alerts import DefectAlertStream

SCHEMA = "timestamp timestamp, product_id long, return_reason string, transaction_amount double"


def exact_chance(damaged, sales, share):
    rest = 1 - share
    return float(sum(comb(sales, n) * share**n * rest ** (sales - n) for n in range(damaged, sales + 1)))


def exact_alerts(rows):
    """The alerts of all rows, date by date."""
    rows = [(when.date(), product, reason == "Damaged") for when, product, reason, _ in rows if when]
    found = {}
    for day, product in {row[:2] for row in rows if row[1] is not None}:
        recent = [bad for at, p, bad in rows if p == product and 0 <= (day - at).days < 7]
        usual = [bad for at, _, bad in rows if 7 <= (day - at).days < 37]
        if usual:
            share = Fraction(sum(usual), len(usual))
            chance = exact_chance(sum(recent), len(recent), share)
            if chance < 0.001:
                found[product, day] = (len(recent), sum(recent), float(share), chance)
    return found


def sales(seed, n=1500):
    """Sales made up for the test: two bursts of damaged returns, rows without time or product."""
    draw, start = random.Random(seed), datetime(2024, 1, 30)
    rows = []
    for _ in range(n):
        day, product = draw.randrange(120), draw.choice([1, 1, 1, 2, 3, 4, None])
        burst = (product == 2 and 50 <= day < 56) or (product == 1 and day >= 115)
        reason = "Damaged" if draw.random() < (0.8 if burst else 0.04) else draw.choice(["damaged", None, "No Return"])
        when = None if draw.random() < 0.02 else start + timedelta(days=day, seconds=draw.randrange(86_400))
        rows.append((when, product, reason, 1.0))
    return rows


def same(frame, expected):
    found = {(row.product_id, row.date): tuple(row)[2:] for row in frame.collect()}
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values, rel=1e-9, abs=1e-12)


def test_chance_equals_exact_sums():
    for damaged, number, share in ((0, 0, 0.1), (0, 9, 0.1), (1, 1, 0.5), (9, 9, 0.25), (40, 300, 0.0625), (700, 9000, 0.0625)):
        exact = exact_chance(damaged, number, Fraction(share))
        assert chance_of_at_least(damaged, number, share) == pytest.approx(exact, rel=1e-9)
    assert chance_of_at_least(1, 5, 0.0) == 0 and chance_of_at_least(5, 5, 1.0) == 1


def test_stream_corrects_withdraws_and_repeats_nothing(spark, tmp_path):
    rows = sorted(sales(2), key=lambda row: row[0] or datetime(2024, 3, 1))
    # Sales that come late and make the first burst look usual for its product's week.
    late = [(datetime(2024, 3, 20), 2, "No Return", 1.0)] * 400
    stream, arrived = DefectAlertStream(spark, str(tmp_path)), []
    for number, batch in enumerate((rows[:900], rows[900:], [], late)):
        arrived += batch
        stream.process_batch(spark.createDataFrame(batch, SCHEMA), number)
        same(stream.alerts(), exact_alerts(arrived))
    changes = Counter(tuple(row) for row in stream.changes().collect())
    assert {row[-2] for row in changes} == {"raised", "corrected", "withdrawn"}
    # The last batch comes again after a restart.
    stream = DefectAlertStream(spark, str(tmp_path))
    stream.process_batch(spark.createDataFrame(late, SCHEMA), number)
    assert Counter(tuple(row) for row in stream.changes().collect()) == changes
