"""Sequence features on a hand-worked case, in both time and route order."""

from __future__ import annotations

import pytest

from farebox.operators.sequence import cut_segments, spells
from farebox.plans.features import customer_sequence, route_order
from farebox.sources.travel import sequence_rows
from tests.helpers import by_key, close, export_rows

# id, customer, date, time, origin, amount
CASE = [
    ("1", "a", "2024-01-01", "23:00:00", "X", "100"),
    ("2", "a", "2024-01-02", "01:00:00", "B", None),
    ("3", "a", "2024-01-20", "12:00:00", "X", "50"),
    ("4", "a", "2024-03-01", "08:00:00", "B", "30"),
    ("5", "b", "2024-02-03", "10:00:00", None, "70"),
    ("6", "b", "2024-02-10", "10:00:00", None, "90"),
    ("7", "c", "2021-01-01", "00:00:00", "X", "10"),
]

# id -> (W1, W3 time, W4 time, W5, W2, W3 route, W4 route, W6)
EXPECTED = {
    "1": (0, None, 0, None, 18, -60, 2, 15.0),
    "2": (18, 0, 1, 100.0, 59, None, 0, None),
    "3": (40, 18, 2, 100.0, 9999, 18, 3, 43.333333),
    "4": (9999, 40, 3, 75.0, 9999, 59, 1, None),
    "5": (7, None, 0, None, 9999, None, 0, None),
    "6": (9999, 7, 1, 70.0, 9999, 7, 1, 70.0),
    "7": (9999, None, 0, None, 9999, None, 0, None),
}


@pytest.fixture(scope="module")
def rows(spark):
    data = [
        dict(purchase_id=i, email=c, purchase_date=d, purchase_time=t, out_origin_city=o, out_dest_city="Y", amount=a)
        for i, c, d, t, o, a in CASE
    ]
    return sequence_rows(export_rows(spark, data), missing_time="midnight")


@pytest.mark.parametrize("segment", [None, 1, 1000])
def test_time_order(rows, segment):
    got = by_key(customer_sequence(rows, segment_rows=segment), "purchase_id")
    for pid, exp in EXPECTED.items():
        g = got[pid]
        assert g["duration"] == exp[0]
        assert g["observed"] == (0 if exp[0] == 9999 else 1)
        assert g["days_since_prev"] == exp[1]
        assert g["prior_purchases"] == exp[2]
        assert close(g["prior_mean_amount"], exp[3])


@pytest.mark.parametrize("segment", [None, 1, 1000])
def test_route_order(rows, segment):
    got = by_key(route_order(rows, segment_rows=segment), "purchase_id")
    sp = by_key(spells(rows, ["email", "out_origin_city", "out_dest_city"], segment_rows=segment), "purchase_id")
    for pid, exp in EXPECTED.items():
        assert sp[pid]["duration"] == exp[4], pid
        assert got[pid]["duration"] == exp[4], pid
        assert got[pid]["days_since_prev"] == exp[5], pid
        assert got[pid]["prior_purchases"] == exp[6], pid
        assert close(got[pid]["prior_sum_ratio"], exp[7]), pid


@pytest.fixture(scope="module")
def hot_rows(spark):
    # Made-up purchases: customer "hot" holds over a third of all rows, with repeated
    # timestamps, missing amounts and missing cities spread over many hours and days.
    import random

    rnd = random.Random(11)
    data = []
    for i in range(900):
        who = "hot" if i % 5 < 2 else f"c{i % 37}"
        day = 1 + rnd.randrange(28)
        hour = rnd.choice([0, 0, 7, 13, 23])
        city = rnd.choice(["X", "Y", "Z", None])
        amount = None if rnd.random() < 0.15 else str(rnd.randrange(10, 500))
        data.append(
            dict(
                purchase_id=f"{i:04d}", email=who, purchase_date=f"2024-0{1 + rnd.randrange(3)}-{day:02d}",
                purchase_time=f"{hour:02d}:{rnd.choice([0, 30]):02d}:00", out_origin_city=city,
                out_dest_city=rnd.choice(["X", "Y"]), amount=amount,
            )
        )
    return sequence_rows(export_rows(spark, data), missing_time="midnight")


@pytest.mark.parametrize("order", ["time", "route"])
def test_segmented_pass_equals_one_window_per_customer_for_a_hot_customer(hot_rows, order):
    build = customer_sequence if order == "time" else route_order
    cols = ["duration", "observed", "days_since_prev", "prior_purchases"]
    cols += ["prior_mean_amount"] if order == "time" else ["prior_sum_ratio"]
    whole = by_key(build(hot_rows, segment_rows=None), "purchase_id")
    for segment in (7, 60):
        split = by_key(build(hot_rows, segment_rows=segment), "purchase_id")
        assert split.keys() == whole.keys()
        for pid, w in whole.items():
            for c in cols:
                assert close(split[pid][c], w[c]), (segment, pid, c)


@pytest.mark.parametrize("run", [["email"], ["email", "out_dest_city"]])
def test_a_hot_customer_is_cut_into_few_segments_of_bounded_size(hot_rows, run):
    sizes = cut_segments(hot_rows, run, "ts", segment_rows=40).where("email = 'hot'").groupBy(*run, "__slice").count().toPandas()["count"]
    assert sizes.sum() == 360
    assert sizes.max() <= 80  # purchases are not spread quite evenly over time
    assert 9 <= len(sizes) <= 12
