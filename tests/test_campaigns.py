"""Campaign list, recommendations and event backtest on purchases made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from farebox.plans import campaigns, recommendations
from farebox.plans.event_backtest import affinity_backtest
from farebox.plans.recommendations import recommend_destinations
from farebox.plans.repurchase import customer_repurchase_scores, route_repurchase_scores
from farebox.sources.travel import parse_calendar, parse_travel
from tests.helpers import export_rows
from tests.plain_models import purchases

EVENT = "event_name string, event_date string, event_city string, event_state string"


def test_best_event_of_each_customer(spark):
    trips = [
        dict(purchase_id="1", email="a", out_origin_state="SP", out_dest_state="RJ", purchase_date="2024-01-01"),
        dict(purchase_id="2", email="b", out_origin_state="RJ", out_dest_state="RJ", purchase_date="2024-01-01"),
        dict(purchase_id="3", email="c", out_origin_state="AM", purchase_date="2024-01-01"),
    ]
    rows = [
        ("past", "31/12/2024", "Rio", "RJ"), ("z", "2/1/2025", "Santos", "SP"), (None, "3/1/2025", "Rio", "RJ"), ("y", "3/1/2025", None, "RJ"),
        ("y", "3/1/2025", "Rio", "RJ"), ("y", "3/1/2025", "Rio", "RJ"), ("nobody", "1/1/2025", "BH", "MG"),
    ]
    events = parse_calendar(spark.createDataFrame(rows, EVENT))
    got = {r.email: tuple(r)[1:] for r in campaigns.best_events(parse_travel(export_rows(spark, trips)), events).collect()}
    assert got == {"a": ("z", dt.date(2025, 1, 2), "Santos", 0.5), "b": ("y", dt.date(2025, 1, 3), "Rio", 1.0)}


def test_campaign_list_joins_the_jobs_results(spark):
    rows = purchases() + [dict(purchase_id="only-events", email="new@x", out_origin_state="RR", purchase_date="2024-05-05")]
    data = export_rows(spark, rows)
    got = {r.email: r for r in campaigns.campaign_list(data, parse_calendar(spark.createDataFrame([("E", "1/2/2025", "Boa Vista", "RR")], EVENT))).collect()}
    again = {r.email: r.prob_30d for r in customer_repurchase_scores(data).collect()}
    route = {r.email: (r.origin, r.destination, r.prob_30d) for r in route_repurchase_scores(data).collect()}
    assert set(got) == set(again) | set(route) | {"new@x"}
    assert {k: r.prob_30d for k, r in got.items() if k in again} == pytest.approx(again, rel=1e-9)
    assert {k: (r.origin, r.destination) for k, r in got.items() if k in route} == {k: v[:2] for k, v in route.items()}
    assert tuple(got["new@x"])[1:] == (None, None, None, None, "E", dt.date(2025, 2, 1), "Boa Vista", 1.0)


@pytest.mark.parametrize("blocks", [{}, {"block_cells": 40, "sets_at_once": 5}])
def test_recommendations_equal_a_random_walk(spark, monkeypatch, blocks):
    if blocks:
        monkeypatch.setattr(recommendations, "SLICE", 3)
        monkeypatch.setattr(recommendations, "_AT_ONCE", 10)
    draw = np.random.default_rng(4)
    has = draw.random((30, 14)) < 0.2
    has[0] = True  # has bought everything: nothing is left to recommend
    has[1:4, :] = has[1]
    trips = [dict(purchase_id="", email=f"c{i}", out_dest_city=f"t{j:02d}") for i, j in zip(*np.nonzero(has), strict=True)]
    trips += trips[:5] + [dict(email="", out_dest_city="t01"), dict(email=None, out_dest_city="t01"), dict(email="c9", out_dest_city=""), dict(email="nowhere")]
    step = has / np.maximum(has.sum(1, keepdims=True), 1)
    score = step @ (has / has.sum(0)).T @ step
    assert score[has.any(1)].sum(1) == pytest.approx(1)
    want = {}
    for i, row in enumerate(np.where(has, 0, score)):
        for rank, j in enumerate(np.argsort(-np.round(row, 12), kind="stable")[:10], 1):
            if row[j] > 0:
                want[f"c{i}", rank] = (f"t{j:02d}", row[j])
    got = {(r.email, r["rank"]): (r.destination, r.score) for r in recommend_destinations(export_rows(spark, trips), **blocks).collect()}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert [got[k][1] for k in want] == pytest.approx([v[1] for v in want.values()], rel=1e-9)
    assert recommend_destinations(export_rows(spark, [])).count() == 0


def test_event_backtest_by_hand(spark):
    trip = lambda email, day, to, city=None: dict(purchase_id="", email=email, purchase_date=day, out_dest_state=to, out_dest_city=city)
    trips = [
        trip("a", "2024-01-01", "RJ"), trip("b", "2024-01-01", "RJ"), trip("b", "2024-01-02", "SP"), trip("c", "2024-01-03", "SP"),
        trip("a", "2024-03-01", "RJ", "Rio"), trip("late", "2024-03-01", "RJ", "Rio"), trip("c", "2024-03-02", "RJ", "Rio"), trip(None, "2024-04-30", "RJ", "Rio"),
    ]
    calendar = [("E", "10/3/2024", "Rio", "RJ"), ("E", "10/3/2024", "Rio", "RJ"), ("N", "10/3/2024", None, None), ("early", "5/1/2024", "Rio", "RJ"), ("F", "30/1/2024", "Rio", "RJ")]
    got = sorted(tuple(r)[:1] + tuple(r)[4:] for r in affinity_backtest(export_rows(spark, trips), parse_calendar(spark.createDataFrame(calendar, EVENT))).collect())
    # For E, a scores 1, b 1/2 and c 0; a and c buy, so one of the two pairs is right. F opens on the first day: nobody is known.
    assert got == [("E", 3, 2, 0.5), ("E", 3, 2, 0.5), ("F", 0, 0, None), ("N", 3, 0, None)]
