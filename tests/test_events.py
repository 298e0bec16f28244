"""Event affinity on a hand-worked case, and the logistic model against a direct optimum."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.models.logistic import fit_logistic
from farebox.operators import affinity
from farebox.plans import events as plans
from farebox.plans.events import event_affinity_scores, fit_pair_model, pair_frame
from farebox.sources.travel import parse_calendar, parse_travel
from tests.helpers import export_rows


@pytest.fixture(scope="module")
def case(spark):
    trips = [
        dict(purchase_id="1", email="a", out_origin_state="SP", out_dest_state="RJ", purchase_date="2024-01-01", amount="10", tickets="1"),
        dict(purchase_id="2", email="a", out_origin_state="SP", out_dest_state="RJ", purchase_date="2024-01-02", amount=None, tickets="2"),
        dict(purchase_id="3", email="a", out_origin_state="SP", out_dest_state="MG", purchase_date="2024-01-03", amount="30", tickets="1"),
        dict(purchase_id="4", email="b", out_origin_state="RJ", out_dest_state="RJ", purchase_date="2024-01-04", amount="40", tickets="1"),
    ]
    events = spark.createDataFrame(
        [("E1", "1/2/2024", "Rio", "RJ"), ("E2", "01/02/2024", "BH", "MG"), ("E3", "1/2/2024", "Manaus", "AM")],
        "event_name string, event_date string, event_city string, event_state string",
    )
    return parse_travel(export_rows(spark, trips)), parse_calendar(events)


def test_default_scores_are_state_shares(case):
    parsed, events = case
    got = {(r["email"], r["event_name"]): round(r["probability"], 6) for r in event_affinity_scores(parsed, events).collect()}
    assert got == {("b", "E1"): 1.0, ("a", "E1"): 0.333333, ("a", "E2"): 0.333333, (None, "E3"): 0.0}


def test_visit_weighted_scores(case):
    parsed, events = case
    got = {(r["email"], r["event_name"]): r["probability"] for r in event_affinity_scores(parsed, events, weighted=True).collect()}
    assert got[("a", "E1")] == pytest.approx(2 / 6)
    assert got[("a", "E2")] == pytest.approx(1 / 6)


def test_all_pairs_frame(case):
    parsed, events = case
    pairs = pair_frame(parsed, events).collect()
    assert len(pairs) == 6
    assert sum(r["label"] for r in pairs) == 3
    last = {r["email"]: (r["last_amount"], r["last_tickets"]) for r in pairs}
    assert last["a"] == (30.0, 1.0)


def test_logistic_matches_direct_optimum(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 3)) * [1.0, 10.0, 0.5]
    y = (rng.random(400) < 1 / (1 + np.exp(-(x @ [0.8, -0.05, 1.5] + 0.3)))).astype(int)
    df = spark.createDataFrame([(*map(float, r), int(t)) for r, t in zip(x, y)], "a double, b double, c double, y int")
    m = fit_logistic(df.repartition(3), ["a", "b", "c"], "y")
    w = np.append(m.weights, m.intercept)
    xa = np.column_stack([x, np.ones(len(x))])
    s = 1 / (1 + np.exp(-(xa @ w)))
    grad = xa.T @ (s - y) + w
    assert np.max(np.abs(grad)) < 1e-6
    assert affinity.FEATURES
    p = df.select(m.probability().alias("p")).agg(F.min("p"), F.max("p")).first()
    assert 0.0 <= p[0] <= p[1] <= 1.0


@pytest.mark.parametrize("hold_out", [False, True])
def test_model_of_pairs_formed_in_the_tasks_equals_one_of_stored_pairs(spark, monkeypatch, hold_out):
    monkeypatch.setattr(plans, "PEOPLE_AT_ONCE", 7)
    rng = np.random.default_rng(8)
    states = ["SP", "RJ", "MG", None]
    trips = [
        dict(
            purchase_id=str(k), email=f"c{rng.integers(0, 40)}", purchase_date=f"2024-01-{rng.integers(1, 29):02d}", out_origin_state=states[rng.integers(0, 4)],
            out_dest_state=states[rng.integers(0, 4)], amount=None if k % 9 == 0 else str(rng.integers(10, 90)), tickets="1" if k % 4 else "3",
        )
        for k in range(90)
    ]
    calendar = [("A", "1/2/2024", "Rio", "RJ"), ("A", "1/2/2024", "Rio", "RJ"), ("B", "9/3/2024", "BH", "MG"), ("C", "5/5/2024", None, None), ("D", "5/5/2024", "Manaus", "AM")]
    parsed = parse_travel(export_rows(spark, trips))
    events = parse_calendar(spark.createDataFrame(calendar, "event_name string, event_date string, event_city string, event_state string"))
    pairs = pair_frame(parsed, events)
    pairs = pairs.where(affinity.complete(pairs)).withColumn("test", plans._is_test(pairs))
    want = fit_logistic(pairs.where("test = 0") if hold_out else pairs, affinity.FEATURES, "label")
    got = fit_pair_model(parsed, events, hold_out)
    assert dict(got.rows()) == pytest.approx(dict(want.rows()), rel=1e-6, abs=1e-9)
