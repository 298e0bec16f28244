"""End results of the jobs against plain recomputation or hand-worked answers, on made-up tables."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.operators import affinity
from farebox.operators.sampling import sample_keys
from farebox.plans import events, features, repurchase, warehouse
from farebox.sources.tables import DIM_CUSTOMER, DIM_PLACE, RAW_PURCHASES
from tests.helpers import export_rows
from tests.plain_models import plain_frame, purchases


@pytest.fixture(scope="module")
def folder(spark):
    """A data folder with an export and a calendar."""
    path = tempfile.mkdtemp(prefix="farebox-results-")
    states = ["SP", "RJ", "MG", None]
    rows = [r | {"out_origin_state": states[k % 4], "out_dest_state": states[k * 7 % 3]} for k, r in enumerate(purchases())]
    export_rows(spark, rows).write.parquet(f"{path}/travel_export.parquet")
    calendar = [("A", "1/2/2025", "Rio", "RJ"), ("A", "1/2/2025", "Rio", "RJ"), ("B", "9/3/2025", "BH", "MG"), ("C", "5/5/2025", "Manaus", "AM")]
    spark.createDataFrame(calendar, "event_name string, event_date string, event_city string, event_state string").write.parquet(f"{path}/calendar_events.parquet")
    return path


def closed_frame():
    frame = plain_frame(purchases(), "2100-01-01")
    frame["duration"] = frame["duration"].where(frame["observed"] == 1, 9999)
    return frame


def test_scores_of_a_sample_use_its_customers_only(spark, folder):
    data = features.export(spark, folder)
    chosen = sample_keys(data, "email", 0.5, 10, 42)
    got = {r.email: r.prob_30d for r in repurchase.customer_repurchase_scores(data, fraction=0.5, minimum=10).collect()}
    want = {r.email: r.prob_30d for r in repurchase.customer_repurchase_scores(data.join(chosen, "email", "left_semi")).collect()}
    assert got == pytest.approx(want, rel=1e-9) and 10 < len(got) < 40


def test_equal_routes_go_by_route_then_time(spark):
    t = dt.datetime
    rows = [("a", "X", "Z", t(2024, 1, 1), "1", 0.5), ("a", "X", "Y", t(2024, 5, 1), "2", 0.5), ("a", "B", "Y", t(2024, 5, 1), "3", 0.4), ("b", "Z", "X", t(2024, 1, 1), "4", 0.1)]
    scored = spark.createDataFrame(rows, "email string, origin string, destination string, ts timestamp_ntz, purchase_id string, p double")
    assert {tuple(r)[:3] for r in repurchase.best_rows(scored).collect()} == {("a", "X", "Y"), ("b", "Z", "X")}


def test_event_model_scores_accuracy_and_split(spark, folder):
    parsed, calendar = events._inputs(spark, folder)
    pairs = events.pair_frame(parsed, calendar)
    pairs = pairs.withColumn("complete", affinity.complete(pairs)).withColumn("test", events._is_test(pairs)).toPandas()
    model = events.fit_pair_model(parsed, calendar, hold_out=True)
    pairs["score"] = 1 / (1 + np.exp(-(pairs[affinity.FEATURES].fillna(0).to_numpy(float) @ model.weights + model.intercept)))
    got = events.event_affinity_all_pairs(spark, folder).toPandas()
    assert len(got) == len(pairs) == pairs["email"].nunique() * 4
    assert sorted(got["probability"]) == pytest.approx(sorted(pairs["score"]), rel=1e-9)
    held_out = pairs[pairs["complete"] & (pairs["test"] == 1)]
    found = events.holdout_accuracy(spark, folder).first()
    assert found.test_rows == len(held_out) > 10
    assert found.accuracy == pytest.approx(((held_out["score"] >= 0.5) == held_out["label"]).mean())
    split = events.train_test_split(spark, folder).groupBy("test").agg(F.count("*").alias("n")).collect()
    assert {r.test: r.n for r in split} == {1: len(held_out), 0: int(pairs["complete"].sum()) - len(held_out)}


def test_purchase_view(spark):
    path = tempfile.mkdtemp(prefix="farebox-view-")
    names = [f.name for f in RAW_PURCHASES.fields]
    record = dict(order_id="1", customer_id="c", purchase_date="2024-02-30", purchase_time=" 10:00", out_origin_id="p", out_dest_id="q", ret_origin_id="NULL", ret_dest_id="p", amount=10.005, tickets=2)
    records = [record, record | dict(customer_id="nan", purchase_date="2024-02-28", out_dest_id="absent"), record | dict(amount=1e9)]  # the last is too large to keep
    spark.createDataFrame([tuple(r.get(n) for n in names) for r in records], RAW_PURCHASES).write.parquet(f"{path}/raw_purchases.parquet")
    spark.createDataFrame([("c", "N", "e ", dt.date(2020, 1, 1), None, "F", None, 4)], DIM_CUSTOMER).write.parquet(f"{path}/dim_customer.parquet")
    spark.createDataFrame([("p", "T", "X", "SP", "Sudeste"), ("q", "T", None, "BA", "Nordeste")], DIM_PLACE).write.parquet(f"{path}/dim_place.parquet")
    got = sorted((tuple(r)[1:] for r in warehouse.travel_view(spark, path).collect()), key=str)
    assert got == sorted(
        [
            ("c", "e ", None, " 10:00", 10.01, 2, "F", None, dt.date(2020, 1, 1), "X", None, "SP", "BA", None, "SP", "Sudeste", "Nordeste"),
            (None, None, dt.date(2024, 2, 28), " 10:00", 10.01, 2, None, None, None, "X", None, "SP", None, None, "SP", "Sudeste", None),
        ],
        key=str,
    )
