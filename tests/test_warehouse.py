"""Warehouse load, purchase keys, enrichment laws, order merges and sampling."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from farebox.operators import keys as keymod
from farebox.operators.orders import current_orders, merge_orders
from farebox.operators.sampling import sample_keys
from farebox.plans import warehouse
from farebox.sources.tables import RAW_PURCHASES, read_table


def test_purchase_keys_unique_and_stable(spark, odd_dir):
    a = warehouse.purchase_keys(spark, odd_dir)
    rows = a.collect()
    ids = [r["purchase_id"] for r in rows]
    assert len(rows) == read_table(spark, odd_dir, "raw_purchases").count()
    assert len(set(ids)) == len(ids) and all(len(i) == 64 for i in ids)
    again = warehouse.purchase_keys(spark, odd_dir).repartition(5)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_chunked_copy_numbering(spark, monkeypatch):
    df = spark.createDataFrame([("x",)] * 23 + [("y",)] * 2, "v string")
    monkeypatch.setattr(keymod, "COPY_CHUNK", 5)
    out = keymod.number_copies(df, ["v"]).collect()
    occ = sorted((r["v"], r["__occurrence"]) for r in out)
    assert occ == sorted([("x", i) for i in range(23)] + [("y", 0), ("y", 1)])


def test_load_warehouse_rerun_is_identical(spark, sf_small):
    base = tempfile.mkdtemp(prefix="farebox-wh-")
    p1 = warehouse.load_warehouse_into(spark, sf_small, os.path.join(base, "one"))
    p2 = warehouse.load_warehouse_into(spark, sf_small, os.path.join(base, "two"))
    for name in ("fact_purchase", "dim_customer", "dim_place", "dim_carrier", "dim_tier"):
        a = spark.read.parquet(p1[name])
        b = spark.read.parquet(p2[name])
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    fact = spark.read.parquet(p1["fact_purchase"])
    raw_n = read_table(spark, sf_small, "raw_purchases").count()
    q_n = spark.read.parquet(p1["quarantine"]).select("order_id", "loaded_at").distinct().count()
    assert fact.count() <= raw_n and fact.count() >= raw_n - q_n
    dims = {t: spark.read.parquet(p1[t]) for t in ("dim_customer", "dim_place", "dim_carrier")}
    assert warehouse.column_limit_violations(dims).count() == 0


def test_a_failed_check_publishes_nothing(spark, odd_dir, monkeypatch):
    base = tempfile.mkdtemp(prefix="farebox-wh-")

    def fail(tables):
        raise warehouse.WarehouseCheckError("made up for the test")

    with monkeypatch.context() as m:
        m.setattr(warehouse, "check_warehouse", fail)
        with pytest.raises(warehouse.WarehouseCheckError):
            warehouse.load_warehouse_into(spark, odd_dir, base)
    assert all(name.startswith("_staging") for name in os.listdir(base))
    for _ in range(2):  # a new warehouse, then over an existing one
        paths = warehouse.load_warehouse_into(spark, odd_dir, base)
        fact = spark.read.parquet(paths["fact_purchase"])
        assert fact.count() == warehouse.fact_rows(read_table(spark, odd_dir, "raw_purchases")).count()
        assert not [name for name in os.listdir(base) if name.startswith("_staging")][1:]  # that of the failed load
        assert fact.select("customer_id").distinct().where("customer_id is not null").count() == spark.read.parquet(paths["dim_customer"]).count()


def test_append_batch_adds_nothing_twice(spark, sf_small):
    base = tempfile.mkdtemp(prefix="farebox-app-")
    raw = read_table(spark, sf_small, "raw_purchases")
    first = raw.where(F.col("loaded_at") < "2022-01-01")
    second = raw.where(F.col("loaded_at") >= "2022-01-01")
    tables = warehouse.build_warehouse(first, read_table(spark, sf_small, "municipalities"), read_table(spark, sf_small, "states"))
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{base}/{name}")
    m, s = read_table(spark, sf_small, "municipalities"), read_table(spark, sf_small, "states")
    added = warehouse.append_batch(spark, second, base, m, s)
    assert added["fact_purchase"] > 0
    again = warehouse.append_batch(spark, second, base, m, s)
    assert all(v == 0 for v in again.values())
    fact = spark.read.parquet(f"{base}/fact_purchase")
    whole = warehouse.fact_rows(raw)
    assert fact.exceptAll(whole).count() == 0 and whole.exceptAll(fact).count() == 0


def test_merge_orders_is_idempotent(spark, odd_dir):
    raw = read_table(spark, odd_dir, "raw_purchases")
    a, b = raw.where(F.col("loaded_at") < "2022-06-01"), raw.where(F.col("loaded_at") >= "2022-06-01")
    cur, ledger = merge_orders(None, None, a)
    cur, ledger = merge_orders(cur, ledger, b)
    cur2, _ = merge_orders(cur, ledger, b)
    once = current_orders(raw)
    assert cur.exceptAll(once).count() == 0 and once.exceptAll(cur).count() == 0
    assert cur2.exceptAll(cur).count() == 0 and cur.exceptAll(cur2).count() == 0


def test_enrichment_laws(spark, sf_small):
    c = warehouse.enrich_customers(spark, sf_small, seed=7, as_of="2025-01-01")
    stats = c.agg(
        F.min("birth_date"), F.max("birth_date"), F.min("signup_date"), F.max("signup_date"),
        F.min("tier_id"), F.max("tier_id"), F.count_distinct("gender"), F.count("phone"),
    ).first()
    assert str(stats[0]) > "1943-12-31" and str(stats[1]) <= "2007-01-01"
    assert str(stats[2]) >= "2013-01-01" and str(stats[3]) <= "2025-01-01"
    assert (stats[4], stats[5], stats[6], stats[7]) == (1, 3, 3, 0)
    assert c.where(~F.col("email").rlike("^[a-z]+[0-9]{1,2}@[a-z.]+$")).count() == 0
    again = warehouse.enrich_customers(spark, sf_small, seed=7, as_of="2025-01-01")
    assert c.exceptAll(again).count() == 0
    p = warehouse.enrich_places(spark, sf_small, seed=7)
    muni = read_table(spark, sf_small, "municipalities")
    states = read_table(spark, sf_small, "states")
    known = muni.join(states, "state_id", "left").select("city", "state").distinct()
    assert p.join(known, ["city", "state"], "left_anti").where(F.col("state").isNotNull()).count() == 0
    assert p.where(F.col("state").isNull() & (F.col("region") != "Desconhecida")).count() == 0
    names = warehouse.enrich_carriers(spark, sf_small, seed=7)
    assert names.where(F.size(F.split("name", " ")) != 2).count() == 0


def test_sampling_is_exact_and_reproducible(spark):
    keys = spark.range(2000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("email"))
    s1 = sample_keys(keys, "email", fraction=0.3, minimum=100, seed=5)
    s2 = sample_keys(keys.repartition(7), "email", fraction=0.3, minimum=100, seed=5)
    a = sorted(r[0] for r in s1.collect())
    assert len(a) == 600 and a == sorted(r[0] for r in s2.collect())
    assert sample_keys(keys, "email", fraction=0.01, minimum=100, seed=5).count() == 100
    assert sample_keys(keys, "email", fraction=1.0, minimum=500, seed=5).count() == 2000


def test_calendar_read_fails_on_bad_date(spark):
    from farebox.sources.travel import parse_calendar

    # Made-up calendar rows for the test; the second one names an impossible day.
    cal = spark.createDataFrame([("A", "5/3/2025", "X", "SP"), ("B", "31/02/2025", "Y", "RJ")], "event_name string, event_date string, event_city string, event_state string")
    with pytest.raises(Exception, match="31/02/2025"):
        parse_calendar(cal).collect()


def test_enrichment_updates_without_inserting(spark, sf_small):
    dims = warehouse.enriched_dimensions(spark, sf_small, seed=3)
    stored = read_table(spark, sf_small, "dim_customer")
    new = dims["dim_customer"]
    assert new.count() == stored.count()
    assert new.select("customer_id").exceptAll(stored.select("customer_id")).count() == 0
    raw_keys = warehouse.customer_keys(spark, sf_small)
    untouched = stored.join(raw_keys, "customer_id", "left_anti")
    assert untouched.exceptAll(new.join(raw_keys, "customer_id", "left_anti")).count() == 0
    touched = new.join(raw_keys, "customer_id", "left_semi")
    assert touched.where(F.col("phone").isNotNull()).count() == 0


def test_warehouse_checks_pass_clean_tables_and_catch_broken_ones(spark, odd_dir):
    tables = warehouse.build_warehouse(
        warehouse.raw(spark, odd_dir), read_table(spark, odd_dir, "municipalities"), read_table(spark, odd_dir, "states")
    )
    warehouse.check_warehouse(tables)
    customers = tables["dim_customer"]
    repeated = dict(tables, dim_customer=customers.unionByName(customers.limit(1)))
    with pytest.raises(warehouse.WarehouseCheckError, match="keys check failed"):
        warehouse.check_warehouse(repeated)
    first = customers.select("customer_id").orderBy("customer_id").first()[0]
    orphaned = dict(tables, dim_customer=customers.where(F.col("customer_id") != first))
    with pytest.raises(warehouse.WarehouseCheckError, match="references check failed"):
        warehouse.check_warehouse(orphaned)


def test_purchase_keys_group_the_records_once(spark, tmp_path):
    record = ("o1", "c1", "2024-01-01", "08:00:00", "p1", "p2", None, None, "k1", None, 10.0, 1, dt.datetime(2024, 1, 2))
    spark.createDataFrame([record, record], RAW_PURCHASES).write.parquet(f"{tmp_path}/raw_purchases.parquet")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        fact = warehouse.fact_rows(warehouse.raw(spark, str(tmp_path)))
        assert "ReusedExchange" in fact._jdf.queryExecution().executedPlan().toString()
        assert len({r["purchase_id"] for r in fact.collect()}) == 2
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
