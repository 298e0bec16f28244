"""Small hand-worked cases for rules that regular data seldom touches."""

from __future__ import annotations

from datetime import datetime
from farebox.operators.orders import current_orders
from farebox.sources.sinks import write_csv
from farebox.sources.tables import RAW_PURCHASES, TRAVEL_EXPORT, read_table
from farebox.sources.travel import parse_travel
from tests.helpers import export_rows


def land(spark, folder, rows):
    names = [f.name for f in RAW_PURCHASES.fields]
    spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_PURCHASES).coalesce(1).write.mode("append").parquet(folder)


def record(order, day, loaded, **more):
    return {"order_id": order, "purchase_date": day, "out_origin_id": "a", "out_dest_id": "b", "tickets": 2, "amount": 5.0, "loaded_at": loaded} | more


def test_empty_ids_and_levels_stay(spark):
    row = parse_travel(export_rows(spark, [{"purchase_id": "1", "customer_id": "", "gender": "", "email": "", "out_dest_state": ""}])).first()
    assert (row.customer_id, row.gender, row.email, row.out_dest_state) == ("", "", None, None)


def test_order_dates_stay_text(spark, tmp_path):
    land(spark, str(tmp_path / "raw"), [record("1", "N/A", datetime(2024, 1, 1), purchase_time="NULL")])
    row = current_orders(spark.read.parquet(str(tmp_path / "raw"))).first()
    assert (row.purchase_date, row.purchase_time) == ("N/A", None)


def test_csv_tables_round_trip(spark, tmp_path):
    rows = export_rows(spark, [{"purchase_id": "1", "out_origin_city": 'Rua "A", 5', "email": "é@x"}, {"purchase_id": "2", "out_origin_city": "b\\"}])
    write_csv(rows, str(tmp_path / "travel_export.csv"), order_by=["purchase_id"])
    read = read_table(spark, str(tmp_path), "travel_export")
    assert read.schema.names == TRAVEL_EXPORT.names
    assert [(r.purchase_id, r.out_origin_city, r.email) for r in read.orderBy("purchase_id").collect()] == [("1", 'Rua "A", 5', "é@x"), ("2", "b\\", None)]
