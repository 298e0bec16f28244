"""The nightly run: from raw booking records to each customer's chance of buying again.

Three jobs hand over written files: the customer dimension with refreshed tiers, the purchase view as CSV, and the
scores. A run that was stopped goes on with the first file that is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farebox.plans.repurchase import customer_repurchase_scores
from farebox.plans.warehouse import fact_rows, raw, refresh_tiers, travel_view_from
from farebox.session import new_work_dir
from farebox.sources.sinks import is_written, write_csv, write_table
from farebox.sources.tables import TRAVEL_EXPORT, read_csv_columns, read_table

SCORES = StructType().add("email", "string").add("prob_30d", "double")


def run_nightly_scores(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    """Run what ``run_dir`` still lacks of the night's files and return the scores as written.

    Purchases of one customer at the same time are ordered by amount and tickets. Buyers without an e-mail in the
    customer dimension have no row; customers who share one count as one.
    """
    customers, view, scores = (f"{run_dir.rstrip('/')}/{name}" for name in ("dim_customer", "purchase_view", "scores"))
    if not is_written(spark, customers):
        write_table(refresh_tiers(spark, data_dir), customers)
    if not is_written(spark, view):
        write_csv(travel_view_from(fact_rows(raw(spark, data_dir)), spark.read.parquet(customers), read_table(spark, data_dir, "dim_place")), view)
    if not is_written(spark, scores):
        purchases = read_csv_columns(spark, view, TRAVEL_EXPORT)
        write_csv(customer_repurchase_scores(purchases, tie="amount_and_tickets"), scores, order_by=["email"])
    return read_csv_columns(spark, scores, SCORES)


def nightly_customer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_nightly_scores(spark, data_dir, new_work_dir(spark, "nightly"))
