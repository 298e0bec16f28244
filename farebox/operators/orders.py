"""Current version of each order: the latest arrival replaces earlier ones.

The winner of an order is the record with the greatest ``loaded_at``, then
the greatest amount (nulls last); any remaining tie between differing records
is broken by the other fields, so reruns pick the same record. It is chosen with a ``max_by`` aggregate,
combined map-side, so an order re-sent many times costs no more than others.
Merging keeps a ledger of record keys already applied, so merging the same
records again, or a batch that repeats some of them, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.keys import with_purchase_keys
from farebox.sources.raw import TEXT_COLUMNS, apply_null_tokens

ORDER_COLUMNS = [
    "order_id", "customer_id", "purchase_date", "purchase_time", "out_origin_id", "out_dest_id",
    "ret_origin_id", "ret_dest_id", "out_carrier_id", "ret_carrier_id", "amount", "tickets", "loaded_at",
]


def clean_orders(raw: DataFrame) -> DataFrame:
    """Raw records with the null-token rule on ids and times, and NaN amounts as null; dates stay text as typed."""
    df = apply_null_tokens(raw.select(*ORDER_COLUMNS), [c for c in TEXT_COLUMNS if c != "purchase_date"])
    return df.withColumn("amount", F.nanvl(F.col("amount"), F.lit(None).cast("double")))


def winner_order():
    """Latest arrival, then greatest amount (nulls last), then the remaining fields, for a total order."""
    rest = [c for c in ORDER_COLUMNS if c not in ("order_id", "loaded_at", "amount")]
    return F.struct(F.col("loaded_at"), F.col("amount").isNotNull(), F.col("amount"), *[F.col(c) for c in rest])


def latest_versions(records: DataFrame, versions_col: str | None = None) -> DataFrame:
    """One row per order_id: the winning record and how many records the order has."""
    payload = [c for c in ORDER_COLUMNS if c != "order_id"]
    count = F.sum(versions_col) if versions_col else F.count(F.lit(1))
    agg = records.groupBy("order_id").agg(
        F.max_by(F.struct(*payload), winner_order()).alias("w"), count.cast("bigint").alias("versions")
    )
    return agg.select("order_id", *[F.col(f"w.{c}").alias(c) for c in payload], "versions")


def current_orders(raw: DataFrame) -> DataFrame:
    return latest_versions(clean_orders(raw))


def merge_orders(current: DataFrame | None, ledger: DataFrame | None, batch: DataFrame):
    """Merge a raw batch into (current orders, applied record keys).

    Returns the new current table and the new ledger. Records whose key is
    already in the ledger are skipped, so the merge is idempotent.
    """
    keyed = with_purchase_keys(clean_orders(batch), ORDER_COLUMNS).withColumnRenamed("purchase_id", "record_key")
    if ledger is not None:
        keyed = keyed.join(ledger.select("record_key"), on="record_key", how="left_anti")
    fresh = keyed.drop("record_key").withColumn("__v", F.lit(1).cast("bigint"))
    if current is not None:
        fresh = fresh.unionByName(current.withColumnRenamed("versions", "__v").select(*ORDER_COLUMNS, "__v"))
    merged = latest_versions(fresh, "__v")
    new_ledger = keyed.select("record_key")
    if ledger is not None:
        new_ledger = new_ledger.unionByName(ledger.select("record_key"))
    return merged, new_ledger
