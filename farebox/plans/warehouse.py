"""Warehouse jobs: load raw purchases into a checked star schema, keep it current.

The load reads the raw booking records by column name, quarantines records
that break a column limit, gives every kept record a reproducible purchase
key, builds the customer, place, carrier and tier dimensions from the keys
the fact uses, fills the dimensions with reproducible stand-in attributes,
checks keys, references and column limits, and only then writes the tables.
A rerun over the same records writes the same tables.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.scalars import email_from_name, keyed_draw, region_of_state
from farebox.operators import integrity
from farebox.operators.enrich import (
    EMAIL_DOMAINS,
    carrier_attributes,
    customer_attributes,
    pick,
    place_attributes,
)
from farebox.operators.joins import checked_broadcast
from farebox.operators.keys import distinct_values, with_purchase_keys
from farebox.operators.orders import current_orders
from farebox.operators.tiers import classify, refresh, tier_distribution, tier_name, tier_table
from farebox.session import new_work_dir
from farebox.sources.raw import (
    CARRIER_COLUMNS,
    PLACE_COLUMNS,
    apply_null_tokens,
    kept_records,
    quarantined,
)
from farebox.sources.sinks import publish_table, write_csv, write_table
from farebox.sources.tables import RAW_PURCHASES, read_table
from farebox.sources.travel import parse_calendar

DEFAULT_SEED = 42
DEFAULT_AS_OF = "2025-01-01"
RAW_COLUMNS = [f.name for f in RAW_PURCHASES.fields]
FACT_COLUMNS = [
    "purchase_id", "customer_id", "purchase_date", "purchase_time", "out_origin_id", "out_dest_id",
    "ret_origin_id", "ret_dest_id", "out_carrier_id", "ret_carrier_id", "amount", "tickets",
]


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_purchases")


# ------------------------------------------------------------------- keys


def customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    r = apply_null_tokens(raw(spark, data_dir), ["customer_id"])
    return distinct_values(r, ["customer_id"], "customer_id")


def place_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    r = apply_null_tokens(raw(spark, data_dir), PLACE_COLUMNS)
    return distinct_values(r, PLACE_COLUMNS, "place_id")


def carrier_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    r = apply_null_tokens(raw(spark, data_dir), CARRIER_COLUMNS)
    return distinct_values(r, CARRIER_COLUMNS, "carrier_id")


def purchase_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record with a reproducible 64-character purchase key."""
    return with_purchase_keys(raw(spark, data_dir), RAW_COLUMNS).select("order_id", "loaded_at", "purchase_id")


# ------------------------------------------------------------------- fact


def fact_rows(raw_df: DataFrame) -> DataFrame:
    """Kept records as fact rows: keyed, null rule applied, date parsed, amount in cents."""
    keyed = with_purchase_keys(raw_df, RAW_COLUMNS)
    kept = kept_records(keyed)
    return kept.select(
        "purchase_id", "customer_id", F.col("purchase_day").alias("purchase_date"), "purchase_time",
        "out_origin_id", "out_dest_id", "ret_origin_id", "ret_dest_id", "out_carrier_id", "ret_carrier_id",
        F.col("amount_cents").alias("amount"), "tickets",
    )


def quarantine_raw_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantined(raw(spark, data_dir))


def dedupe_raw_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw records with their number of exact copies (NaN equals NaN)."""
    return raw(spark, data_dir).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_orders(raw(spark, data_dir))


# ------------------------------------------------------------- tiers


def classify_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify(kept_records(raw(spark, data_dir))).select("customer_id", "purchases", "tier_id")


def tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tier_distribution(spark, classify(kept_records(raw(spark, data_dir))))


def tier_counts_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_table(spark, data_dir, "orders", ["o_custkey"])
    return tier_distribution(spark, classify(orders, "o_custkey"))


def refresh_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = read_table(spark, data_dir, "dim_customer")
    return refresh(dim, classify(kept_records(raw(spark, data_dir))))


def tier_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = read_table(spark, data_dir, "dim_customer")
    new = refresh(dim, classify(kept_records(raw(spark, data_dir)))).select("customer_id", F.col("tier_id").alias("new_tier_id"))
    old = dim.select("customer_id", F.col("tier_id").alias("old_tier_id"))
    # customer_id is unique in the dimension, so the join pairs rows one to one.
    pairs = old.join(new, on="customer_id", how="inner")
    return pairs.groupBy("old_tier_id", "new_tier_id").agg(F.count(F.lit(1)).alias("customers"))


def write_refreshed_tiers(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Daily refresh: write the re-tiered customer dimension as a new snapshot."""
    write_table(refresh_tiers(spark, data_dir), out_path)


# --------------------------------------------------------- checks


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [
        integrity.key_violations(read_table(spark, data_dir, "dim_customer", ["customer_id"]), "dim_customer", "customer_id"),
        integrity.key_violations(read_table(spark, data_dir, "dim_place", ["place_id"]), "dim_place", "place_id"),
        integrity.key_violations(read_table(spark, data_dir, "dim_carrier", ["carrier_id"]), "dim_carrier", "carrier_id"),
        integrity.key_violations(read_table(spark, data_dir, "raw_purchases", ["order_id"]), "raw_purchases", "order_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


def foreign_key_violations(records: DataFrame, dim_customer: DataFrame, dim_place: DataFrame, dim_carrier: DataFrame) -> DataFrame:
    """Unresolved references of raw records and stored tiers outside the tier table."""
    parts = [
        integrity.missing_references(records, "order_id", ["customer_id"], dim_customer, "customer_id", "raw_purchases"),
        integrity.missing_references(
            records, "order_id", PLACE_COLUMNS, checked_broadcast(dim_place.select("place_id")), "place_id", "raw_purchases"
        ),
        integrity.missing_references(
            records, "order_id", CARRIER_COLUMNS, checked_broadcast(dim_carrier.select("carrier_id")), "carrier_id",
            "raw_purchases",
        ),
        integrity.value_not_in(dim_customer, "dim_customer", "customer_id", "tier_id", [1, 2, 3]),
    ]
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    records = apply_null_tokens(raw(spark, data_dir))
    return foreign_key_violations(
        records,
        read_table(spark, data_dir, "dim_customer"),
        read_table(spark, data_dir, "dim_place"),
        read_table(spark, data_dir, "dim_carrier"),
    )


def column_limit_violations(dims: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for table, (key, limits) in integrity.COLUMN_LIMITS.items():
        parts.append(integrity.limit_violations(dims[table], table, key, limits))
    return reduce(DataFrame.unionByName, parts)


def check_column_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    dims = {t: read_table(spark, data_dir, t) for t in integrity.COLUMN_LIMITS}
    return column_limit_violations(dims)


# ------------------------------------------------------- lookups and enrichment


def municipality_states(spark: SparkSession, data_dir: str) -> DataFrame:
    m = read_table(spark, data_dir, "municipalities")
    s = read_table(spark, data_dir, "states")
    joined = m.join(checked_broadcast(s), on="state_id", how="left")
    return joined.select("city", "state_id", F.coalesce("state", F.lit("Desconhecida")).alias("state"))


def region_of_state_query(spark: SparkSession, data_dir: str) -> DataFrame:
    m = read_table(spark, data_dir, "municipalities")
    s = read_table(spark, data_dir, "states")
    joined = m.join(checked_broadcast(s), on="state_id", how="left")
    return joined.select("city", "state_id", region_of_state("state").alias("region"))


def email_from_name_query(spark: SparkSession, data_dir: str, seed=DEFAULT_SEED, domains=EMAIL_DOMAINS) -> DataFrame:
    dim = read_table(spark, data_dir, "dim_customer", ["customer_id", "name"])
    part = F.regexp_replace(F.lower(F.col("name")), "[^a-z]", "")
    number = keyed_draw("customer_id", "email_number", 99, seed) + 1
    domain = pick(domains, "customer_id", "email_domain", seed)
    return dim.select("customer_id", part.alias("name_part"), email_from_name("name", number, domain).alias("email"))


def read_calendar_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_calendar(read_table(spark, data_dir, "calendar_events"))


def enrich_customers(spark: SparkSession, data_dir: str, seed=DEFAULT_SEED, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return customer_attributes(customer_keys(spark, data_dir), as_of, seed)


def enrich_places(spark: SparkSession, data_dir: str, seed=DEFAULT_SEED) -> DataFrame:
    return place_attributes(
        place_keys(spark, data_dir), read_table(spark, data_dir, "municipalities"), read_table(spark, data_dir, "states"), seed
    )


def enrich_carriers(spark: SparkSession, data_dir: str, seed=DEFAULT_SEED) -> DataFrame:
    return carrier_attributes(carrier_keys(spark, data_dir), seed)


CUSTOMER_ATTRIBUTES = ["name", "email", "signup_date", "birth_date", "gender", "phone", "tier_id"]


def enriched_dimensions(spark: SparkSession, data_dir: str, seed=DEFAULT_SEED, as_of: str = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The stored dimensions with their attributes replaced for the raw keys; no row is inserted."""
    from farebox.operators.enrich import update_by_key

    return {
        "dim_customer": update_by_key(
            read_table(spark, data_dir, "dim_customer"), enrich_customers(spark, data_dir, seed, as_of), "customer_id",
            CUSTOMER_ATTRIBUTES,
        ),
        "dim_place": update_by_key(
            read_table(spark, data_dir, "dim_place"), enrich_places(spark, data_dir, seed), "place_id",
            ["name", "city", "state", "region"],
        ),
        "dim_carrier": update_by_key(
            read_table(spark, data_dir, "dim_carrier"), enrich_carriers(spark, data_dir, seed), "carrier_id", ["name"]
        ),
    }


# ------------------------------------------------------------ travel view


def travel_view_from(fact: DataFrame, dim_customer: DataFrame, dim_place: DataFrame) -> DataFrame:
    """Fact joined to customer, tier and the place dimension in its four roles.

    The place dimension is a fixed list of terminals: it is broadcast after a
    size check, so the four role joins shuffle nothing. The customer
    dimension grows with the data and is joined by key; adaptive execution
    splits a customer that holds many purchases.
    """
    places = checked_broadcast(dim_place.select("place_id", "city", "state", "region"))
    out = fact.join(
        dim_customer.select(
            "customer_id", "email", "gender", "signup_date", tier_name(F.col("tier_id")).alias("tier_name")
        ),
        on="customer_id",
        how="left",
    )
    roles = {
        "out_origin_id": ("out_origin_city", "out_origin_state", "out_origin_region"),
        "out_dest_id": ("out_dest_city", "out_dest_state", "out_dest_region"),
        "ret_origin_id": (None, "ret_origin_state", None),
        "ret_dest_id": (None, "ret_dest_state", None),
    }
    for col, (city, state, region) in roles.items():
        sel = [F.col("place_id").alias(col)]
        sel += [F.col("city").alias(city)] if city else []
        sel += [F.col("state").alias(state)]
        sel += [F.col("region").alias(region)] if region else []
        out = out.join(places.select(*sel), on=col, how="left")
    return out.select(
        "purchase_id", "customer_id", "email", "purchase_date", "purchase_time",
        F.col("amount").cast("double").alias("amount"), "tickets", "gender", "tier_name", "signup_date",
        "out_origin_city", "out_dest_city", "out_origin_state", "out_dest_state", "ret_origin_state",
        "ret_dest_state", "out_origin_region", "out_dest_region",
    )


def travel_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return travel_view_from(
        fact_rows(raw(spark, data_dir)), read_table(spark, data_dir, "dim_customer"), read_table(spark, data_dir, "dim_place")
    )


def write_travel_view(spark: SparkSession, data_dir: str, out_path: str) -> None:
    write_csv(travel_view(spark, data_dir), out_path)


# ----------------------------------------------------------------- load


class WarehouseCheckError(RuntimeError):
    """The built tables break a key, reference or column limit."""


def build_warehouse(
    raw_df: DataFrame, municipalities: DataFrame, states: DataFrame, seed=DEFAULT_SEED, as_of=DEFAULT_AS_OF, fact: DataFrame | None = None
) -> dict[str, DataFrame]:
    """All warehouse tables as DataFrames (nothing written yet); ``fact`` is the written fact table where there is one."""
    spark = raw_df.sparkSession
    fact = fact or fact_rows(raw_df)
    customers = customer_attributes(distinct_values(fact, ["customer_id"], "customer_id"), as_of, seed)
    places = place_attributes(distinct_values(fact, PLACE_COLUMNS, "place_id"), municipalities, states, seed)
    carriers = carrier_attributes(distinct_values(fact, CARRIER_COLUMNS, "carrier_id"), seed)
    return {
        "fact_purchase": fact,
        "dim_customer": customers,
        "dim_place": places,
        "dim_carrier": carriers,
        "dim_tier": tier_table(spark),
        "quarantine": quarantined(raw_df),
    }


def check_warehouse(tables: dict[str, DataFrame]) -> None:
    """Raise when a built table breaks a key, a reference or a column limit."""
    fact = tables["fact_purchase"]
    problems = {
        "keys": reduce(
            DataFrame.unionByName,
            [
                integrity.key_violations(fact, "fact_purchase", "purchase_id"),
                integrity.key_violations(tables["dim_customer"], "dim_customer", "customer_id"),
                integrity.key_violations(tables["dim_place"], "dim_place", "place_id"),
                integrity.key_violations(tables["dim_carrier"], "dim_carrier", "carrier_id"),
            ],
        ),
        "references": reduce(
            DataFrame.unionByName,
            [
                integrity.missing_references(fact, "purchase_id", ["customer_id"], tables["dim_customer"], "customer_id", "fact_purchase"),
                integrity.missing_references(fact, "purchase_id", PLACE_COLUMNS, tables["dim_place"], "place_id", "fact_purchase"),
                integrity.missing_references(fact, "purchase_id", CARRIER_COLUMNS, tables["dim_carrier"], "carrier_id", "fact_purchase"),
                integrity.value_not_in(tables["dim_customer"], "dim_customer", "customer_id", "tier_id", [1, 2, 3]),
            ],
        ),
        "limits": column_limit_violations(tables),
    }
    failed = violation_counts(problems)
    for kind in problems:
        if failed.get(kind):
            bad = problems[kind].limit(5).collect()
            raise WarehouseCheckError(f"{kind} check failed ({failed[kind]} rows), e.g. {[r.asDict() for r in bad]}")


def violation_counts(problems: dict[str, DataFrame]) -> dict[str, int]:
    """Violating rows per check kind, all kinds counted in one job.

    Each kind's rows are tagged and counted after a union, so a clean
    warehouse costs one job; examples are fetched only for a failed kind.
    """
    tagged = [df.select(F.lit(kind).alias("kind")) for kind, df in problems.items()]
    rows = reduce(DataFrame.unionByName, tagged).groupBy("kind").agg(F.count(F.lit(1)).alias("n")).collect()
    return {r["kind"]: int(r["n"]) for r in rows}


def load_warehouse_into(
    spark: SparkSession, data_dir: str, warehouse_dir: str, seed=DEFAULT_SEED, as_of=DEFAULT_AS_OF
) -> dict[str, str]:
    """Create, load, enrich and check the warehouse tables, then publish them.

    Every table is written to a folder of this run first. The dimensions are
    read off the written fact table, and the checks read the written copies;
    only if they pass do the copies become the warehouse's tables. Returns
    the path of every table.
    """
    base = warehouse_dir.rstrip("/")
    staging = f"{base}/_staging-{uuid.uuid4().hex}"

    def stage(name: str, df: DataFrame) -> DataFrame:
        write_table(df, f"{staging}/{name}")
        return spark.read.schema(df.schema).parquet(f"{staging}/{name}")

    records = raw(spark, data_dir)
    fact = stage("fact_purchase", fact_rows(records))
    tables = build_warehouse(records, read_table(spark, data_dir, "municipalities"), read_table(spark, data_dir, "states"), seed, as_of, fact)
    staged = {name: fact if name == "fact_purchase" else stage(name, df) for name, df in tables.items()}
    check_warehouse(staged)
    for name in staged:
        publish_table(spark, f"{staging}/{name}", f"{base}/{name}")
    own = spark._jvm.org.apache.hadoop.fs.Path(staging)  # made above; what is left in it has been published
    own.getFileSystem(spark._jsc.hadoopConfiguration()).delete(own, True)
    return {name: f"{base}/{name}" for name in staged}


def load_warehouse(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the warehouse and return the fact table as written."""
    target = warehouse_dir or new_work_dir(spark, "warehouse")
    paths = load_warehouse_into(spark, data_dir, target)
    return spark.read.parquet(paths["fact_purchase"])


# ---------------------------------------------------------------- append


def new_dimension_keys(raw_df: DataFrame, dim_customer: DataFrame, dim_place: DataFrame, dim_carrier: DataFrame) -> DataFrame:
    """Candidate keys of a raw batch that the dimensions do not hold yet."""
    r = apply_null_tokens(raw_df)
    parts = [
        ("customer", distinct_values(r, ["customer_id"], "key_id"), dim_customer.select(F.col("customer_id").alias("key_id"))),
        ("place", distinct_values(r, PLACE_COLUMNS, "key_id"), dim_place.select(F.col("place_id").alias("key_id"))),
        ("carrier", distinct_values(r, CARRIER_COLUMNS, "key_id"), dim_carrier.select(F.col("carrier_id").alias("key_id"))),
    ]
    out = [
        cand.join(have, on="key_id", how="left_anti").select(F.lit(dim).alias("dimension"), "key_id")
        for dim, cand, have in parts
    ]
    return reduce(DataFrame.unionByName, out)


def append_purchase_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_dimension_keys(
        raw(spark, data_dir),
        read_table(spark, data_dir, "dim_customer", ["customer_id"]),
        read_table(spark, data_dir, "dim_place", ["place_id"]),
        read_table(spark, data_dir, "dim_carrier", ["carrier_id"]),
    )


def append_batch(
    spark: SparkSession, batch: DataFrame, warehouse_dir: str, municipalities: DataFrame, states: DataFrame,
    seed=DEFAULT_SEED, as_of=DEFAULT_AS_OF,
) -> dict[str, int]:
    """Append a raw batch to a written warehouse; reruns and restarts add nothing twice.

    Dimension rows are appended before fact rows, and each append skips keys
    the table already holds, so a job stopped half-way is completed by
    running it again. Returns the rows appended per table.
    """
    from farebox.sources.sinks import append_table

    base = warehouse_dir.rstrip("/")
    existing = {t: spark.read.parquet(f"{base}/{t}") for t in ("dim_customer", "dim_place", "dim_carrier", "fact_purchase")}
    fact = fact_rows(batch)
    new_keys = new_dimension_keys(batch, existing["dim_customer"], existing["dim_place"], existing["dim_carrier"])
    kept_keys = {
        "customer": distinct_values(fact, ["customer_id"], "key_id"),
        "place": distinct_values(fact, PLACE_COLUMNS, "key_id"),
        "carrier": distinct_values(fact, CARRIER_COLUMNS, "key_id"),
    }
    counts = {}
    for dim, table, build in (
        ("customer", "dim_customer", lambda k: customer_attributes(k, as_of, seed, "key_id")),
        ("place", "dim_place", lambda k: place_attributes(k, municipalities, states, seed, "key_id")),
        ("carrier", "dim_carrier", lambda k: carrier_attributes(k, seed, "key_id")),
    ):
        keys = new_keys.where(F.col("dimension") == dim).select("key_id").join(kept_keys[dim], on="key_id", how="left_semi")
        rows = build(keys)
        counts[table] = append_table(rows.select(*existing[table].columns), f"{base}/{table}")
    fresh = fact.join(existing["fact_purchase"].select("purchase_id"), on="purchase_id", how="left_anti")
    counts["fact_purchase"] = append_table(fresh.select(*existing["fact_purchase"].columns), f"{base}/fact_purchase")
    return counts


def tier_refresh_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose tier changed, per snapshot of the customer dimension.

    Each snapshot is compared with the latest earlier one that holds the
    customer, so missing days hide no change. Of repeated rows in a snapshot
    the greatest tier counts.
    """
    daily = read_table(spark, data_dir, "customer_tier_snapshots").groupBy("customer_id", "snapshot_date").agg(F.max("tier_id").alias("new_tier_id"))
    before = F.lag(F.struct("new_tier_id")).over(Window.partitionBy("customer_id").orderBy("snapshot_date"))
    compared = daily.withColumn("before", before).where(F.col("before").isNotNull())
    return compared.where(~F.col("before.new_tier_id").eqNullSafe(F.col("new_tier_id"))).select(
        "snapshot_date", "customer_id", F.col("before.new_tier_id").alias("old_tier_id"), "new_tier_id"
    )
