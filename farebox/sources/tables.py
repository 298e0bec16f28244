"""Typed access to the input tables by column name.

Each table has an explicit schema. Readers select the named columns only, so
Parquet scans prune everything else, and a missing table or column stops the
job with a clear message instead of yielding nulls.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, I, D, DT, TS = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.DateType(),
    T.TimestampNTZType(),
)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_PURCHASES = _schema(
    ("order_id", S), ("customer_id", S), ("purchase_date", S), ("purchase_time", S),
    ("out_origin_id", S), ("out_dest_id", S), ("ret_origin_id", S), ("ret_dest_id", S),
    ("out_carrier_id", S), ("ret_carrier_id", S), ("amount", D), ("tickets", I), ("loaded_at", TS),
)
TRAVEL_EXPORT = _schema(
    ("purchase_id", S), ("customer_id", S), ("email", S), ("purchase_date", S), ("purchase_time", S),
    ("amount", S), ("tickets", S), ("gender", S), ("tier_name", S), ("signup_date", S),
    ("out_origin_city", S), ("out_dest_city", S), ("out_origin_state", S), ("out_dest_state", S),
    ("out_origin_region", S), ("out_dest_region", S), ("ret_origin_state", S), ("ret_dest_state", S),
)
DIM_CUSTOMER = _schema(
    ("customer_id", S), ("name", S), ("email", S), ("signup_date", DT), ("birth_date", DT),
    ("gender", S), ("phone", S), ("tier_id", I),
)
DIM_PLACE = _schema(("place_id", S), ("name", S), ("city", S), ("state", S), ("region", S))
DIM_CARRIER = _schema(("carrier_id", S), ("name", S))
DIM_TIER = _schema(("tier_id", I), ("tier_name", S), ("description", S))
STATES = _schema(("state_id", L), ("state", S))
MUNICIPALITIES = _schema(("city", S), ("state_id", L))
CALENDAR_EVENTS = _schema(("event_name", S), ("event_date", S), ("event_city", S), ("event_state", S))
ORDERS = _schema(
    ("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S), ("o_totalprice", D),
    ("o_orderdate", TS), ("o_orderpriority", S),
)

CUSTOMER_TIER_SNAPSHOTS = _schema(("snapshot_date", DT), ("customer_id", S), ("tier_id", I))

SCHEMAS = {
    "customer_tier_snapshots": CUSTOMER_TIER_SNAPSHOTS,
    "raw_purchases": RAW_PURCHASES,
    "travel_export": TRAVEL_EXPORT,
    "dim_customer": DIM_CUSTOMER,
    "dim_place": DIM_PLACE,
    "dim_carrier": DIM_CARRIER,
    "dim_tier": DIM_TIER,
    "states": STATES,
    "municipalities": MUNICIPALITIES,
    "calendar_events": CALENDAR_EVENTS,
    "orders": ORDERS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, columns=None, source: str = "input") -> DataFrame:
    """Select the schema's columns by name and cast them to its types; missing ones are fatal."""
    wanted = [f for f in schema.fields if columns is None or f.name in columns]
    present = set(df.columns)
    missing = [f.name for f in wanted if f.name not in present]
    if missing:
        raise ValueError(f"{source} lacks required column(s): {', '.join(missing)}")
    # A column that has its type already stays as it is: an alias of it would keep Spark from seeing that two branches are alike.
    return df.select(*[f.name if df.schema[f.name].dataType == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name) for f in wanted])


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema: ``<name>.parquet``, or ``<name>.csv`` where only that exists."""
    path = table_path(data_dir, name)
    try:
        df = spark.read.parquet(path)
    except Exception as exc:
        try:
            return read_csv_columns(spark, f"{data_dir}/{name}.csv", SCHEMAS[name], columns)
        except AnalysisException:
            pass
        raise FileNotFoundError(f"cannot read table {name!r} at {path}: {exc}") from exc
    return conform(df, SCHEMAS[name], columns, source=name)


def read_csv_columns(spark: SparkSession, path: str, schema: T.StructType, columns=None) -> DataFrame:
    """Read a header CSV as text and bind columns by name, not by position; quoted texts may hold line breaks."""
    df = spark.read.csv(path, header=True, escape='"', inferSchema=False, multiLine=True)
    return conform(df, schema, columns, source=path)
