"""Table integrity checks: primary keys, references and column limits.

Plain Parquet tables enforce no keys, so the warehouse checks them as jobs
that return the violating rows; an empty result means the table is clean.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Warehouse column limits in characters, per table: (key column, {column: limit}).
COLUMN_LIMITS = {
    "dim_customer": ("customer_id", {"name": 150, "email": 150, "gender": 20, "phone": 20}),
    "dim_place": ("place_id", {"name": 200, "city": 150, "state": 2, "region": 20}),
    "dim_carrier": ("carrier_id", {"name": 200}),
}


def key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """(table_name, key_value, occurrences) for null keys (one row) and repeated keys."""
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
    bad = counts.where(F.col("key_value").isNull() | (F.col("occurrences") > 1))
    return bad.select(F.lit(table).alias("table_name"), F.col("key_value").cast("string"), "occurrences")


def missing_references(
    child: DataFrame, row_key: str, columns, parent: DataFrame, parent_key: str, table: str
) -> DataFrame:
    """(table_name, row_key, column_name, key_value) for non-null references without a parent row."""
    cols = list(columns)
    refs = child.select(F.col(row_key).alias("row_key"), *cols).unpivot(["row_key"], cols, "column_name", "key_value")
    refs = refs.where(F.col("key_value").isNotNull())
    keys = parent.select(F.col(parent_key).alias("key_value")).where(F.col("key_value").isNotNull()).distinct()
    orphans = refs.join(keys, on="key_value", how="left_anti")
    return orphans.select(F.lit(table).alias("table_name"), "row_key", "column_name", "key_value")


def limit_violations(df: DataFrame, table: str, key: str, limits: dict[str, int]) -> DataFrame:
    """(table_name, row_key, column_name, length) for values longer than their limit."""
    parts = []
    for col, n in limits.items():
        ln = F.length(F.col(col))
        parts.append(
            df.where(ln > n).select(
                F.lit(table).alias("table_name"),
                F.col(key).cast("string").alias("row_key"),
                F.lit(col).alias("column_name"),
                ln.cast("int").alias("length"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def value_not_in(df: DataFrame, table: str, key: str, column: str, allowed) -> DataFrame:
    """Rows whose non-null ``column`` is outside ``allowed``, reported as text."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(allowed)))
    return bad.select(
        F.lit(table).alias("table_name"),
        F.col(key).cast("string").alias("row_key"),
        F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("key_value"),
    )
