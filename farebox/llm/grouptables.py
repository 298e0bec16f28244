"""Joining a table of groups (languages, sources, budgets) to many rows, however the rows spread over the groups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 32 << 20
SALTS = 32


def join_group_table(rows: DataFrame, groups: DataFrame, keys: list[str], salts: int = SALTS) -> DataFrame:
    """Left join of ``groups`` (one row per ``keys``) to ``rows``; null keys match null keys.

    The group table is written first and its size measured. Up to ``BROADCAST_BYTES`` it goes to every task and
    the rows stay where they are. A larger one is joined by key, with each group spread over ``salts`` tasks, so
    that a group with a third of all rows does not land in one; groups of a few rows each need but one. Key columns of ``rows`` come back unchanged.
    """
    groups = groups.withColumnsRenamed({k: f"{k}_of_group" for k in keys}).checkpoint()
    row_bytes = 16 * len(groups.columns) + sum((F.coalesce(F.octet_length(F.col(f"{k}_of_group").cast("string")), F.lit(0)) for k in keys), F.lit(0))
    size = groups.agg(F.sum(row_bytes)).first()[0] or 0
    same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"{k}_of_group")) for k in keys))
    if size <= BROADCAST_BYTES:
        joined = rows.join(F.broadcast(groups), same, "left")
    else:
        salted = groups.withColumn("salt_of_group", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        spread = rows.withColumn("salt_of_row", F.pmod(F.monotonically_increasing_id(), F.lit(salts)).cast("int"))
        joined = spread.join(salted, same & (F.col("salt_of_row") == F.col("salt_of_group")), "left").drop("salt_of_row", "salt_of_group")
    return joined.drop(*(f"{k}_of_group" for k in keys))
