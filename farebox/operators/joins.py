"""Join helpers with explicit size checks on broadcast sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this many rows are shipped to every task.
BROADCAST_ROW_LIMIT = 200_000
# Larger lookup tables are joined by key, with each key spread over this many tasks.
BROADCAST_BYTES = 32 << 20
SALTS = 32


def checked_broadcast(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(small)`` when it has at most ``limit`` rows, else ``small`` unchanged.

    The count is one cheap job; beyond the limit the join falls back to a
    shuffle join, where adaptive execution still splits skewed keys.
    """
    n = small.limit(limit + 1).count()
    return F.broadcast(small) if n <= limit else small



def lookup_join(rows: DataFrame, lookup: DataFrame, key: str, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Left join of a written ``lookup`` with one row per ``key``, a text column, however the rows spread over the keys.

    Up to ``limit`` bytes the lookup goes to every task and no row moves. A larger one is repeated ``SALTS`` times and
    the rows of each key are dealt over as many tasks, so a key with a third of all rows does not land in one.
    """
    size = lookup.agg(F.sum(F.octet_length(key) + 16 * len(lookup.columns))).first()[0] or 0
    if size <= limit:
        return rows.join(F.broadcast(lookup), on=key, how="left")
    salted = lookup.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dealt = rows.withColumn("__salt", F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)).cast("int"))
    return dealt.join(salted, on=[key, "__salt"], how="left").drop("__salt")
