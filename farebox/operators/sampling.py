"""Reproducible sampling of distinct keys, independent of partitioning."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX_BITS = 16


def _key_hash(key: str, seed: int):
    """A 63-bit pseudo-random rank of each key, fixed by the seed."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col(key)), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def sample_keys(df: DataFrame, key: str, fraction: float = 1.0, minimum: int = 500, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, max(minimum, floor(fraction * n)))`` distinct keys, without replacement.

    Keys are ranked by a seeded hash and the smallest ranks are kept, which
    is a uniform draw whatever the partitioning. The cut-off rank comes from
    a histogram over the top hash bits (at most 2^16 rows reach the driver);
    only the keys of the one boundary bucket are sorted.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    n = keys.count()
    target = min(n, max(minimum, math.floor(fraction * n)))
    if target >= n:
        return keys
    ranked = keys.withColumn("__h", _key_hash(key, seed)).withColumn(
        "__b", F.shiftright(F.col("__h"), 60 - PREFIX_BITS)
    )
    hist = sorted((r["__b"], r["n"]) for r in ranked.groupBy("__b").agg(F.count(F.lit(1)).alias("n")).collect())
    taken, cut = 0, None
    for b, c in hist:
        if taken + c >= target:
            cut = b
            break
        taken += c
    below = ranked.where(F.col("__b") < cut)
    edge = ranked.where(F.col("__b") == cut).orderBy("__h", key).limit(target - taken)
    return below.select(key).unionByName(edge.select(key))
