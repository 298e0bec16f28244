"""Lookup joins give the same rows whether the lookup is sent to all tasks or joined by key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farebox.operators.joins import SALTS, lookup_join


@pytest.mark.parametrize("limit", [1 << 20, 0])
def test_lookup_join(spark, limit):
    rows = spark.range(0, 900, numPartitions=6).withColumn("city", F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 2 == 0, F.col("id").cast("string")))
    lookup = spark.createDataFrame([("hot", 1.0), ("12", 2.0), ("absent", 3.0)], "city string, mean double")
    joined = lookup_join(rows, lookup, "city", limit)
    assert sorted(joined.columns) == ["city", "id", "mean"]
    assert {(r.id, r["mean"]) for r in joined.collect()} == {(k, 1.0 if k % 3 else 2.0 if k == 12 else None) for k in range(900)}
    assert joined.count() == 900


def test_a_hot_key_is_dealt_over_many_tasks(spark):
    rows = spark.range(0, 3200, numPartitions=4).withColumn("city", F.lit("hot"))
    lookup = spark.createDataFrame([("hot", 1.0)], "city string, mean double")
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        sizes = [r["count"] for r in lookup_join(rows, lookup, "city", 0).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert max(sizes) <= 3200 / SALTS * 5
