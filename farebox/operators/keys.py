"""Dimension keys from the raw records, and reproducible purchase keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies of one record beyond this many are numbered in chunks spread over tasks.
COPY_CHUNK = 100_000


def distinct_values(df: DataFrame, columns, name: str) -> DataFrame:
    """Distinct non-null values found in any of ``columns``, in one scan."""
    cols = list(columns)
    if len(cols) == 1:
        out = df.select(F.col(cols[0]).alias(name))
    else:
        out = df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias(name))
    return out.where(F.col(name).isNotNull()).distinct()


def record_key(columns, occurrence) -> F.Column:
    """64-character SHA-256 of a record's full content and its occurrence number.

    JSON of the struct keeps field names, so null and empty values stay
    distinct and the encoding is injective.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns], occurrence.alias("__occurrence"))), 256)


def number_copies(df: DataFrame, columns=None) -> DataFrame:
    """Every row with ``__occurrence`` 0..k-1 among the k rows identical in ``columns``.

    Identical rows are counted by a map-side combined aggregate and then
    regenerated, so a record with very many copies is neither sorted nor
    held by one task: copies are expanded in chunks of ``COPY_CHUNK`` that
    are spread over the cluster. The output is the same multiset of rows.
    """
    cols = list(columns or df.columns)
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__k"))
    small = counted.where(F.col("__k") <= COPY_CHUNK).withColumn(
        "__occurrence", F.explode(F.sequence(F.lit(0), (F.col("__k") - 1).cast("int")))
    )
    big = (
        counted.where(F.col("__k") > COPY_CHUNK)
        .withColumn("__chunk", F.explode(F.sequence(F.lit(0), ((F.col("__k") - 1) / COPY_CHUNK).cast("int"))))
        .repartition("__chunk", *cols)
        .withColumn(
            "__occurrence",
            F.explode(
                F.sequence(
                    (F.col("__chunk") * COPY_CHUNK).cast("int"),
                    F.least(F.col("__k"), (F.col("__chunk") + 1) * COPY_CHUNK).cast("int") - 1,
                )
            ),
        )
        .drop("__chunk")
    )
    return small.unionByName(big).drop("__k")


def with_purchase_keys(raw: DataFrame, columns=None) -> DataFrame:
    """Raw rows (same multiset) with a unique, rerun-stable 64-character ``purchase_id``."""
    cols = list(columns or raw.columns)
    numbered = number_copies(raw, cols)
    return numbered.withColumn("purchase_id", record_key(cols, F.col("__occurrence"))).drop("__occurrence")
