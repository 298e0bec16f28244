"""Bounded, reproducible samples of labelled texts for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, limit: int, allowed: Column | None = None, seed: int = 7) -> DataFrame:
    """At most ``limit`` rows ``text, label`` (0 or 1), drawn by a hash of ``doc_id``.

    ``allowed`` restricts the ids that may be learned from. A document that is labelled twice counts once,
    with its lower label; of several texts under one id the first in text order counts. Null texts are empty.
    """
    usable = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    if allowed is not None:
        usable = usable.where(allowed)
    chosen = (
        usable.groupBy("doc_id").agg(F.min(label).alias("label"))
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(limit)
    )
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return (
        texts.join(F.broadcast(chosen), "doc_id")  # at most ``limit`` short rows
        .groupBy("doc_id").agg(F.min("text").alias("text"), F.min("label").alias("label"))
        .select("text", "label")
    )
