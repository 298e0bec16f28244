"""The corpus pipeline: from raw documents to the token ids of a weighted, deduplicated training mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.bpe import encode_texts, vocabulary_path
from farebox.llm.jaccard_join import keep_one_per_class
from farebox.llm.mixing import training_mix
from farebox.llm.passage_attention import score_quality, train_quality
from farebox.llm.quality_rules import apply_quality_rules
from farebox.session import new_work_dir


def drop_rejected(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return apply_quality_rules(docs).where("kept").select("row.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the passage model, fitted on the labelled documents, takes for good ones."""
    model = train_quality(spark, sf_dir)
    rows = docs.select(F.struct("*").alias("row"), score_quality(model).alias("score"))
    return rows.where("score >= 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return keep_one_per_class(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the training mix holds them; a document of a scarce source can occur several times."""
    return training_mix(docs).where("copies > 0").select(F.explode(F.sequence(F.lit(1), "copies")), "row").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return docs.select("doc_id", "lang", "source", encode_texts(vocabulary_path()).alias("ids")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality rules", drop_rejected),
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents in ``sf_dir``; each stage's result is written and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
