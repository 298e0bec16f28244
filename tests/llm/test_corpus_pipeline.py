"""The corpus pipeline, stage by stage, over documents made up for the test."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from farebox.llm.bpe import vocabulary_path

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
WORDS = [a + b for a in ("mar", "tel", "sol", "ven", "cor", "lim", "pas", "rud") for b in ("a", "o", "en", "ist", "ura", "ely", "ong", "ant")]
# The last three columns have names that the stages use inside.
COLUMNS = "doc_id long, text string, lang string, source string, row string, kept boolean, score double"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """300 clean texts, 60 of junk, repeats and near copies of clean ones, and texts that are null or empty."""
    draw = np.random.default_rng(11)
    path = str(tmp_path_factory.mktemp("corpus"))
    clean = [" ".join(draw.choice(WORDS, 80)) for _ in range(300)]
    junk = [" ".join(w + "$#" for w in draw.choice(WORDS, 80)) for _ in range(60)]
    copies = [clean[0], clean[0], clean[1] + " end", clean[2] + " end"]
    texts = clean + junk + copies + [None, "", " \n"]
    rows = [(k, t, "en" if k % 3 else None, f"src{k % 2}" if k % 5 else None, "mine", False, 0.0) for k, t in enumerate(texts)]
    spark.createDataFrame(rows + rows[5:7], COLUMNS).write.parquet(f"{path}/documents.parquet")
    labels = [(k, int(k < 300), 0) for k in range(360) if k % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_decides_as_it_should(spark, folder):
    documents = docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda df: sorted(r.doc_id for r in df.select("doc_id").collect())
    clean = [*range(300), 5, 6, *range(360, 364)]
    after = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        after[name] = docs
        if name != "token ids":
            assert docs.columns == documents.columns
    assert ids(after["quality rules"]) == ids(after["quality classifier"]) == sorted(clean)
    assert ids(after["near duplicates"]) == list(range(300))
    mixed, encoded = ids(after["source mix"]), after["token ids"].collect()
    assert 200 < len(set(mixed)) <= 300 and sorted(r.doc_id for r in encoded) == mixed
    texts = {r.doc_id: r.text for r in documents.select("doc_id", "text").collect()}
    plain = Tokenizer.from_file(vocabulary_path())
    assert all(r.ids == plain.encode(texts[r.doc_id], add_special_tokens=False).ids and r.n_tokens == len(r.ids) for r in encoded)


def test_no_documents(spark, folder, tmp_path):
    none = str(tmp_path)
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{none}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{none}/labels.parquet")
    assert corpus_pipeline.run(spark, none).count() == 0
