"""Toxicity scores from a logistic regression over hashed word n-grams and skip-grams.

The model is fitted by FTRL-proximal: each weight has a learning rate of its own, and an L1 penalty keeps
rare and useless weights at exactly zero, so the fitted model is a short list of slots and weights that is
cheap to send to every task, whatever the size of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.samples import labelled_sample
from farebox.llm.textbatch import find_words, mix, span_hashes, text_udf

SLOTS = 1 << 20
STEM_BYTES = 4
#: Labelled documents to learn from, at most.
SAMPLE_ROWS = 6000
_GRAMS = (np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB))
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def lower_case(data: np.ndarray) -> np.ndarray:
    """ASCII and Latin-1 capitals in lower case; other letters stay as they are."""
    out = data.copy()
    out[(data >= 0x41) & (data <= 0x5A)] += 0x20
    accented = np.zeros(len(data), bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    out[accented] += 0x20
    return out


def gram_slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slot and text of every word, word stem, word pair and pair with one word between; and the words per text.

    A stem is the first ``STEM_BYTES`` bytes of a word, so that all inflections of an insult share a weight.
    """
    data = lower_case(data)
    words = find_words(data, offsets, _LETTERS)
    stems = span_hashes(data, words.start, np.minimum(words.end, words.start + STEM_BYTES))
    slots, texts = [words.hash, mix(stems)], [words.text, words.text]
    for apart, factor in enumerate(_GRAMS, start=1):
        same = np.flatnonzero(words.text[:-apart] == words.text[apart:])
        slots.append(mix(words.hash[same] * factor + words.hash[same + apart]))
        texts.append(words.text[same])
    return (np.concatenate(slots) % np.uint64(SLOTS)).astype(np.int32), np.concatenate(texts), np.bincount(words.text, minlength=len(offsets) - 1)


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by slot. An occurrence counts 1 / sqrt(words in the text)."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float


def fit_ftrl(examples: list[tuple[np.ndarray, np.ndarray, int, float]], epochs: int = 3, alpha: float = 3.0, beta: float = 1.0, l1: float = 0.5, l2: float = 0.1, seed: int = 7) -> ToxicityModel:
    """Fit on ``(slots and how often each occurs, words in the text, label)``."""
    z, n = np.zeros(SLOTS), np.zeros(SLOTS)
    bias_z = bias_n = 0.0
    rows = []
    for at, count, n_words, label in examples:
        rows.append((at, count / np.sqrt(max(n_words, 1)), label))
    order = np.random.default_rng(seed)
    bias = 0.0
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            at, x, label = rows[k]
            w = _weights(z[at], n[at], alpha, beta, l1, l2)
            bias = -bias_z / ((beta + np.sqrt(bias_n)) / alpha)
            error = 1 / (1 + np.exp(-np.clip(w @ x + bias, -35, 35))) - label
            g = error * x
            step = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha
            z[at] += g - step * w
            n[at] += g * g
            bias_z += error - (np.sqrt(bias_n + error**2) - np.sqrt(bias_n)) / alpha * bias
            bias_n += error**2
    kept = np.flatnonzero(np.abs(z) > l1)
    return ToxicityModel(kept.astype(np.int32), _weights(z[kept], n[kept], alpha, beta, l1, l2).astype(np.float32), float(bias))


def _weights(z: np.ndarray, n: np.ndarray, alpha: float, beta: float, l1: float, l2: float) -> np.ndarray:
    return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(n)) / alpha + l2)


def _grams_of_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    slots, texts, n_words = gram_slots(data, offsets)
    distinct, counts = np.unique(texts * SLOTS + slots, return_counts=True)
    ends = np.searchsorted(distinct, np.arange(len(offsets)) * SLOTS).astype(np.int32)
    lists = [pa.ListArray.from_arrays(ends, x.astype(np.int32)) for x in (distinct % SLOTS, counts)]
    return pa.StructArray.from_arrays([*lists, pa.array(n_words.astype(np.int64))], names=["slots", "counts", "n_words"])


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample with the columns ``text`` and ``label``; the driver reads the distinct
    slots of each text's n-grams with their counts, at most ``SLOTS`` for a text of any length.

    The rows are put in an order of their own first, so the same sample gives the same model. An empty sample
    gives a model that scores every text 0.5.
    """
    grams = text_udf(_grams_of_texts, "struct<slots:array<int>,counts:array<int>,n_words:bigint>")("text")
    rows = sample.select(grams.alias("grams"), F.col("label").cast("double").alias("label")).select("grams.*", "label").toArrow()
    columns = (rows["slots"], rows["counts"], rows["n_words"].to_pylist(), rows["label"].to_pylist())
    examples = [(x.values.to_numpy(), c.values.to_numpy(), n, y) for x, c, n, y in zip(*columns, strict=True)]
    return fit_ftrl(sorted(examples, key=lambda e: (e[3], e[2], e[0].tobytes(), e[1].tobytes())))


def score_toxicity(model: ToxicityModel, text: str | Column = "text") -> Column:
    """Column with the probability that a text is toxic; a null or empty text gets the model's base rate."""
    dense: dict[int, np.ndarray] = {}

    def score(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        if not dense:  # filled once per worker; only the non-zero weights are sent
            dense[0] = np.zeros(SLOTS, np.float32)
            dense[0][model.slots] = model.weights
        slots, texts, n_words = gram_slots(data, offsets)
        total = np.bincount(texts, weights=dense[0][slots], minlength=len(offsets) - 1)
        return pa.array(1 / (1 + np.exp(-np.clip(total / np.sqrt(np.maximum(n_words, 1)) + model.bias, -35, 35))))

    return text_udf(score, "double")(text)


def classify_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity score of every document. A quarter of the ids, by checksum, is held out: their labels are not used."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    read = lambda table: spark.read.parquet(f"{data_dir}/{table}.parquet")
    model = fit_toxicity(labelled_sample(read("documents"), read("labels"), "toxic", SAMPLE_ROWS, ~held_out))
    return read("documents").select("doc_id", held_out.alias("held_out"), score_toxicity(model).alias("score")).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
