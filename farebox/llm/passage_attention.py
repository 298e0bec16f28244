"""Quality scores of whole texts by attention over their passages.

A text is a bag of passages, and only the text has a label. Every passage is encoded, a gated attention layer
learns from the labels which passages decide, and the attention-weighted mean of the encodings is scored. So
one junk passage in a long clean text is seen, whatever its place.

Passages are 64 words. Their features are shares of byte-class pairs (letters, capitals, digits, symbols, …)
and of repeated words, which hold in any language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.samples import labelled_sample
from farebox.llm.textbatch import find_words, mix, text_udf
from farebox.session import checkpoint_root

PASSAGE_WORDS = 64
#: Labelled documents to learn from, at most.
SAMPLE_ROWS = 4000
#: Passages that these documents have together, at most (200 MB of features); long documents leave room for fewer of them.
SAMPLE_PASSAGES = 400_000
_CLASSES = np.full(256, 9, np.uint8)
for _code, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), (32, 9, 11, 12, 13), (10,), b".,;:", b"!?", b"'\"()-", b"#*$%&|<>")):
    _CLASSES[list(_bytes)] = _code
_CLASSES[0x80:] = 10
_PAIRS = 11 * 11
N_FEATURES = _PAIRS + 4


def passage_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the text of each. A text without words has no passage."""
    words = find_words(data, offsets)
    if not len(words.start):
        return np.zeros((0, N_FEATURES), np.float32), np.zeros(0, np.int64)
    first_word = np.searchsorted(words.text, np.arange(len(offsets) - 1))
    place = np.arange(len(words.text)) - first_word[words.text]
    first = np.flatnonzero(place % PASSAGE_WORDS == 0)
    passage = np.repeat(np.arange(len(first)), np.diff(first, append=len(place)))
    n_words = np.bincount(passage)
    begin, end = words.start[first], words.end[np.append(first[1:], len(place)) - 1]

    edge = np.zeros(len(data) + 1, np.int32)
    edge[begin] += 1
    edge[end] -= 1
    inside = np.flatnonzero(np.cumsum(edge)[:-1])
    of_byte = np.repeat(np.arange(len(first)), end - begin)
    kind = _CLASSES[data[inside]].astype(np.int64)
    pairs = np.bincount(of_byte[1:] * _PAIRS + kind[:-1] * 11 + kind[1:], minlength=len(first) * _PAIRS).reshape(-1, _PAIRS)

    key = mix(words.hash ^ passage.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    distinct = np.bincount(passage[np.unique(key, return_index=True)[1]], minlength=len(first))
    twice = np.bincount(passage[1:][(words.hash[1:] == words.hash[:-1]) & (passage[1:] == passage[:-1])], minlength=len(first))
    more = np.column_stack([distinct / n_words, twice / n_words, n_words / PASSAGE_WORDS, np.log1p((end - begin) / n_words)])
    return np.hstack([np.sqrt(pairs / np.maximum(end - begin, 1)[:, None]), more]).astype(np.float32), words.text[first]


@dataclass
class PassageModel:
    """Encoder (w, b), gated attention (v, u, a) and scoring layer (c, d) over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    layers: dict[str, np.ndarray]

    def score(self, features: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
        """Probability of label 1 per text; a text without passages counts as one with average features."""
        out = np.full(n_texts, _sigmoid(np.tanh(self.layers["b"]) @ self.layers["c"] + self.layers["d"][0]))
        if len(text):
            first = np.flatnonzero(np.diff(text, prepend=-1))
            out[text[first]] = _forward(self.layers, (features - self.mean) / self.scale, first, len(text))["p"]
        return out


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _forward(m: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray, n: int) -> dict[str, np.ndarray]:
    counts = np.diff(first, append=n)
    h = np.tanh(x @ m["w"] + m["b"])
    t, s = np.tanh(h @ m["v"]), _sigmoid(h @ m["u"])
    e = (t * s) @ m["a"]
    e = np.exp(e - np.repeat(np.maximum.reduceat(e, first), counts))
    att = e / np.repeat(np.add.reduceat(e, first), counts)
    z = np.add.reduceat(h * att[:, None], first)
    return {"h": h, "t": t, "s": s, "att": att, "z": z, "counts": counts, "p": _sigmoid(z @ m["c"] + m["d"][0])}


def _gradients(m: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    f = _forward(m, x, first, len(x))
    h, t, s, att, counts = (f[k] for k in ("h", "t", "s", "att", "counts"))
    dlogit = (f["p"] - y) / len(y)
    dz = np.repeat(dlogit, counts)[:, None] * m["c"]
    datt = (dz * h).sum(1)
    de = att * (datt - np.repeat(np.add.reduceat(att * datt, first), counts))
    dt, ds = de[:, None] * m["a"] * s * (1 - t * t), de[:, None] * m["a"] * t * s * (1 - s)
    dh = (dz * att[:, None] + dt @ m["v"].T + ds @ m["u"].T) * (1 - h * h)
    return {"w": x.T @ dh, "b": dh.sum(0), "v": h.T @ dt, "u": h.T @ ds, "a": (t * s).T @ de, "c": f["z"].T @ dlogit, "d": np.array([dlogit.sum()])}


def fit_passage_model(features: np.ndarray, text: np.ndarray, labels: np.ndarray, width: int = 16, steps: int = 200, rate: float = 0.01, decay: float = 1e-4, seed: int = 7) -> PassageModel:
    """Fit all layers together by Adam on the log loss of the texts. ``text`` ascends and indexes ``labels``."""
    draw = np.random.default_rng(seed)
    shape = {"w": (N_FEATURES, width), "b": width, "v": (width, width), "u": (width, width), "a": width, "c": width, "d": 1}
    m = {k: (draw.normal(0, 0.1, n) if k not in "bd" else np.zeros(n)).astype(np.float32) for k, n in shape.items()}
    if not len(text):
        return PassageModel(np.zeros(N_FEATURES, np.float32), np.ones(N_FEATURES, np.float32), m)
    mean, scale = features.mean(0), features.std(0) + 0.01
    x, first = (features - mean) / scale, np.flatnonzero(np.diff(text, prepend=-1))
    y = labels[text[first]]
    g1, g2 = ({k: np.zeros_like(v) for k, v in m.items()} for _ in range(2))
    for step in range(1, steps + 1):
        for k, g in _gradients(m, x, first, y).items():
            g = g + decay * m[k]
            g1[k] += 0.1 * (g - g1[k])
            g2[k] += 0.001 * (g * g - g2[k])
            m[k] = (m[k] - rate * (g1[k] / (1 - 0.9**step)) / (np.sqrt(g2[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return PassageModel(mean, scale, m)


def _features_of_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    features, text = passage_features(data, offsets)
    ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(offsets) - 1)) * N_FEATURES]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(features.ravel()))


def fit_quality(sample: DataFrame, max_passages: int = SAMPLE_PASSAGES) -> PassageModel:
    """Fit on a bounded sample with the columns ``text`` and ``label``; the driver reads its passage features.

    Texts are taken in a random order until they have ``max_passages`` passages together. A text with more than a
    hundredth of these is not learned from, so that a few very long ones never stand for all. Every text is scored whole.
    """
    checkpoint_root(sample.sparkSession)
    x = text_udf(_features_of_texts, "array<float>")("text")
    rows = sample.select(F.xxhash64("text").alias("place"), "label", x.alias("x")).withColumn("passages", F.size("x") / N_FEATURES).checkpoint()
    rows = rows.where(F.col("passages") <= max_passages / 100)
    sizes = rows.select("place", "passages").toPandas().sort_values("place")  # two numbers for each text of the sample
    beyond = sizes["place"][sizes["passages"].cumsum() > max_passages]
    if len(beyond):
        rows = rows.where(F.col("place") < int(beyond.iloc[0]))
    rows = rows.select("x", "label").toArrow()
    bags = sorted(zip((x.values.to_numpy() for x in rows["x"]), rows["label"].to_pylist(), strict=True), key=lambda b: (b[1], len(b[0]), b[0].tobytes()))
    features = np.concatenate([b[0] for b in bags] or [np.zeros(0, np.float32)]).reshape(-1, N_FEATURES)
    text = np.repeat(np.arange(len(bags)), [len(b[0]) // N_FEATURES for b in bags])
    return fit_passage_model(features, text, np.array([b[1] for b in bags], np.float32))


def score_quality(model: PassageModel, text: str | Column = "text") -> Column:
    """Column with the probability of label 1 for each text, null and empty ones included."""

    def score(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        features, of = passage_features(data, offsets)
        return pa.array(model.score(features, of, len(offsets) - 1).astype(np.float64))

    return text_udf(score, "double")(text)


def train_quality(spark, data_dir: str, allowed: Column | None = None, limit: int = SAMPLE_ROWS) -> PassageModel:
    """Fit on the labelled documents of a data folder, on at most ``limit`` of them."""
    read = lambda table: spark.read.parquet(f"{data_dir}/{table}.parquet")
    return fit_quality(labelled_sample(read("documents"), read("labels"), "quality", limit, allowed))


def classify_quality(spark, data_dir: str) -> DataFrame:
    """Quality score of every document. A third of the ids, by checksum, is held out: their labels are not used."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_quality(spark, data_dir, ~held_out)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return documents.select("doc_id", held_out.alias("held_out"), score_quality(model).alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
