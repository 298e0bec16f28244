"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from farebox.llm import spelling


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:k] + a[k + 1 :] == b for k in range(len(a)))


def plain_variants(rows, slip):
    counts = Counter()
    for key, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
            h = crc32(f"{key}:{word}".encode())
            counts[word[: h % len(word)] + word[h % len(word) + 1 :] if h % slip == 0 else word] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    forms, near = {}, {w: [v for v in counts if one_edit(w, v)] for w in counts}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 5 * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (forms[w], root, counts[w], len(near[w]), counts[forms[w]] if forms[w] else None)
    return out


def some_texts():
    draw = np.random.default_rng(3)
    words = ["lettering", "letterings", "letreing", "Éàéíóú", "éàéíóú", "straße", "STRASSE", "übermäßig", "aaaaaaaa", "aaaaaaaaa", "abababab", "babababa", "x" * 700, "x" * 701, "kürz"]
    weights = 1.4 ** -np.arange(len(words))
    texts = [" ".join(draw.choice(words, 300, p=weights / weights.sum())) for _ in range(60)]
    return list(enumerate([*texts, texts[0], None, "", "1234 日本語 ×÷Ærøskøbing-Ærøskøbing.Ærøskøbing Ærøskøbing Ærøskøbing ¿Ærøskøbing"]))


@pytest.mark.parametrize(("chunk_words", "counted"), [(2048, 300_000), (2, 3)])
def test_equals_comparison_of_all_words(spark, monkeypatch, chunk_words, counted):
    monkeypatch.setattr(spelling, "COUNTED_WORDS", counted)
    monkeypatch.setattr(spelling.near_words, "__defaults__", (chunk_words,))
    rows = some_texts()
    table = spark.createDataFrame([(k, t, "clashing name") for k, t in rows], "doc_id long, text string, word string").repartition(4)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(table, slip=7).collect()}
    assert got == plain_variants(rows, 7)
    assert sum(x[0] is not None for x in got.values()) > 10


def test_near_pairs_equal_plain_comparison():
    draw = np.random.default_rng(4)
    words = sorted({"".join(draw.choice(list("abé"), n)) for n in draw.integers(1, 7, 400)})
    keys, steps = dict(zip(words, spelling.block_keys(pa.array(words)).tolist(), strict=True)), spelling.neighbour_steps()
    i, j = spelling.near_pairs(pa.array(words), pa.array(words))
    assert {(words[a], words[b]) for a, b in zip(i, j, strict=True)} == {(a, b) for a in words for b in words if one_edit(a, b)}
    assert all((keys[words[b]] - keys[words[a]] in steps) + (keys[words[a]] - keys[words[b]] in steps) == 1 + (keys[words[a]] == keys[words[b]]) for a, b in zip(i, j, strict=True))


def test_no_documents(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).collect() == []
