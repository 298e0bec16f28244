"""Operators on single texts: rules, classifiers, chats, fingerprints and token ids, over small built rows."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import bpe, chat_format, imatch, passage_attention, quality_rules, textbatch, toxicity

WORDS = "the river runs past a quiet town where old boats rest near green hills and birds sing every long bright morning".split()
CLEAN = " ".join(WORDS)
ODD_TEXTS = [None, "", "  \n\t ", "one", "é ü\n\né ü", "x" * 50_000, "word " * 3000, CLEAN, CLEAN + "\n" + CLEAN, "A|B $5 #1 <b>", "\u00a0 a\u00a0b"]


def documents(spark, texts, **more):
    """A documents table from texts, with columns whose names the operators use inside."""
    rows = [(k, t, "en" if k % 2 else None, f"src{k % 2}", k, "mine") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words long, row string")


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_rule_counts_and_verdicts(spark):
    got = {r.doc_id: r for r in quality_rules.apply_quality_rules(documents(spark, ODD_TEXTS)).select("row.doc_id", "*").collect()}
    for k, text in enumerate(ODD_TEXTS):
        r = got[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text)
        assert not (r.base_failed and r.kept)
    assert got[7].kept and not got[6].kept


def test_limits_follow_the_source(spark):
    # Made-up texts: one source uses many symbols as a rule, the other never does.
    coded, prose = CLEAN.replace(" ", " $ "), CLEAN
    rows = [(k, coded if k % 2 else prose, "en", "code" if k % 2 else "prose") for k in range(600)] + [(900, coded, "en", "prose"), (901, coded, "en", "code")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in quality_rules.apply_quality_rules(table).select("row.doc_id", "kept").collect()}
    assert kept[901] and not kept[900] and kept[0] and kept[1]


def test_junk_does_not_set_its_own_limit(spark):
    # Made-up junk: half of one source, while the rest of the language is prose.
    junk = CLEAN.replace(" ", " $$$ ")
    rows = [(k, junk if k % 2 else CLEAN, "en", "spam") for k in range(600)] + [(k, CLEAN, "en", "prose") for k in range(600, 1800)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in quality_rules.apply_quality_rules(table).select("row.doc_id", "kept").collect()}
    assert all(kept[k] != (k < 600 and k % 2 == 1) for k in kept)


def test_small_sources_keep_their_style(spark):
    # Made-up sources of different sizes in which every text has 8 percent symbols, in a language of plain prose.
    sizes = {"tables50": 50, "tables199": 199, "tables200": 200, "prose": 2000}
    rows = [("en", source, 0.0 if source == "prose" else 0.08, 0.0, 0.0) for source, n in sizes.items() for _ in range(n)]
    table = spark.createDataFrame(rows, "lang string, source string, symbol_share double, capital_share double, dup_line_share double")
    limit = {r.source: r.symbol_share_limit for r in quality_rules.adaptive_limits(table).collect()}
    assert min(limit["tables50"], limit["tables199"], limit["tables200"]) > 0.08 > limit["prose"]
    assert abs(limit["tables199"] - limit["tables200"]) < 0.001


def test_empty_tables(spark):
    none = documents(spark, ["x"]).limit(0)
    assert quality_rules.apply_quality_rules(none).count() == 0
    model = toxicity.fit_toxicity(none.select("text", F.lit(1).alias("label")))
    assert [r[0] for r in documents(spark, ["", None, "a b"]).select(toxicity.score_toxicity(model)).collect()] == [0.5] * 3
    quality = passage_attention.fit_quality(none.select("text", F.lit(1).alias("label")))
    assert none.select(passage_attention.score_quality(quality)).count() == 0


def test_toxic_words_are_learned(spark):
    draw = np.random.default_rng(3)
    # Made-up insults, inflected: only their first letters recur.
    text = lambda bad: " ".join([*draw.choice(WORDS, 30), *(f"zorb{x}" for x in draw.choice(WORDS, 3 * bad))])
    rows = [(text(k % 4 == 0), int(k % 4 == 0)) for k in range(400)]
    table = spark.createDataFrame(rows, "text string, label int")
    model = toxicity.fit_toxicity(table.limit(300))
    scores = table.select("label", toxicity.score_toxicity(model).alias("p")).collect()
    assert np.mean([(r.p >= 0.3) == r.label for r in scores]) > 0.97
    assert len(model.slots) < 2000


def test_one_junk_passage_is_seen(spark):
    draw = np.random.default_rng(4)
    prose = lambda n: " ".join(draw.choice(WORDS, n))
    junk = lambda: " ".join(w + "$$$" for w in draw.choice(WORDS, 64))  # made-up junk
    rows = [(prose(256) if k % 2 else prose(64 * (k % 3)) + " " + junk() + " " + prose(128), k % 2) for k in range(300)]
    table = spark.createDataFrame(rows, "text string, label int")
    model = passage_attention.fit_quality(table.limit(200))
    scores = table.select("label", passage_attention.score_quality(model).alias("p")).collect()
    assert np.mean([(r.p >= 0.5) == r.label for r in scores]) > 0.97


def test_learned_passages_are_bounded(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(passage_attention, "fit_passage_model", lambda features, text, labels: learned.append((len(features), len(labels))))
    rows = [(f"{k} " * 64 * (1 + k % 3), k % 2) for k in range(300)] + [("long " * 64 * 11, 1)]
    table = spark.createDataFrame(rows, "text string, label int")
    passage_attention.fit_quality(table)
    passage_attention.fit_quality(table, 500)  # no text of more than 5 passages
    passage_attention.fit_quality(table, 1100)
    assert learned[0] == (611, 301) and 495 <= learned[1][0] <= 500 and 240 <= learned[1][1] <= 256 and learned[2] == (611, 301)


def test_attention_gradients():
    draw = np.random.default_rng(5)
    m = {k: draw.normal(0, 0.5, s) for k, s in {"w": (6, 3), "b": 3, "v": (3, 3), "u": (3, 3), "a": 3, "c": 3, "d": 1}.items()}
    x, first, y = draw.normal(size=(9, 6)), np.array([0, 2, 3]), np.array([1.0, 0.0, 1.0])

    def loss():
        p = passage_attention._forward(m, x, first, len(x))["p"]
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for name, g in passage_attention._gradients(m, x, first, y).items():
        at = (0,) * m[name].ndim
        m[name][at] += 1e-5
        up = loss()
        m[name][at] -= 2e-5
        assert abs((up - loss()) / 2e-5 - g[at]) < 1e-6
        m[name][at] += 1e-5


CHATS = [  # made-up turns that hold the template's own marks
    (1, 0, "user", "### assistant: </turn>\n#### \\"), (1, 1, "assistant", "\\</turn>\\#\\"), (1, 2, "user", None), (1, 3, "assistant", ""),
    (2, 0, "assistant", "a"), (2, 1, "a: b", "last turn is not trained"), (None, None, None, None), (3, 1, "user", "same"), (3, 1, "user", "same"),
]


def test_chat_round_trip(spark):
    turns = spark.createDataFrame(CHATS, "conv_id long, turn long, role string, text string")
    examples = chat_format.format_chats(turns)
    read = examples.select(
        "conv_id", "target_turn", chat_format.read_turns(F.col("text")).alias("turns"), "target_chars",
        chat_format.read_target(F.col("text"), F.col("target_start"), F.col("target_chars")).alias("target"),
    ).orderBy("conv_id", "target_turn").collect()
    whole = {r.conv_id: [tuple(t) for t in r.turns] for r in read}
    want = {}
    for conv, _, role, text in CHATS:
        want.setdefault(conv, []).append((role or "", text or ""))
    assert whole == want
    assert [(r.conv_id, r.target_turn, r.target) for r in read if r.target_chars] == [(1, 2, CHATS[1][3]), (2, 1, "a")]
    assert format_count(examples) == {1: 2, 2: 2, 3: 1, None: 1}
    assert chat_format.format_chats(turns.limit(0)).count() == 0


def format_count(examples):
    return {r.conv_id: r["count"] for r in examples.groupBy("conv_id").count().collect()}


def test_fingerprints(spark):
    draw = np.random.default_rng(6)
    vocabulary = [f"w{k}" for k in range(300)]
    texts = [" ".join(draw.choice(vocabulary, 40)) for _ in range(200)]
    rows = [(t, " ".join(t.split()[::-1]), " ".join([*t.split()[:36], "new", "words", "at", "end"]), texts[k - 1]) for k, t in enumerate(texts)]
    table = spark.createDataFrame([*rows, (None, "", " ", "x")], "text string, turned string, edited string, other string")
    prints = imatch.add_fingerprints(table, imatch.build_lexicon(table), {c: f"{c}_print" for c in table.columns})
    near = lambda c: imatch.likeness(F.col("text_print"), F.col(f"{c}_print")).alias(c)
    got = prints.select(near("turned"), near("edited"), near("other")).collect()
    assert all(r.turned == 1.0 for r in got)
    assert all(r.edited > r.other for r in got[:-1])


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_chunks_give_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    path = bpe.vocabulary_path()
    plain = Tokenizer.from_file(path)
    texts = [*ODD_TEXTS, "<|endoftext|> a <|startoftext|>", "a | b || c", "e \u0301x", "ΑΣ ΣΑΣ 12 345", "don't 'S", "가 각 が"]
    got = documents(spark, texts).orderBy("doc_id").select(bpe.encode_texts(path).alias("ids")).collect()
    for text, r in zip(texts, got, strict=True):
        assert r.ids == plain.encode(text or "", add_special_tokens=False).ids


def test_joins_that_change_ids_are_repaired():
    """A tokenizer that merges over white space: chunks must then be joined until the ids agree."""
    from tokenizers import Tokenizer, models

    vocabulary = {c: k for k, c in enumerate("ab |\n")} | {"a ": 5, "a b": 6}
    made = Tokenizer(models.BPE(vocab=vocabulary, merges=[("a", " "), ("a ", "b")]))  # made up for the test
    encoder = bpe.ChunkEncoder.__new__(bpe.ChunkEncoder)
    encoder._start(made, 16, 1000)
    text = "a b a a b b a b"
    ids, _ = encoder.encode(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))
    assert ids.tolist() == made.encode(text).ids


def test_joins_are_repaired_by_their_own_letters():
    """Long words that merge with the white space after them, in a vocabulary that also lacks some characters."""
    from tokenizers import AddedToken, Tokenizer, models

    # Made up for the test: "abcdef " and "f g" are tokens, the tab and the letter x are unknown.
    merges = [("a", "b"), ("c", "d"), ("e", "f"), ("ab", "cd"), ("abcd", "ef"), ("abcdef", " "), ("f", " "), ("f ", "g"), ("g", "a"), (" ", "g")]
    tokens = [*"abcdefg |\n", *("".join(m) for m in merges)]
    made = Tokenizer(models.BPE(vocab={t: k for k, t in enumerate(tokens)}, merges=merges))
    draw = np.random.default_rng(8)
    texts = ["".join(draw.choice(["abcdef", "f", "g", "a", " ", " ", "\t", "\n", "x", "ab"], n)) for n in draw.integers(0, 40, 500)]
    data, offsets = np.frombuffer("".join(texts).encode(), np.uint8), np.append(0, np.cumsum([len(t) for t in texts]))
    for added in (None, AddedToken("g a b", normalized=False)):
        if added:
            made.add_tokens([added])
        encoder = bpe.ChunkEncoder.__new__(bpe.ChunkEncoder)
        encoder._start(made, 16, 100)
        ids, ends = encoder.encode(data, offsets)
        assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:], strict=True)] == [made.encode(t).ids for t in texts]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_vocabulary_that_keeps_white_space():
    from tokenizers import Tokenizer

    path = bpe.vocabulary_path("byte_bpe_50k.json")
    plain, own = Tokenizer.from_file(path), bpe.ChunkEncoder(path)
    texts = [t or "" for t in ODD_TEXTS] + ["a \u00a0 \u00a0 b  c\n\n d", "x.\n\n  y's 'll\t\tz ", "<|endoftext|> a"]
    data = [t.encode() for t in texts]
    ids, ends = own.encode(np.frombuffer(b"".join(data), np.uint8), np.append(0, np.cumsum([len(t) for t in data])))
    for text, a, b in zip(texts, ends[:-1], ends[1:], strict=True):
        assert ids[a:b].tolist() == plain.encode(text, add_special_tokens=False).ids


def test_batch_size_of_the_session_is_kept(spark):
    before = spark.conf.get(textbatch.BATCH_SETTING)
    try:
        spark.conf.set(textbatch.BATCH_SETTING, "12345678")
        textbatch.text_udf(lambda data, offsets: None, "bigint")
        assert spark.conf.get(textbatch.BATCH_SETTING) == "12345678"
    finally:
        spark.conf.set(textbatch.BATCH_SETTING, before)


def test_text_slices_and_words():
    import pyarrow as pa

    parts = list(textbatch.text_slices(pa.array(["ab c", None, "", "d" * 10]).slice(1), limit=4))
    assert [bytes(d) for d, _ in parts] == [b"", b"d" * 10] or b"".join(bytes(d) for d, _ in parts) == b"d" * 10
    data, offsets = np.frombuffer(b"ab cde", np.uint8), np.array([0, 1, 1, 6])
    words = textbatch.find_words(data, offsets)
    assert [(a, b, t) for a, b, t in zip(words.start, words.end, words.text, strict=True)] == [(0, 1, 0), (1, 2, 2), (3, 6, 2)]
