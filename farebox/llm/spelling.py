"""Spelling variants: words that differ by one edit, each tied to the more common form it most likely stands for.

Words are counted inside the tasks first, so a frequent word reaches the shuffle as a few sums. Two words that are one
edit apart have letter counts at a squared distance of at most two. A product of two blocks of letter-count vectors
gives the distances of all their pairs at once, and only close pairs are compared letter by letter.

Which blocks can meet follows from the letter counts too. Letters are dealt into groups, and a block holds the words
with the same number of letters of every group. One edit adds a letter of one group, or trades a letter of one group
for one of another, so a block meets itself and a fixed number of neighbours, all of the same or the next length.
Blocks of many words are cut into chunks, and the pairs of chunks are spread over all tasks.
"""

from __future__ import annotations

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.textbatch import find_words, text_slices
from farebox.session import checkpoint_root

#: One in this many words of a text loses a letter.
SLIP = 199
GROUPS = 6
CHUNK_WORDS = 2048
#: Text that a task searches for words at once. The more, the fewer words are looked at again.
SLICE_BYTES = 8 << 20
#: Words counted in a task before their sums are passed on.
COUNTED_WORDS = 300_000
_SHIFT = 256  # a block's key holds the letters of each group as a digit of this base
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), 0xC3]] = True


def letters_only(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The texts with A-Z in lower case and a space for every byte but those of a-z and U+00C0 to U+00FF."""
    after = np.zeros(len(data), bool)
    after[1:] = data[:-1] == 0xC3  # second byte of a letter from U+00C0 on
    out = np.where(_LETTER[data] | after, data, np.uint8(0x20))
    out[(out >= 0x41) & (out <= 0x5A)] += 0x20
    return out


def _slips(prefixes: list[bytes], text: np.ndarray, size: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Checksum of each word behind its text's prefix, from the word's own checksum.

    A checksum is linear in its bits: that of ``prefix + word`` is that of the word alone, changed by a value that
    depends only on the prefix and on the length of the word.
    """
    out = np.zeros(len(text), np.uint32)
    starts = [crc32(p) for p in prefixes]
    order = np.argsort(size, kind="stable")
    sizes, first = np.unique(size[order], return_index=True)
    for n, part in zip(sizes.tolist(), np.split(order, first[1:]), strict=True):
        nothing = bytes(n)
        base = crc32(nothing)
        shift = np.array([crc32(nothing, s) ^ base for s in starts], np.uint32)
        out[part] = shift[text[part]] ^ own[part]
    return out


def count_words(documents: DataFrame, slip: int = SLIP) -> DataFrame:
    """``word`` and ``n``: how often each run of letters occurs over all texts, with typing slips put in.

    In a text, a word whose checksum behind ``<doc_id>:`` is a multiple of ``slip`` lacks the letter that the
    checksum picks. A null text has no words, and a null id counts as an empty one.
    """

    def count(batches):
        total: Counter = Counter()
        for batch in batches:
            ids, done = batch["doc_id"].to_pylist(), 0
            for data, offsets in text_slices(batch["text"], SLICE_BYTES):
                here = ids[done : done + len(offsets) - 1]
                done += len(here)
                _count_slice(total, letters_only(data, offsets), offsets, [b"%s:" % ("" if i is None else str(i)).encode() for i in here], slip)
                if len(total) > COUNTED_WORDS:
                    yield _counts(total)
                    total.clear()
        yield _counts(total)

    counted = documents.select("doc_id", "text").where("text is not null").mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _count_slice(total: Counter, data: np.ndarray, offsets: np.ndarray, prefixes: list[bytes], slip: int) -> None:
    words = find_words(data, offsets)
    if not len(words.hash):
        return
    _, first, kind = np.unique(words.hash, return_index=True, return_inverse=True)
    raw = data.tobytes()
    distinct = [raw[a:b] for a, b in zip(words.start[first].tolist(), words.end[first].tolist(), strict=True)]
    own = np.array([crc32(w) for w in distinct], np.uint32)
    check = _slips(prefixes, words.text, words.end - words.start, own[kind])
    slipped = check % slip == 0
    for w, n in zip(distinct, np.bincount(kind[~slipped], minlength=len(distinct)).tolist(), strict=True):
        if n:
            total[w] += n
    for k, c in zip(kind[slipped].tolist(), check[slipped].tolist(), strict=True):
        word = distinct[k].decode()
        at = c % len(word)
        total[(word[:at] + word[at + 1 :]).encode()] += 1


def _counts(total: Counter) -> pa.RecordBatch:
    words = pa.array(list(total), pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays([words, pa.array(list(total.values()), pa.int64())], names=["word", "n"])


def _letter_codes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Letters of the words as one row of codes each, filled up with zeros, and the lengths. All lie below U+0100."""
    raw = "\n".join(words.to_pylist()).encode("latin-1") + b"\n"
    letters = np.frombuffer(raw, np.uint8)
    end = np.flatnonzero(letters == 10) if len(words) else np.zeros(0, np.int64)
    size = np.diff(end, prepend=-1) - 1
    codes = np.zeros((len(words), int(size.max(initial=0)) + 1), np.uint8)
    codes[np.arange(codes.shape[1]) < size[:, None]] = letters[letters != 10]
    return codes, size


def block_keys(words: pa.Array) -> np.ndarray:
    codes, size = _letter_codes(words)
    digits = _SHIFT ** (codes % GROUPS).astype(np.int64)
    return np.where(np.arange(codes.shape[1]) < size[:, None], digits, 0).sum(1)


def neighbour_steps() -> list[int]:
    """From a block's key to those of the blocks that it meets, each pair of blocks once: itself, a letter more, a trade."""
    digit = [_SHIFT**g for g in range(GROUPS)]
    return [0, *digit, *(digit[a] - digit[b] for a in range(GROUPS) for b in range(a))]


def _count_matrix(codes: np.ndarray, size: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """How often each word holds each of ``letters``, which ascend."""
    known = np.zeros(256, np.int64)
    known[letters] = np.arange(len(letters))
    inside = np.arange(codes.shape[1]) < size[:, None]
    at = np.repeat(np.arange(len(size)) * len(letters), size) + known[codes[inside]]
    return np.bincount(at, minlength=len(size) * len(letters)).reshape(len(size), -1)


def near_pairs(left: pa.Array, right: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all pairs of one word each that are exactly one inserted, deleted or replaced letter apart."""
    (a, size_a), (b, size_b) = _letter_codes(left), _letter_codes(right)
    if not len(a) or not len(b):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))
    letters = np.flatnonzero(np.bincount(np.concatenate([a.ravel(), b.ravel()]), minlength=256)[1:]) + 1
    kind = np.float32 if width < 1000 else np.float64  # sums stay exact
    x, y = (_count_matrix(m, size, letters).astype(kind) for m, size in ((a, size_a), (b, size_b)))
    # |x - y|^2 = x.x - 2 x.y + y.y as one product
    x = np.column_stack([-2 * x, (x * x).sum(1), np.ones(len(x), kind)])
    y = np.column_stack([y, np.ones(len(y), kind), (y * y).sum(1)])
    found = []
    for first in range(0, len(y), 4096):
        i, j = np.divmod(np.flatnonzero(x @ y[first : first + 4096].T <= 2), len(y[first : first + 4096]))
        j += first
        for k in range(0, len(i), 65536):
            p, q = i[k : k + 65536], j[k : k + 65536]
            near = _one_edit(a[p], b[q], size_a[p], size_b[q])
            found.append((p[near], q[near]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _one_edit(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Whether the words of each pair agree but for one letter."""
    longer, shorter = np.where((size_a >= size_b)[:, None], a, b), np.where((size_a >= size_b)[:, None], b, a)
    differs = longer != shorter
    replaced = (size_a == size_b) & (differs.sum(1) == 1)
    behind = np.arange(1, a.shape[1]) > differs.argmax(1)[:, None]  # the first difference is the letter to leave out
    inserted = (np.abs(size_a - size_b) == 1) & ~((longer[:, 1:] != shorter[:, :-1]) & behind).any(1)
    return replaced | inserted


def near_words(words: DataFrame, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """``word, near, near_n`` for all near pairs of ``words(word, n)``, in both directions; words must be distinct.

    A task gets one chunk of a block together with one chunk of each block that it meets.
    """

    def add_keys(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(block_keys(batch["word"])), batch["word"], batch["n"]], names=["block", "word", "n"])

    def compare(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                one, others = batch["words"][row].values, batch["others"][row].values
                same = np.repeat(others.field("same").to_numpy(zero_copy_only=False), others.field("words").value_lengths())
                others = others.field("words").flatten()
                i, j = near_pairs(one.field("word"), others.field("word"))
                a, b = one.take(pa.array(i)), others.take(pa.array(j))
                once = pa.array(~same[j]).to_numpy(zero_copy_only=False) | pc.less(a.field("word"), b.field("word")).to_numpy(zero_copy_only=False)
                a, b = a.filter(pa.array(once)), b.filter(pa.array(once))
                for p, q in ((a, b), (b, a)):
                    yield pa.RecordBatch.from_arrays([p.field("word"), q.field("word"), q.field("n")], names=["word", "near", "near_n"])

    keyed = words.select("word", "n").mapInArrow(add_keys, "block bigint, word string, n bigint")
    sizes = keyed.groupBy("block").agg(F.ceil(F.count("*") / chunk_words).alias("chunks"))
    dealt = keyed.join(sizes, "block").withColumn("chunk", F.pmod(F.xxhash64("word"), F.col("chunks")))
    chunks = dealt.groupBy("block", "chunk").agg(F.collect_list(F.struct("word", "n")).alias("words")).checkpoint()
    others = chunks.select(F.col("block").alias("other_block"), F.col("chunk").alias("other_chunk"), F.col("words").alias("other_words"))
    met = chunks.select("block", "chunk", F.explode(F.array(*[F.col("block") + step for step in neighbour_steps()])).alias("other_block"))
    met = met.join(others, "other_block").where("block <> other_block or chunk <= other_chunk")
    same = F.expr("block = other_block and chunk = other_chunk").alias("same")
    met = met.groupBy("block", "chunk", "other_chunk").agg(F.collect_list(F.struct(F.col("other_words").alias("words"), same)).alias("others"))
    return met.join(chunks, ["block", "chunk"]).select("words", "others").mapInArrow(compare, "word string, near string, near_n bigint")


def spelling_variants(documents: DataFrame, least_letters: int = 6, least_n: int = 5, ratio: int = 5, slip: int = SLIP) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of at least ``least_letters`` letters and ``least_n`` uses.

    ``form`` is the most common word one edit away (ties: the first in code-point order) if it is used at least
    ``ratio`` times as often, else null; ``root`` is the last word that the forms lead to, the word itself without
    one. Repeated documents count as often as they occur. Without words of that kind the result is empty.
    """
    checkpoint_root(documents.sparkSession)
    words = count_words(documents, slip).where((F.length("word") >= least_letters) & (F.col("n") >= least_n)).checkpoint()
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("cost"), "near")).alias("best"))
    found = words.join(best, "word", "left").withColumn("follows", -F.col("best.cost") >= ratio * F.col("n"))
    found = found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(F.col("follows"), F.col("best.near")).alias("form"), F.when(F.col("follows"), -F.col("best.cost")).alias("form_n"),
    ).checkpoint()
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    steps, most = 1, found.agg(F.max("n")).first()[0] or 1
    while ratio**steps <= most:  # each form is ``ratio`` times as common as its word; a round doubles the steps taken
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
        steps *= 2
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def group_spellings(spark, data_dir: str) -> DataFrame:
    """Spelling variants over all documents."""
    return spelling_variants(spark.read.parquet(f"{data_dir}/documents.parquet"))
