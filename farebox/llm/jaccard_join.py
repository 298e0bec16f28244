"""Documents whose five-word shingles are alike (Jaccard similarity), found by a chosen-path join.

Candidates. A set picks a few of its shingles at random, in a way that similar sets pick the same ones, and enters a
bucket for each. Buckets are split again the same way until they are small; then all members are compared by their
sketches. One run finds a pair at the threshold with about 60 percent chance, so runs are repeated until the target
recall is reached. Sets that are equal form one class and take part once.

Exact check. Candidate links only say which classes to compare: each connected group of them is compared exactly,
shingle by shingle, which yields all links inside it, also those that no run had found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.llm.grouptables import join_group_table
from farebox.llm.textbatch import find_words, mix, structs, text_slices, text_udf, windows
from farebox.session import checkpoint_root

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
SKETCH = 64
#: Sketches of 64 places err by 0.05; pairs this far below the threshold still get the exact check.
SLACK = 0.2
#: Buckets up to this size are compared member by member; splitting near copies further would only repeat them.
COMPARE_ALL = 4096
MAX_BUCKET = 20_000
MAX_DEPTH = 3
BLOCK_SHINGLES = 1_000_000
BLOCK_TEXTS = 4096
_SEED = np.uint64(0x632BE59BD9B4E019)
_MAX_TEXTS = 1 << 20


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text in ascending order, and the text of each.

    A text of one to four words has one shingle, all its words; a text without words has none.
    """
    words = find_words(data, offsets)
    n = np.bincount(words.text, minlength=len(offsets) - 1)
    keys, first = windows(words, SHINGLE_WORDS)
    text = words.text[first]
    short = np.flatnonzero((n > 0) & (n < SHINGLE_WORDS))
    if len(short):
        begin = np.searchsorted(words.text, short)
        own = np.zeros(len(short), np.uint64)
        for k in range(SHINGLE_WORDS - 1):
            more = k < n[short]
            own[more] = mix(own[more] * np.uint64(31) + words.hash[begin[more] + k])
        keys, text = np.concatenate([keys, own]), np.concatenate([text, short])
    order = np.lexsort((keys, text)) if len(offsets) - 1 > _MAX_TEXTS else np.argsort((text.astype(np.uint64) << np.uint64(44)) | (keys >> np.uint64(20)))
    keys, text = keys[order], text[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    return keys[new], text[new]


def _runs(recall: float) -> int:
    """Runs needed: a pair at the threshold shares no pick of one run with chance 1 / e."""
    return math.ceil(-math.log(1 - recall))


def _set_columns(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Per text: ``class`` (hash of the set), ``size``, ``sketch`` and the ``paths`` of its buckets in all runs."""
    n_texts = len(offsets) - 1
    keys, text = shingles(data, offsets)
    size = np.bincount(text, minlength=n_texts)
    ends = np.concatenate([[0], np.cumsum(size)])

    place = keys >> np.uint64(58)
    first = np.flatnonzero(np.diff(text * SKETCH + place.astype(np.int64), prepend=-1))
    sketch = np.zeros((n_texts, SKETCH), np.uint8)
    sketch[text[first], place[first].astype(np.int64)] = keys[first] % np.uint64(255) + np.uint64(1)

    picked, owner = [], []
    limit = (2.0**64 / (SIMILARITY * np.maximum(size, 1.2501))).astype(np.uint64)[text]
    for run in range(_runs(RECALL)):
        path = mix(keys ^ (np.uint64((int(_SEED) * (2 * run + 1)) % (1 << 64))))
        chosen = np.flatnonzero(path <= limit)
        picked.append(mix(path[chosen]))
        owner.append(text[chosen])
    picked, owner = np.concatenate(picked), np.concatenate(owner)
    path_ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n_texts))]).astype(np.int32)
    return pa.StructArray.from_arrays(
        [
            pa.array(_class_keys(keys, ends)), pa.array(size.astype(np.int64)), pa.array([x.tobytes() for x in sketch], pa.binary()),
            pa.ListArray.from_arrays(path_ends, picked[np.argsort(owner, kind="stable")].view(np.int64)),
        ],
        names=["class", "size", "sketch", "paths"],
    )


def _class_keys(keys: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(keys ^ _SEED), dtype=np.uint64)])
    return mix(total[ends[1:]] - total[ends[:-1]]).view(np.int64)


def _class_only(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    keys, text = shingles(data, offsets)
    size = np.bincount(text, minlength=len(offsets) - 1)
    return pa.array(_class_keys(keys, np.concatenate([[0], np.cumsum(size)])), mask=size == 0)


def class_key(text: str | Column = "text") -> Column:
    """Number that texts with the same set of shingles share; null for a text without words."""
    return text_udf(_class_only, "bigint")(text)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups from batches sorted by ``key``, with the start of each group and the end."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch[key].to_numpy()
        if not len(values):
            continue
        last = int(np.searchsorted(values == values[-1], True)) if len(values) else 0
        if last or (kept and kept[-1][key][-1].as_py() != values[0]):
            if kept and kept[-1][key][-1].as_py() != values[0]:
                yield _with_starts(kept, key)
                kept = []
            if last:
                yield _with_starts([*kept, batch.slice(0, last)], key)
                kept = []
        kept.append(batch.slice(last))
    if kept:
        yield _with_starts(kept, key)


def _with_starts(batches: list[pa.RecordBatch], key: str) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    values = table[key].to_numpy()
    return table, np.append(np.flatnonzero(np.append(True, values[1:] != values[:-1])), len(values))


def _roots(n: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Smallest member that each of ``n`` members is linked to, over any number of steps."""
    root = np.arange(n)
    for a, b in links:
        a, b = root[a], root[b]
        while (a != b).any():
            low, high = np.minimum(a, b), np.maximum(a, b)
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
            a, b = root[a], root[b]
    return root


def _like(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sketches agree in enough of the places that either fills."""
    same = ((a == b) & (a > 0)).sum(-1, dtype=np.int16)
    filled = ((a | b) > 0).sum(-1, dtype=np.int16)
    return same >= (SIMILARITY - SLACK) * filled


def _alike(sketches: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs whose sketches are alike."""
    for at in range(0, len(sketches), 32):
        a, b = np.nonzero(_like(sketches[at : at + 32, None], sketches[None, at:]))
        yield a + at, b + at


def _connecting_links(sketches: np.ndarray, members: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all members whose sketches are alike, directly or over others.

    A member is compared with those that no link has reached yet, so a family of near copies is soon done.
    """
    while len(members):
        reached, members = members[:1], members[1:]
        while len(reached) and len(members):
            part, reached = reached[:32], reached[32:]
            a, b = np.nonzero(_like(sketches[part, None], sketches[None, members]))
            yield part[a], members[b]
            near = np.zeros(len(members), bool)
            near[b] = True
            reached, members = np.concatenate([reached, members[near]]), members[~near]


def _split(sketches: np.ndarray, path: np.uint64, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets one level down, and the member in each: every member picks about four places of its sketch."""
    values = sketches[members]
    filled = np.maximum((values > 0).sum(1), 4)
    token = mix(mix(values.astype(np.uint64) * np.uint64(64) + np.arange(SKETCH, dtype=np.uint64)) ^ path)
    member, place = np.nonzero((token <= (2.0**64 / filled * 3.999).astype(np.uint64)[:, None]) & (values > 0))
    return token[member, place], members[member]


def _bucket_links(sketches: np.ndarray, path: np.uint64, members: np.ndarray, depth: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if len(members) <= COMPARE_ALL:
        yield from ((members[a], members[b]) for a, b in _alike(sketches[members]))
        return
    if depth == MAX_DEPTH:
        yield from _connecting_links(sketches, members)
        return
    paths, member = _split(sketches, path, members)
    if not len(paths):
        return
    order = np.argsort(paths, kind="stable")
    starts = np.flatnonzero(np.diff(paths[order], prepend=paths[order[:1]] + np.uint64(1)))
    for a, b in zip(starts, np.append(starts[1:], len(order)), strict=True):
        if b - a > 1:
            yield from _bucket_links(sketches, paths[order[a]], member[order[a:b]], depth + 1)


def _candidate_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, starts in whole_groups(batches, "path"):
        classes, paths = table["class"].to_numpy(), table["path"].to_numpy()
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH)
        out = [(np.zeros(0, np.int64),) * 2]
        for k in np.flatnonzero(np.diff(starts) > 1):
            a, b = starts[k], starts[k + 1]
            root = _roots(b - a, _bucket_links(sketches[a:b], paths[a : a + 1].view(np.uint64)[0], np.arange(b - a)))
            linked = np.flatnonzero(root != np.arange(b - a))
            out.append((classes[a + linked], classes[a + root[linked]]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], names=["a", "b"])


def _split_udf():
    """Column of the buckets one level down for a path and a sketch."""

    def split(path: pa.Array, sketch: pa.Array) -> pa.Array:
        out = [_split(np.frombuffer(s, np.uint8)[None], np.uint64(p & (1 << 64) - 1), np.zeros(1, int))[0].view(np.int64) for p, s in zip(path.to_pylist(), sketch.to_pylist(), strict=True)]
        return pa.array(out, pa.list_(pa.int64()))

    return F.arrow_udf(split, "array<bigint>")


def _like_udf():
    """Column that tells whether two sketches are alike."""

    def like(a: pa.Array, b: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, SKETCH) for x in (a, b))
        return pa.array(_like(a, b))

    return F.arrow_udf(like, "boolean")


def _compare_in_blocks(rows: DataFrame, block_rows: int) -> tuple[DataFrame, DataFrame]:
    """Links ``a, b`` inside buckets too large for one task, and smaller buckets that hold all pairs still to compare.

    Members like the first one of their bucket are linked to it and need no comparison with each other. Each of the
    other members meets the whole bucket, block by block.
    """
    first = rows.groupBy("path").agg(F.min(F.struct("class", "sketch")).alias("first"))
    rows = join_group_table(rows, first, ["path"]).withColumn("near", _like_udf()("sketch", "first.sketch")).checkpoint()
    links = rows.where("near").select(F.col("class").alias("a"), F.col("first.class").alias("b"))
    blocks = rows.groupBy("path").agg(F.ceil(F.count("*") / block_rows).alias("n_all"), F.ceil(F.count_if(~F.col("near")) / block_rows).alias("n_other"))
    rows = join_group_table(rows, blocks.where("n_other > 0"), ["path"]).where("n_other > 0")
    of_all, of_other = F.pmod(F.xxhash64("class"), "n_all"), F.pmod(F.xxhash64("class", F.lit(1)), "n_other")
    meets_others = F.transform(F.sequence(F.lit(0).cast("long"), F.col("n_other") - 1), lambda k: F.xxhash64("path", of_all, k))
    meets_all = F.transform(F.sequence(F.lit(0).cast("long"), F.col("n_all") - 1), lambda k: F.xxhash64("path", k, of_other))
    paths = F.when(F.col("near"), meets_others).otherwise(F.array_union(meets_others, meets_all))
    return links, rows.select("class", "sketch", F.explode(paths).alias("path"))


def candidate_links(sets: DataFrame, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """Links ``a, b`` between classes that are probably alike, from ``class``, ``sketch`` and ``paths``.

    A bucket of more than ``max_bucket`` rows is split over the cluster, up to ``MAX_DEPTH`` times. What is then
    still larger holds little but near copies; it is compared as a whole, in blocks over many tasks.
    """
    rows = sets.select("class", "sketch", F.explode("paths").alias("path"))
    done, links = [], None
    for depth in range(MAX_DEPTH + 1):
        large = rows.groupBy("path").count().where(F.col("count") > max_bucket).withColumnRenamed("count", "members").checkpoint()
        if large.isEmpty():
            break
        rows = join_group_table(rows, large, ["path"])
        done.append(rows.where("members is null").drop("members"))
        rows = rows.where("members is not null")
        if depth == MAX_DEPTH:
            # Two blocks share a bucket, and a third of the room is left for uneven blocks.
            links, rows = _compare_in_blocks(rows.drop("members"), min(max_bucket, COMPARE_ALL) // 3)
        else:
            rows = rows.select("class", "sketch", F.explode(_split_udf()("path", "sketch")).alias("path")).checkpoint()
    for more in done:
        rows = rows.unionByName(more)
    found = rows.repartition("path").sortWithinPartitions("path").mapInArrow(_candidate_links, "a bigint, b bigint")
    return found if links is None else found.unionByName(links)


def _compare_exactly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of every class in a pair of blocks: ``class``, ``root`` among them, linked texts and documents."""
    for table, starts in whole_groups(batches, "pair"):
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            part = table.slice(a, b - a)
            keys, text, base = [], [], 0
            for data, offsets in text_slices(part["text"]):
                k, t = shingles(data, offsets)
                keys.append(k)
                text.append(t + base)
                base += len(offsets) - 1
            root, texts, documents = _exact_links(np.concatenate(keys), np.concatenate(text), part["block"].to_numpy(), part["copies"].to_numpy())
            classes = part["class"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (classes, classes[root], texts, documents)], names=["class", "root", "n_texts", "n_documents"])


def _exact_links(keys: np.ndarray, text: np.ndarray, block: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare all texts; with two blocks, only texts of different blocks."""
    n = len(block)
    size = np.bincount(text, minlength=n)
    _, column, count = np.unique(keys, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(count[column] > 1)
    columns, column = np.unique(column[shared], return_inverse=True)
    text = text[shared]
    order = np.argsort(column, kind="stable")
    column, text = column[order], text[order]
    n_texts, n_documents = np.zeros(n, np.int64), np.zeros(n, np.int64)
    two = block.min() != block.max()

    def links():
        for at in range(0, n, 1024):
            common = np.zeros((min(1024, n - at), n), np.float32)
            for first in range(0, len(columns), 2048):
                a, b = np.searchsorted(column, [first, first + 2048])
                hold = np.zeros((n, 2048), np.float32)
                hold[text[a:b], column[a:b] - first] = 1
                common += hold[at : at + 1024] @ hold.T
            either = size[at : at + 1024, None] + size - common
            a, b = np.nonzero(common >= SIMILARITY * either - 1e-3)
            keep = (a + at != b) & (~two | (block[a + at] != block[b]))
            a, b = a[keep] + at, b[keep]
            np.add.at(n_texts, a, 1)
            np.add.at(n_documents, a, copies[b])
            yield a, b

    return _roots(n, links()), n_texts, n_documents


def jaccard_classes(documents: DataFrame, block_shingles: int = BLOCK_SHINGLES, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """One row per row of ``documents`` with ``doc_id``, ``text_class`` (equal for texts with the same shingles),
    ``group_key`` and ``class_id`` (equal for linked documents), ``n_links`` and ``n_linked_texts``.

    Documents that are linked directly or over others share a ``class_id``, their smallest ``doc_id``. ``n_links``
    counts the other documents with a similarity of 0.8 or more, ``n_linked_texts`` each different text among them
    once. Texts without words and null texts link to nothing and are alone in their class.
    """
    checkpoint_root(documents.sparkSession)
    sets = documents.select("doc_id", text_udf(_set_columns, "struct<class:bigint,size:bigint,sketch:binary,paths:array<bigint>>")("text").alias("s")).select("doc_id", "s.*")
    classes = (
        sets.where("size > 0").groupBy("class")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.any_value("size").alias("size"), F.any_value("sketch").alias("sketch"), F.any_value("paths").alias("paths"))
        .checkpoint()
    )
    groups = connected_components(candidate_links(classes, max_bucket))
    groups = groups.union(groups.select("root", "root").distinct()).join(classes.select(F.col("class").alias("node"), "copies", "size"), "node")
    blocks = groups.groupBy("root").agg(F.ceil(F.greatest(F.sum("size") / block_shingles, F.count("*") / BLOCK_TEXTS)).alias("n_blocks"))
    members = groups.join(blocks, "root").select(F.col("node").alias("class"), "root", "copies", F.pmod("node", "n_blocks").alias("block"), "n_blocks")

    texts = join_group_table(documents.select(class_key().alias("class"), "text"), members, ["class"]).where("root is not null")
    texts = texts.groupBy("class", "root", "copies", "block", "n_blocks").agg(F.any_value("text").alias("text"))
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    pairs = texts.withColumn("other", other).withColumn("pair", F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other")))
    found = (
        pairs.select("pair", "class", "block", "copies", "text").repartition("pair").sortWithinPartitions("pair")
        .mapInArrow(_compare_exactly, "class bigint, root bigint, n_texts bigint, n_documents bigint").checkpoint()
    )
    roots = connected_components(found.select(F.col("class").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("class").agg(F.sum("n_texts").alias("n_texts"), F.sum("n_documents").alias("n_documents"))
    linked = (
        classes.select("class", "first_id", "copies").join(links, "class", "left").join(roots.withColumnRenamed("node", "class"), "class", "left")
        .withColumn("root", F.coalesce("root", "class"))
    )
    ids = linked.groupBy("root").agg(F.min("first_id").alias("class_id"))
    linked = linked.join(ids, "root").select(
        F.col("class").alias("text_class"), F.col("root").alias("group_key"), "class_id", (F.coalesce("n_documents", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("n_texts", F.lit(0)).alias("n_linked_texts")
    )
    own = documents.select("doc_id", class_key().alias("text_class"))
    return own.join(linked, "text_class", "left").select(
        "doc_id", "text_class", "group_key", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_linked_texts", F.lit(0)).alias("n_linked_texts")
    )


def keep_one_per_class(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each class of near duplicates, the one with the smallest ``doc_id``.

    Rows without words are all kept. Of exact repeats of the kept row, ids included, any one stays.
    """
    labels = jaccard_classes(documents).where("group_key is not null").groupBy("group_key", "doc_id", "text_class").count().checkpoint()
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_class")
    first = labels.groupBy("group_key").agg(F.min(order).alias("first"))
    chosen = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_class") == F.col("first.text_class"))
    verdicts = labels.join(first, "group_key").where(~chosen | (F.col("count") > 1)).select("doc_id", "text_class", chosen.alias("repeated")).checkpoint()
    rows = documents.select(F.struct("*").alias("row"), "doc_id", class_key().alias("text_class"))
    rows = join_group_table(rows, verdicts, ["doc_id", "text_class"], salts=1)
    kept = rows.where("repeated is null")
    if not verdicts.where("repeated").isEmpty():
        kept = kept.unionByName(rows.where("repeated").dropDuplicates(["doc_id", "text_class"]))
    return kept.select("row.*")


def near_duplicates(spark, data_dir: str) -> DataFrame:
    """Class and number of links of every document."""
    return jaccard_classes(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
