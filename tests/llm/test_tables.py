"""Operators on whole tables: near duplicates, source mix, web archives and token files, against plain versions."""

from __future__ import annotations

import gzip
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import jaccard_join, mixing, token_scan, warc
from farebox.llm.components import connected_components
from farebox.llm.grouptables import join_group_table


def copies(seed=1):
    """Texts with exact copies, near copies, a passage that many share, short and odd texts."""
    draw = np.random.default_rng(seed)
    text = lambda n: [f"w{k}" for k in draw.integers(0, 5000, n)]
    base, passage = text(150), text(60)
    out = [" ".join(base)] * 4
    for k in range(40):
        near = list(base)
        for at in draw.integers(0, 150, k % 7):
            near[at] = "edited"
        out.append(" ".join(near))
    out += [" ".join([*text(200), *passage, *text(50)]) for _ in range(60)]
    return out + ["a b", "a b", "a  b\n", "a", "", None, "  ", *(" ".join(text(3)) for _ in range(20))]


def plain_links(texts):
    sets = []
    for t in texts:
        w = re.findall(r"[^ \t-\r]+", t or "")
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    alike = lambda a, b: bool(a) and bool(b) and len(a & b) >= 0.8 * len(a | b)
    return [{j for j in range(len(sets)) if j != i and alike(sets[i], sets[j])} for i in range(len(sets))]


@pytest.mark.parametrize("limits", [{}, {"block_shingles": 900}, {"max_bucket": 12}])
def test_all_links_are_found(spark, limits):
    texts = copies()
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in jaccard_join.jaccard_classes(table, **limits).collect()}
    links = plain_links(texts)
    assert len(got) == len(texts)
    for k, linked in enumerate(links):
        assert got[k].n_links == len(linked)
        assert all(got[j].class_id == got[k].class_id for j in linked)
        assert bool(linked) or got[k].class_id == k


def sketches_of_pairs(n):
    """``n`` sketches in which each is like the one ``n / 2`` further on and like no other."""
    half = np.random.default_rng(6).integers(1, 256, (n // 2, jaccard_join.SKETCH), np.uint8)
    return np.concatenate([half, half])


def test_last_bucket_of_a_task_is_compared_as_a_whole(monkeypatch):
    monkeypatch.setattr(jaccard_join, "COMPARE_ALL", 8)
    links = jaccard_join._bucket_links(sketches_of_pairs(40), np.uint64(1), np.arange(40), jaccard_join.MAX_DEPTH)
    assert jaccard_join._roots(40, links).tolist() == [*range(20)] * 2


@pytest.mark.parametrize("copies_of_first", [0, 50])
def test_last_bucket_of_the_cluster_is_compared_as_a_whole(spark, monkeypatch, copies_of_first):
    monkeypatch.setattr(jaccard_join, "MAX_DEPTH", 0)
    sketches = sketches_of_pairs(40)
    sketches = [x.tobytes() for x in [*sketches, *[sketches[0]] * copies_of_first]]
    sets = spark.createDataFrame([(k, x, [5]) for k, x in enumerate(sketches)], "class long, sketch binary, paths array<long>")
    got = {r.node: r.root for r in connected_components(jaccard_join.candidate_links(sets, max_bucket=12)).collect()}
    assert got == {**{k: k - 20 for k in range(20, 40)}, **{40 + k: 0 for k in range(copies_of_first)}}


def test_copies_of_one_text_spread_over_tasks(spark, monkeypatch):
    from farebox.llm import grouptables

    largest = []

    def watched(rows, *args, **more):
        joined = join_group_table(rows, *args, **more)
        if "text" in rows.columns:
            largest.append(joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0])
        return joined

    monkeypatch.setattr(grouptables, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(jaccard_join, "join_group_table", watched)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    words = [f"w{k}" for k in range(100)]
    table = spark.createDataFrame([(k, " ".join(words[k == 0 :])) for k in range(400)], "doc_id long, text string")
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert jaccard_join.jaccard_classes(table).where("n_links = 399").count() == 400
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert largest and max(largest) < 200


def test_one_row_of_each_class_stays(spark):
    rows = [(5, "a b c d e f", "x"), (5, "a b c d e f", "x"), (3, "a b c d e f", "y"), (3, "other words here", "z"), (None, "lone text of no id", "n"), (None, "lone text of no id", "n"), (7, "", "e"), (8, None, "e")]
    table = spark.createDataFrame(rows, "doc_id long, text string, group_key string")
    kept = sorted((tuple(r) for r in jaccard_join.keep_one_per_class(table).collect()), key=str)
    assert kept == sorted([rows[2], rows[3], rows[4], rows[6], rows[7]], key=str)
    assert jaccard_join.keep_one_per_class(table.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(50)] + [(101, 100), (100, 102), (7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(1, 51)}, 101: 100, 102: 100}


def test_group_tables_larger_than_a_broadcast(spark, monkeypatch):
    from farebox.llm import grouptables

    monkeypatch.setattr(grouptables, "BROADCAST_BYTES", 0)
    rows = spark.createDataFrame([(k, None if k % 3 == 0 else "ab"[k % 2]) for k in range(100)], "n long, g string")
    groups = spark.createDataFrame([(None, 1), ("a", 2)], "g string, v long")
    got = {r.n: (r.g, r.v) for r in join_group_table(rows, groups, ["g"]).collect()}
    assert got == {k: (None, 1) if k % 3 == 0 else (("a", 2) if k % 2 == 0 else ("b", None)) for k in range(100)}


def plain_fill(tree, weights, budget):
    """Budgets by repeated dealing: full children drop out, the others share again."""
    if not isinstance(tree, dict):
        return min(tree, budget)
    capacity = lambda t: t if not isinstance(t, dict) else sum(capacity(v) for k, v in t.items() if weights[k] > 0)
    given, open_ = {}, {k for k in tree if weights[k] > 0}
    left = budget
    while open_:
        part = left / sum(weights[k] for k in open_)
        full = {k for k in open_ if capacity(tree[k]) <= part * weights[k] + 1e-9}
        if not full:
            given |= {k: part * weights[k] for k in open_}
            break
        given |= {k: capacity(tree[k]) for k in full}
        left -= sum(capacity(tree[k]) for k in full)
        open_ -= full
    return {k: plain_fill(tree[k], weights, given.get(k, 0.0)) for k in tree}


@pytest.mark.parametrize("budget", [50.0, 700.0, 2500.0, 99999.0])
def test_budgets_flow_to_siblings_first(spark, budget):
    tree = {"x": {"p": 100.0, "q": 2000.0, "r": 30.0}, "y": {"p": 10.0, "s": 5.0}, "z": {"t": 400.0, "idle": 900.0}}
    weights = {"x": 1.0, "y": 3.0, "z": 1.0, "p": 2.0, "q": 1.0, "r": 1.0, "s": 1.0, "t": 0.5, "idle": 0.0}
    leaves = spark.createDataFrame([(a, b, int(n)) for a, t in tree.items() for b, n in t.items()], "top string, leaf string, tokens long")
    weight = lambda c: F.create_map(*(F.lit(x) for kv in weights.items() for x in kv))[F.col(c)]
    got = {(r.top, r.leaf): r.budget for r in mixing.fill_budgets(leaves, ["top", "leaf"], [weight("top"), weight("leaf")], F.lit(budget), 1).collect()}
    want = plain_fill(tree, weights, budget)
    assert got == {(a, b): pytest.approx(x, abs=1e-6) for a, t in want.items() for b, x in t.items()}


def test_mix_meets_its_budgets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 50)
    rows = [(k, "w " * (k % 9 + 1), "en", "big" if k % 10 else "small") for k in range(3000)] + [(None, None, None, None), (1, "", "en", "big")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, place string")
    levels = {"source": F.col("place")}
    mixed = mixing.mix_documents(table, levels, [F.lit(1.0)], total_tokens=6000)
    got = {r.source: r for r in mixed.groupBy("source").agg(F.sum(F.col("n_tokens") * F.col("copies")).alias("n"), F.max("copies").alias("most"), F.min("copies").alias("least")).collect()}
    assert mixed.count() == len(rows)
    assert 2990 <= got["big"].n <= 3000 and (got["big"].least, got["big"].most) == (0, 1)
    assert 2990 <= got["small"].n <= 3000 and (got["small"].least, got["small"].most) == (1, 2) or got["small"].n == pytest.approx(3000, abs=10)
    again = mixing.mix_documents(table.repartition(7), levels, [F.lit(1.0)], total_tokens=6000)
    assert sorted(map(str, again.select("row.doc_id", "copies").collect())) == sorted(map(str, mixed.select("row.doc_id", "copies").collect()))
    assert mixing.mix_documents(table.limit(0), levels, [F.lit(1.0)]).count() == 0


def test_archives_round_trip(spark, tmp_path):
    warc.register_warc(spark)
    big = "<p>é</p>" * 300
    rows = [(1, "http://a/x?y=1", big), (2, "http://a/\r\nWARC-Type: fake", big), (3, None, "small"), (4, "u", "small"), (5, "u", None), (None, "u", big), (6, "u", "\r\n\r\nWARC/1.1\r\n")]
    folder = str(tmp_path / "archive")
    warc.plan_records(spark.createDataFrame(rows, "page_id long, url string, html string")).write.format("warc").mode("append").save(folder)
    table = spark.read.format("warc").load(folder)
    got = {r.record_id: r for r in table.collect()}
    uri = lambda k: f"<urn:x-page:{k}>"
    assert len(got) == len(rows)
    assert (got[uri(1)].record_type, got[uri(1)].refers_to, got[uri(1)].payload, got[uri(1)].payload_bytes) == ("revisit", uri(2), None, len(big.encode()))
    assert bytes(got[uri(2)].payload).decode() == big and bytes(got[uri(6)].payload).decode() == rows[6][2]
    assert got[uri(5)].payload_bytes == 0 and got[uri("")].record_type == "response"
    revisits = table.where("record_type = 'revisit'")
    assert [r.record_id for r in revisits.collect()] == [uri(1)]
    assert table.where("record_type in ('revisit', 'response') and target_uri = 'u'").count() == 4


def test_archives_of_other_writers(spark, tmp_path):
    warc.register_warc(spark)
    record = lambda n, kind: f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <r{n}>\r\nContent-Length: {n}\r\n\r\n{'x' * n}\r\n\r\n".encode()
    with open(tmp_path / "made.warc.gz", "wb") as f:  # made up: plain gzip members without lengths
        for n, kind in ((10, "warcinfo"), (300_000, "response"), (0, "response"), (7, "metadata")):
            f.write(gzip.compress(record(n, kind)))
    table = spark.read.format("warc").load(str(tmp_path))
    assert [len(r.payload) for r in table.collect()] == [10, 300_000, 0, 7]
    assert [r.payload_bytes for r in table.where("record_type = 'response'").collect()] == [300_000, 0]


@pytest.mark.parametrize("block", [1, 2, 7, 1000])
def test_token_counts_across_blocks(spark, tmp_path, block):
    files = {"a": [1, 2, 0, 0, 3, 4, 5, 6, 7, 8, 9, 9, 9, 0, 5], "b": [0], "c": [4] * 20, "d": [3, 0, 1, 1, 0]}
    for name, ids in files.items():
        np.array(ids, "<u2").tofile(tmp_path / f"{name}.tokens")
    want = {}
    for name, ids in files.items():
        parts = "".join("|" if i == 0 else "t" for i in ids).split("|")
        want |= {(f"{name}.tokens", k): len(p) for k, p in enumerate(parts if parts[-1] else parts[:-1])}
    got = token_scan.count_tokens(spark, str(tmp_path), 0, block_tokens=block).collect()
    assert {(r.file, r.position): r.n_tokens for r in got} == want and len(got) == len(want)


def test_broken_token_file(spark, tmp_path):
    (tmp_path / "x.tokens").write_bytes(b"abc")
    with pytest.raises(ValueError, match="whole number"):
        token_scan.count_tokens(spark, str(tmp_path), 0)
