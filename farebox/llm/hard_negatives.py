"""Hard negatives for training an embedding model: rows of another label that score almost as high as a true match.

Each vector is stored with the mean and the deviation of its segments. Over a segment of m numbers, the product of
two vectors lies within m * (mean * mean' - deviation * deviation') and m * (mean * mean' + deviation * deviation'),
so the sums over all segments bound a pair's score. Pairs whose bounds cannot reach the list of their anchor are
dropped at the coarsest level; the rest are bounded again over finer segments, and only what is left is scored.

Anchors are sent to the tasks in blocks of a fixed size, and every block meets all rows where they lie: no row is
shuffled, and a label or a vector that many rows share weighs on no single task.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.session import checkpoint_root

#: Segments per vector, coarse to fine.
LEVELS = (2, 8, 16)
#: Anchors sent to the tasks at once, and pairs that a task bounds at once.
ANCHOR_BYTES, TILE_PAIRS = 32 << 20, 1 << 21
_STORED = "vec_id bigint, label bigint, vector array<double>, summary array<double>"
_FOUND = "anchor_id bigint, positive_id bigint, positive_score double, row_id bigint, score double"


def store_summaries(vectors: DataFrame, scale: float) -> DataFrame:
    """Write ``vec_id``, ``label``, the vector as whole numbers ``floor(scale * x)`` and its segment summary.

    Rows with a null id or label, a null vector, or a null or non-finite component are left out. A vector that is
    shorter than the longest one counts as if zeros followed.
    """
    checkpoint_root(vectors.sparkSession)
    whole = vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.col("vector").cast("array<double>"))
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    whole = whole.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
    width = -(-max(whole.agg(F.max(F.size("vector"))).first()[0] or 1, 1) // LEVELS[-1]) * LEVELS[-1]

    def summarise(batches):
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy(zero_copy_only=False)
            x = np.zeros((batch.num_rows, width))
            x[np.arange(width) < sizes[:, None]] = np.floor(scale * batch["vector"].flatten().to_numpy(zero_copy_only=False))
            parts = []
            for segments in LEVELS:
                cut = x.reshape(len(x), segments, -1)
                parts += [cut.mean(2) * np.sqrt(cut.shape[2]), cut.std(2) * np.sqrt(cut.shape[2])]
            lists = [pa.FixedSizeListArray.from_arrays(v.ravel(), v.shape[1]).cast(pa.list_(pa.float64())) for v in (x, np.hstack(parts))]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], *lists], names=["vec_id", "label", "vector", "summary"])

    return whole.mapInArrow(summarise, _STORED).checkpoint()


class Block:
    """Ids, labels, vectors and summaries of some rows as arrays."""

    def __init__(self, table: pa.Table | pa.RecordBatch):
        table = pa.Table.from_batches([table]) if isinstance(table, pa.RecordBatch) else table
        matrix = lambda name: table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)
        self.ids, self.labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        if table.num_rows:
            self.vectors, self.summaries = matrix("vector"), matrix("summary")

    def part(self, first: int, last: int) -> Block:
        out = object.__new__(Block)
        for name, value in vars(self).items():
            setattr(out, name, value[first:last])
        return out


def scored_pairs(anchors: Block, rows: Block, allowed: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, row and score of all allowed pairs but those whose bounds lie outside ``low`` to ``high`` of the anchor."""
    a, r = np.arange(len(anchors.ids)), np.arange(len(rows.ids))
    at = 0
    for segments in LEVELS:
        some_a, some_r = allowed.any(1), allowed.any(0)
        a, r, allowed = a[some_a], r[some_r], allowed[some_a][:, some_r]
        means, deviations = slice(at, at + segments), slice(at + segments, at + 2 * segments)
        at += 2 * segments
        middle = anchors.summaries[a, means] @ rows.summaries[r, means].T
        reach = anchors.summaries[a, deviations] @ rows.summaries[r, deviations].T
        reach += 0.5 + 1e-9 * np.abs(middle)  # scores are whole numbers, so rounding never drops a pair
        allowed &= (middle + reach >= low[a, None]) & (middle - reach <= high[a, None])
    i, j = np.nonzero(allowed)
    if 16 * len(i) < allowed.size:
        score = np.concatenate([np.einsum("ij,ij->i", anchors.vectors[a[i[k : k + 4096]]], rows.vectors[r[j[k : k + 4096]]]) for k in range(0, len(i), 4096)] or [np.zeros(0)])
    else:
        score = (anchors.vectors[a] @ rows.vectors[r].T)[i, j]
    return a[i], r[j], score


class BestLists:
    """The ``size`` best different (score, id) pairs of each list: higher scores first, ties by smaller id."""

    def __init__(self, n_lists: int, size: int):
        self.size = size
        self.list, self.score, self.id = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        self.least = np.full(n_lists, -np.inf)  # what a newcomer must reach

    def add(self, of_list: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        enough = score >= self.least[of_list]
        of_list, score, row_id = (np.concatenate([old, new[enough]]) for old, new in ((self.list, of_list), (self.score, score), (self.id, row_id)))
        order = np.lexsort((row_id, -score, of_list))
        of_list, score, row_id = of_list[order], score[order], row_id[order]
        new = np.ones(len(order), bool)
        new[1:] = (of_list[1:] != of_list[:-1]) | (score[1:] != score[:-1]) | (row_id[1:] != row_id[:-1])
        of_list, score, row_id = of_list[new], score[new], row_id[new]
        place = np.arange(len(of_list)) - np.searchsorted(of_list, of_list)
        kept = place < self.size
        self.least[of_list[place == self.size - 1]] = score[place == self.size - 1]
        self.list, self.score, self.id = of_list[kept], score[kept], row_id[kept]


def _tiles(batches, n_anchors: int):
    step = max(TILE_PAIRS // max(n_anchors, 1), 64)
    for batch in batches:
        rows = Block(batch)
        for first in range(0, len(rows.ids), step):
            yield rows.part(first, first + step)


def _find_positives(anchors: Block, size: int):
    """Task: the best rows of each anchor's label, other than the anchor."""

    def find(batches):
        best = BestLists(len(anchors.ids), size)
        for rows in _tiles(batches, len(anchors.ids)):
            allowed = (anchors.labels[:, None] == rows.labels) & (anchors.ids[:, None] != rows.ids)
            a, r, score = scored_pairs(anchors, rows, allowed, best.least, np.full(len(anchors.ids), np.inf))
            best.add(a, score, rows.ids[r])
        n = len(best.list)
        yield pa.RecordBatch.from_arrays([pa.array(anchors.ids[best.list]), pa.nulls(n, pa.int64()), pa.nulls(n, pa.float64()), pa.array(best.id), pa.array(best.score)], names=_names())

    return find


def _find_negatives(anchors: Block, positive_ids: np.ndarray, positive_scores: np.ndarray, size: int, least_percent: int):
    """Task: for each anchor and positive, the best rows of other labels that score from the given percentage of the
    positive's score up to all of it. Anchors with fewer positives have NaN scores, which nothing reaches."""
    per_anchor = positive_scores.shape[1]

    def find(batches):
        best = BestLists(positive_scores.size, size)
        high = np.where(np.isnan(positive_scores), -np.inf, positive_scores).max(1)
        for rows in _tiles(batches, len(anchors.ids)):
            reach = np.maximum(best.least.reshape(positive_scores.shape), positive_scores * least_percent / 100)
            low = np.where(np.isnan(reach), np.inf, reach).min(1)
            allowed = (anchors.labels[:, None] != rows.labels) & (anchors.ids[:, None] != rows.ids)
            a, r, score = scored_pairs(anchors, rows, allowed, low, high)
            for k in range(per_anchor):
                hard = (least_percent * positive_scores[a, k] <= 100 * score) & (score <= positive_scores[a, k])
                best.add(a[hard] * per_anchor + k, score[hard], rows.ids[r[hard]])
        a, k = np.divmod(best.list, per_anchor)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchors.ids[a], positive_ids[a, k], positive_scores[a, k], best.id, best.score)], names=_names())

    return find


def _names() -> list[str]:
    return [field.split()[0] for field in _FOUND.split(", ")]


def _merge(found: DataFrame, size: int) -> DataFrame:
    """The best rows of every list over what all tasks found: at most ``size`` rows of each task."""
    lists = found.groupBy("anchor_id", "positive_id", "positive_score").agg(F.collect_set(F.struct((-F.col("score")).alias("cost"), "row_id")).alias("rows"))
    return lists.select("anchor_id", "positive_id", "positive_score", F.posexplode(F.slice(F.array_sort("rows"), 1, size)).alias("place", "row")).select(
        "anchor_id", "positive_id", "positive_score", (F.col("place") + 1).alias("rank"), F.col("row.row_id").alias("row_id"), (-F.col("row.cost")).alias("score")
    )


def hard_negatives(vectors: DataFrame, anchor: Column, n_positives: int = 5, n_negatives: int = 5, least_percent: int = 80, scale: float = 256.0) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` from ``vec_id, label, vector``.

    ``anchor`` marks the rows to mine for. An anchor's positives are its best other rows of the same label; for each,
    the negatives are the best rows of other labels with at least ``least_percent`` of the positive's score and at
    most all of it. Components are rounded down to multiples of 1 / ``scale``, so scores are whole numbers, exact up
    to 2^53 (null beyond 2^63), and equal on any cluster; ties go to the smaller id.

    Rows without a label or a finite vector take no part. Rows that repeat exactly count once; of several anchors
    under one id, that with the smallest label and vector counts; other rows under one id count each. An anchor
    without positives or without fitting negatives gives no row, and so does an empty table.
    """
    stored = store_summaries(vectors.select("vec_id", "label", "vector"), scale)
    marked = stored.where(anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector", "summary")).alias("row")).select("vec_id", "row.*")
    size = marked.agg(F.count("*"), F.max(F.size("vector") + F.size("summary"))).first()
    blocks = max(-(-size[0] * 8 * (size[1] or 1) // ANCHOR_BYTES), 1)
    found = []
    for number in range(blocks):
        anchors = Block(marked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow())
        if not len(anchors.ids):
            continue
        order = np.argsort(anchors.ids)
        positives = _merge(stored.mapInArrow(_find_positives(anchors, n_positives), _FOUND), n_positives).toArrow()
        place = order[np.searchsorted(anchors.ids[order], positives["anchor_id"].to_numpy())], positives["rank"].to_numpy() - 1
        ids, scores = np.zeros((len(order), n_positives), np.int64), np.full((len(order), n_positives), np.nan)
        ids[place], scores[place] = positives["row_id"].to_numpy(), positives["score"].to_numpy()
        found.append(_merge(stored.mapInArrow(_find_negatives(anchors, ids, scores, n_negatives, least_percent), _FOUND), n_negatives))
    if not found:
        found = [_merge(vectors.sparkSession.createDataFrame([], _FOUND), n_negatives)]
    return reduce(DataFrame.unionAll, found).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("row_id").alias("negative_id"),
        F.col("positive_score").try_cast("bigint").alias("positive_score"), F.col("score").try_cast("bigint").alias("negative_score"),
    )
