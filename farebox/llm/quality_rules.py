"""Quality rules whose cut-offs adapt to each language and source.

Each text gets a few shares (symbols, capitals, repeated lines). Mergeable quantile sketches of these shares,
one per language and source, give the usual range of each group, and a text far above the range of its group
is rejected. The range of a group is never wider than that of its language, so that a source full of junk does not
set its own limit. The fewer texts a group has, the more its range leans towards that of its language, and a
language's towards that of all texts: the sketches of the groups are merged for that, so the texts are read once for
all levels.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.grouptables import join_group_table
from farebox.llm.textbatch import NOT_WHITE, find_words, mix, span_hashes, structs, sums, text_udf, windows
from farebox.session import checkpoint_root

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
#: Shares under an adaptive limit, each with the least distance from median to limit that makes a text odd.
#: It keeps groups in which nearly all texts have a share of zero from rejecting a text for one symbol.
ADAPTIVE = {"symbol_share": 0.05, "capital_share": 0.25, "dup_line_share": 0.5}
SPREADS = 6.0
#: With this many texts, a group's own range counts as much as the range of the level above.
EVEN_ROWS = 20

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_TEXT_KEY = np.uint64(0x9E3779B97F4A7C15)
METRICS = "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,symbol_share:double,capital_share:double,dup_line_share:double>"


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    order = np.argsort(keys)
    same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    flags = np.zeros(len(keys), bool)
    flags[order[same]] = flags[order[same + 1]] = True
    return flags


def _metrics(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    n = len(offsets) - 1
    words = find_words(data, offsets)
    n_words = np.bincount(words.text, minlength=n)
    word_chars = sums(NOT_WHITE[data] & ((data & 0xC0) != 0x80), offsets)
    n_symbols = sums(_SYMBOLS[data], offsets)
    capitals, letters = sums((data >= 65) & (data <= 90), offsets), sums(((data | 32) >= 97) & ((data | 32) <= 122), offsets)

    keys, first = windows(words, REPEAT_WINDOW)
    starts = first[_repeated(mix(keys ^ words.text[first].astype(np.uint64) * _TEXT_KEY))]
    steps = np.zeros(len(words.text) + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + REPEAT_WINDOW, -1)
    n_repeat = np.bincount(words.text[np.cumsum(steps)[:-1] > 0], minlength=n)

    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    edge[:-1] |= data == 10
    edge[1:] |= data == 10
    at = np.flatnonzero(edge)
    begin, end = at[:-1], at[1:]
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, begin)  # a line with a word
    begin, end = begin[filled], end[filled]
    text = np.searchsorted(offsets, begin, "right") - 1
    lines = np.bincount(text, minlength=n)
    keys = mix(span_hashes(data, begin, end) ^ text.astype(np.uint64) * _TEXT_KEY)
    n_dup = lines - np.bincount(text[np.unique(keys, return_index=True)[1]], minlength=n)

    share = lambda part, whole: part / np.maximum(whole, 1)
    return structs(
        n_words=n_words, word_chars=word_chars, n_symbols=n_symbols, n_dup_lines=n_dup, n_repeat_words=n_repeat,
        symbol_share=share(n_symbols, word_chars), capital_share=share(capitals, letters), dup_line_share=share(n_dup, lines),
    )


def rule_metrics(text: str | Column = "text") -> Column:
    """Counts and shares of a text; all zero for a null or empty one."""
    return F.coalesce(text_udf(_metrics, METRICS)(text), F.from_json(F.lit("{}"), METRICS))


def _usual_range(levels: list[str], metric: str) -> tuple[Column, Column, Column]:
    """Lower quartile of ``metric``, the distance from it to the median, and from there to the upper quartile.

    ``levels`` go from all texts down to the group. No level has larger distances than the one above it: where
    much of a group is junk, the junk would widen the group's own range until it fits in. The weight of a level
    against the one above grows smoothly with its texts, so that one text more or less does not turn verdicts over.
    """
    usual = None
    for level in levels:
        low, middle, high = (F.col(f"{level}.{metric}")[k] for k in range(3))
        own = (low, middle - low, high - middle)
        if usual is not None:
            bounded = (own[0], F.least(own[1], usual[1]), F.least(own[2], usual[2]))
            weight = F.col(f"{level}.n") / (F.col(f"{level}.n") + EVEN_ROWS)
            own = tuple(above + weight * (x - above) for x, above in zip(bounded, usual, strict=True))
        usual = own
    return usual


def adaptive_limits(metrics: DataFrame) -> DataFrame:
    """Per ``lang`` and ``source``: the highest usual value of each share in ``ADAPTIVE``.

    The limit lies ``SPREADS`` times the distance from the median to the upper quartile above the median, both as
    ``_usual_range`` gives them. A null language or source is a group of its own.
    """
    checkpoint_root(metrics.sparkSession)
    sketches = (
        metrics.groupBy("lang", "source")
        .agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(F.col(m)).alias(m) for m in ADAPTIVE))
        .checkpoint()
    )
    merged = lambda: (F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in ADAPTIVE))
    ranks = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    quartiles = F.struct("n", *(F.kll_sketch_get_quantile_double(F.col(m), ranks).alias(m) for m in ADAPTIVE))
    by_lang = sketches.groupBy("lang").agg(*merged()).select(F.col("lang").alias("of_lang"), quartiles.alias("by_lang"))
    overall = sketches.groupBy().agg(*merged()).select(quartiles.alias("overall"))
    groups = (
        sketches.select("lang", "source", quartiles.alias("own"))
        .join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang"))).withColumn("overall", overall.scalar())
    )
    limits = []
    for m, least in ADAPTIVE.items():
        low, to_median, to_upper = _usual_range(["overall", "by_lang", "own"], m)
        limits.append((low + to_median + F.greatest(SPREADS * to_upper, F.lit(least))).alias(f"{m}_limit"))
    return groups.select("lang", "source", *limits)


def apply_quality_rules(documents: DataFrame) -> DataFrame:
    """Each row of ``documents`` as the struct ``row``, with its metrics, limits and the columns ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under 20 words and texts in which over 30 percent of the words lie in repeated
    runs of eight words. ``kept`` is false for these and for texts above a limit of their language and source.
    """
    rows = documents.select(F.struct("*").alias("row"), "lang", "source", rule_metrics().alias("m"))
    limits = adaptive_limits(documents.select("lang", "source", rule_metrics().alias("m")).select("lang", "source", "m.*"))
    base_failed = (F.col("m.n_words") < MIN_WORDS) | (100 * F.col("m.n_repeat_words") > MAX_REPEAT_PERCENT * F.col("m.n_words"))
    odd = F.lit(False)
    for m in ADAPTIVE:
        odd = odd | (F.col(f"m.{m}") > F.col(f"{m}_limit"))
    return join_group_table(rows, limits, ["lang", "source"]).select(
        "row", "m.*", *(f"{m}_limit" for m in ADAPTIVE), base_failed.alias("base_failed"), (~base_failed & ~odd).alias("kept")
    )


def quality_rules(spark, data_dir: str) -> DataFrame:
    """Counts, limits and verdict of every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    return apply_quality_rules(documents).select("row.doc_id", "*").drop("row")
