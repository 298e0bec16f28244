"""Personal data in texts: fixed rules, and boosted trees that judge what the rules miss.

Two sets of patterns read every text. The rules find e-mail and IP addresses, card and phone numbers that stand alone
and pass their checks. The proposals are wider and overlap: they also find a phone number that runs into a card
number, or an address with "(at)". Gradient-boosted trees learn from the format of a span and the characters around
it which proposals look like what the rules find. Per kind, half of the texts set the score from which proposals are
right often enough, and those are added to the rules' spans.

All of it is built-in Spark functions and Spark's own tree learner. Positions count characters (code points).
"""

from __future__ import annotations

import re
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import checkpoint_root

KINDS = ("email", "ip", "card", "phone")
#: The rules. Runs that a match can only begin at the start of are tried there once, so long runs cost no more than others.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Wider patterns, and the kinds that each may turn out to be.
PROPOSALS = {
    "address": (r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++(?:@| ?[(\[]at[)\]] ?)[\p{L}0-9.-]++", ("email",)),
    "digits": (r"(?<![\p{L}0-9])[0-9]{7,19}+(?![\p{L}0-9])", ("card", "phone")),
    "fours": (r"(?<![\p{L}0-9])[0-9]{4}(?:[ -][0-9]{4}){3}(?![\p{L}0-9])", ("card",)),
    "dotted": (r"(?<![\p{L}0-9])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![\p{L}0-9])", ("ip",)),
    "grouped": (r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|(?<![\p{L}0-9])[0-9]{2,4})(?:[ .-]{1,2}[0-9]{2,4}){2,3}(?![\p{L}0-9])", ("phone",)),
}
#: Share of a kind's added spans that must be right by the rules, among those with at least the chosen score.
LEAST_PRECISION = 0.9
FEATURES = ("kind", "digits", "letters", "groups", "longest_group", "plus", "check_digit", "bytes_only", "dot_after_at", "before", "after")
_BLOCK = 256


def running_totals(numbers: Column) -> Column:
    """Sum of each number and all before it. Long arrays are added up in blocks, as each append copies the list."""
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / _BLOCK).cast("int")), lambda b: F.slice(numbers, b * _BLOCK + 1, F.lit(_BLOCK)))
    start = lambda total, kind: F.struct(total.alias("total"), F.array().cast(kind).alias("sums"))

    def add(state: Column, number: Column) -> Column:
        total = state["total"] + number
        return F.struct(total.alias("total"), F.concat(state["sums"], F.array(total)).alias("sums"))

    def add_block(state: Column, block: Column) -> Column:
        sums = F.aggregate(block, start(state["total"], "array<int>"), add, lambda s: s["sums"])
        return F.struct(F.element_at(sums, -1).alias("total"), F.concat(state["sums"], F.array(sums)).alias("sums"))

    return F.flatten(F.aggregate(blocks, start(F.lit(0), "array<array<int>>"), add_block, lambda s: s["sums"]))


def locate(rows: DataFrame, text: str, patterns: dict[str, str]) -> DataFrame:
    """``rows`` with an array column per pattern: ``text``, ``start``, ``end`` (exclusive) and the characters around each match."""
    names = list(patterns)
    rows = rows.withColumns({f"{n}_texts": F.regexp_extract_all(text, F.lit(patterns[n]), F.lit(0)) for n in names})
    rows = rows.withColumns({f"{n}_gaps": F.when(F.size(f"{n}_texts") > 0, F.split(text, patterns[n], -1)) for n in names})
    steps = lambda n: F.zip_with(f"{n}_texts", F.slice(f"{n}_gaps", F.lit(1), F.size(f"{n}_texts")), lambda t, gap: F.length(t) + F.length(gap))
    rows = rows.withColumns({f"{n}_steps": F.when(F.size(f"{n}_texts") > 0, steps(n)) for n in names})
    rows = rows.withColumns({f"{n}_ends": F.when(F.size(f"{n}_texts") > 0, running_totals(F.col(f"{n}_steps"))) for n in names})

    def spans(n: str) -> Column:
        return F.transform(
            f"{n}_texts",
            lambda t, i: F.struct(
                t.alias("text"), (F.get(f"{n}_ends", i) - F.length(t)).alias("start"), F.get(f"{n}_ends", i).alias("end"),
                F.right(F.get(f"{n}_gaps", i), F.lit(1)).alias("before"), F.left(F.get(f"{n}_gaps", i + 1), F.lit(1)).alias("after"),
            ),
        )

    return rows.withColumns({n: spans(n) for n in names}).drop(*(f"{n}_{part}" for n in names for part in ("texts", "gaps", "steps", "ends")))


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the last digit is the right check digit for the others: from the right, every second one counts double."""
    value = lambda i: F.substring(digits, -i, F.lit(1)).cast("int")
    counted = lambda i: F.when(i % 2 == 1, value(i)).otherwise(2 * value(i) - F.when(value(i) > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1))), F.lit(0), lambda s, i: s + F.coalesce(counted(i), F.lit(1))) % 10 == 0


def bytes_only(text: Column) -> Column:
    """Whether all numbers of a dotted text are at most 255."""
    return F.forall(F.split(text, r"\."), lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))


def passes(kind: str, text: Column) -> Column:
    """The check of each rule on what its pattern matched."""
    n = F.length(digits_of(text))
    return {"email": F.lit(True), "ip": bytes_only(text), "card": n.between(13, 19) & luhn(digits_of(text)), "phone": n.between(9, 15)}[kind]


def describe(kind: str, span: Column) -> Column:
    """Format and surroundings of a proposed span as whole numbers, capped so that few different combinations exist."""
    text = span["text"]
    groups = F.filter(F.split(text, "[^0-9]+"), lambda g: g != "")
    around = lambda c: F.when(c == "", 0).when(c.rlike(r"\s"), 1).when(c.rlike(r"[\p{L}0-9]"), 2).when(c.rlike("[\"'=:<>]"), 3).otherwise(4)
    values = (
        F.lit(KINDS.index(kind)), F.least(F.length(digits_of(text)), F.lit(20)), F.least(F.length(F.regexp_replace(text, r"[^\p{L}]", "")), F.lit(3)),
        F.least(F.size(groups), F.lit(6)), F.least(F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)), F.lit(20)),
        text.startswith("+").cast("int"), (F.length(digits_of(text)).between(13, 19) & luhn(digits_of(text))).cast("int"), bytes_only(text).cast("int"),
        text.rlike(r"(@|at[)\]] ?)[^.]+\.[^.]").cast("int"), around(span["before"]), around(span["after"]),
    )
    return F.struct(*(v.cast("int").alias(name) for name, v in zip(FEATURES, values, strict=True)))


def read_spans(documents: DataFrame) -> DataFrame:
    """``doc_id``, a ``row`` number, the rules' spans (``base``) and the ``proposed`` ones with their features; written once."""
    checkpoint_root(documents.sparkSession)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = locate(rows, "text", RULES | {name: pattern for name, (pattern, _) in PROPOSALS.items()})

    def span(kind: str, s: Column) -> list[Column]:
        return [F.lit(KINDS.index(kind)).alias("kind"), s["start"].alias("start"), s["end"].alias("end")]

    def of_rule(kind: str) -> Column:
        return F.transform(F.filter(kind, lambda s: passes(kind, s["text"])), lambda s: F.struct(*span(kind, s)))

    def of_proposal(name: str, kind: str) -> Column:
        return F.transform(name, lambda s: F.struct(*span(kind, s), describe(kind, s).alias("features")))

    base = F.concat(*map(of_rule, KINDS))
    proposed = F.concat(*(of_proposal(name, kind) for name, (_, kinds) in PROPOSALS.items() for kind in kinds))
    return rows.select("doc_id", F.monotonically_increasing_id().alias("row"), base.alias("base"), proposed.alias("proposed")).checkpoint()


def beside_rules(found: DataFrame) -> DataFrame:
    """One row per proposal: ``row, kind, start, end, features``, whether it meets a span of the rules (``known``), and one of its own kind (``right``)."""
    filled = found.where(F.size("proposed") > 0)
    base = filled.select("row", F.explode("base").alias("s")).select("row", "s.*", F.lit(None).cast(_feature_type()).alias("features"))
    spans = filled.select("row", F.explode("proposed").alias("s")).select("row", "s.*").unionByName(base)
    by_start = Window.partitionBy("row").orderBy("start", "end")
    before, after = by_start.rowsBetween(Window.unboundedPreceding, -1), by_start.rowsBetween(1, Window.unboundedFollowing)

    def meets(kind: int | None) -> Column:
        of_rule = F.col("features").isNull() if kind is None else F.col("features").isNull() & (F.col("kind") == kind)
        ends, starts = F.max(F.when(of_rule, F.col("end"))).over(before), F.min(F.when(of_rule, F.col("start"))).over(after)
        return F.coalesce(ends > F.col("start"), F.lit(False)) | F.coalesce(starts < F.col("end"), F.lit(False))

    right = reduce(lambda a, b: a | b, ((F.col("kind") == n) & F.col(f"meets_{n}") for n in range(len(KINDS))))
    spans = spans.withColumns({"known": meets(None), **{f"meets_{n}": meets(n) for n in range(len(KINDS))}}).where("features is not null")
    return spans.withColumn("right", right).drop(*(f"meets_{n}" for n in range(len(KINDS))))


def _feature_type() -> str:
    return f"struct<{','.join(f'{name}:int' for name in FEATURES)}>"


class SpanModel(NamedTuple):
    """Boosted trees, each as nested (feature, threshold, if at most, if above) with numbers as leaves, and a least score per kind."""

    trees: list[tuple[float, tuple | float]]
    least: dict[int, float]

    def score(self, features: str | Column = "features") -> Column:
        features = F.col(features) if isinstance(features, str) else features

        def walk(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            number, threshold, low, high = node
            return F.when(features[FEATURES[number]] <= threshold, walk(low)).otherwise(walk(high))

        margin = reduce(lambda a, b: a + b, (walk(tree) * weight for weight, tree in self.trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))


def read_trees(description: str) -> list[tuple[float, tuple | float]]:
    """The trees of a fitted model from the text in which Spark describes them."""
    lines = iter(description.splitlines())

    def node():
        line = next(lines)
        if leaf := re.search(r"Predict: (\S+)", line):
            return float(leaf[1])
        number, threshold = re.search(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = node()
        next(lines)  # the "Else" line
        return int(number), float(threshold), low, node()

    return [(float(found[1]), node()) for line in lines if (found := re.search(r"Tree \d+ \(weight (\S+)\)", line))]


def fit_spans(proposals: DataFrame, trees: int = 8, depth: int = 4) -> SpanModel:
    """Fit on one half of the texts and set the least scores on the other. Equal spans are counted first, so the
    learner sees each combination of features once, with its weight, however large the corpus."""
    half = F.pmod(F.xxhash64("row"), F.lit(2)).alias("half")
    counted = proposals.groupBy("features", F.col("right").cast("double").alias("label"), half).agg(F.count("*").cast("double").alias("n")).checkpoint()
    fitted = counted.where("half = 0").select("features.*", "label", "n")
    if fitted.isEmpty():
        return SpanModel([], {})
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="x").transform(fitted)
    learner = GBTClassifier(featuresCol="x", labelCol="label", weightCol="n", maxIter=trees, maxDepth=depth, stepSize=0.5, seed=7)
    model = SpanModel(read_trees(learner.fit(rows).toDebugString), {})
    from_top = Window.partitionBy("kind").orderBy(F.desc("score"))
    judged = counted.where("half = 1").select(F.col("features.kind").alias("kind"), "label", "n", model.score().alias("score"))
    judged = judged.withColumn("precision", F.sum(F.col("label") * F.col("n")).over(from_top) / F.sum("n").over(from_top))
    least = judged.where(F.col("precision") >= LEAST_PRECISION).groupBy("kind").agg(F.min("score").alias("score")).collect()
    return model._replace(least={r.kind: r.score for r in least})


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` for every row of ``documents(doc_id, text)``.

    Both are arrays of ``kind`` (its place in ``KINDS``), ``start`` and ``end``, by kind and start. ``spans`` holds the
    rules' spans and the added ones. A proposal that meets a rule's span, or lies within another added one, is not
    added. Null and empty texts have no spans, repeated rows each give one row, and without any proposal none is added.
    """
    found = read_spans(documents)
    proposals = beside_rules(found).checkpoint()
    model = fit_spans(proposals)
    least = reduce(lambda c, k: c.when(F.col("kind") == k, model.least[k]), model.least, F.when(F.lit(False), 2.0)).otherwise(2.0)
    added = proposals.where("not known").withColumn("score", model.score()).where(F.col("score") >= least)
    earlier = Window.partitionBy("row").orderBy("start", F.desc("end"), F.desc("score"), "kind").rowsBetween(Window.unboundedPreceding, -1)
    added = added.withColumn("covered", F.max("end").over(earlier)).where("covered is null or covered < end")
    added = added.groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added"))
    all_spans = F.array_sort(F.concat("base", F.coalesce("added", F.array().cast("array<struct<kind:int,start:int,end:int>>"))))
    return found.join(added, "row", "left").select("doc_id", F.array_sort("base").alias("base"), all_spans.alias("spans"))


def show_spans(spans: str | Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(text: str | Column, spans: str | Column) -> Column:
    """The text with every span replaced by its kind in brackets; what overlapping spans share is replaced once."""
    names, text = F.array(*map(F.lit, KINDS)), F.col(text) if isinstance(text, str) else text
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def replace(state: Column, s: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        shown = F.when(s["end"] > state["at"], F.concat(kept, F.lit("["), F.get(names, s["kind"]), F.lit("]"))).otherwise("")
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["out"], shown).alias("out"))

    return F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), replace, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def list_personal_data(spark, data_dir: str) -> DataFrame:
    """Number of spans of each kind that the rules find in every document, their digest, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    of_kind = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(of_kind, KINDS), F.sha2(show_spans("base"), 256).alias("base_sha256"), show_spans("spans").alias("spans"))
