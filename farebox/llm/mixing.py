"""Mixing documents to target weights over a tree of groups, such as domain, language and source.

Every node of the tree has a weight among its siblings. The token budget flows from the root down. A node that
cannot use its share, even with all allowed repeats of its texts, passes the rest to its siblings first; only what
all siblings together cannot use reaches the nodes above. Each leaf then takes its texts in a seeded random order,
whole epochs first, and of the last epoch the prefix that fills the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.grouptables import join_group_table
from farebox.session import checkpoint_root

MAX_EPOCHS = 4
BUCKET_ROWS = 5000
SEED = 11
#: A leaf's texts lie at random places on a line of this length; its buckets are equal parts of the line.
LINE = 1 << 40


def word_count(text: Column) -> Column:
    """Number of words, the token measure of the mix."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def fill_budgets(leaves: DataFrame, levels: list[str], weights: list[Column], total: Column, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Budget in tokens for every leaf.

    ``leaves`` has the columns ``levels`` and ``tokens``. ``weights`` gives each level's weight as a column over
    the levels down to it; negative or null weights count as zero. Siblings share a budget in proportion to their
    weights until one is full: with siblings in order of capacity / weight, a prefix of them is full and the rest
    get equal parts per weight, which running sums find without a loop.
    """
    nodes = leaves.withColumn("capacity", F.col("tokens").cast("double") * max_epochs)
    tree = [nodes.select(*levels, "capacity")]
    for depth in range(len(levels) - 1, 0, -1):
        usable = F.when(weights[depth] > 0, F.col("capacity")).otherwise(0.0)  # a child of no weight takes nothing
        tree.insert(0, tree[0].groupBy(*levels[:depth]).agg(F.sum(usable).alias("capacity")))
    budgets = None
    for depth, (level, weight) in enumerate(zip(tree, weights, strict=True)):
        parents = levels[:depth]
        if budgets is None:
            level = level.withColumn("share", total.cast("double"))
        else:
            above = budgets.select(*(F.col(k).alias(f"parent_{k}") for k in parents), F.col("budget").alias("share"))
            level = level.join(above, [F.col(k) == F.col(f"parent_{k}") for k in parents]).drop(*(f"parent_{k}" for k in parents))
        level = level.withColumn("weight", F.greatest(F.coalesce(weight.cast("double"), F.lit(0.0)), F.lit(0.0)))
        siblings = Window.partitionBy(*(parents or [F.lit(0)])).orderBy(F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).asc_nulls_last(), levels[depth])
        before, rest = siblings.rowsBetween(Window.unboundedPreceding, -1), siblings.rowsBetween(0, Window.unboundedFollowing)
        left = F.col("share") - F.coalesce(F.sum(F.when(F.col("weight") > 0, F.col("capacity"))).over(before), F.lit(0.0))
        level = level.withColumn("per_weight", F.greatest(left, F.lit(0.0)) / F.nullif(F.sum("weight").over(rest), F.lit(0.0)))
        full = F.col("capacity") <= F.col("per_weight") * F.col("weight")
        all_of_group = Window.partitionBy(*(parents or [F.lit(0)]))
        level = level.withColumn("level_of_rest", F.max(F.when(~full, F.col("per_weight"))).over(all_of_group))
        budget = F.when(F.col("weight") <= 0, 0.0).otherwise(F.least("capacity", F.coalesce(F.col("level_of_rest"), F.lit(float("inf"))) * F.col("weight")))
        budgets = level.select(*levels[: depth + 1], budget.alias("budget"))
    return budgets


def mix_documents(documents: DataFrame, levels: dict[str, Column], weights: list[Column], total_tokens: int | None = None, max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """Every row of ``documents`` as the struct ``row``, with its levels, ``n_tokens`` and ``copies``: how often the mix holds it.

    ``levels`` names the tree's levels with a column for each; a null group is called ``(none)``. Without
    ``total_tokens`` the mix is as large as the input. A leaf's budget is met up to one text; exact repeats of a row
    have one place in the order and are taken or left together. Empty texts have no tokens; one is held as often
    as the texts around it.
    """
    checkpoint_root(documents.sparkSession)
    names = list(levels)
    place = F.xxhash64("doc_id", "text", F.lit(seed))
    rows = documents.select(
        F.struct("*").alias("row"), *(F.coalesce(c.cast("string"), F.lit("(none)")).alias(k) for k, c in levels.items()),
        word_count(F.col("text")).alias("n_tokens"), place.alias("place"),
    )
    narrow = rows.drop("row").checkpoint()  # names and numbers only; all further sums read this copy
    leaves = narrow.groupBy(*names).agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("n_rows")).checkpoint()
    total = F.lit(float(total_tokens)) if total_tokens is not None else leaves.select(F.sum("tokens").cast("double")).scalar()
    budgets = fill_budgets(leaves, names, weights, total, max_epochs)
    plan = leaves.join(budgets, names).select(
        *names, "tokens", "n_rows", "budget", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0).cast("int").alias("epochs"),
    ).withColumn("rest", F.greatest(F.col("budget") - F.col("epochs") * F.col("tokens"), F.lit(0.0)))

    order = F.pmod(F.xxhash64("place", "epochs"), F.lit(LINE))
    bucket = F.floor(order * F.ceil(F.col("n_rows") / BUCKET_ROWS) / LINE)
    placed = join_group_table(narrow, plan, names).withColumn("order", order).withColumn("bucket", bucket)
    upto = Window.partitionBy(*names).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = placed.groupBy(*names, "bucket", "rest").agg(F.sum("n_tokens").alias("in_bucket"))
    last = (  # the bucket in which the budget of the last epoch runs out
        buckets.withColumn("before", F.coalesce(F.sum("in_bucket").over(upto), F.lit(0)))
        .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("in_bucket") > F.col("rest"))).select(*names, "bucket", "before")
    )
    within = Window.partitionBy(*names).orderBy("order").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (
        join_group_table(placed, last.withColumnRenamed("before", "before_bucket"), [*names, "bucket"]).where("before_bucket is not null")
        .withColumn("upto", F.col("before_bucket") + F.sum("n_tokens").over(within))
        .where(F.col("upto") > F.col("rest")).groupBy(*names).agg(F.min("order").alias("end"))
    )
    final = plan.join(ends, names, "left").select(*names, "epochs", F.when(F.col("rest") > 0, F.coalesce("end", F.lit(LINE))).otherwise(0).alias("end"))
    copies = F.col("epochs") + (order < F.col("end")).cast("int")
    return join_group_table(rows, final, names).select("row", *names, "n_tokens", copies.alias("copies"))


def training_mix(documents: DataFrame) -> DataFrame:
    """The mix for training: half web text (sources src0 to src9) and half curated text, English at twice the
    weight of any other language, and sources alike."""
    domain = F.when(F.col("source").rlike("^src[0-9]$"), "web").when(F.col("source").isNotNull(), "curated")
    weights = [F.lit(1.0), F.when(F.col("language") == "en", 2.0).otherwise(1.0), F.lit(1.0)]
    return mix_documents(documents, {"domain": domain, "language": F.col("lang"), "origin": F.col("source")}, weights)


def mix_sources(spark, data_dir: str) -> DataFrame:
    """For every document, how often the training mix holds it; 0 if it is left out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    return training_mix(documents).select("row.doc_id", "domain", "language", "origin", "n_tokens", "copies")
