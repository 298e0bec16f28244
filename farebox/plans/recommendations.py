"""Destinations for customers to try, from what customers with similar trips buy.

A city's score is the chance of ending there on a random walk: from the customer to one of its destinations, to one of
all customers who have that destination, to one of that customer's destinations. The last two steps depend on cities
only, so they are one table of city pairs. Customers with the same destinations get the same scores and are served
together, and their scores are products of blocks of that table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.joins import lookup_join
from farebox.plans.features import export
from farebox.session import checkpoint_root

TOP = 10
# Destinations of a set whose pairs one row forms; larger sets are dealt over several tasks.
SLICE = 256
# Size of a block of the table of city pairs, and the sets of destinations that meet a block in one task. The table is
# sent to one task for every SETS_AT_ONCE sets, so it adds little to what the sets themselves take.
BLOCK_CELLS = 8_000_000
SETS_AT_ONCE = 500_000
# Cells of the score table that a task holds at once, if no single set needs more.
_AT_ONCE = 4_000_000


def destination_sets(data: DataFrame) -> DataFrame:
    """``email`` and ``cities``, its distinct destinations in order; empty texts and nulls are left out."""
    rows = data.select("email", F.col("out_dest_city").alias("city")).where("email <> '' and city <> ''").distinct()
    return rows.groupBy("email").agg(F.array_sort(F.collect_list("city")).alias("cities"))


def city_steps(sets: DataFrame) -> DataFrame:
    """``city``, ``destination``, ``chance``: from a city to a random customer who has it, and on to one of its cities.

    ``sets`` holds ``cities`` and the number ``n`` of customers who have exactly these. Tasks add up their pairs before
    any are sent on, so what is shuffled grows with the pairs of cities and not with the customers.
    """
    slices = F.transform(F.sequence(F.lit(0), F.floor((F.size("cities") - 1) / SLICE).cast("int")), lambda k: F.slice("cities", k * SLICE + 1, F.lit(SLICE)))
    dealt = sets.select("n", "cities", F.explode(slices).alias("part")).repartition(F.xxhash64("part", "cities"))
    pairs = dealt.select("n", "cities", F.explode("part").alias("city")).select("city", (F.col("n") / F.size("cities")).alias("weight"), F.explode("cities").alias("destination"))
    sums = pairs.groupBy("city", "destination").agg(F.sum("weight").alias("weight"))
    owners = sets.select("n", F.explode("cities").alias("city")).groupBy("city").agg(F.sum("n").alias("owners"))
    return sums.join(owners, "city").select("city", "destination", (F.col("weight") / F.col("owners")).alias("chance"))


def _best_in_block(top: int):
    """Task: for each set of destinations, the ``top`` other cities among the block's columns."""

    def best(sets: pd.DataFrame, steps: pd.DataFrame) -> pd.DataFrame:
        out = [(np.zeros(0, int), np.zeros(0, object), np.zeros(0))]
        if len(sets) and len(steps):
            rows, columns = (pd.Index(np.sort(steps[c].unique())) for c in ("city", "destination"))  # text order settles ties
            table = np.zeros((len(rows) + 1, len(columns)))  # the last row is for cities without a step into this block
            table[rows.get_indexer(steps["city"]), columns.get_indexer(steps["destination"])] = steps["chance"]
            for first, last in _parts(sets["cities"].map(len).to_numpy(), max(_AT_ONCE // len(columns), 1)):
                cities = sets["cities"].iloc[first:last]
                size = cities.map(len).to_numpy()
                flat, start = np.concatenate(cities.to_list()), np.cumsum(size) - size
                score = np.add.reduceat(table[rows.get_indexer(flat)], start) / size[:, None]
                own = columns.get_indexer(flat)
                score[np.repeat(np.arange(len(size)), size)[own >= 0], own[own >= 0]] = 0
                order = np.argsort(-np.round(score, 12), axis=1, kind="stable")[:, :top]
                chosen = np.take_along_axis(score, order, 1)
                who, place = np.nonzero(chosen > 0)
                out.append((who + first, columns.to_numpy()[order[who, place]], chosen[who, place]))
        who, destination, score = (np.concatenate(x) for x in zip(*out, strict=True))
        return pd.DataFrame({"set_key": sets["set_key"].to_numpy()[who], "destination": destination, "score": score})

    return best


def _parts(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Runs of sets with at most ``limit`` cities together; a larger set is a run of its own."""
    ends, first = np.cumsum(sizes), 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + limit, "right")))
        yield first, last
        first = last


def recommend_destinations(data: DataFrame, top: int = TOP, block_cells: int = BLOCK_CELLS, sets_at_once: int = SETS_AT_ONCE) -> DataFrame:
    """Per customer, the ``top`` cities with the highest score above 0 that it has not bought; fewer if there are fewer.

    Scores that agree to 12 decimals are tied and rank by name.
    """
    checkpoint_root(data.sparkSession)
    people = destination_sets(data).withColumn("set_key", F.sha2(F.to_json("cities"), 256)).checkpoint()
    sets = people.groupBy("set_key").agg(F.any_value("cities").alias("cities"), F.count(F.lit(1)).alias("n")).checkpoint()
    steps = city_steps(sets).checkpoint()
    n_cities = steps.select("city").distinct().count()
    n_blocks = max(-(-n_cities * n_cities // block_cells), 1)
    n_parts = max(-(-sets.count() // sets_at_once), 1)

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = sets.select("set_key", "cities", F.pmod(F.xxhash64("set_key"), F.lit(n_parts)).cast("int").alias("part"), every(n_blocks).alias("block"))
    tables = steps.withColumn("block", F.pmod(F.xxhash64("destination"), F.lit(n_blocks)).cast("int")).select("*", every(n_parts).alias("part"))
    found = asked.groupBy("block", "part").cogroup(tables.groupBy("block", "part")).applyInPandas(_best_in_block(top), "set_key string, destination string, score double")
    order = F.struct((-F.round("score", 12)).alias("least"), "destination", "score")
    best = found.groupBy("set_key").agg(F.slice(F.array_sort(F.collect_list(order)), 1, top).alias("best")).checkpoint()
    rows = lookup_join(people.select("email", "set_key"), best, "set_key", limit=2 << 20)  # a list is some ten times its key
    return rows.select("email", F.posexplode("best").alias("place", "b")).select("email", (F.col("place") + 1).alias("rank"), "b.destination", "b.score")


def destination_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend_destinations(export(spark, data_dir))


# The random walk step by step, customer by customer.
DESTINATION_RECOMMENDATIONS_SQL = """WITH d AS (SELECT DISTINCT email, out_dest_city AS city FROM travel_export WHERE email <> '' AND out_dest_city <> ''),
k AS (SELECT email, count(*) AS k FROM d GROUP BY email), o AS (SELECT city, count(*) AS o FROM d GROUP BY city),
w AS (SELECT x.city, y.city AS destination, sum(1.0::DOUBLE / k / o) AS chance FROM d x JOIN d y USING (email) JOIN k USING (email) JOIN o ON o.city = x.city GROUP BY ALL),
s AS (SELECT email, destination, sum(chance / k) AS score FROM d JOIN k USING (email) JOIN w USING (city) GROUP BY ALL),
r AS (SELECT email, row_number() OVER (PARTITION BY email ORDER BY round(score, 12) DESC, destination) AS rank, destination, score
      FROM s ANTI JOIN d ON d.email = s.email AND d.city = s.destination)
SELECT email, rank, destination, score FROM r WHERE rank <= 10"""
