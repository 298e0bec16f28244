"""Whether event-interest scores foretell demand: did customers who scored higher for an event buy a ticket to its city?

A customer's score for an event depends only on which states the customer had touched when the event's window opened.
So customers are never paired with events. They are counted per state, day and score, and each event reads off the
counts of its state up to its window. Only customers who did buy are looked at one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators.affinity import EVENT_COLUMNS
from farebox.operators.joins import checked_broadcast
from farebox.plans.features import export
from farebox.session import materialize
from farebox.sources.tables import read_table
from farebox.sources.travel import STATE_COLUMNS, parse_calendar, parse_travel

WINDOW_DAYS = 30
# Stands for "any state"; a purchase never has it, because empty states are null.
ANY_STATE = ""


def touched_states(bought: DataFrame) -> DataFrame:
    """Per customer, ``touched``: each state with the day of the first trip through it, by day."""
    rows = bought.where(F.col("email").isNotNull()).select("email", "purchase_day", *STATE_COLUMNS)
    rows = rows.unpivot(["email", "purchase_day"], list(STATE_COLUMNS), "role", "state").where(F.col("state").isNotNull())
    first = rows.groupBy("email", "state").agg(F.min("purchase_day").alias("day"))
    return first.groupBy("email").agg(F.array_sort(F.collect_list(F.struct("day", "state"))).alias("touched"))


def score_changes(people: DataFrame) -> DataFrame:
    """``state``, ``day``, ``level``, ``change``: how many more customers have touched this state and ``level`` states in all.

    Summed up to a day, the changes say how many customers score 1 / ``level`` for an event in the state. Level 0 of
    ``ANY_STATE`` counts all customers.
    """
    after = people.select("touched", F.posexplode("touched").alias("place", "own"))
    steps = after.select(F.col("own.state").alias("state"), "touched", F.explode(F.sequence(F.col("place"), F.size("touched") - 1)).alias("step"))
    day = lambda at: F.get("touched", at)["day"]
    enters = F.struct(day(F.col("step")).alias("day"), F.lit(1).alias("change"))
    leaves = F.struct(day(F.col("step") + 1).alias("day"), F.lit(-1).alias("change"))
    moves = steps.select("state", (F.col("step") + 1).alias("level"), F.explode(F.array(enters, leaves)).alias("move")).where("move.day is not null")
    everyone = people.select(F.lit(ANY_STATE).alias("state"), F.lit(0).alias("level"), F.struct(day(F.lit(0)).alias("day"), F.lit(1).alias("change")).alias("move"))
    return moves.unionByName(everyone).groupBy("state", "level", "move.day").agg(F.sum("move.change").alias("change"))


def affinity_backtest(data: DataFrame, events: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Per calendar row whose window of ``days`` days the purchases cover: customers, buyers, and the chance (``auc``)
    that a buyer scored higher than a customer who did not buy, equal scores counting half."""
    as_stored = {"to_city": F.col("out_dest_city"), "to_state": F.col("out_dest_state")}
    bought = parse_travel(data.withColumns(as_stored)).where(F.col("purchase_day").isNotNull())
    covered = bought.agg(F.min("purchase_day").alias("first_day"), F.max("purchase_day").alias("last_day")).first()
    events = events.withColumn("opens", F.date_sub("event_date", days - 1)).where((F.col("opens") >= F.lit(covered.first_day)) & (F.col("event_date") <= F.lit(covered.last_day)))
    events = events.withColumn("event", F.to_json(F.struct("event_date", "event_city", "event_state")))
    places = events.select("event", "event_date", "event_city", "event_state", "opens").distinct()

    people = materialize(touched_states(bought))
    asked = places.select("event", "opens", F.explode(F.array(F.nullif(F.col("event_state"), F.lit(ANY_STATE)), F.lit(ANY_STATE))).alias("state"))
    counts = score_changes(people).join(checked_broadcast(asked), "state").where("day < opens").groupBy("event", "level").agg(F.sum("change").alias("customers"))

    same_place = (F.col("to_city") == F.col("event_city")) & (F.col("to_state") == F.col("event_state")) & F.col("purchase_day").between(F.col("opens"), F.col("event_date"))
    buyers = bought.select("email", "purchase_day", "to_city", "to_state").join(checked_broadcast(places), same_place).select("email", "event", "event_state", "opens").distinct()
    known = F.filter("touched", lambda t: t["day"] < F.col("opens"))
    buyers = buyers.join(people, "email").select("event", "event_state", known.alias("known")).where(F.size("known") > 0)
    level = F.when(F.exists("known", lambda t: t["state"] == F.col("event_state")), F.size("known")).otherwise(0)
    buyers = buyers.groupBy("event", level.alias("level")).agg(F.count(F.lit(1)).alias("buyers"))

    of_event = Window.partitionBy("event")  # one row per score
    scores = counts.join(buyers, ["event", "level"], "full").select("event", "level", F.coalesce("customers", F.lit(0)).alias("customers"), F.coalesce("buyers", F.lit(0)).alias("buyers"))
    with_share = F.sum(F.when(F.col("level") > 0, F.col("customers")).otherwise(0)).over(of_event)
    scores = scores.withColumn("customers", F.when(F.col("level") == 0, F.col("customers") - with_share).otherwise(F.col("customers")))
    scores = scores.withColumn("others", F.col("customers") - F.col("buyers"))
    lower = of_event.orderBy(F.when(F.col("level") == 0, 0.0).otherwise(1 / F.col("level"))).rowsBetween(Window.unboundedPreceding, -1)
    scores = scores.withColumn("beaten", F.coalesce(F.sum("others").over(lower), F.lit(0)) + F.col("others") / 2)
    pairs = F.sum("buyers").cast("double") * F.sum("others")
    found = scores.groupBy("event").agg(
        F.sum("customers").alias("customers"), F.sum("buyers").alias("buyers"), (F.sum(F.col("buyers") * F.col("beaten")) / F.nullif(pairs, F.lit(0.0))).alias("auc")
    )
    return events.join(found, "event", "left").select(
        *EVENT_COLUMNS,
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"), F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"), "auc",
    )


def event_affinity_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return affinity_backtest(export(spark, data_dir), parse_calendar(read_table(spark, data_dir, "calendar_events")))


# States touched before each event's window, scored and compared pair by pair.
EVENT_AFFINITY_BACKTEST_SQL = """WITH p AS (
  SELECT *, try_strptime(purchase_date, '%Y-%m-%d')::DATE AS day FROM travel_export
  WHERE regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(purchase_date, '%Y-%m-%d') IS NOT NULL
), r AS (SELECT min(day) AS a, max(day) AS b FROM p),
e AS (SELECT *, row_number() OVER () AS k FROM (SELECT event_name, strptime(event_date, '%d/%m/%Y')::DATE AS ed, event_city, event_state FROM calendar_events), r
      WHERE ed - 29 >= a AND ed <= b),
t AS (SELECT email, state, min(day) AS day FROM (SELECT email, day, unnest([out_origin_state, out_dest_state, ret_origin_state, ret_dest_state]) AS state FROM p)
      WHERE email <> '' AND state <> '' GROUP BY ALL),
s AS (SELECT k, email, CASE WHEN bool_or(coalesce(state = event_state, false)) THEN 1.0 / count(*) ELSE 0 END AS score FROM e JOIN t ON t.day < e.ed - 29 GROUP BY k, email),
b AS (SELECT DISTINCT k, email FROM e JOIN p ON out_dest_city = event_city AND out_dest_state = event_state AND p.day BETWEEN e.ed - 29 AND e.ed),
l AS (SELECT s.*, b.email IS NOT NULL AS bought FROM s LEFT JOIN b USING (k, email)),
n AS (SELECT k, count(*) AS customers, count(*) FILTER (bought) AS buyers FROM l GROUP BY k),
u AS (SELECT x.k, avg(CASE WHEN x.score > y.score THEN 1.0 WHEN x.score = y.score THEN 0.5 ELSE 0 END) AS auc FROM l x JOIN l y ON x.k = y.k AND x.bought AND NOT y.bought GROUP BY x.k)
SELECT event_name, ed AS event_date, event_city, event_state, coalesce(customers, 0) AS customers, coalesce(buyers, 0) AS buyers, auc
FROM e LEFT JOIN n USING (k) LEFT JOIN u USING (k)"""
