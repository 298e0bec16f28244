"""The campaign list: what each customer is likely to do next, by all three models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators.affinity import EVENT_COLUMNS
from farebox.plans.events import event_affinity_scores
from farebox.plans.features import export
from farebox.plans.repurchase import customer_repurchase_scores, route_repurchase_scores
from farebox.sources.sinks import write_csv
from farebox.sources.tables import read_table
from farebox.sources.travel import parse_calendar, parse_travel

LAST_DAY = "2024-12-31"


def best_events(parsed: DataFrame, events: DataFrame, last_day: str = LAST_DAY) -> DataFrame:
    """Per customer, the event after ``last_day`` that suits best: the highest score, then the earliest date, then name and city.

    A customer scores the same for all events in a state. So each state's first event stands for the state, and
    customers meet one event per state instead of the whole calendar.
    """
    order = [F.asc_nulls_last(c) for c in ("event_date", "event_name", "event_city")]
    coming = events.where(F.col("event_date") > F.lit(last_day).cast("date"))
    first = coming.withColumn("place", F.row_number().over(Window.partitionBy("event_state").orderBy(*order))).where("place = 1")
    scores = event_affinity_scores(parsed, first.select(*EVENT_COLUMNS)).where(F.col("email").isNotNull())
    rank = F.struct(-F.col("probability"), "event_date", F.col("event_name").isNull(), "event_name", F.col("event_city").isNull(), "event_city")
    best = scores.groupBy("email").agg(F.min_by(F.struct("event_name", "event_date", "event_city", "probability"), rank).alias("b"))
    return best.select("email", "b.event_name", "b.event_date", "b.event_city", F.col("b.probability").alias("event_probability"))


def campaign_list(data: DataFrame, events: DataFrame, last_day: str = LAST_DAY) -> DataFrame:
    """One row per customer that any of the models scores; what a model does not say is null."""
    again = customer_repurchase_scores(data)
    route = route_repurchase_scores(data).withColumnRenamed("prob_30d", "route_prob_30d")
    return again.join(route, "email", "full").join(best_events(parse_travel(data), events, last_day), "email", "full").select(
        "email", "prob_30d", "origin", "destination", "route_prob_30d", "event_name", "event_date", "event_city", "event_probability"
    )


def customer_campaign_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_list(export(spark, data_dir), parse_calendar(read_table(spark, data_dir, "calendar_events")))


def write_customer_campaign_list(spark: SparkSession, data_dir: str, out_path: str) -> None:
    write_csv(customer_campaign_list(spark, data_dir), out_path, order_by=["email"])
