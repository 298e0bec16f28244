"""Which states customers travel through, and how that pairs them with events.

A customer's trips touch states in four roles (origin and destination of
the outbound and the return leg). Visits are either counted once per
distinct state or per occurrence. Events pair with every customer who
touched the event's state; the calendar is a small fixed table, so it is
broadcast and the large side is never shuffled on the few state keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.joins import checked_broadcast
from farebox.sources.travel import STATE_COLUMNS

EVENT_COLUMNS = ["event_name", "event_date", "event_city", "event_state"]


def state_visits(parsed: DataFrame) -> DataFrame:
    """(email, state) per non-empty state of each row's four leg columns."""
    people = parsed.where(F.col("email").isNotNull())
    stacked = people.select("email", *STATE_COLUMNS).unpivot(["email"], list(STATE_COLUMNS), "role", "state")
    return stacked.where(F.col("state").isNotNull()).select("email", "state")


def customer_states(parsed: DataFrame) -> DataFrame:
    return state_visits(parsed).distinct()


def visit_counts(parsed: DataFrame) -> DataFrame:
    return state_visits(parsed).groupBy("email", "state").agg(F.count(F.lit(1)).alias("visits"))


def shares(pairs: DataFrame) -> DataFrame:
    """Add total_visits (the customer's sum of visits) and share = visits / total_visits.

    ``pairs`` has one row per (email, state), so a customer's window holds at
    most one row per distinct state value, however many trips it made.
    """
    w = Window.partitionBy("email")
    total = F.sum("visits").over(w)
    return pairs.withColumn("total_visits", total.cast("bigint")).withColumn(
        "share", F.col("visits") / F.col("total_visits")
    )


def distinct_state_shares(parsed: DataFrame) -> DataFrame:
    return shares(customer_states(parsed).withColumn("visits", F.lit(1).cast("bigint")))


def weighted_state_shares(parsed: DataFrame) -> DataFrame:
    return shares(visit_counts(parsed))


def candidates(state_shares: DataFrame, events: DataFrame) -> DataFrame:
    """Every event row with each customer who touched its state; unmatched events kept once.

    Matches come from a broadcast join on the state, so the share table is
    streamed without a shuffle. Events whose state nobody touched are found
    against the distinct states present (a small aggregate) and get a null
    customer and zero counts.
    """
    ev = checked_broadcast(events.select(*EVENT_COLUMNS))
    matched = state_shares.join(ev, state_shares["state"] == ev["event_state"], "inner").select(
        "email", *EVENT_COLUMNS, "visits", "total_visits", "share"
    )
    present = state_shares.select(F.col("state").alias("event_state")).distinct()
    unmatched = events.select(*EVENT_COLUMNS).join(present, on="event_state", how="left_anti").select(
        F.lit(None).cast("string").alias("email"),
        *EVENT_COLUMNS,
        F.lit(0).cast("bigint").alias("visits"),
        F.lit(0).cast("bigint").alias("total_visits"),
        F.lit(0.0).alias("share"),
    )
    return matched.unionByName(unmatched)


def _last_known(value: Column, order: Column) -> Column:
    """Value of the last row (by ``order``) where ``value`` is present."""
    return F.max_by(value, F.when(value.isNotNull(), order))


def profile(parsed: DataFrame) -> DataFrame:
    """Per customer: last purchase date, last known home state, amount and tickets, count, mean.

    Rows are ordered by (purchase date, trimmed time text, purchase_id) with
    nulls first; each "last" value is taken separately. One aggregate, so a
    customer with very many rows is reduced map-side.
    """
    people = parsed.where(F.col("email").isNotNull())
    order = F.struct(F.col("purchase_day"), F.trim(F.col("purchase_time")), F.col("purchase_id"))
    return people.groupBy("email").agg(
        F.max("purchase_day").alias("last_date"),
        _last_known(F.col("out_origin_state"), order).alias("home_state"),
        _last_known(F.col("amount"), order).alias("last_amount"),
        _last_known(F.col("tickets"), order).alias("last_tickets"),
        F.count(F.lit(1)).alias("purchases"),
        F.avg("amount").alias("mean_amount"),
    )


FEATURES = ["days_to_event", "lives_in_state", "last_amount", "last_tickets", "purchases", "mean_amount"]


def event_features(df: DataFrame) -> dict[str, Column]:
    """The six model features of a (customer profile, event) row."""
    return {
        "days_to_event": F.datediff(F.col("event_date"), F.col("last_date")).cast("int"),
        "lives_in_state": F.coalesce((F.col("home_state") == F.col("event_state")).cast("int"), F.lit(0)),
    }


def complete(df: DataFrame) -> Column:
    ok = F.lit(True)
    for c in FEATURES:
        ok = ok & F.col(c).isNotNull()
    return ok
