"""Event interest: pair calendar events with the customers who travel to their state.

The default score of a customer for an event is the customer's share of
distinct states that is the event's state. A logistic model on the six
profile features replaces it only when the complete candidates show both
labels; because candidates come from states the customer touched, they
never do, and the share is used. The all-pairs variant adds the customers
who never touched the state as negatives, which makes the model trainable.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.scalars import safe_ratio
from farebox.models.logistic import LogisticModel, fit_logistic
from farebox.operators import affinity
from farebox.operators.joins import BROADCAST_ROW_LIMIT, checked_broadcast
from farebox.operators.keys import number_copies
from farebox.plans.features import export
from farebox.session import materialize
from farebox.sources.sinks import write_csv
from farebox.sources.tables import read_table
from farebox.sources.travel import parse_calendar, parse_travel

TEST_SHARE = 0.2
SEED = 42
_SPLIT_BUCKETS = 1_000_000
# The features that are the customer's own; the others depend on the event too.
PROFILE_FEATURES = affinity.FEATURES[2:]
# Customers whose pairs a task forms at once.
PEOPLE_AT_ONCE = 1000


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    parsed = parse_travel(export(spark, data_dir))
    events = parse_calendar(read_table(spark, data_dir, "calendar_events"))
    return parsed, events


def customer_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return affinity.customer_states(parse_travel(export(spark, data_dir)))


def state_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return affinity.visit_counts(parse_travel(export(spark, data_dir)))


def state_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return affinity.distinct_state_shares(parse_travel(export(spark, data_dir)))


def last_purchase_date(spark: SparkSession, data_dir: str) -> DataFrame:
    p = parse_travel(export(spark, data_dir)).where(F.col("email").isNotNull())
    return p.groupBy("email").agg(F.max("purchase_day").alias("last_date"))


def customer_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return affinity.profile(parse_travel(export(spark, data_dir)))


def last_known_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_event_profile(spark, data_dir).select("email", "home_state", "last_amount", "last_tickets")


def purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_event_profile(spark, data_dir).select("email", "purchases", "mean_amount")


def event_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed, events = _inputs(spark, data_dir)
    return affinity.candidates(affinity.distinct_state_shares(parsed), events)


# ------------------------------------------------------------ scored candidates


def score_candidates(cand: DataFrame, parsed: DataFrame, c: float = 1.0) -> DataFrame:
    """Candidates scored by a logistic model of whether the customer visited the state, or by the share if all or none did."""
    prof = affinity.profile(parsed)
    feat = cand.join(prof, on="email", how="left").withColumns(affinity.event_features(cand))
    feat = feat.withColumn("label", (F.col("visits") > 0).cast("int"))
    labels = feat.where(affinity.complete(feat)).select("label").distinct().limit(2).count()
    if labels < 2:
        return feat.withColumn("probability", F.col("share").cast("double"))
    numbered = _with_occurrence(feat.where(affinity.complete(feat)), ["email", "event_name", "event_date", "event_city", "event_state"])
    train = numbered.where(_is_test(numbered) == 0)
    model = fit_logistic(train, affinity.FEATURES, "label", c=c)
    return feat.withColumn("probability", model.probability(fill_null=0.0))


def event_affinity_scores(parsed: DataFrame, events: DataFrame, weighted: bool = False) -> DataFrame:
    """Each candidate's score for the event. Where every share stems from a visit, a model has nothing to learn from, so
    the share is the score; that is seen from the shares alone, before they meet the calendar."""
    shares = affinity.weighted_state_shares(parsed) if weighted else affinity.distinct_state_shares(parsed)
    cand = affinity.candidates(shares, events)
    if weighted or shares.where("visits = 0").isEmpty():
        scored = cand.withColumn("probability", F.col("share").cast("double"))
    else:
        scored = score_candidates(cand, parsed)
    return scored.select("email", "probability", "event_name", "event_date", "event_city")


def event_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed, events = _inputs(spark, data_dir)
    return event_affinity_scores(parsed, events)


def event_affinity_visit_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed, events = _inputs(spark, data_dir)
    return event_affinity_scores(parsed, events, weighted=True)


def write_event_affinity(spark: SparkSession, data_dir: str, out_path: str) -> None:
    write_csv(event_affinity(spark, data_dir), out_path, order_by=[F.desc("probability"), "email", "event_name"])


# ------------------------------------------------------------------ all pairs


def _with_occurrence(df: DataFrame, columns: list[str]) -> DataFrame:
    """Number rows identical in ``columns`` 0..k-1, spread over tasks (see ``number_copies``)."""
    return number_copies(df, list(df.columns)).withColumnRenamed("__occurrence", "occurrence")


def _is_test(event: DataFrame | Column, seed: int = SEED, share: float = TEST_SHARE) -> Column:
    """Whether a customer's pair with the event is held out; ``event`` holds the calendar row's columns or fields."""
    h = F.xxhash64(F.lit(seed), "email", *(event[c] for c in (*affinity.EVENT_COLUMNS, "occurrence")))
    return (F.pmod(h, F.lit(_SPLIT_BUCKETS)) < F.lit(int(share * _SPLIT_BUCKETS))).cast("int")


def _people(parsed: DataFrame) -> DataFrame:
    """Per customer, the profile and the states it touched."""
    states = affinity.customer_states(parsed).groupBy("email").agg(F.collect_set("state").alias("states"))
    return affinity.profile(parsed).join(states, on="email", how="left")


def _numbered_events(events: DataFrame) -> DataFrame:
    """Calendar rows; repeated ones are numbered, which gives each pair its own place in the seeded split."""
    return number_copies(events.select(*affinity.EVENT_COLUMNS)).withColumnRenamed("__occurrence", "occurrence")


def _touched(states, event_state):
    return F.coalesce(F.array_contains(states, event_state).cast("int"), F.lit(0))


def pair_frame(parsed: DataFrame, events: DataFrame) -> DataFrame:
    """One row per customer and calendar event row, with label and the six features.

    The calendar is a small fixed table (checked before broadcasting), so
    the customer profiles stream past it and every customer meets every
    event without a shuffle.
    """
    pairs = _people(parsed).crossJoin(checked_broadcast(_numbered_events(events)))
    return pairs.withColumns(affinity.event_features(pairs)).withColumn("label", _touched(F.col("states"), F.col("event_state")))


def event_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed, events = _inputs(spark, data_dir)
    return pair_frame(parsed, events).select(*affinity.EVENT_COLUMNS, "email", "label", *affinity.FEATURES).select(
        "email", *affinity.EVENT_COLUMNS, "label", *affinity.FEATURES
    )


def _complete_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed, events = _inputs(spark, data_dir)
    pairs = pair_frame(parsed, events)
    return pairs.where(affinity.complete(pairs)).withColumn("test", _is_test(pairs))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _complete_pairs(spark, data_dir).select("email", *affinity.EVENT_COLUMNS, "test")


def fit_pair_model(parsed: DataFrame, events: DataFrame, hold_out: bool) -> LogisticModel | None:
    """Logistic model over all pairs of a complete customer profile and a calendar row; null unless both labels occur.

    Only the customers are stored: the profile and ``marks``, one character per calendar row, which is the pair's
    label or ``-`` where the pair is held out. The solver's tasks form the pairs from that in every pass.
    """
    calendar = _numbered_events(events).orderBy(*affinity.EVENT_COLUMNS, "occurrence").limit(BROADCAST_ROW_LIMIT + 1).collect()
    if len(calendar) > BROADCAST_ROW_LIMIT:
        raise ValueError("the event calendar is too long to pair each of its rows with every customer")
    if not calendar:
        return None
    fields = "event_name string, event_date date, event_city string, event_state string, occurrence int"
    days = parsed.sparkSession.createDataFrame([(calendar,)], f"calendar array<struct<{fields.replace(' ', ':').replace(',:', ',')}>>")

    def mark(event):
        label = _touched(F.col("states"), event["event_state"]).cast("string")
        return F.when(_is_test(event) == 1, "-").otherwise(label) if hold_out else label

    people = _people(parsed).where(" and ".join(f"{c} is not null" for c in ("last_date", *PROFILE_FEATURES)))
    people = people.crossJoin(F.broadcast(days)).select(  # ``days`` is one row
        F.unix_date("last_date").alias("last_day"), F.coalesce("home_state", F.lit("")).alias("home_state"), *PROFILE_FEATURES,
        F.array_join(F.transform("calendar", mark), "").alias("marks"),
    )
    people = materialize(people)
    seen = people.agg(F.max(F.col("marks").contains("0")), F.max(F.col("marks").contains("1"))).first()
    if not (seen[0] and seen[1]):
        return None
    event_day = np.array([(r.event_date - dt.date(1970, 1, 1)).days for r in calendar])
    event_state = np.array([r.event_state or "-" for r in calendar])

    def pairs(pdf):
        for first in range(0, len(pdf), PEOPLE_AT_ONCE):
            part = pdf.iloc[first : first + PEOPLE_AT_ONCE]
            marks = np.frombuffer("".join(part["marks"]).encode(), np.uint8).reshape(len(part), -1)
            who, which = np.nonzero(marks != ord("-"))
            to_event = event_day - part["last_day"].to_numpy()[:, None]
            at_home = part["home_state"].to_numpy(str)[:, None] == event_state
            yield np.column_stack([to_event[who, which], at_home[who, which], part[PROFILE_FEATURES].to_numpy(float)[who]]), marks[who, which] - float(ord("0"))

    return fit_logistic(people, affinity.FEATURES, "", checkpoint=False, examples=pairs)


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    model = fit_pair_model(*_inputs(spark, data_dir), hold_out=False)
    return spark.createDataFrame(model.rows() if model else [], "feature string, weight double")


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    model = fit_pair_model(*_inputs(spark, data_dir), hold_out=True)
    if model is None:
        return spark.createDataFrame([], "test_rows bigint, accuracy double")
    hit = ((model.probability() >= 0.5).cast("int") == F.col("label")).cast("double")
    return _complete_pairs(spark, data_dir).where("test = 1").agg(F.count(F.lit(1)).alias("test_rows"), F.avg(hit).alias("accuracy"))


def event_affinity_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed, events = _inputs(spark, data_dir)
    model = fit_pair_model(parsed, events, hold_out=True)
    pairs = pair_frame(parsed, events)
    prob = model.probability(fill_null=0.0) if model is not None else F.lit(None).cast("double")
    return pairs.select("email", *affinity.EVENT_COLUMNS, "label", prob.alias("probability"))


def write_event_affinity_all_pairs(spark: SparkSession, data_dir: str, out_path: str) -> float | None:
    """Score all pairs and write the scores by probability. Returns the hold-out accuracy, null without a model."""
    write_csv(event_affinity_all_pairs(spark, data_dir), out_path, order_by=[F.desc("probability"), "email", "event_name"])
    found = holdout_accuracy(spark, data_dir).first()
    return found.accuracy if found else None


def event_demand_lift(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Purchases towards each event's city in the ``days`` up to the event, against the usual number.

    Purchases are counted per city and day first, so a city bought by many
    sends few rows into the join. The lift is null where the purchases do not
    cover the whole time before the event.
    """
    parsed, events = _inputs(spark, data_dir)
    bought = parsed.where(F.col("purchase_day").isNotNull())
    covered = bought.agg(F.min("purchase_day").alias("first_day"), F.max("purchase_day").alias("last_day"))
    daily = bought.groupBy(F.col("out_dest_city").alias("event_city"), F.col("out_dest_state").alias("event_state"), "purchase_day").agg(F.count(F.lit(1)).alias("n"))
    places = events.select("event_city", "event_state", "event_date").distinct()
    before = F.col("purchase_day").between(F.date_sub("event_date", days - 1), F.col("event_date"))
    counted = daily.join(checked_broadcast(places), on=["event_city", "event_state"]).groupBy("event_city", "event_state", "event_date").agg(
        F.sum("n").alias("all_days"), F.sum(F.when(before, F.col("n")).otherwise(0)).alias("in_window")
    )
    counted = counted.withColumnsRenamed({"event_city": "c", "event_state": "s", "event_date": "d"})
    same = (F.col("event_city") == F.col("c")) & (F.col("event_state") == F.col("s")) & (F.col("event_date") == F.col("d"))
    span = F.datediff(covered.select("last_day").scalar(), covered.select("first_day").scalar()) + 1
    whole = (F.date_sub("event_date", days - 1) >= covered.select("first_day").scalar()) & (F.col("event_date") <= covered.select("last_day").scalar())
    rows = events.join(counted, same, "left").select(
        "event_name", "event_date", "event_city", "event_state", F.when(whole, F.coalesce("in_window", F.lit(0))).cast("bigint").alias("purchases_30d"),
        (F.coalesce("all_days", F.lit(0)) * float(days) / span).alias("usual_30d"),
    )
    return rows.select("event_name", "event_date", "event_city", "event_state", "purchases_30d", "usual_30d", safe_ratio("purchases_30d", "usual_30d").alias("lift"))
