"""Purchase-sequence features and model frames built from the purchase export.

Two orders matter. The customer model orders each customer's rows by time,
(ts, purchase_id). The route model reads the customer's rows in route order,
(origin city, destination city, ts, purchase_id) with null cities last, so
its "previous" row can be a later purchase and gaps can be negative; its
survival spells are per (customer, directed route) in time order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.scalars import calendar_features, elapsed_days
from farebox.operators.encoding import cap_rare, level_stats, top_levels
from farebox.operators.sequence import CENSORED_DURATION, SEGMENT_ROWS, sequence_features, spells
from farebox.sources.tables import read_table
from farebox.sources.travel import parse_travel, read_travel_view, sequence_rows

CUSTOMER = "email"
ROUTE = ["out_origin_city", "out_dest_city"]
CITY_PREFIXES = {"out_origin_city": "origin", "out_dest_city": "dest"}

CUSTOMER_COVARIATES = [
    "amount", "tickets", "days_since_prev", "prior_purchases", "prior_mean_amount",
    "year", "month", "day", "weekday", "weekend", "iso_week",
]
ROUTE_COVARIATES = [
    "amount", "tickets", "days_since_prev", "prior_purchases", "prior_sum_ratio",
    "year", "month", "day", "weekday", "weekend", "iso_week",
    "origin_freq", "dest_freq", "origin_mean", "dest_mean",
]


def export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "travel_export")


def customer_sequence(rows: DataFrame, segment_rows: int | None = SEGMENT_ROWS, tie: str = "purchase_id") -> DataFrame:
    """Time-order features of each row: spell to the next purchase, gap, position, prior mean.

    ``tie`` orders purchases at the same time: a column, or ``amount_and_tickets`` for these two with nulls last.
    """
    if tie == "amount_and_tickets":
        rows = rows.withColumn(tie, F.struct(F.isnull("amount"), "amount", F.isnull("tickets"), "tickets", "purchase_id"))
    seq = sequence_features(rows, [CUSTOMER], "ts", tie, amount="amount", segment_rows=segment_rows)
    nxt = F.col("seq_next_ts")
    return seq.withColumns(
        {
            "duration": F.when(nxt.isNull(), F.lit(CENSORED_DURATION).cast("bigint")).otherwise(elapsed_days("ts", nxt)),
            "observed": nxt.isNotNull().cast("int"),
            "days_since_prev": elapsed_days("seq_prev_ts", "ts"),
            "prior_purchases": F.col("seq_position"),
            "prior_mean_amount": F.when(F.col("seq_prior_count") > 0, F.col("seq_prior_sum") / F.col("seq_prior_count")),
        }
    ).drop(*[c for c in seq.columns if c.startswith("seq_")])


def route_order(rows: DataFrame, segment_rows: int | None = SEGMENT_ROWS) -> DataFrame:
    """Route-order gap, position and historical mean, plus the route spell of each row.

    In route order a customer's rows of one directed route are contiguous and
    in time order, so the next row of the same route is the next row in
    route order when it carries the same cities: one ordered pass gives both
    the route-order features and the route spells. Rows with a null city are
    never followed and stay censored.
    """
    seq = sequence_features(
        rows, [CUSTOMER], "ts", "purchase_id", lead_order=ROUTE, amount="amount", segment_rows=segment_rows
    )
    follows = F.col("seq_next_same_lead") & F.col(ROUTE[0]).isNotNull() & F.col(ROUTE[1]).isNotNull()
    nxt = F.when(follows, F.col("seq_next_ts"))
    return seq.withColumns(
        {
            **_history(),
            "duration": F.when(nxt.isNull(), F.lit(CENSORED_DURATION).cast("bigint")).otherwise(elapsed_days("ts", nxt)),
            "observed": nxt.isNotNull().cast("int"),
        }
    ).drop(*[c for c in seq.columns if c.startswith("seq_")])


def _history() -> dict[str, Column]:
    """Gap, position and historical mean of the route model, in the order of the sequence features."""
    pos = F.col("seq_position")
    ratio = F.when((pos > 0) & ~F.col("seq_prev_amount_null"), F.coalesce(F.col("seq_prior_sum"), F.lit(0.0)) / pos)
    return {"days_since_prev": elapsed_days("seq_prev_ts", "ts"), "prior_purchases": pos, "prior_sum_ratio": ratio}


def route_spells_in_time_order(rows: DataFrame) -> DataFrame:
    """The columns of :func:`route_order`, but with each customer's history in time order, as known at the purchase."""
    seq = sequence_features(route_order(rows).drop(*_history()), [CUSTOMER], "ts", "purchase_id", amount="amount")
    return seq.withColumns(_history()).drop(*[c for c in seq.columns if c.startswith("seq_")])


def with_calendar(df: DataFrame, ts: str = "ts") -> DataFrame:
    return df.withColumns(calendar_features(ts))


# ---------------------------------------------------------------- queries


def customer_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days to the customer's next purchase; the last purchase is censored at 9999."""
    rows = sequence_rows(export(spark, data_dir))
    out = spells(rows, [CUSTOMER])
    return out.select("purchase_id", "email", "ts", "duration", "observed")


def route_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days to the customer's next purchase of the same directed route."""
    rows = sequence_rows(export(spark, data_dir), missing_time="midnight")
    out = spells(rows, [CUSTOMER] + ROUTE)
    return out.select(
        "purchase_id", "email", F.col("out_origin_city").alias("origin"), F.col("out_dest_city").alias("destination"),
        "duration", "observed",
    )


def days_since_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = sequence_rows(export(spark, data_dir))
    return customer_sequence(rows).select("purchase_id", "email", "days_since_prev")


def prior_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = sequence_rows(export(spark, data_dir))
    return customer_sequence(rows).select("purchase_id", "email", "prior_purchases")


def prior_mean_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = sequence_rows(export(spark, data_dir))
    return customer_sequence(rows).select("purchase_id", "email", "prior_mean_amount")


def prior_sum_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = sequence_rows(export(spark, data_dir), missing_time="midnight")
    return route_order(rows).select("purchase_id", "email", "prior_sum_ratio")


def route_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = sequence_rows(export(spark, data_dir), missing_time="midnight")
    return route_order(rows).select("purchase_id", "email", "days_since_prev", "prior_purchases")


def calendar_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    p = parse_travel(export(spark, data_dir)).where(F.col("purchase_ts").isNotNull())
    return with_calendar(p, "purchase_ts").select("purchase_id", "year", "month", "day", "weekday", "weekend", "iso_week")


def read_travel_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_travel_view(export(spark, data_dir))


def observed_repurchase_rate(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    """Share of purchases followed by the customer's next purchase within ``horizon`` days, by tier."""
    rows = sequence_rows(export(spark, data_dir))
    sp = spells(rows, [CUSTOMER])
    rep = ((F.col("observed") == 1) & (F.col("duration") <= horizon)).cast("int")
    agg = sp.groupBy("tier_name").agg(F.count(F.lit(1)).alias("spells"), F.sum(rep).alias("repurchases"))
    return agg.withColumn("rate", F.col("repurchases") / F.col("spells"))


def route_repurchase_rate(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    """Per directed city pair, the share of purchases rebought on that route within ``horizon`` days.

    The descriptive side of the route model: a spell is a purchase of a
    route, a repurchase one followed by the same customer's next purchase
    of the same route within the horizon. Rows without both cities have no
    route and are left out. Spells are computed per segment (skew-safe) and
    the per-route counts are combined map-side before the shuffle.
    """
    rows = sequence_rows(export(spark, data_dir), missing_time="midnight")
    rows = rows.where(F.col(ROUTE[0]).isNotNull() & F.col(ROUTE[1]).isNotNull())
    sp = spells(rows, [CUSTOMER] + ROUTE)
    rep = ((F.col("observed") == 1) & (F.col("duration") <= horizon)).cast("int")
    agg = sp.groupBy(F.col(ROUTE[0]).alias("origin"), F.col(ROUTE[1]).alias("destination")).agg(
        F.count(F.lit(1)).alias("spells"), F.sum(rep).alias("repurchases")
    )
    return agg.withColumn("rate", F.col("repurchases") / F.col("spells"))


def approx_gap_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of observed gaps, by stored tier.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is
    partial-aggregated before the shuffle; accuracy 10000 bounds the rank
    error to 1/10000 of the group.
    """
    rows = sequence_rows(export(spark, data_dir))
    gaps = spells(rows, [CUSTOMER]).where(F.col("observed") == 1)
    return gaps.groupBy("tier_name").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.percentile_approx("duration", 0.5, accuracy).cast("bigint").alias("p50"),
        F.percentile_approx("duration", 0.9, accuracy).cast("bigint").alias("p90"),
    )


def customer_model_rows(data: DataFrame, tie: str = "purchase_id") -> DataFrame:
    """All customer-model rows with their covariates, before dropping incomplete ones."""
    rows = sequence_rows(data)
    return with_calendar(customer_sequence(rows, tie=tie))


def customer_model_frame_from(data: DataFrame) -> DataFrame:
    cols = ["purchase_id", "email", "duration", "observed"] + CUSTOMER_COVARIATES
    return customer_model_rows(data).select(*cols).dropna()


def customer_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete-case covariates of the customer repurchase model."""
    return customer_model_frame_from(export(spark, data_dir))


def route_levels(data: DataFrame, top_n: int = 10) -> dict[str, tuple[list[str], bool]]:
    """Kept gender and tier levels of the route model (and whether others exist)."""
    rows = sequence_rows(data, missing_time="midnight")
    return {c: top_levels(rows, c, top_n) for c in ("gender", "tier_name")}


def route_model_rows(data: DataFrame, top_n: int = 10, levels: dict | None = None, order=route_order) -> DataFrame:
    """All route-model rows with covariates and capped levels, before dropping incomplete ones.

    City frequencies and mean amounts come from one aggregate;
    ``levels`` (from :func:`route_levels`) saves recomputing the kept levels;
    ``order`` adds the spells and each customer's history.
    """
    rows = sequence_rows(data, missing_time="midnight")
    levels = levels or route_levels(data, top_n)
    rows = level_stats(rows, CITY_PREFIXES, "amount")
    rows = cap_rare(rows, "gender", "gender_cap", kept=levels["gender"][0])
    rows = cap_rare(rows, "tier_name", "tier_cap", kept=levels["tier_name"][0])
    return with_calendar(order(rows)).withColumnsRenamed({"out_origin_city": "origin", "out_dest_city": "destination"})


def route_model_frame_from(data: DataFrame) -> DataFrame:
    cols = ["purchase_id", "email", "origin", "destination", "duration", "observed"] + ROUTE_COVARIATES
    return route_model_rows(data).select(*cols).dropna()


def route_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete-case covariates of the route repurchase model."""
    return route_model_frame_from(export(spark, data_dir))


def city_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = sequence_rows(export(spark, data_dir), missing_time="midnight")
    return level_stats(rows, CITY_PREFIXES, "amount")


def city_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_statistics(spark, data_dir).select("purchase_id", "origin_freq", "dest_freq")


def city_mean_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_statistics(spark, data_dir).select("purchase_id", "origin_mean", "dest_mean")


def cap_rare_levels(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    rows = sequence_rows(export(spark, data_dir), missing_time="midnight")
    rows = cap_rare(rows, "gender", "gender_cap", top_n)
    rows = cap_rare(rows, "tier_name", "tier_cap", top_n)
    return rows.select("purchase_id", "gender_cap", "tier_cap")


DUMMY_COLUMNS = ["gender", "tier_name", "out_origin_region", "out_dest_region"]


def one_hot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-model dummies in long form (purchase_id, dummy, value)."""
    from farebox.operators.encoding import one_hot_long

    rows = sequence_rows(export(spark, data_dir))
    return one_hot_long(rows, "purchase_id", DUMMY_COLUMNS)
