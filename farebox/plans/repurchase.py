"""Repurchase scoring: Cox models of the days to a customer's next purchase.

The customer model fits an unpenalised Cox model on the time-order features
plus category dummies and averages each customer's in-sample 30-day
probabilities. The route model fits a ridge Cox model on route spells and
keeps each customer's best route. Scores cover past purchases; they are not
a forecast from the latest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.models.cox import CoxModel, fit_cox
from farebox.operators.encoding import capped_dummy_levels, dummy_levels, one_hot_wide
from farebox.operators.sampling import sample_keys
from farebox.plans.features import (
    CUSTOMER_COVARIATES,
    DUMMY_COLUMNS,
    ROUTE_COVARIATES,
    customer_model_frame_from,
    customer_model_rows,
    export,
    route_levels,
    route_model_frame_from,
    route_model_rows,
    route_order,
)
from farebox.session import materialize
from farebox.sources.sinks import write_csv
from farebox.sources.travel import sequence_rows

HORIZON = 30
RIDGE_PENALTY = 0.3
TOP_N_LEVELS = 10


def _keep_sampled(data: DataFrame, fraction: float, minimum: int, seed: int) -> DataFrame:
    """The export restricted to the sampled customers (all of them at fraction 1)."""
    if fraction >= 1.0:
        return data
    keys = sample_keys(data.where(F.col("email").isNotNull() & (F.col("email") != "")), "email", fraction, minimum, seed)
    return data.join(keys, on="email", how="left_semi")


# ------------------------------------------------------------ customer model


def customer_rows_wide(data: DataFrame, tie: str = "purchase_id") -> tuple[DataFrame, list[str]]:
    """All customer model rows with numeric covariates and dummies, incomplete ones included."""
    levels = dummy_levels(sequence_rows(data), DUMMY_COLUMNS)
    rows, dummies = one_hot_wide(customer_model_rows(data, tie), levels)
    covariates = CUSTOMER_COVARIATES + dummies
    return rows.select("purchase_id", "email", "ts", "duration", "observed", *covariates), covariates


def customer_design(data: DataFrame, tie: str = "purchase_id") -> tuple[DataFrame, list[str]]:
    """Each complete-case row's customer, spell, numeric covariates and dummies."""
    rows, covariates = customer_rows_wide(data, tie)
    return materialize(rows.dropna().drop("purchase_id", "ts")), covariates


def fit_customer_numeric(data: DataFrame) -> tuple[DataFrame, CoxModel]:
    frame = materialize(customer_model_frame_from(data))
    return frame, fit_cox(frame, CUSTOMER_COVARIATES, checkpoint=False)


def cox_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised Cox coefficients of the customer model's numeric covariates."""
    _, model = fit_customer_numeric(export(spark, data_dir))
    return spark.createDataFrame(model.coefficient_rows(), "covariate string, coefficient double")


def baseline_hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breslow cumulative baseline hazard of the customer model at each event duration."""
    _, model = fit_customer_numeric(export(spark, data_dir))
    return spark.createDataFrame(model.baseline, "duration bigint, events bigint, cumulative_hazard double")


def horizon_probability(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    frame, model = fit_customer_numeric(export(spark, data_dir))
    return frame.select("purchase_id", "email", model.probability(horizon).alias("prob_30d"))


def customer_mean_score(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    scored = horizon_probability(spark, data_dir, horizon)
    return scored.groupBy("email").agg(F.avg("prob_30d").alias("prob_30d"))


def write_customer_mean_score(spark: SparkSession, data_dir: str, out_path: str) -> None:
    write_csv(customer_mean_score(spark, data_dir), out_path, order_by=["email"])


def top_repurchase_scores(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k best purchase rows; a customer may appear more than once."""
    scored = horizon_probability(spark, data_dir)
    top = scored.orderBy(F.desc("prob_30d"), F.asc("purchase_id")).limit(k)
    w = Window.orderBy(F.desc("prob_30d"), F.asc("purchase_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "purchase_id", "email", "prob_30d")


def customer_repurchase_scores(
    data: DataFrame, horizon: int = HORIZON, fraction: float = 1.0, minimum: int = 500, seed: int = 42, tie: str = "purchase_id"
) -> DataFrame:
    """Per customer, the mean in-sample probability of buying again within ``horizon`` days."""
    data = _keep_sampled(data, fraction, minimum, seed)
    frame, covariates = customer_design(data, tie)
    model = fit_cox(frame, covariates, checkpoint=False)
    scored = frame.select("email", model.probability(horizon).alias("p"))
    return scored.groupBy("email").agg(F.avg("p").alias("prob_30d"))


def customer_repurchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_repurchase_scores(export(spark, data_dir))


def next_purchase_forecast(data: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Per customer, the chance of another purchase within ``horizon`` days of the latest one.

    The customer model is fitted on the complete-case rows as for the
    in-sample scores; each customer's latest purchase (by time, then
    purchase id) is then scored. That row is the open spell whose outcome
    is still unknown, so this is a forecast rather than a fitted value. A
    latest row with a missing covariate gets a null probability.
    """
    rows, covariates = customer_rows_wide(data)
    frame = materialize(rows.dropna())
    model = fit_cox(frame, covariates, checkpoint=False)
    latest = rows.groupBy("email").agg(
        F.max_by(F.struct(*rows.columns), F.struct("ts", "purchase_id")).alias("r")
    ).select("r.*")
    return latest.select(
        "email", F.col("purchase_id").alias("last_purchase_id"), F.col("ts").alias("last_purchase_ts"),
        model.probability(horizon).alias("prob_30d"),
    )


def customer_next_purchase_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return next_purchase_forecast(export(spark, data_dir))


def write_customer_repurchase(spark: SparkSession, data_dir: str, out_path: str) -> None:
    write_csv(customer_repurchase(spark, data_dir), out_path, order_by=["email"])


# --------------------------------------------------------------- route model


def route_rows_wide(data: DataFrame, top_n: int = TOP_N_LEVELS, order=route_order) -> tuple[DataFrame, list[str]]:
    """All route model rows with numeric covariates and capped-level dummies, incomplete ones included."""
    kept = route_levels(data, top_n)
    levels = {
        "gender_cap": capped_dummy_levels(*kept["gender"]),
        "tier_cap": capped_dummy_levels(*kept["tier_name"]),
    }
    rows, dummies = one_hot_wide(route_model_rows(data, top_n, kept, order), levels)
    covariates = ROUTE_COVARIATES + dummies
    keep = ["purchase_id", "email", "origin", "destination", "ts", "duration", "observed"] + covariates
    return rows.select(*keep), covariates


def route_design(data: DataFrame, top_n: int = TOP_N_LEVELS) -> tuple[DataFrame, list[str]]:
    """Complete-case route model rows with numeric covariates and capped-level dummies."""
    rows, covariates = route_rows_wide(data, top_n)
    return materialize(rows.dropna()), covariates


def cox_fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge Cox coefficients (raw scale) of the route model's numeric covariates."""
    frame = route_model_frame_from(export(spark, data_dir))
    model = fit_cox(frame, ROUTE_COVARIATES, penalizer=RIDGE_PENALTY)
    return spark.createDataFrame(model.coefficient_rows(), "covariate string, coefficient double")


def best_rows(scored: DataFrame, score: str = "p") -> DataFrame:
    """Each customer's highest-scoring row; ties go to the first in route order.

    A ``min_by`` aggregate rather than a per-customer window, so one very
    large customer is reduced map-side like any other.
    """
    order = F.struct(-F.col(score), F.col("origin"), F.col("destination"), F.col("ts"), F.col("purchase_id"))
    best = scored.groupBy("email").agg(F.min_by(F.struct("origin", "destination", score), order).alias("b"))
    return best.select(
        "email",
        F.col("b.origin").alias("origin"),
        F.col("b.destination").alias("destination"),
        F.col(f"b.{score}").cast("float").alias("prob_30d"),
    )


def best_route(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    rows = route_model_rows(export(spark, data_dir))
    keep = ["purchase_id", "email", "origin", "destination", "ts", "duration", "observed", *ROUTE_COVARIATES]
    frame = materialize(rows.select(*keep).dropna())
    model = fit_cox(frame, ROUTE_COVARIATES, penalizer=RIDGE_PENALTY, checkpoint=False)
    return best_rows(frame.withColumn("p", model.probability(horizon)))


def write_best_route(spark: SparkSession, data_dir: str, out_path: str) -> None:
    write_csv(best_route(spark, data_dir), out_path, order_by=[F.desc("prob_30d"), "email"])


def route_repurchase_scores(
    data: DataFrame, horizon: int = HORIZON, fraction: float = 1.0, minimum: int = 500, seed: int = 42
) -> DataFrame:
    data = _keep_sampled(data, fraction, minimum, seed)
    frame, covariates = route_design(data)
    model = fit_cox(frame, covariates, penalizer=RIDGE_PENALTY, checkpoint=False)
    return best_rows(frame.withColumn("p", model.probability(horizon)))


def route_repurchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_repurchase_scores(export(spark, data_dir))


def write_route_repurchase(spark: SparkSession, data_dir: str, out_path: str) -> None:
    write_csv(route_repurchase(spark, data_dir), out_path, order_by=[F.desc("prob_30d"), "email"])


def sample_customers(spark: SparkSession, data_dir: str, fraction: float = 1.0, minimum: int = 500, seed: int = 42):
    data = export(spark, data_dir)
    people = data.where(F.col("email").isNotNull() & (F.col("email") != ""))
    return sample_keys(people, "email", fraction, minimum, seed)
