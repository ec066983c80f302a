"""The monthly fare-training job and its parts: ridge and boosted models fit
on the training months, scored on the test month against the pair-median
baseline, gated, and registered with their metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions.stats import regression_metrics
from tripcast.operators import fares, linear, models
from tripcast.operators.boosting import BoostedTrees, Settings
from tripcast.plans import batch
from tripcast.sources.staging import materialize
from tripcast.sources.lake import Lake, deployment_lake, fresh_folder

METRICS = ("test_rows", "mae", "rmse", "r2", "pct_within_2usd", "pct_within_10pct")


def _metrics_row(scored: DataFrame, model: str, prediction: str = "prediction") -> DataFrame:
    m = regression_metrics(fares.TARGET, prediction)
    return scored.filter(F.col(fares.TARGET).isNotNull()).agg(
        F.lit(model).alias("model"), *[m[c].alias(c) for c in METRICS]
    )


def split_frame(spark, tables_dir, fraction: float = 1.0, seed: int = 42, as_of: dt.datetime | None = None):
    """Optional Bernoulli sample, then the time split; fails when train < test."""
    frame = batch.fare_model_frame(spark, tables_dir, fraction, seed)
    split = materialize(fares.holdout_split(frame, as_of))
    fares.check_split_sizes(split)
    return split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")


def fit_ridge_fare_model(spark, tables_dir, alpha: float = 1.0) -> DataFrame:
    """Ridge weights (intercept and the seventeen inputs) on the train rows."""
    train, _ = split_frame(spark, tables_dir)
    weights = models.fit_ridge(fares.model_inputs(train), alpha)
    return models.weights_frame(spark, weights)


def save_fare_model(model: BoostedTrees, lake: Lake) -> None:
    """Puts the boosted fare model in the place of the saved one."""
    folder = fresh_folder(lake.path("fare_model"), "v")
    model.save(lake.spark, folder)
    lake.release_folders({"fare_model": folder})


def fit_boosted_fare_model(
    spark, tables_dir, how: Settings = models.FARE_BOOSTER, lake: Lake | None = None
) -> DataFrame:
    """Boosted fare model: test-month accuracy against the baseline; the
    fitted model is saved for scoring."""
    train, test = split_frame(spark, tables_dir)
    model = models.fit_fare_booster(fares.model_inputs(train), how)
    save_fare_model(model, lake or deployment_lake(spark, tables_dir))
    scored = model.transform(fares.model_inputs(test).filter(F.col(fares.TARGET).isNotNull()))
    base = fares.baseline_predictions(test, fares.pair_median_baseline(train))
    baseline_mae = base.filter(F.col(fares.TARGET).isNotNull()).select(
        F.avg(F.abs(F.col("prediction") - F.col(fares.TARGET)))
    ).scalar()
    m = _metrics_row(scored, "boosted")
    return m.select(
        "test_rows",
        "mae",
        "rmse",
        "r2",
        baseline_mae.alias("baseline_mae"),
        ((baseline_mae - F.col("mae")) / baseline_mae * 100).alias("improvement_pct"),
    )


def train_fare_models(
    spark,
    tables_dir,
    fraction: float = 1.0,
    seed: int = 42,
    how: Settings = models.FARE_BOOSTER,
    alpha: float = 1.0,
    lake: Lake | None = None,
) -> DataFrame:
    """Split, fit baseline, ridge and boosted models, score all three on the
    test month, gate each against the baseline, and register them.

    Every model is registered with its metrics in the lake's model-run
    table; only eligible ones are also recorded as promotion candidates.
    """
    lake = lake or deployment_lake(spark, tables_dir)
    train, test = split_frame(spark, tables_dir, fraction, seed)
    train_inputs = materialize(fares.model_inputs(train))
    test_inputs = materialize(fares.model_inputs(test).filter(F.col(fares.TARGET).isNotNull()))
    base = fares.baseline_predictions(test, fares.pair_median_baseline(train))
    ridge = models.fit_ridge(train_inputs, alpha)
    booster = models.fit_fare_booster(train_inputs, how)
    save_fare_model(booster, lake)
    ridge_scored = test_inputs.withColumn("prediction", linear.linear_prediction(ridge))
    boosted_scored = booster.transform(test_inputs)
    metrics = (
        _metrics_row(base, "baseline")
        .unionByName(_metrics_row(ridge_scored, "ridge"))
        .unionByName(_metrics_row(boosted_scored, "boosted"))
    )
    rows = metrics.collect()
    out = spark.createDataFrame(rows, metrics.schema)
    baseline_mae = next(r["mae"] for r in rows if r["model"] == "baseline")
    result = linear.with_improvement(out, F.lit(baseline_mae))
    registered = result.withColumn("registered_at", F.current_timestamp())
    lake.publish(
        {
            "model_runs": registered,
            "model_candidates": registered.filter("eligible"),
            "ridge_weights": models.weights_frame(spark, ridge),
        }
    )
    return result


def feature_importance(spark, tables_dir, k: int = 10, how: Settings = models.FARE_BOOSTER) -> DataFrame:
    """The k inputs the boosted fare model relies on most, ranked."""
    train, _ = split_frame(spark, tables_dir)
    model = models.fit_fare_booster(fares.model_inputs(train), how)
    ranked = models.top_importances(model, k)
    return spark.createDataFrame(
        [(i + 1, name, value) for i, (name, value) in enumerate(ranked)],
        "importance_rank int, feature string, importance double",
    )
