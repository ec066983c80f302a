"""The demand-forecast job: hourly demand per zone, features, a boosted-tree
model trained on all but the last week, its comparison with the same hour
last week, and the forecast of the next seven days."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators import demand, models
from tripcast.operators.boosting import BoostedTrees, Settings
from tripcast.operators.questions import peak_demand
from tripcast.plans import batch
from tripcast.sources.lake import Lake, deployment_lake, fresh_folder
from tripcast.sources.staging import materialize
from tripcast.sources.tables import TripTables


@dataclass
class DemandRun:
    features: DataFrame
    model: BoostedTrees
    test_scored: DataFrame
    metrics: DataFrame


def train_on(features: DataFrame, how: Settings = models.DEMAND_BOOSTER) -> DemandRun:
    """Fits the demand model on all weeks but the last and scores that week."""
    split = demand.demand_split(features)
    model = models.fit_demand_booster(split.filter(~F.col("is_test")).drop("is_test"), how)
    scored = materialize(models.floored_predictions(model, split.filter(F.col("is_test")).drop("is_test")))
    metrics = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(F.col("prediction") - F.col("trips"))).alias("model_mae"),
        F.avg(F.abs(F.col("lag_168h") - F.col("trips"))).alias("naive_mae"),
    ).withColumn("gain_pct", (F.col("naive_mae") - F.col("model_mae")) / F.col("naive_mae") * 100)
    return DemandRun(features, model, scored, metrics)


def train_demand(
    spark: SparkSession,
    tables_dir: str,
    how: Settings = models.DEMAND_BOOSTER,
    as_of: dt.datetime | None = None,
    lake: Lake | None = None,
) -> DemandRun:
    """Trains the demand model on the pickups before `as_of` and puts it in the
    place of the saved one."""
    run = train_on(materialize(batch.demand_features(spark, tables_dir, as_of)), how)
    lake = lake or deployment_lake(spark, tables_dir)
    folder = fresh_folder(lake.path("demand_model"), "v")
    run.model.save(spark, folder)
    lake.release_folders({"demand_model": folder})
    return run


def saved_model(lake: Lake) -> BoostedTrees:
    """The demand model in service."""
    return BoostedTrees.load(lake.spark, lake.release()[1]["demand_model"])


def fit_demand_model(spark, tables_dir, how: Settings = models.DEMAND_BOOSTER, lake: Lake | None = None):
    """Held-out-week error of the demand model against the same hour last week; the model is saved."""
    return train_demand(spark, tables_dir, how, lake=lake).metrics


def forecast(run: DemandRun) -> DataFrame:
    """Next week's frame scored by the model, floored at zero."""
    scored = models.floored_predictions(run.model, demand.next_week_frame(run.features))
    return scored.select("PULocationID", "ts", F.col("prediction").alias("forecast_trips"))


def demand_forecast(
    spark, tables_dir, how: Settings = models.DEMAND_BOOSTER, as_of: dt.datetime | None = None, lake: Lake | None = None
):
    """Trains, forecasts the seven days after the last hour before `as_of` (by
    default the end of the newest file month) and saves the forecast table."""
    lake = lake or deployment_lake(spark, tables_dir)
    return lake.save_snapshot(forecast(train_demand(spark, tables_dir, how, as_of, lake)), "demand_forecast")


def top_zones(run: DemandRun, k: int = 10) -> DataFrame:
    """Actual and predicted test-week trips of the k busiest pickup zones."""
    per_zone = run.test_scored.groupBy("PULocationID").agg(
        F.sum("trips").alias("actual_trips"), F.sum("prediction").alias("_predicted")
    )
    top = per_zone.orderBy(F.col("actual_trips").desc(), "PULocationID").limit(k).collect()
    rows = [
        (i + 1, r["PULocationID"], int(r["actual_trips"]), r["_predicted"]) for i, r in enumerate(top)
    ]
    df = run.test_scored.sparkSession.createDataFrame(
        rows, "zone_rank int, PULocationID int, actual_trips bigint, _predicted double"
    )
    return df.select(
        "zone_rank", "PULocationID", "actual_trips", F.bround("_predicted", 0).cast("bigint").alias("predicted_trips")
    )


def top_zones_vs_forecast(spark, tables_dir, how: Settings = models.DEMAND_BOOSTER, k: int = 10):
    """Actual and predicted held-out-week trips of the ten busiest pickup zones."""
    return top_zones(train_demand(spark, tables_dir, how), k)


def peak_demand_zone(spark, tables_dir, ts: dt.datetime | None = None, how: Settings = models.DEMAND_BOOSTER):
    """The zone with the highest forecast at `ts` (default: the first 18:00
    hour of the forecast, the evening rush of its first day)."""
    fc = demand_forecast(spark, tables_dir, how)
    if ts is None:
        ts = fc.filter(F.hour("ts") == 18).agg(F.min("ts")).first()[0]
    return peak_demand(fc, TripTables(spark, tables_dir).zones(), ts)


def backtest(grid: DataFrame, how: Settings = models.DEMAND_BOOSTER) -> DataFrame:
    """Forecasts the grid's last week from the hours before it alone, and
    compares day by day with what came, as does the same hour a week earlier.

    The hidden week is cut off before features are built, so neither a lag nor a
    mean nor the model can have seen it. Next week's frame carries the trips of
    the week before, which are the naive forecast.
    """
    last = F.col("ts") > demand.holdout_cutoff(grid)
    run = train_on(materialize(demand.demand_features(grid.filter(~last))), how)
    frame = models.floored_predictions(run.model, demand.next_week_frame(run.features))
    hidden = grid.filter(last).select("PULocationID", "ts", F.col("trips").alias("actual"))
    both = hidden.join(frame.select("PULocationID", "ts", "prediction", "trips"), ["PULocationID", "ts"])
    first = hidden.select(F.min("ts")).scalar()
    day = (F.floor((F.unix_timestamp("ts") - F.unix_timestamp(first)) / 86400) + 1).cast("int")
    missed, naive = F.col("prediction") - F.col("actual"), F.col("trips") - F.col("actual")
    return both.groupBy(day.alias("horizon_day")).agg(
        F.count("*").alias("test_rows"),
        F.sum("actual").alias("actual_trips"),
        F.avg(F.abs(missed)).alias("forecast_mae"),
        F.sqrt(F.avg(missed * missed)).alias("forecast_rmse"),
        F.avg(F.abs(naive)).alias("naive_mae"),
        F.sqrt(F.avg(naive * naive)).alias("naive_rmse"),
    )


def backtest_demand_forecast(spark, tables_dir, how: Settings = models.DEMAND_BOOSTER):
    """How far a forecast of the last week, made without seeing it, was off on each day."""
    return backtest(materialize(batch.dense_demand_grid(spark, tables_dir)), how)
