"""The fare-model frame, its sample and time split, model inputs, and the
naive pair-median baseline."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions.calendar import season_one_hot, wall_clock
from tripcast.functions.stats import rank_quantiles, rollup_counts, value_counts
from tripcast.operators.features import TRIP_FEATURES_SQL
from tripcast.operators.profiling import PRE_TRIP_FEATURES, fare_target

# The seventeen numeric fare-model inputs, in model order: the pre-trip
# features with season replaced by its four one-hot columns.
MODEL_INPUTS = (
    "PULocationID",
    "DOLocationID",
    "trip_distance",
    "passenger_count",
    "pickup_hour",
    "pickup_day_of_week",
    "pickup_month",
    "is_weekend",
    "is_rush_hour",
    "pickup_manhattan",
    "dropoff_manhattan",
    "manhattan_trip",
    "is_airport_trip",
    "season_fall",
    "season_spring",
    "season_summer",
    "season_winter",
)
TARGET = "target_fare_total"


class TrainingSetTooSmall(ValueError):
    """The training split has fewer rows than the test split."""


def fare_model_frame(features: DataFrame) -> DataFrame:
    """Target fare without tip, pickup time and the fourteen pre-trip features."""
    return features.select(
        "tpep_pickup_datetime",
        fare_target().alias(TARGET),
        *PRE_TRIP_FEATURES,
    )


def sample_rows(trips: DataFrame, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Bernoulli sample of trips as read from files: each row is kept
    independently with probability `fraction`.

    A row's draw is a hash of the seed, its file and its place in that file, so
    the same rows stay however the files are split into tasks. A fraction of 1
    keeps every row.
    """
    if fraction >= 1.0:
        return trips
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 40))
    return trips.filter(draw < int(fraction * (1 << 40)))


def holdout_split(frame: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Adds `split`: 'test' for the last calendar month before the newest pickup.

    cutoff = newest pickup minus one calendar month, same time of day, the day
    clamped to the month's end; a pickup equal to the cutoff is test. Rows
    without a target are left out. `as_of` drops pickups at or after it first.
    """
    rows = frame.filter(F.col(TARGET).isNotNull())
    if as_of is not None:
        rows = rows.filter(F.col("tpep_pickup_datetime") < wall_clock(as_of))
    cutoff = rows.select(F.max("tpep_pickup_datetime") - F.expr("INTERVAL 1 MONTH")).scalar()
    return rows.withColumn(
        "split", F.when(F.col("tpep_pickup_datetime") < cutoff, "train").otherwise("test")
    )


def check_split_sizes(split: DataFrame) -> tuple[int, int]:
    """Counts train and test rows in one pass; fails when train < test."""
    row = split.agg(
        F.count_if(F.col("split") == "train").alias("train"),
        F.count_if(F.col("split") == "test").alias("test"),
    ).first()
    if row["train"] < row["test"]:
        raise TrainingSetTooSmall(f"train has {row['train']} rows, fewer than test with {row['test']}")
    return row["train"], row["test"]


def finite_rows(rows: DataFrame) -> DataFrame:
    """Rows with a finite distance and target, which every model can be judged on."""
    limit = F.lit(float("inf"))
    return rows.filter((F.abs("trip_distance") < limit) & (F.abs(TARGET) < limit))


def model_inputs(frame: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The seventeen model inputs as doubles; all four season columns exist.
    Columns named in `keep` stay too."""
    numeric = [c for c in MODEL_INPUTS if not c.startswith("season_")]
    return frame.select(
        "tpep_pickup_datetime",
        TARGET,
        *[F.col(c).cast("double").alias(c) for c in numeric],
        *[col.alias(name) for name, col in season_one_hot(F.col("season")).items()],
        *keep,
    )


def pair_median_baseline(train: DataFrame, keep=None) -> DataFrame:
    """Exact interpolated median target per directed pair, plus an overall row.

    The overall row has both ids null. Train targets are counted once per
    (pair, value), which spreads a pair holding many of the trips over many
    tasks; the overall counts are the pair counts summed, so the trips are
    read once for both. `keep` (for example `materialize`) is applied to
    those counts, which both medians then read.
    """
    keys = ["PULocationID", "DOLocationID"]
    rows = train.filter(F.col(TARGET).isNotNull())
    counts = value_counts(rows, keys, {"y": F.col(TARGET)}, row_count=True)
    if keep is not None:
        counts = keep(counts)
    pairs = rank_quantiles(counts, keys, ["y"], {"median": "median"}, row_count="train_trips")
    overall = rank_quantiles(rollup_counts(counts, []), [], ["y"], {"median": "median"}, row_count="train_trips")
    return pairs.select(*keys, F.col("y_median").alias("median_target"), "train_trips").unionByName(
        overall.select(
            F.lit(None).cast("int").alias("PULocationID"),
            F.lit(None).cast("int").alias("DOLocationID"),
            F.col("y_median").alias("median_target"),
            "train_trips",
        )
    )


def baseline_predictions(test: DataFrame, baseline: DataFrame) -> DataFrame:
    """Each test trip's pair median, else the overall training median.

    The baseline has at most one row per pair seen in training; Spark's
    adaptive planner broadcasts it when its measured size is small, and
    otherwise splits skewed pairs of a sort-merge join.
    """
    overall = baseline.filter(F.col("PULocationID").isNull() & F.col("DOLocationID").isNull()).select(
        F.max("median_target")
    ).scalar()
    pairs = baseline.filter(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()).select(
        F.col("PULocationID").alias("_pu"),
        F.col("DOLocationID").alias("_do"),
        F.col("median_target").alias("_pair_median"),
        F.lit(True).alias("_seen"),
    )
    joined = test.join(
        pairs,
        (F.col("PULocationID") == F.col("_pu")) & (F.col("DOLocationID") == F.col("_do")),
        "left",
    )
    return joined.select(
        "tpep_pickup_datetime",
        "PULocationID",
        "DOLocationID",
        TARGET,
        F.when(F.col("_seen"), F.col("_pair_median")).otherwise(overall).alias("prediction"),
        F.coalesce(F.col("_seen"), F.lit(False)).alias("pair_seen"),
    )


def unseen_pair_rate(predictions: DataFrame) -> DataFrame:
    """Share of test rows (not distinct pairs) on a pair unseen in training."""
    return predictions.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(~F.col("pair_seen")).alias("unseen_rows"),
    ).withColumn("unseen_pct", F.try_divide(F.col("unseen_rows") * 100.0, F.col("test_rows")))


def latest_month(features: DataFrame) -> tuple[str, str] | None:
    """The newest (processed_year, processing_month), read as integers.

    Only the two partition columns are read, and for a table partitioned by
    them Spark answers from the directory listing.
    """
    key = F.col("processed_year").cast("int") * 100 + F.col("processing_month").cast("int")
    row = (
        features.select("processed_year", "processing_month")
        .filter(F.col("processed_year").isNotNull() & F.col("processing_month").isNotNull())
        .agg(F.max_by(F.struct("processed_year", "processing_month"), key).alias("m"))
        .first()
    )
    if row is None or row["m"] is None:
        return None
    return row["m"]["processed_year"], row["m"]["processing_month"]


def latest_month_rows(features: DataFrame) -> DataFrame:
    """Every feature row of the newest processing month, unchanged.

    The month is resolved first and then applied as literal equality
    filters, which prune every other partition of a partitioned table.
    """
    month = latest_month(features)
    if month is None:
        return features.limit(0)
    year, mm = month
    return features.filter((F.col("processed_year") == year) & (F.col("processing_month") == mm))


# Reference SQL (DuckDB) of the fare frames and the baseline.
FARE_MODEL_FRAME_SQL = f"""
WITH f AS ({TRIP_FEATURES_SQL})
SELECT tpep_pickup_datetime, total_amount - tip_amount AS target_fare_total,
  {", ".join(PRE_TRIP_FEATURES)}
FROM f
"""

FARE_HOLDOUT_SPLIT_SQL = f"""
WITH fr AS ({FARE_MODEL_FRAME_SQL}), r AS (SELECT * FROM fr WHERE target_fare_total IS NOT NULL),
c AS (SELECT max(tpep_pickup_datetime) - INTERVAL 1 MONTH AS cutoff FROM r)
SELECT r.*, CASE WHEN tpep_pickup_datetime < c.cutoff THEN 'train' ELSE 'test' END AS split
FROM r, c
"""

FARE_MODEL_INPUTS_SQL = f"""
WITH fr AS ({FARE_MODEL_FRAME_SQL})
SELECT tpep_pickup_datetime, target_fare_total,
  {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in MODEL_INPUTS if not c.startswith("season_"))},
  {", ".join(f"CASE WHEN season = '{s}' THEN 1.0 ELSE 0.0 END AS season_{s}" for s in ("fall", "spring", "summer", "winter"))}
FROM fr
"""

PAIR_MEDIAN_BASELINE_SQL = f"""
WITH s AS ({FARE_HOLDOUT_SPLIT_SQL}), t AS (SELECT * FROM s WHERE split = 'train')
SELECT PULocationID, DOLocationID, median(target_fare_total) AS median_target, count(*) AS train_trips
FROM t GROUP BY PULocationID, DOLocationID
UNION ALL
SELECT NULL, NULL, median(target_fare_total), count(*) FROM t
"""

BASELINE_FARE_PREDICTIONS_SQL = f"""
WITH s AS ({FARE_HOLDOUT_SPLIT_SQL}),
t AS (SELECT * FROM s WHERE split = 'train'),
b AS (SELECT PULocationID, DOLocationID, median(target_fare_total) AS m FROM t GROUP BY ALL),
o AS (SELECT median(target_fare_total) AS m FROM t)
SELECT x.tpep_pickup_datetime, x.PULocationID, x.DOLocationID, x.target_fare_total,
  CASE WHEN b.m IS NOT NULL OR b.PULocationID IS NOT NULL THEN b.m ELSE o.m END AS prediction,
  b.PULocationID IS NOT NULL AS pair_seen
FROM s x LEFT JOIN b ON x.PULocationID = b.PULocationID AND x.DOLocationID = b.DOLocationID, o
WHERE x.split = 'test'
"""

UNSEEN_PAIR_RATE_SQL = f"""
WITH p AS ({BASELINE_FARE_PREDICTIONS_SQL})
SELECT count(*) AS test_rows, count(*) FILTER (WHERE NOT pair_seen) AS unseen_rows,
  count(*) FILTER (WHERE NOT pair_seen) * 100.0 / count(*) AS unseen_pct
FROM p
"""
