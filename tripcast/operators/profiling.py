"""Profiles of the feature table: counts per month, the fare target's
distribution, outliers that cleaning keeps, nulls and orphan rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.functions.stats import approx_quantile, exact_quantiles
from tripcast.operators.features import TRIP_FEATURES_SQL

TARGET_PERCENTILES = (25, 50, 75, 90, 99)
HISTOGRAM_WIDTH = 5

# Plausibility rules that cleaning leaves in: name and condition.
OUTLIER_RULES = (
    ("speed", "avg_speed_kmh > 120 OR avg_speed_kmh < 1"),
    ("distance", "trip_distance > 100"),
    ("target", "total_amount - tip_amount > 500"),
)
OUTLIER_SAMPLE_SIZE = 20

# The fourteen features of the fare model that are known before the trip.
PRE_TRIP_FEATURES = (
    "PULocationID",
    "DOLocationID",
    "trip_distance",
    "passenger_count",
    "pickup_hour",
    "pickup_day_of_week",
    "pickup_month",
    "is_weekend",
    "is_rush_hour",
    "season",
    "pickup_manhattan",
    "dropoff_manhattan",
    "manhattan_trip",
    "is_airport_trip",
)


def fare_target() -> Column:
    """Fare without tip: total minus tip, null when the tip is null."""
    return F.col("total_amount") - F.col("tip_amount")


def rows_by_month(features: DataFrame) -> DataFrame:
    """Rows per (processed_year, processing_month), ascending, nulls first."""
    return (
        features.groupBy("processed_year", "processing_month")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(F.col("processed_year").asc_nulls_first(), F.col("processing_month").asc_nulls_first())
    )


def fare_target_summary(features: DataFrame) -> DataFrame:
    """Count, min, lower percentiles 25/50/75/90/99 (data values) and max.

    Minimum and maximum are the values at ranks 1 and n of the same
    two-stage ranking, so one pass over the distinct targets gives all.
    """
    pct = {"min": 0, **{str(p): p for p in TARGET_PERCENTILES}, "max": 100}
    q = exact_quantiles(features, [], {"t": fare_target()}, pct)
    return q.select(
        F.col("t_n").alias("target_count"),
        F.col("t_min").alias("min_target"),
        *[F.col(f"t_{p}").alias(f"p{p}") for p in TARGET_PERCENTILES],
        F.col("t_max").alias("max_target"),
    )


def fare_target_quantiles_approx(features: DataFrame) -> DataFrame:
    """As the summary, but each percentile comes from one fixed-size sketch,
    with rank error at most ceil(n / 10000); count, min and max stay exact."""
    t = features.select(fare_target().alias("_target")).filter(F.col("_target").isNotNull())
    return t.agg(
        F.count(F.lit(1)).alias("target_count"),
        F.min("_target").alias("min_target"),
        *[approx_quantile("_target", p / 100).cast("double").alias(f"p{p}") for p in TARGET_PERCENTILES],
        F.max("_target").alias("max_target"),
    )


def fare_target_histogram(features: DataFrame, width: int = HISTOGRAM_WIDTH) -> DataFrame:
    """Trips per bucket of the nearest multiple of `width` (halves away from 0)."""
    bucket = (F.round(fare_target() / width) * width).cast("double")
    return features.groupBy(bucket.alias("target_bucket")).agg(F.count(F.lit(1)).alias("trip_count"))


def outlier_counts(features: DataFrame) -> DataFrame:
    """Three rows, one per rule, from a single conditional-count aggregation."""
    counts = features.agg(
        F.count(F.lit(1)).alias("total_records"),
        *[F.count_if(F.coalesce(F.expr(cond), F.lit(False))).alias(name) for name, cond in OUTLIER_RULES],
    )
    stack = ", ".join(f"'{name}', `{name}`" for name, _ in OUTLIER_RULES)
    return counts.selectExpr(f"stack({len(OUTLIER_RULES)}, {stack}) AS (rule, trips)", "total_records")


# Column that orders each rule's samples, most extreme first.
_SAMPLE_ORDER = {"speed": "avg_speed_kmh", "distance": "trip_distance", "target": "target_fare_total"}


def outlier_samples(features: DataFrame, k: int = OUTLIER_SAMPLE_SIZE) -> DataFrame:
    """Up to k example trips per rule.

    Each rule is an ordered top-k: every partition keeps its own k best rows
    before one task merges them, so a rule matched by most of the table still
    moves only k rows per partition.
    """
    cols = features.select(
        "trip_distance",
        "duration_minutes",
        "avg_speed_kmh",
        "fare_amount",
        "tip_amount",
        fare_target().alias("target_fare_total"),
        "total_amount",
    )
    parts = []
    for name, cond in OUTLIER_RULES:
        order = F.col(_SAMPLE_ORDER[name]).desc()
        parts.append(
            cols.filter(F.coalesce(F.expr(cond), F.lit(False)))
            .orderBy(order, F.col("duration_minutes").desc(), F.col("fare_amount").desc())
            .limit(k)
            .select(
                F.lit(name).alias("rule"),
                "trip_distance",
                "duration_minutes",
                "avg_speed_kmh",
                "fare_amount",
                "tip_amount",
                "target_fare_total",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_null_profile(features: DataFrame, columns=PRE_TRIP_FEATURES) -> DataFrame:
    """Null count of each pre-trip feature (NaN is not null), one pass."""
    counts = features.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {stack}) AS (feature, null_count)")


def orphan_profile(features: DataFrame, k: int = 20) -> DataFrame:
    """Rows without a processing month by pickup year and month; the k largest."""
    return (
        features.filter(F.col("processed_year").isNull())
        .groupBy("pickup_year", "pickup_month")
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy(F.col("trips").desc(), "pickup_year", "pickup_month")
        .limit(k)
    )


def nonpositive_target_count(features: DataFrame) -> DataFrame:
    """All rows, rows with target <= 0 (kept, not dropped) and null targets."""
    t = fare_target()
    return features.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(t <= 0).alias("nonpositive_targets"),
        F.count_if(t.isNull()).alias("null_targets"),
    )


# Reference SQL (DuckDB) of the profiles.
ROWS_BY_MONTH_SQL = f"""
WITH f AS ({TRIP_FEATURES_SQL})
SELECT processed_year, processing_month, count(*) AS row_count
FROM f GROUP BY ALL ORDER BY processed_year NULLS FIRST, processing_month NULLS FIRST
"""

FARE_TARGET_SUMMARY_SQL = f"""
WITH f AS ({TRIP_FEATURES_SQL}), t AS (SELECT total_amount - tip_amount AS x FROM f WHERE tip_amount IS NOT NULL)
SELECT count(*) AS target_count, min(x) AS min_target,
  quantile_disc(x, 0.25) AS p25, quantile_disc(x, 0.5) AS p50, quantile_disc(x, 0.75) AS p75,
  quantile_disc(x, 0.9) AS p90, quantile_disc(x, 0.99) AS p99, max(x) AS max_target
FROM t
"""

FARE_TARGET_HISTOGRAM_SQL = f"""
WITH f AS ({TRIP_FEATURES_SQL})
SELECT CAST(round((total_amount - tip_amount) / 5) * 5 AS DOUBLE) AS target_bucket, count(*) AS trip_count
FROM f GROUP BY 1
"""

OUTLIER_COUNTS_SQL = f"""
WITH f AS ({TRIP_FEATURES_SQL}),
c AS (SELECT count(*) AS total_records,
  count(*) FILTER (WHERE avg_speed_kmh > 120 OR avg_speed_kmh < 1) AS speed,
  count(*) FILTER (WHERE trip_distance > 100) AS distance,
  count(*) FILTER (WHERE total_amount - tip_amount > 500) AS target FROM f)
SELECT 'speed' AS rule, speed AS trips, total_records FROM c
UNION ALL SELECT 'distance', distance, total_records FROM c
UNION ALL SELECT 'target', target, total_records FROM c
"""

FEATURE_NULL_PROFILE_SQL = f"""
WITH f AS ({TRIP_FEATURES_SQL})
SELECT feature, null_count FROM (
  SELECT {", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in PRE_TRIP_FEATURES)} FROM f
) UNPIVOT (null_count FOR feature IN ({", ".join(PRE_TRIP_FEATURES)}))
"""

ORPHAN_PROFILE_SQL = f"""
WITH f AS ({TRIP_FEATURES_SQL})
SELECT pickup_year, pickup_month, count(*) AS trips FROM f WHERE processed_year IS NULL
GROUP BY ALL ORDER BY trips DESC, pickup_year, pickup_month LIMIT 20
"""

NONPOSITIVE_TARGET_COUNT_SQL = f"""
WITH f AS ({TRIP_FEATURES_SQL})
SELECT count(*) AS total_records,
  count(*) FILTER (WHERE total_amount - tip_amount <= 0) AS nonpositive_targets,
  count(*) FILTER (WHERE tip_amount IS NULL) AS null_targets
FROM f
"""
