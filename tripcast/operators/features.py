"""The 21 derived feature columns of a clean trip, and their validation report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.functions.calendar import pickup_calendar, pickup_flags
from tripcast.functions.cleaning import trip_seconds
from tripcast.functions.lineage import file_month, file_year
from tripcast.operators.cleaning import CLEAN_TRIPS_SQL
from tripcast.operators.zones import ZONE_FLAGS_SQL, zone_flags
from tripcast.sources.tables import TRIP_COLUMN_NAMES

MILES_TO_KM = 1.60934

DERIVED_COLUMNS = (
    "duration_minutes",
    "pickup_hour",
    "pickup_day_of_week",
    "pickup_month",
    "pickup_year",
    "is_weekend",
    "is_rush_hour",
    "season",
    "trip_distance_km",
    "avg_speed_kmh",
    "fare_per_mile",
    "fare_per_minute",
    "tip_percentage",
    "total_amount_per_passenger",
    "pickup_manhattan",
    "dropoff_manhattan",
    "manhattan_trip",
    "is_airport_trip",
    "processed_timestamp",
    "processed_year",
    "processing_month",
)
FEATURE_COLUMNS = TRIP_COLUMN_NAMES + DERIVED_COLUMNS


def trip_measures(df: DataFrame) -> DataFrame:
    """Duration, calendar parts and flags, and distance, fare and tip ratios."""
    df = df.withColumns({"duration_minutes": trip_seconds() / 60, **pickup_calendar()})
    df = df.withColumns(pickup_flags())
    km = F.col("trip_distance") * MILES_TO_KM
    minutes = F.col("duration_minutes")
    return df.withColumns(
        {
            "trip_distance_km": km,
            "avg_speed_kmh": F.when(minutes > 0, km / minutes * 60).otherwise(0.0),
            "fare_per_mile": F.try_divide(F.col("fare_amount"), F.col("trip_distance")),
            "fare_per_minute": F.try_divide(F.col("fare_amount"), minutes),
            "tip_percentage": F.when(
                F.col("fare_amount") > 0, F.col("tip_amount") / F.col("fare_amount") * 100
            ).otherwise(0.0),
            "total_amount_per_passenger": F.try_divide(F.col("total_amount"), F.col("passenger_count")),
        }
    )


def _flag(col: Column) -> Column:
    return F.coalesce(col, F.lit(False)).cast("int")


def location_flags(df: DataFrame, flags: DataFrame) -> DataFrame:
    """Manhattan and airport flags of both ends; an unlisted zone counts as 0.

    `flags` holds one row per zone id of the fixed-size zone lookup, so both
    lookups are broadcast hash joins inside the same codegen stage: the trips
    are never shuffled, whatever the skew of their zones.
    """
    pu = F.broadcast(
        flags.select(
            F.col("LocationID").alias("_pu_id"),
            F.col("is_manhattan").alias("_pu_manhattan"),
            F.col("is_airport").alias("_pu_airport"),
        )
    )
    do = F.broadcast(
        flags.select(
            F.col("LocationID").alias("_do_id"),
            F.col("is_manhattan").alias("_do_manhattan"),
            F.col("is_airport").alias("_do_airport"),
        )
    )
    joined = df.join(pu, F.col("PULocationID") == F.col("_pu_id"), "left").join(
        do, F.col("DOLocationID") == F.col("_do_id"), "left"
    )
    out = joined.withColumns(
        {
            "pickup_manhattan": _flag(F.col("_pu_manhattan")),
            "dropoff_manhattan": _flag(F.col("_do_manhattan")),
            "manhattan_trip": _flag(F.col("_pu_manhattan") | F.col("_do_manhattan")),
            "is_airport_trip": _flag(F.col("_pu_airport") | F.col("_do_airport")),
        }
    )
    return out.drop("_pu_id", "_pu_manhattan", "_pu_airport", "_do_id", "_do_manhattan", "_do_airport")


def stamp_lineage(df: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Run clock plus the year and month of the row's monthly file.

    The month comes from the file, not the pickup time, so a late row stays in
    the partition it was delivered with. Rows without a file get nulls.
    """
    return df.withColumns(
        {
            "processed_timestamp": processed_at if processed_at is not None else F.current_timestamp(),
            "processed_year": file_year(F.col("source_file")),
            "processing_month": file_month(F.col("source_file")),
        }
    )


def engineer_features(clean: DataFrame, zones: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Clean trips plus the 21 derived columns, in the feature-table order."""
    out = location_flags(trip_measures(clean), zone_flags(zones))
    out = stamp_lineage(out, processed_at)
    return out.select(*FEATURE_COLUMNS)


# Reference SQL (DuckDB) of the features, minus the run clock, which no
# oracle can reproduce. The other queries over trip features build on it.
TRIP_FEATURES_SQL = f"""
WITH clean AS ({CLEAN_TRIPS_SQL}),
flags AS ({ZONE_FLAGS_SQL}),
m AS (
  SELECT c.*,
    (floor(epoch_us(tpep_dropoff_datetime) / 1000000.0)
     - floor(epoch_us(tpep_pickup_datetime) / 1000000.0)) / 60 AS duration_minutes,
    CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
    CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_day_of_week,
    CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
    CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
    trip_distance * 1.60934 AS trip_distance_km
  FROM clean c
)
SELECT m.*,
  CASE WHEN pickup_day_of_week IN (1, 7) THEN 1 ELSE 0 END AS is_weekend,
  CASE WHEN pickup_hour BETWEEN 7 AND 9 OR pickup_hour BETWEEN 17 AND 19 THEN 1 ELSE 0 END AS is_rush_hour,
  CASE WHEN pickup_month IN (12, 1, 2) THEN 'winter' WHEN pickup_month IN (3, 4, 5) THEN 'spring'
       WHEN pickup_month IN (6, 7, 8) THEN 'summer' ELSE 'fall' END AS season,
  CASE WHEN duration_minutes > 0 THEN trip_distance_km / duration_minutes * 60 ELSE 0.0 END AS avg_speed_kmh,
  fare_amount / trip_distance AS fare_per_mile,
  CASE WHEN duration_minutes = 0 THEN NULL ELSE fare_amount / duration_minutes END AS fare_per_minute,
  CASE WHEN fare_amount > 0 THEN tip_amount / fare_amount * 100 ELSE 0.0 END AS tip_percentage,
  total_amount / passenger_count AS total_amount_per_passenger,
  CAST(coalesce(pf.is_manhattan, false) AS INTEGER) AS pickup_manhattan,
  CAST(coalesce(df.is_manhattan, false) AS INTEGER) AS dropoff_manhattan,
  CAST(coalesce(pf.is_manhattan OR df.is_manhattan, false) AS INTEGER) AS manhattan_trip,
  CAST(coalesce(pf.is_airport OR df.is_airport, false) AS INTEGER) AS is_airport_trip,
  nullif(regexp_extract(source_file, 'year=(\\d{{4}})', 1), '') AS processed_year,
  nullif(regexp_extract(source_file, 'month=(\\d{{2}})', 1), '') AS processing_month
FROM m
LEFT JOIN flags pf ON m.PULocationID = pf.LocationID
LEFT JOIN flags df ON m.DOLocationID = df.LocationID
"""


CHECK_NAMES = (
    "total_records",
    "null_duration",
    "null_speed",
    "null_fare_per_mile",
    "null_tip_percentage",
    "speed_over_200",
    "duration_over_1440",
)


def feature_checks() -> list[Column]:
    """CHECK_NAMES: counts of rows, of nulls and of implausible values in derived features."""
    return [
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("duration_minutes").isNull()).alias("null_duration"),
        F.count_if(F.col("avg_speed_kmh").isNull()).alias("null_speed"),
        F.count_if(F.col("fare_per_mile").isNull()).alias("null_fare_per_mile"),
        F.count_if(F.col("tip_percentage").isNull()).alias("null_tip_percentage"),
        F.count_if(F.col("avg_speed_kmh") > 200).alias("speed_over_200"),
        F.count_if(F.col("duration_minutes") > 1440).alias("duration_over_1440"),
    ]


def validate_features(features: DataFrame) -> DataFrame:
    """One-row report of nulls and implausible values; it never drops a row.

    Six conditional counts in one aggregation: a single pass over the table
    with map-side partial counts.
    """
    return features.agg(*feature_checks())


# Reference SQL (DuckDB) of the feature validation report.
FEATURE_VALIDATION_REPORT_SQL = f"""
WITH f AS ({TRIP_FEATURES_SQL})
SELECT count(*) AS total_records,
  count(*) FILTER (WHERE duration_minutes IS NULL) AS null_duration,
  count(*) FILTER (WHERE avg_speed_kmh IS NULL) AS null_speed,
  count(*) FILTER (WHERE fare_per_mile IS NULL) AS null_fare_per_mile,
  count(*) FILTER (WHERE tip_percentage IS NULL) AS null_tip_percentage,
  count(*) FILTER (WHERE avg_speed_kmh > 200) AS speed_over_200,
  count(*) FILTER (WHERE duration_minutes > 1440) AS duration_over_1440
FROM f
"""
