"""Cleaning of raw trip records and the per-file cleaning report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions.cleaning import is_clean_trip

# Reference SQL (DuckDB) of the cleaning condition and filter, used as test oracles.
CLEAN_CONDITION_SQL = """
PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
  AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND trip_distance > 0 AND fare_amount > 0 AND fare_amount < 1000
  AND total_amount > 0 AND passenger_count > 0 AND passenger_count <= 6
  AND tpep_dropoff_datetime > tpep_pickup_datetime
  AND floor(epoch_us(tpep_dropoff_datetime) / 1000000.0)
      - floor(epoch_us(tpep_pickup_datetime) / 1000000.0) < 86400
"""

CLEAN_TRIPS_SQL = f"SELECT * FROM trip_records WHERE {CLEAN_CONDITION_SQL}"


def clean_trips(trips: DataFrame) -> DataFrame:
    """Rows passing every cleaning condition, unchanged; duplicates are kept.

    One filter with simple comparisons, so the null tests and range bounds
    are pushed into the Parquet scan as row-group filters.
    """
    return trips.filter(is_clean_trip())


# Reference SQL (DuckDB) of the per-file cleaning report.
MONTH_CLEANING_REPORT_SQL = f"""
WITH kept AS ({CLEAN_TRIPS_SQL}),
initial AS (SELECT source_file, count(*) AS initial_records FROM trip_records
            WHERE source_file IS NOT NULL GROUP BY source_file),
final AS (SELECT source_file, count(*) AS final_records FROM kept
          WHERE source_file IS NOT NULL GROUP BY source_file)
SELECT i.source_file, i.initial_records,
       coalesce(f.final_records, 0) AS final_records,
       i.initial_records - coalesce(f.final_records, 0) AS removed_records,
       coalesce(f.final_records, 0) / i.initial_records * 100 AS quality_pct
FROM initial i LEFT JOIN final f USING (source_file)
"""


def month_cleaning_report(trips: DataFrame) -> DataFrame:
    """Rows before and after cleaning per monthly file, in one pass.

    Both counts come from a single aggregation (the kept count is a
    conditional count), so the raw scan is read once and combined map-side.
    """
    kept = F.coalesce(is_clean_trip(), F.lit(False))
    return (
        trips.filter(F.col("source_file").isNotNull())
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("initial_records"), F.count_if(kept).alias("final_records"))
        .withColumn("removed_records", F.col("initial_records") - F.col("final_records"))
        .withColumn("quality_pct", F.col("final_records") / F.col("initial_records") * 100)
    )


def cleaning_counts(trips: DataFrame) -> DataFrame:
    """One row: initial, kept and removed rows and the kept share of a batch."""
    kept = F.coalesce(is_clean_trip(), F.lit(False))
    return (
        trips.agg(F.count(F.lit(1)).alias("initial_records"), F.count_if(kept).alias("final_records"))
        .withColumn("removed_records", F.col("initial_records") - F.col("final_records"))
        .withColumn(
            "quality_pct", F.try_divide(F.col("final_records") * 100.0, F.col("initial_records"))
        )
    )
