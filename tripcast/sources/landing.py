"""Monthly file arrivals: routing of storage events, the months already
loaded, and the months of the history window still missing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions.lineage import file_month, file_year

# A monthly trip file's key names the fleet and ends with the Parquet suffix.
TRIP_FILE_MARKER = "yellow_tripdata"
TRIP_FILE_SUFFIX = ".parquet"
RAW_PREFIX = "raw/"
CREATED_EVENT = "Object Created"


def _empty(c):
    return c.isNull() | (c == "")


def route_events(events: DataFrame) -> DataFrame:
    """Per event: 'invalid', 'skip' or 'process', and the file's year and month.

    Rules, first match wins: no bucket or key -> invalid; a key not naming a
    trip file or not ending in '.parquet' (case matters) -> skip; a key
    without year=DDDD or month=DD -> invalid; else process.
    """
    key = F.col("object_key")
    year = file_year(key)
    month = file_month(key)
    action = (
        F.when(_empty(F.col("bucket")) | _empty(key), F.lit("invalid"))
        .when(~key.contains(TRIP_FILE_MARKER) | ~key.endswith(TRIP_FILE_SUFFIX), F.lit("skip"))
        .when(year.isNull() | month.isNull(), F.lit("invalid"))
        .otherwise(F.lit("process"))
    )
    process = action == "process"
    return events.select(
        "event_id",
        action.alias("action"),
        F.when(process, year).alias("year"),
        F.when(process, month).alias("month"),
    )


def triggering_events(events: DataFrame) -> DataFrame:
    """`year` and `month` of each event that starts a monthly load: a created
    object under raw/ that routes to 'process'. Historical copies and other
    objects are ignored."""
    created = (F.col("event_name") == CREATED_EVENT) & F.col("object_key").startswith(RAW_PREFIX)
    return route_events(events.filter(created)).filter(F.col("action") == "process").select("year", "month")


def loaded_months(trips: DataFrame) -> DataFrame:
    """Distinct (year, month) named by the source files of the trips, ascending."""
    sf = F.col("source_file")
    return (
        trips.select(file_year(sf).alias("year"), file_month(sf).alias("month"))
        .filter(F.col("year").isNotNull() & F.col("month").isNotNull())
        .distinct()
        .orderBy("year", "month")
    )


def end_of_newest_month(trips: DataFrame) -> dt.datetime | None:
    """Midnight after the newest month that a source file names; None without
    one. Pickups from then on can only be corrupt clocks."""
    sf = F.col("source_file")
    month = trips.agg(F.max(file_year(sf).cast("int") * 12 + file_month(sf).cast("int")).alias("m")).first()["m"]
    return None if month is None else dt.datetime(month // 12, month % 12 + 1, 1)


def window_months(today: dt.date, months: int = 18, lag: int = 2) -> list[tuple[str, str]]:
    """The `months` calendar months ending `lag` months before today's month."""
    end = today.year * 12 + (today.month - 1) - lag
    out = []
    for i in range(end - months + 1, end + 1):
        out.append((f"{i // 12:04d}", f"{i % 12 + 1:02d}"))
    return out


def pending_months(trips: DataFrame, today: dt.date, months: int = 18, lag: int = 2) -> DataFrame:
    """Window months that no trip's source file names yet, ascending."""
    spark = trips.sparkSession
    window = spark.createDataFrame(window_months(today, months, lag), "year string, month string")
    return window.join(loaded_months(trips), ["year", "month"], "left_anti").orderBy("year", "month")


# Reference SQL (DuckDB) of the routing and listings.
ROUTE_LANDING_EVENTS_SQL = r"""
WITH r AS (
  SELECT event_id,
    nullif(regexp_extract(object_key, 'year=(\d{4})', 1), '') AS y,
    nullif(regexp_extract(object_key, 'month=(\d{2})', 1), '') AS m,
    CASE WHEN bucket IS NULL OR bucket = '' OR object_key IS NULL OR object_key = '' THEN 'invalid'
         WHEN NOT contains(object_key, 'yellow_tripdata') OR NOT ends_with(object_key, '.parquet') THEN 'skip'
         WHEN regexp_extract(object_key, 'year=(\d{4})', 1) = ''
           OR regexp_extract(object_key, 'month=(\d{2})', 1) = '' THEN 'invalid'
         ELSE 'process' END AS action
  FROM landing_events)
SELECT event_id, action, CASE WHEN action = 'process' THEN y END AS year,
  CASE WHEN action = 'process' THEN m END AS month FROM r
"""

LIST_LOADED_MONTHS_SQL = r"""
SELECT DISTINCT regexp_extract(source_file, 'year=(\d{4})', 1) AS year,
  regexp_extract(source_file, 'month=(\d{2})', 1) AS month
FROM trip_records
WHERE source_file IS NOT NULL AND regexp_extract(source_file, 'year=(\d{4})', 1) <> ''
  AND regexp_extract(source_file, 'month=(\d{2})', 1) <> ''
ORDER BY 1, 2
"""


def pending_months_sql(today: dt.date, months: int = 18, lag: int = 2) -> str:
    """Reference SQL (DuckDB) of the pending months for one run date."""
    end = today.year * 12 + (today.month - 1) - lag
    return rf"""
WITH w AS (SELECT lpad(CAST(i // 12 AS VARCHAR), 4, '0') AS year, lpad(CAST(i % 12 + 1 AS VARCHAR), 2, '0') AS month
           FROM range({end - months + 1}, {end + 1}) t(i)),
l AS ({LIST_LOADED_MONTHS_SQL})
SELECT year, month FROM w WHERE (year, month) NOT IN (SELECT (year, month) FROM l) ORDER BY 1, 2
"""


def list_month_dirs(spark, root: str) -> DataFrame:
    """Distinct (year, month) of the Parquet files under `root` laid out as
    year=YYYY/month=MM/, ascending, read from the file listing only."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option(
        "recursiveFileLookup", "true"
    ).load(root).select("path")
    p = F.col("path")
    return (
        files.select(file_year(p).alias("year"), file_month(p).alias("month"))
        .filter(F.col("year").isNotNull() & F.col("month").isNotNull())
        .distinct()
        .orderBy("year", "month")
    )
