"""Answers to the questions users ask of the curated tables: the busiest
zones of a borough, the zone with the highest forecast at an hour, and
read-only SQL by short table name."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.functions.calendar import wall_clock
from tripcast.operators.zones import zone_flags, zone_names

MAX_SQL_ROWS = 100


def busiest_zones(
    features: DataFrame, zones: DataFrame, borough: str, month: str | None = None, k: int = 1
) -> DataFrame:
    """The k zones of a borough with most pickups, overall or in one month.

    The borough matches zone_flags' borough ignoring case and surrounding
    spaces; `month` is 'YYYY-MM' of the pickup time. Counting happens before
    anything is joined, so only one row per zone meets the zone lookup.
    """
    wanted = (borough or "").strip().lower()
    in_borough = F.broadcast(
        zone_flags(zones).filter(F.lower(F.trim(F.col("borough"))) == wanted).select(
            F.col("LocationID").alias("PULocationID")
        )
    )
    trips = features
    if month:
        y, m = month.split("-")
        trips = trips.filter(
            (F.year("tpep_pickup_datetime") == int(y)) & (F.month("tpep_pickup_datetime") == int(m))
        )
    counts = trips.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("pickups")).join(in_borough, "PULocationID")
    names = F.broadcast(zone_names(zones).withColumnRenamed("LocationID", "PULocationID"))
    top = counts.orderBy(F.col("pickups").desc(), "PULocationID").limit(k)
    ranked = top.join(names, "PULocationID", "left").withColumn(
        "zone_rank", F.row_number().over(Window.orderBy(F.col("pickups").desc(), "PULocationID"))
    )
    return ranked.select(F.col("zone_rank").cast("int"), "PULocationID", "zone_name", "pickups")


def peak_demand(forecast: DataFrame, zones: DataFrame, ts: dt.datetime) -> DataFrame:
    """The zone with the greatest forecast at `ts` (ties: smaller id), named."""
    at = forecast.filter(F.col("ts") == wall_clock(ts))
    top = at.orderBy(F.col("forecast_trips").desc(), "PULocationID").limit(1)
    names = F.broadcast(zone_names(zones).withColumnRenamed("LocationID", "PULocationID"))
    flags = F.broadcast(zone_flags(zones).select(F.col("LocationID").alias("PULocationID"), "borough"))
    return top.join(names, "PULocationID", "left").join(flags, "PULocationID", "left").select(
        "PULocationID", "zone_name", "borough", "forecast_trips"
    )


#: White space, comments and semicolons after a statement.
_TRAILING = re.compile(r"(?:[\s;]|--[^\n]*(?=\n|$)|/\*(?:[^*]|\*(?!/))*\*/)*\Z")


def run_readonly_sql(spark: SparkSession, sql: str, views: dict, max_rows: int = MAX_SQL_ROWS) -> DataFrame:
    """Runs one query statement over the named views; at most `max_rows` rows,
    each as a JSON object keyed by column name.

    The text is placed inside a FROM clause, which Spark's own parser only
    accepts for a single query (SELECT, WITH, VALUES, with comments and a
    trailing semicolon trimmed). Commands, DDL, DML and several statements
    fail to parse and are refused with an error row, never executed. Views
    are registered lazily: only those the text names are built.
    """
    schema = "row_json string, error string"
    text = _without_tail(sql or "")
    if not text.strip():
        return spark.createDataFrame([(None, "empty statement")], schema)
    for name, make in views.items():
        if re.search(rf"\b{re.escape(name)}\b", text, re.IGNORECASE):
            make().createOrReplaceTempView(name)
    try:
        spark.sql(f"EXPLAIN {text}")  # the text must be one whole statement by itself
        df = spark.sql(f"SELECT * FROM (\n{text}\n) AS _question LIMIT {int(max_rows)}")
        df.schema
    except Exception as err:
        message = str(err).strip().splitlines()[0][:500] if str(err).strip() else type(err).__name__
        return spark.createDataFrame([(None, f"refused: {message}")], schema)
    df = df.toDF(*_distinct_names(df.columns))
    row = F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in df.columns])
    return df.select(F.to_json(row, {"ignoreNullFields": "false"}).alias("row_json"), F.lit(None).cast("string").alias("error"))


def _without_tail(sql: str) -> str:
    """The text up to the last semicolon that only comments and blanks follow."""
    for at in [m.start() for m in re.finditer(";", sql)]:
        if _TRAILING.fullmatch(sql[at:]):
            return sql[:at]
    return sql


def _distinct_names(names: list[str]) -> list[str]:
    """Repeated column names get a number: id, id_2, id_3."""
    taken: list[str] = []
    for name in names:
        new, n = name, 1
        while new in taken or n > 1 and new in names:
            n += 1
            new = f"{name}_{n}"
        taken.append(new)
    return taken


def busiest_zones_sql(borough: str, month: str | None = None, k: int = 1) -> str:
    """Reference SQL (DuckDB) of the busiest zones of a borough."""
    from tripcast.operators.features import TRIP_FEATURES_SQL
    from tripcast.operators.zones import ZONE_FLAGS_SQL

    wanted = (borough or "").strip().lower().replace("'", "''")
    month_filter = ""
    if month:
        y, m = month.split("-")
        month_filter = f"AND year(tpep_pickup_datetime) = {int(y)} AND month(tpep_pickup_datetime) = {int(m)}"
    return f"""
WITH f AS ({TRIP_FEATURES_SQL}), flags AS ({ZONE_FLAGS_SQL}),
c AS (SELECT PULocationID, count(*) AS pickups FROM f
      WHERE PULocationID IN (SELECT LocationID FROM flags WHERE lower(trim(borough)) = '{wanted}') {month_filter}
      GROUP BY PULocationID),
r AS (SELECT *, row_number() OVER (ORDER BY pickups DESC, PULocationID) AS zone_rank FROM c)
SELECT CAST(zone_rank AS INTEGER) AS zone_rank, r.PULocationID,
  (SELECT min(trim(Zone)) FROM taxi_zones z WHERE z.LocationID = r.PULocationID) AS zone_name, pickups
FROM r WHERE zone_rank <= {int(k)}
"""
