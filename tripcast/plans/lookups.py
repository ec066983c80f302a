"""Scoring lookups frozen as files: the three route-statistics tables as
Parquet and the zone flags as one JSON object keyed by zone id text."""

from __future__ import annotations

import json
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators import routes, zones
from tripcast.plans import batch
from tripcast.sources.staging import materialize
from tripcast.sources.lake import Lake, deployment_lake, fresh_folder, is_missing_path, shared_root
from tripcast.sources.tables import TripTables

PAIR_SCHEMA = (
    "PULocationID int, DOLocationID int, median_trip_distance double, median_tolls double, "
    "median_fare_total double, trip_count bigint, reliable boolean"
)
BOROUGH_SCHEMA = "PUBorough string, DOBorough string, median_trip_distance double, median_tolls double, trip_count bigint"
GLOBAL_SCHEMA = "global_median_distance double, global_median_tolls double"
FLAGS_SCHEMA = "LocationID int, is_manhattan boolean, is_airport boolean, borough string"


def flags_document(flags: DataFrame) -> DataFrame:
    """One row holding a JSON object {"<id>": {is_manhattan, is_airport, borough}}.

    The flags have one row per zone id of the fixed-size lookup, so gathering
    them into one document is bounded by the number of zones.
    """
    entry = F.struct(
        F.col("LocationID").cast("string"),
        F.struct("is_manhattan", "is_airport", "borough"),
    )
    return flags.agg(F.to_json(F.map_from_entries(F.sort_array(F.collect_list(entry)))).alias("value"))


def export_lookups(stats: dict[str, DataFrame], flags: DataFrame, out_dir: str) -> DataFrame:
    """Writes the four artifacts under `out_dir` and counts what was written."""
    spark = flags.sparkSession
    counts = []
    for name in ("zone_pair_stats", "borough_pair_stats", "global_stats"):
        df = stats[name]
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        counts.append((name, spark.read.parquet(f"{out_dir}/{name}").count()))
    flags_document(flags).coalesce(1).write.mode("overwrite").text(f"{out_dir}/zone_flags")
    doc = spark.read.text(f"{out_dir}/zone_flags").first()["value"]
    counts.append(("zone_flags", len(json.loads(doc))))
    return spark.createDataFrame(counts, "artifact string, row_count bigint")


def load_lookups(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """Reads exported lookups back; a missing borough table reads as empty."""
    out = {
        "zone_pair_stats": spark.read.schema(PAIR_SCHEMA).parquet(f"{out_dir}/zone_pair_stats"),
        "global_stats": spark.read.schema(GLOBAL_SCHEMA).parquet(f"{out_dir}/global_stats"),
    }
    try:
        out["borough_pair_stats"] = spark.read.schema(BOROUGH_SCHEMA).parquet(f"{out_dir}/borough_pair_stats")
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        out["borough_pair_stats"] = spark.createDataFrame([], BOROUGH_SCHEMA)
    doc = spark.read.text(f"{out_dir}/zone_flags")
    parsed = doc.select(
        F.explode(
            F.from_json("value", "map<string, struct<is_manhattan: boolean, is_airport: boolean, borough: string>>")
        )
    )
    out["zone_flags"] = parsed.select(
        F.col("key").cast("int").alias("LocationID"),
        F.col("value.is_manhattan").alias("is_manhattan"),
        F.col("value.is_airport").alias("is_airport"),
        F.col("value.borough").alias("borough"),
    )
    return out


def publish_route_stats(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Saves the three route-statistics tables together, in the place of their
    previous versions, and counts the rows that each holds by its name."""
    lake = lake or deployment_lake(spark, tables_dir)
    zones_table = TripTables(spark, tables_dir).zones()
    stats = routes.route_stats(batch.trip_features(spark, tables_dir), zones_table, keep=materialize)
    names = ("zone_pair_stats", "borough_pair_stats", "global_route_stats")
    lake.publish(dict(zip(names, stats)))
    counts = [lake.table(name).agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count")) for name in names]
    return counts[0].union(counts[1]).union(counts[2])


def export_scoring_lookups(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Computes the route statistics and zone flags and freezes them as files."""
    t = TripTables(spark, tables_dir)
    pairs, boroughs, global_stats = routes.route_stats(
        batch.trip_features(spark, tables_dir), t.zones(), keep=materialize
    )
    stats = {"zone_pair_stats": pairs, "borough_pair_stats": boroughs, "global_stats": global_stats}
    target = out_dir or fresh_folder(os.path.join(shared_root(spark), "scoring_lookups"), "export")
    return export_lookups(stats, zones.zone_flags(t.zones()), target)


def _export_counts_sql() -> str:
    from tripcast.operators.routes import BOROUGH_PAIR_STATS_SQL, ZONE_PAIR_STATS_SQL
    from tripcast.operators.zones import ZONE_FLAGS_SQL

    return f"""
SELECT 'zone_pair_stats' AS artifact, count(*) AS row_count FROM ({ZONE_PAIR_STATS_SQL})
UNION ALL SELECT 'borough_pair_stats', count(*) FROM ({BOROUGH_PAIR_STATS_SQL})
UNION ALL SELECT 'global_stats', 1
UNION ALL SELECT 'zone_flags', count(*) FROM ({ZONE_FLAGS_SQL})
"""


def _published_counts_sql() -> str:
    from tripcast.operators.routes import BOROUGH_PAIR_STATS_SQL, ZONE_PAIR_STATS_SQL

    return f"""
SELECT 'zone_pair_stats' AS table_name, count(*) AS row_count FROM ({ZONE_PAIR_STATS_SQL})
UNION ALL SELECT 'borough_pair_stats', count(*) FROM ({BOROUGH_PAIR_STATS_SQL})
UNION ALL SELECT 'global_route_stats', 1
"""


# Reference SQL (DuckDB) of the rows each published statistics table holds.
PUBLISH_ROUTE_STATS_SQL = _published_counts_sql()

# Reference SQL (DuckDB) of the rows each exported artifact holds.
EXPORT_SCORING_LOOKUPS_SQL = _export_counts_sql()
