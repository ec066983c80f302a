"""The zone dimension: per-id flags, display names and name search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Borough text that marks a Manhattan zone, and the service-zone text that
# marks an airport (Newark has its own service zone and is not included).
MANHATTAN_BOROUGH = "Manhattan"
AIRPORT_SERVICE_ZONE = "Airports"

# Reference SQL (DuckDB) of the per-id zone flags.
ZONE_FLAGS_SQL = """
SELECT LocationID,
       bool_or(coalesce(Borough = 'Manhattan', false)) AS is_manhattan,
       bool_or(coalesce(service_zone = 'Airports', false)) AS is_airport,
       min(Borough) AS borough
FROM taxi_zones WHERE LocationID IS NOT NULL GROUP BY LocationID
"""


def zone_flags(
    zones: DataFrame,
    manhattan_borough: str = MANHATTAN_BOROUGH,
    airport_service_zone: str = AIRPORT_SERVICE_ZONE,
) -> DataFrame:
    """One row per distinct LocationID: is_manhattan, is_airport, borough.

    An id listed several times is Manhattan (or an airport) when any of its
    rows is; its borough is the smallest Borough text. Text is compared as
    stored. The result has at most one row per zone id of the lookup, a
    fixed-size dimension, so callers may broadcast it.
    """
    return (
        zones.filter(F.col("LocationID").isNotNull())
        .groupBy("LocationID")
        .agg(
            F.bool_or(F.coalesce(F.col("Borough") == manhattan_borough, F.lit(False))).alias("is_manhattan"),
            F.bool_or(F.coalesce(F.col("service_zone") == airport_service_zone, F.lit(False))).alias("is_airport"),
            F.min("Borough").alias("borough"),
        )
    )


def zone_names(zones: DataFrame) -> DataFrame:
    """One row per LocationID with its smallest trimmed Zone name (null if none)."""
    return zones.groupBy("LocationID").agg(F.min(F.trim(F.col("Zone"))).alias("zone_name"))


def zone_name_lookup(zones: DataFrame, q: str) -> DataFrame:
    """Zone rows whose trimmed name contains the trimmed query, ignoring case.

    Case folding is `lower` on both sides, so accents are not folded. A blank
    query matches every row with a name; a null name never matches.
    """
    needle = (q or "").strip().lower()
    name = F.trim(F.col("Zone"))
    return zones.filter(name.isNotNull() & F.lower(name).contains(F.lit(needle))).select(
        "LocationID", name.alias("zone_name"), "Borough"
    )


def zone_name_lookup_sql(q: str) -> str:
    """Reference SQL (DuckDB) of the zone-name search for one query text."""
    needle = (q or "").strip().lower().replace("'", "''")
    return f"""
SELECT LocationID, trim(Zone) AS zone_name, Borough FROM taxi_zones
WHERE Zone IS NOT NULL AND contains(lower(trim(Zone)), '{needle}')
"""
