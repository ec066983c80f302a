"""Schema drift across monthly files, read from their footers: one stacked
schema, a month-by-column presence table, and the audit of known gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions.lineage import file_month, file_year
from tripcast.sources.tables import TRIP_COLUMNS

# Columns known to be missing from some months: column -> months 'YYYY-MM'.
KNOWN_GAPS = {"cbd_congestion_fee": ["2024-12"]}


class UndocumentedSchemaGap(RuntimeError):
    """A column is missing from monthly files in a way the known gaps do not list."""


def _year_month(source_file):
    return F.concat_ws("-", file_year(source_file), file_month(source_file))


def conform_months(trips: DataFrame, file_schemas: DataFrame) -> DataFrame:
    """Every trip row under the stacked schema; a value whose column its own
    file lacks becomes null, and each column is cast to the stacked type.

    Names match across case. The footer table has one row per file and
    column, a fixed-size input, so the per-file presence flags are broadcast
    to the trips, which are never shuffled.
    """
    names = [n for n, _ in TRIP_COLUMNS if n != "source_file"]
    lowered = F.lower(F.col("column_name"))
    presence = file_schemas.groupBy("source_file").agg(
        *[F.max(lowered == n.lower()).alias(f"_has_{n}") for n in names]
    )
    presence = F.broadcast(presence.withColumnRenamed("source_file", "_file"))
    joined = trips.join(presence, F.col("source_file") == F.col("_file"), "left")
    cols = []
    for n, t in TRIP_COLUMNS:
        if n == "source_file":
            cols.append(F.col(n).cast(t))
            continue
        keep = F.col("_file").isNull() | F.coalesce(F.col(f"_has_{n}"), F.lit(False))
        cols.append(F.when(keep, F.col(n).cast(t)).alias(n))
    return joined.select(*cols)


def presence_matrix(file_schemas: DataFrame) -> DataFrame:
    """One row per month and per column of the union: present or not.

    Names compare exactly, so 'Airport_fee' and 'airport_fee' are two
    columns. Each month's column set and the union are arrays; the union is
    expanded per month with a generator instead of a join.
    """
    per_month = file_schemas.groupBy("source_file").agg(F.collect_set("column_name").alias("_cols"))
    union = file_schemas.select(F.sort_array(F.collect_set("column_name"))).scalar()
    return per_month.select(
        _year_month(F.col("source_file")).alias("year_month"),
        F.explode(union).alias("column_name"),
        "_cols",
    ).select("year_month", "column_name", F.array_contains("_cols", F.col("column_name")).alias("present"))


def schema_gaps(file_schemas: DataFrame, known_gaps: dict[str, list[str]] | None = None) -> DataFrame:
    """Columns missing from some month, the sorted months, and whether that
    list equals the documented one exactly."""
    gaps = KNOWN_GAPS if known_gaps is None else known_gaps
    spark = file_schemas.sparkSession
    documented = spark.createDataFrame(
        [(k, sorted(v)) for k, v in gaps.items()], "column_name string, _known array<string>"
    )
    missing = (
        presence_matrix(file_schemas)
        .filter(~F.col("present"))
        .groupBy("column_name")
        .agg(F.sort_array(F.collect_list("year_month")).alias("missing_months"))
    )
    return missing.join(F.broadcast(documented), "column_name", "left").select(
        "column_name",
        "missing_months",
        F.coalesce(F.col("missing_months") == F.col("_known"), F.lit(False)).alias("documented"),
    )


def enforce_known_gaps(gaps: DataFrame) -> DataFrame:
    """Returns the gap rows, failing when any of them is undocumented."""
    rows = gaps.collect()
    bad = [r["column_name"] for r in rows if not r["documented"]]
    if bad:
        raise UndocumentedSchemaGap(f"undocumented schema gaps in columns: {sorted(bad)}")
    return gaps


# Reference SQL (DuckDB) of the presence table and the gap audit.
SCHEMA_PRESENCE_MATRIX_SQL = r"""
WITH f AS (SELECT DISTINCT source_file FROM file_schemas),
c AS (SELECT DISTINCT column_name FROM file_schemas)
SELECT regexp_extract(f.source_file, 'year=(\d{4})', 1) || '-' || regexp_extract(f.source_file, 'month=(\d{2})', 1)
    AS year_month,
  c.column_name,
  EXISTS (SELECT 1 FROM file_schemas s WHERE s.source_file = f.source_file AND s.column_name = c.column_name)
    AS present
FROM f CROSS JOIN c
"""

SCHEMA_GAP_AUDIT_SQL = f"""
WITH m AS ({SCHEMA_PRESENCE_MATRIX_SQL}),
g AS (SELECT column_name, list_sort(list(year_month)) AS missing_months FROM m WHERE NOT present GROUP BY 1)
SELECT column_name, missing_months,
  coalesce(column_name = 'cbd_congestion_fee' AND missing_months = ['2024-12'], false) AS documented
FROM g
"""


def _conform_sql() -> str:
    cols = []
    for n, t in TRIP_COLUMNS:
        if n == "source_file":
            cols.append("t.source_file")
            continue
        sql_type = {
            "IntegerType()": "INTEGER",
            "LongType()": "BIGINT",
            "DoubleType()": "DOUBLE",
            "StringType()": "VARCHAR",
            "TimestampNTZType()": "TIMESTAMP",
        }[repr(t)]
        cols.append(
            f"CASE WHEN p.source_file IS NULL OR p.has_{n.lower()} THEN CAST(t.{n} AS {sql_type}) END AS {n}"
        )
    flags = ", ".join(
        f"bool_or(lower(column_name) = '{n.lower()}') AS has_{n.lower()}" for n, _ in TRIP_COLUMNS if n != "source_file"
    )
    return f"""
WITH p AS (SELECT source_file, {flags} FROM file_schemas GROUP BY source_file)
SELECT {", ".join(cols)}
FROM trip_records t LEFT JOIN p ON t.source_file = p.source_file
"""


# Reference SQL (DuckDB) of the stacked months under one schema.
CONFORM_MONTH_SCHEMAS_SQL = _conform_sql()
