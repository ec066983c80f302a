"""A feature table whose schema grows: months are loaded one after the other, and
every column that a file brings is added to the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.functions.lineage import file_month, file_year
from tripcast.operators.cleaning import clean_trips
from tripcast.operators.features import DERIVED_COLUMNS, engineer_features
from tripcast.sources.lake import FEATURE_TABLE, PARTITION_COLUMNS, Lake, run_lake
from tripcast.sources.tables import TripTables

LOAD_SCHEMA = (
    "processed_year string, processing_month string, load_order int, final_records bigint, columns_added array<string>"
)
#: Number types from narrow to wide.
WIDTHS = ("int", "bigint", "double")


def wider(a: str, b: str) -> str:
    """The type that holds the values of both; the first if they don't compare."""
    return max(a, b, key=WIDTHS.index) if {a, b} <= set(WIDTHS) else a


def load_order(footers: DataFrame, live_from: str) -> list[tuple[str, str, str, dict[str, str]]]:
    """(year, month, file, {column: type}) of every file, live months ('YYYY-MM'
    from `live_from` on) first, each part ascending. There is one row for each
    monthly file and column, so the driver holds few."""
    sf = F.col("source_file")
    column = F.struct("column_index", "column_name", "column_type")
    files = footers.groupBy(file_year(sf).alias("y"), file_month(sf).alias("m"), sf).agg(F.sort_array(F.collect_set(column)).alias("c"))
    found = [(r.y, r.m, r.source_file, {c.column_name: c.column_type for c in r.c}) for r in files.filter("y is not null and m is not null").collect()]
    return sorted(found, key=lambda f: (f"{f[0]}-{f[1]}" < live_from, f[:3]))


def add_month(lake: Lake, rows: DataFrame) -> list[str]:
    """Replaces the month's partition and returns the columns that the table
    lacked. Names match whatever their case, and the stored one stays. Where a
    file's type is wider than the table's, the table is rewritten with it; other
    months read null in new columns."""
    stored = {}
    if lake.spark.catalog.tableExists(lake.qualified(FEATURE_TABLE)):
        stored = {f.name.lower(): f for f in lake.features().schema}
    columns, widened = [], {}
    for field in rows.schema:
        old = stored.get(field.name.lower())
        kind = wider(old.dataType.simpleString(), field.dataType.simpleString()) if old else field.dataType.simpleString()
        if old and kind != old.dataType.simpleString():
            widened[old.name] = kind
        columns.append(F.col(field.name).cast(kind).alias(old.name if old else field.name))
    if widened:
        lake.replace_feature_table(lake.features().withColumns({n: F.col(n).cast(kind) for n, kind in widened.items()}))
    rows = rows.select(*columns)
    new = [f for f in rows.schema if f.name.lower() not in stored]
    if stored and new:
        lake.add_feature_columns(T.StructType(new))
    lake.write_months(rows)
    return sorted(f.name.lower() for f in new)


def grow_features(trips: DataFrame, zones: DataFrame, footers: DataFrame, lake: Lake, live_from: str) -> DataFrame:
    """Loads every listed file with the raw columns its footer lists; one row for
    each load. A file without trip rows fails and adds nothing."""
    loads = []
    files = load_order(footers, live_from)
    for number, (year, month, name, listed) in enumerate(files, 1):
        raw = trips.filter(F.col("source_file") == name)
        if raw.isEmpty():
            loads.append((year, month, number, None, []))
            continue
        types = {column.lower(): kind for column, kind in listed.items()}
        names = {column.lower(): column for column in listed}
        # A column that the file lacks must not reach the features either.
        absent = [c for c in trips.columns if c.lower() not in types and c != "source_file"]
        raw = raw.withColumns({c: F.lit(None).cast(trips.schema[c].dataType) for c in absent})
        rows = engineer_features(clean_trips(raw), zones)
        brought = [
            F.col(c).cast(types[c.lower()]).alias(names[c.lower()]) if c.lower() in types else F.col(c)
            for c in rows.columns
            if c in DERIVED_COLUMNS or c not in absent
        ]
        added = add_month(lake, rows.select(*brought))
        written = lake.features().filter((F.col(PARTITION_COLUMNS[0]) == year) & (F.col(PARTITION_COLUMNS[1]) == month)).count()
        loads.append((year, month, number, written, [c for c in added if c in types]))
    return trips.sparkSession.createDataFrame(loads, LOAD_SCHEMA)


def grow_feature_table(spark: SparkSession, tables_dir: str, live_from: str = "2024-12", lake: Lake | None = None) -> DataFrame:
    """Loads live months first and older history after them into a new feature
    table, and reports what each file added."""
    t = TripTables(spark, tables_dir)
    return grow_features(t.trips(), t.zones(), t.file_schemas(), lake or run_lake(spark), live_from)
