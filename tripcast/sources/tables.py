"""Named access to the raw input tables kept as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRIP_COLUMNS = (
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("Airport_fee", T.DoubleType()),
    ("cbd_congestion_fee", T.DoubleType()),
    ("source_file", T.StringType()),
)
TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_COLUMNS])
TRIP_COLUMN_NAMES = tuple(n for n, _ in TRIP_COLUMNS)

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType(), True),
        T.StructField("Borough", T.StringType(), True),
        T.StructField("Zone", T.StringType(), True),
        T.StructField("service_zone", T.StringType(), True),
    ]
)

TABLES = (
    "trip_records",
    "taxi_zones",
    "file_schemas",
    "landing_events",
    "quote_requests",
    "model_versions",
    "model_terms",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


class TripTables:
    """The input tables of one deployment, read lazily by name.

    Every reader returns a plain DataFrame, so projections and filters added
    later are pushed into the Parquet scan by Catalyst.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.tables_dir, name))

    def trips(self) -> DataFrame:
        return self.read("trip_records")

    def zones(self) -> DataFrame:
        return self.read("taxi_zones")

    def file_schemas(self) -> DataFrame:
        return self.read("file_schemas")

    def landing_events(self) -> DataFrame:
        return self.read("landing_events")

    def quote_requests(self) -> DataFrame:
        return self.read("quote_requests")

    def model_versions(self) -> DataFrame:
        return self.read("model_versions")

    def model_terms(self) -> DataFrame:
        return self.read("model_terms")


def read_zones_csv(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup as delivered: a header CSV, read with a declared schema."""
    return spark.read.csv(path, header=True, schema=ZONE_SCHEMA)


class EmptyFile(ValueError):
    """A monthly trip file holds no rows."""


def read_month_file(spark: SparkSession, path: str, check_empty: bool = True) -> DataFrame:
    """One monthly trip file, cast column by column to the stacked schema.

    Files drift in type (int against bigint, double against bigint) and in
    name case, so each file is read on its own and conformed before any
    union; a column the file lacks becomes null. An empty file is an error.
    """
    df = spark.read.parquet(path)
    present = {c.lower(): c for c in df.columns}
    cols = []
    for name, dtype in TRIP_COLUMNS:
        src = present.get(name.lower())
        if src is not None:
            cols.append(F.col(f"`{src}`").cast(dtype).alias(name))
        elif name == "source_file":
            cols.append(F.lit(path).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    out = df.select(*cols)
    if check_empty and out.isEmpty():
        raise EmptyFile(f"no rows in {path}")
    return out


def merge_months(frames: list[DataFrame], fill: dict | None = None) -> DataFrame:
    """Stacks monthly frames by column name; a column absent from a month is
    null there, or the value given in `fill`."""
    if not frames:
        raise ValueError("no monthly frames to merge")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.fillna(fill) if fill else out
