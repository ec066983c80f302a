"""Jobs that save tables: releases, the registry, quote packages, the growing
feature table and the monthly cycle."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duck_query
from tripcast.plans import batch, growth, lookups, packages, replay
from tripcast.sources.lake import Lake, ReleaseConflict
from tripcast.sources.tables import TripTables


@pytest.fixture
def lake(spark, scratch_dir):
    return Lake(spark, f"{scratch_dir}/lake", database="tripcast_test_" + scratch_dir[-8:].lower())


def test_tables_are_released_together_or_not_at_all(spark, lake):
    number = lake.publish({"a": spark.range(3), "b": spark.range(4)})
    broken = spark.range(5).select(F.raise_error(F.lit("made to fail")).alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        lake.publish({"a": spark.range(9), "b": broken})
    assert (lake.table("a").count(), lake.table("b").count()) == (3, 4)
    lake.publish({"a": spark.range(5)}, read_at=number)
    with pytest.raises(ReleaseConflict):
        lake.publish({"a": spark.range(6)}, read_at=number)
    other = Lake(spark, lake.root, database=lake.database + "_other")
    assert (other.table("a").count(), other.table("b").count()) == (5, 4)


def test_published_statistics_match_sql(spark, odd_dir, lake):
    assert_same_rows(lookups.publish_route_stats(spark, odd_dir, lake), duck_query(lookups.PUBLISH_ROUTE_STATS_SQL, odd_dir))


def test_a_growing_table_takes_new_columns_and_wider_types(spark, small_dir, lake):
    t = TripTables(spark, small_dir)
    months = ["2024-06", "2024-11", "2024-12", "2025-01"]
    footers = t.file_schemas().filter(F.regexp_extract("source_file", r"(\d{4}-\d{2})\.parquet", 1).isin(months))
    # A listed month that was never delivered, made up for this test.
    missing = footers.limit(1).withColumn("source_file", F.lit("year=2023/month=01/yellow_tripdata_2023-01.parquet"))
    loads = growth.grow_features(t.trips(), t.zones(), footers.union(missing), lake, "2024-12").collect()
    assert [f"{r.processed_year}-{r.processing_month}" for r in loads] == ["2024-12", "2025-01", "2023-01", "2024-06", "2024-11"]
    assert loads[1].columns_added == ["cbd_congestion_fee"] and "vendorid" in loads[0].columns_added
    assert loads[2].final_records is None and loads[2].columns_added == []
    table = lake.features()
    counts = {(r.processed_year, r.processing_month): r["count"] for r in table.groupBy("processed_year", "processing_month").count().collect()}
    assert counts == {(r.processed_year, r.processing_month): r.final_records for r in loads if r.final_records}
    assert table.filter("processing_month = '12' and cbd_congestion_fee is not null").count() == 0
    assert dict(table.dtypes)["passenger_count"] == "double"
    months = F.concat("processed_year", F.lit("-"), "processing_month").isin(months)
    total = batch.trip_features(spark, small_dir).filter(months).agg(F.sum("passenger_count"), F.sum("VendorID")).first()
    assert tuple(table.agg(F.sum("passenger_count"), F.sum("VendorID")).first()) == tuple(total)


def test_replayed_trips_are_all_priced_by_every_model(spark, small_dir):
    rows = replay.replay_trips_as_quotes(spark, small_dir).collect()
    trips = {}
    for r in rows:
        trips[r.model_version] = trips.get(r.model_version, 0) + r.trips
    assert len(set(trips.values())) == 1 and len(trips) == 6
