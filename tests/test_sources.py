"""Monthly files read one by one, stacked across schema drift, and listed
from the directory layout."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripcast.sources import landing
from tripcast.sources.tables import EmptyFile, merge_months, read_month_file


def _write(path, table):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(table, path)


def test_months_read_and_stack_across_drift(spark, scratch_dir):
    root = f"{scratch_dir}/landing"
    jan = pa.table(
        {
            "VendorID": pa.array([1, 2], pa.int32()),
            "passenger_count": pa.array([1.0, 2.0], pa.float64()),
            "PULocationID": pa.array([5, 6], pa.int32()),
            "Airport_fee": pa.array([1.25, 0.0]),
            "cbd_congestion_fee": pa.array([0.75, 0.0]),
        }
    )
    dec = pa.table(
        {
            "VendorID": pa.array([7], pa.int64()),
            "passenger_count": pa.array([3], pa.int64()),
            "PULocationID": pa.array([8], pa.int32()),
            "airport_fee": pa.array([1.75]),
        }
    )
    _write(f"{root}/year=2024/month=01/yellow_tripdata_2024-01.parquet", jan)
    _write(f"{root}/year=2024/month=12/yellow_tripdata_2024-12.parquet", dec)
    with open(f"{root}/year=2024/month=12/_SUCCESS", "w") as fh:
        fh.write("")
    a = read_month_file(spark, f"{root}/year=2024/month=01/yellow_tripdata_2024-01.parquet")
    b = read_month_file(spark, f"{root}/year=2024/month=12/yellow_tripdata_2024-12.parquet")
    both = merge_months([a, b]).orderBy("VendorID").collect()
    assert [r["VendorID"] for r in both] == [1, 2, 7]
    assert [r["passenger_count"] for r in both] == [1, 2, 3]
    assert [r["Airport_fee"] for r in both] == [1.25, 0.0, 1.75]
    assert [r["cbd_congestion_fee"] for r in both] == [0.75, 0.0, None]
    filled = merge_months([a, b], fill={"cbd_congestion_fee": 0.0}).filter(F.col("VendorID") == 7).first()
    assert filled["cbd_congestion_fee"] == 0.0
    months = [(r["year"], r["month"]) for r in landing.list_month_dirs(spark, root).collect()]
    assert months == [("2024", "01"), ("2024", "12")]
    _write(f"{root}/year=2025/month=01/yellow_tripdata_2025-01.parquet", jan.slice(0, 0))
    with pytest.raises(EmptyFile):
        read_month_file(spark, f"{root}/year=2025/month=01/yellow_tripdata_2025-01.parquet")


def test_zone_csv_and_cleaning_counts(spark, scratch_dir, small_dir):
    from tripcast.operators.cleaning import clean_trips, cleaning_counts
    from tripcast.sources.tables import read_zones_csv

    path = f"{scratch_dir}/zones.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('"LocationID","Borough","Zone","service_zone"\n')
        fh.write('1,"EWR","Newark Airport","EWR"\n')
        fh.write('2,"Queens"," Jamaica Bay ","Boro Zone"\n')
        fh.write('265,"Outside City",,"N/A"\n')
    zones = read_zones_csv(spark, path).collect()
    assert [(r["LocationID"], r["Borough"], r["Zone"]) for r in zones] == [
        (1, "EWR", "Newark Airport"), (2, "Queens", " Jamaica Bay "), (265, "Outside City", None)
    ]
    trips = spark.read.parquet(f"{small_dir}/trip_records.parquet")
    row = cleaning_counts(trips).first()
    assert row["initial_records"] == trips.count()
    assert row["final_records"] == clean_trips(trips).count()
    assert row["removed_records"] == row["initial_records"] - row["final_records"]
    assert abs(row["quality_pct"] - row["final_records"] * 100.0 / row["initial_records"]) < 1e-9
