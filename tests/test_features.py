"""Calendar flags and ratios at their boundaries, on trips built here."""

import datetime as dt

from pyspark.sql import functions as F

from tripcast.operators.cleaning import clean_trips
from tripcast.operators.features import engineer_features
from tripcast.sources.tables import TRIP_SCHEMA


def _trip(pickup, seconds, fare=10.0, distance=2.0, tip=1.0, passengers=1):
    row = {f.name: None for f in TRIP_SCHEMA.fields}
    row.update(
        VendorID=1,
        tpep_pickup_datetime=pickup,
        tpep_dropoff_datetime=pickup + dt.timedelta(seconds=seconds),
        passenger_count=passengers,
        trip_distance=distance,
        PULocationID=1,
        DOLocationID=2,
        payment_type=1,
        fare_amount=fare,
        tip_amount=tip,
        tolls_amount=0.0,
        total_amount=fare + (tip or 0) + 1.0,
        source_file="year=2024/month=03/yellow_tripdata_2024-03.parquet",
    )
    return tuple(row[f.name] for f in TRIP_SCHEMA.fields)


def test_flags_and_ratios_at_boundaries(spark):
    zones = spark.createDataFrame([(1, "Manhattan", "A", "Yellow Zone")], "LocationID int, Borough string, Zone string, service_zone string")
    wed = dt.datetime(2024, 3, 6)
    trips = [_trip(wed.replace(hour=h), 600) for h in (6, 7, 9, 10, 16, 17, 19, 20)]
    trips += [
        _trip(dt.datetime(2024, 3, 9, 8), 600),  # Saturday rush hour
        _trip(dt.datetime(2024, 2, 29, 23, 59, 59), 600),  # last winter second of a leap year
        _trip(dt.datetime(2024, 3, 1, 0, 0), 600),
        _trip(dt.datetime(2024, 5, 31, 23, 59), 600),
        _trip(dt.datetime(2024, 6, 1), 600),
        _trip(dt.datetime(2024, 9, 1), 600),
        _trip(dt.datetime(2024, 12, 1), 600),
        _trip(wed.replace(hour=12), 0.5),  # within one second: zero whole seconds
        _trip(wed.replace(hour=13), 86399, tip=None),
        _trip(wed.replace(hour=14), 86400),
    ]
    df = spark.createDataFrame(trips, TRIP_SCHEMA)
    out = engineer_features(clean_trips(df), zones).orderBy("tpep_pickup_datetime").collect()
    got = {r["tpep_pickup_datetime"]: r for r in out}
    assert wed.replace(hour=14) not in got
    rush = {h: got[wed.replace(hour=h)]["is_rush_hour"] for h in (6, 7, 9, 10, 16, 17, 19, 20)}
    assert rush == {6: 0, 7: 1, 9: 1, 10: 0, 16: 0, 17: 1, 19: 1, 20: 0}
    sat = got[dt.datetime(2024, 3, 9, 8)]
    assert (sat["is_weekend"], sat["is_rush_hour"], sat["pickup_day_of_week"]) == (1, 1, 7)
    assert got[wed.replace(hour=7)]["pickup_day_of_week"] == 4
    seasons = {
        dt.datetime(2024, 2, 29, 23, 59, 59): "winter",
        dt.datetime(2024, 3, 1): "spring",
        dt.datetime(2024, 5, 31, 23, 59): "spring",
        dt.datetime(2024, 6, 1): "summer",
        dt.datetime(2024, 9, 1): "fall",
        dt.datetime(2024, 12, 1): "winter",
    }
    assert {k: got[k]["season"] for k in seasons} == seasons
    short = got[wed.replace(hour=12)]
    assert short["duration_minutes"] == 0.0 and short["avg_speed_kmh"] == 0.0 and short["fare_per_minute"] is None
    long = got[wed.replace(hour=13)]
    assert long["duration_minutes"] == 86399 / 60 and long["tip_percentage"] is None
    ten = got[wed.replace(hour=10)]
    assert abs(ten["avg_speed_kmh"] - 2.0 * 1.60934 / 10 * 60) < 1e-12
    assert (ten["pickup_manhattan"], ten["dropoff_manhattan"], ten["manhattan_trip"], ten["is_airport_trip"]) == (1, 0, 1, 0)
    assert (ten["processed_year"], ten["processing_month"]) == ("2024", "03")
    assert df.select(F.count("*")).first()[0] == len(trips)
