"""Quote validation, distance tiers, features and pricing on requests built
here, including the cases the quoting service is known to receive."""

import datetime as dt
import json


from tripcast.operators import quotes


def _requests(spark, bodies):
    rows = [(i + 1, dt.datetime(2025, 7, 1), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id bigint, received_at timestamp_ntz, body string")


def _validate(spark, bodies):
    out = quotes.validate_requests(_requests(spark, bodies)).orderBy("request_id").collect()
    return [(r["valid"], r["error_kind"], r["error_field"]) for r in out], out


def test_validation_rules_in_order(spark):
    good = {"pickup_zone": 132, "dropoff_zone": 230, "pickup_datetime": "2026-08-14 18:00:00"}
    bodies = [
        json.dumps(good),
        json.dumps({**good, "passenger_count": 2}),
        json.dumps({k: v for k, v in good.items() if k != "pickup_datetime"}),
        json.dumps({**good, "pickup_zone": 264}),
        json.dumps({**good, "dropoff_zone": "230"}),
        json.dumps({**good, "passenger_count": 5}),
        "{not valid json",
        json.dumps({**good, "pickup_zone": 999}),
        json.dumps({**good, "passenger_count": 99}),
        json.dumps({**good, "pickup_zone": 0}),
        json.dumps({**good, "pickup_zone": 1}),
        json.dumps({**good, "pickup_zone": 263}),
        '{"pickup_zone": 230.0, "dropoff_zone": 230, "pickup_datetime": "2026-08-14 18:00:00"}',
        json.dumps({**good, "pickup_zone": True}),
        json.dumps({**good, "pickup_zone": None}),
        json.dumps({**good, "passenger_count": None}),
        "",
        None,
        "   ",
        "null",
        "[1, 2]",
        json.dumps({**good, "pickup_datetime": "2026-02-30 10:00:00"}),
        json.dumps({**good, "pickup_datetime": "2026-08-14T18:00:00"}),
        json.dumps({**good, "pickup_datetime": "2026-08-14 18:00:60"}),
        json.dumps({**good, "pickup_datetime": 20260814}),
        json.dumps({**good, "extra": "x" * 5000}),
    ]
    got, rows = _validate(spark, bodies)
    assert got == [
        (True, None, None),
        (True, None, None),
        (False, "missing", "pickup_datetime"),
        (False, "bad_value", "pickup_zone"),
        (False, "bad_value", "dropoff_zone"),
        (False, "bad_value", "passenger_count"),
        (False, "invalid_json", None),
        (False, "bad_value", "pickup_zone"),
        (False, "bad_value", "passenger_count"),
        (False, "bad_value", "pickup_zone"),
        (True, None, None),
        (True, None, None),
        (False, "bad_value", "pickup_zone"),
        (False, "bad_value", "pickup_zone"),
        (False, "bad_value", "pickup_zone"),
        (False, "bad_value", "passenger_count"),
        (False, "missing", "pickup_zone"),
        (False, "missing", "pickup_zone"),
        (False, "invalid_json", None),
        (False, "missing", "pickup_zone"),
        (False, "missing", "pickup_zone"),
        (False, "bad_value", "pickup_datetime"),
        (True, None, None),
        (False, "bad_value", "pickup_datetime"),
        (False, "bad_value", "pickup_datetime"),
        (True, None, None),
    ]
    first = rows[0]
    assert (first["pickup_zone"], first["dropoff_zone"], first["passenger_count"]) == (132, 230, 1)
    assert first["pickup_datetime"] == dt.datetime(2026, 8, 14, 18, 0, 0)
    assert rows[1]["passenger_count"] == 2


def _lookups(spark):
    pairs = spark.createDataFrame(
        [(132, 230, 17.61, 6.94, 50.0, 116061, True), (1, 2, 0.2, 0.0, 5.0, 3, False)],
        "PULocationID int, DOLocationID int, median_trip_distance double, median_tolls double, "
        "median_fare_total double, trip_count bigint, reliable boolean",
    )
    boroughs = spark.createDataFrame(
        [("Queens", "Manhattan", 8.4, 1.2, 5000), ("Bronx", "Brooklyn", 9.3, 0.0, 2)],
        "PUBorough string, DOBorough string, median_trip_distance double, median_tolls double, trip_count bigint",
    )
    global_stats = spark.createDataFrame([(1.7, 0.0)], "global_median_distance double, global_median_tolls double")
    flags = spark.createDataFrame(
        [(132, False, True, "Queens"), (230, True, False, "Manhattan"), (1, False, False, "Bronx"),
         (2, False, False, "Brooklyn")],
        "LocationID int, is_manhattan boolean, is_airport boolean, borough string",
    )
    return pairs, boroughs, global_stats, flags


def test_distance_tiers(spark):
    body = '{{"pickup_zone": {}, "dropoff_zone": {}, "pickup_datetime": "2026-08-14T18:00:00"}}'
    validated = quotes.validate_requests(
        _requests(spark, [body.format(132, 230), body.format(1, 2), body.format(200, 201)])
    )
    pairs, boroughs, global_stats, flags = _lookups(spark)
    got = {
        r["request_id"]: (r["estimated_distance"], r["distance_source"])
        for r in quotes.quote_distances(validated, pairs, boroughs, global_stats, flags).collect()
    }
    assert got == {1: (17.61, "pair"), 2: (9.3, "borough"), 3: (1.7, "global")}
    no_boroughs = boroughs.limit(0)
    got = {
        r["request_id"]: r["distance_source"]
        for r in quotes.quote_distances(validated, pairs, no_boroughs, global_stats, flags).collect()
    }
    assert got == {1: "pair", 2: "global", 3: "global"}


def test_features_and_price_floor(spark):
    bodies = [
        '{"pickup_zone": 132, "dropoff_zone": 230, "pickup_datetime": "2026-08-14T18:00:00"}',
        '{"pickup_zone": 200, "dropoff_zone": 201, "pickup_datetime": "2026-08-16T10:00:00"}',
        '{"pickup_zone": 999}',
    ]
    validated = quotes.validate_requests(_requests(spark, bodies))
    lookups = _lookups(spark)
    feats = {r["request_id"]: r for r in quotes.quote_features(validated, *lookups).collect()}
    a = feats[1]
    assert (a["pickup_manhattan"], a["dropoff_manhattan"], a["manhattan_trip"], a["is_airport_trip"]) == (0, 1, 1, 1)
    assert (a["trip_distance"], a["pickup_hour"], a["is_weekend"], a["is_rush_hour"], a["season_summer"]) == (
        17.61, 18, 0, 1, 1
    )
    b = feats[2]
    assert b["trip_distance"] == 1.7
    assert (b["pickup_manhattan"], b["dropoff_manhattan"], b["manhattan_trip"], b["is_airport_trip"]) == (0, 0, 0, 0)
    # A model that predicts a constant: intercept only.
    for constant, expected in ((42.0, 42.0), (-7.84, 3.0), (58.33, 58.33), (3.004999, 3.0)):
        priced = {
            r["request_id"]: r for r in quotes.price_quotes(validated, *lookups, {"intercept": constant}).collect()
        }
        assert priced[1]["estimated_fare_total"] == expected and priced[1]["currency"] == "USD"
        assert priced[3]["estimated_fare_total"] is None and priced[3]["currency"] is None
        assert (priced[3]["error_kind"], priced[3]["error_field"]) == ("missing", "dropoff_zone")


def test_stream_equals_bulk_and_restart_is_exactly_once(spark, small_dir, scratch_dir):
    import shutil

    from tripcast.plans import batch
    from tripcast.streaming import quotes as stream

    src = f"{scratch_dir}/in"
    import os

    os.makedirs(src)
    shutil.copy(f"{small_dir}/quote_requests.parquet", f"{src}/quote_requests_1.parquet")
    shutil.copy(f"{small_dir}/taxi_zones.parquet", f"{src}/taxi_zones.parquet")
    lookups = batch.QuoteLookups(spark, small_dir).args()
    weights = batch.champion_weights(spark, small_dir)
    sink, ckpt = f"{scratch_dir}/sink", f"{scratch_dir}/ckpt"
    stream.start_quote_stream(stream.request_stream(spark, src), lookups, weights, sink, ckpt).awaitTermination()
    # A restart from the same checkpoint with no new files adds nothing.
    stream.start_quote_stream(stream.request_stream(spark, src), lookups, weights, sink, ckpt).awaitTermination()
    got = spark.read.parquet(sink)
    bulk = batch.bulk_fare_quotes(spark, small_dir)
    assert got.count() == bulk.count() == got.select("request_id").distinct().count()
    assert got.exceptAll(bulk.select(*got.columns)).count() == 0


def test_trailing_text_and_newlines_are_refused(spark):
    good = '{"pickup_zone": 1, "dropoff_zone": 2, "pickup_datetime": "2025-07-01 10:00:00"}'
    bodies = [good, good + " junk", good + "{}", good.replace("10:00:00", "10:00:00\\n")]  # made up for the test
    rows = spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string")
    found = {r.request_id: (r.valid, r.error_kind) for r in quotes.validate_requests(rows).collect()}
    assert found[0] == (True, None)
    assert found[1] == found[2] == (False, "invalid_json")
    assert not found[3][0]


def test_an_object_followed_by_more_is_not_json(spark):
    good = '{"pickup_zone": 1, "dropoff_zone": 2, "pickup_datetime": "2025-07-01 10:00:00"}'
    bodies = [good, f" {good}\n", good + ',"x":{"y":2}', good + ',"_end":1', good + "," + good, good + "}", good[:-1], "[" + good + "]", "null"]
    rows = spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string")
    found = {r.request_id: r.error_kind for r in quotes.validate_requests(rows).collect()}
    assert found == {0: None, 1: None, **dict.fromkeys(range(2, 7), "invalid_json"), 7: "missing", 8: "missing"}
