"""Properties of the curation, profiling, demand and model jobs on tables
built here and on the small scale."""

import datetime as dt
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripcast.operators import fares, features, profiling
from tripcast.plans import batch
from tripcast.sources import landing, schemas


def test_kept_plus_removed_is_initial(spark, odd_dir):
    rep = batch.month_cleaning_report(spark, odd_dir).collect()
    assert all(r["removed_records"] >= 0 and 0 <= r["quality_pct"] <= 100 for r in rep)
    total = spark.read.parquet(f"{odd_dir}/trip_records.parquet").filter("source_file IS NOT NULL").count()
    assert sum(r["initial_records"] for r in rep) == total


def test_approx_quantiles_within_rank_bound(spark, small_dir):
    feats = batch.trip_features(spark, small_dir)
    targets = sorted(
        r[0] for r in feats.select((F.col("total_amount") - F.col("tip_amount")).alias("t")).collect() if r[0] is not None
    )
    n = len(targets)
    approx = batch.fare_target_quantiles_approx(spark, small_dir).first()
    for p in profiling.TARGET_PERCENTILES:
        exact_rank = math.ceil(p * n / 100)
        ranks = [i + 1 for i, v in enumerate(targets) if v == approx[f"p{p}"]]
        assert any(abs(r - exact_rank) <= math.ceil(n / 10000) for r in ranks)


def test_sample_is_bernoulli_and_repeatable(spark, small_dir):
    n = batch.fare_model_frame(spark, small_dir).count()
    a = batch.sample_training_rows(spark, small_dir).collect()
    assert abs(len(a) - n * 0.2) <= 4 * math.sqrt(n * 0.2 * 0.8)
    splits = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        again = batch.sample_training_rows(spark, small_dir).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", splits)
    assert sorted(map(str, a)) == sorted(map(str, again))
    assert batch.sample_training_rows(spark, small_dir, fraction=1.0).count() == n


def test_holdout_cutoff_clamps_month_end(spark):
    rows = [(dt.datetime(2025, 3, 31, 12), 10.0), (dt.datetime(2025, 2, 28, 12), 11.0),
            (dt.datetime(2025, 2, 28, 11, 59), 12.0), (dt.datetime(2025, 1, 5), 13.0)]
    df = spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, target_fare_total double")
    got = {r["target_fare_total"]: r["split"] for r in fares.holdout_split(df).collect()}
    assert got == {10.0: "test", 11.0: "test", 12.0: "train", 13.0: "train"}
    assert fares.check_split_sizes(fares.holdout_split(df)) == (2, 2)
    with pytest.raises(fares.TrainingSetTooSmall):
        fares.check_split_sizes(fares.holdout_split(df.filter("target_fare_total <> 13.0")))


def test_route_events_examples(spark):
    keys = [
        ("b", "raw/year=2024/month=01/yellow_tripdata_2024-01.parquet", ("process", "2024", "01")),
        ("b", "raw/year=2024/ month=01/yellow_tripdata_2024-01.parquet", ("process", "2024", "01")),
        ("b", "raw/year=2024/month=01/some_other_file.parquet", ("skip", None, None)),
        ("b", "raw/year=2024/month=01/yellow_tripdata_2024-01.PARQUET", ("skip", None, None)),
        ("b", "raw/year=2024/month=1/yellow_tripdata_2024-01.parquet", ("invalid", None, None)),
        ("b", "raw/yellow_tripdata_2024-01.parquet", ("invalid", None, None)),
        (None, "raw/year=2024/month=01/yellow_tripdata_2024-01.parquet", ("invalid", None, None)),
        ("b", "", ("invalid", None, None)),
    ]
    rows = [(i, dt.datetime(2024, 2, 1), "Object Created", b, k, 1) for i, (b, k, _) in enumerate(keys)]
    events = spark.createDataFrame(
        rows, "event_id bigint, event_time timestamp_ntz, event_name string, bucket string, object_key string, object_size bigint"
    )
    got = {r["event_id"]: (r["action"], r["year"], r["month"]) for r in landing.route_events(events).collect()}
    assert got == {i: exp for i, (_, _, exp) in enumerate(keys)}


def test_window_months():
    assert landing.window_months(dt.date(2025, 9, 5))[0] == ("2024", "02")
    assert landing.window_months(dt.date(2025, 9, 5))[-1] == ("2025", "07")


def test_schema_gap_audit_fails_on_undocumented(spark, small_dir):
    gaps = batch.schema_gap_audit(spark, small_dir)
    rows = {r["column_name"]: r for r in gaps.collect()}
    assert rows["cbd_congestion_fee"]["documented"] and rows["cbd_congestion_fee"]["missing_months"] == ["2024-12"]
    with pytest.raises(schemas.UndocumentedSchemaGap):
        batch.save_schema_gaps(spark, small_dir)
    known = {k: list(v["missing_months"]) for k, v in rows.items()}
    batch.save_schema_gaps(spark, small_dir, known)
    assert batch.schema_gap_audit(spark, small_dir, known).filter("documented").count() == len(rows)


def test_conform_nulls_missing_columns(spark, small_dir):
    out = batch.conform_month_schemas(spark, small_dir)
    assert out.count() == spark.read.parquet(f"{small_dir}/trip_records.parquet").count()
    dec = out.filter(F.col("source_file").contains("2024-12")).agg(F.count("cbd_congestion_fee")).first()[0]
    assert dec == 0


def test_exported_lookups_read_back_without_boroughs(spark, small_dir, scratch_dir):
    import shutil

    from tripcast.plans import lookups

    out = f"{scratch_dir}/export"
    counts = {r["artifact"]: r["row_count"] for r in lookups.export_scoring_lookups(spark, small_dir, out).collect()}
    assert counts["global_stats"] == 1 and counts["zone_flags"] == batch.zone_flags(spark, small_dir).count()
    back = lookups.load_lookups(spark, out)
    assert back["zone_pair_stats"].count() == counts["zone_pair_stats"]
    assert back["zone_flags"].exceptAll(batch.zone_flags(spark, small_dir)).count() == 0
    shutil.rmtree(f"{out}/borough_pair_stats")
    assert lookups.load_lookups(spark, out)["borough_pair_stats"].count() == 0


def test_approx_pair_medians_within_rank_bound(spark, small_dir):
    feats = batch.trip_features(spark, small_dir)
    approx = {(r["PULocationID"], r["DOLocationID"]): r for r in batch.zone_pair_stats_approx(spark, small_dir).collect()}
    exact = {(r["PULocationID"], r["DOLocationID"]): r for r in batch.zone_pair_stats(spark, small_dir).collect()}
    assert approx.keys() == exact.keys()
    tolls = {}
    for r in feats.select("PULocationID", "DOLocationID", "tolls_amount").collect():
        tolls.setdefault((r[0], r[1]), []).append(r[2])
    for key, vals in tolls.items():
        vals = sorted(v for v in vals if v is not None)
        if not vals:
            continue
        n = len(vals)
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(vals) if v == approx[key]["median_tolls"]]
        assert any(abs(r - target) <= math.ceil(n / 10000) for r in ranks), key
        assert approx[key]["trip_count"] == exact[key]["trip_count"]


def test_outlier_samples_meet_their_rules(spark, odd_dir):
    counts = {r["rule"]: r["trips"] for r in batch.outlier_counts(spark, odd_dir).collect()}
    samples = batch.outlier_samples(spark, odd_dir).collect()
    by_rule = {}
    for r in samples:
        by_rule.setdefault(r["rule"], []).append(r)
    for rule, n in counts.items():
        rows = by_rule.get(rule, [])
        assert len(rows) == min(20, n)
        for r in rows:
            if rule == "speed":
                assert math.isnan(r["avg_speed_kmh"]) or r["avg_speed_kmh"] > 120 or r["avg_speed_kmh"] < 1
            elif rule == "distance":
                assert math.isnan(r["trip_distance"]) or r["trip_distance"] > 100
            else:
                assert r["target_fare_total"] > 500


def test_latest_month_rows_are_the_newest_partition(spark, odd_dir):
    feats = batch.trip_features(spark, odd_dir).drop("processed_timestamp")
    months = {
        (r["processed_year"], r["processing_month"])
        for r in feats.select("processed_year", "processing_month").distinct().collect()
        if r["processed_year"] is not None
    }
    newest = max(months, key=lambda m: int(m[0]) * 100 + int(m[1]))
    got = batch.latest_month_rows(spark, odd_dir).drop("processed_timestamp")
    expected = feats.filter((F.col("processed_year") == newest[0]) & (F.col("processing_month") == newest[1]))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
