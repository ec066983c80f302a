"""Exact quantiles against a brute-force computation in Python."""

import math
import random

from pyspark.sql import functions as F

from tripcast.functions.stats import exact_quantiles


def _lower(values, pct):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    key = [(1, 0.0) if math.isnan(v) else (0, v) for v in vals]
    ordered = [v for _, v in sorted(zip(key, vals))]
    return ordered[max(1, math.ceil(pct * len(ordered) / 100)) - 1]


def _median(values):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    n = len(vals)
    return (vals[(n + 1) // 2 - 1] + vals[(n + 2) // 2 - 1]) / 2


def test_exact_quantiles_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    # One hot key with most rows, several small ones, one with only nulls.
    for _ in range(3000):
        rows.append(("hot", float(rng.randint(0, 40))))
    for k in range(12):
        for _ in range(rng.randint(1, 9)):
            rows.append((f"k{k}", rng.choice([None, float(rng.randint(-5, 5)), float("nan"), 2.5])))
    rows.append(("nulls", None))
    df = spark.createDataFrame(rows, "k string, v double")
    got = {
        r["k"]: r
        for r in exact_quantiles(df, ["k"], {"v": F.col("v")}, {"p25": 25, "p50": 50, "p99": 99, "max": 100}, "rows")
        .collect()
    }
    for k in {r[0] for r in rows}:
        vals = [v for kk, v in rows if kk == k]
        for name, pct in (("p25", 25), ("p50", 50), ("p99", 99), ("max", 100)):
            exp, val = _lower(vals, pct), got[k][f"v_{name}"]
            assert (exp is None and val is None) or (math.isnan(exp) and math.isnan(val)) or exp == val, (k, name)
        assert got[k]["rows"] == len(vals)
        assert got[k]["v_n"] == sum(v is not None for v in vals)


def test_interpolated_median(spark):
    rows = [("a", v) for v in (1.0, 2.0, 3.0, 4.0)] + [("b", v) for v in (5.0, 1.0, 3.0)] + [("c", 2.0), ("c", 2.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r["v_m"] for r in exact_quantiles(df, ["k"], {"v": F.col("v")}, {"m": "median"}).collect()}
    assert got == {"a": _median([1.0, 2.0, 3.0, 4.0]), "b": 3.0, "c": 2.0}
    overall = exact_quantiles(df, [], {"v": F.col("v")}, {"m": "median", "lo": 50}).first()
    assert overall["v_m"] == _median([v for _, v in rows]) and overall["v_lo"] == 2.0


def test_quantiles_of_a_whole_table_in_parts(spark):
    rng = random.Random(3)
    values = [rng.choice([None, math.nan, -0.0, 0.0, float(rng.randint(-900, 900)), rng.gauss(0, 1e6)]) for _ in range(4000)]
    rows = [(v, None, 7.0 if v else None) for v in values]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    percents = {f"p{p}": p for p in (0, 1, 25, 50, 75, 99, 100)}
    got = exact_quantiles(df, [], {c: F.col(c) for c in "abc"}, percents, "rows").first()
    for name, pct in percents.items():
        expected = _lower(values, pct)
        assert got[f"a_{name}"] == expected or math.isnan(got[f"a_{name}"]) and math.isnan(expected), name
        assert got[f"b_{name}"] is None and got[f"c_{name}"] == 7.0
    assert (got["rows"], got["a_n"], got["b_n"]) == (4000, sum(v is not None for v in values), 0)
    empty = exact_quantiles(df.limit(0), [], {"a": F.col("a")}, {"m": "median"}, "rows").first()
    assert (empty["rows"], empty["a_n"], empty["a_m"]) == (0, 0, None)
