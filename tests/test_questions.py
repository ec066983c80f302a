"""Read-only SQL questions and the forecast question, on tables built here."""

import datetime as dt
import json

from tripcast.operators.questions import peak_demand, run_readonly_sql


def _views(spark):
    trips = spark.createDataFrame([(1, 10), (2, 30), (3, 20), (4, 40)], "PULocationID int, n int")
    return {"trip_features": lambda: trips}


def test_queries_are_answered_as_json(spark):
    sql = """-- a leading comment
    WITH t AS (SELECT PULocationID, n FROM trip_features)
    SELECT PULocationID AS `zone id`, n FROM t ORDER BY n DESC;  """
    rows = run_readonly_sql(spark, sql, _views(spark)).collect()
    assert [r["error"] for r in rows] == [None] * 4
    assert [json.loads(r["row_json"]) for r in rows] == [
        {"zone id": 4, "n": 40}, {"zone id": 2, "n": 30}, {"zone id": 3, "n": 20}, {"zone id": 1, "n": 10}
    ]


def test_row_limit(spark):
    sql = "SELECT id FROM range(1000) ORDER BY id"
    rows = run_readonly_sql(spark, sql, {}).collect()
    assert len(rows) == 100 and json.loads(rows[-1]["row_json"]) == {"id": 99}


def test_commands_are_refused_and_not_run(spark):
    spark.sql("CREATE OR REPLACE TEMP VIEW keep_me AS SELECT 1 AS x")
    for sql in (
        "DROP VIEW keep_me",
        "SELECT 1; DROP VIEW keep_me",
        "CREATE TABLE t2 AS SELECT 1",
        "INSERT INTO keep_me VALUES (2)",
        "WITH a AS (SELECT 1) INSERT INTO keep_me SELECT * FROM a",
        "",
        "   ;  ",
    ):
        rows = run_readonly_sql(spark, sql, {}).collect()
        assert len(rows) == 1 and rows[0]["row_json"] is None and rows[0]["error"], sql
    assert spark.table("keep_me").count() == 1


def test_peak_demand_ties_and_names(spark):
    at = dt.datetime(2025, 7, 1, 18)
    forecast = spark.createDataFrame(
        [(7, at, 3.0), (5, at, 3.0), (9, at, 1.0), (5, at + dt.timedelta(hours=1), 9.0)],
        "PULocationID int, ts timestamp_ntz, forecast_trips double",
    )
    zones = spark.createDataFrame(
        [(5, "Queens", " Harbor View ", "Boro Zone"), (5, "Queens", "Alpha Park", "Boro Zone"), (7, "Bronx", "X", "Boro Zone")],
        "LocationID int, Borough string, Zone string, service_zone string",
    )
    row = peak_demand(forecast, zones, at).collect()
    assert [(r["PULocationID"], r["zone_name"], r["borough"], r["forecast_trips"]) for r in row] == [
        (5, "Alpha Park", "Queens", 3.0)
    ]
    assert peak_demand(forecast, zones, at + dt.timedelta(days=30)).count() == 0


def test_sql_keeps_nulls_and_repeated_names_and_refuses_fragments(spark):
    ask = lambda sql: run_readonly_sql(spark, sql, {}).collect()
    assert ask("select 1 as a, cast(null as int) as b")[0].row_json == '{"a":1,"b":null}'
    assert ask("select x.id, y.id from range(1) x join range(1) y on x.id = y.id")[0].row_json == '{"id":0,"id_2":0}'
    assert ask("select 1 as a) as x cross join (select 2 as b")[0].error
    assert ask("select 1; select 2")[0].error
    assert ask("select 1 as a; -- done")[0].row_json == '{"a":1}'
    assert ask("select ';' as a")[0].row_json == '{"a":";"}'
