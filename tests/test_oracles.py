"""Each query with reference SQL returns the same rows as DuckDB running that
SQL over the same tables: the small scale and the table copy with nulls,
repeated rows and repeated keys."""

import pytest

from tests.helpers import assert_same_rows, duck_query
from tripcast.operators import  features, zones
from tripcast.plans import batch
from tripcast.sources import landing


def test_zone_name_lookup_matches_sql(spark, odd_dir):
    for q in ("airport", "  PARK ", "", "Café"):
        assert_same_rows(batch.zone_name_lookup(spark, odd_dir, q), duck_query(zones.zone_name_lookup_sql(q), odd_dir))


def test_pending_months_matches_sql(spark, small_dir):
    import datetime as dt

    for day in (dt.date(2025, 9, 5), dt.date(2026, 3, 1), dt.date(2024, 6, 30)):
        got = batch.pending_months(spark, small_dir, today=day)
        assert_same_rows(got, duck_query(landing.pending_months_sql(day), small_dir))


def test_busiest_zones_match_sql(spark, odd_dir):
    from tripcast.operators.questions import busiest_zones_sql

    for borough, month, k in (("Manhattan", None, 1), ("  queens ", "2024-07", 5), ("Nowhere", None, 3)):
        got = batch.busiest_zone_in_borough(spark, odd_dir, borough, month, k)
        assert_same_rows(got, duck_query(busiest_zones_sql(borough, month, k), odd_dir))
