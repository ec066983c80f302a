"""Comparison helpers: run reference SQL in DuckDB and compare row multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "trip_records",
    "taxi_zones",
    "file_schemas",
    "landing_events",
    "quote_requests",
    "model_versions",
    "model_terms",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


class Result:
    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = [tuple(r) for r in rows]

    def __len__(self):
        return len(self.rows)

    def column(self, name):
        i = self.columns.index(name)
        return [r[i] for r in self.rows]


class Expected:
    """Reference SQL with the tables it runs over; rows are fetched lazily."""

    def __init__(self, sql: str, tables_dir: str):
        self.sql = sql
        self.tables_dir = tables_dir
        self._result = None

    def connect(self):
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            path = os.path.join(self.tables_dir, f"{t}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        return con

    @property
    def result(self) -> Result:
        if self._result is None:
            con = self.connect()
            cur = con.execute(self.sql)
            self._result = Result([d[0] for d in cur.description], cur.fetchall())
            con.close()
        return self._result

    @property
    def columns(self):
        con = self.connect()
        cols = [d[0] for d in con.execute(f"SELECT * FROM ({self.sql}) LIMIT 0").description]
        con.close()
        return cols

    @property
    def rows(self):
        return self.result.rows

    def __len__(self):
        return len(self.result)

    def column(self, name):
        return self.result.column(name)


def duck_query(sql: str, tables_dir: str) -> Expected:
    return Expected(sql, tables_dir)


def spark_rows(df) -> Result:
    return Result(df.columns, [tuple(r) for r in df.collect()])


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(res: Result, columns, digits: int) -> Counter:
    idx = [res.columns.index(c) for c in columns]
    out = Counter()
    for rec in res.rows:
        out[tuple(_norm(rec[i], digits) for i in idx)] += 1
    return out


def _rounded(cols, types, digits):
    out = []
    for c, t in zip(cols, types):
        q = f'"{c}"'
        if t in ("DOUBLE", "FLOAT") or t.startswith("DECIMAL"):
            out.append(f"CASE WHEN isnan({q}::DOUBLE) THEN 'NaN' ELSE CAST(round({q}::DOUBLE, {digits}) + 0.0 AS VARCHAR) END AS {q}")
        else:
            out.append(q)
    return ", ".join(out)


def assert_same_rows(spark_df, expected, digits: int = 6, columns=None, large: int = 50000):
    """Equal multisets of rows over the given columns, floats rounded.

    Large results are compared inside DuckDB: the Spark rows are written to
    Parquet and the two sides are subtracted with EXCEPT ALL both ways.
    """
    if isinstance(expected, Expected):
        cols = list(columns) if columns else expected.columns
        if spark_df.count() > large:
            import tempfile

            path = os.path.join(tempfile.mkdtemp(prefix="tripcast-cmp-"), "got")
            spark_df.select(*cols).write.parquet(path)
            con = expected.connect()
            con.execute(f"CREATE VIEW got AS SELECT * FROM read_parquet('{path}/*.parquet')")
            con.execute(f"CREATE VIEW exp AS SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({expected.sql})")
            types = [r[1] for r in con.execute("DESCRIBE exp").fetchall()]
            g = f"SELECT {_rounded(cols, types, digits)} FROM got"
            e = f"SELECT {_rounded(cols, types, digits)} FROM exp"
            missing = con.execute(f"SELECT count(*) FROM ({e} EXCEPT ALL {g})").fetchall()[0][0]
            extra = con.execute(f"SELECT count(*) FROM ({g} EXCEPT ALL {e})").fetchall()[0][0]
            con.close()
            assert missing == 0 and extra == 0, f"rows differ: {missing} missing, {extra} extra"
            return
        expected = expected.result
    got = spark_rows(spark_df)
    cols = list(columns) if columns else list(expected.columns)
    assert set(cols) <= set(got.columns), (cols, got.columns)
    g, e = rows_of(got, cols, digits), rows_of(expected, cols, digits)
    missing = e - g
    extra = g - e
    assert not missing and not extra, (
        f"rows differ: {sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
