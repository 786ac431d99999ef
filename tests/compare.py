"""Comparing Spark results with DuckDB results value by value."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import Row

from tablecraft.tables import TABLE_NAMES, table_path


class Approx(float):
    """A float equal to any float within a relative 1e-6 (engines round differently)."""

    def __eq__(self, other):
        return isinstance(other, (int, float)) and math.isclose(self, other, rel_tol=1e-6,
                                                                abs_tol=1e-9)

    def __hash__(self):
        return 0

    def __repr__(self):
        return f"{float(self):.6g}"


def norm(v):
    """One comparable form for values coming from either engine."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if f == int(f) and abs(f) < 1e15:
            return int(f)
        return Approx(f)
    if isinstance(v, int):
        return Approx(v) if abs(v) >= 1e15 else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of(spark_rows) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in spark_rows]


def assert_same(spark_df, con, sql: str, ordered: bool = False, columns: bool = True):
    """The Spark frame and the DuckDB query hold the same rows (and names)."""
    got_rows = spark_df.collect()
    cur = con.execute(sql)
    want_names = [d[0] for d in cur.description]
    want = [tuple(norm(x) for x in r) for r in cur.fetchall()]
    got = rows_of(got_rows)
    if columns:
        assert spark_df.columns == want_names
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    assert len(got) == len(want), f"{len(got)} rows against {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """The project tables of a folder as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = table_path(folder, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
