"""Open times, links between tables, baskets and version changes on small rows built here."""

from __future__ import annotations

import random
from collections import Counter

import duckdb

from compare import assert_same
from tablecraft.operators.links import check_links
from tablecraft.operators.store import version_changes
from tablecraft.plans import devices, retail
from tablecraft.tables import RETAIL_SCHEMA

DAY = devices.DAY


def as_table(df, name):
    con = duckdb.connect()
    con.register("rows", df.toArrow())
    con.execute(f"CREATE TABLE {name} AS SELECT * FROM rows")
    return con


def device_rows(spark, rows):
    return spark.createDataFrame(rows, "action STRING, time BIGINT, deviceId BIGINT")


def test_open_time_over_midnight_gaps_and_the_last_second(spark):
    rows = [("Open", 10 * DAY - 5, 1), ("Close", 10 * DAY, 1),           # ends exactly at midnight
            ("Open", 10 * DAY + 7, 2), ("Open", 12 * DAY, 2), ("Close", 13 * DAY + 1, 2),
            ("Open", 20, 3), ("Close", 20, 3),                           # both in one second
            ("Open", 14 * DAY + 9, 4), ("Open", 14 * DAY + 10, 5), (None, 14 * DAY + 10, 1)]
    got = {(r.deviceId, r.day.toordinal() - 719163): (r.open_seconds, r.periods)
           for r in devices.open_time(device_rows(spark, rows * 2)).collect()}
    assert got == {(1, 9): (5, 1), (2, 10): (DAY - 7, 1), (2, 11): (DAY, 1), (2, 12): (DAY, 1),
                   (2, 13): (1, 1), (4, 14): (1, 1)}


def test_open_time_equals_its_sql_on_random_events(spark):
    rnd = random.Random(3)
    # Times close to midnight and equal times are frequent on purpose.
    rows = [(rnd.choice(["Open", "Open", "Close", None]), rnd.randrange(12) * DAY // 2 + rnd.choice([-1, 0, 0, 1, 500]),
             rnd.randrange(60)) for _ in range(500)]
    events = device_rows(spark, rows)
    assert_same(devices.open_time(events), as_table(events, "device_actions"), devices.DEVICE_OPEN_TIME_SQL)
    assert devices.open_time(events.limit(0)).collect() == []


def test_dangling_rows_are_set_aside_once_and_none_is_lost(spark, tmp_path):
    child = spark.createDataFrame(
        [("a", "x", 1), ("a", "x", 1), ("b", "x", 2), ("b", "gone", 3), ("lost", "gone", 4), (None, "x", 5)]
        + [("a", "x", 6)] * 50, "left_id STRING, right_id STRING, n INT")
    tables = {"child": child, "lefts": spark.createDataFrame([("a",), ("b",), ("c",)], "left_id STRING"),
              "rights": spark.createDataFrame([("x",), ("x ",)], "right_id STRING")}
    report = check_links(tables, [("child", "lefts", "left_id"), ("child", "rights", "right_id")], str(tmp_path))
    assert [tuple(r) for r in report.collect()] == [
        ("child", "lefts", "left_id", 56, 2, 1, 1), ("child", "rights", "right_id", 56, 2, 1, 1)]
    saved = spark.read.parquet(f"{tmp_path}/child")
    assert sorted(r.n for r in saved.where("dangles = 'true'").collect()) == [3, 4, 5]
    rows = lambda df: Counter(map(tuple, df.select(child.columns).collect()))
    assert rows(saved) == rows(child)


def test_links_of_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "id STRING")
    report = check_links({"child": none, "parent": none}, [("child", "parent", "id")], str(tmp_path))
    assert [tuple(r)[3:] for r in report.collect()] == [(0, 0, 0, 0)]


def test_version_changes_count_copies_and_turn_around(spark):
    frame = lambda rows: spark.createDataFrame(rows, "a STRING, b DOUBLE")
    before = frame([("x", 1.0)] * 5 + [(None, 2.0), ("same", None)])
    after = frame([("x", 1.0)] * 2 + [("new", None)] * 3 + [("same", None)])
    rows = lambda one, two: {tuple(r) for r in version_changes(one, two).collect()}
    assert rows(before, after) == {("removed", 3, "x", 1.0), ("removed", 1, None, 2.0), ("added", 3, "new", None)}
    assert rows(after, before) == {("added", 3, "x", 1.0), ("added", 1, None, 2.0), ("removed", 3, "new", None)}
    assert rows(before, before) == set()


def test_version_changes_skip_partitions_left_in_place(spark, sf001):
    changes = retail.retail_version_changes(spark, sf001, customers=[20993], name="retail_versions")
    lines = spark.table("retail_versions")
    touched = {r.Country for r in lines.where("CustomerID = 20993").select("Country").distinct().collect()}
    assert {r.Country for r in changes.collect()} <= touched and len(touched) < 5
    plan = changes._jdf.queryExecution().executedPlan().toString()
    filters = [line for line in plan.splitlines() if "PartitionFilters: [" in line]
    assert filters and all(country in line for line in filters for country in touched)
    assert "PartitionFilters: []" not in plan


def test_basket_pairs_with_a_huge_invoice(spark):
    line = lambda invoice, code, quantity=1: (invoice, code, None, quantity, "1/1/2011 9:00", 1.0, 1, "France")
    rows = [line(n, code) for n in range(60) for code in (["A", "é"] if n % 3 else ["A", "B", "B"])]
    # One invoice holds thousands of codes that nobody else buys; refunds and lines without invoice don't count.
    rows += [line(99, f"rare{i}") for i in range(5_000)] + [line(99, "A"), line(1, "B", -1), line(None, "B")]
    lines = spark.createDataFrame(rows, RETAIL_SCHEMA)
    got = {(r.stock_code_a, r.stock_code_b): r for r in retail.basket_pairs(lines, min_share=0.05).collect()}
    assert set(got) == {("A", "B"), ("A", "é")}
    pair = got["A", "B"]
    assert (pair.baskets, pair.confidence_ab, pair.confidence_ba) == (20, 20 / 61, 1.0)
    assert abs(pair.lift - 20 * 61 / (61 * 20)) < 1e-12
    assert retail.basket_pairs(lines.limit(0)).collect() == []
