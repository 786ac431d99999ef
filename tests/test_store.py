"""Stored-table jobs: the upsert rules, compaction, clustering and upkeep."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tablecraft.operators import store
from tablecraft.plans import retail
from tablecraft.session import unique_name, work_dir
from tablecraft.tables import load

T_SCHEMA = "k BIGINT, v STRING, w INT"


def fresh(spark, rows, schema=T_SCHEMA, parts=()):
    name = f"t_{uuid.uuid4().hex[:8]}"
    root = work_dir(spark, name)
    store.create_table(spark, spark.createDataFrame(rows, schema), name, root, parts)
    return name, root


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_rules(spark):
    # Target: a key held twice, a NULL key, and a key the source leaves alone.
    name, root = fresh(spark, [(1, "a", 10), (1, "b", 11), (None, "n", 12), (2, "c", 13)])
    # Source: an update to NULL, an unmatched key twice, and a NULL key.
    source = spark.createDataFrame([(1, None, 99), (3, "new", 1), (3, "new", 1),
                                    (None, "nk", 2)], T_SCHEMA)
    counts = store.upsert(spark, name, root, source, "k", ["v"])
    assert counts == {"rows_written": 7, "rows_inserted": 3, "rows_updated": 2}
    assert sorted_rows(spark.table(name)) == sorted(
        [(1, None, 10), (1, None, 11), (None, "n", 12), (2, "c", 13), (3, "new", 1),
         (3, "new", 1), (None, "nk", 2)], key=repr)


def test_upsert_rejects_several_source_rows_for_one_target(spark):
    name, root = fresh(spark, [(1, "a", 10)])
    source = spark.createDataFrame([(1, "x", 0), (1, "y", 0)], T_SCHEMA)
    with pytest.raises(ValueError, match="several source rows"):
        store.upsert(spark, name, root, source, "k", ["v"])


def test_upsert_with_empty_sides(spark):
    name, root = fresh(spark, [(1, "a", 10)])
    store.upsert(spark, name, root, spark.createDataFrame([], T_SCHEMA), "k", ["v"])
    assert sorted_rows(spark.table(name)) == [(1, "a", 10)]
    empty, root2 = fresh(spark, [])
    store.upsert(spark, empty, root2, spark.createDataFrame([(5, "z", 1)], T_SCHEMA), "k", ["v"])
    assert sorted_rows(spark.table(empty)) == [(5, "z", 1)]


def test_repeating_an_upsert_with_unique_keys_changes_nothing(spark):
    name, root = fresh(spark, [(1, "a", 10), (2, "b", 11)])
    source = spark.createDataFrame([(1, "x", 0), (7, "y", 0)], T_SCHEMA)
    store.upsert(spark, name, root, source, "k", ["v"])
    once = sorted_rows(spark.table(name))
    store.upsert(spark, name, root, source, "k", ["v"])
    assert sorted_rows(spark.table(name)) == once


def test_upsert_cast_failure_is_an_error(spark):
    name, root = fresh(spark, [(1, "a", 10)])
    source = spark.createDataFrame([(1, "x", "not a number")], "k BIGINT, v STRING, w STRING")
    with pytest.raises(Exception):
        store.upsert(spark, name, root, source, "k", ["v", "w"])


def files_per_partition(spark, name):
    rep = store.layout_report(spark.table(name), ["Country"]).collect()
    return {r.Country: (r.files, r.rows) for r in rep}


def test_compaction_keeps_rows_and_reduces_files(spark, sf001):
    root = work_dir(spark, "retail")
    lines = load(spark, sf001, "retail_lines")
    retail.store_retail(spark, lines, root, "retail_c", max_records_per_file=100)
    before = files_per_partition(spark, "retail_c")
    store.compact(spark, "retail_c", root, rows_per_file=1000)
    after = files_per_partition(spark, "retail_c")
    assert {k: v[1] for k, v in after.items()} == {k: v[1] for k, v in before.items()}
    for country, (files, rows) in after.items():
        assert files <= max(1, -(-rows // 1000))
        assert files <= before[country][0]
    assert sorted_rows(spark.table("retail_c")) == sorted_rows(lines.select(
        *spark.table("retail_c").columns))


def test_clustering_gives_disjoint_ranges_and_fewer_files_to_read(spark, sf001):
    root = work_dir(spark, "retail")
    lines = load(spark, sf001, "retail_lines")
    retail.store_retail(spark, lines, root, "retail_z", max_records_per_file=300)
    code = lines.where(F.col("Country") == "United Kingdom").first().StockCode
    before = store.files_covering(spark.table("retail_z"), "StockCode", code)
    store.cluster(spark, "retail_z", root, ["StockCode"], rows_per_file=300)
    after = store.files_covering(spark.table("retail_z"), "StockCode", code)
    assert after <= before
    assert after < before or before <= 1
    ranges = (spark.table("retail_z").groupBy("Country", F.col("_metadata.file_path"))
              .agg(F.min("StockCode").alias("lo"), F.max("StockCode").alias("hi")).collect())
    by_country = {}
    for r in ranges:
        by_country.setdefault(r.Country, []).append((r.lo, r.hi))
    for spans in by_country.values():
        spans.sort()
        for (lo1, hi1), (lo2, hi2) in zip(spans, spans[1:]):
            assert hi1 <= lo2, (hi1, lo2)
    assert spark.table("retail_z").count() == lines.count()


def test_history_and_obsolete_files(spark, sf001):
    root = work_dir(spark, "retail")
    retail.store_retail(spark, load(spark, sf001, "retail_lines"), root, "retail_h")
    first = store.table_location(spark, "retail_h")
    store.compact(spark, "retail_h", root)
    hist = store.table_history(spark, root, "retail_h").collect()
    assert [h.operation for h in hist] == ["WRITE", "OPTIMIZE"]
    assert [h.version for h in hist] == [0, 1]
    kept = store.obsolete_files(spark, "retail_h", root, retention_hours=168)
    assert kept.count() == 0
    later = dt.datetime.now(dt.timezone.utc) + dt.timedelta(hours=200)
    due = store.obsolete_files(spark, "retail_h", root, retention_hours=168, now=later)
    live = store.table_location(spark, "retail_h")
    paths = [r.path for r in due.collect()]
    assert paths and all(p.startswith(first.rstrip("/") + "/") for p in paths)
    assert not any(p.startswith(live.rstrip("/") + "/") for p in paths)
    gone = store.obsolete_files(spark, "retail_h", root, retention_hours=168, now=later,
                                delete=True).collect()
    assert all(r.deleted for r in gone)
    again = store.obsolete_files(spark, "retail_h", root, retention_hours=168, now=later)
    assert not {r.path for r in again.collect()} & {r.path for r in gone}
    assert spark.table("retail_h").count() == load(spark, sf001, "retail_lines").count()


def test_compaction_adds_no_files(spark, sf001):
    root = work_dir(spark, "retail")
    retail.store_retail(spark, load(spark, sf001, "retail_lines").coalesce(1), root, "retail_one")
    files = lambda: {r.Country: r.files for r in store.layout_report(
        spark.table("retail_one"), ["Country"]).collect()}
    before = files()
    store.compact(spark, "retail_one", root, rows_per_file=5)
    after = files()
    assert after.keys() == before.keys() and all(after[c] <= before[c] for c in before)


def test_table_history_job(spark, sf001):
    rows = retail.table_history(spark, sf001).collect()
    total = load(spark, sf001, "retail_lines").count()
    hot = load(spark, sf001, "retail_lines").where(F.col("CustomerID") == 20993).count()
    assert [(r.version, r.operation, r.rows_written, r.rows_inserted, r.rows_updated)
            for r in rows] == [(0, "WRITE", total, total, 0), (1, "MERGE", total + 1, 1, hot),
                               (2, "OPTIMIZE", total + 1, 0, 0)]


def test_z_order_narrows_both_keys(spark, sf001):
    root = work_dir(spark, "retail")
    lines = load(spark, sf001, "retail_lines")
    retail.store_retail(spark, lines, root, "retail_zz", max_records_per_file=400)
    sample = lines.where(F.col("CustomerID").isNotNull()).orderBy("InvoiceNo").first()
    before = (store.files_covering(spark.table("retail_zz"), "CustomerID", sample.CustomerID),
              store.files_covering(spark.table("retail_zz"), "InvoiceNo", sample.InvoiceNo))
    store.cluster(spark, "retail_zz", root, ["CustomerID", "InvoiceNo"], rows_per_file=400)
    after = (store.files_covering(spark.table("retail_zz"), "CustomerID", sample.CustomerID),
             store.files_covering(spark.table("retail_zz"), "InvoiceNo", sample.InvoiceNo))
    assert after[0] <= before[0] and after[1] <= before[1]
    assert sorted_rows(spark.table("retail_zz")) == sorted_rows(
        lines.select(*spark.table("retail_zz").columns))


def partition_files(spark, name, column):
    rows = spark.table(name).select(column, F.col("_metadata.file_path").alias("path")).distinct().collect()
    return {value: {r.path for r in rows if r[0] == value} for value in {r[0] for r in rows}}


def test_merges_rewrite_only_the_partitions_they_change(spark):
    rows = [(1, "a", 1, "x"), (1, "b", 2, "it's / 1"), (2, "c", 3, "x"), (3, "d", 4, "é"), (None, "e", 5, None)]
    schema = "k INT, v STRING, w INT, p STRING"
    name, root = unique_name("parts"), work_dir(spark, "parts")
    store.create_table(spark, spark.createDataFrame(rows, schema), name, root, ["p"])
    before = partition_files(spark, name, "p")
    source = spark.createDataFrame([(1, "new", 0, "é"), (9, "added", 9, "y")], schema)
    counts = store.upsert(spark, name, root, source, "k", ["v"])
    assert counts == {"rows_written": 6, "rows_inserted": 1, "rows_updated": 2}
    want = [(1, "new", 1, "x"), (1, "new", 2, "it's / 1"), *rows[2:], (9, "added", 9, "y")]
    assert sorted(map(tuple, spark.table(name).select("k", "v", "w", "p").collect()), key=repr) == sorted(want, key=repr)
    after = partition_files(spark, name, "p")
    assert {p for p in before if before[p] == after[p]} == {"é", None}

    batch = spark.createDataFrame([(2, "c2", 30, "x"), (2, "c3", 31, "x"), (7, "z", 7, "x")], schema)
    for _ in range(2):
        store.replace_groups(spark, name, root, batch, ["p", "k"])
        got = sorted(map(tuple, spark.table(name).select("k", "v", "w", "p").collect()), key=repr)
        kept = [row for row in want if row[0] != 2]
        assert got == sorted([*kept, *map(tuple, batch.collect())], key=repr)
    last = partition_files(spark, name, "p")
    assert {p for p in last if last[p] == after.get(p)} == {"é", None, "y", "it's / 1"}
    with pytest.raises(ValueError):
        store.replace_groups(spark, name, root, batch.withColumn("k", F.lit(None).cast("int")), ["p", "k"])
    # A later rewrite of the whole table leaves all folders before it to the upkeep.
    store.compact(spark, name, root)
    later = dt.datetime.now(dt.timezone.utc) + dt.timedelta(hours=200)
    folders = {r.path.split("/data-")[1].split("/")[0] for r in store.obsolete_files(spark, name, root, now=later).collect()}
    assert len(folders) == 4 and spark.table(name).count() == len(got)


def test_z_order_on_text_and_number_skips_files_for_both(spark):
    rows = [(f"code {i * 7919 % 4000:05d}", i * 104729 % 4001, None if i % 50 else "x") for i in range(4000)]
    name, root = unique_name("z"), work_dir(spark, "z")
    store.create_table(spark, spark.createDataFrame(rows, "t STRING, n INT, e STRING"), name, root)
    store.cluster(spark, name, root, ["t", "n", "e"], rows_per_file=100)
    files = spark.table(name).select(F.col("_metadata.file_path")).distinct().count()
    assert spark.table(name).count() == 4000 and files >= 20
    assert store.files_covering(spark.table(name), "t", "code 01234") <= files / 2
    assert store.files_covering(spark.table(name), "n", 1234) <= files / 2


def test_small_files_are_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(400).selectExpr("id", "id % 2 AS half")
    store.write_partitioned(rows, f"{tmp_path}/small", ["half"], max_records_per_file=10)
    files = [f.name for f in tmp_path.rglob("part-*.parquet")]
    assert len(files) >= 40 and len({name.split("-")[1] for name in files}) > 1
    assert spark.read.parquet(f"{tmp_path}/small").count() == 400
