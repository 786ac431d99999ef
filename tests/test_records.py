"""CSV records found wherever a file is divided; renames, copies and cleaning steps."""

from __future__ import annotations

import csv

import pytest
from pyspark.sql import functions as F

from tablecraft.operators.columns import rename_columns
from tablecraft.operators.quality import write_clean_copies
from tablecraft.plans import retail
from tablecraft.plans.sales import copy_source_schema_files
from tablecraft.session import unique_name, work_dir
from tablecraft.sources import files
from tablecraft.tables import RETAIL_SCHEMA

# Made-up cells: quotes, separators, line breaks of all kinds, blanks, and long text.
CELLS = ["a", "", " b ", 'say ""', "x,y", "one\ntwo", "\n\n", '"\n"', "cr\rlf\r\n", "é\n中", "back\\slash", "w\n" * 300]


@pytest.fixture
def small_splits(spark):
    keys = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "0",
            "spark.sql.files.minPartitionNum": "1"}
    before = {key: spark.conf.get(key, None) for key in keys}
    for key, value in keys.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_of_divided_files(spark, small_splits, tmp_path, end):
    rows = [(i, CELLS[i % len(CELLS)], CELLS[i * 7 % len(CELLS)]) for i in range(150)]
    for part in range(2):
        with open(tmp_path / f"{part}.csv", "w", newline="", encoding="utf-8") as fh:
            writer = csv.writer(fh, lineterminator=end)
            writer.writerow(["n", "left text", "right"])
            writer.writerows(rows[part::2])
    typed = files.read_csv_typed(spark, str(tmp_path), "n INT, `left text` STRING, right STRING")
    blank = lambda cell: cell or None
    want = sorted((i, blank(a), blank(b)) for i, a, b in rows)
    assert spark.read.text(str(tmp_path)).select(F.spark_partition_id()).distinct().count() > 10
    assert sorted(map(tuple, typed.collect())) == want
    inferred = files.read_csv_inferred(spark, str(tmp_path))
    assert dict(inferred.dtypes) == {"n": "int", "left text": "string", "right": "string"}
    assert sorted(map(tuple, inferred.collect())) == want


def test_rename_refuses_clashes_and_unknown_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "avg_vote INT, Votes INT, other INT")
    assert rename_columns(df, {"other": "x"}).columns == ["avgVote", "votes", "x"]
    for names in ({"other": "AVGVOTE"}, {"missing": "x"}):
        with pytest.raises(ValueError):
            rename_columns(df, names)


def test_clean_copies_of_odd_values(spark):
    df = spark.createDataFrame([("a", 1.0, None), (None, 2.0, ["x", None]), ("", float("nan"), []), ("b", 3.0, [None])],
                               "t STRING, d DOUBLE, l ARRAY<STRING>")
    out = work_dir(spark, "clean")
    assert write_clean_copies(df, "odd", out) == [
        ("odd", "t", 4, 1, 0, 1), ("odd", "d", 4, 0, 0, 1), ("odd", "l", 4, 0, 1, 1)]
    assert sorted(r.t for r in spark.read.parquet(f"{out}/filled/odd").collect()) == ["", "999", "a", "b"]
    assert [tuple(r) for r in spark.read.parquet(f"{out}/complete/odd").collect()] == [("b", 3.0, [None])]
    assert write_clean_copies(df.limit(0), "none", out)[0] == ("none", "t", 0, 0, 0, 0)
    assert spark.read.parquet(f"{out}/complete/none").columns == ["t", "d", "l"]


def test_second_schema_copy_replaces_the_first(spark):
    folder, database = work_dir(spark, "exports"), unique_name("sales")
    for rows in (3, 5):
        spark.range(rows).write.mode("overwrite").parquet(f"{folder}/own/Things.parquet")
        spark.range(1).write.mode("overwrite").parquet(f"{folder}/other/Hidden.parquet")
        report = copy_source_schema_files(spark, folder, "own", database).collect()
        assert [tuple(r) for r in report] == [("Things", "id", 1, "bigint", rows, 0)]
    assert [t.name for t in spark.catalog.listTables(database) if not t.isTemporary] == ["things"]


SCHEMA = "id INT, text STRING"


def json_lines(spark, lines):
    path = work_dir(spark, "lines")
    spark.createDataFrame([(line,) for line in lines], "value STRING").write.text(path)
    return path


def test_text_after_an_object_is_malformed(spark):
    path = json_lines(spark, ['{"id": 1} x', '{"id": 2}'])
    rows = sorted(map(tuple, files.read_permissive(spark, path, SCHEMA).collect()), key=repr)
    assert rows == [(2, None, None), (None, None, '{"id": 1} x')]
    with pytest.raises(Exception, match="malformed record"):
        files.read_fail_fast(spark, path, SCHEMA).count()


@pytest.mark.parametrize("lines", [['{"id"', "x"], []])
def test_quarantine_without_good_lines(spark, lines):
    good, bad = files.read_quarantine(spark, json_lines(spark, lines), SCHEMA, work_dir(spark, "split"))
    assert good.collect() == [] and good.columns == ["id", "text"]
    assert sorted(r.line for r in files.read_quarantined_lines(spark, bad).collect()) == sorted(lines)


def test_empty_retail_table(spark):
    folder = work_dir(spark, "empty").removeprefix("file:")
    spark.createDataFrame([], RETAIL_SCHEMA).write.parquet(f"{folder}/retail_lines.parquet")
    for job in (retail.write_retail_partitioned, retail.cluster_retail_by_stock, retail.layout_report,
                retail.cluster_retail_by_customer_invoice, retail.obsolete_files_report, retail.retail_monthly_sales):
        assert job(spark, folder).collect() == []
    assert retail.table_history(spark, folder).count() == 3
