"""Column functions on small made-up rows, including the awkward ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablecraft.functions import arrays, nested
from tablecraft.plans.people import upper_udf


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_row_mean_and_median_skip_nulls(spark):
    df = spark.createDataFrame([(1, 2, 3, 4), (5, None, None, None), (None, None, None, None),
                                (1, 3, 8, None)], "a INT, b INT, c INT, d INT")
    cols = ["a", "b", "c", "d"]
    got = [(r.m, r.md) for r in df.select(arrays.row_mean(cols).alias("m"),
                                          arrays.row_median(cols).alias("md")).collect()]
    assert got == [(2.5, 2.5), (5.0, 5.0), (None, None), (4.0, 3.0)]


def test_list_folds_on_empty_and_large(spark):
    df = spark.createDataFrame([([],), ([2147483647, 2147483647],), (None,)], "v ARRAY<INT>")
    rows = df.select(arrays.array_sum("v").alias("s"), arrays.array_last("v").alias("l"),
                     arrays.array_average("v").alias("a"), arrays.array_length("v").alias("n"),
                     arrays.array_reverse("v").alias("r")).collect()
    assert (rows[0].s, rows[0].l, rows[0].a, rows[0].n, rows[0].r) == (0, None, None, 0, [])
    assert rows[1].s == 4294967294 and rows[1].l == 2147483647
    assert rows[2].l is None


def test_row_null_count(spark):
    df = spark.createDataFrame([(None, None, 1.0), ("x", 1, float("nan"))],
                               "a STRING, b INT, c DOUBLE")
    got = [r.n for r in df.select(arrays.row_null_count(df.columns).alias("n")).collect()]
    assert got == [2, 0]


NESTED = "s STRUCT<a: INT, b: STRUCT<x: INT, y: DOUBLE>, c: ARRAY<STRING>>, k STRING"


def test_flatten_struct_orders_leaves_level_by_level(spark):
    df = spark.createDataFrame([((1, (2, 3.0), ["p"]), "k1"), (None, "k2")], NESTED)
    flat = nested.flatten_struct(df)
    assert flat.columns == ["k", "a", "c", "x", "y"]
    rows = flat.collect()
    assert tuple(rows[0]) == ("k1", 1, ["p"], 2, 3.0)
    assert tuple(rows[1]) == ("k2", None, None, None, None)


def test_flatten_struct_rejects_clashing_leaves(spark):
    df = spark.createDataFrame([((1,), 2)], "s STRUCT<a: INT>, a INT")
    with pytest.raises(ValueError, match="clashes"):
        nested.flatten_struct(df)


def test_drop_fields_checks_names(spark):
    df = spark.createDataFrame([((1, (2, 3.0), ["p"]), "k1")], NESTED)
    with pytest.raises(ValueError, match="does not exist"):
        nested.drop_struct_fields(df, "s", ["zz"])
    with pytest.raises(ValueError, match="every field"):
        nested.drop_struct_fields(df, "s", ["b.x", "b.y"])
    kept = df.select(nested.drop_struct_fields(df, "s", ["b.x"]).alias("s")).first().s
    assert kept.asDict(recursive=True) == {"a": 1, "b": {"y": 3.0}, "c": ["p"]}


def test_prune_structs_in_place_and_renamed(spark):
    df = spark.createDataFrame([((1, (2, 3.0), ["p"]), "k1")], NESTED)
    out = nested.prune_structs(df, {"s": ["a", "c"]}, {"s": "only_b"})
    assert out.columns == ["s", "k", "only_b"]
    assert out.first().only_b.asDict(recursive=True) == {"b": {"x": 2, "y": 3.0}}


def test_upper_udf_agrees_with_builtin(spark):
    df = one_col(spark, ["straße ábc", None, "ok 1"], "t STRING")
    got = df.select(upper_udf("t").alias("u"), F.upper("t").alias("b")).collect()
    assert [r.u for r in got] == [r.b for r in got]
