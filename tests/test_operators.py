"""Partition reports, profiles and window labels on small frames."""

from __future__ import annotations
from tablecraft.operators.partitions import partition_sizes
from tablecraft.operators.profile import profile


def test_empty_partitions_are_reported(spark):
    sizes = partition_sizes(spark.range(3).repartition(8), 8).collect()
    assert sorted(r.partition_id for r in sizes) == list(range(8))
    assert sum(r.rows for r in sizes) == 3


def test_empty_text_is_a_value(spark):
    frame = spark.createDataFrame([("", None), ("a", None), (None, None)], "x STRING, y STRING")
    assert [r.distinct_count for r in profile(frame).orderBy("column_name").collect()] == [2, 0]
