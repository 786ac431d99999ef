"""Partition-level views of a frame: spreading, merging and timing them."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def partition_sizes(df: DataFrame, partitions: int) -> DataFrame:
    """Rows held by each of the ``partitions`` of ``df``: (partition_id, rows).

    Counted where the rows are, one small row per partition; a partition that
    holds no rows has 0.
    """
    counts = (df.select(F.spark_partition_id().alias("partition_id"))
              .groupBy("partition_id").agg(F.count(F.lit(1)).alias("rows")))
    ids = df.sparkSession.range(partitions).select(F.col("id").cast("int").alias("partition_id"))
    return (ids.join(counts, "partition_id", "left")
            .select("partition_id", F.coalesce("rows", F.lit(0)).alias("rows")))


def repartition_rows(df: DataFrame, n: int) -> DataFrame:
    """Spread rows evenly (round robin) over ``n`` partitions with a full shuffle."""
    return df.repartition(n)


def coalesce_partitions(df: DataFrame, n: int) -> DataFrame:
    """Merge whole partitions into at most ``n`` without a shuffle."""
    return df.coalesce(n)


# The settings of the partition-count sweep: method and partition count.
SWEEP_SETTINGS = (
    [("repartition", n) for n in (1, 7, 8, 9, 16, 24, 96, 200, 4000)]
    + [("coalesce", n) for n in (6, 5, 4, 3, 2, 1)]
)


def timed_sweep(spark: SparkSession, source: DataFrame,
                query: Callable[[DataFrame], DataFrame],
                settings: Sequence[tuple[str, int]] = SWEEP_SETTINGS) -> DataFrame:
    """Run ``query`` on ``source`` re-laid out by each setting and time it.

    Each run collects its (small, aggregated) result, so every aggregate column
    is computed, not only counted. Returns the results with ``method``, ``n``
    and the wall time in ``seconds`` of the setting's run.
    """
    rows = []
    schema = None
    for method, n in settings:
        laid_out = source.repartition(n) if method == "repartition" else source.coalesce(n)
        result = query(laid_out)
        start = time.perf_counter()
        collected = result.collect()
        seconds = time.perf_counter() - start
        schema = result.schema
        rows += [(method, n, *r, seconds) for r in collected]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    return spark.createDataFrame(
        rows, f"method STRING, n INT, {fields}, seconds DOUBLE")
