"""Helpers shared by the corpus operators."""

from __future__ import annotations

import gc

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.session import work_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    The copy cuts the lineage: a lost executor costs a re-read, not a
    recomputation, and values that depend on partition layout stay fixed.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now.

    It does so once the driver's JVM has collected what refers to them, which with a large
    heap may be long after a job's last step.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; every other character stays as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as the one column ``row`` beside its ``doc_id``.

    Other columns can then be added without meeting names that ``docs`` has.
    """
    return docs.select(F.struct("*").alias("row"), "doc_id")


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``ids``, with all their columns."""
    return whole_rows(docs).join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select("row.*")


def small_side(df: DataFrame, rows: int, limit: int = 1_000_000) -> DataFrame:
    """``df`` marked for broadcast if its counted ``rows`` are few, else as it is.

    Only for frames of a few numbers a row, which stay within some 100 MB. Past
    the limit Spark shuffles both sides and splits the skewed partitions.
    """
    return F.broadcast(df) if rows <= limit else df


def shuffled_if_large(df: DataFrame, rows: int, limit: int = 200_000) -> DataFrame:
    """``df`` marked for a join by shuffle if it has more than ``limit`` rows, else as it is.

    Spark judges a stored table by the size of its files. Columns of ids compress well there
    and take ten times as much, first of all on the driver, once they are broadcast.
    """
    return df.hint("merge") if rows > limit else df
