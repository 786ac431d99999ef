"""Jobs over the page-view log: conversion, per-site sums and partition layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecraft.operators.partitions import (SWEEP_SETTINGS, coalesce_partitions,
                                             partition_sizes, repartition_rows, timed_sweep)
from tablecraft.operators.summaries import group_sum_numeric
from tablecraft.session import work_dir
from tablecraft.sources.files import read_delimited, write_columnar
from tablecraft.tables import PAGE_VIEWS_SCHEMA, load


def convert_page_views(spark: SparkSession, tsv_path: str,
                       out_dir: str | None = None) -> DataFrame:
    """Read the tab-separated log with its declared schema and store it as Parquet.

    Returns the rows read back from the Parquet copy.
    """
    out = out_dir or work_dir(spark, "page_views")
    write_columnar(read_delimited(spark, tsv_path, PAGE_VIEWS_SCHEMA), out)
    return spark.read.parquet(out)


def site_totals(views: DataFrame) -> DataFrame:
    """Every numeric column summed per site (``sum_<column>``)."""
    return group_sum_numeric(views, "site")


def site_request_totals(spark: SparkSession, data_dir: str,
                        partitions: int | None = None) -> DataFrame:
    """Requests per site over the stored page views; any ``partitions`` gives the same."""
    views = load(spark, data_dir, "page_views")
    if partitions:
        views = views.repartition(partitions)
    return site_totals(views)


SITE_REQUEST_TOTALS_SQL = """
SELECT site, CAST(sum(requests) AS BIGINT) AS sum_requests FROM page_views GROUP BY site
"""


def page_views_repartitioned(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Rows per partition after spreading page views over ``n`` partitions."""
    return partition_sizes(repartition_rows(load(spark, data_dir, "page_views"), n), n)


def page_views_coalesced(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Rows per partition after merging page views into at most ``n`` partitions."""
    merged = coalesce_partitions(load(spark, data_dir, "page_views"), n)
    return partition_sizes(merged, merged.rdd.getNumPartitions())


def partition_count_sweep(spark: SparkSession, data_dir: str,
                          settings=SWEEP_SETTINGS) -> DataFrame:
    """The per-site sum under each repartition and coalesce setting, timed."""
    views = load(spark, data_dir, "page_views")
    return timed_sweep(spark, views, site_totals, settings)
