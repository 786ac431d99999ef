"""Checking that rows of one table refer to rows that another table has."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.session import shared_dir


def match_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Every value of ``key`` with its ``child_rows`` and ``parent_rows``, NULL where a side lacks it.

    Both sides are counted before they meet, so a value that most rows share costs no more
    than any other. A NULL matches nothing.
    """
    count = lambda df, name: df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return count(child, "child_rows").join(count(parent, "parent_rows"), key, "full")


def link_report(matches: DataFrame, key: str) -> DataFrame:
    """One row of counts for a link: rows, dangling rows and values, and parents without a child."""
    dangling, unused = F.col("parent_rows").isNull(), F.col("child_rows").isNull()
    total = lambda rows: F.coalesce(F.sum(rows), F.lit(0))
    return matches.agg(
        total("child_rows").alias("row_count"), total(F.when(dangling, F.col("child_rows"))).alias("dangling_rows"),
        F.count(F.when(dangling, F.col(key))).alias("dangling_keys"),
        total(F.when(unused, F.col("parent_rows"))).alias("unused_parents"))


def split_dangling(child: DataFrame, matches: Mapping[str, DataFrame], path: str) -> None:
    """Write ``child`` below ``path``: clean rows to ``dangles=false``, all others to ``dangles=true``.

    ``matches`` has the result of :func:`match_keys` for each key. Rows are written once,
    unchanged. They are joined with the dangling values only, which are few as a rule; Spark
    then sends those to the rows and moves no row of the table.
    """
    flagged, flags = child, []
    for n, (key, matched) in enumerate(matches.items()):
        lacking = matched.where("parent_rows IS NULL").select(
            F.col(key).alias(f"_key{n}"), F.lit(True).alias(f"_lacks{n}"))
        flagged = flagged.join(lacking, F.col(key) == F.col(f"_key{n}"), "left")
        flags.append(F.col(f"_lacks{n}").isNotNull() | F.col(key).isNull())
    dangles = reduce(Column.__or__, flags)
    (flagged.select(*[F.col(f"`{c}`") for c in child.columns], dangles.alias("dangles"))
     .write.partitionBy("dangles").parquet(path))


def check_links(tables: Mapping[str, DataFrame], links: list[tuple[str, str, str]], out_dir: str) -> DataFrame:
    """Report every (child, parent, key) of ``links`` and split each child table in ``out_dir``.

    Returns one row per link. A row that dangles on several of its links is set aside once.
    """
    shared_dir(next(iter(tables.values())).sparkSession)
    reports, matches = [], {}
    for child, parent, key in links:
        matched = match_keys(tables[child], tables[parent], key).checkpoint()
        matches.setdefault(child, {})[key] = matched
        reports.append(link_report(matched, key).select(
            F.lit(child).alias("child_table"), F.lit(parent).alias("parent_table"),
            F.lit(key).alias("key_column"), "*"))
    for child, keys in matches.items():
        split_dangling(tables[child], keys, f"{out_dir}/{child}")
    return reduce(DataFrame.union, reports)
