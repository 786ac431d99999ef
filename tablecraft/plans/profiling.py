"""Profiles of every table of the project: NULL counts and column statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablecraft.operators.profile import profile_many
from tablecraft.operators.quality import null_counts_many, write_clean_copies
from tablecraft.session import work_dir
from tablecraft.tables import TABLE_NAMES, column_names, load, table_columns


def null_counts_per_column(spark: SparkSession, data_dir: str,
                           tables: Sequence[str] = TABLE_NAMES) -> DataFrame:
    """NULLs per column of every table, one aggregation pass per table."""
    return null_counts_many({t: load(spark, data_dir, t) for t in tables})


def _null_counts_sql(table: str) -> str:
    parts = [f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
             f"count(*) - count(\"{c}\") AS null_count, count(*) AS row_count FROM {table}"
             for c in column_names(table)]
    return "\nUNION ALL\n".join(parts)


NULL_COUNTS_PER_COLUMN_SQL = "\nUNION ALL\n".join(_null_counts_sql(t) for t in TABLE_NAMES)


def column_stats_all_tables(spark: SparkSession, data_dir: str,
                            tables: Sequence[str] = TABLE_NAMES,
                            lg_k: int = 12) -> DataFrame:
    """Rows, NULLs, approximate distinct counts and ranges of every atomic column."""
    return profile_many({t: load(spark, data_dir, t) for t in tables}, lg_k)


def clean_nulls_all_tables(spark: SparkSession, data_dir: str, value: str = "999",
                           out_dir: str | None = None) -> DataFrame:
    """For every table, one copy with NULL text filled and one of its complete rows.

    Returns one row per table and column with what each step changed.
    """
    out = out_dir or work_dir(spark, "clean_tables")
    rows = [row for name in TABLE_NAMES
            for row in write_clean_copies(load(spark, data_dir, name), name, out, value)]
    return spark.createDataFrame(rows, "table_name STRING, column_name STRING, row_count BIGINT, "
                                       "filled_count BIGINT, nulls_left BIGINT, complete_rows BIGINT")


def _clean_nulls_sql(table: str) -> str:
    columns = table_columns(table)
    bad = " OR ".join(f'"{name}" IS NULL' + (f' OR isnan("{name}")' if kind == "DOUBLE" else "")
                      for name, kind in columns)
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count, "
        + ("{0} AS filled_count, 0 AS nulls_left" if kind == "STRING"
           else "0 AS filled_count, {0} AS nulls_left").format(f'count(*) FILTER ("{name}" IS NULL)')
        + f", count(*) FILTER (NOT ({bad})) AS complete_rows FROM {table}" for name, kind in columns)


CLEAN_NULLS_ALL_TABLES_SQL = " UNION ALL ".join(_clean_nulls_sql(table) for table in TABLE_NAMES)
