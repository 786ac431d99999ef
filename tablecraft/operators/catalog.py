"""Catalog upkeep: databases, managed tables, buckets and statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.quality import null_counts


def load_database(spark: SparkSession, database: str,
                  tables: Mapping[str, DataFrame]) -> DataFrame:
    """Create ``database`` if missing, save each frame as a managed table, list them.

    Returns one row per table of the database (views left out): database,
    table_name, table_type, is_temporary and row_count.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, df in tables.items():
        df.write.mode("overwrite").saveAsTable(f"{database}.{name}")
    return list_tables(spark, database)


def list_tables(spark: SparkSession, database: str, views: bool = False) -> DataFrame:
    """The tables of a database with their row counts (one count job per table).

    Session-scoped temporary views, which every database lists, are left out,
    and so are the database's views unless ``views``.
    """
    rows = []
    for t in spark.catalog.listTables(database):
        if t.isTemporary or (t.tableType == "VIEW" and not views):
            continue
        count = spark.table(f"{database}.{t.name}").count()
        rows.append((database, t.name, t.tableType, bool(t.isTemporary), count))
    return spark.createDataFrame(
        rows, "database STRING, table_name STRING, table_type STRING, "
              "is_temporary BOOLEAN, row_count BIGINT")


def empty_tables(spark: SparkSession, database: str,
                 only: Sequence[str] | None = None) -> DataFrame:
    """Remove all rows from the managed tables of a database, keeping schemas.

    Views are skipped and external tables are only reported (Spark refuses to
    truncate them). Returns, per table or view, the rows before and after
    and whether the columns were kept.
    """
    entries = [t for t in spark.catalog.listTables(database)
               if not t.isTemporary and (only is None or t.name in only)]
    before = {t.name: (spark.table(f"{database}.{t.name}").count(),
                       spark.table(f"{database}.{t.name}").schema.simpleString())
              for t in entries}
    for t in entries:
        if t.tableType == "MANAGED":
            spark.sql(f"TRUNCATE TABLE {database}.{t.name}")
    rows = []
    for t in entries:
        after = spark.table(f"{database}.{t.name}")
        rows.append((t.name, t.tableType, before[t.name][0], after.count(),
                     after.schema.simpleString() == before[t.name][1]))
    return spark.createDataFrame(
        rows, "table_name STRING, table_type STRING, rows_before BIGINT, "
              "rows_after BIGINT, columns_kept BOOLEAN")


def exported_tables(spark: SparkSession, folder: str) -> dict[str, str]:
    """Names and paths of the Parquet exports in a folder, one for each table."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    entries = [status.getPath() for status in fs.listStatus(place)]
    return {path.getName().removesuffix(".parquet"): path.toString()
            for path in sorted(entries, key=lambda path: path.getName()) if path.getName()[0] not in "._"}


def copy_exported_schema(spark: SparkSession, folder: str, schema: str, database: str) -> DataFrame:
    """Copy every table exported to ``<folder>/<schema>`` into ``database``, unchanged.

    A table of the same name is replaced. Returns one row per copied table and column, read
    from the copies: its place, type, the table's rows and the column's NULLs.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    reports = []
    for name, path in exported_tables(spark, f"{folder}/{schema}").items():
        spark.read.parquet(path).write.mode("overwrite").saveAsTable(f"{database}.`{name}`")
        copy = spark.table(f"{database}.`{name}`")
        columns = spark.createDataFrame(
            [(f.name, i, f.dataType.simpleString()) for i, f in enumerate(copy.schema.fields, 1)],
            "column_name STRING, position INT, data_type STRING")
        reports.append(null_counts(copy, name).join(F.broadcast(columns), "column_name").select(
            "table_name", "column_name", "position", "data_type", "row_count", "null_count"))
    if not reports:
        raise ValueError(f"no exported tables under {folder}/{schema}")
    return reduce(DataFrame.union, reports)


def write_bucketed(df: DataFrame, name: str, buckets: int, column: str,
                   fmt: str = "parquet", options: Mapping[str, str] | None = None,
                   tasks_per_bucket: int | None = None) -> None:
    """Save a managed table hashed by ``column`` into ``buckets`` buckets.

    Rows are first shuffled by the same hash into ``buckets * tasks_per_bucket``
    partitions. As that count is a multiple of ``buckets``, every task holds
    rows of exactly one bucket and writes one file, while the write still runs
    on many tasks (by default as many as the cluster's parallelism). Later
    joins and groupings on ``column`` read the buckets without a shuffle.
    """
    if tasks_per_bucket is None:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        tasks_per_bucket = max(1, parallelism // buckets)
    (df.repartition(buckets * tasks_per_bucket, column).write.format(fmt)
     .options(**(options or {})).mode("overwrite").bucketBy(buckets, column)
     .saveAsTable(name))


def analyze_table(spark: SparkSession, name: str, columns: Sequence[str]) -> None:
    """Store table and column statistics with the table for the optimizer."""
    cols = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR COLUMNS {cols}")
