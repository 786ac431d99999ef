"""Relational databases over JDBC.

Credentials always come from the caller, never from code. A table is read in
parallel key ranges (one task per range), so a large table does not funnel
through one connection. Spark pushes filters and column choices into the
database's own query.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Catalog query listing the tables and views of one schema in databases that
# keep the standard information schema. Databases without it pass their own.
TABLES_OF_SCHEMA_SQL = (
    "SELECT TABLE_SCHEMA, TABLE_NAME, TABLE_TYPE FROM INFORMATION_SCHEMA.TABLES "
    "WHERE TABLE_SCHEMA = '{schema}'")


def read_jdbc(spark: SparkSession, url: str, table: str | None = None,
              query: str | None = None, properties: Mapping[str, str] | None = None,
              partition_column: str | None = None, num_partitions: int = 8,
              bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read a table (or a query) from a database.

    With ``partition_column`` the table is split into ``num_partitions`` ranges
    between the column's minimum and maximum (looked up once when ``bounds``
    is not given); rows outside the bounds still land in the end ranges.
    """
    reader = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    if query is not None:
        if partition_column:
            raise ValueError("a query cannot be split into ranges; pass a table")
        return reader.option("query", query).load()
    if table is None:
        raise ValueError("pass a table or a query")
    if not partition_column:
        return reader.option("dbtable", table).load()
    if bounds is None:
        row = (reader.option("query", f"SELECT MIN({partition_column}) AS lo, "
                                      f"MAX({partition_column}) AS hi FROM {table}")
               .load().collect()[0])
        bounds = (int(row[0] or 0), int(row[1] or 0))
    return (reader.option("dbtable", table).option("partitionColumn", partition_column)
            .option("lowerBound", bounds[0]).option("upperBound", bounds[1] + 1)
            .option("numPartitions", num_partitions).load())


def copy_schema(spark: SparkSession, url: str, schema: str,
                properties: Mapping[str, str] | None = None,
                listing_sql: str = TABLES_OF_SCHEMA_SQL,
                database: str | None = None) -> DataFrame:
    """Copy every table and view of one database schema into managed tables.

    The listing is a small metadata query; each object is then read and saved
    unchanged under its own name (inside ``database`` when given). Returns one
    row per copied object with the number of rows copied.
    """
    objects = (read_jdbc(spark, url, query=listing_sql.format(schema=schema),
                         properties=properties)
               .where(F.col("TABLE_SCHEMA") == schema).select("TABLE_NAME").collect())
    copied = []
    for (name,) in objects:
        target = f"{database}.{name}" if database else name
        read_jdbc(spark, url, table=f"{schema}.{name}", properties=properties) \
            .write.mode("overwrite").saveAsTable(target)
        copied.append((name, spark.table(target).count()))
    return spark.createDataFrame(copied, "table_name STRING, row_count BIGINT")
