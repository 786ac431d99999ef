"""Jobs over the sales database tables: order headers and products."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.catalog import copy_exported_schema
from tablecraft.operators.quality import drop_null_rows, fill_nulls, row_null_counts
from tablecraft.operators.summaries import group_agg_spec, group_count, safe_corr
from tablecraft.tables import column_names, load

PRODUCT_GROUP = ("ProductModelID", "Color", "ProductCategoryID")

# The default column-to-aggregate map of the product group summary.
DEFAULT_AGG_SPEC = {"ListPrice": "max", "StandardCost": "avg", "Weight": "sum",
                    "ProductID": "count"}


def null_counts_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL columns in each row of the products and order header tables."""
    products = load(spark, data_dir, "products")
    orders = load(spark, data_dir, "order_headers")
    return (row_null_counts(products, "ProductID", "products")
            .unionByName(row_null_counts(orders, "SalesOrderID", "order_headers")))


def _row_nulls_sql(table: str, key: str) -> str:
    nulls = " + ".join(f'CAST("{c}" IS NULL AS INTEGER)' for c in column_names(table))
    return f"SELECT '{table}' AS table_name, {key} AS row_id, {nulls} AS null_count FROM {table}"


NULL_COUNTS_PER_ROW_SQL = (_row_nulls_sql("products", "ProductID") + "\nUNION ALL\n"
                           + _row_nulls_sql("order_headers", "SalesOrderID"))


def fill_nulls_products(spark: SparkSession, data_dir: str, value: object = "999",
                        per_column: Mapping[str, object] | None = None) -> DataFrame:
    """Products with NULLs replaced by ``value`` in the columns of its type."""
    return fill_nulls(load(spark, data_dir, "products"), value, per_column=per_column)


FILL_NULLS_SQL = """
SELECT ProductID, coalesce(Name, '999') AS Name, coalesce(ProductNumber, '999') AS ProductNumber,
       coalesce(Color, '999') AS Color, StandardCost, ListPrice, coalesce(Size, '999') AS Size,
       Weight, ProductCategoryID, ProductModelID, SellStartDate, SellEndDate,
       DiscontinuedDate, ModifiedDate
FROM products
"""


def drop_null_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order headers with no NULL (or NaN) in any column."""
    return drop_null_rows(load(spark, data_dir, "order_headers"))


DROP_NULL_ROWS_SQL = ("SELECT * FROM order_headers WHERE "
                      + " AND ".join(f"{c} IS NOT NULL" for c in column_names("order_headers")))


def order_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread, centre and range of tax and freight amounts, in one pass."""
    orders = load(spark, data_dir, "order_headers")
    return orders.agg(
        F.stddev_samp("TaxAmt").alias("std_TaxAmt"),
        F.avg("TaxAmt").alias("mean_TaxAmt"),
        F.sum_distinct("TaxAmt").alias("sum_distinct_TaxAmt"),
        F.min("Freight").alias("min_Freight"),
        F.max("Freight").alias("max_Freight"),
        safe_corr("TaxAmt", "Freight").alias("corr_TaxAmt_Freight"))


ORDER_AMOUNT_STATS_SQL = """
SELECT CAST(stddev_samp(TaxAmt) AS DOUBLE) AS std_TaxAmt, avg(TaxAmt) AS mean_TaxAmt,
       sum(DISTINCT TaxAmt) AS sum_distinct_TaxAmt, min(Freight) AS min_Freight,
       max(Freight) AS max_Freight,
       CASE WHEN stddev_samp(CASE WHEN Freight IS NOT NULL THEN TaxAmt END) > 0
             AND stddev_samp(CASE WHEN TaxAmt IS NOT NULL THEN Freight END) > 0
            THEN corr(CAST(TaxAmt AS DOUBLE), CAST(Freight AS DOUBLE)) END
           AS corr_TaxAmt_Freight
FROM order_headers
"""


def product_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per (model, colour, category); NULL is a value of its own."""
    return group_count(load(spark, data_dir, "products"), PRODUCT_GROUP)


PRODUCT_GROUP_COUNTS_SQL = """
SELECT ProductModelID, Color, ProductCategoryID, count(*) AS count
FROM products GROUP BY ProductModelID, Color, ProductCategoryID
"""


def product_group_agg_spec(spark: SparkSession, data_dir: str,
                           spec: Mapping[str, str] | None = None) -> DataFrame:
    """Aggregates per product group from a column-to-function map."""
    return group_agg_spec(load(spark, data_dir, "products"), PRODUCT_GROUP,
                          spec or DEFAULT_AGG_SPEC)


PRODUCT_GROUP_AGG_SPEC_SQL = """
SELECT ProductModelID, Color, ProductCategoryID, max(ListPrice) AS max_ListPrice,
       avg(StandardCost) AS avg_StandardCost, sum(Weight) AS sum_Weight,
       count(ProductID) AS count_ProductID
FROM products GROUP BY ProductModelID, Color, ProductCategoryID
"""


def copy_source_schema_files(spark: SparkSession, export_dir: str, schema: str = "SalesLT",
                             database: str | None = None) -> DataFrame:
    """Copy every table exported for one schema into a database named after it.

    Returns the columns of the copies with their types, rows and NULLs.
    """
    return copy_exported_schema(spark, export_dir, schema, database or schema)
