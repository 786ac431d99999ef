"""Jobs over the online-retail lines: storage layout, lookups, upserts and upkeep.

The stored table is Parquet partitioned by Country and registered in the
catalog; every rewrite goes to a new folder and is recorded in the table's
history (see :mod:`tablecraft.operators.store`).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablecraft.operators import store
from tablecraft.session import shared_dir, work_dir
from tablecraft.sources.files import read_csv_inferred, read_csv_typed
from tablecraft.tables import RETAIL_SCHEMA, load

RETAIL_TABLE = "retail_by_country"
PARTITION_COLUMNS = ("Country",)
DEFAULT_CUSTOMERS = (20993, 99999999)
NEW_STOCK_CODE = "99999"


def _root(spark: SparkSession, root: str | None) -> str:
    return root or work_dir(spark, "retail")


def lookup_customer_rows(spark: SparkSession, data_dir: str,
                         customer: int = 20993) -> DataFrame:
    """Every line of one customer; the filter is pushed into the Parquet scan."""
    return load(spark, data_dir, "retail_lines").where(F.col("CustomerID") == customer)


LOOKUP_CUSTOMER_ROWS_SQL = "SELECT * FROM retail_lines WHERE CustomerID = 20993"


def retail_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, refunds, units and active customers per country and month of the invoice.

    Lines whose date does not parse form a group of their own with a NULL month.
    """
    amount = F.col("Quantity") * F.col("UnitPrice")
    month = F.trunc(F.try_to_timestamp("InvoiceDate", F.lit("M/d/yyyy H:mm")).cast("date"), "month")
    return (load(spark, data_dir, "retail_lines").groupBy("Country", month.alias("month")).agg(
        F.coalesce(F.sum(F.when(F.col("Quantity") > 0, amount)), F.lit(0.0)).alias("sales"),
        F.coalesce(F.sum(F.when(F.col("Quantity") < 0, amount)), F.lit(0.0)).alias("refunds"),
        F.sum("Quantity").alias("units"), F.countDistinct("CustomerID").alias("customers")))


RETAIL_MONTHLY_SALES_SQL = """
SELECT Country, CAST(date_trunc('month', try_strptime(InvoiceDate, '%m/%d/%Y %H:%M')) AS DATE) AS month,
       coalesce(sum(Quantity * UnitPrice) FILTER (Quantity > 0), 0) AS sales,
       coalesce(sum(Quantity * UnitPrice) FILTER (Quantity < 0), 0) AS refunds,
       CAST(sum(Quantity) AS BIGINT) AS units, count(DISTINCT CustomerID) AS customers
FROM retail_lines GROUP BY 1, 2
"""


def basket_pairs(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Pairs of products in at least ``min_share`` of all baskets, with confidence and lift.

    A basket is the set of codes that one invoice sells (``Quantity`` above 0). Both products
    of such a pair must be that frequent themselves, so rarer ones are left out before pairs
    are formed. That leaves at most ``1 / min_share`` times the mean basket's number of codes,
    however large the table, and bounds the pairs of even the longest invoice.
    """
    shared_dir(lines.sparkSession)
    sold = (lines.where("Quantity > 0 AND InvoiceNo IS NOT NULL AND StockCode IS NOT NULL")
            .select("InvoiceNo", F.col("StockCode").alias("code")).distinct().checkpoint())
    total = sold.select("InvoiceNo").distinct().count()
    is_frequent = F.col("holding") / F.lit(total) >= min_share
    frequent = sold.groupBy("code").agg(F.count(F.lit(1)).alias("holding")).where(is_frequent)
    baskets = (sold.join(frequent, "code").groupBy("InvoiceNo")
               .agg(F.array_sort(F.collect_list(F.struct("code", "holding"))).alias("codes")))
    firsts = baskets.select("codes", F.posexplode("codes").alias("at", "a"))
    pairs = firsts.select("a", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("b"))
    counted = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets"))
    return counted.where(F.col("baskets") / F.lit(total) >= min_share).select(
        F.col("a.code").alias("stock_code_a"), F.col("b.code").alias("stock_code_b"), "baskets",
        (F.col("baskets") / F.col("a.holding")).alias("confidence_ab"),
        (F.col("baskets") / F.col("b.holding")).alias("confidence_ba"),
        (F.col("baskets") / F.col("a.holding") * total / F.col("b.holding")).alias("lift"))


def retail_basket_pairs(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Products that customers buy together, and how much more often than by chance."""
    return basket_pairs(load(spark, data_dir, "retail_lines"), min_share)


RETAIL_BASKET_PAIRS_SQL = """
WITH sold AS (SELECT DISTINCT InvoiceNo, StockCode AS code FROM retail_lines
              WHERE Quantity > 0 AND InvoiceNo IS NOT NULL),
total AS (SELECT count(DISTINCT InvoiceNo) AS n FROM sold),
held AS (SELECT code, count(*) AS n FROM sold GROUP BY code),
pairs AS (SELECT a.code AS a, b.code AS b, count(*) AS n
          FROM sold a JOIN sold b ON a.InvoiceNo = b.InvoiceNo AND a.code < b.code GROUP BY ALL)
SELECT a AS stock_code_a, b AS stock_code_b, p.n AS baskets, p.n / ha.n AS confidence_ab,
       p.n / hb.n AS confidence_ba, p.n * t.n / (ha.n * hb.n) AS lift
FROM pairs p JOIN held ha ON ha.code = a JOIN held hb ON hb.code = b, total t WHERE p.n / t.n >= 0.01
"""


def store_retail(spark: SparkSession, lines: DataFrame, root: str,
                 name: str = RETAIL_TABLE, max_records_per_file: int | None = None) -> str:
    """Store retail lines partitioned by Country as table ``name``; returns the folder."""
    return store.create_table(spark, lines, name, root, PARTITION_COLUMNS,
                              max_records_per_file)


def write_retail_partitioned(spark: SparkSession, data_dir: str, root: str | None = None,
                             name: str = RETAIL_TABLE) -> DataFrame:
    """Retail lines stored with one folder per Country, read back with the declared schema."""
    path = store_retail(spark, load(spark, data_dir, "retail_lines"), _root(spark, root), name)
    return spark.read.schema(RETAIL_SCHEMA).parquet(path)


ALL_RETAIL_SQL = "SELECT * FROM retail_lines"


def register_retail_table(spark: SparkSession, data_dir: str, root: str | None = None,
                          name: str = RETAIL_TABLE) -> DataFrame:
    """Recreate the table name over the stored folder (no copy) and read through it."""
    root = _root(spark, root)
    path = store_retail(spark, load(spark, data_dir, "retail_lines"), root, name)
    return store.register_table(spark, name, path, RETAIL_SCHEMA, PARTITION_COLUMNS)


def lookup_stock_code(spark: SparkSession, data_dir: str, code: str = "22301",
                      root: str | None = None, name: str = RETAIL_TABLE) -> DataFrame:
    """Rows of the stored table whose StockCode equals ``code`` exactly."""
    store_retail(spark, load(spark, data_dir, "retail_lines"), _root(spark, root), name)
    return spark.table(name).where(F.col("StockCode") == code)


LOOKUP_STOCK_CODE_SQL = "SELECT * FROM retail_lines WHERE StockCode = '22301'"


def compact_table(spark: SparkSession, name: str, root: str,
                  rows_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite a stored table into fewer, larger files; returns it read by name."""
    store.compact(spark, name, root, rows_per_file)
    return spark.table(name)


def cluster_retail_by_stock(spark: SparkSession, data_dir: str, column: str = "StockCode",
                            root: str | None = None, name: str = RETAIL_TABLE) -> DataFrame:
    """Store the lines, then rewrite them so close ``column`` values share files."""
    root = _root(spark, root)
    store_retail(spark, load(spark, data_dir, "retail_lines"), root, name)
    store.cluster(spark, name, root, [column])
    return spark.table(name)


def cluster_retail_by_customer_invoice(spark: SparkSession, data_dir: str,
                                       root: str | None = None,
                                       name: str = RETAIL_TABLE) -> DataFrame:
    """Store the lines, then Z-order them on (CustomerID, InvoiceNo).

    Lookups on either key then skip most files, which a sort on one key
    gives only for that key.
    """
    root = _root(spark, root)
    store_retail(spark, load(spark, data_dir, "retail_lines"), root, name)
    store.cluster(spark, name, root, ["CustomerID", "InvoiceNo"])
    return spark.table(name)


def change_set(spark: SparkSession, customers: Sequence[int],
               code: str = NEW_STOCK_CODE) -> DataFrame:
    """The staged change: one row per customer with the new stock code, NULL elsewhere."""
    rows = [(None, code, None, None, None, None, int(c), None) for c in customers]
    return spark.createDataFrame(rows, RETAIL_SCHEMA)


def upsert_customers(spark: SparkSession, name: str, root: str,
                     customers: Sequence[int] = DEFAULT_CUSTOMERS,
                     changes_table: str = "retail_changes") -> dict[str, int]:
    """Stage a stock-code change for ``customers``, save it, and merge it on CustomerID."""
    staged = store.save_change_set(spark, change_set(spark, customers), changes_table, root)
    return store.upsert(spark, name, root, staged, "CustomerID", ["StockCode"])


UPSERTED_RETAIL_SQL = """
SELECT InvoiceNo, CASE WHEN CustomerID IN (20993, 99999999) THEN '99999' ELSE StockCode END
       AS StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
FROM retail_lines
UNION ALL
SELECT NULL, '99999', NULL, NULL, NULL, NULL, c, NULL FROM (VALUES (20993), (99999999)) v(c)
WHERE c NOT IN (SELECT CustomerID FROM retail_lines WHERE CustomerID IS NOT NULL)
"""


def retail_version_changes(spark: SparkSession, data_dir: str, customers: Sequence[int] = DEFAULT_CUSTOMERS,
                           root: str | None = None, name: str = RETAIL_TABLE) -> DataFrame:
    """Store the lines, upsert a stock-code change, and list every row that went or came."""
    root = _root(spark, root)
    first = store_retail(spark, load(spark, data_dir, "retail_lines"), root, name)
    upsert_customers(spark, name, root, customers)
    return store.version_changes(spark.read.schema(RETAIL_SCHEMA).parquet(first), spark.table(name),
                                 PARTITION_COLUMNS)


RETAIL_VERSION_CHANGES_SQL = f"""
SELECT CASE WHEN sum(n) > 0 THEN 'added' ELSE 'removed' END AS change, CAST(abs(sum(n)) AS BIGINT) AS copies,
       InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
FROM (SELECT *, 1 AS n FROM ({UPSERTED_RETAIL_SQL}) UNION ALL SELECT *, -1 FROM retail_lines)
GROUP BY InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
HAVING sum(n) <> 0
"""


def correct_invoices(spark: SparkSession, lines: DataFrame, batch: DataFrame, root: str | None = None,
                     name: str = RETAIL_TABLE) -> DataFrame:
    """Store ``lines`` by Country and replace every invoice that ``batch`` sends again.

    An invoice is a (Country, InvoiceNo) pair and is replaced as a whole. Only countries in
    the batch are rewritten. Returns the table after the merge, read by name.
    """
    root = _root(spark, root)
    store_retail(spark, lines, root, name)
    saved = store.save_change_set(spark, batch, f"{name}_corrections", root)
    store.replace_groups(spark, name, root, saved, [*PARTITION_COLUMNS, "InvoiceNo"])
    return spark.table(name)


def retail_upsert_by_customer(spark: SparkSession, csv_path: str,
                              customers: Sequence[int] = DEFAULT_CUSTOMERS,
                              root: str | None = None, name: str = "retail") -> DataFrame:
    """Load retail CSV as table ``name`` and upsert a stock-code change on CustomerID."""
    root = _root(spark, root)
    store.create_table(spark, read_csv_typed(spark, csv_path, RETAIL_SCHEMA), name, root)
    upsert_customers(spark, name, root, customers)
    return spark.table(name)


def obsolete_files_report(spark: SparkSession, data_dir: str, retention_hours: float = 168.0,
                          delete: bool = False, root: str | None = None,
                          name: str = RETAIL_TABLE) -> DataFrame:
    """Store, compact and cluster the lines, then list superseded files past retention."""
    root = _root(spark, root)
    store_retail(spark, load(spark, data_dir, "retail_lines"), root, name)
    store.compact(spark, name, root)
    store.cluster(spark, name, root, ["StockCode"])
    return store.obsolete_files(spark, name, root, retention_hours, delete)


def table_history(spark: SparkSession, data_dir: str, root: str | None = None,
                  name: str = RETAIL_TABLE) -> DataFrame:
    """History of write, upsert (default customers) and compaction on the stored lines."""
    root = _root(spark, root)
    store_retail(spark, load(spark, data_dir, "retail_lines"), root, name)
    upsert_customers(spark, name, root)
    store.compact(spark, name, root)
    return store.table_history(spark, root, name).select(
        "version", "operation", "rows_written", "rows_inserted", "rows_updated", "run_time")


def layout_report(spark: SparkSession, data_dir: str, root: str | None = None,
                  name: str = RETAIL_TABLE) -> DataFrame:
    """Files, bytes and rows per Country folder of the stored lines."""
    store_retail(spark, load(spark, data_dir, "retail_lines"), _root(spark, root), name)
    return store.layout_report(spark.table(name), PARTITION_COLUMNS)


LAYOUT_ROWS_SQL = "SELECT Country, count(*) AS rows FROM retail_lines GROUP BY Country"


@dataclass
class LayoutJobResult:
    """Everything the whole retail layout job produces."""
    lookup_before: DataFrame
    lookup_after: DataFrame
    files_before: int
    files_after: int
    obsolete: DataFrame
    history: DataFrame


def retail_layout_job(spark: SparkSession, csv_path: str, code: str = "22301",
                      root: str | None = None, name: str = RETAIL_TABLE,
                      retention_hours: float = 168.0, delete: bool = False) -> LayoutJobResult:
    """Load CSV, store by Country, look up, compact and cluster, look up again, upkeep.

    ``files_before`` and ``files_after`` count the files whose StockCode range
    includes ``code``: the files a lookup cannot skip.
    """
    root = _root(spark, root)
    typed = read_csv_inferred(spark, csv_path)
    lines = typed.select(*[F.col(f.name).cast(f.dataType)
                           for f in StructType.fromDDL(RETAIL_SCHEMA).fields])
    store_retail(spark, lines, root, name)
    before = spark.table(name).where(F.col("StockCode") == code)
    files_before = store.files_covering(spark.table(name), "StockCode", code)
    store.compact(spark, name, root)
    store.cluster(spark, name, root, ["StockCode"])
    files_after = store.files_covering(spark.table(name), "StockCode", code)
    after = spark.table(name).where(F.col("StockCode") == code)
    return LayoutJobResult(before.checkpoint(), after, files_before, files_after,
                           store.obsolete_files(spark, name, root, retention_hours, delete),
                           store.table_history(spark, root, name))
