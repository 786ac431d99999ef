"""The project's tables: where they live and the schemas their files declare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Every table is one Parquet file named after the table inside a data folder.
TABLE_NAMES = (
    "people", "films", "credits", "ratings", "page_views", "retail_lines",
    "device_actions", "actions", "post_messages", "path_links", "order_headers",
    "products",
)

# Declared schemas, used wherever text files are read back.
CREDITS_SCHEMA = ("imdb_title_id STRING, ordering INT, imdb_name_id STRING, "
                  "category STRING, job STRING, characters STRING")
PEOPLE_SCHEMA = (
    "imdb_name_id STRING, name STRING, birth_name STRING, height INT, bio STRING, "
    "birth_details STRING, date_of_birth STRING, place_of_birth STRING, "
    "death_details STRING, date_of_death STRING, place_of_death STRING, "
    "reason_of_death STRING, spouses_string STRING, spouses INT, divorces INT, "
    "spouses_with_children INT, children INT")
PAGE_VIEWS_SCHEMA = "timestamp STRING, site STRING, requests INT"
RETAIL_SCHEMA = ("InvoiceNo BIGINT, StockCode STRING, Description STRING, Quantity INT, "
                 "InvoiceDate STRING, UnitPrice DOUBLE, CustomerID BIGINT, Country STRING")
ACTIONS_SCHEMA = "time TIMESTAMP, action STRING"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table; filters and projections applied later reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


# Column lists of the project's tables, as their Parquet files declare them.
TABLE_SCHEMAS = {
    "people": PEOPLE_SCHEMA,
    "films": ("imdb_title_id STRING, title STRING, original_title STRING, year INT, "
              "date_published STRING, genre STRING, duration INT, country STRING, "
              "language STRING, director STRING, description STRING, avg_vote DOUBLE, "
              "votes INT, budget STRING, usa_gross_income STRING"),
    "credits": CREDITS_SCHEMA,
    "ratings": ("imdb_title_id STRING, weighted_average_vote DOUBLE, total_votes INT, "
                "mean_vote DOUBLE, median_vote DOUBLE, votes_10 INT, votes_9 INT, "
                "votes_8 INT, votes_7 INT, votes_6 INT, votes_5 INT, votes_4 INT, "
                "votes_3 INT, votes_2 INT, votes_1 INT, allgenders_0age_avg_vote DOUBLE, "
                "allgenders_0age_votes INT, males_allages_avg_vote DOUBLE, "
                "males_allages_votes INT, females_allages_avg_vote DOUBLE, "
                "females_allages_votes INT, us_voters_rating DOUBLE, us_voters_votes INT, "
                "non_us_voters_rating DOUBLE, non_us_voters_votes INT"),
    "page_views": PAGE_VIEWS_SCHEMA,
    "retail_lines": RETAIL_SCHEMA,
    "device_actions": "action STRING, time BIGINT, date DATE, deviceId BIGINT",
    "actions": "time TIMESTAMP, action STRING, file_no INT",
    "post_messages": ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
                      "timestamp TIMESTAMP, timestampType INT"),
    "path_links": (
        "FID STRING, identifier BIGINT, CaptureID BIGINT, changeType_source STRING, "
        "attribute1 STRING, Geometry STRING, CaptureDate STRING, pathLinkInfo STRUCT<"
        "sourceFID: STRING, formOfWay: STRING, pathName: STRING, alternateName: STRING, "
        "captureSpecification: STRING, heightingMethod: STRING, surfaceType: STRING, "
        "cycleFacility: STRING, matchStatus: STRING, startGradeSeparation: BIGINT, "
        "endGradeSeparation: BIGINT, elevationGain: STRUCT<elevationInDirection: BIGINT, "
        "elevationAgainstDirection: DOUBLE>, startNode: STRING, endNode: STRING, "
        "fictitious: BOOLEAN, formsPartOfPath: STRING, formsPartOfStreet: ARRAY<STRING>>"),
    "order_headers": (
        "SalesOrderID BIGINT, RevisionNumber INT, OrderDate TIMESTAMP, DueDate TIMESTAMP, "
        "ShipDate TIMESTAMP, Status INT, OnlineOrderFlag BOOLEAN, SalesOrderNumber STRING, "
        "PurchaseOrderNumber STRING, AccountNumber STRING, CustomerID BIGINT, "
        "ShipMethod STRING, SubTotal DECIMAL(19,4), TaxAmt DECIMAL(19,4), "
        "Freight DECIMAL(19,4), TotalDue DECIMAL(19,4), Comment STRING, "
        "ModifiedDate TIMESTAMP"),
    "products": (
        "ProductID BIGINT, Name STRING, ProductNumber STRING, Color STRING, "
        "StandardCost DECIMAL(19,4), ListPrice DECIMAL(19,4), Size STRING, "
        "Weight DECIMAL(8,2), ProductCategoryID BIGINT, ProductModelID BIGINT, "
        "SellStartDate TIMESTAMP, SellEndDate TIMESTAMP, DiscontinuedDate TIMESTAMP, "
        "ModifiedDate TIMESTAMP"),
}


def table_columns(table: str) -> list[tuple[str, str]]:
    """Name and type of each top-level column of a project table, in file order."""
    columns, depth, token = [], 0, ""
    for ch in TABLE_SCHEMAS[table] + ",":
        depth += {"<": 1, "(": 1, ">": -1, ")": -1}.get(ch, 0)
        if ch == "," and depth == 0:
            name, kind = token.strip().split(" ", 1)
            columns.append((name, kind))
            token = ""
        else:
            token += ch
    return columns


def column_names(table: str) -> list[str]:
    """Top-level column names of a project table, in file order."""
    return [name for name, _ in table_columns(table)]
