"""A small film database in the session catalog: loading and emptying it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecraft.operators.catalog import empty_tables, load_database
from tablecraft.session import work_dir
from tablecraft.sources.files import read_csv_inferred

DATABASE = "film_lab"


def load_catalog_database(spark: SparkSession, people_csv: str, credits_csv: str,
                          database: str = DATABASE, location: str | None = None) -> DataFrame:
    """Create the database if missing, load people and credits CSV as managed tables.

    People become ``names`` and credits ``actors``. The database's folder is
    ``location`` (default: a fresh folder under the shared folder) so that
    its managed tables never land on files of an earlier run.
    """
    where = location or work_dir(spark, database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{where}'")
    return load_database(spark, database, {
        "names": read_csv_inferred(spark, people_csv),
        "actors": read_csv_inferred(spark, credits_csv),
    })


def empty_database_tables(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """Empty every managed table of the database; views and external tables stay."""
    return empty_tables(spark, database)
