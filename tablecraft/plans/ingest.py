"""Ingest jobs for the film catalogue's text files: CSV, JSON lines, JSON arrays.

Each job takes the paths of files already on storage and returns the rows as
read; those that convert formats also write their copies.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tablecraft.functions.json import json_text_to_rows
from tablecraft.session import work_dir
from tablecraft.sources import files
from tablecraft.tables import CREDITS_SCHEMA, PEOPLE_SCHEMA


def credits_csv_to_formats(spark: SparkSession, csv_path: str, out_dir: str | None = None,
                           overwrite: bool = False) -> DataFrame:
    """Read credits CSV with its declared schema; store JSON-lines and Parquet copies.

    Returns the rows read back from the Parquet copy. The JSON copy is under
    ``<out_dir>/json`` and reads back equal with the same schema.
    """
    out = out_dir or work_dir(spark, "credits_formats")
    credits = files.read_csv_typed(spark, csv_path, CREDITS_SCHEMA)
    files.write_json(credits, f"{out}/json", overwrite)
    # The Parquet copy is written from the JSON copy, so the CSV is parsed once.
    json_copy = files.read_json_typed(spark, f"{out}/json", CREDITS_SCHEMA)
    files.write_columnar(json_copy, f"{out}/parquet", overwrite)
    return spark.read.parquet(f"{out}/parquet")


def read_people_csv_inferred(spark: SparkSession, csv_path: str) -> DataFrame:
    """The people CSV with header and inferred column types."""
    return files.read_csv_inferred(spark, csv_path)


def read_people_if_exists(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The union of typed reads of several people CSV paths; missing paths give no rows."""
    return reduce(DataFrame.unionByName,
                  [files.read_if_exists(spark, p, PEOPLE_SCHEMA) for p in paths])


def credits_json_array_to_rows(spark: SparkSession, texts: DataFrame,
                               text_col: str = "credits_json") -> DataFrame:
    """One credit row per element of each JSON-array text, under the credits schema."""
    return json_text_to_rows(texts, text_col, CREDITS_SCHEMA)


def credits_json_array_inferred(spark: SparkSession, texts: DataFrame,
                                text_col: str = "credits_json") -> DataFrame:
    """One credit row per element of each JSON-array text, with columns found in the texts."""
    return json_text_to_rows(texts, text_col)


def read_credits_permissive(spark: SparkSession, path: str) -> DataFrame:
    """Credit JSON lines, all kept; malformed ones carry their text in _corrupt_record."""
    return files.read_permissive(spark, path, CREDITS_SCHEMA)


def read_credits_drop_malformed(spark: SparkSession, path: str) -> DataFrame:
    """Credit JSON lines without the malformed ones."""
    return files.read_drop_malformed(spark, path, CREDITS_SCHEMA)


def read_credits_fail_fast(spark: SparkSession, path: str) -> DataFrame:
    """Credit JSON lines; a malformed one fails the read."""
    return files.read_fail_fast(spark, path, CREDITS_SCHEMA)


def quarantine_bad_credits(spark: SparkSession, path: str,
                           out_dir: str | None = None) -> tuple[DataFrame, str]:
    """Good credit rows, with every malformed line written once to a quarantine folder."""
    return files.read_quarantine(spark, path, CREDITS_SCHEMA,
                                 out_dir or work_dir(spark, "credits_quarantine"))


def read_credits_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Credit JSON lines with the schema inferred from the values."""
    return files.read_json_inferred(spark, path)
