"""Jobs over the people table (and people joined with credits)."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablecraft.functions.dates import (age_years, as_of_utc, lower_camel, normalize_dates,
                                        parse_date_strict, stamp_run_time)
from tablecraft.functions.text import convert_units, first_word
from tablecraft.operators.quality import parse_coverage
from tablecraft.operators.summaries import frequency, top_k
from tablecraft.tables import load

# DuckDB's form of the strict date parsing: the whole text must have the
# format's shape and be a real calendar date.
_DMY = ("CASE WHEN regexp_full_match({c}, '\\d{{2}}\\.\\d{{2}}\\.\\d{{4}}') "
        "THEN CAST(try_strptime({c}, '%d.%m.%Y') AS DATE) END")
_YMD = ("CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
        "THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END")


def _either_date_sql(c: str) -> str:
    return f"coalesce({_DMY.format(c=c)}, {_YMD.format(c=c)})"


def first_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many people share each first word of their name, largest first."""
    people = load(spark, data_dir, "people")
    return frequency(people, first_word("name"), "first_word")


FIRST_NAME_COUNTS_SQL = """
SELECT split_part(name, ' ', 1) AS first_word, count(*) AS count
FROM people WHERE name IS NOT NULL
GROUP BY 1 ORDER BY count DESC, first_word
"""


def most_common_first_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first word shared by the most people; ties go to the smallest word."""
    people = load(spark, data_dir, "people")
    return top_k(frequency(people, first_word("name"), "first_word", sort=False),
                 "first_word", 1)


MOST_COMMON_FIRST_NAME_SQL = FIRST_NAME_COUNTS_SQL + " LIMIT 1"


def birth_death_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birth and death dates parsed from either text format, one row per person.

    Both sides come from the same row of a table keyed by imdb_name_id, so
    the join of the birth side with the death side on that key is the
    identity; it is done as one projection and costs no shuffle.
    """
    people = load(spark, data_dir, "people")
    return people.select(
        "imdb_name_id", "date_of_birth", normalize_dates("date_of_birth").alias("birth_date"),
        "date_of_death", normalize_dates("date_of_death").alias("death_date"))


BIRTH_DEATH_DATES_SQL = f"""
SELECT imdb_name_id, date_of_birth, {_either_date_sql('date_of_birth')} AS birth_date,
       date_of_death, {_either_date_sql('date_of_death')} AS death_date
FROM people
"""


def date_parse_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many death dates parse strictly as dd.MM.yyyy, against all rows."""
    people = load(spark, data_dir, "people")
    parsed = parse_date_strict("date_of_death", "dd.MM.yyyy", r"^\d{2}\.\d{2}\.\d{4}$")
    return parse_coverage(people, parsed)


DATE_PARSE_COVERAGE_SQL = f"""
SELECT count({_DMY.format(c='date_of_death')}) AS parsed, count(*) AS total FROM people
"""


def people_clean(spark: SparkSession, data_dir: str,
                 as_of: dt.datetime | None = None) -> DataFrame:
    """People with run time, height in feet and age; camelCase names; sorted by name.

    ``as_of`` is one instant for every row (default: now). Age counts whole
    365-day years from the parsed birth date to the UTC date of ``as_of``.
    """
    when = as_of_utc(as_of)
    people = load(spark, data_dir, "people").drop("bio", "death_details")
    stamped = people.withColumns({
        **stamp_run_time(when),
        "heightFeet": convert_units("height", 30.48),
        "age": age_years(normalize_dates("date_of_birth"), when.date()),
    })
    renamed = stamped.withColumnsRenamed({c: lower_camel(c) for c in people.columns})
    return renamed.orderBy(F.asc_nulls_first("name"))


def people_clean_sql(as_of: dt.datetime) -> str:
    """DuckDB form of :func:`people_clean` for one fixed run time."""
    when = as_of_utc(as_of)
    cols = ["imdb_name_id", "name", "birth_name", "height", "birth_details", "date_of_birth",
            "place_of_birth", "date_of_death", "place_of_death", "reason_of_death",
            "spouses_string", "spouses", "divorces", "spouses_with_children", "children"]
    renamed = ", ".join(f'{c} AS "{lower_camel(c)}"' for c in cols)
    return f"""
SELECT {renamed}, CAST({int(when.timestamp())} AS BIGINT) AS epoch,
       '{when.strftime('%Y-%m-%d %H:%M:%S')}' AS "runTime",
       height / 30.48 AS "heightFeet",
       CAST(floor(datediff('day', {_either_date_sql('date_of_birth')},
                           DATE '{when.date().isoformat()}') / 365) AS INTEGER) AS age
FROM people ORDER BY name NULLS FIRST
"""


def people_udf_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-cased bio and height as DOUBLE then INT, with built-in functions.

    These columns were once user functions; the built-ins compute the same
    inside generated code. :func:`upper_udf` keeps the user-function form.
    """
    people = load(spark, data_dir, "people")
    height_double = F.col("height").try_cast("double")
    return people.select(
        "imdb_name_id", F.upper("bio").alias("bio_upper"),
        height_double.alias("height_double"),
        height_double.try_cast("int").alias("height_int"))


PEOPLE_UDF_COLUMNS_SQL = """
SELECT imdb_name_id, upper(bio) AS bio_upper, CAST(height AS DOUBLE) AS height_double,
       CAST(trunc(CAST(height AS DOUBLE)) AS INTEGER) AS height_int
FROM people
"""


@F.pandas_udf(StringType())
def upper_udf(texts: pd.Series) -> pd.Series:
    """Upper-cases text as a vectorised user function; NULL stays NULL."""
    return texts.str.upper()


def credits_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct credits per person and category, for people in the people table.

    Credits are counted before the join, so the join sees one row per
    (person, category) instead of one per credit, and a prolific person
    cannot skew it; the partial aggregate also absorbs a hot person.
    """
    credits = load(spark, data_dir, "credits")
    people = load(spark, data_dir, "people").select("imdb_name_id", "name")
    counted = (credits.groupBy("imdb_name_id", "category")
               .agg(F.count_distinct("imdb_title_id", "ordering").alias("credits")))
    return (counted.join(people, on="imdb_name_id", how="inner")
            .select("imdb_name_id", "name", "category", "credits"))


CREDITS_PER_PERSON_SQL = """
SELECT c.imdb_name_id, p.name, c.category, count(*) AS credits
FROM (SELECT DISTINCT imdb_title_id, ordering, imdb_name_id, category FROM credits) c
JOIN people p ON p.imdb_name_id = c.imdb_name_id
GROUP BY c.imdb_name_id, p.name, c.category
"""
