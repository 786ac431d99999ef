"""Jobs over social-post messages as a message broker delivers them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecraft.functions.json import decode_posts
from tablecraft.streaming.jobs import tag_counts, top_tags
from tablecraft.tables import load


def decode_post_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered message parsed into flat, typed post columns."""
    return decode_posts(load(spark, data_dir, "post_messages"))


# DuckDB form: a value that is not JSON gives NULLs, as does a field of the wrong type.
_POST = "CASE WHEN json_valid(decode(value)) THEN decode(value) END"


def _field(path: str, sql_type: str) -> str:
    text = f"json_extract({_POST}, '{path}')"
    if sql_type == "VARCHAR":
        return (f"CASE WHEN json_type({text}) = 'VARCHAR' "
                f"THEN json_extract_string({_POST}, '{path}') END")
    return (f"CASE WHEN json_type({text}) IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string({_POST}, '{path}') AS {sql_type}) END")


DECODE_POST_MESSAGES_SQL = f"""
SELECT make_timestamp(CAST({_field('$.createdAt', 'BIGINT')} AS BIGINT) * 1000) AS time,
       CAST(json_extract({_POST}, '$.hashTags') AS VARCHAR[]) AS hashTags,
       {_field('$.text', 'VARCHAR')} AS text,
       {_field('$.userScreenName', 'VARCHAR')} AS userScreenName,
       {_field('$.id', 'BIGINT')} AS id,
       {_field('$.retweetCount', 'INTEGER')} AS retweetCount,
       {_field('$.lang', 'VARCHAR')} AS lang,
       {_field('$.favoriteCount', 'INTEGER')} AS favoriteCount,
       {_field('$.user', 'VARCHAR')} AS "user",
       {_field('$.place.coordinates', 'VARCHAR')} AS coordinates,
       {_field('$.place.name', 'VARCHAR')} AS name,
       {_field('$.place.placeType', 'VARCHAR')} AS placeType,
       {_field('$.place.fullName', 'VARCHAR')} AS fullName,
       {_field('$.place.countryCode', 'VARCHAR')} AS countryCode
FROM post_messages
"""


# Copies of a post are equal, so distinct rows are distinct posts.
POSTS_ONCE_SQL = f"SELECT DISTINCT * FROM ({DECODE_POST_MESSAGES_SQL}) WHERE id IS NOT NULL"


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each hashtag, ignoring case, over every delivered message."""
    return tag_counts(decode_post_messages(spark, data_dir))


HASHTAG_COUNTS_SQL = f"""
SELECT lower(tag) AS hashTag, count(*) AS count
FROM (SELECT unnest(CAST(json_extract({_POST}, '$.hashTags') AS VARCHAR[])) AS tag
      FROM post_messages)
WHERE tag IS NOT NULL GROUP BY 1
"""


def top_hashtags(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """The ``k`` most frequent hashtags, ties by tag."""
    return top_tags(decode_post_messages(spark, data_dir), k)


TOP_HASHTAGS_SQL = HASHTAG_COUNTS_SQL + " ORDER BY count DESC, hashTag LIMIT 30"
