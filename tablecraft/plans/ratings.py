"""Jobs over the ratings table: per-row vote statistics and list folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.arrays import (array_average, array_last, array_length,
                                         array_reverse, array_sum, non_null_list, row_mean,
                                         row_median)
from tablecraft.operators.summaries import compare_averages
from tablecraft.tables import load

# The ten vote-count columns sit at these zero-based positions (votes_10 .. votes_1).
VOTE_COLUMNS = slice(5, 15)

_VOTES_SQL = ("list_filter([votes_10, votes_9, votes_8, votes_7, votes_6, votes_5, "
              "votes_4, votes_3, votes_2, votes_1], lambda x: x IS NOT NULL)")


def vote_columns(df: DataFrame) -> list[str]:
    return df.columns[VOTE_COLUMNS]


def ratings_vote_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median of each row's vote counts, and their gaps to the weighted vote."""
    ratings = load(spark, data_dir, "ratings")
    votes = vote_columns(ratings)
    stats = ratings.select("imdb_title_id", "weighted_average_vote",
                           row_mean(votes).alias("votes_mean"),
                           row_median(votes).alias("votes_median"))
    return stats.withColumns({
        "mean_gap": F.col("votes_mean") - F.col("weighted_average_vote"),
        "median_gap": F.col("votes_median") - F.col("weighted_average_vote"),
    })


RATINGS_VOTE_STATS_SQL = f"""
SELECT imdb_title_id, weighted_average_vote, votes_mean, votes_median,
       votes_mean - weighted_average_vote AS mean_gap,
       votes_median - weighted_average_vote AS median_gap
FROM (SELECT imdb_title_id, weighted_average_vote,
             CAST(list_avg({_VOTES_SQL}) AS DOUBLE) AS votes_mean,
             CAST(list_aggregate({_VOTES_SQL}, 'median') AS DOUBLE) AS votes_median
      FROM ratings)
"""


def ratings_gender_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether female or male voters rate higher on average, over all ratings."""
    ratings = load(spark, data_dir, "ratings")
    return compare_averages(ratings, "females_allages_avg_vote", "males_allages_avg_vote",
                            "female", "male", "female_votes_avg", "male_votes_avg")


RATINGS_GENDER_COMPARE_SQL = """
SELECT f AS female_votes_avg, m AS male_votes_avg,
       CASE WHEN f > m THEN 'female' WHEN m > f THEN 'male' ELSE 'equal' END AS higher
FROM (SELECT avg(females_allages_avg_vote) AS f, avg(males_allages_avg_vote) AS m
      FROM ratings)
"""


def ratings_cast_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted average vote truncated toward zero to a 64-bit integer."""
    ratings = load(spark, data_dir, "ratings")
    return ratings.select("imdb_title_id", "total_votes",
                          F.col("weighted_average_vote").try_cast("bigint")
                          .alias("weighted_avg_vote_long"))


RATINGS_CAST_LONG_SQL = """
SELECT imdb_title_id, total_votes,
       CAST(trunc(weighted_average_vote) AS BIGINT) AS weighted_avg_vote_long
FROM ratings
"""


def vote_list_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folds over each row's list of non-NULL vote counts."""
    ratings = load(spark, data_dir, "ratings")
    listed = ratings.select("imdb_title_id",
                            non_null_list(vote_columns(ratings)).alias("votes"))
    return listed.select(
        "imdb_title_id",
        array_sum("votes").alias("list_sum"),
        array_length("votes").alias("list_length"),
        array_last("votes").alias("list_last"),
        array_average("votes").alias("list_average"),
        array_reverse("votes").alias("list_reversed"))


VOTE_LIST_FOLDS_SQL = f"""
SELECT imdb_title_id, CAST(coalesce(list_sum(v), 0) AS BIGINT) AS list_sum,
       CAST(len(v) AS INTEGER) AS list_length, v[-1] AS list_last,
       CAST(list_avg(v) AS DOUBLE) AS list_average, list_reverse(v) AS list_reversed
FROM (SELECT imdb_title_id, {_VOTES_SQL} AS v FROM ratings)
"""
