"""Event-time window counts, for batch and streaming frames alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def window_counts(df: DataFrame, key: str, time_col: str, size: str = "1 hour") -> DataFrame:
    """Rows per key and tumbling window: (key, window_start, window_end, count).

    Windows are [start, end); an event exactly on a boundary opens the next
    window. Windows without events are absent, rows with no time are left
    out and a NULL key is a group of its own. The grouping has a partial
    aggregate, so a hot key or hour is counted inside each task first.
    """
    return (df.where(F.col(time_col).isNotNull())
            .groupBy(F.col(key), F.window(F.col(time_col), size).alias("w"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select(key, F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "count"))


def reaggregate(counts: DataFrame, key: str, count_col: str = "count",
                total_name: str = "total_count") -> DataFrame:
    """Totals per key from already-aggregated counts."""
    return counts.groupBy(key).agg(F.sum(count_col).alias(total_name))


# SQL of the hourly report over a view of window counts; the view name is
# filled in at run time. The window's end labels the row, and rows are sorted
# on the end itself because the label has no year.
REPORT_SQL = """
SELECT {key}, {label} AS time, count
FROM {view}
ORDER BY window_end ASC, {key} ASC NULLS FIRST
"""


def labelled_report(spark, counts: DataFrame, key: str, view: str) -> DataFrame:
    """Names the window counts as a view and queries it in SQL, labelling windows."""
    counts.createOrReplaceTempView(view)
    return spark.sql(REPORT_SQL.format(key=key, label=LABEL_SQL, view=view))


# The SQL form of :func:`tablecraft.functions.dates.window_label`.
LABEL_SQL = ("date_format(timestampadd(MICROSECOND, unix_micros(window_end), "
             "TIMESTAMP_NTZ '1970-01-01 00:00:00'), 'MMM-dd HH:mm')")
