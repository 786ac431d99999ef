"""Jobs over the action event feed: hourly counts, totals and the hourly report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecraft.operators.windows import labelled_report, reaggregate, window_counts
from tablecraft.session import unique_name
from tablecraft.sources.files import read_json_typed
from tablecraft.tables import ACTIONS_SCHEMA, load


def hourly_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions per type and UTC hour, for hours holding at least one event."""
    return window_counts(load(spark, data_dir, "actions"), "action", "time")


# Hour windows computed from epoch seconds, so the session's zone cannot move them.
_HOUR = "to_timestamp(floor(epoch(time) / 3600) * 3600)"

HOURLY_ACTION_COUNTS_SQL = f"""
SELECT action, {_HOUR} AS window_start, {_HOUR} + INTERVAL 1 HOUR AS window_end,
       count(*) AS count
FROM actions WHERE time IS NOT NULL GROUP BY action, {_HOUR}
"""


def action_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per action type, re-aggregated from the hourly counts."""
    return reaggregate(hourly_action_counts(spark, data_dir), "action")


ACTION_TOTALS_SQL = """
SELECT action, count(*) AS total_count FROM actions WHERE time IS NOT NULL GROUP BY action
"""


def hourly_action_report(spark: SparkSession, data_dir: str,
                         view: str | None = None) -> DataFrame:
    """Hourly counts per action labelled 'MMM-dd HH:mm' by window end, in time order.

    The counts are named as a view and the report is a SQL query over it.
    """
    counts = hourly_action_counts(spark, data_dir)
    return labelled_report(spark, counts, "action", view or unique_name("action_counts"))


HOURLY_ACTION_REPORT_SQL = f"""
SELECT action, strftime(timezone('UTC', window_end), '%b-%d %H:%M') AS time, count
FROM (SELECT action, {_HOUR} + INTERVAL 1 HOUR AS window_end, count(*) AS count
      FROM actions WHERE time IS NOT NULL GROUP BY action, {_HOUR})
ORDER BY window_end, action NULLS FIRST
"""


def read_actions_json_typed(spark: SparkSession, folder: str) -> DataFrame:
    """The action event files (JSON lines) read against the declared schema."""
    return read_json_typed(spark, folder, ACTIONS_SCHEMA)


READ_ACTIONS_JSON_TYPED_SQL = "SELECT time, action FROM actions"
