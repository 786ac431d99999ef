"""Jobs over device actions: staging a change set, upserting it, and time spent open."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.operators import store
from tablecraft.session import work_dir
from tablecraft.tables import load

DEVICE_TABLE = "devices"
CHANGES_TABLE = "device_changes"
DAY = 86_400


def staged_changes(devices: DataFrame, day: dt.date, device: int,
                   action: str = "Close") -> DataFrame:
    """Rows of one device on one day with the new action, each distinct row once.

    The filter reaches the scan; the distinct runs on the few rows left.
    """
    return (devices.where((F.col("date") == F.lit(day)) & (F.col("deviceId") == device))
            .withColumn("action", F.lit(action)).distinct())


def stage_device_changes(spark: SparkSession, data_dir: str,
                         day: dt.date = dt.date(2018, 6, 1), device: int = 485,
                         table: str = CHANGES_TABLE, root: str | None = None) -> DataFrame:
    """Build the device change set and save it as a table."""
    changes = staged_changes(load(spark, data_dir, "device_actions"), day, device)
    return store.save_change_set(spark, changes, table, root or work_dir(spark, "devices"))


STAGE_DEVICE_CHANGES_SQL = """
SELECT DISTINCT 'Close' AS action, time, date, deviceId FROM device_actions
WHERE date = DATE '2018-06-01' AND deviceId = 485
"""


def device_close_upsert(spark: SparkSession, data_dir: str, root: str | None = None,
                        name: str = DEVICE_TABLE) -> DataFrame:
    """Store the device table, stage the change set and merge it on deviceId alone.

    Every row of a staged device takes the staged action; time, date and
    deviceId stay.
    """
    root = root or work_dir(spark, "devices")
    store.create_table(spark, load(spark, data_dir, "device_actions"), name, root)
    staged = stage_device_changes(spark, data_dir, root=root)
    store.upsert(spark, name, root, staged, "deviceId", ["action"])
    return spark.table(name)


DEVICE_CLOSE_UPSERT_SQL = """
WITH s AS (""" + STAGE_DEVICE_CHANGES_SQL + """),
m AS (SELECT DISTINCT deviceId, action FROM s)
SELECT CASE WHEN m.deviceId IS NOT NULL THEN m.action ELSE t.action END AS action,
       t.time, t.date, t.deviceId
FROM device_actions t LEFT JOIN m ON t.deviceId = m.deviceId
UNION ALL
SELECT * FROM s WHERE deviceId NOT IN
    (SELECT deviceId FROM device_actions WHERE deviceId IS NOT NULL)
"""


def device_close_count(spark: SparkSession, data_dir: str, device: int = 485,
                       action: str = "Close") -> DataFrame:
    """Rows of one device with one action in the device table after the upsert."""
    table = device_close_upsert(spark, data_dir)
    return (table.where((F.col("deviceId") == device) & (F.col("action") == action))
            .agg(F.count(F.lit(1)).alias("total")))


DEVICE_CLOSE_COUNT_SQL = ("SELECT count(*) AS total FROM (" + DEVICE_CLOSE_UPSERT_SQL
                          + ") WHERE deviceId = 485 AND action = 'Close'")


def open_time(events: DataFrame) -> DataFrame:
    """Seconds and periods for which each device was open on each UTC day.

    A device is open from an Open until its next Close; of both in one second only the Close
    counts. Devices start closed, and one that stays open counts until the last ``time`` of all
    events. Rows without an action, a time or a device are ignored, but their time can be the last.

    Each day of a device is added up by itself, so a busy device is spread over tasks, and a
    day never has more than one event a second. Only one row a day is then put in order per
    device, to carry its state into the next day.
    """
    last = events.agg(F.max("time")).first()[0] or 0
    moments = (events.where(F.col("action").isin("Open", "Close"))
               .where("time IS NOT NULL AND deviceId IS NOT NULL").groupBy("deviceId", "time")
               .agg(F.bool_and(F.col("action") == "Open").alias("opens"))
               .withColumn("day", F.floor(F.col("time") / DAY)))
    in_day = Window.partitionBy("deviceId", "day").orderBy("time")
    day_end = lambda day: F.least((day + 1) * DAY, F.lit(last))
    lasting = moments.select(
        "*", (F.coalesce(F.lead("time").over(in_day), day_end(F.col("day"))) - F.col("time")).alias("seconds"),
        F.lag("opens", 1, False).over(in_day).alias("was_open"))
    days = lasting.groupBy("deviceId", "day").agg(
        F.sum(F.when(F.col("opens"), F.col("seconds")).otherwise(0)).alias("seconds"),
        F.count_if(F.expr("opens AND NOT was_open AND seconds > 0")).alias("periods"),
        F.min("time").alias("first"), F.min_by("opens", "time").alias("first_opens"),
        F.max_by("opens", "time").alias("stays_open"))

    by_day = Window.partitionBy("deviceId").orderBy("day")
    carried = days.select(
        "*", F.when(F.lag("stays_open", 1, False).over(by_day), F.col("first") - F.col("day") * DAY)
        .otherwise(0).alias("before"),
        F.coalesce(F.lead("day").over(by_day), F.lit(last // DAY + 1)).alias("next"))
    # A period from the day before is one of today's own if today's first event ends it.
    ended = (F.col("before") > 0) & (~F.col("first_opens") | (F.col("first") == last))
    own_day = F.struct("day", (F.col("seconds") + F.col("before")).alias("open_seconds"),
                       (F.col("periods") + ended.cast("long")).alias("periods"))
    days_between = F.when(F.col("stays_open") & (F.col("next") > F.col("day") + 1),
                          F.sequence(F.col("day") + 1, F.col("next") - 1)).otherwise(F.array().cast("array<bigint>"))
    whole_days = F.transform(days_between, lambda day: F.struct(
        day.alias("day"), (day_end(day) - day * DAY).alias("open_seconds"), F.lit(1).cast("long").alias("periods")))
    return (carried.select("deviceId", F.inline(F.concat(F.array(own_day), whole_days)))
            .where("open_seconds > 0")
            .withColumn("day", F.date_from_unix_date(F.col("day").cast("int"))))


def device_open_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long, and in how many periods, each device was open on each day."""
    return open_time(load(spark, data_dir, "device_actions"))


DEVICE_OPEN_TIME_SQL = """
WITH moments AS (
    SELECT deviceId, time, bool_and(action = 'Open') AS opens FROM device_actions
    WHERE action IN ('Open', 'Close') GROUP BY ALL),
steps AS (
    SELECT *, coalesce(lead(time) OVER w, (SELECT max(time) FROM device_actions)) AS until,
           opens AND NOT coalesce(lag(opens) OVER w, false) AS begins
    FROM moments WINDOW w AS (PARTITION BY deviceId ORDER BY time)),
numbered AS (
    SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY deviceId ORDER BY time) AS period FROM steps),
periods AS (
    SELECT deviceId, period, min(time) AS a, max(until) AS b FROM numbered WHERE opens
    GROUP BY ALL HAVING max(until) > min(time)),
days AS (SELECT *, unnest(range(CAST(floor(a / 86400) AS BIGINT), CAST(ceil(b / 86400) AS BIGINT))) AS n FROM periods)
SELECT deviceId, CAST(DATE '1970-01-01' + CAST(n AS INT) AS DATE) AS day,
       CAST(sum(least(b, (n + 1) * 86400) - greatest(a, n * 86400)) AS BIGINT) AS open_seconds,
       count(*) AS periods
FROM days GROUP BY ALL
"""
