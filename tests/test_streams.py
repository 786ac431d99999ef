"""Streams equal batch: late files, restarts, triggers and the tag top-k."""

from __future__ import annotations

import json
import os
import time
from pathlib import Path
from types import SimpleNamespace

from pyspark.sql import functions as F

from compare import rows_of
from tablecraft.operators.store import table_location
from tablecraft.operators.windows import window_counts
from tablecraft.session import work_dir
from tablecraft.sources.files import read_json_typed
from tablecraft.streaming.jobs import (LOCAL_CHECKPOINT, SHORT_LOGS, _start
                                       )
from tablecraft.tables import ACTIONS_SCHEMA

# Made-up action events: one exactly on the hour, a NULL action, a NULL time,
# and a later file holding an event for an early hour.
FILES = [
    [("2024-07-26T10:00:00.000Z", "Open"), ("2024-07-26T10:59:59.999Z", "Close")],
    [("2024-07-26T11:00:00.000Z", "Open"), ("2024-07-26T11:30:00.000Z", None)],
    [(None, "Open"), ("2024-07-26T12:10:00.000Z", "Close")],
    [("2024-07-26T10:15:00.000Z", "Open")],
]


def write_files(folder, numbers):
    os.makedirs(folder, exist_ok=True)
    for n in numbers:
        path = os.path.join(folder, f"file-{n}.json")
        with open(path, "w") as fh:
            for t, a in FILES[n]:
                rec = {k: v for k, v in (("time", t), ("action", a)) if v is not None}
                fh.write(json.dumps(rec) + "\n")
        stamp = time.time() - 100 + n
        os.utime(path, (stamp, stamp))


def batch_counts(spark, folder):
    return sorted(rows_of(window_counts(read_json_typed(spark, folder, ACTIONS_SCHEMA),
                                        "action", "time").collect()), key=repr)


def stream_rows(spark, table):
    return sorted(rows_of(spark.table(table).collect()), key=repr)


def write_messages(spark, folder, rows):
    """Made-up broker messages, (offset, value) each, as one more file of the topic."""
    (spark.createDataFrame([(v.encode(), o) for o, v in rows], "value BINARY, offset BIGINT")
     .select(F.lit(None).cast("binary").alias("key"), "value", F.lit("posts").alias("topic"),
             F.lit(0).alias("partition"), "offset", F.current_timestamp().alias("timestamp"),
             F.lit(0).alias("timestampType")).coalesce(1).write.mode("append").parquet(folder))


def test_settings_for_many_short_triggers_hold_for_the_stream_only(spark):
    folder, seen = work_dir(spark, "topic"), {}
    names = [*SHORT_LOGS, *LOCAL_CHECKPOINT]
    before = [spark.conf.get(name, None) for name in names]

    def start():
        seen.update({name: spark.conf.get(name, None) for name in names})
        return SimpleNamespace(isActive=False)

    _start(spark, start, folder)
    assert seen == {**SHORT_LOGS, **LOCAL_CHECKPOINT}
    assert [spark.conf.get(name, None) for name in names] == before
