"""Streaming jobs: running window counts, all-time top-k, decoded posts.

Every query keeps a checkpoint, so a stopped query restarts where it left off
without counting a file or offset twice. The number of state partitions is
fixed by the checkpoint when the query first starts; it is set here only for
that start and the session's own setting is restored afterwards.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablecraft.functions.json import POST_COLUMNS, decode_posts, parsed_post, post_columns
from tablecraft.operators.store import table_location
from tablecraft.operators.summaries import top_k
from tablecraft.operators.windows import window_counts


# State kept on local disk with its changes in the checkpoint, so it may outgrow memory. A
# trigger adds only what it changed; whole snapshots are saved in the background.
DISK_STATE = {"spark.sql.streaming.stateStore.providerClass":
              "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
              "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}

# Every trigger lists the logs of files read and written, so merged entries go after a minute, not ten.
SHORT_LOGS = {"spark.sql.streaming.fileSource.log.cleanupDelay": "1min",
              "spark.sql.streaming.fileSink.log.cleanupDelay": "1min"}

# For checkpoints on a local disk: Spark's default starts several processes for each small file there.
LOCAL_CHECKPOINT = {"spark.sql.streaming.checkpointFileManagerClass":
                    "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"}


def _start(spark: SparkSession, start: Callable[[], StreamingQuery], checkpoint: str,
           state_partitions: int | None = None, settings: Mapping[str, str] | None = None) -> StreamingQuery:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(checkpoint)
    scheme = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme()
    wanted = {**SHORT_LOGS, **(LOCAL_CHECKPOINT if scheme == "file" else {}), **(settings or {})}
    if state_partitions is not None:
        wanted["spark.sql.shuffle.partitions"] = str(state_partitions)
    previous = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        query = start()
        # The stream's own thread reads these settings when it sets up its sources.
        while query.isActive and query.status["message"].startswith("Initializing"):
            time.sleep(0.01)
        return query
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _trigger(writer, processing_time: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def publish(spark: SparkSession, result: DataFrame, table: str, checkpoint: str,
            mode: str = "complete", processing_time: str | None = None,
            available_now: bool = False, state_partitions: int | None = 4) -> StreamingQuery:
    """Publish a stream's result as an in-memory table that SQL can query live.

    The memory sink keeps the whole result on the driver; it suits small
    results such as window counts or a top-k. For large results use
    :func:`publish_to_parquet`.
    """
    writer = (result.writeStream.outputMode(mode).format("memory").queryName(table)
              .option("checkpointLocation", checkpoint))
    return _start(spark, _trigger(writer, processing_time, available_now).start, checkpoint, state_partitions)


def _view_of_files(spark: SparkSession, result: DataFrame, table: str) -> str:
    """The folder of table ``<table>_files``; if it is new, ``table`` becomes a view of it."""
    files = f"{table}_files"
    if not spark.catalog.tableExists(files):
        # A file without rows gives the view its columns.
        spark.createDataFrame([], result.schema).write.saveAsTable(files, format="parquet")
        spark.sql(f"CREATE VIEW {table} AS SELECT * FROM parquet.`{table_location(spark, files)}`")
    return table_location(spark, files)


def publish_to_table(spark: SparkSession, result: DataFrame, table: str, checkpoint: str,
                     processing_time: str | None = None, available_now: bool = False,
                     state_partitions: int | None = None,
                     settings: Mapping[str, str] | None = None) -> StreamingQuery:
    """Append a stream's rows to files that can be queried as ``table``, each exactly once.

    The files belong to table ``<table>_files``, made if it is missing. ``table`` is a view
    of their folder: from the first finished trigger on, each query of it sees all triggers
    finished by then. The files' own log says which of them count, so a trigger that
    failed and ran again leaves nothing twice.
    """
    # Given a table's name instead of its folder, Spark reads the list of all its files after every trigger.
    writer = (result.writeStream.outputMode("append").format("parquet")
              .option("path", _view_of_files(spark, result, table)).option("checkpointLocation", checkpoint))
    return _start(spark, _trigger(writer, processing_time, available_now).start, checkpoint,
                  state_partitions, settings)


def posts_once(messages: DataFrame) -> DataFrame:
    """Posts without repeats, and beside them the messages that hold none.

    ``malformed`` rows carry ``partition``, ``offset`` and the unchanged ``value`` of a
    message that is not one JSON object or gives no id, once each. All other rows are
    posts, one for each id. On a stream every id is remembered for good.
    """
    malformed = F.col("p.id").isNull()
    place = [F.when(malformed, F.col(name)).alias(name) for name in ("partition", "offset", "value")]
    return (messages.select(parsed_post(F.col("value")).alias("p"), "partition", "offset", "value")
            .select(*post_columns("p"), *place, malformed.alias("malformed"))
            .dropDuplicates(["malformed", "id", "partition", "offset"]))


def publish_posts_once(spark: SparkSession, messages: DataFrame, table: str, checkpoint: str,
                       available_now: bool = False, state_partitions: int = 4) -> StreamingQuery:
    """Every post once under the name ``table``, bad messages under ``<table>_quarantine``.

    Both names read the rows of ``<table>_messages``, which one query writes in one pass.
    Start it with the same checkpoint to carry on: ids seen before a stop are still known.
    """
    rows, posts = posts_once(messages), ", ".join(f"`{name}`" for name in POST_COLUMNS)
    if not spark.catalog.tableExists(table):
        _view_of_files(spark, rows, f"{table}_messages")
        spark.sql(f"CREATE VIEW {table}_quarantine AS "
                  f"SELECT `partition`, `offset`, value FROM {table}_messages WHERE malformed")
        spark.sql(f"CREATE VIEW {table} AS SELECT {posts} FROM {table}_messages WHERE NOT malformed")
    return publish_to_table(spark, rows, f"{table}_messages", checkpoint, available_now=available_now,
                            state_partitions=state_partitions, settings=DISK_STATE)


def replace_folder_each_batch(spark: SparkSession, folder: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer that keeps one whole result under ``folder``.

    Batch ``n`` goes to ``folder/batch=n``; a batch rerun after a failure overwrites only
    its own folder. Once it is complete, the result before it is deleted if this same
    writer made it; after a restart the last result of the earlier run stays. Readers take
    the newest complete batch (see :func:`read_latest_result`).
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{folder.rstrip('/')}/batch={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        # Spark's commit marker is written last, after every data file.
        for old in written:
            place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(old)
            place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
        written[:] = [path]
    return write


def read_latest_result(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete result written by :func:`replace_folder_each_batch`.

    A batch folder counts once Spark's commit marker (``_SUCCESS``) is in it;
    only folder names are listed, on the driver.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                done.append(int(name.split("=", 1)[1]))
    if not done:
        raise FileNotFoundError(f"no complete result under {folder}")
    return spark.read.parquet(f"{folder.rstrip('/')}/batch={max(done)}")


def publish_to_parquet(spark: SparkSession, result: DataFrame, folder: str,
                       checkpoint: str, mode: str = "complete",
                       processing_time: str | None = None, available_now: bool = False,
                       state_partitions: int | None = 4) -> StreamingQuery:
    """Keep the complete result in durable Parquet; each trigger's replaces the one before."""
    writer = (result.writeStream.outputMode(mode)
              .foreachBatch(replace_folder_each_batch(spark, folder))
              .option("checkpointLocation", checkpoint))
    return _start(spark, _trigger(writer, processing_time, available_now).start, checkpoint, state_partitions)


def append_to_parquet(result: DataFrame, folder: str, checkpoint: str,
                      processing_time: str | None = None,
                      available_now: bool = False) -> StreamingQuery:
    """Append each finished row to Parquet files (append mode, exactly once).

    For watermarked aggregates: a window is written once, when the watermark
    passes its end, and its state is then dropped.
    """
    writer = (result.writeStream.outputMode("append").format("parquet")
              .option("path", folder).option("checkpointLocation", checkpoint))
    return _trigger(writer, processing_time, available_now).start()


def hourly_counts(events: DataFrame, key: str = "action", time_col: str = "time",
                  size: str = "1 hour") -> DataFrame:
    """Running counts per key and event-time hour; state is kept for all time.

    With no watermark nothing is dropped: a late row revises its window.
    """
    return window_counts(events, key, time_col, size)


def hourly_counts_with_watermark(events: DataFrame, delay: str, key: str = "action",
                                 time_col: str = "time", size: str = "1 hour") -> DataFrame:
    """Hourly counts whose state expires ``delay`` after event time passes a window.

    For long runs in append mode; rows later than ``delay`` are dropped.
    """
    return window_counts(events.withWatermark(time_col, delay), key, time_col, size)


def tag_counts(posts: DataFrame, tags_col: str = "hashTags", name: str = "hashTag") -> DataFrame:
    """Occurrences of each lower-cased tag; a tag repeated in a post counts each time."""
    tags = posts.select(F.explode(F.col(tags_col)).alias("tag"))
    lowered = tags.select(F.lower("tag").alias(name))
    return lowered.where(F.col(name).isNotNull()).groupBy(name).count()


def top_tags(posts: DataFrame, k: int = 30, tags_col: str = "hashTags",
             name: str = "hashTag") -> DataFrame:
    """The ``k`` most frequent tags, ties by tag; complete output mode only."""
    return top_k(tag_counts(posts, tags_col, name), name, k)


def decoded_posts(messages: DataFrame) -> DataFrame:
    """Stateless decoding of broker messages into post rows."""
    return decode_posts(messages)
