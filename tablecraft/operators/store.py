"""Stored tables kept as Parquet folders: upsert, compaction, clustering, upkeep.

Plain Parquet has no transaction log, and Spark will not overwrite a table
while reading it. So every job here reads the table's current folder, writes a
new folder next to it, points the catalog name at the new folder and appends
one row to the table's history (a small Parquet table). Readers only ever
follow the catalog name. Superseded folders stay until
:func:`obsolete_files` lists them past a retention period.

A merge into a partitioned table rewrites only the partitions that it changes: the
catalog lets each partition have a folder of its own, so all others stay where they are.

Limits: one writer at a time; the switch of the name or of several partitions is not
atomic. An open table format removes these limits.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablecraft.session import shared_dir

HISTORY_SCHEMA = ("table_name STRING, version BIGINT, operation STRING, input_path STRING, "
                  "output_path STRING, rows_written BIGINT, rows_inserted BIGINT, "
                  "rows_updated BIGINT, run_time TIMESTAMP")

# Folders this process wrote, the only ones obsolete_files may delete.
_WRITTEN_THIS_RUN: set[str] = set()


# ---------------------------------------------------------------------------
# Naming, locations and history
# ---------------------------------------------------------------------------

def new_data_path(root: str) -> str:
    """A fresh folder for one version of a table's data under ``root``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root.rstrip('/')}/data-{stamp}-{uuid.uuid4().hex[:8]}"


def history_path(root: str) -> str:
    return f"{root.rstrip('/')}/history"


def table_location(spark: SparkSession, name: str) -> str:
    """The folder a catalog table reads from."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(
        F.col("col_name") == "Location").collect()
    if not rows:
        raise ValueError(f"table {name} has no location")
    return rows[0]["data_type"]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on whatever store the path names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_table(spark: SparkSession, name: str, path: str, schema: StructType | str,
                   partition_cols: Sequence[str] = ()) -> DataFrame:
    """Drop and recreate ``name`` over existing Parquet files, without copying.

    Partition folders are discovered, and the name is checked to exist. The
    declared schema keeps partition values as typed (no re-inference).
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    parts = f" PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet{parts} "
              f"LOCATION '{path}'")
    if partition_cols:
        spark.catalog.recoverPartitions(name)
    if not spark.catalog.tableExists(name):
        raise RuntimeError(f"table {name} was not created")
    return spark.table(name)


def append_history(spark: SparkSession, root: str, table: str, operation: str,
                   input_path: str | None, output_path: str, rows_written: int,
                   rows_inserted: int, rows_updated: int) -> None:
    """Add one run to the table's history; versions count up from 0."""
    hist = history_path(root)
    try:
        version = spark.read.parquet(hist).where(F.col("table_name") == table).count()
    except Exception as err:  # no history yet
        if "PATH_NOT_FOUND" not in str(err):
            raise
        version = 0
    row = (table, version, operation, input_path, output_path, rows_written,
           rows_inserted, rows_updated, dt.datetime.now(dt.timezone.utc))
    spark.createDataFrame([row], HISTORY_SCHEMA).coalesce(1).write.mode(
        "append").parquet(hist)


def table_history(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Each job run on a table, oldest first."""
    return (spark.read.parquet(history_path(root)).where(F.col("table_name") == table)
            .orderBy("version"))


def _write(df: DataFrame, path: str, partition_cols: Sequence[str],
           max_records_per_file: int | None = None) -> None:
    writer = df.write.mode("errorifexists")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)
    _WRITTEN_THIS_RUN.add(path.rstrip("/"))


# ---------------------------------------------------------------------------
# Creating a table
# ---------------------------------------------------------------------------

def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str],
                      max_records_per_file: int | None = None) -> None:
    """Write one folder per partition value with roughly balanced files.

    The rebalance hint hashes rows by the partition columns and lets adaptive
    execution split a value that holds many rows over several tasks, so a hot
    value does not end up in one task and one huge file. With a limit of rows per file
    the files are many and small, and making them takes the time: all tasks then share them.
    """
    if max_records_per_file:
        tasks = df.sparkSession.sparkContext.defaultParallelism
        _write(df.repartition(tasks), path, partition_cols, max_records_per_file)
        return
    _write(df.hint("rebalance", *partition_cols), path, partition_cols)


def create_table(spark: SparkSession, df: DataFrame, name: str, root: str,
                 partition_cols: Sequence[str] = (),
                 max_records_per_file: int | None = None) -> str:
    """Store ``df`` as version 0 of table ``name`` under ``root``; returns its folder."""
    path = new_data_path(root)
    write_partitioned(df, path, partition_cols, max_records_per_file) if partition_cols \
        else _write(df, path, (), max_records_per_file)
    register_table(spark, name, path, df.schema, partition_cols)
    rows = spark.read.schema(df.schema).parquet(path).count()
    append_history(spark, root, name, "WRITE", None, path, rows, rows, 0)
    return path


def _partition_cols(spark: SparkSession, name: str) -> list[str]:
    cols = spark.catalog.listColumns(name)
    return [c.name for c in cols if c.isPartition]


# ---------------------------------------------------------------------------
# Upsert
# ---------------------------------------------------------------------------

def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def in_partitions(partition_cols: Sequence[str], values: Sequence[Row]) -> Column:
    """Rows of the given partitions; Spark then reads only their folders."""
    each = [reduce(Column.__and__, (F.col(f"`{c}`").eqNullSafe(F.lit(row[c])) for c in partition_cols))
            for row in values]
    return reduce(Column.__or__, each, F.lit(False))


def switch_partitions(spark: SparkSession, name: str, path: str, partition_cols: Sequence[str]) -> None:
    """Point the table at the partition folders under ``path``; its other partitions stay."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    level = [("", place)]
    for column in partition_cols:
        level = [(f"{spec}, `{column}` = {_sql_text(unquote(child.getPath().getName().split('=', 1)[1]))}",
                  child.getPath()) for spec, folder in level for child in fs.listStatus(folder)
                 if child.isDirectory() and "=" in child.getPath().getName()]
    for spec, folder in level:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({spec[2:]})")
        spark.sql(f"ALTER TABLE {name} ADD PARTITION ({spec[2:]}) LOCATION {_sql_text(folder.toString())}")


def merge_frames(target: DataFrame, source: DataFrame, key: str, update_cols: Sequence[str],
                 touched: Column | None = None) -> DataFrame:
    """The merged rows of an upsert, with ``_updated`` and ``_inserted`` flags.

    Matched target rows take the listed columns from the source, even NULLs;
    other columns stay. Source rows matching no target row are inserted
    whole, so are source rows with a NULL key; target rows with a NULL key
    stay. Source columns are cast to the target's types, and a value that
    does not fit is an error. With ``touched`` only target rows for which it holds
    are returned; the others must have no match.

    The plan touches the target once for the join and once for its matching
    keys; the change set side is usually small, so Spark broadcasts it when
    its measured size allows, and otherwise sort-merge joins with adaptive
    skew splitting.
    """
    types = {f.name: f.dataType for f in target.schema.fields}
    src = source.select(*[(F.col(c).cast(types[c]) if c in source.columns
                           else F.lit(None).cast(types[c])).alias(c)
                          for c in target.columns])
    changes = src.where(F.col(key).isNotNull()).select(
        key, *[F.col(c).alias(f"_new_{c}") for c in update_cols],
        F.lit(True).alias("_matched"))
    joined = (target if touched is None else target.where(touched)).join(changes, on=key, how="left")
    updated = joined.select(
        *[(F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c))
           if c in update_cols else F.col(c)).alias(c) for c in target.columns],
        F.coalesce(F.col("_matched"), F.lit(False)).alias("_updated"),
        F.lit(False).alias("_inserted"))
    matched_keys = target.select(key).join(
        changes.select(key), on=key, how="left_semi").distinct()
    inserted = (src.join(matched_keys, on=key, how="left_anti")
                .withColumns({"_updated": F.lit(False), "_inserted": F.lit(True)}))
    return updated.unionByName(inserted)


def check_unique_matches(target: DataFrame, source: DataFrame, key: str) -> None:
    """Raise when several source rows match one target row."""
    dup_keys = (source.where(F.col(key).isNotNull()).groupBy(key).count()
                .where(F.col("count") > 1).select(key))
    clash = dup_keys.join(target.select(key), on=key, how="left_semi")
    found = clash.take(1)
    if found:
        raise ValueError(f"several source rows match target rows with {key}={found[0][0]!r}")


def upsert(spark: SparkSession, name: str, root: str, source: DataFrame, key: str,
           update_cols: Sequence[str]) -> dict[str, int]:
    """Merge ``source`` into table ``name`` on ``key``.

    Of a partitioned table only the partitions with updated or inserted rows are
    rewritten, unless the update moves rows between partitions. Returns the run's counts;
    ``rows_written`` are the rows in the table afterwards. See :func:`merge_frames` for
    the rules.
    """
    current = table_location(spark, name)
    target = spark.table(name)
    parts = _partition_cols(spark, name)
    check_unique_matches(target, source, key)
    partial = bool(parts) and not set(parts) & set(update_cols)
    touched = None
    if partial:
        keys = source.select(F.col(key).cast(target.schema[key].dataType).alias(key)).distinct()
        matched = target.select(*parts, key).join(keys, on=key, how="left_semi")
        added = merge_frames(target, source, key, update_cols, F.lit(False))
        touched = in_partitions(parts, matched.select(*parts).union(added.select(*parts)).distinct().collect())
    merged = merge_frames(target, source, key, update_cols, touched)
    obs = Observation("merge")
    observed = merged.observe(
        obs, F.count(F.lit(1)).alias("rows"),
        F.count_if("_updated").alias("updated"), F.count_if("_inserted").alias("inserted"))
    out = new_data_path(root)
    data = observed.drop("_updated", "_inserted")
    write_partitioned(data, out, parts) if parts else _write(data, out, ())
    if partial:
        switch_partitions(spark, name, out, parts)
    else:
        register_table(spark, name, out, target.schema, parts)
    m = obs.get
    counts = {"rows_written": spark.table(name).count() if partial else m["rows"],
              "rows_inserted": m["inserted"], "rows_updated": m["updated"]}
    append_history(spark, root, name, "MERGE", None if partial else current, out, **counts)
    return counts


def replace_groups(spark: SparkSession, name: str, root: str, batch: DataFrame,
                   keys: Sequence[str]) -> dict[str, int]:
    """Replace whole groups of rows, such as the lines of an invoice, by those of ``batch``.

    A group is all rows with the same ``keys``, which must include the partition columns.
    Stored rows of a group in the batch give way to the batch's rows of it; new groups are
    added, so merging a batch again changes nothing. Stored rows with a NULL key match
    nothing and stay; in the batch a NULL key is an error. Only partitions named in the batch
    are rewritten. ``batch`` is read several times: save it first (:func:`save_change_set`).
    """
    target, parts = spark.table(name), _partition_cols(spark, name)
    if not parts or not set(parts) <= set(keys):
        raise ValueError(f"keys must include the partition columns of {name}: {parts}")
    if not batch.where(reduce(Column.__or__, (F.col(f"`{k}`").isNull() for k in keys))).isEmpty():
        raise ValueError(f"rows of the batch have a NULL in {', '.join(keys)}")
    rows = batch.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in target.schema])
    partitions = rows.select(*parts).distinct().collect()
    if not partitions:
        return {"rows_written": target.count(), "rows_inserted": 0, "rows_updated": 0}
    current = target.where(in_partitions(parts, partitions))
    kept = current.join(rows.select(*keys).distinct(), on=list(keys), how="left_anti").select(*target.columns)
    replaced = current.count() - kept.count()
    out = new_data_path(root)
    write_partitioned(kept.union(rows), out, parts)
    switch_partitions(spark, name, out, parts)
    counts = {"rows_written": spark.table(name).count(), "rows_inserted": rows.count(), "rows_updated": replaced}
    append_history(spark, root, name, "REPLACE", None, out, **counts)
    return counts


def save_change_set(spark: SparkSession, df: DataFrame, name: str, root: str) -> DataFrame:
    """Save a change set as a table stored under ``root``, replacing an older one.

    The saved copy is what the merge reads, so the change set is computed
    once and the merge does not depend on the source's lineage.
    """
    path = f"{root.rstrip('/')}/changes-{uuid.uuid4().hex[:8]}"
    df.write.mode("overwrite").option("path", path).saveAsTable(name)
    _WRITTEN_THIS_RUN.add(path)
    return spark.table(name)


def version_changes(before: DataFrame, after: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Rows that went or came between two stored versions, with ``change`` and ``copies``.

    Rows are compared whole, NULL equal to NULL, and repeats count: a row stored five times
    before and twice after is 'removed' with three copies. Partitions whose files are the same
    in both versions hold the same rows and aren't read, so the cost follows the changes.
    """
    if partition_cols:
        files = [df.select(*partition_cols, F.col("_metadata.file_path").alias("file")).distinct()
                 for df in (before, after)]
        changed = (files[0].union(files[1]).groupBy(*partition_cols, "file").count().where("count = 1")
                   .select(*partition_cols).distinct().collect())
        before, after = (df.where(in_partitions(partition_cols, changed)) for df in (before, after))
    columns = [F.col(f"`{c}`") for c in after.columns]
    both = before.select(F.lit(-1).alias("_n"), *columns).union(after.select(F.lit(1).alias("_n"), *columns))
    counts = both.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    return counts.select(F.when(F.col("_n") > 0, "added").otherwise("removed").alias("change"),
                         F.abs("_n").alias("copies"), *columns)


# ---------------------------------------------------------------------------
# Compaction and clustering
# ---------------------------------------------------------------------------

def compact(spark: SparkSession, name: str, root: str,
            rows_per_file: int = 1_000_000) -> dict[str, int]:
    """Rewrite each partition into ceil(rows / rows_per_file) files or fewer, never more than it has.

    Rows of a partition are dealt by a hash of the whole row into that many
    slots, and each (partition, slot) goes to exactly one task. A partition
    holding a third of the table is therefore written by many tasks in
    parallel, and every file is close to ``rows_per_file`` rows.
    """
    current = table_location(spark, name)
    df = spark.table(name)
    parts = _partition_cols(spark, name)
    wanted = F.least(F.ceil(F.col("rows") / rows_per_file), F.col("files")).cast("int")
    shared_dir(spark)
    plan = layout_report(df, parts).select(
        *[F.col(f"`{c}`").alias(f"_p_{c}") for c in parts], wanted.alias("_slots")).checkpoint()
    total_slots = max(1, plan.agg(F.sum("_slots")).first()[0] or 0)
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    if parts:
        cond = [df[c].eqNullSafe(plan[f"_p_{c}"]) for c in parts]
        with_slots = df.join(plan, cond, "inner").drop(
            *[f"_p_{c}" for c in parts])
    else:
        with_slots = df.withColumn("_slots", F.lit(total_slots))
    dealt = with_slots.withColumn(
        "_slot", F.pmod(row_hash, F.col("_slots").cast("long"))).drop("_slots")
    laid_out = dealt.repartition(total_slots, *parts, "_slot").drop("_slot")
    out = new_data_path(root)
    _write(laid_out, out, parts)
    register_table(spark, name, out, df.schema, parts)
    rows = spark.read.schema(df.schema).parquet(out).count()
    append_history(spark, root, name, "OPTIMIZE", current, out, rows, 0, 0)
    return {"rows_written": rows, "files_target": total_slots}


def cluster(spark: SparkSession, name: str, root: str, columns: Sequence[str],
            rows_per_file: int = 1_000_000) -> dict[str, int]:
    """Rewrite the table so rows with close values of ``columns`` share files.

    One column: rows are range partitioned on (partition columns, column,
    row hash) and sorted within each task, so inside a partition folder the
    files cover disjoint ranges of the column; only a value that spans a task
    boundary appears in two neighbouring files. The row hash lets a value
    holding many rows spread over several tasks instead of one.
    Several columns: rows are ordered by a Z-order value interleaving the
    bits of each column's rank bucket, which keeps every column's ranges
    narrow per file.
    """
    current = table_location(spark, name)
    df = spark.table(name)
    parts = _partition_cols(spark, name)
    rows = df.count()
    n = max(1, math.ceil(rows / rows_per_file))
    if len(columns) == 1:
        order = [F.col(columns[0])]
    else:
        order = [z_order_value(df, columns, rows, n)]
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    keyed = df.withColumn("_order", F.struct(*order)).withColumn("_h", row_hash)
    laid_out = (keyed.repartitionByRange(n, *[F.col(p) for p in parts], "_order", "_h")
                .sortWithinPartitions(*parts, "_order").drop("_order", "_h"))
    out = new_data_path(root)
    _write(laid_out, out, parts, max_records_per_file=rows_per_file)
    register_table(spark, name, out, df.schema, parts)
    written = spark.read.schema(df.schema).parquet(out).count()
    append_history(spark, root, name, "OPTIMIZE", current, out, written, 0, 0)
    return {"rows_written": written, "tasks": n}


def rank_step(column: Column, bounds: Sequence) -> Column:
    """How many of the sorted ``bounds`` are at or below the value, by halving them."""
    def among(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(column < F.lit(bounds[middle]), among(low, middle)).otherwise(among(middle + 1, high))
    return among(0, len(bounds))


def z_order_value(df: DataFrame, columns: Sequence[str], rows: int, files: int,
                  sample_per_step: int = 100) -> Column:
    """A Z-order value for several columns of any type that sorts: numbers, dates or text.

    Each column's values are ranked in about as many steps as there will be ``files`` (1,024
    at most). Steps are bounded by values of a sample, whose size depends on the steps
    alone. The bits of the ranks are then interleaved into one whole number.
    """
    bits = min(10, 60 // len(columns), max(1, math.ceil(math.log2(max(2, files)))))
    steps = 2 ** bits
    share = min(1.0, sample_per_step * steps / max(1, rows))
    sample = df.select(*[F.col(f"`{c}`") for c in columns]).sample(share, seed=7).collect()
    z = F.lit(0).cast("long")
    for i, c in enumerate(columns):
        values = sorted(row[i] for row in sample if row[i] is not None)
        bounds = sorted({values[len(values) * k // steps] for k in range(1, steps)}) if values else []
        column = F.col(f"`{c}`")
        rank = F.when(column.isNull(), 0).otherwise(rank_step(column, bounds)).cast("long")
        for bit in range(bits):
            take = F.shiftright(rank, bit).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(take, bit * len(columns) + i))
    return z


# ---------------------------------------------------------------------------
# Reports and upkeep
# ---------------------------------------------------------------------------

def layout_report(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Files, bytes and rows per partition value of a file-backed frame.

    Rows are counted per file first (one small row per file), then per
    partition, from the files' own metadata columns.
    """
    per_file = (df.select(*partition_cols, F.col("_metadata.file_path").alias("file"),
                          F.col("_metadata.file_size").alias("size"))
                .groupBy(*partition_cols, "file", "size").agg(F.count(F.lit(1)).alias("n")))
    return per_file.groupBy(*partition_cols).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"),
        F.sum("n").alias("rows"))


def files_covering(df: DataFrame, column: str, value) -> int:
    """Data files whose min-max range of ``column`` includes ``value``.

    These are the files a point lookup cannot skip using file statistics.
    """
    per_file = df.groupBy(F.col("_metadata.file_path")).agg(
        F.min(column).alias("lo"), F.max(column).alias("hi"))
    return per_file.where((F.col("lo") <= F.lit(value)) & (F.col("hi") >= F.lit(value))).count()


def obsolete_files(spark: SparkSession, name: str, root: str,
                   retention_hours: float = 168.0, delete: bool = False,
                   now: dt.datetime | None = None) -> DataFrame:
    """Data files of superseded versions whose supersession is older than retention.

    A folder becomes superseded when a later run of this module rewrote the whole
    table elsewhere; the time it happened is that run's time in the history. Files of a
    partition that a merge replaced go with the folder they lie in. The folder the name
    points at is never listed, nor is any input that did not come from these jobs. With ``delete``, listed files are
    removed, but only those in folders this process wrote itself.
    """
    now = now or dt.datetime.now(dt.timezone.utc)
    cutoff = now - dt.timedelta(hours=retention_hours)
    live = table_location(spark, name).rstrip("/")
    hist = table_history(spark, root, name)
    rewrites = (hist.where(F.col("input_path").isNotNull())
                .select(F.col("version").alias("later"), F.col("run_time").alias("superseded_at")))
    superseded = (hist.join(rewrites, F.col("later") > F.col("version"))
                  .groupBy(F.col("output_path").alias("folder"))
                  .agg(F.min("superseded_at").alias("superseded_at"))
                  .where(F.col("folder") != F.lit(live))
                  .where(F.col("superseded_at") <= F.lit(cutoff)))
    folders = [r["folder"] for r in superseded.select("folder").distinct().collect()
               if path_exists(spark, r["folder"])]
    schema = "path STRING, bytes BIGINT, superseded_at TIMESTAMP, deleted BOOLEAN"
    if not folders:
        return spark.createDataFrame([], schema)
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.parquet").load(folders)
              .select("path", F.col("length").alias("bytes")))
    # Each data file sits somewhere below its version folder (data-<stamp>-<id>),
    # so the folder is cut from the path and matched by equality.
    in_folder = listed.withColumn(
        "folder", F.regexp_extract("path", r"^(.*/data-[0-9T]+-[0-9a-f]+)/", 1))
    with_folder = in_folder.join(
        superseded.withColumn("folder", F.regexp_replace("folder", "/+$", "")),
        on="folder", how="inner")
    report = with_folder.select("path", "bytes", "superseded_at", "folder")
    if delete:
        # The listing is materialised first: the files are about to go.
        report = report.checkpoint()
        deleted = _delete_own_folders(spark, folders)
    else:
        deleted = set()
    gone = F.array(*[F.lit(f) for f in sorted(deleted)]) if deleted else None
    flag = F.array_contains(gone, F.col("folder")) if gone is not None else F.lit(False)
    return report.withColumn("deleted", flag).drop("folder")


def _delete_own_folders(spark: SparkSession, folders: Sequence[str]) -> set[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = set()
    for folder in folders:
        plain = folder.rstrip("/")
        bare = plain.removeprefix("file:")
        if plain not in _WRITTEN_THIS_RUN and bare not in _WRITTEN_THIS_RUN:
            continue
        path = jvm.org.apache.hadoop.fs.Path(plain)
        path.getFileSystem(conf).delete(path, True)
        removed.add(plain)
    return removed

