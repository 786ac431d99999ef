"""URL filtering against allow and block rules in a sorted digest array.

A rule is a host and a path prefix. It fits a URL when the URL's host is the
rule's host or one of its subdomains and the URL's path starts with the rule's
path; of all fitting rules the longest decides. The rules are kept as an array
of sorted 64-bit xxhash keys with the rule strings beside it, in one file that
every task memory-maps. A URL has few strings that could be a rule (one for
each ending of its host and each path length that occurs among the rules);
their keys are found by vectorised binary search, and a hit counts only when
the stored string is equal, so colliding keys never decide.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.common import ascii_lower
from tablecraft.tables import load

ALLOW, BLOCK = "allow", "block"

# Host, path prefix and verdict of the rules applied to the pages table.
PAGE_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]
RULE_SCHEMA = "host STRING, path STRING, verdict STRING"
INDEX_SCHEMA = pa.schema([("key", pa.int64()), ("rule", pa.string()), ("blocks", pa.bool_())])


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or a URL."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + F.lit(3))).otherwise("")
    rest = F.substring_index(F.substring_index(rest, "?", 1), "#", 1)
    host = F.substring_index(rest, "/", 1)
    return ascii_lower(host), F.substr(rest, F.length(host) + F.lit(1))


class RuleIndex:
    """The sorted digest array: one Arrow file, memory-mapped by every task.

    The file grows with the rule list, not with the URLs. Rules pass through
    the driver in slices of ``slice_rows`` and are never held there whole.
    A list whose file would exceed ``max_bytes`` raises ``ValueError``; split it
    and judge once per part.
    """

    def __init__(self, rules: DataFrame, max_bytes: int = 8 << 30, slice_rows: int = 1 << 18):
        spark = rules.sparkSession
        host, path = ascii_lower(F.col("host")), F.coalesce("path", F.lit(""))
        ordered = (rules.where("host is not null")
                   .select(F.concat(host, path).alias("rule"), host.alias("host"),
                           path.alias("path"), (F.col("verdict") == BLOCK).alias("blocks"))
                   .groupBy("rule", "host", "path").agg(F.max("blocks").alias("blocks"))
                   .withColumn("key", F.xxhash64("rule")))
        self.path_lengths = sorted(r[0] for r in
                                   ordered.select(F.length("path")).distinct().toLocalIterator())
        self.host_labels = ordered.agg(
            F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
        folder = tempfile.mkdtemp(prefix="url-rules-")
        self.file = f"url-rules-{uuid.uuid4().hex}.arrow"
        local = os.path.join(folder, self.file)
        rows: list[tuple] = []
        with pa.OSFile(local, "wb") as out, pa.ipc.new_file(out, INDEX_SCHEMA) as writer:

            def flush() -> None:
                if rows:
                    writer.write_batch(pa.record_batch(
                        [pa.array(c) for c in zip(*rows)], schema=INDEX_SCHEMA))
                    rows.clear()
                    if out.tell() > max_bytes:
                        raise ValueError(f"the rule file exceeds {max_bytes} bytes")

            for row in ordered.select("key", "rule", "blocks").orderBy("key").toLocalIterator():
                rows.append(tuple(row))
                if len(rows) >= slice_rows:
                    flush()
            flush()
        spark.sparkContext.addFile(local)

    def candidates(self, host: str, path: str) -> Column:
        """Every string that would be a fitting rule for the URL, longest first."""
        labels = F.expr(
            f"transform(sequence(1, least({max(self.host_labels, 1)}, "
            f"length({host}) - length(replace({host}, '.', '')) + 1)), "
            f"n -> substring_index({host}, '.', -n))")
        parts = [F.when(F.length(path) >= n, F.substring(path, 1, n)) if n else F.lit("")
                 for n in self.path_lengths] or [F.lit("")]
        prefixes = F.filter(F.array(*parts), lambda p: p.isNotNull())
        return F.flatten(F.transform(labels, lambda h: F.transform(
            prefixes, lambda p: F.concat(h, p))))


def probe(batches: Iterator[pa.RecordBatch], file: str) -> Iterator[pa.RecordBatch]:
    """Look every candidate string up in the mapped index; the longest hit decides."""
    source = pa.memory_map(SparkFiles.get(file))
    parts = pa.ipc.open_file(source)
    index = [parts.get_batch(i) for i in range(parts.num_record_batches)]
    for batch in batches:
        keys, texts = batch.column("keys"), batch.column("candidates")
        flat, strings = keys.flatten().to_numpy(zero_copy_only=False), texts.flatten()
        row = np.repeat(np.arange(len(batch)), np.diff(keys.offsets.to_numpy()))
        best = np.zeros(len(batch), np.int64)
        rule = np.full(len(batch), None, object)
        blocks = np.zeros(len(batch), bool)
        for part in index:
            known = part.column("key").to_numpy()
            at = np.searchsorted(known, flat)
            live = np.flatnonzero(at < len(known))
            while len(live := live[known[at[live]] == flat[live]]):
                same = pc.equal(part.column("rule").take(pa.array(at[live])),
                                strings.take(pa.array(live))).to_numpy(zero_copy_only=False)
                for i in live[same]:
                    text = strings[int(i)].as_py()
                    if len(text) > best[row[i]]:
                        best[row[i]], rule[row[i]] = len(text), text
                        blocks[row[i]] = part.column("blocks")[int(at[i])].as_py()
                # Keys that collide stand side by side: look at the next one too.
                at[live] += 1
                live = live[at[live] < len(known)]
        yield pa.record_batch(
            [batch.column("url_id"), batch.column("host"), batch.column("path"),
             pa.array(rule, pa.string()), pa.array(np.where(blocks, BLOCK, ALLOW), pa.string())],
            names=["url_id", "host", "path", "rule", "verdict"])


def judge_urls(urls: DataFrame, rules: DataFrame, id_col: str = "url_id",
               url_col: str = "url") -> DataFrame:
    """Host, path, deciding rule and verdict of every URL.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``); a
    NULL path fits every path, a rule without host fits nothing, and of equal
    rules the blocking one counts. A URL that no rule fits is not listed and so
    allowed, with NULL as rule; that holds for NULL and broken URLs too. One row
    comes out for each row of ``urls``, repeated ones included; other columns of
    ``urls`` are ignored.
    """
    index = RuleIndex(rules)
    id_type = dict(urls.dtypes)[id_col]
    frame = urls.select(F.col(id_col).alias("url_id"), F.col(url_col).alias("url"))
    host, path = split_url(F.col("url"))
    frame = (frame.select("url_id", host.alias("host"), path.alias("path"))
             .withColumn("candidates", index.candidates("host", "path"))
             .withColumn("keys", F.transform("candidates", lambda c: F.xxhash64(c))))
    file = index.file
    return frame.mapInArrow(
        lambda batches: probe(batches, file),
        f"url_id {id_type}, host STRING, path STRING, rule STRING, verdict STRING",
    ).withColumnRenamed("url_id", id_col)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL under ``PAGE_RULES``."""
    rules = spark.createDataFrame(PAGE_RULES, RULE_SCHEMA)
    return judge_urls(load(spark, data_dir, "pages"), rules, id_col="page_id")
