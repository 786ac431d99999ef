"""Mixing sources to target weights by cutting shuffled documents at exact budgets.

Every source has a weight and a budget of words. Documents get hash-random
keys and are range-sorted by source and key; distributed prefix sums of their
word counts say where each source's budget ends. A budget beyond the source's
own size repeats it in whole epochs first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.llm.common import stored, whole_rows
from tablecraft.llm.textscan import find_words, text_blocks
from tablecraft.tables import load

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_EPOCHS = 2


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``text`` replaced by its number of words; the other columns pass through."""
    for batch in batches:
        texts = batch.select(["doc_id", "text"])
        sizes = [np.diff(find_words(block).first) for block in text_blocks(iter([texts]))]
        sizes = np.concatenate(sizes).astype(np.int64) if sizes else np.zeros(0, np.int64)
        rest = batch.drop_columns(["text"])
        yield rest.append_column("size", pa.array(sizes))


def sum_before(df: DataFrame, groups: list[str], order: list[str], value: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over earlier rows of the same group.

    Rows are range-partitioned into slices, so a group of any size is spread over
    many tasks; only one sum for each group and slice is put in order as a whole.
    The columns in ``groups`` must not be NULL.
    """
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = stored(df.repartitionByRange(slices, *groups, *order)
                    .withColumn("slice", F.spark_partition_id()), "slices")
    by_slice = sliced.groupBy(*groups, "slice").agg(F.sum(value).alias("part"))
    earlier = (Window.partitionBy(*groups).orderBy("slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = by_slice.select(*groups, "slice",
                             F.coalesce(F.sum("part").over(earlier), F.lit(0)).alias("start"))
    within = (Window.partitionBy(*groups, "slice").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (sliced.join(starts, [*groups, "slice"])
            .withColumn("before", F.col("start") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("slice", "start"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float,
                   most_epochs: int) -> DataFrame:
    """Words to take from each source, given ``source``, ``missing`` and ``source_size``.

    Sources share ``share`` times all words by weight; what a source would take
    beyond ``most_epochs`` times its size goes to the others.
    """
    ranked = sum_before(sizes.withColumn("one", F.lit(1)), [], ["missing", "source"], "one")
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.pmod("before", F.lit(len(weights))) + 1).cast("int"))
    ranked = stored(ranked.select("source", "missing", "source_size", weight.alias("weight"),
                                  (F.col("source_size") * most_epochs).alias("most")), "sources")
    budget = (ranked.agg(F.sum("source_size")).first()[0] or 0) * share
    level, capped = 0.0, -1
    while True:
        full = F.col("weight") * level >= F.col("most")
        taken, rest, count = ranked.agg(
            F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0)), F.count_if(full)).first()
        if count == capped or not rest:
            break
        level, capped = (budget - taken) / rest, count
    return ranked.withColumn("target", F.least(F.col("weight") * F.lit(level), F.col("most"))
                             .cast("double"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                most_epochs: int = MOST_EPOCHS, seed: int = 7) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``; sources stand in code point
    order, NULL last, and take ``weights`` in turn. Each source gives exactly its
    target, rounded to whole words: whole epochs, then the first documents in
    hash order, the last of them in part. A text without words takes and gives
    none. Rows that repeat an id are separate documents. The same rows and seed
    give the same mix. Other columns are ignored.
    """
    missing = F.col("source").isNull()
    id_type = dict(docs.dtypes)["doc_id"]
    sized = stored(docs.select(
        F.col("doc_id"), F.coalesce("source", F.lit("")).alias("source"), missing.alias("missing"),
        F.xxhash64(F.lit(seed), "doc_id").alias("key"), "text").mapInArrow(
            count_words, f"doc_id {id_type}, source STRING, missing BOOLEAN, key BIGINT, "
                         "size BIGINT"), "sized")
    sizes = sized.groupBy("source", "missing").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most_epochs)
    placed = sum_before(sized, ["source", "missing"], ["key", "doc_id", "size"], "size")
    goal = F.round("target").cast("bigint")
    epochs = F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0)
    rest = goal - epochs * F.col("source_size")
    return (placed.join(targets, ["source", "missing"])
            .select("doc_id", "size", "source_size", "target",
                    (epochs * F.col("size") + F.greatest(F.lit(0), F.least(
                        F.col("size"), rest - F.col("before")))).cast("bigint").alias("taken")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, to the nearest whole text."""
    copies = (mix_sources(docs, **options).where("taken > 0").groupBy("doc_id")
              .agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("copies")))
    return (whole_rows(docs).join(copies.where("copies > 0"), "doc_id")
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the documents table by source."""
    return mix_sources(load(spark, data_dir, "documents"))
