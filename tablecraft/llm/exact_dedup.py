"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of fixed size. Equal blocks, and no others, get the
same whole number as their name. Adjacent names then pair up and each distinct
pair gets a name in turn, until a document has one name: two documents share it
only if their texts are equal, whatever hashes collide on the way.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.llm.common import stored
from tablecraft.tables import load

BLOCK_BYTES = 4096
# White space other than blanks and line feeds.
RARE_SPACE = "\t\x0b\f\r"


def short_hash(block: Column) -> Column:
    return F.xxhash64(block)


def without_space(text: Column) -> Column:
    """The text without white space; empty for NULL."""
    text = F.coalesce(text, F.lit(""))
    # Splitting at one fixed character is the quickest way; few texts need more than two.
    dense = F.array_join(F.split(F.array_join(F.split(text, " "), ""), "\n"), "")
    others = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), RARE_SPACE, dense)
    return F.when(reduce(Column.__or__, (text.contains(c) for c in RARE_SPACE)),
                  others).otherwise(dense)


def blocks_of(text: Column, size: int) -> Column:
    """The text's bytes in blocks of ``size``, the last one shorter; one empty block at least."""
    return F.transform(F.sequence(F.lit(0), F.greatest(F.lit(0), F.octet_length(text) - 1), F.lit(size)),
                       lambda start: F.substring(text.cast("binary"), start + 1, F.lit(size)))


def named(rows: DataFrame, key: list[str]) -> DataFrame:
    """Replace the columns ``key`` by ``name``, a whole number for each distinct value.

    Distinct values are sorted over all tasks and numbered in that order; the
    numbers are stored before use, so a repeated task cannot change them.
    """
    names = stored(rows.select(*key).distinct().orderBy(*key)
                   .withColumn("name", F.monotonically_increasing_id()), "names")
    return rows.join(names, key).drop(*key)


def clashing_blocks(texts: DataFrame, size: int, block_hash: Callable[[Column], Column]
                    ) -> DataFrame | None:
    """Blocks whose hash another block has too, numbered among those; None if there are none."""
    blocks = (texts.select(F.explode(blocks_of(F.col("bare"), size)).alias("block"))
              .select(block_hash(F.col("block")).alias("hash"), "block").distinct())
    shared = stored(blocks.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
                    .select("hash"), "clashes")
    if shared.isEmpty():
        return None
    order = Window.partitionBy("hash").orderBy("block")
    return stored(blocks.join(shared, "hash").withColumn("variant", F.row_number().over(order)),
                  "variants")


def same_texts(docs: DataFrame, block_bytes: int = BLOCK_BYTES,
               block_hash: Callable[[Column], Column] = short_hash) -> DataFrame:
    """Groups of rows whose texts are equal but for white space.

    One row per row of ``docs``. Of each group the row with the longest original
    text stays, then the one with the smallest ``doc_id``; NULL counts as empty,
    and all empty texts are equal. If an id repeats, one of its rows stays.
    ``block_hash`` only sorts blocks for comparison; with any function the groups
    are the same. Other columns are ignored.
    """
    bare = without_space(F.col("text"))
    texts = docs.select("doc_id", "text", bare.alias("bare"),
                        F.monotonically_increasing_id().alias("row"))
    clashes = clashing_blocks(texts, block_bytes, block_hash)
    if clashes is not None:
        # Only here must blocks be told apart by their bytes, row by row.
        texts = stored(texts, "texts")
    hashes = F.transform(blocks_of(F.col("bare"), block_bytes), block_hash)
    rows = stored(texts.select(
        "row", "doc_id",
        F.coalesce(F.length("text"), F.lit(0)).alias("chars"),
        F.sha2("bare", 256).alias("text_sha256"), hashes.alias("hashes")), "rows")
    places = rows.select("row", F.posexplode("hashes").alias("place", "hash"))
    variant = F.lit(0)
    if clashes is not None:
        bytes_of = texts.select("row", F.posexplode(blocks_of(F.col("bare"), block_bytes))
                                .alias("place", "block"))
        places = (bytes_of.withColumn("hash", block_hash(F.col("block")))
                  .join(clashes, ["hash", "block"], "left").drop("block"))
        variant = F.coalesce("variant", F.lit(0))
    level = stored(named(places.select("row", "place", "hash", variant.alias("variant")),
                         ["hash", "variant"]), "level")
    done, depth = [], 0
    while True:
        count = level.groupBy("row").agg(F.max("place").alias("last"))
        single = count.where("last = 0").select("row")
        done.append(level.join(single, "row").select("row", F.lit(depth).alias("depth"), "name"))
        level = level.join(count.where("last > 0").select("row"), "row")
        pairs = (level.groupBy("row", F.expr("place div 2").cast("int").alias("place"))
                 .agg(F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
                      F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))),
                                 F.lit(-1)).alias("right")))
        pairs = stored(pairs, "pairs")
        if pairs.isEmpty():
            break
        level, depth = stored(named(pairs, ["left", "right"]), "level"), depth + 1
    identity = stored(rows.drop("hashes").join(reduce(DataFrame.union, done), "row"), "identity")
    best = F.min(F.struct(-F.col("chars"), F.col("doc_id"), F.col("row")))
    groups = (identity.groupBy("depth", "name").agg(best.alias("best"), F.count("*").alias("group_size"))
              .select("depth", "name", "group_size", F.col("best.doc_id").alias("keep_id"),
                      F.col("best.row").alias("keep_row")))
    return (identity.join(groups, ["depth", "name"])
            .select("doc_id", "keep_id", "group_size",
                    (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates in the documents table."""
    return same_texts(load(spark, data_dir, "documents"))
