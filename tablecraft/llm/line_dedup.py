"""Removal of boilerplate lines that recur across sites.

How far a line spreads is the number of distinct sites that carry it. Sites are
gathered in one HyperLogLog sketch for each line hash; sketches merge in the
aggregation, so a line that half the corpus carries costs no more than others.
Lines whose estimate is near the threshold get an exact distinct count.
"""

from __future__ import annotations

from math import sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.common import small_side, stored, whole_rows
from tablecraft.tables import load

MIN_SITES = 10
SKETCH_BITS = 12


WHITE_SPACE = " \t\n\x0b\f\r"


def bare(line: Column) -> Column:
    """The line without the white space around it."""
    return F.btrim(line, F.lit(WHITE_SPACE))


def line_key(line: Column) -> Column:
    """Names a line by 96 bits, whatever white space surrounds it."""
    return F.struct(F.xxhash64(bare(line)).alias("a"), F.hash(bare(line)).alias("b"))


def spread_lines(lines: DataFrame, min_sites: int, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Keys of lines on at least ``min_sites`` sites, each with its first document."""
    error = 3 * 1.04 / sqrt(1 << sketch_bits) * min_sites
    margin = max(1.0, error)
    estimates = stored(lines.groupBy("key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("sites"),
        F.min("doc_id").alias("first_doc")), "spread")
    near = estimates.where(F.abs(F.col("sites") - min_sites) <= margin)
    exact = (lines.join(near, "key").groupBy("key", "first_doc")
             .agg(F.countDistinct("site").alias("sites")).where(F.col("sites") >= min_sites))
    sure = estimates.where(F.col("sites") > min_sites + margin)
    return sure.select("key", "first_doc").union(exact.select("key", "first_doc"))


def remove_boilerplate(docs: DataFrame, site_col: str = "source", min_sites: int = MIN_SITES
                       ) -> DataFrame:
    """``docs`` with lines that ``min_sites`` or more sites carry taken out of ``text``.

    Every document stays, with all its columns. The document with the smallest
    ``doc_id`` keeps its copy of a line, so nothing leaves the corpus altogether.
    A document made of such lines alone is a copy of others rather than a page with
    boilerplate; it is left as it is, for the removal of duplicate documents. Blank
    lines, NULL texts and NULL sites count for nothing. Line breaks are line feeds.
    """
    lines, text_name = F.split("text", "\n"), F.xxhash64("text")
    every = (docs.select("doc_id", text_name.alias("text_name"), F.col(site_col).alias("site"),
                         F.posexplode(lines).alias("at", "line"))
             .where(bare(F.col("line")) != "")
             .select("doc_id", "text_name", "site", "at", line_key(F.col("line")).alias("key")))
    # A line on so many sites occurs at least as often; most lines end here.
    often = stored(every.groupBy("key").agg(F.count("*").alias("n"))
                   .where(F.col("n") >= min_sites).select("key"), "often")
    repeated = stored(every.join(small_side(often, often.count()), "key"), "repeated")
    spread = stored(spread_lines(repeated, min_sites), "boilerplate")
    later = F.col("doc_id") != F.col("first_doc")
    # Lines go by their places, so a text of very many lines takes no longer for each.
    cuts = (repeated.join(small_side(spread, spread.count()), "key").groupBy("doc_id", "text_name")
            .agg(F.collect_set(F.when(later, F.col("at"))).alias("cut"),
                 F.collect_set(F.when(~later, F.col("at"))).alias("first"))
            .where("size(cut) > 0"))
    joined = (whole_rows(docs).withColumn("text_name", F.xxhash64("row.text"))
              .join(cuts, ["doc_id", "text_name"], "left")
              .withColumn("lines", F.when(F.col("cut").isNotNull(), F.split("row.text", "\n"))))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "cut")
    joined = joined.withColumn("kept", F.when(F.col("cut").isNotNull(), kept))
    has_own = F.exists(F.array_except("kept", "first"), lambda at: bare(F.get("lines", at)) != "")
    text = (F.when(has_own, F.array_join(F.transform("kept", lambda at: F.get("lines", at)), "\n"))
            .otherwise(F.col("row.text")))
    return joined.select(*[text.alias(name) if name == "text" else F.col("row").getField(name).alias(name)
                           for name in docs.columns])


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table without lines that recur across sources."""
    return remove_boilerplate(load(spark, data_dir, "documents"))
