"""From raw documents to a training mix, in stages that each read the last one's result.

    python corpus_pipeline.py TABLES_DIR OUTPUT_DIR

``STAGES`` names the stages in order. Every stage takes the documents that the
one before kept and returns those that it keeps; the last returns the mix.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from tablecraft.llm.common import stored
from tablecraft.llm.decontamination import without_benchmark
from tablecraft.llm.line_dedup import remove_boilerplate
from tablecraft.llm.mixing import mixed_documents
from tablecraft.llm.ngram_join import first_of_groups
from tablecraft.llm.toxicity import without_toxic
from tablecraft.session import build_session
from tablecraft.tables import load


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not read as toxic."""
    return without_toxic(docs, load(spark, sf_dir, "labels"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that recur across sources."""
    return remove_boilerplate(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return first_of_groups(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_benchmark(docs, load(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them."""
    return mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored before the next."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(build_session(app_name="corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
