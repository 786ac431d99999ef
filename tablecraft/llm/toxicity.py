"""Toxicity scores from gradient-boosted trees over a few dense features.

Toxic vocabulary is learned as word beginnings that labelled toxic texts have
and clean ones lack. Each text is then described by the density of such words,
how often a second-person word stands near them, and its rates of capitals,
punctuation and disguised spellings. Boosted trees turn the features into a
score and an isotonic fit on other labelled rows turns that into a probability.
Labels, language, source and id never enter the features.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.common import small_side, stored, without_ids
from tablecraft.llm.textscan import (LOWER_VALUES, Texts, Words, distinct, find_words, run_starts,
                                     span_hashes, text_blocks)
from tablecraft.tables import load

THRESHOLD = 0.7
# Labelled rows that trees and calibration are fitted on.
FIT_ROWS = 50_000
# The share of toxic texts that must have a lexicon entry. It bounds the lexicon by the length
# of texts, not by their number: to 100,000 times the stems of a mean toxic text.
LEAST_SHARE = 1e-5
# How much likelier a lexicon entry is in toxic texts, at least, and by how many standard errors.
LEAST_RATIO = 2.0
SURE = 2.0

# Words by which a text speaks to its reader, in English, French, German and Spanish.
SECOND_PERSON = ["you", "your", "yours", "u", "tu", "toi", "te", "ton", "ta", "vous", "votre",
                 "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tú", "ti", "usted", "vosotros"]
NEAR_WORDS = 5
STEM_CHARS = (4, 5, 6)

U64 = np.uint64
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def first_bytes(texts: Texts, words: Words) -> np.ndarray:
    """Each word's first eight bytes as one number, A-Z lowered."""
    data = np.append(LOWER[texts.data], np.zeros(8, np.uint8))
    code = np.zeros(len(words.starts), U64)
    for k in range(8):
        at = words.starts + k
        code |= np.where(at < words.ends, data[at], 0).astype(U64) << U64(8 * k)
    return code


def stems(texts: Texts, words: Words) -> dict[int, np.ndarray]:
    """A hash of each word's first characters, A-Z lowered, for each length of ``STEM_CHARS``.

    Lengths count characters, not bytes, so that every script gets stems of the same length.
    A shorter word is its own stem. Stems of different lengths never share a hash.
    """
    begins = np.flatnonzero((texts.data & np.uint8(0xC0)) != 0x80)
    first, begins = np.searchsorted(begins, words.starts), np.append(begins, len(texts.data))
    values = np.take(LOWER_VALUES, texts.data)
    ends = {k: np.minimum(begins[np.minimum(first + k, len(begins) - 1)], words.ends) for k in STEM_CHARS}
    return {k: span_hashes(values, words.starts, ends[k]) << U64(3) | U64(k) for k in STEM_CHARS}


SECOND_PERSON_CODES = np.sort(np.array(
    [int.from_bytes(w.encode().ljust(8, b"\0"), "little") for w in SECOND_PERSON], U64))


def is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts each stem occurs; the batches hold one label each way."""
    for batch in batches:
        for toxic in (0, 1):
            part = batch.filter(pa.compute.equal(batch.column("toxic"), toxic))
            for texts in text_blocks(iter([part.select(["doc_id", "text"])])):
                words = find_words(texts)
                found = stems(texts, words)
                once = [distinct(found[k][i:j]) for k in STEM_CHARS
                        for i, j in zip(words.first[:-1], words.first[1:])]
                every = np.sort(np.concatenate(once))
                begins = run_starts(every)
                counts = np.diff(np.append(begins, len(every)))
                yield pa.record_batch([
                    pa.array(every[begins].view(np.int64)), pa.array(counts * toxic, pa.int64()),
                    pa.array(counts * (1 - toxic), pa.int64())], names=["stem", "toxic", "clean"])


def learn_lexicon(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Stems that mark toxic texts, sorted, and the logarithms of their ratios.

    A stem's ratio is its smoothed share of the toxic texts over that of the clean ones, so
    it doesn't depend on how rare toxic texts are. A stem needs over three toxic texts, at
    least ``LEAST_SHARE`` of them, and a ratio above ``LEAST_RATIO`` by ``SURE`` standard
    errors, which keeps chance finds out. All such stems are kept.
    """
    toxic, clean = labelled.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    ratio = (F.log((F.col("toxic") + 0.5) / (toxic + 1.0))
             - F.log((F.col("clean") + 0.5) / (clean + 1.0)))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    found = (labelled.select("doc_id", "text", "toxic")
             .mapInArrow(count_stems, "stem BIGINT, toxic BIGINT, clean BIGINT")
             .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where((F.col("toxic") > 3) & (F.col("toxic") >= LEAST_SHARE * toxic))
             .where(ratio - SURE * error > float(np.log(LEAST_RATIO)))
             .select("stem", ratio.alias("ratio")).toArrow())
    codes, odds = found["stem"].to_numpy().view(U64), found["ratio"].to_numpy()
    order = np.argsort(codes)
    return codes[order], odds[order]


def describe(batches: Iterator[pa.RecordBatch], lexicon: np.ndarray,
             odds: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The feature vector of every text."""
    for texts in text_blocks(batches):
        words = find_words(texts)
        found, count = stems(texts, words), len(texts.ids)
        text_of = np.repeat(np.arange(count), np.diff(words.first))
        weight = np.zeros(len(text_of))
        for code in found.values() if len(lexicon) else ():
            at = np.minimum(np.searchsorted(lexicon, code), len(lexicon) - 1)
            weight = np.maximum(weight, np.where(lexicon[at] == code, odds[at], 0))
        hits = np.flatnonzero(weight > 0)
        spoken = np.flatnonzero(is_in(first_bytes(texts, words), SECOND_PERSON_CODES))
        # A text's own second-person words among the nearest on either side of a hit.
        near = np.zeros(len(hits), bool)
        if len(spoken):
            after = np.searchsorted(spoken, hits)
            for side in (after - 1, after):
                other = spoken[np.clip(side, 0, len(spoken) - 1)]
                near |= (np.abs(other - hits) <= NEAR_WORDS) & (text_of[other] == text_of[hits])

        data = texts.data
        upper = (data - np.uint8(65)) < 26
        letter = upper | ((data - np.uint8(97)) < 26) | (data > 127)
        mark = (data > 32) & (data < 127) & ~letter & ~((data - np.uint8(48)) < 10)
        hidden = np.zeros(len(data), bool)
        hidden[1:-1] = letter[:-2] & letter[2:] & ~letter[1:-1] & (data[1:-1] > 32) & (data[1:-1] != 39)

        def per_text(flags: np.ndarray) -> np.ndarray:
            sums = np.append(0, np.cumsum(flags))
            return sums[texts.offsets[1:]] - sums[texts.offsets[:-1]]

        n_words = np.maximum(np.diff(words.first), 1)
        n_bytes = np.maximum(np.diff(texts.offsets), 1)
        n_hits = np.bincount(text_of[hits], minlength=count)
        strongest = np.zeros(count)
        np.maximum.at(strongest, text_of[hits], weight[hits])
        features = np.stack([
            n_hits / n_words, np.log1p(n_hits), strongest,
            np.bincount(text_of[hits], weights=near, minlength=count) / np.maximum(n_hits, 1),
            per_text(upper) / np.maximum(per_text(letter), 1), per_text(mark) / n_bytes,
            per_text(data == 33) / n_words, per_text(hidden) / n_words, np.log(n_words)], 1)
        width = features.shape[1]
        yield pa.record_batch([
            pa.array(texts.ids), pa.ListArray.from_arrays(
                pa.array(np.arange(0, (count + 1) * width, width), pa.int32()),
                pa.array(features.ravel()))], names=["doc_id", "features"])


def fit_scores(labelled: DataFrame, fit_rows: int) -> Callable[[DataFrame], DataFrame]:
    """Fit trees on two thirds of the labelled features and calibrate them on the rest.

    Returns a function that adds ``score`` to a frame with ``features``. With
    rows of one label only, or none, every text scores the share of toxic rows.
    """
    rows, toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    part = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(max(rows, 1)))
    sample = stored(labelled.where(part < fit_rows).withColumn(
        "calibrates", F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(3)) == 0), "labelled")
    folds = {(r[0], r[1]) for r in sample.select("calibrates", "toxic").distinct().collect()}
    if len(folds) < 4:
        base = toxic / rows if rows else 0.0
        return lambda df: df.withColumn("score", F.lit(float(base)))
    vector = array_to_vector("features").alias("vector")
    trees = GBTClassifier(featuresCol="vector", labelCol="toxic", maxDepth=3, maxIter=15, seed=1)
    model = trees.fit(sample.where("not calibrates").select(vector, "toxic"))

    def raw(df: DataFrame) -> DataFrame:
        return (model.transform(df.withColumn("vector", vector))
                .withColumn("raw", vector_to_array("probability")[1])
                .drop("vector", "rawPrediction", "probability", "prediction"))

    steps = IsotonicRegression(featuresCol="raw", labelCol="toxic").fit(
        raw(sample.where("calibrates")).select("raw", "toxic"))
    # A thousandth of the uncalibrated score keeps the order within a calibrated step.
    return lambda df: (steps.transform(raw(df)).withColumn(
        "score", 0.999 * F.col("prediction") + 0.001 * F.col("raw")).drop("raw", "prediction"))


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column | None = None,
                   fit_rows: int = FIT_ROWS) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for toxic) of every row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; NULL and other values are
    ignored). Documents for which ``held_out`` is true teach nothing. Trees and
    calibration are fitted on at most about ``fit_rows`` labelled rows, the
    vocabulary on all. NULL counts as an empty text; empty texts get a score too.
    """
    known = (labels.where("toxic in (0, 1)").groupBy("doc_id")
             .agg(F.max("toxic").cast("int").alias("toxic")))
    if held_out is not None:
        known = known.where(~held_out)
    known = stored(known, "labels")
    known = small_side(known, known.count())
    texts = docs.select("doc_id", "text")
    lexicon, odds = learn_lexicon(texts.join(known, "doc_id"))
    id_type = dict(docs.dtypes)["doc_id"]
    features = stored(texts.mapInArrow(lambda b: describe(b, lexicon, odds),
                                       f"doc_id {id_type}, features ARRAY<DOUBLE>"), "features")
    scored = fit_scores(features.join(known, "doc_id"), fit_rows)(features)
    return scored.select("doc_id", "score")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    return without_ids(docs, score_toxicity(docs, labels).where(F.col("score") >= threshold))


def is_held_out(remainders: int, which: int = 1) -> Column:
    """Whether a document is set aside, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % remainders == which


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the documents table; a third of it is held out from learning."""
    scores = score_toxicity(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"),
                            held_out=is_held_out(3))
    return scores.select("doc_id", is_held_out(3).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
