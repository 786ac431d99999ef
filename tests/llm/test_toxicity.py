"""Held-out accuracy of the toxicity scores on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tablecraft.llm.textscan import find_words, text_blocks
from tablecraft.llm.toxicity import is_held_out, learn_lexicon, score_toxicity, stems, without_toxic


def stem_codes(*words: str) -> set[int]:
    """The lexicon's codes of all stems of some words."""
    batch = pa.record_batch([pa.array([0]), pa.array([" ".join(words)])], names=["doc_id", "text"])
    texts = next(text_blocks(iter([batch])))
    return {int(c) for codes in stems(texts, find_words(texts)).values() for c in codes}


def test_held_out_accuracy(spark, documents):
    rnd = random.Random(5)
    plain = [f"w{i}" for i in range(300)]
    # Made-up insults: one stem with many endings, and one fixed word.
    insult = lambda: rnd.choice([f"grobble{rnd.choice('abcdefgh')}", "snorkface"])
    rows, labels = [(-1, None), (-2, "")], [(-1, 0, 1), (9_999, 1, 1), (5, None, 1)]
    for i in range(1200):
        words = [rnd.choice(plain) for _ in range(rnd.randrange(5, 80))]
        if toxic := i % 8 == 0:
            for _ in range(1 + len(words) // 20):
                words.insert(rnd.randrange(len(words)), insult())
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic), 0))
    docs = documents(rows)
    known = spark.createDataFrame(labels, "doc_id BIGINT, toxic INT, text INT")
    scored = (score_toxicity(docs, known, held_out=is_held_out(3))
              .withColumn("held_out", is_held_out(3)).collect())
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    tested = [r for r in scored if r.held_out and r.doc_id >= 0]
    right = sum((r.score >= 0.7) == (r.doc_id % 8 == 0) for r in tested)
    assert right / len(tested) > 0.97
    clean = without_toxic(docs, known)
    assert clean.columns == docs.columns and clean.where(F.col("doc_id") < 0).count() == 2


def test_stems_count_by_share_not_by_number(spark):
    # A made-up insult in every toxic text and, as toxic texts are few, in more clean ones.
    rows = [(i, "some plain words" + " grobbler" * (i < 90), int(i < 40)) for i in range(400)]
    lexicon, odds = learn_lexicon(spark.createDataFrame(rows, "doc_id BIGINT, text STRING, toxic INT"))
    assert set(lexicon.tolist()) == stem_codes("grobbler") and (odds > 1).all()


def test_stems_count_characters_in_every_script():
    assert len(stem_codes("grobbler")) == 3 and stem_codes("GROBbler") == stem_codes("grobblxx")
    # Made-up words: the first share six letters, the second three (six bytes in UTF-8).
    assert stem_codes("дурындак") == stem_codes("дурындой")
    assert not stem_codes("дурындак") & stem_codes("дурачина")
    assert len(stem_codes("ab")) == 3


def test_every_telling_stem_is_kept(spark):
    # 8,000 made-up insults of six letters, each in five toxic texts and no clean one.
    letters = "bcdfghjklmnpqrstvwxz"
    insults = ["".join(letters[i // 20 ** k % 20] for k in range(4)) + "xq" for i in range(8_000)]
    toxic = [(i, " ".join(insults[i % 100::100]), 1) for i in range(500)]
    clean = [(i, "some plain words", 0) for i in range(500, 3_000)]
    lexicon, _ = learn_lexicon(spark.createDataFrame(toxic + clean, "doc_id BIGINT, text STRING, toxic INT"))
    assert len(lexicon) == 24_000 and np.isin(np.array(sorted(stem_codes(*insults)), np.uint64), lexicon).all()


def test_without_labels_or_documents(spark, documents):
    none = spark.createDataFrame([], "doc_id BIGINT, toxic INT")
    assert score_toxicity(documents([(1, "a")]), none).first().score == 0
    assert score_toxicity(documents([]), none).collect() == []
