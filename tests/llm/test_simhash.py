"""Fingerprints against a plain vote count, and the search against all pairs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tablecraft.llm.simhash import as_text, count_near, fingerprints, likeness, near_fingerprints

SCHEMA = "fingerprint ARRAY<BIGINT>"


def signed(value):
    return value - (value >> 63 << 64)


def test_votes_of_word_pairs(spark):
    texts = ["a b c", "A  b\tc\n", "one", "", None, " \n", "x y x y x y z", "é 中 é 中", "w " * 70_000 + "end"]
    docs = spark.createDataFrame([(i % 7, t, "x") for i, t in enumerate(texts)], "doc_id INT, text STRING, _row STRING")
    rows = docs.withColumn("i", F.monotonically_increasing_id()).select("doc_id", "text", "i")
    got = {r.text: r.fingerprint for r in fingerprints(rows.withColumn("t", F.col("text")), ["i", "t"])
           .withColumnRenamed("t", "text").collect()}
    assert len(got) == len(texts)
    for text in texts:
        words = (text or "").lower().split()
        terms = [tuple(words[i:i + 2]) for i in range(max(len(words) - 1, min(len(words), 1)))]
        want = [0, 0]
        if terms:
            distinct = sorted(set(terms))
            frame = spark.createDataFrame([(*t, None)[:2] for t in distinct], "a STRING, b STRING")
            h = F.xxhash64("a", "b")
            hashes = {(r.a, r.b) if r.b is not None else (r.a,): (r.h, r.g) for r in frame.select(
                "a", "b", h.alias("h"), F.xxhash64(F.lit(1), h).alias("g")).collect()}
            for i in range(2):
                for bit in range(64):
                    votes = sum(terms.count(t) if len(terms) < 100 else (69_999 if t == ("w", "w") else 1)
                                for t in distinct if hashes[t][i] >> bit & 1)
                    want[i] |= (2 * votes > len(terms)) << bit
        assert got[text] == [signed(w) for w in want]


def test_search_finds_all_within_radius(spark):
    random.seed(3)
    base = [random.getrandbits(128) for _ in range(30)]
    values = base + [v ^ sum(1 << b for b in random.sample(range(128), k)) for v in base for k in range(1, 10)]
    values += values[:40]
    frame = spark.createDataFrame([([signed(v & (1 << 64) - 1), signed(v >> 64)],) for v in values], SCHEMA)
    queries = values[::5]
    asked = spark.createDataFrame([([signed(v & (1 << 64) - 1), signed(v >> 64)],) for v in queries], SCHEMA)
    counts = {tuple(r.fingerprint): r.n_near for r in count_near(asked, frame).collect()}
    assert counts == {(signed(a & (1 << 64) - 1), signed(a >> 64)):
                      sum((a ^ b).bit_count() <= 6 for b in values) for a in queries}
    for radius, leading in ((6, 2), (3, 1), (0, 1)):
        got = [(tuple(r.fingerprint), tuple(r.near), r.distance)
               for r in near_fingerprints(asked, frame, radius, leading).collect()]
        want = {((signed(a & (1 << 64) - 1), signed(a >> 64)), (signed(b & (1 << 64) - 1), signed(b >> 64)),
                 (a ^ b).bit_count()) for a in queries for b in values if (a ^ b).bit_count() <= radius}
        assert len(got) == len(set(got)) and set(got) == want


def test_likeness_follows_the_shared_text(spark):
    random.seed(5)
    words = [str(random.random()) for _ in range(3000)]
    texts = [" ".join(words[:1000]), " ".join(words[:900] + words[1000:1100]), " ".join(words[2000:])]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id INT, text STRING")
    a, b, c = (r.fingerprint for r in fingerprints(frame, ["doc_id"]).orderBy("doc_id").collect())
    near, far = spark.createDataFrame([(a, b), (a, c)], "a ARRAY<BIGINT>, b ARRAY<BIGINT>").select(
        likeness(F.col("a"), F.col("b")), as_text(F.col("a"))).collect()
    assert near[0] > 0.75 > far[0] and len(near[1]) == 32


def test_empty(spark):
    assert fingerprints(spark.createDataFrame([], "doc_id INT, text STRING"), ["doc_id"]).collect() == []
    assert near_fingerprints(*[spark.createDataFrame([], SCHEMA)] * 2).collect() == []
