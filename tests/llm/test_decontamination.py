"""The inverted index against a direct search for every window."""

from __future__ import annotations

import hashlib
import random
import re

from tablecraft.llm.decontamination import contamination_report, find_passages, without_benchmark


def words_of(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def brute_force(docs, items):
    out = {}
    for i, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item_id, item in items:
            item = words_of(item)
            for k in range(max(1, len(item) - 9)) if item else []:
                window = item[k:k + 10]
                for s in range(len(words) - len(window) + 1):
                    if words[s:s + len(window)] == window:
                        hit |= set(range(s, s + len(window)))
                        found.add(str(item_id))
        ids = ",".join(sorted(found))
        out[i] = (len(words), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hit))
    return out


def test_hits_equal_direct_search(spark, documents):
    rnd = random.Random(3)
    vocabulary = ["a", "b", "É", "é", "Zo", "x1", "the", "of", "rare"]
    text = lambda n: " ".join(rnd.choice(vocabulary) for _ in range(n))
    items = [(i, text(rnd.choice([1, 2, 3, 9, 10, 25]))) for i in range(14)]
    items += [(20, None), (21, "  --"), (2, items[5][1]), (22, "absent word"), (23, "a a a a a a a a a a a a")]
    docs = [(i, text(rnd.choice([0, 5, 30, 80]))) for i in range(60)]
    docs += [(100 + i, f"x, {t and t.upper()}; y {t}") for i, (_, t) in enumerate(items)]
    docs += [(200, None), (201, ""), (202, "a " * 50)]
    bench = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    want = brute_force(docs, items)
    frame = documents(docs)
    assert {r[0]: tuple(r)[1:] for r in contamination_report(frame, bench).collect()} == want
    clean = without_benchmark(frame, bench)
    assert clean.columns == frame.columns
    assert sorted(r.doc_id for r in clean.collect()) == sorted(i for i, w in want.items() if not w[4])


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id BIGINT, text STRING")
    assert contamination_report(documents([(1, "a b")]), none).first()[1:4] == (2, 0, 0)
    assert contamination_report(documents([]), none).collect() == []


def test_proximity(spark):
    index = spark.createDataFrame([(1, 1, 0), (2, 1, 3), (3, 1, 4), (1, 2, 0), (2, 2, 9), (3, 2, 2)],
                                  "term_id BIGINT, doc_id BIGINT, pos INT")
    phrases = spark.createDataFrame([("p", [1, 2, 3])], "phrase STRING, term_ids ARRAY<BIGINT>")
    assert find_passages(index, phrases).collect() == []
    assert [r.doc_id for r in find_passages(index, phrases, slop=2).collect()] == [1]
