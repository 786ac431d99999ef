"""Term counts and divergences against a plain version in whole numbers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tablecraft.llm.divergence import bucket_of, find_pilots, slots_for, source_divergence
from tablecraft.llm.textscan import mix

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, shard STRING, count STRING"


def plain_version(rows, min_docs, top):
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    docs = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(upper)))
            for text, lang, source in rows]
    spread, counts, out = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, terms in docs:
        spread[lang].update(set(terms))
    kept = {lang: {t for t, n in c.items() if n >= min_docs} for lang, c in spread.items()}
    for lang, source, terms in docs:
        counts[lang, source].update(t for t in terms if t in kept[lang])
    share = lambda c, t, v: 1 + 10**9 * (c[t] + 2) // (c.total() + 2 * v)
    gap = lambda p, q: (p - q) ** 2 // (p + q)
    for (lang, source), c in counts.items():
        v, whole = len(kept[lang]), sum((d for (x, _), d in counts.items() if x == lang), Counter())
        pairs = [(-sum(gap(share(c, t, v), share(d, t, v)) for t in kept[lang]), s.encode())
                 for (x, s), d in counts.items() if x == lang and s != source]
        terms = [(-gap(share(c, t, v), share(whole, t, v)), t.encode()) for t in c
                 if share(c, t, v) > share(whole, t, v)]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("shard_terms, round_terms", [(4096, 1 << 20), (8, 16)])
def test_same_as_plain_version(spark, shard_terms, round_terms):
    random.seed(4)
    words = [f"{a}{b}" for a in ("ka", "Lo", "mé", "中", "😀") for b in ("x", "yy", "Z", "é", "q-r", "1s", "")]
    rows = [(" ".join(random.choices(words[i % 5:], k=30)), random.choice(["en", "de", None]),
             random.choice(["a", "b", "é", None, "hot", "hot", "hot"])) for i in range(400)]
    rows += [(None, "en", "a"), ("", "en", "only empty"), ("rare", "xx", "a"), ("1 2 3", "xx", "b"),
             ("Ka " * 100_000, "en", "b"), *[("same same", "en", "hot")] * 20]
    data = [(i // 2, *row, "x", "y") for i, row in enumerate(rows)]
    got = source_divergence(spark.createDataFrame(data, SCHEMA).repartition(5), 10, 10, shard_terms, round_terms)
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got)) and set(got) == plain_version(rows, 10, 10)


@pytest.mark.parametrize("size", [1, 2, 3, 10, 4000])
def test_hash_is_perfect_and_minimal(size):
    hashes = mix(np.arange(1, size + 1, dtype=np.uint64))
    pilots = find_pilots(hashes)
    slots = slots_for(hashes, pilots[bucket_of(hashes, size)], size)
    assert sorted(slots) == list(range(size))


def test_empty(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
