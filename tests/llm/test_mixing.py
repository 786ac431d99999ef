"""Budgets, prefix sums and repeats of the source mix."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from tablecraft.llm.mixing import mix_sources, mixed_documents

SCHEMA = "doc_id BIGINT, text STRING, source STRING, size STRING"


def targets(sizes, weights=(5, 2, 1)):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode())
    weight = {s: weights[i % 3] for i, s in enumerate(names + [None] * (None in sizes))}
    goal, free, out = 1.5 * sum(sizes.values()), set(sizes), {}
    while free:
        level = (goal - sum(out.values())) / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * level > 2 * sizes[s]}
        out.update({s: 2.0 * sizes[s] for s in over} if over else
                   {s: weight[s] * level for s in free})
        free -= over or free
    return out


def test_each_source_meets_its_target(spark):
    rows = [(i, " ".join("w" * (i % 40)), ["a", "b", "é", "Z", None, "big"][i % 6 if i % 3 else 5], "x")
            for i in range(600)] + [(600, None, "a", "x"), (601, " \n", "empty", "x")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {r.doc_id: r for r in mix_sources(docs).collect()}
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, text, source, _ in rows:
        size = len(re.findall(r"\S+", text or ""))
        assert got[i].size == size and 0 <= got[i].taken <= 2 * size
        sizes[source] += size
        taken[source] += got[i].taken
    for source, target in targets(sizes).items():
        some = next(got[i] for i, _, s, _ in rows if s == source)
        assert some.target == pytest.approx(target) and some.source_size == sizes[source]
        assert abs(taken[source] - target) <= 0.51
    again = {r.doc_id: r for r in mix_sources(docs.repartition(2)).collect()}
    assert again == got
    assert mixed_documents(docs).columns == docs.columns


def test_empty(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
