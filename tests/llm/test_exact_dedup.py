"""Block naming against grouping by the texts themselves, also when hashes collide."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tablecraft.llm.exact_dedup import same_texts, short_hash


@pytest.mark.parametrize("block_hash", [short_hash, lambda block: F.length(block).cast("bigint")])
def test_groups(documents, block_hash):
    texts = [None, "", " \n", "a b", "ab", "a\tb ", "abc", "é" * 50, "é " * 50, "x" * 100,
             "x" * 101, "x" * 99 + "y", "y" + "x" * 99, "x " * 100, "q" * 1000, "q" * 999 + "r", "q" * 1000]
    rows = list(enumerate(texts))
    bare = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in rows}
    got = {r.doc_id: tuple(r)[1:] for r in same_texts(documents(rows), 16, block_hash).collect()}
    for i, text in rows:
        group = [j for j, _ in rows if bare[j] == bare[i]]
        keep = min(group, key=lambda j: (-len(texts[j] or ""), j))
        digest = hashlib.sha256(bare[i].encode()).hexdigest()
        assert got[i] == (keep, len(group), keep == i, digest)


def test_repeated_ids_and_empty_table(documents):
    assert sorted(r.kept for r in same_texts(documents([(1, "a"), (1, "a")])).collect()) == [False, True]
    assert same_texts(documents([])).collect() == []
