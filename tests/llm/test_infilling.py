"""Infilling examples against a plain version, and the way back to the text."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tablecraft.llm.infilling import Markers, infilling_examples, restored_text

TEXTS = [None, "", "\n", "\n\n", "one line", "one\ntwo", "one\ntwo\n", "é\nß中\n😀x\n\nq", "a <P> b",
         "<M>", "<", "x<\n>P>\n<S", "tab\r\nreturn\r\n", "中" * 50, "\n".join("ab é 😀"[i % 7:] for i in range(5000)),
         "long " * 300_000]


def plain_version(doc_id, text, unit, infilled, suffix_first):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(units)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in Markers()) or h[2] % 100 >= infilled:
        return n, "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit, infilled", [("line", 100), ("character", 70)])
def test_same_as_plain_version(documents, unit, infilled):
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(5 * len(TEXTS))]
    examples = infilling_examples(documents(rows), unit, infilled)
    got = {r.doc_id: r for r in examples.withColumn(
        "restored", restored_text(F.col("output"), F.col("form"))).collect()}
    assert len(got) == len(rows) and {r.form for r in got.values()} == {"plain", "psm", "spm"}
    for i, text in rows:
        assert tuple(got[i])[1:-1] == plain_version(i, text, unit, infilled, 50)
        assert got[i].restored == (text or "")


def test_repeated_and_missing_ids_and_empty_table(documents):
    rows = [(1, "a\nb"), (1, "a\nb"), (None, "c\nd")]
    got = infilling_examples(documents(rows)).collect()
    assert len(got) == 3 and len({r.output for r in got if r.doc_id == 1}) == 1
    assert infilling_examples(documents([])).collect() == []


@pytest.mark.parametrize("markers", [("<P>", "<S>", ""), ("<P>", "P>", "<M>"), ("ab", "bc", "x"), ("a", "a", "b")])
def test_markers_that_overlap_are_refused(documents, markers):
    with pytest.raises(ValueError):
        infilling_examples(documents([(1, "a")]), markers=Markers(*markers))
