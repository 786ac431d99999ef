"""Counts and base scores against a direct computation; the model must predict better."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log10

import pytest

from tablecraft.llm import lm_scoring
from tablecraft.llm.lm_scoring import score_texts
from tablecraft.llm.toxicity import is_held_out


def tokens(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", low) + [None]


@pytest.mark.parametrize("frequent", [1 << 16, 50])
def test_scores(documents, monkeypatch, frequent):
    monkeypatch.setattr(lm_scoring, "FREQUENT", frequent)
    rnd = random.Random(2)
    follows = {f"w{i}": [f"w{rnd.randrange(200)}" for _ in range(3)] for i in range(200)}
    rows = [(1000, None), (1001, ""), (1002, "never seen"), (1003, "W1 w1\x0bÉ é")]
    for i in range(300):
        word, text = "w0", []
        for _ in range(rnd.randrange(80)):
            word = rnd.choice(follows[word]) if rnd.random() < .9 else f"rare{rnd.randrange(900)}"
            text.append(word)
            word = word if word in follows else "w5"
        rows.append((i, " ".join(text)))
    got = {r.doc_id: r for r in score_texts(documents(rows), is_held_out(5)).collect()}
    counts = Counter(t for i, text in rows if not got[i].held_out for t in tokens(text))
    total = sum(counts.values())
    assert len(got) == len(rows)
    for i, text in rows:
        row, own = got[i], tokens(text)
        assert (row.n_tokens, row.train_tokens) == (len(own), total)
        assert row.n_known == sum(counts[t] > 0 for t in own)
        assert row.base_score == pytest.approx(sum(
            log10((counts[t] + .5) / (total + .5 * (len(counts) + 1))) for t in own))
        assert row.score < 0
    held = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) * (0.9 if frequent > 50 else 1.0)


def test_rare_pairs_count(documents, monkeypatch):
    """Which words and pairs are frequent decides where they are counted, never the score."""
    rnd = random.Random(3)
    # Half of the rows are one text, which must weigh as often as it occurs.
    rows = [(i, "the same text again" if i % 2 else " ".join(
        f"w{int(rnd.paretovariate(.7)) % 500}" for _ in range(rnd.randrange(60)))) for i in range(400)]
    scores = []
    for frequent, pairs in ((1 << 16, 1 << 22), (1 << 16, 300), (40, 100)):
        monkeypatch.setattr(lm_scoring, "FREQUENT", frequent)
        monkeypatch.setattr(lm_scoring, "PAIRS", pairs)
        scores.append({r.doc_id: (r.score, r.base_score, r.n_known)
                       for r in score_texts(documents(rows), is_held_out(5)).collect()})
    for other in scores[1:]:
        for i, _ in rows:
            assert other[i] == pytest.approx(scores[0][i])


def test_empty_table(documents):
    assert score_texts(documents([]), is_held_out(5)).collect() == []
