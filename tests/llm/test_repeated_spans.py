"""Removed passages against a direct search for every window."""

from __future__ import annotations

import random

from tablecraft.llm.repeated_spans import merged_groups, remove_repeats, symbol_layout


def brute_force(rows, window=50):
    first = {}
    texts = {i: (t or "").encode() for i, t in rows}
    for i in sorted(texts):
        for k in range(len(texts[i]) - window + 1):
            first.setdefault(texts[i][k:k + window], i)
    out = {}
    for i, data in texts.items():
        gone = [False] * len(data)
        for k in range(len(data) - window + 1):
            if first[data[k:k + window]] < i:
                gone[k:k + window] = [True] * window
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def test_equal_to_direct_search(documents):
    rnd = random.Random(4)
    text = lambda n: "".join(rnd.choice("abcdé ") for _ in range(n))
    shared = [text(n) for n in (49, 50, 51, 80, 300)]
    rows = [(0, None), (1, ""), (2, "x" * 49), (3, "x" * 50), (4, "x" * 200), (5, "ab" * 90), (6, "ba" * 90)]
    rows += [(i, "".join(rnd.choice([text(30), rnd.choice(shared), text(100)]) for _ in range(rnd.randrange(9))))
             for i in range(10, 90)]
    rows += [(200, rows[40][1]), (201, rows[40][1] + "!"), (202, rows[41][1][7:])]
    got = {r.doc_id: tuple(r)[1:4] + (bytes(r.kept),) for r in remove_repeats(documents(rows)).collect()}
    assert got == brute_force(rows)
    joined = remove_repeats(documents(rows), hashes_sent=0).collect()
    assert {r.doc_id: tuple(r)[1:4] + (bytes(r.kept),) for r in joined} == got


def test_symbols_cover_a_window_exactly():
    for window in range(1, 200):
        count, distance, width = symbol_layout(window)
        assert (count - 1) * distance + width == window and (count == 1 or distance <= width <= 8)


def test_merge_groups_equal_prefixes():
    import numpy as np
    rnd = random.Random(1)
    parts = [np.array([rnd.choice(b"ab") for _ in range(n)] + [255], np.uint8) for n in (40, 3, 77)]
    places, group = merged_groups(parts, 4)
    text = np.concatenate(parts)
    keys = {}
    for place, g in zip(places, group):
        if 255 not in (window := bytes(text[place:place + 4])) and len(window) == 4:
            assert keys.setdefault(window, g) == g
    assert len(set(keys.values())) == len(keys) and sorted(places) == list(range(len(text)))


def test_empty_table(documents):
    assert remove_repeats(documents([])).collect() == []
