"""Boilerplate lines go, copies and rare lines stay."""

from __future__ import annotations

from tablecraft.llm.line_dedup import remove_boilerplate

SCHEMA = "doc_id BIGINT, key STRING, text STRING, source STRING"


def test_lines_on_many_sites_go(spark):
    rows = [(i, "k", f"own text number {i} of this page\n  accept cookies\r\n\nmore {i}", f"s{i % 12}")
            for i in range(24)]
    rows += [(100 + i, "k", f"other {i} text on the page\nseen on nine sites", f"s{i % 9}") for i in range(40)]
    rows += [(200 + i, "k", "the same article on every site", f"s{i}") for i in range(12)]
    rows += [(300, "k", None, "s1"), (301, "k", "", None), (302, "k", "accept cookies", "s1")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = {r.doc_id: r for r in remove_boilerplate(docs).collect()}
    assert len(got) == len(rows) and remove_boilerplate(docs).columns == docs.columns
    for i, key, text, source in rows:
        cleaned = text.replace("  accept cookies\r\n", "") if 0 < i < 24 else text
        assert tuple(got[i]) == (i, key, cleaned, source)


def test_short_pages_lose_boilerplate_and_copies_stay_whole(spark):
    menu = [f"a long line of the menu that every site carries, part {i}" for i in range(3)]
    article = "\n".join(f"paragraph {i} of an article that many sites print" for i in range(4))
    rows = [(i, "k", "\n".join([*menu, f"own {i}"]), f"s{i}") for i in range(12)]
    rows += [(100 + i, "k", article, f"s{i}") for i in range(12)]
    # The first page with a footer is otherwise a copy: the footer is no text of its own.
    rows += [(200 + i, "k", f"{article}\nfooter", f"s{i}") for i in range(12)]
    got = {r.doc_id: r.text for r in remove_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, _, text, _ in rows:
        assert got[i] == (f"own {i}" if 0 < i < 12 else text)


def test_empty(spark):
    assert remove_boilerplate(spark.createDataFrame([], SCHEMA)).collect() == []


def test_white_space_alone_is_no_text(spark):
    article = [f"paragraph {i} that many sites print" for i in range(3)]
    rows = [(i, "k", "\n".join(article), f"s{i}") for i in range(12)]
    rows += [(50 + i, "k", "\r\n".join([*article, blank]), f"s{i}") for i, blank in enumerate(["\t", "\r", " \x0b\f ", ""])]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {r.doc_id: r.text for r in remove_boilerplate(docs).collect()} == {i: text for i, _, text, _ in rows}


def test_long_text_and_repeated_ids(spark):
    menu = [f"entry {i} of a very long menu" for i in range(50_000)]
    own = [f"own line {i}" for i in range(50_000)]
    long = [line for pair in zip(menu, own) for line in pair]
    rows = [(i, "k", "\n".join(menu[:25_000] if i else menu), f"s{i}") for i in range(11)]
    rows += [(20, "k", "\n".join(long), "s11"), (21, "k", "x\nentry 1 of a very long menu", "s1"),
             (21, "k", "entry 1 of a very long menu\ny", "s2")]
    got = [(r.doc_id, r.text) for r in remove_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert dict(got)[20] == "\n".join([line for i, line in enumerate(long) if i % 2 or i >= 50_000])
    assert sorted(text for i, text in got if i == 21) == ["x", "y"] and len(got) == len(rows)
