"""Archives must give back exactly the pages that went in."""

from __future__ import annotations

import gzip
import hashlib

import pytest

from tablecraft.llm.warc import (Page, archive_pages, decode_record, encode_record, members,
                                 read_pages)
from tablecraft.session import work_dir

SCHEMA = "page_id BIGINT, url STRING, html STRING, sha1 STRING"
BIG = "é<p>\r\n\r\nWARC/1.1\r\n" * 90


def test_round_trip(spark):
    rows = [(1, "http://a/\nb", BIG, "x"), (2, None, BIG, "x"), (9, "u", BIG, None),
            (3, "v", None, "x"), (4, "w", "", "x"), (5, "x", "short", "x"), (6, "y", "short", "x"),
            (7, "z", "other" * 100_000, "x"), (7, "z", "other" * 100_000, "x")]
    folder = work_dir(spark, "warc-test")
    archives = archive_pages(spark.createDataFrame(rows, SCHEMA).repartition(3), folder,
                             archive_bytes=200)
    got = {(r.page_id, r.url): r for r in read_pages(archives, folder).collect()}
    assert archives.count() > 3 and read_pages(archives, folder).count() == len(rows)
    for page_id, url, html, _ in rows:
        r = got[page_id, url and url.replace("\n", "%0A")]
        payload = (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        if page_id in (1, 2):
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", 9, None)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)


def test_no_pages(spark):
    folder = work_dir(spark, "warc-test")
    archives = archive_pages(spark.createDataFrame([], SCHEMA), folder)
    assert read_pages(archives, folder).collect() == []


def test_damage_is_noticed(tmp_path):
    record = gzip.decompress(encode_record(Page(1, "u", b"payload", None), "2024-01-01T00:00:00Z"))
    assert decode_record(record)[0] == 1
    for bad in (record.replace(b"payload\r\n", b"pAyload\r\n"), record[:-1], b"x" + record):
        with pytest.raises(ValueError):
            decode_record(bad)
    path = tmp_path / "cut.warc.gz"
    path.write_bytes(gzip.compress(record)[:-3])
    with open(path, "rb") as source, pytest.raises(ValueError):
        list(members(source))
