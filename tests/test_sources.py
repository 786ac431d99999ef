"""Readers and writers on small made-up files, including malformed ones."""

from __future__ import annotations

import os

import pytest
from tablecraft.session import work_dir
from tablecraft.sources import files

SCHEMA = "id STRING, n INT, tag STRING"

# Made-up JSON lines for the test: two good, one cut short, one with text
# where a number belongs, one with a bare number in a text field.
LINES = [
    '{"id": "a", "n": 1, "tag": "x"}',
    '{"id": "b", "n": 2}',
    '{"id": "c", "n": 3, "ta',
    '{"id": "d", "n": "seven", "tag": "y"}',
    '{"id": "e", "n": 5, "tag": 5}',
]


def write_lines(spark, lines, name="in.json"):
    folder = work_dir(spark, "src").removeprefix("file:")
    os.makedirs(folder)
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_permissive_keeps_every_line(spark):
    rows = files.read_permissive(spark, write_lines(spark, LINES), SCHEMA).collect()
    got = {r.id: r for r in rows if r.id}
    assert len(rows) == 5
    assert got["a"]._corrupt_record is None and got["b"].tag is None
    assert got["d"].n is None and got["d"].tag == "y" and got["d"]._corrupt_record == LINES[3]
    cut = [r for r in rows if r.id is None]
    assert len(cut) == 1 and cut[0]._corrupt_record == LINES[2]
    assert got["e"].tag == "5"


def test_drop_malformed_is_stable_whatever_is_read(spark):
    df = files.read_drop_malformed(spark, write_lines(spark, LINES), SCHEMA)
    assert sorted(r.id for r in df.collect()) == ["a", "b", "e"]
    assert df.count() == 3
    assert df.select("id").count() == 3


def test_fail_fast_raises_on_malformed(spark):
    with pytest.raises(Exception, match="(?i)malformed"):
        files.read_fail_fast(spark, write_lines(spark, LINES), SCHEMA).collect()
    clean = files.read_fail_fast(spark, write_lines(spark, [LINES[0], LINES[1]]), SCHEMA)
    assert clean.count() == 2


def test_quarantine_accounts_for_every_line(spark):
    out = work_dir(spark, "quarantine")
    good, bad_dir = files.read_quarantine(spark, write_lines(spark, LINES), SCHEMA, out)
    bad = files.read_quarantined_lines(spark, bad_dir).collect()
    assert sorted(r.id for r in good.collect()) == ["a", "b", "e"]
    assert sorted(r.line for r in bad) == sorted([LINES[2], LINES[3]])
    assert good.count() + len(bad) == len(LINES)


def test_read_if_exists_gives_empty_frame(spark):
    df = files.read_if_exists(spark, work_dir(spark, "absent"), SCHEMA)
    assert df.count() == 0 and df.schema.simpleString() == "struct<id:string,n:int,tag:string>"


def test_csv_round_trip_keeps_quotes_commas_newlines_and_spaces(spark):
    rows = [("a, b", 1, 'say "hi"'), (" padded ", None, "two\nlines"), ("", 3, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = work_dir(spark, "csv")
    files.write_csv(df.coalesce(1), out)
    back = files.read_csv_typed(spark, out, SCHEMA).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(
        [("a, b", 1, 'say "hi"'), (" padded ", None, "two\nlines"), (None, 3, None)], key=repr)


def test_typed_csv_turns_bad_cells_into_null(spark):
    path = write_lines(spark, ["id,n,tag", "a,1,x", "b,not-a-number,y"], "in.csv")
    got = sorted(map(tuple, files.read_csv_typed(spark, path, SCHEMA).collect()))
    assert got == [("a", 1, "x"), ("b", None, "y")]


def test_multiline_json_documents(spark):
    # A made-up pretty-printed nested record, as a change feed would export it.
    doc = '''[
  {"FID": "00ab", "CaptureID": 7,
   "info": {"name": "lane", "gain": {"up": 3, "down": 1.5}, "streets": ["a", "b"]}},
  {"FID": "00ac", "CaptureID": 8, "info": null}
]'''
    path = write_lines(spark, [doc], "doc.json")
    rows = files.read_json_multiline(spark, path).orderBy("CaptureID").collect()
    assert [r.FID for r in rows] == ["00ab", "00ac"]
    assert rows[0].info.gain.down == 1.5 and rows[0].info.streets == ["a", "b"]
    assert rows[1].info is None
