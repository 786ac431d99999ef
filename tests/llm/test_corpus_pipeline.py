"""Each stage on a small corpus whose outcome is known, with columns named like its helpers."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from tablecraft.session import work_dir
from tablecraft.tables import load

EXTRA = ["_id", "_copies", "_keys", "_kept", "row", "doc", "key", "cut", "copies", "size", "col"]


def test_what_each_stage_keeps(spark):
    rnd = random.Random(8)
    words = [f"{a}{b}{c}" for a in "bdfgklm" for b in ("ar", "eno", "ilu") for c in ("sta", "po", "ric", "men")]
    texts = {i: " ".join(rnd.choices(words, k=60)) for i in range(600)}
    toxic = {i for i in texts if i % 6 == 5}
    for i in toxic:  # made-up insults
        texts[i] += " you grobbler, you snorkface grobbler"
    menu = "a menu line that every site carries"
    for i in range(0, 120, 6):
        texts[i] += f"\n{menu}"
    passage = " ".join(rnd.choices(words, k=30))
    copies, leaks = {600: 1, 601: 1, 602: 2}, {603, 604}
    texts |= {i: texts[of] + " end" * (i == 601) for i, of in copies.items()}
    texts |= {i: " ".join([*rnd.choices(words, k=40), passage, *rnd.choices(words, k=40)]) for i in leaks}
    texts |= {605: None, 606: ""}
    folder = work_dir(spark, "corpus").removeprefix("file:")
    rows = [(i, text, f"site{i // 6 % 15}", *[f"{name}{i}" for name in EXTRA]) for i, text in texts.items()]
    schema = "doc_id BIGINT, text STRING, source STRING, " + ", ".join(f"`{name}` STRING" for name in EXTRA)
    spark.createDataFrame(rows, schema).repartition(4).write.parquet(f"{folder}/documents.parquet")
    (spark.createDataFrame([(i, int(i in toxic)) for i in range(480)], "doc_id BIGINT, toxic INT")
     .write.parquet(f"{folder}/labels.parquet"))
    (spark.createDataFrame([("q1", passage), ("q2", None)], "item_id STRING, text STRING")
     .write.parquet(f"{folder}/benchmark.parquet"))

    docs = load(spark, folder, "documents")
    left = set(texts) - toxic
    gone = {"toxicity": set(), "line dedup": set(), "near duplicates": set(copies), "benchmark decontamination": leaks}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name.replace(" ", "-"))
        left -= gone[name]
        found = {r.doc_id: r for r in docs.collect()}
        assert set(found) == left and docs.count() == len(left), name
        assert all(found[i][extra] == f"{extra}{i}" for i in left for extra in EXTRA)
        lines = {i for i in left if menu in (found[i].text or "")}
        assert lines == (set(range(0, 120, 6)) if name == "toxicity" else {0}), name
    name, mix = corpus_pipeline.STAGES[-1]
    mixed = mix(spark, docs, folder)
    taken = [r.doc_id for r in mixed.select("doc_id").collect()]
    assert mixed.columns == ["doc_id", "text", "source", *EXTRA] and set(taken) <= left
    assert max(map(taken.count, set(taken))) <= 2 and len(taken) > len(left)


def test_stages_run_on_the_smallest_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = load(spark, folder, "documents")
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns == docs.columns
    assert 0 < mixed.select("doc_id").distinct().count() <= docs.count()
