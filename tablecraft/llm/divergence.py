"""How far the sources of a corpus diverge in the terms they use, language by language.

A first pass finds the terms that enough documents of a language have. They are dealt into
shards, and each shard gets a minimal perfect hash: a function that sends its terms to the
slots 0, 1, 2, ... without gaps or clashes. The hashes are broadcast with the terms
themselves. A second pass looks every word up, compares it with the term stored in its
slot, and increments a dense array of counts for each source. All arithmetic is in whole
numbers, so results are exact and the same in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.llm.common import ascii_lower, stored
from tablecraft.llm.textscan import Texts, find_words, mix, text_blocks
from tablecraft.tables import load

MIN_DOCS = 10
TOP_TERMS = 10
SHARD_TERMS = 4096
# Terms whose hashes are broadcast at once, some 40 MB; more terms take more passes.
ROUND_TERMS = 1 << 20
# Counts held by a task before it hands them on, and cells of a table of shares: 64 MB each.
CELLS = 1 << 23
BLOCK_BYTES = 1 << 23

# Letters A-Z become a-z, other ASCII characters part terms, all else belongs to them.
TERM_BYTES = np.full(256, 0x20, np.uint8)
TERM_BYTES[0x80:] = np.arange(0x80, 0x100)
TERM_BYTES[0x41:0x5B] = TERM_BYTES[0x61:0x7B] = np.arange(0x61, 0x7B)
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"


def frequent_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """``lang, term`` of the terms that at least ``min_docs`` documents of the language have."""
    terms = F.array_distinct(F.split(ascii_lower(F.col("text")), BETWEEN_TERMS))
    return (docs.select("lang", F.explode(terms).alias("term")).where("term != ''")
            .groupBy("lang", "term").agg(F.count("*").alias("docs"))
            .where(F.col("docs") >= min_docs).select("lang", "term"))


def term_hashes(terms: pa.Array, seed: int) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(term, seed) for term in terms.cast(pa.large_binary()).to_pylist()],
                    np.uint64)


def add_hashes(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column("hash", pa.array(term_hashes(batch["term"], seed).view(np.int64)))


def slots_for(hashes: np.ndarray, pilots: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """The slot that each hash gets with its bucket's pilot; a negative pilot names the slot."""
    moved = mix(hashes ^ mix(pilots.astype(np.uint64) + np.uint64(1))) % np.asarray(size, np.uint64)
    return np.where(pilots < 0, -pilots - 1, moved.astype(np.int64))


def bucket_of(hashes: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """Two hashes share a bucket on average."""
    return (mix(hashes) % np.asarray(size // 2 + 1, np.uint64)).astype(np.int64)


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """A pilot for each bucket, such that distinct hashes fill all slots once."""
    size = len(hashes)
    buckets = bucket_of(hashes, size)
    counts = np.bincount(buckets, minlength=size // 2 + 1)
    members = np.split(hashes[np.argsort(buckets, kind="stable")], np.cumsum(counts)[:-1])
    pilots, free = np.zeros(len(counts), np.int64), np.ones(size, bool)
    for bucket in np.argsort(-counts, kind="stable")[:np.count_nonzero(counts > 1)]:
        for start in count(0, 64):
            tried = np.arange(start, start + 64)
            slots = np.sort(slots_for(members[bucket][None, :], tried[:, None], size), axis=1)
            fits = free[slots].all(axis=1) & (np.diff(slots, axis=1) > 0).all(axis=1)
            if fits.any():
                pilots[bucket] = tried[fits.argmax()]
                free[slots[fits.argmax()]] = False
                break
    # What is alone in its bucket takes the slots that are left.
    pilots[counts == 1] = -np.flatnonzero(free) - 1
    return pilots


def build_shard(shard: pa.Table) -> pa.Table:
    """One row for the terms of a shard: its pilots, and the terms in the order of their slots."""
    hashes = shard["hash"].to_numpy().view(np.uint64)
    pilots = find_pilots(hashes)
    slots = slots_for(hashes, pilots[bucket_of(hashes, len(hashes))], len(hashes))
    terms = shard["term"].take(pa.array(np.argsort(slots)))
    return pa.table({"lang": shard["lang"][:1], "shard": shard["shard"][:1],
                     "pilots": pa.array([pilots.tolist()], pa.list_(pa.int64())),
                     "terms": pa.array([terms.to_pylist()], pa.list_(pa.string()))})


class TermIndex:
    """The shards of one language; ``places`` run through all of their slots."""

    def __init__(self, rows: list, shards: int):
        self.ids = np.array([row.shard for row in rows])
        self.edges = np.cumsum([0, *[len(row.terms) for row in rows]])
        self.terms = pa.array([term for row in rows for term in row.terms], pa.large_string())
        self.pilots = np.concatenate([np.array(row.pilots, np.int64) for row in rows])
        self.sizes, self.first, self.first_pilot = np.zeros((3, shards), np.int64)
        self.sizes[self.ids], self.first[self.ids] = np.diff(self.edges), self.edges[:-1]
        self.first_pilot[self.ids] = np.cumsum([0, *[len(row.pilots) for row in rows]])[:-1]

    def find(self, terms: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """The place of each term, or -1 if the term stored there is another."""
        shard = (hashes & np.uint64(len(self.sizes) - 1)).astype(np.int64)
        known = np.flatnonzero(self.sizes[shard])
        shard, hashes = shard[known], hashes[known]
        size = self.sizes[shard]
        pilots = self.pilots[self.first_pilot[shard] + bucket_of(hashes, size)]
        found = self.first[shard] + slots_for(hashes, pilots, size)
        same = pc.equal(self.terms.take(pa.array(found)), terms.take(pa.array(known)))
        places = np.full(len(terms), -1)
        places[known] = np.where(same.to_numpy(zero_copy_only=False), found, -1)
        return places


COUNTS = "lang STRING, source STRING, shard INT, slots ARRAY<INT>, counts ARRAY<BIGINT>"


def hand_on(dense: dict[tuple[str, str], np.ndarray], indexes: dict[str, TermIndex]
            ) -> Iterator[pa.RecordBatch]:
    """The counts above 0 of each source, one row a shard; empties ``dense``."""
    for (lang, source), counts in dense.items():
        index, used = indexes[lang], np.flatnonzero(counts)
        cuts = np.searchsorted(used, index.edges)
        slots = used - np.repeat(index.edges[:-1], np.diff(cuts))
        offsets, shards = pa.array(cuts, pa.int32()), len(index.ids)
        yield pa.record_batch(
            [pa.array([lang] * shards), pa.array([source] * shards), pa.array(index.ids, pa.int32()),
             pa.ListArray.from_arrays(offsets, pa.array(slots, pa.int32())),
             pa.ListArray.from_arrays(offsets, pa.array(counts[used]))],
            ["lang", "source", "shard", "slots", "counts"])
    dense.clear()


def count_terms(batches: Iterator[pa.RecordBatch], shared: Broadcast, seed: int
                ) -> Iterator[pa.RecordBatch]:
    """Counts of the shared indexes' terms in batches of (lang, source, text)."""
    indexes, dense, held = shared.value, {}, 0
    for batch in batches:
        batch = batch.take(pc.sort_indices(batch, [("lang", "ascending"), ("source", "ascending")]))
        langs, sources = batch["lang"].to_pylist(), batch["source"].to_pylist()
        numbered = pa.record_batch([pa.array(np.arange(len(batch))), batch["text"]], ["row", "text"])
        for texts in text_blocks(iter([numbered]), BLOCK_BYTES):
            texts = Texts(texts.ids, TERM_BYTES[texts.data], texts.offsets)
            words = find_words(texts)
            if not len(words.starts):
                continue
            # Words and the gaps between them lie in the block in turn.
            edges = np.stack([words.starts, words.ends], axis=1).ravel().astype(np.int64)
            runs = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(texts.data))
            terms = runs.take(pa.array(np.arange(0, len(edges) - 1, 2))).dictionary_encode()
            hashes, numbers = term_hashes(terms.dictionary, seed), terms.indices.to_numpy()
            groups = [(langs[row], sources[row]) for row in texts.ids]
            starts = [i for i in range(len(groups)) if not i or groups[i] != groups[i - 1]]
            places = {lang: indexes[lang].find(terms.dictionary, hashes)
                      for lang in {lang for lang, _ in groups} if lang in indexes}
            for start, end in zip(starts, [*starts[1:], len(groups)]):
                group = groups[start]
                if group[0] not in indexes:
                    continue
                if group not in dense:
                    size = len(indexes[group[0]].terms)
                    if held + size > CELLS:
                        yield from hand_on(dense, indexes)
                        held = 0
                    dense[group], held = np.zeros(size, np.int64), held + size
                found = places[group[0]][numbers[words.first[start]:words.first[end]]]
                np.add.at(dense[group], found[found >= 0], 1)
    yield from hand_on(dense, indexes)


def indexed_terms(kept: DataFrame, shards: int) -> tuple[DataFrame, int]:
    """The perfect hash of every shard of each language, and the seed of the terms' hashes."""
    for seed in count():
        hashed = stored(kept.mapInArrow(partial(add_hashes, seed=seed), "lang STRING, term STRING, hash BIGINT"),
                        "hashed-terms")
        if hashed.groupBy("lang", "hash").count().where("count > 1").isEmpty():
            break
    dealt = hashed.withColumn("shard", F.col("hash").bitwiseAND(F.lit(shards - 1)).cast("int"))
    return stored(dealt.groupBy("lang", "shard").applyInArrow(
        build_shard, "lang STRING, shard INT, pilots ARRAY<BIGINT>, terms ARRAY<STRING>"), "term-index"), seed


def recount(docs: DataFrame, index: DataFrame, seed: int, shards: int, round_shards: int) -> DataFrame:
    """``lang, source, shard, slot, count`` of all terms that occur in a source."""
    context, parts = docs.sparkSession.sparkContext, []
    for start in range(0, shards, round_shards):
        by_lang: dict[str, list] = {}
        for row in index.where(F.col("shard").between(start, start + round_shards - 1)).orderBy("shard").collect():
            by_lang.setdefault(row.lang, []).append(row)
        shared = context.broadcast({lang: TermIndex(rows, shards) for lang, rows in by_lang.items()})
        parts.append(stored(docs.select("lang", "source", "text").mapInArrow(
            partial(count_terms, shared=shared, seed=seed), COUNTS), "term-counts"))
        shared.unpersist()
    each = (reduce(DataFrame.union, parts).where("size(slots) > 0").repartition("lang", "source", "shard")
            .select("lang", "source", "shard", F.inline(F.arrays_zip("slots", "counts"))))
    return stored(each.groupBy("lang", "source", "shard", F.col("slots").alias("slot"))
                  .agg(F.sum("counts").alias("count")), "counts")


def share(occurrences: str, words: str, terms: str) -> Column:
    """A term's smoothed share of all words, in billionths; decimals hold any count."""
    return F.expr(f"1 + CAST(1000000000 AS DECIMAL(10,0)) * ({occurrences} + 2) "
                  f"div greatest({words} + 2 * {terms}, 1)").cast("bigint")


def pair_gaps(table: pa.Table) -> pa.Table:
    """Summed gaps between all sources of a language over the terms of one shard.

    Rows with slot -1 hold each source's share of a term that it lacks.
    """
    slot, shares = table["slot"].to_numpy(), table["share"].to_numpy()
    names = table["source"].combine_chunks().dictionary_encode()
    source, absent = names.indices.to_numpy(), slot < 0
    base = np.zeros(len(names.dictionary), np.int64)
    base[source[absent]] = shares[absent]
    size, width = len(base), max(1, CELLS // len(base))
    sums = np.zeros((size, size), np.int64)
    for start in range(0, int(table["width"][0].as_py()), width):
        end = min(start + width, int(table["width"][0].as_py()))
        here = (slot >= start) & (slot < end)
        all_shares = np.repeat(base[:, None], end - start, axis=1)
        all_shares[source[here], slot[here] - start] = shares[here]
        for i in range(size):
            sums[i] += ((all_shares - all_shares[i]) ** 2 // (all_shares + all_shares[i])).sum(axis=1)
    one, other = np.nonzero(~np.eye(size, dtype=bool))
    return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(one), pa.string()),
                     "source": names.dictionary.take(pa.array(one)), "item": names.dictionary.take(pa.array(other)),
                     "value": pa.array(sums[one, other])})


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS,
                      shard_terms: int = SHARD_TERMS, round_terms: int = ROUND_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source apart.

    Part ``pair`` ranks the other sources of the language by how much their use of terms
    differs; part ``term`` ranks the terms that the source uses more than its language does.
    Only terms in at least ``min_docs`` documents of the language count. A NULL ``text``,
    ``lang`` or ``source`` is an empty one; rows that repeat an id are separate documents.
    A language without such terms has pairs of value 0. Other columns are ignored.
    """
    docs = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")])
    kept = stored(frequent_terms(docs, min_docs), "terms")
    shards = 1 << max(0, -(-kept.count() // shard_terms) - 1).bit_length()
    index, seed = indexed_terms(kept, shards)
    counts = recount(docs, index, seed, shards, max(1, round_terms // shard_terms))

    terms = index.select("lang", F.size("terms").alias("width"), "shard")
    sizes = terms.groupBy("lang").agg(F.sum("width").alias("terms"))
    words = counts.groupBy("lang", "source").agg(F.sum("count").alias("words"))
    totals = stored(docs.select("lang", "source").distinct().join(words, ["lang", "source"], "left")
                    .join(sizes, "lang", "left").na.fill(0, ["words", "terms"]), "totals")
    shares = stored(counts.join(totals, ["lang", "source"])
                    .withColumn("share", share("count", "words", "terms")), "shares")

    absent = (totals.join(terms, "lang", "left").na.fill(0, ["shard", "width"])
              .select("lang", "source", "shard", F.lit(-1).alias("slot"), share("0", "words", "terms").alias("share"), "width"))
    present = shares.select("lang", "source", "shard", "slot", "share", F.lit(None).cast("int").alias("width"))
    rows = absent.union(present).withColumn("width", F.max("width").over(Window.partitionBy("lang", "shard")))
    pairs = (rows.groupBy("lang", "shard").applyInArrow(
        pair_gaps, "lang STRING, source STRING, item STRING, value BIGINT")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    lang_words = totals.groupBy("lang").agg(F.sum("words").alias("lang_words"))
    usual = (counts.groupBy("lang", "shard", "slot").agg(F.sum("count").alias("lang_count"))
             .join(lang_words, "lang").join(sizes, "lang")
             .select("lang", "shard", "slot", share("lang_count", "lang_words", "terms").alias("usual")))
    names = index.select("lang", "shard", F.posexplode("terms").alias("slot", "item"))
    favoured = (shares.join(usual, ["lang", "shard", "slot"]).where("share > usual")
                .join(names, ["lang", "shard", "slot"])
                .select("lang", "source", "item",
                        F.expr("(share - usual) * (share - usual) div (share + usual)").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(df: DataFrame, part: str) -> DataFrame:
        return df.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                         F.row_number().over(order).alias("rank"))
    return ranked(pairs, "pair").union(ranked(favoured, "term").where(F.col("rank") <= top_terms))


def document_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of the documents table diverge."""
    return source_divergence(load(spark, data_dir, "documents"))
