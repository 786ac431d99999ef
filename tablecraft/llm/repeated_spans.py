"""Removal of passages that an earlier document already has, by merged suffix orders.

Any two equal windows of bytes have the same lowest rolling hash inside them, so
windows are compared in regions of neighbours that share it. Regions whose hash
occurs once in the corpus cannot repeat and stay out. Where all regions of a hash
are equal, all documents but the first lose them whole, and no text is moved for
them. What is left are different regions with a common hash. Shards of those are
cut into parts, and each part's suffixes are sorted into a Burrows-Wheeler
transform whose symbols are up to eight bytes, so that a window is a few symbols.
The transforms are merged by refining their interleave: each round reads the
transforms in the order so far and sorts by one more symbol. After as many rounds
as a window has symbols, equal windows stand together as intervals, and no suffix
was sorted twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.common import small_side, stored
from tablecraft.llm.lm_scoring import joined, places
from tablecraft.llm.textscan import (BYTE_VALUES, _INVERSE, _ODD, Texts, distinct, mix, powers,
                                     run_starts, text_blocks)
from tablecraft.tables import load

WINDOW_BYTES = 50
GRAM_BYTES = 20
# Recurring hashes that are sent to every task (136 MB with their first documents); more of them
# are joined by a shuffle.
HASHES_SENT = 8_000_000
# Removed runs that are sent to every task (64 MB); more of them are joined by a shuffle.
RUNS_SENT = 4_000_000
KEYS_HELD = 1 << 22
BLOCK = 1 << 18
PART_BYTES = 1 << 16

U64 = np.uint64
NEVER = np.iinfo(np.int64).max
REGION_COLUMNS = ["key", "name", "doc_id", "start", "stop", "region"]
REGION_SCHEMA = "key BIGINT, name BIGINT, doc_id BIGINT, start BIGINT, stop BIGINT, region BINARY"
NAMED_SCHEMA = "key BIGINT, name BIGINT, doc_id BIGINT"
SPANS = "ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>"
OWNER_SCHEMA = f"key BIGINT, name BIGINT, owner BIGINT, spans {SPANS}"


class Regions(NamedTuple):
    """Runs of neighbouring windows with one lowest hash: hash of that, of all bytes, place."""

    keys: np.ndarray
    names: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def regions(texts: Texts, window: int, gram: int, bits: int) -> Regions:
    """The regions of a block of texts. Keys have 32 bits after the ``bits`` of their shard."""
    data = texts.data
    if len(data) < window:
        return Regions(*(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64)))
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(np.take(BYTE_VALUES, data) * powers(_ODD, len(data)), out=sums[1:])
    inverse = powers(_INVERSE, len(data))
    low = mix((sums[gram:] - sums[:-gram]) * inverse[:len(sums) - gram])
    reach, have = window - gram + 1, 1
    while have < reach:
        step = min(have, reach - have)
        low, have = np.minimum(low[:-step], low[step:]), have + step
    whole = np.zeros(len(low) + 1, np.int32)
    sizes = np.diff(texts.offsets)
    long = sizes >= window
    np.add.at(whole, texts.offsets[:-1][long], 1)
    np.add.at(whole, texts.offsets[1:][long] - window + 1, -1)
    at = np.flatnonzero(np.cumsum(whole[:-1]))
    new = np.ones(len(at), bool)
    new[1:] = (low[at[1:]] != low[at[:-1]]) | (np.diff(at) != 1)
    begins = np.flatnonzero(new)
    starts = at[begins]
    stops = starts + np.diff(np.append(begins, len(at))) + window - 1
    names = mix((sums[stops] - sums[starts]) * inverse[starts] + (stops - starts).astype(U64))
    # The lowest of many hashes is small: its first bits are mixed anew to fill all shards.
    keys = mix(low[starts]) >> U64(32 - bits)
    return Regions(keys.view(np.int64), names.view(np.int64), starts, stops)


def split_keys(batches: Iterator[pa.RecordBatch], window: int, gram: int, bits: int
               ) -> Iterator[pa.RecordBatch]:
    """By shard, the last 32 bits of the keys that a task's texts have once, and more often."""
    held: list[np.ndarray] = []

    def flushed() -> pa.RecordBatch:
        keys = np.sort(np.concatenate(held))
        begins = run_starts(keys)
        several = np.diff(np.append(begins, len(keys))) > 1
        keys = keys[begins]
        shards = np.arange((1 << bits) + 1, dtype=np.int64) << 32
        lists = []
        for part in (keys[~several], keys[several]):
            cuts, low = np.searchsorted(part, shards), part.astype(np.uint32)
            lists.append([low[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])])
        filled = [i for i, (x, y) in enumerate(zip(*lists)) if x or y]
        return pa.record_batch([pa.array(filled, pa.int32()),
                                *(pa.array([x[i] for i in filled], pa.binary()) for x in lists)],
                               names=["shard", "once", "several"])

    for texts in text_blocks(batches, BLOCK):
        held.append(regions(texts, window, gram, bits).keys)
        if sum(map(len, held)) >= KEYS_HELD:
            yield flushed()
            held.clear()
    if held:
        yield flushed()


def recurring_keys(shard: pa.Table) -> pa.Table:
    """The keys of one shard that occur more than once in the corpus."""
    once, several = (joined(shard.column(c), np.uint32) for c in ("once", "several"))
    keys = np.sort(np.concatenate([once, several, several]))
    keys = distinct(keys[1:][keys[1:] == keys[:-1]]) if len(keys) else keys
    number = shard.column("shard")[0].as_py()
    return pa.table({"keys": pa.array([((number << 32) | keys.astype(np.int64)).tobytes()],
                                      pa.binary()), "size": [len(keys)]})


def unpacked_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per key of packed lists."""
    for batch in batches:
        for packed in batch.column("keys"):
            yield pa.record_batch([pa.array(np.frombuffer(packed.as_buffer(), np.int64))],
                                  names=["key"])


def named_regions(batches: Iterator[pa.RecordBatch], known: np.ndarray | None, window: int,
                  gram: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Key, name and document of every region, or of those whose key is in ``known``."""
    for texts in text_blocks(batches, BLOCK):
        keys, names, starts, _ = regions(texts, window, gram, bits)
        ids = texts.ids[np.searchsorted(texts.offsets, starts, "right") - 1].astype(np.int64)
        here = slice(None) if known is None else places(keys, known)[1]
        yield pa.record_batch([pa.array(c[here]) for c in (keys, names, ids)],
                              names=["key", "name", "doc_id"])


def cut_regions(batches: Iterator[pa.RecordBatch], firsts: tuple[np.ndarray, ...] | None,
                window: int, gram: int, bits: int) -> Iterator[pa.RecordBatch]:
    """The bytes of every region, or of those that differ under their key in ``firsts``.

    ``firsts`` has sorted keys, each one's first document, and whether its regions
    differ. Where they do not, all documents but the first lose them: such regions
    come joined into runs, without key and bytes.
    """
    for texts in text_blocks(batches, BLOCK):
        keys, names, starts, stops = regions(texts, window, gram, bits)
        text = np.searchsorted(texts.offsets, starts, "right") - 1
        ids, offsets = texts.ids[text].astype(np.int64), texts.offsets[text]
        differ = np.ones(len(keys), bool)
        if firsts is not None:
            at, here = places(keys, firsts[0])
            differ = here & (firsts[2][at] if len(firsts[0]) else here)
            lost = np.flatnonzero(here & ~differ)
            lost = lost[ids[lost] > firsts[1][at[lost]]] if len(lost) else lost
            new = np.ones(len(lost), bool)
            new[1:] = (text[lost[1:]] != text[lost[:-1]]) | (starts[lost[1:]] > stops[lost[:-1]])
            begin = np.flatnonzero(new)
            end = lost[np.append(begin[1:], len(lost)) - 1] if len(lost) else lost
            begin = lost[begin]
            none = pa.nulls(len(begin), pa.int64())
            yield pa.record_batch([none, none, pa.array(ids[begin]),
                                   pa.array(starts[begin] - offsets[begin]),
                                   pa.array(stops[end] - offsets[begin]),
                                   pa.nulls(len(begin), pa.binary())], names=REGION_COLUMNS)
        data, at = texts.data.tobytes(), np.flatnonzero(differ)
        yield pa.record_batch([
            *(pa.array(c[at]) for c in (keys, names, ids, starts - offsets, stops - offsets)),
            pa.array([data[i:j] for i, j in zip(starts[at].tolist(), stops[at].tolist())],
                     pa.binary())], names=REGION_COLUMNS)


def symbol_layout(window: int) -> tuple[int, int, int]:
    """Number, distance and width of the symbols that cover a window exactly."""
    count = next(n for n in range(-(-window // 8), window + 1)
                 if window - (n - 1) * (window // n) <= 8)
    return count, window // count, window - (count - 1) * (window // count)


def symbols_at(text: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` bytes from each place on, as ranks among all that occur."""
    padded = np.append(text, np.full(8, 255, np.uint8))
    value = np.ndarray(len(text), "<u8", padded, strides=(1,)) & U64((1 << 8 * width) - 1)
    order = np.argsort(value)
    value = value[order]
    rank = np.empty(len(text), np.int64)
    rank[order] = np.cumsum(np.append(0, value[1:] != value[:-1]))
    return rank


def stable_order(values: np.ndarray) -> np.ndarray:
    """A stable sorting order of numbers from 0 to 2**32, by a plain sort of value and place."""
    bits = U64(len(values).bit_length())
    both = (values.astype(U64) << bits) | np.arange(len(values), dtype=U64)
    both.sort()
    return (both & ((U64(1) << bits) - U64(1))).astype(np.int64)


def transform(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the cyclic suffixes by at least ``depth`` symbols (prefix doubling), and
    the Burrows-Wheeler transform. Suffixes that agree so far may stand in any order."""
    rank, step = text.astype(np.int64), 1
    while True:
        key = rank * (int(rank.max()) + 1) + np.roll(rank, -step)
        order = np.argsort(key)
        key = key[order]
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(np.append(0, key[1:] != key[:-1]))
        step *= 2
        if step >= depth:
            return order, text[order - 1]


def merged_groups(parts: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge parts: positions (over all parts) in common order, and each one's group of
    suffixes that agree in their first ``depth`` symbols."""
    orders, last = zip(*(transform(p, depth) for p in parts))
    sizes = np.array([len(p) for p in parts])
    offsets = np.append(0, np.cumsum(sizes))
    symbols = np.concatenate(last).astype(np.int64)
    source = np.repeat(np.arange(len(parts)), sizes).astype(np.min_scalar_type(len(parts)))
    group = np.zeros(len(source), np.int64)

    def rows(source: np.ndarray) -> np.ndarray:
        """Each part's rows come in their own order, wherever the interleave puts them."""
        out = np.empty(len(source), np.int64)
        out[np.argsort(source, kind="stable")] = np.arange(len(source))
        return out

    for _ in range(depth):
        read = symbols[rows(source)]
        order = stable_order(read)
        read, group, source = read[order], group[order], source[order]
        group = np.cumsum(np.append(0, (read[1:] != read[:-1]) | (group[1:] != group[:-1])))
    places = np.concatenate([o + start for o, start in zip(orders, offsets)])
    return places[rows(source)], group


def earliest_owners(strings: list[bytes], owners: np.ndarray, window: int
                    ) -> tuple[np.ndarray, np.ndarray]:
    """For each place of the joined strings the smallest owner of a string with the window
    that starts there, and where each string begins."""
    count, distance, width = symbol_layout(window)
    sizes = np.array([len(s) for s in strings])
    begin = np.append(0, np.cumsum(sizes))
    text = np.frombuffer(b"".join(strings), np.uint8)
    names = symbols_at(text, width)
    # A part lists its places so that the next symbol of a window is the next in the list.
    cuts = np.append(np.arange(0, len(text), PART_BYTES), len(text))
    places = [i + np.argsort((np.arange(j - i) % distance).astype(np.uint8), kind="stable")
              for i, j in zip(*edges_between(begin, cuts))]
    order, group = merged_groups([names[p] for p in places], count)
    place = np.concatenate(places)[order]
    string = np.repeat(np.arange(len(strings)), sizes)[place]
    inside = place + window <= begin[string + 1]
    place, group, string = place[inside], group[inside], string[inside]
    lowest = np.full(int(group.max()) + 1, NEVER)
    np.minimum.at(lowest, group, owners[string])
    earliest = np.full(len(text), NEVER)
    earliest[place] = lowest[group]
    return earliest, begin


def edges_between(begin: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of parts that hold whole strings, near the wanted cuts."""
    edges = begin[np.unique(np.searchsorted(begin, cuts))]
    return edges[:-1], edges[1:]


def owned_spans(shard: pa.Table, window: int) -> pa.Table:
    """For different regions with their first owners: the spans that a smaller owner has too."""
    keys, owners = (shard.column(c).to_numpy() for c in ("key", "owner"))
    _, which, alike = np.unique(keys, return_inverse=True, return_counts=True)
    several = np.flatnonzero(alike[which] > 1)
    row, start, stop = (np.zeros(0, np.int64),) * 3
    if len(several):
        strings = shard.column("region").take(pa.array(several)).to_pylist()
        earliest, begin = earliest_owners(strings, owners[several], window)
        string = np.repeat(np.arange(len(strings)), np.diff(begin))
        # The last windows of a string would leave it, so that no run crosses strings.
        edge = np.diff(np.concatenate([[0], earliest < owners[several][string], [0]]))
        start, stop = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        row = string[start]
        start, stop, row = start - begin[row], stop - begin[row] + window - 1, several[row]
    offsets = np.searchsorted(row, np.arange(len(keys) + 1)).astype(np.int32)
    spans = pa.StructArray.from_arrays([pa.array(start), pa.array(stop)], ["start", "stop"])
    return pa.table({"key": keys, "name": shard.column("name"), "owner": owners,
                     "spans": pa.ListArray.from_arrays(pa.array(offsets), spans)})


def merged_runs(starts: np.ndarray, stops: np.ndarray) -> list[tuple[int, int]]:
    """The maximal runs that overlapping or touching spans cover."""
    order = np.argsort(starts)
    starts, stops = starts[order], np.maximum.accumulate(stops[order])
    gap = np.flatnonzero(starts[1:] > stops[:-1])
    return list(zip(starts[np.append(0, gap + 1)].tolist(),
                    stops[np.append(gap, len(stops) - 1)].tolist()))


def merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's spans as the runs that they cover."""
    for batch in batches:
        runs = [merged_runs(a.values.to_numpy(), b.values.to_numpy())
                for a, b in zip(batch.column(1), batch.column(2))]
        lists = [pa.array([[run[i] for run in r] for r in runs], pa.list_(pa.int64()))
                 for i in (0, 1)]
        yield pa.record_batch([batch.column(0), *lists], names=["_id", "starts", "stops"])


def cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its runs: length, bytes and runs removed, and the rest."""
    for batch in batches:
        out = []
        for doc_id, text, starts, stops in zip(*(batch.column(i) for i in range(4))):
            data = (text.as_py() or "").encode()
            runs = [(i, min(j, len(data))) for i, j in zip(starts.as_py() or (), stops.as_py() or ())
                    if i < len(data)]
            edges = [0, *(x for run in runs for x in run), len(data)]
            kept = b"".join(data[i:j] for i, j in zip(edges[::2], edges[1::2]))
            out.append((doc_id.as_py(), len(data), len(data) - len(kept), len(runs), kept))
        if out:
            columns = list(zip(*out))
            yield pa.record_batch([*(pa.array(c, pa.int64()) for c in columns[:4]),
                                   pa.array(columns[4], pa.binary())],
                                  names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def recurring_regions(texts: DataFrame, window: int, gram: int, bits: int,
                      hashes_sent: int) -> DataFrame:
    """Regions that differ from others with their key, and runs of those that do not and
    that an earlier document has (these without key, name and bytes)."""
    how = window, gram, bits
    keys = stored(
        texts.mapInArrow(lambda b: split_keys(b, *how), "shard INT, once BINARY, several BINARY")
        .groupBy("shard").applyInArrow(recurring_keys, "keys BINARY, size BIGINT"), "hashes")
    few = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0] <= hashes_sent
    context = texts.sparkSession.sparkContext
    if few:
        packed = b"".join(r[0] for r in keys.select("keys").collect())
        known = context.broadcast(np.sort(np.frombuffer(packed, np.int64)))
        named = texts.mapInArrow(lambda b: named_regions(b, known.value, *how), NAMED_SCHEMA)
    else:
        named = (texts.mapInArrow(lambda b: named_regions(b, None, *how), NAMED_SCHEMA)
                 .join(keys.select("keys").mapInArrow(unpacked_keys, "key BIGINT"),
                       "key", "left_semi"))
    firsts = stored(named.groupBy("key")
                    .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                         (F.min("name") != F.max("name")).alias("differ"))
                    .where("last > first").drop("last"), "first-documents")
    if few:
        table = firsts.toArrow()
        columns = [table.column(c).to_numpy() for c in ("key", "first", "differ")]
        order = np.argsort(columns[0])
        sent = context.broadcast(tuple(c[order] for c in columns))
        return texts.mapInArrow(lambda b: cut_regions(b, sent.value, *how), REGION_SCHEMA)
    return (texts.mapInArrow(lambda b: cut_regions(b, None, *how), REGION_SCHEMA)
            .join(firsts, "key").where("differ OR doc_id > first")
            .select(*(F.when(F.col("differ"), F.col(c)).alias(c) if c in ("key", "name", "region")
                      else F.col(c) for c in REGION_COLUMNS)))


def remove_repeats(docs: DataFrame, window: int = WINDOW_BYTES, gram: int = GRAM_BYTES,
                   hashes_sent: int = HASHES_SENT) -> DataFrame:
    """Each document without the bytes of windows that a smaller ``doc_id`` has too.

    Texts are read as UTF-8, NULL as empty; windows overlap, lie within one text
    and are judged on the texts as given. The result has ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs removed) and ``kept``, the remaining bytes,
    which may end within a character. Rows that repeat an id do not remove each
    other's text, but what one loses to other documents both lose. Other columns
    are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    bits = min(max(4, (size >> 20).bit_length()), 30)
    found = stored(recurring_regions(texts, window, gram, bits, hashes_sent), "regions")
    differing = found.where("key IS NOT NULL")
    owners = (differing.groupBy("key", "name", "region").agg(F.min("doc_id").alias("owner"))
              .groupBy(F.shiftright("key", 32).alias("shard"))
              .applyInArrow(lambda t: owned_spans(t, window), OWNER_SCHEMA))
    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("start"),
                             (F.col("stop") - F.col("start")).alias("stop")))
    spans = (differing.drop("region").join(owners, ["key", "name"])
             .select("doc_id", F.col("start").alias("at"),
                     F.inline(F.when(F.col("doc_id") > F.col("owner"), whole)
                              .otherwise(F.col("spans"))))
             .select("doc_id", F.col("at") + F.col("start"), F.col("at") + F.col("stop")))
    runs = stored(found.where("key IS NULL").select("doc_id", "start", "stop").union(spans)
                  .groupBy("doc_id")
                  .agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
                  .mapInArrow(merge_spans, "_id BIGINT, starts ARRAY<BIGINT>, stops ARRAY<BIGINT>"),
                  "runs")
    count = runs.agg(F.coalesce(F.sum(F.size("starts")), F.lit(0))).first()[0]
    return (texts.join(small_side(runs, count, RUNS_SENT), F.col("doc_id") == F.col("_id"), "left")
            .select("doc_id", "text", "starts", "stops")
            .mapInArrow(cut_spans, "doc_id BIGINT, n_bytes BIGINT, n_removed BIGINT, "
                                   "n_spans BIGINT, kept BINARY"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated passages take from the documents table, with a digest of what is left."""
    return (remove_repeats(load(spark, data_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans",
                    F.sha2("kept", 256).alias("kept_sha256")))
