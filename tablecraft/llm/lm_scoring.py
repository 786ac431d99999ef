"""Language-model scores by deleted interpolation.

The probability of a word after another mixes three estimates: how often the
pair occurs after its first word, how often the word occurs at all, and an equal
share for every word. The mixture weights depend on how frequent the first word
is; expectation-maximisation learns them on counts from which the occurrence in
question is deleted.

Words of at least one in a million tokens, and pairs of at least one in four
million whose words are common, are by that rule few enough to send to every
task, which answers for them on the spot. All other pairs meet in shards, where
their occurrences and those of their words are counted and each text gets sums
back. So every pair counts, and no task holds more than its share of the rare ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.common import release_shuffles, stored
from tablecraft.llm.textscan import find_words, mix, run_starts, text_blocks, word_hashes
from tablecraft.llm.toxicity import is_held_out
from tablecraft.tables import load

FREQUENT = 1 << 20
COMMON = 1 << 16
PAIRS = 1 << 22
FLUSH = 1 << 21
ROUNDS = 4

U64 = np.uint64
# An odd factor and its inverse spread the names of pairs over all shards and back.
SPREAD = U64(0x9E3779B97F4A7C15)
GATHER = U64(pow(int(SPREAD), -1, 1 << 64))
END = mix(np.array([2**63], U64))[0]
COUNT_SCHEMA = "shard INT, keys BINARY, counts BINARY"
# Texts whose sums travel together, as a power of two.
BLOCK_BITS = 10
SUM_SCHEMA = ("block BIGINT, rows BINARY, ids BINARY, tokens BINARY, known BINARY, base BINARY, "
              "score BINARY")
TEXT_SCHEMA = "doc_id BIGINT, tokens BIGINT, known BIGINT, base DOUBLE, score DOUBLE"
ASKED_SCHEMA = "shard INT, befores BINARY, words BINARY, rows BINARY, contexts BINARY"
PART_SCHEMA = (f"row BIGINT, ids BINARY, tokens BINARY, answered BINARY, places BINARY, "
               f"{ASKED_SCHEMA}, detour BOOLEAN")
EVIDENCE_SCHEMA = "pairs BINARY, contexts BINARY, words BINARY, sizes BINARY, rows BINARY"
EVENT_SCHEMA = "buckets BINARY, pairs BINARY, words BINARY, times BINARY"



class Model(NamedTuple):
    """What every task knows: frequent words, frequent pairs, totals and weights."""

    words: np.ndarray      # sorted hashes of the frequent words
    word_counts: np.ndarray
    pairs: np.ndarray      # sorted names of the frequent pairs
    pair_counts: np.ndarray
    tokens: int
    types: int
    weights: np.ndarray    # per bucket: pair, word and equal share


def tokens_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Per block: row ids, token hashes with one end per text, and each text's first token."""
    for texts in text_blocks(batches):
        words = find_words(texts)
        tokens = np.insert(word_hashes(texts, words), words.first[1:], END)
        yield texts.ids, tokens, words.first + np.arange(len(words.first))


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = np.sort(values)
    begins = run_starts(values)
    return values[begins], np.diff(np.append(begins, len(values))).astype(np.uint32)


def by_shard(keys: np.ndarray, shard: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """Arrays sorted by shard as one packed row per shard."""
    begins = run_starts(shard)
    cuts = list(zip(begins, np.append(begins[1:], len(keys))))
    return [pa.array(shard[begins].astype(np.int32))] + [
        pa.array([c[i:j].tobytes() for i, j in cuts], pa.binary()) for c in (keys, *columns)]


def count_keys(blocks: Iterator[np.ndarray], bits: int, width: int) -> Iterator[pa.RecordBatch]:
    """Counts of keys of ``width`` bits, packed by the shard that their first bits name."""
    held: list[np.ndarray] = []

    def flushed() -> pa.RecordBatch:
        keys, counts = counted(np.concatenate(held))
        return pa.record_batch(by_shard(keys, keys >> keys.dtype.type(width - bits), counts),
                               names=["shard", "keys", "counts"])

    for keys in blocks:
        held.append(keys)
        if sum(map(len, held)) >= FLUSH:
            yield flushed()
            held.clear()
    if held:
        yield flushed()


def joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(v.as_buffer(), kind) for v in column])


def total_counts(shard: pa.Table, kind: type, least: int = 0) -> pa.Table:
    """All counts of one shard, summed, without those below ``least``."""
    keys, counts = joined(shard.column("keys"), kind), joined(shard.column("counts"), np.uint32)
    order = np.argsort(keys, kind="stable")
    begins = run_starts(keys[order])
    keys = keys[order][begins]
    counts = np.add.reduceat(counts[order].astype(np.int64), begins)
    keys, counts = keys[counts >= least], counts[counts >= least]
    return pa.table({"shard": pa.array([shard.column("shard")[0].as_py()], pa.int32()),
                     "keys": pa.array([keys.tobytes()], pa.binary()),
                     "counts": pa.array([counts.tobytes()], pa.binary()),
                     "types": [len(keys)], "tokens": [int(counts.sum())]})


TOTAL_SCHEMA = f"{COUNT_SCHEMA}, types BIGINT, tokens BIGINT"


def gathered(totals: DataFrame, kind: type, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of at least ``least`` of all shards, sorted by key."""
    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, c in zip(batch.column("keys"), batch.column("counts")):
                keys, counts = (np.frombuffer(k.as_buffer(), kind),
                                np.frombuffer(c.as_buffer(), np.int64))
                yield pa.record_batch([pa.array([keys[counts >= least].tobytes()], pa.binary()),
                                       pa.array([counts[counts >= least].tobytes()], pa.binary())],
                                      names=["keys", "counts"])

    rows = (totals.select("keys", "counts").mapInArrow(frequent, "keys BINARY, counts BINARY")
            .collect())
    keys = np.frombuffer(b"".join(r[0] for r in rows), kind)
    order = np.argsort(keys)
    return keys[order], np.frombuffer(b"".join(r[1] for r in rows), np.int64)[order]


def places(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in ``known``, and whether it does."""
    if not len(known):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return at, known[at] == values


def places_of(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of both words of each named pair."""
    both = names * GATHER
    return (both >> U64(32)).astype(np.int64), (both & U64(0xFFFFFFFF)).astype(np.int64)


def pair_names(tokens: np.ndarray, first: np.ndarray, words: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each token: its place among frequent words, whether it is one, and the same of its
    predecessor (the end token before a text's first word), as pair names and flags."""
    at, known = places(tokens, words)
    end_at, end_known = places(np.array([END], U64), words)
    before, before_known = np.roll(at, 1), np.roll(known, 1)
    before[first[:-1]], before_known[first[:-1]] = end_at[0], end_known[0]
    names = ((before.astype(U64) << U64(32)) | at.astype(U64)) * SPREAD
    return at, known, names, before_known


def squeezed(values: np.ndarray) -> bytes:
    """An array compressed by byte position, which leaves little of small or sorted numbers."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def restored(value: pa.Scalar, kind: type) -> np.ndarray:
    """The array that ``squeezed`` made a value of."""
    data = value.as_buffer()
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def packed(schema: str, **columns: np.ndarray) -> pa.RecordBatch:
    """One row that holds whole arrays; columns not given are NULL."""
    kinds = {"INT": pa.int32(), "BIGINT": pa.int64(), "BINARY": pa.binary(), "BOOLEAN": pa.bool_()}
    fields = [(name, kinds[kind]) for name, kind in (part.split() for part in schema.split(", "))]
    values = {n: squeezed(v) if isinstance(v, np.ndarray) else v for n, v in columns.items()}
    return pa.record_batch([pa.array([values.get(n)], k) for n, k in fields],
                           schema=pa.schema(fields))


def asked_at(shard: np.ndarray, schema: str, columns: dict[str, np.ndarray], **same: bool
             ) -> list[pa.RecordBatch]:
    """Questions about pairs, one packed row for each shard."""
    order = np.argsort(shard, kind="stable")
    begins = run_starts(shard[order])
    return [packed(schema, shard=int(shard[at[0]]), **{n: c[at] for n, c in columns.items()}, **same)
            for at in np.split(order, begins[1:]) if len(at)]


def ask(batches: Iterator[pa.RecordBatch], model: Model, bits: int) -> Iterator[pa.RecordBatch]:
    """Each block's texts with the places of their frequent pairs, and questions about others.

    A frequent word goes by its place, a rare one by its hash. A pair is asked about where its
    rare word is counted. If both are rare, it makes a detour by the shard of the first.
    """
    next_row = TaskContext.get().partitionId() << 33
    for batch in batches:
        trains, done = batch.column(2).to_numpy(zero_copy_only=False).astype(np.int64), 0
        for ids, tokens, first in tokens_of(iter([batch])):
            n, rows = len(ids), next_row + np.arange(len(ids))
            at, known, names, before_known = pair_names(tokens, first, model.words)
            pair_at, paired = places(names, model.pairs)
            paired &= known & before_known
            text = np.repeat(np.arange(n), np.diff(first))
            yield packed(PART_SCHEMA, row=next_row, ids=ids.astype(np.int64), tokens=np.diff(first),
                         answered=np.bincount(text[paired], minlength=n),
                         places=pair_at[paired].astype(np.uint32))
            before = np.roll(tokens, 1)
            before[first[:-1]] = END
            other = ~paired
            known, before_known = known[other], before_known[other]
            words = np.where(known, at[other].astype(U64), tokens[other])
            befores = np.where(before_known, places_of(names[other])[0].astype(U64), before[other])
            home = np.where(before_known & ~known, words, np.where(
                before_known, mix(befores << U64(32) | words), befores)) >> U64(64 - bits)
            columns = {"befores": befores, "words": words,
                       "rows": (rows * 2 + trains[done:done + n])[text[other]]}
            detour = ~known & ~before_known
            for which, flag in ((detour, True), (~detour, False)):
                yield from asked_at(home[which], PART_SCHEMA,
                                    {k: c[which] for k, c in columns.items()}, detour=flag)
            next_row, done = next_row + n, done + n


def count_of(codes: np.ndarray, counts: pa.Table, word_counts: np.ndarray) -> np.ndarray:
    """Counts of words named by place or hash; 0 for those that the shard doesn't count."""
    found = np.zeros(len(codes), np.int64)
    frequent = codes < len(word_counts)
    found[frequent] = word_counts[codes[frequent].astype(np.int64)]
    if len(counts):
        at, known = places(codes, joined(counts.column("keys"), U64))
        known &= ~frequent
        found[known] = joined(counts.column("counts"), np.int64)[at[known]]
    return found


def add_contexts(asked: pa.Table, counts: pa.Table, bits: int) -> pa.Table:
    """Questions about pairs of rare words, with the first word's count, for the second's shard."""
    parts = [packed(ASKED_SCHEMA)][:0]
    if len(asked):
        columns = {n: np.concatenate([restored(v, k) for v in asked.column(n)]) for n, k in (
            ("befores", U64), ("words", U64), ("rows", np.int64))}
        columns["contexts"] = count_of(columns["befores"], counts, np.zeros(0, np.int64))
        parts = asked_at(columns["words"] >> U64(64 - bits), ASKED_SCHEMA, columns)
    return pa.Table.from_batches(parts, packed(ASKED_SCHEMA).schema)


def answer(asked: pa.Table, counts: pa.Table, word_counts: np.ndarray) -> pa.Table:
    """Pair, context and word count of every pair of one shard, and the rows that have it."""
    if not len(asked):
        return pa.Table.from_batches([], packed(EVIDENCE_SCHEMA).schema)
    parts = [restored(v, U64) for v in asked.column("befores")]
    given = np.concatenate([restored(c, np.int64) if c.is_valid else np.zeros(len(b), np.int64)
                            for b, c in zip(parts, asked.column("contexts"))])
    befores = np.concatenate(parts)
    words = np.concatenate([restored(v, U64) for v in asked.column("words")])
    rows = np.concatenate([restored(v, np.int64) for v in asked.column("rows")])
    keys = mix(befores) + words
    order = np.argsort(keys, kind="stable")
    begins = run_starts(keys[order])
    one = order[begins]
    contexts = np.maximum(given[one], count_of(befores[one], counts, word_counts))
    return pa.Table.from_batches([packed(
        EVIDENCE_SCHEMA, pairs=np.add.reduceat(rows[order] & 1, begins), contexts=contexts,
        words=count_of(words[one], counts, word_counts),
        sizes=np.diff(np.append(begins, len(order))), rows=rows[order] >> 1)])


def evidence_of(names: np.ndarray, counts: np.ndarray, word_counts: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair, context and word counts of frequent pairs."""
    before, at = places_of(names)
    return counts, word_counts[before], word_counts[at]


def bucket_of(counts: np.ndarray) -> np.ndarray:
    """Contexts whose counts share their binary length share weights; bucket 0 is for unseen ones."""
    return np.ceil(np.log2(counts + 1.0)).astype(np.uint8)


def events(pairs: np.ndarray, contexts: np.ndarray, words: np.ndarray, tokens: int) -> pa.RecordBatch:
    """All training occurrences of some pairs, each deleted from its own counts; equal ones once."""
    seen = pairs > 0
    times, pairs, contexts, words = pairs[seen], pairs[seen] - 1, contexts[seen] - 1, words[seen] - 1
    buckets = bucket_of(contexts)
    # Without other occurrences of the pair, only the context's bucket matters.
    contexts = np.where(pairs > 0, contexts, 1)
    keys = buckets.astype(U64)
    for column in (pairs, contexts, words):
        keys = mix(keys) + column.astype(U64)
    order = np.argsort(keys)
    begins = run_starts(keys[order]) if len(keys) else np.zeros(0, np.int64)
    one = order[begins]
    return packed(EVENT_SCHEMA, buckets=buckets[one], pairs=pairs[one] / contexts[one],
                  words=words[one] / max(tokens - 1, 1),
                  times=np.add.reduceat(times[order], begins) if len(keys) else times)


def learn_weights(observed: DataFrame, types: int, rounds: int = 30) -> np.ndarray:
    """Expectation-maximisation of the three weights in each of 65 buckets, over all events."""
    def shares(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((65, 3))
        for batch in batches:
            for row in zip(*batch.columns):
                buckets, pairs, words, times = (restored(v, k) for v, k in zip(
                    row, (np.uint8, np.float64, np.float64, np.int64)))
                parts = [weights[buckets, 0] * pairs, weights[buckets, 1] * words,
                         weights[buckets, 2] / (types + 1)]
                scale = times / (parts[0] + parts[1] + parts[2])
                sums += np.stack([np.bincount(buckets, p * scale, 65) for p in parts], 1)
        yield pa.record_batch([pa.array([sums.tobytes()], pa.binary())], names=["sums"])

    weights = np.tile([0.3, 0.6, 0.1], (65, 1))
    for _ in range(rounds):
        rows = observed.mapInArrow(lambda b, w=weights: shares(b, w), "sums BINARY").collect()
        # One pseudo-event for each estimate keeps every weight above zero.
        sums = 1 + sum((np.frombuffer(r[0]).reshape(65, 3) for r in rows), np.zeros((65, 3)))
        weights = sums / sums.sum(1, keepdims=True)
    return weights


def log_chances(pairs: np.ndarray, contexts: np.ndarray, words: np.ndarray, model: Model
                ) -> tuple[np.ndarray, np.ndarray]:
    """Log10 probabilities by smoothed word frequency and by the mixture."""
    w = model.weights[bucket_of(contexts)]
    return (np.log10((words + 0.5) / (model.tokens + 0.5 * (model.types + 1))),
            np.log10(w[:, 0] * pairs / np.maximum(contexts, 1) + w[:, 1] * words / max(model.tokens, 1)
                     + w[:, 2] / (model.types + 1)))


def in_blocks(rows: np.ndarray, **columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums of sorted rows, one packed row for each block of texts."""
    begins = run_starts(rows >> BLOCK_BITS)
    for i, j in zip(begins, np.append(begins[1:], len(rows))):
        yield packed(SUM_SCHEMA, block=int(rows[i] >> BLOCK_BITS),
                     rows=(rows[i:j] & ((1 << BLOCK_BITS) - 1)).astype(np.uint16),
                     **{name: column[i:j] for name, column in columns.items()})


def score_frequent(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    """Each text with the sums over its frequent pairs."""
    for batch in batches:
        for row, *columns in zip(*batch.columns):
            ids, tokens, answered = (restored(c, np.int64) for c in columns[:3])
            at, n = restored(columns[3], np.uint32), len(ids)
            text = np.repeat(np.arange(n), answered)
            base, score = log_chances(*evidence_of(model.pairs[at], model.pair_counts[at],
                                                   model.word_counts), model)
            yield from in_blocks(row.as_py() + np.arange(n), ids=ids, tokens=tokens, known=answered,
                                 base=np.bincount(text, base, n).astype(float),
                                 score=np.bincount(text, score, n).astype(float))


def score_others(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    """Sums over the other pairs of one shard, for the texts that have them."""
    for batch in batches:
        for row in zip(*batch.columns):
            pairs, contexts, words, sizes, rows = (restored(c, np.int64) for c in row)
            order = np.argsort(rows, kind="stable")
            begins = run_starts(rows[order])
            known, base, score = (np.add.reduceat(np.repeat(x, sizes)[order], begins) for x in (
                (words > 0).astype(np.int64), *log_chances(pairs, contexts, words, model)))
            yield from in_blocks(rows[order][begins], known=known, base=base, score=score)


def add_sums(parts: pa.Table) -> pa.Table:
    """The texts of one block with the totals of their sums."""
    sums = np.zeros((3, 1 << BLOCK_BITS))
    ids, tokens, there = [], [], []
    for rows, own_ids, own_tokens, *values in zip(*(parts.column(name) for name in (
            "rows", "ids", "tokens", "known", "base", "score"))):
        at = restored(rows, np.uint16)
        for total, value, kind in zip(sums, values, (np.int64, np.float64, np.float64)):
            total[at] += restored(value, kind)
        if own_ids.is_valid:
            there.append(at)
            ids.append(restored(own_ids, np.int64))
            tokens.append(restored(own_tokens, np.int64))
    at = np.concatenate(there)
    known, base, score = sums[:, at]
    return pa.table({"doc_id": np.concatenate(ids), "tokens": np.concatenate(tokens),
                     "known": known.astype(np.int64), "base": base, "score": score})


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of all texts under a model of those that are not held out.

    Words are runs of characters other than white space with A-Z lowered; every
    text ends in one more token, so NULL and empty texts have one. ``base_score``
    is that of smoothed single-word frequencies. Rows are scored one by one, even
    if an id repeats. ``held_out`` depends on ``doc_id`` alone. Other columns than ``doc_id`` and ``text`` are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    training = texts.where(~held_out)
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    bits = max(3, (size >> 24).bit_length())

    counts = stored(
        training.mapInArrow(lambda b: count_keys((t for _, t, _ in tokens_of(b)), bits, 64),
                            COUNT_SCHEMA)
        .groupBy("shard").applyInArrow(lambda t: total_counts(t, U64), TOTAL_SCHEMA), "words")
    total, types = counts.agg(F.coalesce(F.sum("tokens"), F.lit(0)),
                              F.coalesce(F.sum("types"), F.lit(0))).first()
    # Fewer than FREQUENT words can each be more than one in FREQUENT tokens.
    often = total // FREQUENT + 1
    words, word_counts = gathered(counts, U64, often)

    is_common = word_counts > total // COMMON

    def pairs_in(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, tokens, first in tokens_of(batches):
            _, known, names, before_known = pair_names(tokens, first, words)
            names = names[known & before_known]
            before, at = places_of(names)
            yield names[is_common[before] & is_common[at]]

    least = total // PAIRS + 1
    pairs = stored(
        training.mapInArrow(lambda b: count_keys(pairs_in(b), bits, 64), COUNT_SCHEMA)
        .groupBy("shard").applyInArrow(lambda t: total_counts(t, U64, least), TOTAL_SCHEMA),
        "pairs")
    model = Model(words, word_counts, *gathered(pairs, U64, least), total, types, np.empty(0))

    trains = F.coalesce(~held_out, F.lit(False))
    parts = stored(texts.select("doc_id", "text", trains.alias("trains"))
                   .mapInArrow(lambda b: ask(b, model, bits), PART_SCHEMA), "parts")
    asked = parts.where("shard is not null")
    names = [part.split()[0] for part in ASKED_SCHEMA.split(", ")]
    by_word = counts.select("shard", "keys", "counts")
    moved = stored(asked.where("detour").select(names).groupBy("shard").cogroup(by_word.groupBy("shard"))
                   .applyInArrow(lambda a, c: add_contexts(a, c, bits), ASKED_SCHEMA), "moved")
    # The questions are as large as the texts, so only some shards' are shuffled at a time.
    answers = []
    for turn in range(ROUNDS):
        release_shuffles(docs.sparkSession)
        now = F.col("shard") % ROUNDS == turn
        answers.append(stored(
            asked.where("not detour").select(names).union(moved).where(now).groupBy("shard")
            .cogroup(by_word.where(now).groupBy("shard"))
            .applyInArrow(lambda a, c: answer(a, c, word_counts), EVIDENCE_SCHEMA), "evidence"))
    others = reduce(DataFrame.union, answers)
    release_shuffles(docs.sparkSession)

    def frequent_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, c in zip(*batch.columns):
                yield events(*evidence_of(np.frombuffer(k.as_buffer(), U64),
                                          np.frombuffer(c.as_buffer(), np.int64), word_counts), total)

    def other_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                yield events(*(restored(c, np.int64) for c in row), total)

    observed = stored(pairs.select("keys", "counts").mapInArrow(frequent_events, EVENT_SCHEMA).union(
        others.select("pairs", "contexts", "words").mapInArrow(other_events, EVENT_SCHEMA)), "events")
    model = model._replace(weights=learn_weights(observed, types))
    small = model._replace(words=None, word_counts=None, pairs=None, pair_counts=None)

    sums = (parts.where("row is not null").select("row", "ids", "tokens", "answered", "places")
            .mapInArrow(lambda b: score_frequent(b, model), SUM_SCHEMA)
            .union(others.mapInArrow(lambda b: score_others(b, small), SUM_SCHEMA))
            .groupBy("block").applyInArrow(add_sums, TEXT_SCHEMA))
    return sums.select(
        "doc_id", held_out.alias("held_out"), F.col("tokens").alias("n_tokens"), F.col("known").alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"), F.col("base").alias("base_score"), "score")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the documents table; a fifth of it is held out from learning."""
    return score_texts(load(spark, data_dir, "documents"), is_held_out(5))
