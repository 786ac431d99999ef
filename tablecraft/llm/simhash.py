"""Document fingerprints by SimHash, and a search for all fingerprints near a given one.

A text's terms are pairs of neighbouring words. Each term's hash votes on every bit of
the fingerprint, with a weight: as often as the term occurs. Texts that share most terms
agree on most bits. Fingerprints are a list of 64-bit numbers.

The search stores every fingerprint in several tables, each of which puts other blocks of
bits in front. Two fingerprints within the radius agree on the leading blocks of at
least one table, so a join on those finds every pair.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 2  # 64-bit numbers in a fingerprint
TERM_WORDS = 2
# Two counters of 32 bits share a number: one shift and one mask take two votes.
HALF = 32
LANES = (1 << HALF) + 1


def fingerprints(texts: DataFrame, keys: list[str], term_words: int = TERM_WORDS) -> DataFrame:
    """``keys`` and the ``fingerprint`` of every row's ``text``.

    Words are split at white space, letter case is ignored; a text of fewer words than a
    term, but not none, is one term. Texts without words, and NULL, have only zeros. Equal
    texts have equal fingerprints. Rows that repeat a key stay apart. Votes are summed in
    each task before they are shuffled, so only counters leave it.
    """
    words = F.filter(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"), lambda word: word != "")
    split = texts.select(*keys, F.monotonically_increasing_id().alias("_row"), words.alias("_words"))
    last = F.greatest(F.size("_words") - term_words, F.lit(0))
    terms = F.transform(
        F.slice("_words", F.lit(1), F.greatest(last + 1, F.lit(0))),
        lambda word, i: F.xxhash64(word, *[F.get("_words", i + k) for k in range(1, term_words)]))
    hashes = [F.col("_term"), *[F.xxhash64(F.lit(i), "_term") for i in range(1, WORDS)]]
    votes = (split.select(*keys, "_row", F.explode_outer(terms).alias("_term"))
             .select(*keys, "_row", *[F.when(F.col("_term").isNull(), 0).otherwise(h).alias(f"_h{i}")
                                        for i, h in enumerate(hashes)]))
    counted = votes.groupBy("_row", *keys).agg(F.count("*").alias("_n"), *[
        F.sum(F.shiftright(f"_h{i}", bit).bitwiseAND(F.lit(LANES))).alias(f"_v{i}_{bit}")
        for i in range(WORDS) for bit in range(HALF)])

    def number(i: int) -> Column:
        bits = []
        for bit in range(HALF):
            both = F.col(f"_v{i}_{bit}")
            for votes_for, place in ((both.bitwiseAND(F.lit((1 << HALF) - 1)), bit),
                                     (F.shiftrightunsigned(both, HALF), bit + HALF)):
                bits.append(F.when(votes_for * 2 > F.col("_n"), F.shiftleft(F.lit(1).cast("bigint"), place))
                            .otherwise(F.lit(0).cast("bigint")))
        return reduce(Column.bitwiseOR, bits)
    return counted.select(*keys, F.array(*[number(i) for i in range(WORDS)]).alias("fingerprint"))


def distance(a: Column, b: Column) -> Column:
    """Bits in which two fingerprints differ."""
    return reduce(Column.__add__, (F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(WORDS)))


def likeness(a: Column, b: Column) -> Column:
    """The share of bits that two fingerprints have in common, from 0 to 1."""
    return 1 - distance(a, b) / (64.0 * WORDS)


def as_text(fingerprint: Column) -> Column:
    """The fingerprint in hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(fingerprint[i]), 16, "0") for i in range(WORDS)]))


def near_fingerprints(queries: DataFrame, stored: DataFrame, radius: int = 6, leading: int = 2
                      ) -> DataFrame:
    """All ``stored`` fingerprints that differ from one of ``queries`` in at most ``radius`` bits.

    Both frames have a ``fingerprint``; other columns and repeats are ignored. Returns
    ``fingerprint`` (of a query), ``near`` and ``distance`` once for each pair of different
    values; a join on the values leads to the documents. Bits are cut into ``radius +
    leading`` blocks, of which at least ``leading`` must be equal, and there is one table
    for each choice of as many. More leading blocks mean more tables and fewer candidates.
    """
    size, blocks = 64 * WORDS, radius + leading
    edges = [size * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << edges[b + 1]) - (1 << edges[b]) for b in chosen)
             for chosen in combinations(range(blocks), leading)]

    def part(mask: int, i: int) -> Column:
        own = mask >> 64 * i & (1 << 64) - 1
        return F.lit(own - (own >> 63 << 64)).cast("bigint")

    def in_tables(df: DataFrame, name: str) -> DataFrame:
        rows = [F.struct(F.lit(t).alias("table"), *[
            F.col(name)[i].bitwiseAND(part(mask, i)).alias(f"lead{i}") for i in range(WORDS)])
            for t, mask in enumerate(masks)]
        return df.select(F.col("fingerprint").alias(name)).distinct().select(name, F.inline(F.array(*rows)))

    def agree(mask: int) -> Column:
        return reduce(Column.__and__, (F.col("fingerprint")[i].bitwiseXOR(F.col("near")[i])
                                       .bitwiseAND(part(mask, i)) == 0 for i in range(WORDS)))
    # Pairs that meet in several tables count in the first.
    first = F.coalesce(*[F.when(agree(mask), F.lit(t)) for t, mask in enumerate(masks)])
    met = in_tables(queries, "fingerprint").join(in_tables(stored, "near"),
                                                 ["table", *[f"lead{i}" for i in range(WORDS)]])
    apart = distance(F.col("fingerprint"), F.col("near"))
    return (met.where((apart <= radius) & (F.col("table") == first))
            .select("fingerprint", "near", apart.alias("distance")))


def count_near(queries: DataFrame, stored: DataFrame, radius: int = 6) -> DataFrame:
    """``fingerprint`` of each query with ``n_near``: the rows of ``stored`` within ``radius`` bits.

    Equal fingerprints are counted first, so a text of many copies is compared once.
    """
    sizes = stored.groupBy("fingerprint").agg(F.count("*").alias("size"))
    found = near_fingerprints(queries, sizes, radius)
    return (found.join(sizes.withColumnRenamed("fingerprint", "near"), "near")
            .groupBy("fingerprint").agg(F.sum("size").alias("n_near")))
