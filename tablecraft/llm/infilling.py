"""Fill-in-the-middle examples: texts cut into prefix, middle and suffix, and dealt anew.

Cuts are found in the UTF-8 bytes, many texts at a time. One byte is one character
except where a character takes several, so only those are recorded: their position
and how many bytes they take beyond one. A binary search in that sparse index turns
code points into bytes and back; ASCII text needs no entry and stays plain arithmetic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.textscan import Texts, text_blocks
from tablecraft.tables import load


class Markers(NamedTuple):
    """The texts that open a prefix, a suffix and a middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class Exceptions(NamedTuple):
    """Characters of several bytes: where they begin, and the excess bytes before each."""

    at: np.ndarray
    excess: np.ndarray

    def chars(self, cuts: np.ndarray) -> np.ndarray:
        """Code points before each byte position."""
        return cuts - self.excess[np.searchsorted(self.at, cuts)]

    def bytes(self, cuts: np.ndarray) -> np.ndarray:
        """Bytes before each code point."""
        return cuts + self.excess[np.searchsorted(self.at - self.excess[:-1], cuts)]


def exceptions(data: np.ndarray) -> Exceptions:
    at = np.flatnonzero(data >= 0xC0)
    lead = data[at]
    return Exceptions(at, np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))]))


Cutter = Callable[[np.ndarray], np.ndarray]


def by_line(texts: Texts, index: Exceptions) -> tuple[np.ndarray, Cutter]:
    """Lines of each text, and the byte position after so many lines of each."""
    starts, ends = texts.offsets[:-1], texts.offsets[1:]
    breaks = np.flatnonzero(texts.data == 0x0A)
    first = np.searchsorted(breaks, texts.offsets)
    ended, first = np.diff(first), first[:-1]
    last_byte = np.append(texts.data, 0x0A)[ends - 1]
    open_line = (ends > starts) & (last_byte != 0x0A)

    def cut(units: np.ndarray) -> np.ndarray:
        after = np.append(breaks, 0)[np.where((units > 0) & (units <= ended), first + units - 1, -1)] + 1
        return np.where(units == 0, starts, np.where(units <= ended, after, ends))
    return ended + open_line, cut


def by_character(texts: Texts, index: Exceptions) -> tuple[np.ndarray, Cutter]:
    """Code points of each text, and the byte position after so many of them."""
    chars = index.chars(texts.offsets)
    return np.diff(chars), lambda units: index.bytes(chars[:-1] + units)


UNITS = {"line": by_line, "character": by_character}


def deal(batches: Iterator[pa.RecordBatch], unit: str, markers: Markers) -> Iterator[pa.RecordBatch]:
    """Examples from batches of (doc_id, text, one, two, plain, suffix_first)."""
    for batch in batches:
        numbered = pa.record_batch([pa.array(np.arange(len(batch))), batch["text"]], ["row", "text"])
        for texts in text_blocks(iter([numbered])):
            rows = batch.slice(int(texts.ids[0]), len(texts.ids))
            one, two, plain, suffix_first = (rows[name].to_numpy(zero_copy_only=False)
                                             for name in ("one", "two", "plain", "suffix_first"))
            index = exceptions(texts.data)
            n, cut = UNITS[unit](texts, index)
            one, two = one % (n + 1), two % (n + 1)
            starts, ends = texts.offsets[:-1], texts.offsets[1:]
            from_, to = cut(np.minimum(one, two)), cut(np.maximum(one, two))
            # All pieces lie in the block one after the other, so offsets alone cut them.
            edges = np.append(np.stack([starts, from_, to], axis=1).ravel(), ends[-1])
            pieces = pa.LargeStringArray.from_buffers(
                3 * len(n), pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(texts.data))
            third = 3 * np.arange(len(n))
            swap = np.where(suffix_first, 2, 0)
            joined = pc.binary_join_element_wise(
                pc.if_else(pa.array(suffix_first), markers.suffix, markers.prefix).cast(pa.large_string()),
                pieces.take(pa.array(third + swap)),
                pc.if_else(pa.array(suffix_first), markers.prefix, markers.suffix).cast(pa.large_string()),
                pieces.take(pa.array(third + 2 - swap)),
                pa.scalar(markers.middle, pa.large_string()), pieces.take(pa.array(third + 1)),
                pa.scalar("", pa.large_string()))
            plain = plain | (ends == starts)
            text = pc.fill_null(rows["text"], "").cast(pa.large_string())
            start, middle, end = index.chars(starts), index.chars(from_), index.chars(to)
            form = np.where(plain, "plain", np.where(suffix_first, "spm", "psm"))
            yield pa.record_batch(
                [rows["doc_id"], pa.array(n.astype(np.int64)), pa.array(form.tolist(), pa.string()),
                 pa.array(middle - start, pa.int64(), mask=plain), pa.array(end - middle, pa.int64(), mask=plain),
                 pc.if_else(pa.array(plain), text, joined).cast(pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def check_markers(markers: Markers) -> None:
    """Markers must not run into each other, or an example could not be taken apart again."""
    for (i, a), (j, b) in product(enumerate(markers), repeat=2):
        tails = [a[cut:] for cut in range(i == j, len(a))]
        if not a or any(b.startswith(tail) or tail.startswith(b) for tail in tails):
            raise ValueError(f"markers {a!r} and {b!r} overlap")


def draws(doc_id: str, seed: int) -> list[Column]:
    """Four random whole numbers below 2**32 for each id, the same in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]


def infilling_examples(docs: DataFrame, unit: str = "line", infilled_percent: int = 100,
                       suffix_first_percent: int = 50, seed: int = 7,
                       markers: Markers = Markers()) -> DataFrame:
    """One training example for each row: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    A text of ``n`` units (``line`` or ``character``) is cut at two random places. The
    example is prefix, suffix, middle (form ``psm``) or suffix, prefix, middle (``spm``),
    each part behind its marker. Empty and NULL texts, texts that hold a marker, and all
    but ``infilled_percent`` of the rest stay as they are: form ``plain``, with NULL
    lengths. Draws depend on ``seed`` and ``doc_id`` alone, so rows that repeat an id are
    cut alike as far as their texts are. Other columns are ignored.
    """
    check_markers(markers)
    one, two, infilled, order = draws("doc_id", seed)
    held = F.lit(False)
    for marker in markers:
        held = held | F.coalesce(F.contains("text", F.lit(marker)), F.lit(False))
    rows = docs.select("doc_id", "text", one.alias("one"), two.alias("two"),
                       (held | (infilled % 100 >= infilled_percent)).alias("plain"),
                       (order % 100 < suffix_first_percent).alias("suffix_first"))
    return rows.mapInArrow(
        partial(deal, unit=unit, markers=markers),
        f"doc_id {dict(docs.dtypes)['doc_id']}, n BIGINT, form STRING, prefix_chars BIGINT, "
        "middle_chars BIGINT, output STRING")


def restored_text(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text that an example was made of."""
    parts = F.split(output, "|".join(rf"\Q{marker}\E" for marker in markers))
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (F.when(form == "psm", F.concat(first, middle, second))
            .when(form == "spm", F.concat(second, middle, first)).otherwise(output))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Examples from the documents table, as digests beside those of the restored texts."""
    examples = infilling_examples(load(spark, data_dir, "documents"))
    restored = restored_text(F.col("output"), F.col("form"))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                           F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(restored, 256).alias("restored_sha256"))
