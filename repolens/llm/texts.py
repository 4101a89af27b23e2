"""Shared helpers: reading documents and hashing words and strings in bulk."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.sources.tables import read_table

_M1 = np.uint64(0xFF51AFD7ED558CCD)
_M2 = np.uint64(0xC4CEB9FE1A85EC53)
_S = np.uint64(33)


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id`` and whole ``text`` of the documents table; a null text is empty."""
    return texts_of(read_table(spark, root, "documents"))


def texts_of(docs: DataFrame) -> DataFrame:
    """Only the two columns that operators work on; a null text is empty."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = (x ^ (x >> _S)) * _M1
    x = (x ^ (x >> _S)) * _M2
    return x ^ (x >> _S)


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column end to end, and where each row starts (one more at the end)."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def small_batches(batches: Iterator[pa.RecordBatch], column: str, target: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``target`` bytes of ``column``, one row at least.

    Whole rows stay together; only the working memory of a task is bounded.
    """
    for batch in batches:
        data, starts = byte_view(batch.column(column))
        at = 0
        while at < len(batch):
            end = int(np.searchsorted(starts, starts[at] + target, "right")) - 1
            end = min(max(end, at + 1), len(batch))
            yield batch.slice(at, end - at)
            at = end


class Words:
    """Words of a batch of texts as 64-bit hashes.

    ``separator`` marks the byte values that end a word. ASCII letters are
    hashed in lower case. ``first[i] : first[i + 1]`` are the words of row ``i``.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, separator: np.ndarray):
        code = np.arange(256, dtype=np.uint64)
        code[65:91] += np.uint64(32)
        table = mix(code + np.uint64(0x9E3779B97F4A7C15))
        inside = ~separator[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        rows = starts[:-1][starts[:-1] < starts[1:]]
        begins[rows] = inside[rows]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | begins[1:]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, starts)
        if not len(self.start):
            self.hash = np.zeros(0, np.uint64)
            return
        # Position in the word selects a power, so that letter order counts.
        power = np.cumprod(np.full(int((self.end - self.start).max()), 0x9E3779B97F4A7C15 | 1, np.uint64))
        at = np.flatnonzero(inside)
        lengths = self.end - self.start
        offset = np.zeros(len(lengths), np.int64)
        np.cumsum(lengths[:-1], out=offset[1:])
        place = np.arange(len(at)) - np.repeat(offset, lengths)
        self.hash = mix(np.add.reduceat(table[data[at]] * power[place], offset) + lengths.astype(np.uint64))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` consecutive words (shorter by ``size - 1``)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[i : i + n]
    return mix(out)


def separators(keep: str) -> np.ndarray:
    """Byte table for :class:`Words`: ``"alnum"`` keeps ASCII letters, digits and all
    non-ASCII characters in words; ``"space"`` ends words only at ASCII white space."""
    table = np.zeros(256, bool)
    if keep == "space":
        table[[9, 10, 11, 12, 13, 32]] = True
        return table
    table[:128] = True
    for low, high in ((48, 58), (65, 91), (97, 123)):
        table[low:high] = False
    return table


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of ``size`` consecutive words for each row.

    A row with fewer words has one hash, of all its words; one without words has none.
    """
    keys = windows(words.hash, size)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(keys[a : b - size + 1]))
        else:
            out.append(windows(words.hash[a:b], b - a) + np.uint64(b - a) if b > a else keys[:0])
    return out


def band_keys(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """MinHash band keys, one line of ``bands`` per set; empty sets are not allowed.

    Sets of Jaccard similarity ``s`` share a key with probability
    ``1 - (1 - s ** rows) ** bands``.
    """
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    tokens = np.concatenate(sets)
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    keys = np.zeros((len(sets), bands), np.uint64)
    for b in range(bands):
        for r in range(rows):
            lowest = np.minimum.reduceat(tokens * factors[b * rows + r], starts)
            keys[:, b] = mix(keys[:, b] + lowest + np.uint64(b))
    return keys.view(np.int64)
