"""Substring deduplication with suffix arrays and longest previous factors.

A byte is repeated if some 200-byte string that covers it also starts elsewhere.
Suffixes need comparing only if they can agree on 200 bytes, so they are dealt
out by content first:

1. Of the 48-byte strings inside a 200-byte window, the one with the lowest hash
   is its *anchor*. Equal windows have equal anchors. Neighbouring windows mostly
   share theirs and form a run.
2. Runs whose anchor occurs once cannot repeat. Of runs with all bytes equal, one
   goes on.
3. Runs with the same anchor meet in one shard. A suffix array over the shard
   puts equal prefixes side by side; the previous and the next smaller position
   in that order tell whether a window has an earlier match, a later one or both.
4. What holds for a run holds for all its copies, and each document is cut once.

An anchor that very many different runs share is not sorted in one shard: its
windows are counted by their own hashes, which combine before they are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm.texts import byte_view, mix, read_documents, small_batches
from repolens.session import ship_package, work_dir
from repolens.sinks.tables import stored

LENGTH = 200
GRAM = 48
# Runs in one suffix array, and distinct runs of an anchor beyond which its windows are counted instead.
SHARD_RUNS, CROWD = 15_000, 30_000
RUNS = "doc_id long, key long, run long, start long, n int"
_ODD = 0x9E3779B97F4A7C15
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd constant modulo 2**64, and their inverses."""
    return (np.cumprod(np.full(n, _ODD, np.uint64)), np.cumprod(np.full(n, pow(_ODD, -1, 1 << 64), np.uint64)))


def range_hashes(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hash of ``data[start:stop]`` for every pair, in constant time each."""
    up, down = _powers(1 << max(len(data), 1 << 16).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[stop] - sums[start]) * down[start] + (stop - start).astype(np.uint64))


def anchored_runs(data: np.ndarray, starts: np.ndarray, length: int = LENGTH, gram: int = GRAM):
    """Runs of window starts with one anchor: row, anchor hash, first start and number of starts."""
    none = np.zeros(0, np.int64)
    n = len(data) - length + 1
    if n <= 0:
        return none, none.view(np.uint64), none, none
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = np.zeros(len(data) - gram + 1, np.uint64)
    for i in range(0, gram, 8):
        hashes = mix(hashes + words[i : i + len(hashes)]) if i + 8 >= gram else (hashes + words[i : i + len(hashes)]) * np.uint64(_ODD)
    # The place in the low bits breaks ties to the left and tells where the lowest is.
    bits = np.uint64(len(data).bit_length())
    low = (np.uint64(1) << bits) - np.uint64(1)
    placed = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)
    width = length - gram + 1
    padded = np.full(-(-len(placed) // width) * width, ~np.uint64(0))
    padded[: len(placed)] = placed
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    anchor = (np.minimum(behind[:n], ahead[width - 1 : width - 1 + n]) & low).astype(np.int64)
    row = np.searchsorted(starts, np.arange(n), "right") - 1
    whole = np.flatnonzero(np.arange(n) + length <= starts[row + 1])
    if not len(whole):
        return none, none.view(np.uint64), none, none
    new = np.ones(len(whole), bool)
    new[1:] = (np.diff(anchor[whole]) != 0) | (np.diff(whole) != 1)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(whole)))
    return row[whole[first]], hashes[anchor[whole[first]]], whole[first], count


def _runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            data, starts = byte_view(batch["text"])
            row, key, first, count = anchored_runs(data, starts, length)
            name = range_hashes(data, first, first + count + length - 1)
            yield pa.record_batch([
                batch["doc_id"].cast(pa.int64()).take(pa.array(row)), pa.array(key.view(np.int64)), pa.array(name.view(np.int64)),
                pa.array(first - starts[row]), pa.array(count.astype(np.int32))], ["doc_id", "key", "run", "start", "n"])
    return run


def prefix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of every suffix by its first ``length`` bytes (8 at least), by doubling; equal prefixes rank equally."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    ranks = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
    ranks = np.unique(ranks, return_inverse=True)[1].astype(np.uint64)
    known = 8
    while known < length:
        step = min(known, length - known)
        after = np.zeros(len(ranks), np.uint64)
        after[:-step] = ranks[step:]
        ranks = np.unique(ranks << np.uint64(32) | after, return_inverse=True)[1].astype(np.uint64)
        known += step
    return ranks


def factors(data: np.ndarray, place: np.ndarray, order: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For suffixes at ``place``: is there an equal one earlier in ``order``, and one later?

    In suffix order, with equal prefixes by position, the neighbour before is the
    previous smaller position of the same factor, the one behind the next.
    """
    ranks = prefix_ranks(data, length)[place]
    suffixes = np.lexsort((order, ranks))
    same = np.diff(ranks[suffixes].view(np.int64)) == 0
    earlier, later = np.zeros(len(place), bool), np.zeros(len(place), bool)
    earlier[suffixes[1:]] = same
    later[suffixes[:-1]] = same
    return earlier, later


def _ranges(flags: np.ndarray) -> list[dict]:
    step = np.diff(np.concatenate(([0], flags, [0])).astype(np.int8))
    return [{"a": int(a), "b": int(b)} for a, b in zip(np.flatnonzero(step == 1), np.flatnonzero(step == -1))]


_RANGES = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())]))
_FOUND = "key long, run long, earlier array<struct<a:int,b:int>>, any array<struct<a:int,b:int>>"


def _shard(length: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("doc_id", "ascending"), ("start", "ascending")])
        data, starts = byte_view(table["bytes"].combine_chunks() if table["bytes"].num_chunks != 1 else table["bytes"].chunk(0))
        n = table["n"].to_numpy()
        first = np.concatenate(([0], np.cumsum(n)))
        inside = np.arange(first[-1]) - np.repeat(first[:-1], n)
        place = np.repeat(starts[:-1], n) + inside
        # Position in the corpus: runs of a document may touch but their starts do not overlap.
        earlier, later = factors(data, place, np.arange(len(place)), length)
        cut = list(zip(first[:-1].tolist(), first[1:].tolist()))
        return pa.table({"key": table["key"], "run": table["run"],
                         "earlier": pa.array([_ranges(earlier[a:b]) for a, b in cut], _RANGES),
                         "any": pa.array([_ranges(earlier[a:b] | later[a:b]) for a, b in cut], _RANGES)})
    return run


def _contexts(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            for doc, text, runs in zip(batch["doc_id"].to_pylist(), batch["text"], batch["runs"].to_pylist()):
                data = text.as_buffer().to_pybytes()
                yield pa.record_batch({
                    "doc_id": pa.array([doc] * len(runs), pa.int64()), "key": pa.array([r["key"] for r in runs], pa.int64()),
                    "run": pa.array([r["run"] for r in runs], pa.int64()), "start": pa.array([r["start"] for r in runs], pa.int64()),
                    "n": pa.array([r["n"] for r in runs], pa.int32()), "crowded": pa.array([r["crowded"] for r in runs], pa.bool_()),
                    "bytes": pa.array([data[r["start"] : r["start"] + r["n"] + length - 1] for r in runs], pa.binary())})
    return run


def _window_hashes(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "bytes"):
            data, starts = byte_view(batch["bytes"])
            n = batch["n"].to_numpy()
            row = np.repeat(np.arange(len(batch)), n)
            inside = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            at = starts[row] + inside
            take = pa.array(row)
            yield pa.record_batch([*(batch[c].take(take) for c in ("key", "run", "doc_id", "start")), pa.array(inside.astype(np.int32)),
                                   pa.array(range_hashes(data, at, at + length).view(np.int64))],
                                  ["key", "run", "doc_id", "start", "a", "window"])
    return run


def repeated_spans(docs: DataFrame, length: int = LENGTH, keep_first: bool = True, crowd: int = CROWD) -> DataFrame:
    """``doc_id, spans``: byte ranges of strings of ``length`` or more bytes that occur elsewhere.

    With ``keep_first`` the first copy, by ``doc_id`` and position, is not listed.
    Ranges may overlap. Every row of ``docs`` has one row; matches never cross
    documents. ``docs`` has ``doc_id, text`` without nulls.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work_dir(spark)
    runs = docs.mapInArrow(_runs(length), RUNS)
    often = runs.groupBy("key").agg(F.count("*").alias("seen")).where("seen > 1").select("key")
    active = stored(runs.join(often, "key").select("doc_id", "key", "run", "start", "n"), "anchored-runs")
    # One of each set of equal runs stands for all.
    firsts = active.groupBy("key", "run").agg(F.min(F.struct("doc_id", "start", "n")).alias("first"), F.count("*").alias("copies"))
    firsts = stored(firsts.select("key", "run", "first.*", "copies"), "distinct-runs")
    variety = firsts.groupBy("key").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = firsts.join(variety, "key").withColumn("crowded", F.col("kinds") > crowd)
    shards = -(-wanted.count() // SHARD_RUNS) or 1
    per_doc = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("key", "run", "start", "n", "crowded")).alias("runs"))
    bytes_of = docs.join(per_doc, "doc_id").select("doc_id", "text", "runs").mapInArrow(
        _contexts(length), "doc_id long, key long, run long, start long, n int, crowded boolean, bytes binary")
    sorted_out = bytes_of.where("not crowded").groupBy(F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard")).applyInArrow(
        _shard(length), _FOUND)
    found = sorted_out
    if wanted.where("crowded").limit(1).count():
        each = bytes_of.where("crowded").select("key", "run", "doc_id", "start", "n", "bytes").mapInArrow(
            _window_hashes(length), "key long, run long, doc_id long, start long, a int, window long")
        each = stored(each, "crowded-windows").withColumn("at", F.struct("doc_id", F.col("start") + F.col("a")))
        again = each.groupBy("window").agg(F.min("at").alias("lowest"), F.count("*").alias("n")).where("n > 1")
        span = F.struct("a", (F.col("a") + 1).alias("b"))
        found = found.union(each.join(again, "window").groupBy("key", "run").agg(
            F.collect_list(F.when(F.col("at") != F.col("lowest"), span)).alias("earlier"), F.collect_list(span).alias("any")))
    whole = F.array(F.struct(F.lit(0).alias("a"), F.col("n").alias("b")))
    own = F.coalesce("earlier" if keep_first else "any", F.array().cast("array<struct<a:int,b:int>>"))
    is_first = (F.col("doc_id") == F.col("first_doc")) & (F.col("start") == F.col("first_start"))
    known = firsts.join(found, ["key", "run"], "left").select(
        "key", "run", F.col("doc_id").alias("first_doc"), F.col("start").alias("first_start"), "copies", own.alias("own")).where(
        (F.col("copies") > 1) | (F.size("own") > 0))
    repeated = (F.col("copies") > 1) & (~is_first if keep_first else F.lit(True))
    spans = active.join(known, ["key", "run"]).select(
        "doc_id", "start", F.explode(F.when(repeated, whole).otherwise(F.col("own"))).alias("r")).select(
        "doc_id", F.struct((F.col("start") + F.col("r.a")).alias("start"), (F.col("start") + F.col("r.b") + length - 1).alias("stop")).alias("span"))
    none = docs.select("doc_id", F.lit(None).cast("struct<start:bigint,stop:bigint>").alias("span"))
    return spans.union(none).groupBy("doc_id").agg(F.collect_list("span").alias("spans"))


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], stop))
        else:
            out.append((start, stop))
    return out


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        rows = []
        for text, spans in zip(batch["text"], batch["spans"].to_pylist()):
            data, gone = text.as_buffer().to_pybytes(), merged(spans)
            edges = [0, *(x for span in gone for x in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(data), len(data) - len(kept), len(gone), kept))
        sizes = [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)]
        yield pa.record_batch([batch["doc_id"], *sizes, pa.array([hashlib.sha256(r[3]).hexdigest() for r in rows]),
                               pa.array([r[3] for r in rows], pa.binary())],
                              ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every document.

    ``kept`` holds the remaining bytes; a cut may fall inside a character.
    A null text is empty.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return docs.join(repeated_spans(docs, length, keep_first), "doc_id").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def dedup_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is left without strings of 200 bytes that occur elsewhere."""
    return remove_repeats(read_documents(spark, root), keep_first=False).drop("kept")
