"""Benchmark decontamination with suffix arrays over the training documents.

Documents are cut into shards of a few megabytes. Each shard gets a suffix array
over its words: word positions ordered by the fingerprint of the words that
follow, so positions that begin alike stand together. Every suffix of every
benchmark item is looked up by binary search in every shard. Runs of matching
positions join into the longest verbatim matches, with their places in the
document.

The benchmark is sent to the tasks in blocks of bounded size; a larger benchmark
takes more passes over the documents, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm.texts import Words, byte_view, read_documents, separators, small_batches, windows
from repolens.session import ship_package
from repolens.sources.tables import read_table

MATCH_WORDS = 10
# Benchmark text per pass over the documents.
BLOCK_BYTES = 64 << 20
SCAN = "doc_id long, n_words long, spans array<struct<start:long,stop:long>>, items array<string>"


class Suffixes:
    """Suffix array of one shard, for prefixes of ``size`` words within single documents."""

    def __init__(self, words: Words, size: int):
        keys = windows(words.hash, size)
        row = np.searchsorted(words.first, np.arange(len(keys)), "right") - 1
        whole = np.arange(len(keys)) + size <= words.first[row + 1]
        self.position = np.flatnonzero(whole)
        keys = keys[whole]
        order = np.argsort(keys)
        self.position, self.keys, self.size = self.position[order], keys[order], size

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (index of query, word position) of all occurrences."""
        low = np.searchsorted(self.keys, queries, "left")
        counts = np.searchsorted(self.keys, queries, "right") - low
        which = np.repeat(np.arange(len(queries)), counts)
        steps = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
        return which, self.position[np.repeat(low, counts) + steps]


def benchmark_suffixes(items: list[tuple[str, str]], size: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Distinct item prefixes by length in words: sorted fingerprints and the item of each.

    Every suffix with ``size`` words counts; an item with fewer words is one prefix.
    """
    data, starts = byte_view(pa.array([t for _, t in items], pa.string()))
    words = Words(data, starts, separators("alnum"))
    found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for i in range(len(items)):
        own = words.hash[words.first[i] : words.first[i + 1]]
        if len(own):
            n = min(size, len(own))
            keys = np.unique(windows(own, n))
            found.setdefault(n, []).append((keys, np.full(len(keys), i)))
    return {n: (np.concatenate([k for k, _ in x]), np.concatenate([i for _, i in x])) for n, x in found.items()}


def _scan(names: list[str], prefixes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = prefixes.value
        for batch in small_batches(batches, "text"):
            words = Words(*byte_view(batch["text"]), separators("alnum"))
            hit = np.zeros(len(words.hash) + 1, np.int64)
            seen = []
            for n, (keys, item) in wanted.items():
                distinct, back = np.unique(keys, return_inverse=True)
                which, position = Suffixes(words, n).find(distinct)
                np.add.at(hit, position, 1)
                np.add.at(hit, position + n, -1)
                # Items of each fingerprint, and the documents it occurs in.
                docs = np.searchsorted(words.first, position, "right") - 1
                pairs = np.unique(which * len(batch) + docs)
                order = np.argsort(back, kind="stable")
                low = np.searchsorted(back[order], pairs // len(batch), "left")
                counts = np.searchsorted(back[order], pairs // len(batch), "right") - low
                steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                seen.append(np.repeat(pairs % len(batch), counts) * len(names) + item[order[np.repeat(low, counts) + steps]])
            inside = np.cumsum(hit[:-1]) > 0
            spans: list[list[dict]] = [[] for _ in range(len(batch))]
            items: list[list[str]] = [[] for _ in range(len(batch))]
            if inside.any():
                for d in np.unique(np.searchsorted(words.first, np.flatnonzero(inside), "right") - 1):
                    a, b = words.first[d], words.first[d + 1]
                    step = np.diff(np.concatenate(([0], inside[a:b], [0])).astype(np.int8))
                    spans[d] = [{"start": int(s), "stop": int(e)} for s, e in zip(np.flatnonzero(step == 1), np.flatnonzero(step == -1))]
                for x in np.unique(np.concatenate(seen)):
                    items[x // len(names)].append(names[x % len(names)])
            yield pa.record_batch([batch["doc_id"].cast(pa.int64()), pa.array(np.diff(words.first)),
                                   pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                                   pa.array(items, pa.list_(pa.string()))], ["doc_id", "n_words", "spans", "items"])
    return run


def find_matches(docs: DataFrame, benchmark: DataFrame, size: int = MATCH_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Verbatim matches of ``size`` or more words between documents and benchmark items.

    ``docs`` has ``doc_id, text``; ``benchmark`` has ``item_id, text``. Returns
    for every document ``n_words``, ``spans`` (word positions covered by matches,
    ``stop`` exclusive; overlapping and adjoining matches are one span per pass)
    and ``items``, the ids of the items matched. Words are runs of ASCII letters,
    digits and non-ASCII characters, in lower case. Null or empty texts have no
    words. Items that share an id count as one; an item without an id is matched
    but not listed.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = benchmark.select(F.col("item_id").cast("string"), "text").where(F.length("text") > 0)
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    found = None
    for b in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b) if blocks > 1 else rows
        items = [tuple(r) for r in part.collect()]
        prefixes = spark.sparkContext.broadcast(benchmark_suffixes(items, size) if items else {})
        scanned = docs.mapInArrow(_scan([i for i, _ in items] or [""], prefixes), SCAN)
        found = scanned if found is None else found.unionAll(scanned)
    if blocks > 1:
        found = found.groupBy("doc_id", "n_words").agg(
            F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("items")).alias("items"))
    return found.withColumn("items", F.array_sort(F.array_distinct(F.array_compact("items"))))


def covered(spans: Column) -> Column:
    """Number of words that at least one span covers."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(F.array_sort(spans), start, lambda s, x: F.struct(
        (s["n"] + F.greatest(F.lit(0).cast("long"), x["stop"] - F.greatest(x["start"], s["end"]))).alias("n"),
        F.greatest(s["end"], x["stop"]).alias("end")), lambda s: s["n"])


def flag_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats a benchmark item, and which items."""
    found = find_matches(read_documents(spark, root), read_table(spark, root, "benchmark"))
    hit = covered(F.col("spans"))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"), "spans", "items")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = MATCH_WORDS) -> DataFrame:
    """The rows of ``docs`` that share no ``size`` consecutive words with any benchmark item."""
    clean = find_matches(docs, benchmark, size).where(F.size("spans") == 0).select("doc_id")
    return docs.join(clean, "doc_id", "left_semi")
