"""Removing passages that repeat across documents, exactly or nearly.

A line break ends a paragraph; lines of fewer than five words belong to the next
one. Paragraphs are sets of five-word shingles. MinHash bands propose pairs of
paragraphs, tuned for recall: at the threshold of 0.8 all but 0.2 % of the pairs
share a band. Exact Jaccard similarity confirms them, connected components make
groups, and the first copy in each group stays.

So that a passage pasted into the middle of other text is found too, paragraphs are
also cut into pieces at words chosen by their content (those whose hash is the lowest
among its neighbours). The passage is cut at the same words there as anywhere else,
and equal pieces are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolens.llm.line_dedup import group_alike
from repolens.llm.texts import Words, byte_view, mix, read_documents, separators, small_batches, windows
from repolens.session import ship_package, work_dir
from repolens.sinks.tables import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 6, 2
# A word ends a piece if its hash is the lowest among so many words on either side.
REACH = 6
# Shorter runs of repeated text are common phrases and stay.
MIN_WORDS = 14
UNITS = "doc_id long, start int, n int, id long, keys array<long>"


def cut_words(words: Words, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all paragraphs and of all pieces, as word positions, each with the number of words at the end."""
    n = len(words.hash)
    if not n:
        return np.zeros(1, np.int64), np.zeros(1, np.int64)
    rows = words.first[:-1][np.diff(words.first) > 0]
    breaks = np.flatnonzero(data == 10)
    lines = np.zeros(n + 1, bool)
    lines[1:n] = np.searchsorted(breaks, words.end[:-1]) != np.searchsorted(breaks, words.start[1:])
    lines[rows] = lines[n] = True
    edge = np.flatnonzero(lines)
    ends = np.zeros(n + 1, bool)
    ends[edge[1:][np.diff(edge) >= SHINGLE_WORDS]] = True
    ends[rows] = ends[n] = True
    paragraphs = np.flatnonzero(ends)
    pairs = np.append(windows(words.hash, 2), np.uint64(0))
    lowest = np.ones(n, bool)
    for step in range(1, REACH + 1):
        lowest[step:] &= pairs[step:] < pairs[:-step]
        lowest[:-step] &= pairs[:-step] < pairs[step:]
    cuts = np.flatnonzero(lowest[: n - 1]) + 1
    # Cuts next to the ends of a paragraph would leave pieces without a shingle.
    after = np.searchsorted(paragraphs, cuts, "right")
    roomy = (cuts - paragraphs[after - 1] >= SHINGLE_WORDS) & (paragraphs[np.minimum(after, len(paragraphs) - 1)] - cuts >= SHINGLE_WORDS)
    return paragraphs, np.union1d(paragraphs, cuts[roomy])


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces and paragraphs with a hash of their text; paragraphs have band keys as well."""
    for batch in small_batches(batches, "text"):
        data, starts = byte_view(batch["text"])
        words = Words(data, starts, separators("space"))
        shingles = np.append(windows(words.hash, SHINGLE_WORDS), np.uint64(0))
        paragraphs, pieces = cut_words(words, data)

        def spans(edge: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            start, n = edge[:-1], np.diff(edge)
            return start[n >= SHINGLE_WORDS], n[n >= SHINGLE_WORDS]

        def reduced(how: np.ufunc, values: np.ndarray, start: np.ndarray, n: np.ndarray) -> np.ndarray:
            if not len(start):
                return np.zeros(0, np.uint64)
            return how.reduceat(values, np.ravel(np.column_stack((start, start + n - SHINGLE_WORDS + 1))))[::2]

        whole, cut = spans(paragraphs), spans(pieces)
        # Pieces that are a whole paragraph are listed as such.
        part = ~(np.isin(cut[0], whole[0]) & np.isin(cut[0] + cut[1], whole[0] + whole[1]))
        cut = cut[0][part], cut[1][part]
        keys = np.zeros((len(whole[0]), BANDS), np.uint64)
        for i in range(BANDS * ROWS):
            factor = mix(np.array([i + 1], np.uint64)) | np.uint64(1)
            keys[:, i // ROWS] = mix(keys[:, i // ROWS] + reduced(np.minimum, shingles * factor, *whole) + np.uint64(i))
        start, n = np.append(whole[0], cut[0]), np.append(whole[1], cut[1])
        ids = reduced(np.add, mix(shingles + np.uint64(1)), start, n)
        row = np.searchsorted(words.first, start, "right") - 1
        ends = np.minimum(np.arange(len(start) + 1), len(whole[0])) * BANDS
        bands = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.ravel(keys).view(np.int64)))
        yield pa.record_batch([
            batch["doc_id"].cast(pa.int64()).take(pa.array(row)), pa.array((start - words.first[row]).astype(np.int32)),
            pa.array(n.astype(np.int32)), pa.array(ids.view(np.int64)), bands], ["doc_id", "start", "n", "id", "keys"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles of the wanted paragraphs, 32 bits of each."""
    for batch in small_batches(batches, "text"):
        words = Words(*byte_view(batch["text"]), separators("space"))
        for first, wanted in zip(words.first.tolist(), batch["wanted"].to_pylist()):
            found = [np.unique(windows(words.hash[first + w["start"] : first + w["start"] + w["n"]], SHINGLE_WORDS).astype(np.uint32)).view(np.int32)
                     for w in wanted]
            yield pa.record_batch([pa.array([w["id"] for w in wanted], pa.int64()), pa.array(found, pa.list_(pa.int32()))], ["id", "set"])


def near_paragraphs(docs: DataFrame, units: DataFrame, similarity: float) -> DataFrame:
    """``id, root`` of paragraphs that are near others."""
    # Equal paragraphs are one row from here on, with the place of the first.
    distinct = stored(units.where("size(keys) > 0").groupBy("id").agg(
        F.min(F.struct("doc_id", "start", "n", "keys")).alias("at"), F.count("*").alias("weight")), "paragraphs")

    def find_sets(ids: DataFrame) -> DataFrame:
        wanted = distinct.join(ids, "id").groupBy("at.doc_id").agg(
            F.collect_list(F.struct("id", "at.start", "at.n")).alias("wanted"))
        return docs.join(wanted, "doc_id").select("text", "wanted").mapInArrow(_sets, "id long, set array<int>")

    keyed = distinct.select("id", "weight", F.explode("at.keys").alias("key"))
    return group_alike(keyed, find_sets, similarity)


def repeated_passages(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, start, stop, first_doc`` for each passage that repeats an earlier one.

    Positions count words (runs without ASCII white space) from 0, ``stop``
    exclusive. ``first_doc`` is the lowest document that holds a copy of some part
    of it. ``docs`` has ``doc_id, text`` without nulls. Passages of fewer than
    ``MIN_WORDS`` words stay, as do texts of fewer than five. A passage that repeats
    within one document is removed there as well. A text is held whole by its task.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work_dir(spark)
    units = stored(docs.select("doc_id", "text").mapInArrow(_units, UNITS), "passage-units")
    groups = near_paragraphs(docs, units, similarity)
    firsts = units.groupBy("id").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("copies"))
    firsts = firsts.join(groups, "id", "left").where("copies > 1 or root is not null")
    firsts = stored(firsts, "passage-firsts")
    near = firsts.where("root is not null").groupBy("root").agg(F.min("first").alias("group_first"))
    homes = firsts.join(near, "root", "left").select("id", F.coalesce("group_first", "first").alias("first"))
    again = units.select("doc_id", "start", "n", "id").join(homes, "id").where(F.struct("doc_id", "start") != F.col("first"))
    # Repeated pieces and paragraphs that touch or overlap are one passage.
    order = Window.partitionBy("doc_id").orderBy("start", "n", "id")
    reached = F.max(F.col("start") + F.col("n")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(reached < F.col("start"), F.lit(True)).cast("int")
    runs = again.select("doc_id", "start", "n", "id", "first", begins.alias("begins")).withColumn("run", F.sum("begins").over(order))
    return runs.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max(F.col("start") + F.col("n")).alias("stop"),
        F.min("first.doc_id").alias("first_doc")).where(F.col("stop") - F.col("start") >= MIN_WORDS).drop("run")


def dedup_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents with passages found in earlier text: where they are and who keeps the first copy.

    Documents without such passages have no row.
    """
    found = repeated_passages(read_documents(spark, root))
    return found.groupBy("doc_id").agg(
        F.sum(F.col("stop") - F.col("start")).cast("long").alias("n_removed_words"),
        F.sort_array(F.collect_list(F.struct("start", "stop", "first_doc"))).alias("passages"),
        F.sort_array(F.collect_set("first_doc")).alias("first_docs"))
