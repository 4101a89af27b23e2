"""Joining documents whose word shingles are nearly the same, by a token-group matrix.

1. Documents with equal shingle sets are one *class*, named by its lowest id.
2. MinHash band keys bring similar classes together. Each class joins the group
   of the lowest class that it shares a key with; large groups are split into
   parts of bounded size that all hold this leader.
3. A group is stored as a matrix: the union of its tokens, and for each token
   the members that have it. All exact overlaps of a class with a group's members
   come from one lookup of its tokens. If the overlap with the union is too small
   for any member, the group is not opened.
4. Classes that stay apart from others of the same key are compared with every
   further group that they share a key with. The largest component of a key only
   answers, so a tight cluster of any size is not compared with itself again.

At the default bands two sets at the threshold meet with a probability of
1 - 2e-8; every reported link is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm.texts import (
    Words, band_keys, byte_view, mix, read_documents, separators, shingle_sets, small_batches)
from repolens.operators.graph import connected_components
from repolens.session import ship_package, work_dir
from repolens.sinks.tables import stored

BANDS, ROWS = 20, 5
SHINGLE_WORDS, PERCENT = 3, 90
# Members of one group matrix, and classes compared with it in one task.
MEMBERS, QUERIES = 60, 500
SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"


def text_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    return shingle_sets(Words(*byte_view(texts), separators("space")), size)


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            sets = text_sets(batch["text"], size)
            full = [s for s in sets if len(s)]
            keys = iter(band_keys(full, BANDS, ROWS).tolist() if full else ())
            # Sums do not depend on order; two of them name a set.
            name = [[int(mix(s + np.uint64(c)).sum().view(np.int64)) if len(s) else 0 for s in sets] for c in (1, 2)]
            yield pa.record_batch([
                batch["doc_id"].cast(pa.int64()), pa.array(map(len, sets), pa.int64()), pa.array(name[0], pa.int64()),
                pa.array(name[1], pa.int64()), pa.array([next(keys) if len(s) else [] for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_a", "set_b", "keys"])
    return run


class GroupMatrix:
    """Union of the members' tokens with, for each token, which members have it."""

    def __init__(self, sets: list[np.ndarray]):
        tokens = np.concatenate(sets)
        self.sizes = np.array([len(s) for s in sets])
        self.union, at = np.unique(tokens, return_inverse=True)
        self.has = np.zeros((len(self.union), len(sets)), np.uint8)
        self.has[at, np.repeat(np.arange(len(sets)), self.sizes)] = 1

    def links(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Members whose Jaccard similarity with ``query`` is at least ``percent``."""
        at = np.searchsorted(self.union, query)
        at[at == len(self.union)] = 0
        at = at[self.union[at] == query]
        # A link needs percent of the query's own tokens in common, whichever member it is.
        if 100 * len(at) < percent * len(query):
            return np.zeros(0, np.int64)
        shared = self.has[at].sum(0, dtype=np.int64)
        return np.flatnonzero(100 * shared >= percent * (self.sizes + len(query) - shared))


def _compare(size: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table["id"].to_numpy()
        sets = text_sets(table["text"].chunk(0), size)
        member = np.flatnonzero(table["member"].to_numpy(zero_copy_only=False))
        query = np.flatnonzero(~table["member"].to_numpy(zero_copy_only=False))
        matrix = GroupMatrix([sets[i] for i in member])
        if len(query):
            links = {(int(ids[i]), int(ids[m])) for i in query for m in member[matrix.links(sets[i], percent)]}
        else:
            # Each member and the lowest one it is connected with: a line per member, not per pair.
            root = {int(x): int(x) for x in ids}

            def top(x: int) -> int:
                while root[x] != x:
                    root[x] = x = root[root[x]]
                return x

            for i in member:
                for m in member[matrix.links(sets[i], percent)]:
                    low, high = sorted((top(int(ids[i])), top(int(ids[m]))))
                    root[high] = low
            links = {(x, top(x)) for x in root if top(x) != x}
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})
    return run


def similar_components(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    Words end at ASCII white space; ASCII letters count in lower case. A text with
    fewer than ``size`` words has one shingle of all its words. A null text or one
    without words has no shingle and is alone. ``component_id`` is the lowest
    ``doc_id`` reachable over links of at least ``percent`` similarity.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    sketched = stored(docs.mapInArrow(_sketch(size), SKETCH), "sketches")
    name = ["set_a", "set_b", "n_shingles"]
    classes = sketched.where("n_shingles > 0").groupBy(name).agg(F.min("doc_id").alias("class"))
    keyed = sketched.select("doc_id", "keys").join(classes.select(F.col("class").alias("doc_id")), "doc_id").select(
        F.col("doc_id").alias("id"), F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    entries = stored(keyed.join(shared, "key").select("key", "id", "low"), "shared-keys")
    leaders = entries.groupBy("id").agg(F.min("low").alias("leader"))
    parts = leaders.groupBy("leader").agg(F.ceil(F.count("*") / MEMBERS).alias("parts"))
    groups = leaders.join(parts, "leader").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    groups = stored(groups, "groups")
    texts = stored(docs.join(groups.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").select(
        F.col("doc_id").alias("id"), "text"), "similar-texts")

    links = "a long, b long"
    # The leader stands in every part of its group.
    guests = groups.where("part > 0").select("leader", "part").distinct().select("leader", "part", F.col("leader").alias("id"))
    seats = groups.select("leader", "part", "id").union(guests).distinct()
    within = stored(seats.join(texts, "id").withColumn("member", F.lit(True)).groupBy("leader", "part").applyInArrow(
        _compare(size, percent), links), "links")
    first = connected_components(within)

    # Keys under which more than one component is left.
    labelled = entries.select("key", "id").join(first.withColumnRenamed("node", "id"), "id", "left").select(
        "key", "id", F.coalesce("root", "id").alias("root"))
    mixed = labelled.groupBy("key", "root").agg(F.count("*").alias("n")).groupBy("key").agg(
        F.max(F.struct("n", "root")).alias("largest"), F.count("*").alias("roots")).where("roots > 1")
    seeking = labelled.join(mixed, "key").where("root != largest.root").select("key", "id")
    asked = labelled.join(mixed.select("key"), "key", "left_semi").join(groups.select("id", "leader"), "id").select(
        "key", "leader").distinct()
    own = groups.select("id", F.col("leader").alias("l"), F.col("part").alias("p"))
    # First which groups to visit, then each of their parts: a class and a group may share many keys.
    visits = stored(seeking.join(asked, "key").select("id", "leader").distinct().join(parts, "leader").select(
        "id", "leader", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")).join(own, "id").where(
        "leader != l or part != p").select("id", "leader", "part"), "visits")
    # Many visitors of one group are dealt over several copies of its matrix.
    copies = visits.groupBy("leader", "part").agg(F.ceil(F.count("*") / QUERIES).alias("copies"))
    visitors = visits.join(copies, ["leader", "part"]).select(
        "leader", "part", F.pmod(F.xxhash64("id"), F.col("copies")).alias("copy"), "id", F.lit(False).alias("member"))
    hosts = seats.join(copies, ["leader", "part"]).select(
        "leader", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy"), "id", F.lit(True).alias("member"))
    across = visitors.union(hosts).join(texts, "id").groupBy("leader", "part", "copy").applyInArrow(
        _compare(size, percent), links)
    joined = connected_components(first.select(F.col("node").alias("a"), F.col("root").alias("b")).union(across))
    found = classes.join(joined.withColumnRenamed("node", "class"), "class", "left").select(
        *name, F.coalesce("root", "class").alias("component_id"))
    return sketched.select("doc_id", *name).join(found, name, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def link_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share at least 90 % of their three-word shingles."""
    return similar_components(read_documents(spark, root))


def keep_one_per_component(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is the lowest of its component."""
    lowest = similar_components(docs, size, percent).where("doc_id = component_id").select("doc_id")
    return docs.join(lowest, "doc_id", "left_semi")
