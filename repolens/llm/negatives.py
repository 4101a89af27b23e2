"""Hard-negative mining over labelled vectors.

For each anchor the closest rows of its own label are positives. For each positive
the closest rows of other labels are wanted whose score is a little below its own.

Every row is compared with every anchor, in blocks, but few pairs need their vectors.
A vector is rotated into a space of more dimensions and kept as one sign bit for each,
with how well the vector aligns with its code. Counting common bits gives the code's
product with an anchor, and the Cauchy-Schwarz inequality bounds what the rest of the vector
can add. Pairs whose interval cannot matter are left out; the others are scored exactly.

Scores are inner products of whole numbers: each component times 256, rounded down.

Defined results: rows with a null label or vector, or with a component that is null or not
finite, take no part. Shorter vectors count as if filled up with zeros. Of rows that share an id
the first by label and vector takes part. Equal scores are ordered by id. An anchor without positives,
or a positive without negatives, gives no rows. Scores beyond 64 bits become the nearest 64-bit number.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repolens.session import ship_package
from repolens.sinks.tables import stored

SCALE = 256
POSITIVES = NEGATIVES = 5
# A negative's score is from 80 to 100 % of the positive's.
LEAST, MOST = 80, 100
# Sign bits for each component, and binary digits of an anchor's rotated components.
SPREAD, DIGITS = 4, 6
# Rows and anchors that meet in one task.
ROWS, ANCHORS = 1 << 13, 1 << 12


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """A matrix that turns vectors of ``size`` components into more dimensions and keeps their lengths."""
    bits = -(-size * SPREAD // 64) * 64
    return np.linalg.qr(np.random.default_rng(0).standard_normal((bits, size)))[0]


@dataclass
class Block:
    """Rows with ids, labels and whole-number vectors, sorted by id."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @staticmethod
    def of(table: pa.Table, size: int) -> Block:
        lists = table["embedding"].combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        lengths = lists.value_lengths().to_numpy()
        vectors = np.zeros((len(lengths), size))
        row = np.repeat(np.arange(len(lengths)), lengths)
        place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        vectors[row, place] = np.floor(lists.flatten().to_numpy().astype(np.float64) * SCALE)
        ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        order = np.lexsort((labels, ids))
        if len(np.unique(ids)) < len(ids):
            order = np.array(sorted(order.tolist(), key=lambda i: (ids[i], labels[i], vectors[i].tolist())))
            order = order[np.unique(ids[order], return_index=True)[1]]
        return Block(ids[order], labels[order], vectors[order])

    def where(self, rows: np.ndarray) -> Block:
        return Block(self.ids[rows], self.labels[rows], self.vectors[rows])


class Codes:
    """One-bit codes of a block's vectors."""

    def __init__(self, vectors: np.ndarray):
        turn = rotation(vectors.shape[1])
        turned = vectors @ turn.T
        positive = turned >= 0
        self.bits = np.ascontiguousarray(np.packbits(positive, axis=1).view(np.uint64).T)
        # The code as a direction among the vectors, how much of each vector lies in it, and what is left.
        self.length = np.maximum(np.linalg.norm(np.where(positive, 1.0, -1.0) @ turn, axis=1), 1e-9)
        self.along = np.abs(turned).sum(axis=1) / self.length
        whole = np.einsum("ij,ij->i", vectors, vectors)
        self.rest = np.sqrt(np.maximum(whole - self.along**2, 0))
        self.size = np.sqrt(whole)

    def bounds(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Between which numbers the product of ``anchor`` with each vector lies."""
        turned = rotation(len(anchor)) @ anchor
        low, top = turned.min(), 2**DIGITS - 1
        step = max(turned.max() - low, 1e-9) / top
        digits = np.rint((turned - low) / step).astype(np.uint8)
        planes = np.packbits((digits[None, :] >> np.arange(DIGITS, dtype=np.uint8)[:, None]) & 1, axis=1).view(np.uint64)
        common = np.zeros(self.bits.shape[1])
        for digit, plane in enumerate(planes):
            common += float(1 << digit) * np.bitwise_count(self.bits & plane[:, None]).sum(axis=0, dtype=np.int64)
        ones = np.bitwise_count(self.bits).sum(axis=0, dtype=np.int64)
        product = low * (2 * ones - len(turned)) + step * (2 * common - digits.sum(dtype=np.int64))
        # What rounding to few digits can change, and what lies outside the code's direction.
        rounding = np.abs(turned - low - step * digits).sum() / self.length
        cosine = product / self.length
        size = float(np.linalg.norm(anchor))
        outside = np.sqrt(np.maximum(size**2 - np.maximum(np.abs(cosine) - rounding, 0) ** 2, 0))
        slack = self.along * rounding + self.rest * outside + 1e-9 * size * self.size + 1e-6
        return self.along * cosine - slack, self.along * cosine + slack


def scores(vectors: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors."""
    if not len(vectors):
        return np.zeros(0, np.int64)
    if np.abs(vectors).max(initial=0) * np.abs(anchor).max(initial=0) * max(len(anchor), 1) < 2**53:
        return (vectors @ anchor).astype(np.int64)
    whole = list(map(int, anchor))
    limits = np.iinfo(np.int64)
    return np.array([min(max(sum(int(a) * b for a, b in zip(v, whole)), limits.min), limits.max) for v in vectors], np.int64)


def _positives(size: int, count: int):
    def run(key, rows: pa.Table, anchors: pa.Table) -> pa.Table:
        rows, anchors = Block.of(rows, size), Block.of(anchors, size)
        out = []
        for label in np.unique(anchors.labels):
            mine = rows.where(rows.labels == label)
            codes = Codes(mine.vectors)
            for a in np.flatnonzero(anchors.labels == label):
                low, high = codes.bounds(anchors.vectors[a])
                other = mine.ids != anchors.ids[a]
                sure = low[other]
                least = np.partition(sure, len(sure) - count)[len(sure) - count] if len(sure) > count else -np.inf
                left = np.flatnonzero(other & (high >= least))
                found = scores(mine.vectors[left], anchors.vectors[a])
                best = np.lexsort((mine.ids[left], -found))[:count]
                out += [(anchors.ids[a], mine.ids[left[i]], found[i]) for i in best]
        return _table(out, ("anchor_id", "positive_id", "positive_score"))
    return run


def _negatives(size: int, count: int, least: int, most: int):
    def run(key, rows: pa.Table, anchors: pa.Table) -> pa.Table:
        positives = {i: list(zip(ids, found)) for i, ids, found in zip(
            *(anchors[c].to_pylist() for c in ("vec_id", "positive_ids", "positive_scores")))}
        rows, anchors = Block.of(rows, size), Block.of(anchors, size)
        codes, out = Codes(rows.vectors), []
        for a, anchor in enumerate(anchors.ids.tolist()):
            mine = positives[anchor]
            low, high = codes.bounds(anchors.vectors[a])
            # A negative positive has no scores between its two bounds.
            wanted = [s for _, s in mine if s >= 0]
            if not wanted:
                continue
            left = np.flatnonzero((rows.labels != anchors.labels[a]) & (
                high * 100 >= float(min(wanted)) * least) & (low * 100 <= float(max(wanted)) * most))
            found = scores(rows.vectors[left], anchors.vectors[a])
            order = np.lexsort((rows.ids[left], -found))
            ids, found = rows.ids[left[order]], found[order]
            for positive, score in mine:
                # Whole-number bounds: the least score at or above, and the greatest at or below.
                begin = np.searchsorted(-found, -(score * most // 100), "left")
                end = np.searchsorted(-found, -(-(-score * least // 100)), "right")
                out += [(anchor, positive, score, ids[i], found[i]) for i in range(begin, min(end, begin + count))]
        return _table(out, ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"))
    return run


def _table(rows: list[tuple], names: tuple[str, ...]) -> pa.Table:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.table({name: pa.array(list(map(int, column)), pa.int64()) for name, column in zip(names, columns)})


def _first(df: DataFrame, groups: list[str], name: str, count: int) -> DataFrame:
    """The ``count`` best rows of each group by score, then id, with their ``rank``."""
    order = Window.partitionBy(*groups).orderBy(F.desc(f"{name}_score"), f"{name}_id")
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_negatives(vectors: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least: int = LEAST, most: int = MOST) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for ``vectors`` (``vec_id, label, embedding``).

    ``anchors`` tells which rows are anchors. ``least`` and ``most`` are percentages of the positive's score.
    """
    ship_package(vectors.sparkSession)
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(sound).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding",
        F.coalesce(anchors, F.lit(False)).alias("anchor"))
    counts = rows.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors"), F.max(F.size("embedding")).alias("size")).first()
    size, row_blocks, anchor_blocks = max(counts["size"] or 0, 1), counts["rows"] // ROWS + 1, counts["anchors"] // ANCHORS + 1
    # Every block of rows meets every block of anchors.
    spread = F.xxhash64("vec_id")
    dealt = rows.select("vec_id", "label", "embedding", F.pmod(spread, F.lit(row_blocks)).alias("part"),
                        F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1))).alias("set")).groupBy("part", "set")

    def asked(chosen: DataFrame, *more: str):
        return chosen.select("vec_id", "label", "embedding", *more, F.pmod(spread, F.lit(anchor_blocks)).cast("int").alias("set"),
                             F.explode(F.sequence(F.lit(0).cast("long"), F.lit(row_blocks - 1).cast("long"))).alias("part")).groupBy("part", "set")

    chosen = rows.where("anchor").drop("anchor")
    near = dealt.cogroup(asked(chosen)).applyInArrow(
        _positives(size, positives), "anchor_id long, positive_id long, positive_score long")
    near = _first(near, ["anchor_id"], "positive", positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores"))
    judged = stored(chosen.join(near, "vec_id"), "anchors")
    far = dealt.cogroup(asked(judged, "positive_ids", "positive_scores")).applyInArrow(
        _negatives(size, negatives, least, most),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _first(far, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
