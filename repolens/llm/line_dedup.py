"""Fuzzy line deduplication: one line stays of each group of near-equal lines.

Lines are compared by their character shingles: the twelve characters from each
place that follows no lower-case letter, that is from each word's beginning and
from every character of scripts without spaces. MinHash signatures in short
bands propose pairs, exact Jaccard similarity of the shingle sets confirms them,
and connected components make groups.

Within a band's bucket every line is first compared with one member, the commonest
line. Lines near it are one group already. The others are compared with those lines of
the bucket that no link connects them to yet, in blocks of bounded size; where that would
be too many pairs, longer keys split the bucket first.

Everything is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolens.llm.texts import read_documents
from repolens.operators.graph import connected_components
from repolens.operators.joins import by_lookup, by_shuffle
from repolens.session import work_dir
from repolens.sinks.tables import stored

# Captures at a place, then skips to the next one.
SHINGLE = r"(?s)(?=(.{1,12}))[a-z]*+.?"
# Shorter lines have too few shingles to be nearly equal; only their exact copies are found.
MIN_CHARS = 20
NOT_BLANK = r"(?U)\S"
BANDS, ROWS = 6, 2
SIMILARITY = 0.8
# Buckets with more pairs than this left to compare are split by longer keys, so many times at most.
CROWD, SPLITS = 1 << 22, 3
# Longer keys per line and further hashes in each: 0.9994 of the pairs at the threshold still meet.
KEYS, LONGER = 14, 4
# Lines of a bucket that are compared in one go, and lines of a document that are looked up by search.
BLOCK, SEARCHED = 128, 256
# Each constant flips other bits, so that another shingle is the smallest.
_FLIPS = [(0x9E3779B1 * (2 * i + 1)) % (1 << 32) - (1 << 31) for i in range(BANDS * ROWS)]


def shingles(line: Column) -> Column:
    """All shingles of a line in lower case."""
    return F.regexp_extract_all(line, F.lit(SHINGLE), F.lit(1))


def lines_of(docs: DataFrame, *columns: str) -> DataFrame:
    """``doc_id``, other ``columns``, ``line_no`` (from 0), ``line`` in lower case and its ``id`` for lines that are not blank."""
    lines = docs.select("doc_id", *columns, F.posexplode(F.split(F.lower(F.coalesce("text", F.lit(""))), "\n", -1)).alias("line_no", "line"))
    # Most lines begin with a visible ASCII character; only the others need the slower pattern.
    return lines.where(F.col("line").between("!", "~") | F.col("line").rlike(NOT_BLANK)).withColumn("id", F.xxhash64("line"))


def signatures(lines: DataFrame) -> DataFrame:
    """Per distinct line: the first and last document with it, and its signature.

    Lines too short for a near match have no signature (nulls).
    Shingles are reduced where they arise; only one row per line and task is shuffled.
    """
    each = lines.select("id", "doc_id", F.explode_outer(
        F.when(F.length(F.trim("line")) >= MIN_CHARS, shingles(F.col("line")))).alias("shingle")).select(
        "id", "doc_id", F.when(F.col("shingle").isNotNull(), F.hash("shingle")).alias("h"))
    smallest = [F.min(F.col("h").bitwiseXOR(F.lit(c))).alias(f"m{i}") for i, c in enumerate(_FLIPS)]
    return each.groupBy("id").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("weight"), *smallest)


def _seated(rows: DataFrame) -> DataFrame:
    """Lines ``key, id, weight, open`` that share their bucket, with its hub, the commonest open line.

    Variants of a line differ less from the common one than from each other.
    """
    # As one number the order needs no sorting of rows to find each maximum; equal weights go by a part of the id.
    order = F.shiftleft("weight", 32).bitwiseOR(F.col("id").bitwiseAND(F.lit((1 << 32) - 1)))
    buckets = rows.groupBy("key").agg(F.count("*").alias("n"), F.max_by("id", F.when(F.col("open"), order)).alias("hub"))
    return rows.join(by_lookup(buckets.where("n > 1 and hub is not null").drop("n")), "key")


def _line_sets(docs: DataFrame, signed: DataFrame, ids: DataFrame) -> DataFrame:
    """``id, set``: the hashed shingles of each line in ``ids``."""
    # The text of a line is taken from its first document only, so copies do not pile up.
    homes = ids.join(by_shuffle(signed.select("id", F.col("first").alias("doc_id"))), "id")
    wanted = homes.groupBy("doc_id").agg(F.collect_list("id").alias("wanted"))
    lines = F.array_distinct(F.split(F.lower("text"), "\n", -1))
    held, few = docs.join(by_lookup(wanted), "doc_id"), F.size("wanted") <= SEARCHED
    searched = F.filter(lines, lambda line: F.array_contains("wanted", F.xxhash64(line)))
    found = held.where(few).select(F.explode(searched).alias("line")).select("line", F.xxhash64("line").alias("id"))
    # Searching a long list for each of many lines would take the square of their number.
    many = held.where(~few).select("doc_id", F.explode(lines).alias("line")).withColumn("id", F.xxhash64("line"))
    found = found.union(many.join(by_shuffle(homes), ["doc_id", "id"]).select("line", "id"))
    return found.select("id", F.array_distinct(F.transform(shingles(F.col("line")), lambda s: F.hash(s))).alias("set"))


def _alike(a: Column, b: Column, similarity: float) -> Column:
    # The shared part of the sum of both sizes tells the same as its part of the union, with one intersection.
    shared = F.size(F.array_intersect(a, b)) + F.lit(1e-6)
    # Sets of too different sizes cannot be alike; comparing sizes first saves most intersections.
    return (F.least(F.size(a), F.size(b)) >= similarity * F.greatest(F.size(a), F.size(b))) & (
        shared >= similarity / (1 + similarity) * (F.size(a) + F.size(b)))


def _bits(hashes: Column, word: int) -> Column:
    """One of four 64-bit words of a bitmap with a bit for every hash."""
    mine = F.filter(hashes, lambda h: F.pmod(h, F.lit(4)) == word)
    bits = F.aggregate(mine, F.lit(0).cast("long"), lambda bits, h: bits.bitwiseOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(h, 2), F.lit(64)))))
    # Never null, or joins would first compute the bitmaps of all lines to look for nulls.
    return F.coalesce(bits, F.lit(0).cast("long"))


def _compare_all(members: DataFrame, similarity: float) -> DataFrame:
    """Links ``a, b`` between the groups of near lines among ``key, n, id, root, open, set``, where one line at least is open.

    Each bucket is dealt into parts of bounded size, and every open line meets every part.
    """
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    bits = [f"bits{i}" for i in range(4)]
    lines = members.select("key", "id", "root", "open", "set", F.size("set").alias("size"), parts.alias("parts"),
                           *(_bits(F.col("set"), i).alias(name) for i, name in enumerate(bits)))
    dealt = lines.withColumn("part", F.pmod(F.hash("id"), F.col("parts"))).drop("parts")
    asking = lines.where("open").select(*(F.col(c).alias(f"my_{c}") for c in ("id", "root", "set", "size", *bits)), "key",
                                        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    # Bits that differ are shingles that differ: most pairs are ruled out by their number.
    allowed = (1 - similarity) / (1 + similarity) + 1e-9
    differ = reduce(Column.__add__, (F.bit_count(F.col(name).bitwiseXOR(F.col(f"my_{name}"))) for name in bits))
    near = (F.col("my_root") != F.col("root")) & (~F.col("open") | (F.col("my_id") < F.col("id"))) & (
        differ <= allowed * (F.col("my_size") + F.col("size"))) & _alike(F.col("my_set"), F.col("set"), similarity)
    return asking.join(by_shuffle(dealt), ["key", "part"]).where(near).select(F.col("my_root").alias("a"), F.col("root").alias("b")).distinct()


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``id, root``) after joining those that ``links`` (``a, b``) connect; few links are cheap."""
    if links.isEmpty():
        return groups
    for end in "ab":
        links = links.join(by_shuffle(groups.toDF(end, f"{end}_root")), end, "left").withColumn(end, F.coalesce(f"{end}_root", end)).drop(f"{end}_root")
    joined = stored(connected_components(links).toDF("root", "above"), "line-merges")
    moved = groups.join(by_shuffle(joined), "root", "left").select("id", F.coalesce("above", "root").alias("root"))
    return stored(moved.union(joined.toDF("id", "root").join(by_shuffle(groups), "id", "left_anti")), "line-groups")


def near_groups(docs: DataFrame, signed: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``id, root`` of lines connected by pairs whose shingle sets are at least ``similarity`` alike."""
    keys = F.array(*(F.xxhash64(F.lit(b), *(f"m{b * ROWS + r}" for r in range(ROWS))) for b in range(BANDS)))
    keyed = signed.where("m0 is not null").select("id", "weight", F.explode(keys).alias("key"))
    return group_alike(keyed, lambda ids: _line_sets(docs, signed, ids), similarity)


def group_alike(keyed: DataFrame, find_sets: Callable[[DataFrame], DataFrame], similarity: float) -> DataFrame:
    """``id, root`` of all that pairs connect which share a key and whose sets are at least ``similarity`` alike.

    ``keyed`` has a row ``id, weight, key`` for every band key. ``find_sets`` gives ``id, set``
    (an array of integers) for a table of ids; it is asked only for those that share a key.
    Members of one group are not compared with each other again.
    """
    seated = stored(_seated(keyed.withColumn("open", F.lit(True))), "line-buckets")
    sets = stored(find_sets(seated.select("id").distinct()), "line-sets")
    groups = None
    for level in range(SPLITS + 1):
        near = _alike(F.col("set"), F.col("hub_set"), similarity)
        # Open lines are those that may still be near others of their bucket without being linked to them.
        judged = stored(seated.where("id != hub").join(by_shuffle(sets), "id").join(by_shuffle(sets.toDF("hub", "hub_set")), "hub").select(
            "key", "id", "weight", "hub", "set", "open", near.alias("near")), "line-verdicts").withColumn("open", F.col("open") & ~F.col("near"))
        links = judged.where("near").select(F.col("id").alias("a"), F.col("hub").alias("b"))
        groups = _merged(groups, links) if groups else stored(connected_components(links).toDF("id", "root"), "line-groups")
        grouped = judged.select("key", "id", "weight", "open", "set").join(by_shuffle(groups), "id", "left").withColumn("root", F.coalesce("root", "id"))
        sizes = grouped.groupBy("key").agg(F.count("*").alias("n"), F.count_if("open").alias("n_open"),
                                           (F.min("root") < F.max("root")).alias("several")).where("several and n_open > 0").drop("several")
        left = grouped.join(by_shuffle(sizes), "key")
        crowded = F.lit(level < SPLITS) & (F.col("n") * F.col("n_open") > CROWD)
        groups = _merged(groups, stored(_compare_all(left.where(~crowded), similarity), "line-links"))
        if level == SPLITS or sizes.where(crowded).isEmpty():
            break
        longer = F.array(*(F.xxhash64("key", F.lit(k), *(
            F.array_min(F.transform("set", lambda h, seed=(level * KEYS + k) * LONGER + r: F.hash(h, F.lit(seed))))
            for r in range(LONGER))) for k in range(KEYS)))
        seated = stored(_seated(left.where(crowded).select("id", "weight", "open", F.explode(longer).alias("key"))), "line-buckets")
    return groups


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, line_no, id`` of every line that repeats an earlier one, exactly or nearly.

    Of each group the line in the lowest ``doc_id`` stays, once. Of lines of
    fewer than ``MIN_CHARS`` characters only exact repeats are listed, of blank lines none.
    """
    work_dir(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lines = lines_of(docs)
    signed = stored(signatures(lines), "line-signatures")
    groups = near_groups(docs, signed, similarity).toDF("node", "root")
    members = groups.join(by_shuffle(signed.select(F.col("id").alias("node"), "first")), "node")
    kept = members.groupBy("root").agg(F.min(F.struct("first", "node")).alias("kept"))
    losers = members.join(by_shuffle(kept), "root").where("node != kept.node").select(F.col("node").alias("id"), F.lit(True).alias("loser"))
    # Where each repeated line stays; null where a near-equal one stays instead.
    home = signed.select("id", "first", "last").join(by_shuffle(losers), "id", "left").where("loser or first < last").select(
        "id", F.when(F.col("loser").isNull(), F.col("first")).alias("home"))
    # Only documents that repeat a line of their own need their lines in order.
    own = F.array(F.split(F.lower("text"), "\n", -1))
    refrain = F.transform(own, lambda all_: F.size(F.array_distinct(all_)) < F.size(all_))[0]
    placed = lines_of(docs.withColumn("refrain", refrain), "refrain").drop("line")
    elsewhere = F.col("listed").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("home"))
    found = placed.join(by_lookup(home.withColumn("listed", F.lit(True))), "id", "left").select(
        "doc_id", "line_no", "id", "refrain", elsewhere.alias("elsewhere")).where("elsewhere or refrain")
    again = Window.partitionBy("doc_id", "id", "refrain").orderBy("line_no")
    return found.withColumn("nth", F.row_number().over(again)).where("elsewhere or nth > 1").select("doc_id", "line_no", "id").distinct()


def drop_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` without the lines listed in ``repeated``, and without documents that lose all their text."""
    name = "_gone"
    while name in docs.columns:
        name += "_"
    gone = repeated.groupBy("doc_id").agg(F.collect_set("line_no").alias(name))
    lines = F.split("text", "\n", -1)
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(name))
    # As the element of an array the lines are split once, not again for every line.
    joined = F.transform(F.array(lines), lambda all_: F.array_join(F.transform(left, lambda i: all_[i]), "\n"))[0]
    text = F.when(F.col(name).isNull(), F.col("text")).otherwise(joined)
    out = docs.join(by_shuffle(gone), "doc_id", "left").withColumn("text", text)
    return out.where(F.col(name).isNull() | F.col("text").rlike(NOT_BLANK)).select(*(F.col(f"`{c}`") for c in docs.columns))


def dedup_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many lines it has, and which of them repeat lines found elsewhere or above."""
    docs = read_documents(spark, root)
    gone = repeated_lines(docs).groupBy("doc_id").agg(F.sort_array(F.collect_set("line_no")).alias("removed"))
    breaks = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit("")))
    lines = docs.select("doc_id", (breaks + 1).cast("long").alias("n_lines"))
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    return lines.join(by_shuffle(gone), "doc_id", "left").select(
        "doc_id", "n_lines", F.size(removed).cast("long").alias("n_removed"), removed.alias("removed"))
