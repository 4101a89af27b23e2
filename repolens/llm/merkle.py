"""Document fingerprints: a hash tree over sections, paragraphs and phrases.

A blank line ends a section, a line break a paragraph. A phrase ends at words
chosen by their hash, one in four, so after an inserted or removed word the
phrases are soon the same as before. Each node's hash covers its children, so
equal roots mean equal texts, and following the differing branches down from two
roots leads to the edited paragraphs. The phrase hashes also give a likeness
between two fingerprints without the texts.

Everything is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolens.llm.texts import read_documents

# Scripts written without spaces (Thai and Lao, Burmese, Khmer, kana, Chinese): each character counts as a word.
# Plain ranges, as looking up the script of every character takes many times as long.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF"
# A word with the white space around it; very long words are cut. The matches cover every character.
WORD = rf"\s*(?:[{UNSPACED}]|[^\s{UNSPACED}]{{1,40}})\s*|\s+"
# One word in so many ends a phrase.
WORDS = 4
# Follows the last word of a phrase. Phrases without one are cut at 400 characters.
MARK = "\x00"
PHRASE = r"[^\x00]{1,400}\x00?|\x00"


def _digest(value: Column) -> Column:
    return F.substring(F.sha2(value, 256), 1, 16)


def phrases(paragraph: Column) -> Column:
    """A paragraph cut after the words whose hash is a multiple of ``WORDS``."""
    words = F.regexp_extract_all(paragraph, F.lit(WORD), F.lit(0))
    ends = F.transform(words, lambda w: F.when(F.crc32(F.trim(w)) % WORDS == 0, F.concat(w, F.lit(MARK))).otherwise(w))
    return F.regexp_extract_all(F.array_join(ends, ""), F.lit(PHRASE), F.lit(0))


def tree(text: Column) -> Column:
    """Sections, each with its hash and its paragraphs, each with its hash and phrase hashes."""
    def paragraph(p: Column) -> Column:
        return F.struct(_digest(p).alias("hash"), F.transform(phrases(p), lambda x: F.crc32(x)).alias("phrases"))

    paragraphs = F.transform(F.split(text, "\n\n", -1), lambda s: F.transform(F.split(s, "\n", -1), paragraph))
    return F.transform(paragraphs, lambda ps: F.struct(
        _digest(F.array_join(F.transform(ps, lambda p: p["hash"]), ".")).alias("hash"), ps.alias("paragraphs")))


def root_of(sections: Column) -> Column:
    """Hash over the section hashes: equal for equal texts only."""
    return F.sha2(F.array_join(F.transform(sections, lambda s: s["hash"]), "/"), 256)


def phrases_of(sections: Column) -> Column:
    """Distinct phrase hashes of a tree."""
    return F.array_distinct(F.flatten(F.flatten(F.transform(
        sections, lambda s: F.transform(s["paragraphs"], lambda p: p["phrases"])))))


def fingerprint_of(root: Column, phrases: Column) -> Column:
    """Root and phrase hashes as one string, from which equality and likeness can be told."""
    return F.concat_ws(":", root, F.array_join(F.transform(phrases, lambda x: F.lower(F.hex(x))), "."))


def likeness(a: Column, b: Column) -> Column:
    """Share of phrases that two fingerprints have in common, 0 to 1; two empty texts are alike."""
    both = F.size(a) + F.size(b)
    return F.when(both == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / both)


def changed_paragraphs(before: Column, after: Column) -> Column:
    """Indices (section, paragraph) at which two trees differ, found from differing branches only."""
    spans = F.sequence(F.lit(0), F.greatest(F.size(before), F.size(after)) - 1)
    differing = F.filter(spans, lambda i: ~F.get(before, i)["hash"].eqNullSafe(F.get(after, i)["hash"]))

    def inside(i: Column) -> Column:
        a, b = F.get(before, i)["paragraphs"], F.get(after, i)["paragraphs"]
        most = F.greatest(F.coalesce(F.size(a), F.lit(0)), F.coalesce(F.size(b), F.lit(0)))
        return F.transform(
            F.filter(F.sequence(F.lit(0), most - 1),
                     lambda j: ~F.get(a, j)["hash"].eqNullSafe(F.get(b, j)["hash"])),
            lambda j: F.struct(i.alias("section"), j.alias("paragraph")))

    return F.flatten(F.transform(differing, inside))


def with_next(docs: DataFrame, names: list[str], blocks: int) -> DataFrame:
    """Add ``next_<name>`` for each of ``names``: its value in the document with the next higher
    ``doc_id``, and in the first one after the last.

    Documents are cut into ``blocks`` ranges of ids of about equal size; each range
    is one group, and the first document of each also goes to the range before
    it. So neighbours meet in one shuffle without a sort in one task.
    """
    cuts = F.percentile_approx("doc_id", [i / blocks for i in range(1, blocks)], 100 * blocks) if blocks > 1 else F.array()
    bounds = sorted(set(docs.agg(cuts.cast("array<long>")).first()[0] or []))
    # How many bounds lie below the id.
    block = F.size(F.filter(F.lit(bounds), lambda b: b < F.col("doc_id"))) if bounds else F.lit(0)
    firsts = {r["_block"]: r["_first"] for r in
              docs.select("doc_id", block.alias("_block")).groupBy("_block").agg(F.min("doc_id").alias("_first")).collect()}
    if not firsts:
        return docs.select("*", *(F.col(name).alias(f"next_{name}") for name in names))
    order = sorted(firsts)
    before = {firsts[b]: order[i - 1] for i, b in enumerate(order)}
    links = F.create_map(*(F.lit(x).cast("long") for pair in before.items() for x in pair))
    guest = F.when(F.col("doc_id").isin(list(before)), links[F.col("doc_id")])
    homes = F.array_compact(F.array(
        F.struct(block.cast("long").alias("at"), F.lit(False).alias("guest")),
        F.when(guest.isNotNull(), F.struct(guest.alias("at"), F.lit(True).alias("guest")))))
    rows = docs.withColumn("_home", F.explode(homes))
    after = Window.partitionBy("_home.at").orderBy("_home.guest", "doc_id")
    return rows.select("*", *(F.lead(name).over(after).alias(f"next_{name}") for name in names)).where(
        ~F.col("_home.guest")).drop("_home")


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it.

    The copy's last quarter is replaced by the beginning of the next document.
    ``near_edited`` and ``near_next`` show how well likeness separates a partly
    changed text from an unrelated one, and ``changed`` lists the paragraphs that
    the edit touched. A null text is empty. Equal texts have equal fingerprints.
    """
    docs = read_documents(spark, root)
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n = F.length("text")
    tail = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - tail), F.substring(F.col("next_text"), F.lit(1), tail))
    # Trees are built where neighbours have met, so that only texts are shuffled.
    trees = with_next(docs, ["text"], blocks).select(
        "doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), tree(F.col("text")).alias("t"),
        phrases_of(tree(F.col("next_text"))).alias("next")).withColumn("e", tree(F.col("edited")))
    marked = trees.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "next",
        root_of(F.col("t")).alias("root"), phrases_of(F.col("t")).alias("phrases"),
        root_of(F.col("e")).alias("edited_root"), phrases_of(F.col("e")).alias("edited_phrases"),
        changed_paragraphs(F.col("t"), F.col("e")).alias("changed"))
    return marked.select(
        "doc_id", "n_chars", "edited_sha256",
        fingerprint_of(F.col("root"), F.col("phrases")).alias("fingerprint"),
        fingerprint_of(F.col("edited_root"), F.col("edited_phrases")).alias("edited_fingerprint"),
        likeness(F.col("phrases"), F.col("edited_phrases")).alias("near_edited"),
        likeness(F.col("phrases"), F.col("next")).alias("near_next"), "changed")
