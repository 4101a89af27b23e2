"""Secret scans over every version of every file, with an incremental ledger.

A text is addressed by the SHA-256 of its content (its *blob*). The ledger
records which blobs were scanned under which version of the rules, with the
spans found. A scan reads only blobs that the ledger lacks under the current
rules, so a text that thousands of paths or versions share is scanned once and
a rerun scans only what is new. Findings are joined back to all paths.

Everything is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolens.llm.texts import read_documents
from repolens.session import run_dir


@dataclass(frozen=True)
class Rule:
    """A pattern, and how many characters its match (or its group) must have."""

    kind: str
    pattern: str
    group: int
    least: int


RULES_VERSION = 1
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)


def blob_of(text: Column) -> Column:
    """Content address of a text; a null text has that of the empty one."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _matches(rule: Rule, order: int) -> Column:
    """All matches of a rule with the length of the text before each, since the last match."""
    pattern = F.lit(rule.pattern)
    pieces = F.transform(F.split("text", rule.pattern, -1), F.length)
    hits = F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), F.length)
    values = F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.group)), F.length)
    zipped = F.arrays_zip(pieces.alias("gap"), hits.alias("size"), values.alias("value"))
    return F.transform(
        F.slice(zipped, 1, F.size(hits)),
        lambda x, i: F.struct(
            F.lit(order).alias("rule"), i.alias("nth"), x["gap"].alias("gap"), x["size"].alias("size"),
            (x["value"] >= rule.least).alias("valid"),
        ),
    )


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES,
                rules_version: int = RULES_VERSION) -> DataFrame:
    """New ledger entries: one row per blob that ``ledger`` lacks under ``rules_version``.

    ``versions`` has a ``text`` column; other columns are ignored. Returns
    ``blob, rules_version, spans``, where ``spans`` is an array of
    ``start, rule, stop`` in code points, ``stop`` exclusive, by start, then rule.
    Matches are the leftmost non-overlapping ones of each rule; too short ones
    are dropped after matching. A text without findings has an empty array.
    """
    fresh = versions.select(F.coalesce("text", F.lit("")).alias("text")).distinct().select(
        blob_of(F.col("text")).alias("blob"), "text")
    if ledger is not None:
        known = ledger.where(F.col("rules_version") == rules_version).select("blob")
        fresh = fresh.join(known, "blob", "left_anti")
    hits = fresh.select("blob", F.concat(*(_matches(r, i) for i, r in enumerate(rules))).alias("hits"))
    # One row per match, so that a text with very many of them needs no quadratic sum.
    each = hits.select("blob", F.explode_outer("hits").alias("h")).select("blob", "h.*")
    before = Window.partitionBy("blob", "rule").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    placed = each.withColumn("stop", F.sum(F.col("gap") + F.col("size")).over(before).cast("long"))
    span = F.when(F.col("valid"), F.struct((F.col("stop") - F.col("size")).alias("start"), "rule", "stop"))
    return placed.groupBy("blob").agg(F.sort_array(F.collect_list(span)).alias("spans")).select(
        "blob", F.lit(rules_version).alias("rules_version"), "spans")


def findings_by_path(versions: DataFrame, ledger: DataFrame, path: str = "doc_id",
                     rules_version: int = RULES_VERSION) -> DataFrame:
    """``path, spans`` for every row of ``versions``, from the ledger's entries of its text."""
    entries = ledger.where(F.col("rules_version") == rules_version).select("blob", "spans")
    found = entries.where(F.size("spans") > 0)
    empty = F.array().cast(entries.schema["spans"].dataType)
    return versions.select(path, blob_of(F.col("text")).alias("blob")).join(found, "blob", "left").select(
        path, F.coalesce("spans", empty).alias("spans"))


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by kind, the spans, and their digest.

    The ledger of the run is written to the shared work folder, then read back.
    """
    docs = read_documents(spark, root)
    path = f"{run_dir(spark, 'secret-ledger')}/entries"
    scan_unseen(docs).write.parquet(path)
    found = findings_by_path(docs, spark.read.parquet(path))
    kinds = F.array(*(F.lit(r.kind) for r in RULES))
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(
        ":", kinds[s["rule"]], s["start"].cast("string"), s["stop"].cast("string"))), ",")

    def count(i: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["rule"] == i)).cast("long")

    counts = [count(i).alias(f"n_{r.kind}") for i, r in enumerate(RULES)]
    return found.select("doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))
