"""Language identification by fusing text with where and how it was published.

Four kinds of evidence meet in one posterior:

* the text, by the likelihood of its byte trigrams under each language;
* the language that the markup declares;
* the suffix of the address (``.fr``, ``.de``);
* the host: the mix of languages seen on it.

What a declaration, suffix or host says is learned from the corpus itself by
grouped counts of text verdicts. Counts are smoothed level by level: a host
with few documents follows its suffix, a rare suffix follows the whole corpus.
A flat model stands for text in no language (``und``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm.texts import byte_view, separators, small_batches
from repolens.session import ship_package, work_dir
from repolens.sources.tables import read_table

UNKNOWN = "und"
BUCKETS = 1 << 16
# Labelled documents that the text model is fitted on, shared out evenly among the
# languages, and how many each language has at least where there are so many.
TRAINING_ROWS, LANGUAGE_ROWS = 4_000, 100
# Documents' worth of trust in the level above when counts are smoothed.
PRIOR_WEIGHT = 20.0


def trigrams(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every byte trigram, ASCII letters in lower case, and where each row starts.

    Trigrams do not cross rows and hold only letters and spaces, one letter at least.
    """
    lower = np.arange(256, dtype=np.uint32)
    lower[65:91] += 32
    code = lower[data]
    if len(code) < 3:
        return np.zeros(0, np.int64), np.zeros(len(starts), np.int64)
    code = (code[:-2] * np.uint32(0x9E3779B1) ^ code[1:-1] * np.uint32(0x85EBCA77) ^ code[2:] * np.uint32(0xC2B2AE3D))
    code = (code * np.uint32(0x27D4EB2F)) >> np.uint32(16)
    # Digits and punctuation belong to no language: addresses and numbers say nothing.
    letters = ~separators("alnum")
    letters[48:58] = False
    letters[32] = True
    inside = letters[data]
    space = data == 32
    keep = inside[:-2] & inside[1:-1] & inside[2:] & ~(space[:-2] & space[1:-1] & space[2:])
    for back in (1, 2):
        edges = starts[1:-1] - back
        keep[edges[(edges >= 0) & (edges < len(keep))]] = False
    before = np.concatenate(([0], np.cumsum(keep)))
    return code[keep], before[np.minimum(starts, len(keep))]


class TextModel:
    """Trigram log-likelihoods of each language, and of no language."""

    def __init__(self, languages: list[str], table: np.ndarray):
        self.languages, self.table = languages, table

    @classmethod
    def fit(cls, rows: list[tuple[str, str]]) -> TextModel:
        """From pairs (language, text)."""
        languages = sorted({lang for lang, _ in rows if lang != UNKNOWN})
        counts = np.ones((len(languages), BUCKETS)) * 0.1
        for i, language in enumerate(languages):
            codes, _ = trigrams(*byte_view(pa.array([t for lang, t in rows if lang == language], pa.string())))
            counts[i] += np.bincount(codes, minlength=BUCKETS)
        table = np.log(counts / counts.sum(1, keepdims=True))
        flat = np.full((1, BUCKETS), -np.log(BUCKETS))
        # Each byte is in three trigrams, so each counts a third.
        return cls([*languages, UNKNOWN], (np.concatenate((table, flat)) / 3).astype(np.float32))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Log-likelihood of each text under each language."""
        codes, starts = trigrams(*byte_view(texts))
        out = np.zeros((len(texts), len(self.languages)))
        full = np.flatnonzero(np.diff(starts))
        for i, row in enumerate(self.table) if len(full) else ():
            out[full, i] = np.add.reduceat(row[codes], starts[full], dtype=np.float64)
        return out


def fit_text_model(docs: DataFrame, label: str = "lang", rows: int = TRAINING_ROWS) -> TextModel:
    """Fit on about ``rows`` labelled documents, an equal number of each language.

    A language with fewer documents gives all it has, so none is without a model.
    They are spread over the table by a hash of their ids.
    """
    known = docs.where(F.col(label).isNotNull() & (F.length("text") > 0))
    counts = {r[0]: r[1] for r in known.groupBy(label).count().collect()}
    if not counts:
        return TextModel.fit([])
    each = max(rows // len(counts), LANGUAGE_ROWS)
    limits = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, int(min(1.0, each / n) * (1 << 40)))))
    some = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < limits[F.col(label)])
    return TextModel.fit([tuple(r) for r in some.select(label, "text").collect()])


def _scorer(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            scores = model.value.score(batch["text"])
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * scores.shape[1]
            yield pa.record_batch([*(batch[c] for c in ("doc_id", "host", "suffix", "declared", "wordless")),
                                   pa.ListArray.from_arrays(offsets, scores.ravel())],
                                  ["doc_id", "host", "suffix", "declared", "wordless", "likelihood"])
    return run


def _best(scores: Column) -> Column:
    return F.array_position(scores, F.array_max(scores)).cast("int") - 1


def _smoothed(counts: Column, above: Column) -> Column:
    n = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.transform(counts, lambda x, i: (x + PRIOR_WEIGHT * above[i]) / (n + PRIOR_WEIGHT))


def identify(evidence: DataFrame, model: TextModel) -> DataFrame:
    """Most probable language of each row of ``doc_id, text, host, suffix, declared``.

    Missing evidence (null) adds nothing of its own. Returns ``doc_id, language,
    confidence`` (posterior probability) and ``text_language``, the verdict of the
    text alone. A text without trigrams is judged by the other evidence and tells
    nothing about it; one of digits and symbols only is in no language.
    """
    spark = evidence.sparkSession
    ship_package(spark)
    work_dir(spark)
    sent = spark.sparkContext.broadcast(model)
    clean = evidence.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *(
        F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("host", "suffix", "declared"))).withColumn(
        "wordless", F.col("text").rlike(r"\S") & ~F.col("text").rlike(r"\p{L}"))
    kind = evidence.schema["doc_id"].dataType.simpleString()
    scored = clean.mapInArrow(_scorer(sent), f"doc_id {kind}, host string, suffix string, declared string, wordless boolean, likelihood array<double>")
    # A few numbers per document; kept so that texts are scored once.
    scored = scored.withColumn(
        "best", F.when(~F.col("wordless") & (F.array_max("likelihood") < 0), _best(F.col("likelihood")))).checkpoint()
    n = len(model.languages)
    counts = F.array(*(F.count_if(F.col("best") == i).cast("double") for i in range(n))).alias("counts")
    overall = scored.agg(counts).first()[0]
    total = sum(x or 0.0 for x in overall)
    base = F.array(*(F.lit(((x or 0.0) + 1.0) / (total + n)) for x in overall))
    suffixes = scored.groupBy("suffix").agg(counts).select("suffix", _smoothed(F.col("counts"), base).alias("by_suffix"))
    hosts = scored.groupBy("host", "suffix").agg(counts).join(suffixes, "suffix").select(
        "host", "suffix", _smoothed(F.col("counts"), F.col("by_suffix")).alias("by_host"))
    declared = scored.where(F.col("declared") != "").groupBy("declared").agg(counts).select(
        "declared", _smoothed(F.col("counts"), base).alias("by_declared"))
    fused = scored.join(hosts, ["host", "suffix"]).join(declared, "declared", "left").select(
        "doc_id", "best", "wordless", F.transform("likelihood", lambda x, i: x + F.log(F.col("by_host")[i]) + F.coalesce(
            F.log(F.col("by_declared")[i]) - F.log(base[i]), F.lit(0.0))).alias("score"))
    names = F.array(*(F.lit(x) for x in model.languages))
    top = F.array_max("score")
    confidence = 1.0 / F.aggregate("score", F.lit(0.0), lambda a, x: a + F.exp(x - top))
    return fused.select(
        "doc_id", F.when(F.col("wordless"), F.lit(UNKNOWN)).otherwise(names[_best(F.col("score"))]).alias("language"),
        F.when(F.col("wordless"), F.lit(1.0)).otherwise(confidence).alias("confidence"),
        F.coalesce(F.get(names, F.col("best")), F.lit(UNKNOWN)).alias("text_language"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Evidence rows of web pages (``page_id, url, html``): text without markup, host, suffix, declared language."""
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#:]+)", 1))
    declared = F.lower(F.regexp_extract("html", r"""(?i)<html[^>]*\slang\s*=\s*["']?([a-zA-Z]+)""", 1))
    body = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    return pages.select(F.col("page_id").alias("doc_id"), body.alias("text"), F.nullif(host, F.lit("")).alias("host"),
                        F.nullif(F.regexp_extract(host, r"\.([a-z]+)$", 1), F.lit("")).alias("suffix"),
                        F.nullif(declared, F.lit("")).alias("declared"))


def document_evidence(docs: DataFrame) -> DataFrame:
    """Evidence rows of documents: their source acts as host, their language tag as the declaration."""
    return docs.select("doc_id", "text", F.col("source").alias("host"),
                       F.nullif(F.regexp_extract("source", r"\.([a-z]+)$", 1), F.lit("")).alias("suffix"),
                       F.lower(F.regexp_extract("lang", r"^([A-Za-z]+)", 1)).alias("declared"))


def identify_pages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every web page, with a text model fitted on labelled documents."""
    model = fit_text_model(read_table(spark, root, "documents"))
    return identify(page_evidence(read_table(spark, root, "pages")), model).withColumnRenamed("doc_id", "page_id")


def keep_languages(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose text is in some language; text in none is rejected.

    Empty texts are kept, as there is nothing to reject them by, and so is
    everything if no document is labelled.
    """
    model = fit_text_model(docs)
    if model.languages == [UNKNOWN]:
        return docs
    rejected = identify(document_evidence(docs.where(F.length("text") > 0)), model).where(F.col("language") == UNKNOWN)
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti")
