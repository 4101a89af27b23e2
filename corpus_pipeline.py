"""From raw documents to token ids: the stages of corpus preparation in order.

Each stage takes the documents that the one before kept. All but the last return
documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repolens.llm import bpe, decontaminate, language, line_dedup, similarity_join
from repolens.sinks.tables import stored
from repolens.sources.tables import read_table

# Near-duplicates share at least 80 % of their five-word shingles.
SHINGLE_WORDS, PERCENT = 5, 80


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose text is in some language."""
    return language.keep_languages(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; those with nothing left are gone."""
    return line_dedup.drop_lines(docs, line_dedup.repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return similarity_join.keep_one_per_component(docs, SHINGLE_WORDS, PERCENT)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return decontaminate.remove_contaminated(docs, read_table(spark, root, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and the bytes they decode to."""
    return bpe.encode_documents(docs, bpe.rank_file())


STAGES = [
    ("language", identify_language),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table, each written to the work folder and read again."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
