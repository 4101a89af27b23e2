"""Shared inputs of the plans: commit rows, author names, repository languages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.functions.text import normalized_author
from repolens.operators.reshape import languages_to_map
from repolens.session import ship_package, use_utc
from repolens.sources.tables import read_table


def source(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def dated_commits(commits: DataFrame) -> DataFrame:
    """Rows with an author date, with ``seconds`` lifted out."""
    return commits.where(F.col("author.date.seconds").isNotNull()).withColumn(
        "seconds", F.col("author.date.seconds")
    )


def author_of(commits: DataFrame) -> DataFrame:
    """Adds ``author_norm``: trimmed, NFC, case kept; null when empty."""
    ship_package(commits.sparkSession)
    return commits.withColumn("author_norm", normalized_author(F.col("author.name")))


def repo_rows(commits: DataFrame) -> DataFrame:
    """One row per source row and distinct repository name in its array."""
    return commits.withColumn("repo", F.explode(F.array_distinct(F.col("repo_name"))))


def repo_language_sizes(languages: DataFrame) -> DataFrame:
    """One row per (repo_name, language) that any row names.

    Within a row a repeated name keeps its later entry; across rows of a
    repository the largest non-null size wins (``size`` null when all null).
    """
    mapped = languages_to_map(languages.select("repo_name", "language"))
    per_row = mapped.select("repo_name", F.explode("languages").alias("lang", "bytes"))
    return per_row.groupBy("repo_name", "lang").agg(F.max("bytes").alias("size"))
