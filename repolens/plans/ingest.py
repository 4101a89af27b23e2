"""Batch ingest: extracts from the nested tables, reshaped into the topic
records and published as framed Avro messages.

Rows with a null in a required field cannot be encoded (Avro records here
have no nullable field); they go to a quarantine folder with the names of
the null fields instead of being published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.functions.avro import encode_message, null_fields
from repolens.functions.time import RANGE_2022, filter_time_range
from repolens.operators.reshape import languages_to_map, shape_commits
from repolens.plans.common import source
from repolens.schemas import COMMIT, LANGUAGE, REPO
from repolens.session import run_dir
from repolens.sinks.topics import publish_topic


# ---------------------------------------------------------------- extracts

def extract_repos(src: DataFrame, limit: int | None = None) -> DataFrame:
    """repo_name of every row; an optional cap keeps the first names in order."""
    out = src.select("repo_name")
    return out.orderBy("repo_name").limit(limit) if limit else out


def extract_languages(src: DataFrame, limit: int | None = None) -> DataFrame:
    out = src.select("repo_name", "language")
    return out.orderBy("repo_name").limit(limit) if limit else out


def extract_commits(src: DataFrame, start=RANGE_2022[0], end=RANGE_2022[1], limit: int | None = None) -> DataFrame:
    """Commits whose author time lies in [start, end], both ends included.

    The bounds are integer literals on ``author.date.seconds``, so Parquet
    prunes row groups and only the four selected columns are read.
    """
    picked = src.select("repo_name", "commit", "author.name", "author.date.seconds").withColumnRenamed(
        "name", "author_name"
    )
    out = filter_time_range(picked, "seconds", start, end)
    return out.orderBy("seconds", "commit").limit(limit) if limit else out


# ---------------------------------------------------------------- encode + split

def encode_split(df: DataFrame, record, schema_id: int | None = None):
    """(publishable rows with ``value``, quarantined rows with ``null_fields``)."""
    staged = df.withColumn("null_fields", null_fields(record))
    good = staged.where(F.size("null_fields") == 0).drop("null_fields").withColumn(
        "value", encode_message(record, schema_id)
    )
    bad = staged.where(F.size("null_fields") > 0)
    return good, bad


def _publish(good: DataFrame, bad: DataFrame, topic: str, topics_root: str, quarantine_root: str | None) -> None:
    publish_topic(good, topic, topics_root=topics_root)
    if quarantine_root is not None:
        bad.write.mode("append").parquet(f"{quarantine_root.rstrip('/')}/{topic}")


def repo_message_rows(repos: DataFrame):
    return encode_split(extract_repos(repos), REPO)


def ingest_repos(spark: SparkSession, root: str, topics_root: str | None = None) -> DataFrame:
    """Publish every repository name as a framed repo message (schema 41)."""
    topics_root = topics_root or run_dir(spark, "topics")
    good, bad = repo_message_rows(source(spark, root, "source_repos"))
    _publish(good, bad, "repos", topics_root, f"{topics_root}/_quarantine")
    return good.select("repo_name", "value")


def language_message_rows(languages: DataFrame):
    # A missing size counts even where a later entry of the same language has one.
    holed = F.coalesce(F.exists("language", lambda e: e["bytes"].isNull()), F.lit(False))
    mapped = languages_to_map(extract_languages(languages)).select("repo_name", "languages", holed.alias("holed"))
    good, bad = encode_split(mapped, LANGUAGE)
    missing = good.where("holed").drop("value").withColumn("null_fields", F.array(F.lit("languages")))
    return good.where("not holed").drop("holed"), bad.unionByName(missing).drop("holed")


def ingest_languages(spark: SparkSession, root: str, topics_root: str | None = None) -> DataFrame:
    """Publish each repository's language map as a framed language message (schema 42)."""
    topics_root = topics_root or run_dir(spark, "topics")
    good, bad = language_message_rows(source(spark, root, "source_languages"))
    _publish(good, bad, "languages", topics_root, f"{topics_root}/_quarantine")
    return good.select("repo_name", "languages", "value")


def commit_message_rows(commits: DataFrame, start=RANGE_2022[0], end=RANGE_2022[1]):
    picked = filter_time_range(commits, "author.date.seconds", start, end)
    return encode_split(shape_commits(picked), COMMIT)


def ingest_commits(spark: SparkSession, root: str, topics_root: str | None = None) -> DataFrame:
    """Publish the 2022 commits as framed commit messages (schema 43)."""
    topics_root = topics_root or run_dir(spark, "topics")
    good, bad = commit_message_rows(source(spark, root, "source_commits"))
    _publish(good, bad, "commits", topics_root, f"{topics_root}/_quarantine")
    return good.select("repo_names", "commit", "author", "date", "value")
