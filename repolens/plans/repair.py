"""Publishing the repository and language records that never reached their topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.functions.frames import valid_records
from repolens.plans.common import source
from repolens.plans.ingest import language_message_rows, repo_message_rows
from repolens.schemas import LANGUAGE, REPO, Record
from repolens.session import run_dir
from repolens.sinks.topics import publish_topic
from repolens.sources.topics import read_topic


def missing_rows(rows: DataFrame, messages: DataFrame, record: Record) -> DataFrame:
    """Source rows whose repository no valid frame of ``messages`` carries."""
    arrived = valid_records(messages.select("value"), record, keep_value=False).select("repo_name").distinct()
    return rows.join(arrived, "repo_name", "left_anti")


def repair(repos: DataFrame, languages: DataFrame, repo_topic: DataFrame, language_topic: DataFrame,
           topics_root: str) -> DataFrame:
    """Publish what is missing under ``topics_root`` and report it per topic and repository.

    Language rows with a missing size can't be published: they go to
    ``topics_root/_quarantine/languages`` with the name of the field.
    """
    lost_repos, _ = repo_message_rows(missing_rows(repos.select("repo_name").distinct(), repo_topic, REPO))
    publish_topic(lost_repos, "repos", topics_root=topics_root)
    lost = missing_rows(languages, language_topic, LANGUAGE)
    good, bad = language_message_rows(lost)
    publish_topic(good, "languages", topics_root=topics_root)
    bad.write.mode("append").parquet(f"{topics_root.rstrip('/')}/_quarantine/languages")
    sent = lost_repos.select(F.lit("repos").alias("topic"), "repo_name", F.lit(1).alias("n")).unionByName(
        good.select(F.lit("languages").alias("topic"), "repo_name", F.lit(1).alias("n"))).unionByName(
        bad.select(F.lit("languages").alias("topic"), "repo_name", F.lit(0).alias("n")))
    return sent.groupBy("topic", "repo_name").agg(F.sum("n").alias("n_published"))


def repair_topics(spark: SparkSession, root: str, topics_root: str | None = None) -> DataFrame:
    """Complete the repos and languages topics from the source tables.

    The missing messages are appended to the topics under ``topics_root``, by
    default a new folder, which leaves the topics that were read as they are.
    """
    return repair(
        source(spark, root, "source_repos"), source(spark, root, "source_languages"),
        read_topic(spark, "repos", root=root, stream=False), read_topic(spark, "languages", root=root, stream=False),
        topics_root or run_dir(spark, "repaired-topics"))
