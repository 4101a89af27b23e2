"""Tables of repository languages that stay current while language messages arrive.

Messages may arrive late, twice or out of order: each takes its place by timestamp,
and the tables are the same for every order of arrival and after any stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolens.functions.frames import valid_records
from repolens.schemas import LANGUAGE, struct_of
from repolens.session import job_database, job_folder, use_utc
from repolens.sources.topics import read_topic
from repolens.streaming.keyed import create_keyed_table, merge_batch
from repolens.streaming.landing import run, start_batches

LATEST = struct_of(("repo_name", "string"), ("languages", "map<string,bigint>"), ("updated_at", "timestamp"), ("n_versions", "bigint"))
# Where the current map came from, to decide between equal timestamps.
POSITION = struct_of(("partition", "int"), ("offset", "bigint"))
VERSIONS = struct_of(("repo_name", "string"), ("languages", "map<string,bigint>"), ("timestamp", "timestamp"), ("partition", "int"), ("offset", "bigint"))
HISTORY = struct_of(("repo_name", "string"), ("language", "string"), ("language_size", "bigint"), ("valid_from", "timestamp"), ("valid_to", "timestamp"))


def merge_latest(current: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per repository with its newest map and the number of its messages."""
    new = messages.select("repo_name", "languages", F.col("timestamp").alias("updated_at"), F.lit(1).cast("bigint").alias("n_versions"),
                          "partition", "offset")
    newest = F.max_by(F.struct("languages", "updated_at", "partition", "offset"), F.struct("updated_at", "partition", "offset"))
    return current.unionByName(new).groupBy("repo_name").agg(newest.alias("v"), F.sum("n_versions").alias("n_versions")).select(
        "repo_name", "v.*", "n_versions")


def merge_versions(current: DataFrame, messages: DataFrame) -> DataFrame:
    """All versions of the repositories: of those with one timestamp, the one at the last position."""
    rows = current.unionByName(messages.select(*VERSIONS.names))
    last = F.max_by(F.struct("languages", "partition", "offset"), F.struct("partition", "offset"))
    return rows.groupBy("repo_name", "timestamp").agg(last.alias("v")).select("repo_name", "timestamp", "v.*")


def language_intervals(versions: DataFrame) -> DataFrame:
    """When each size of a language became current in a repository, and when it was replaced."""
    order = Window.partitionBy("repo_name").orderBy("timestamp")
    placed = versions.select("repo_name", "languages", "timestamp", F.row_number().over(order).alias("n"),
                             F.lead("timestamp").over(order).alias("until"))
    sizes = placed.select("repo_name", F.explode("languages").alias("language", "language_size"), "timestamp", "n", "until")
    same = Window.partitionBy("repo_name", "language", "language_size").orderBy("n")
    # Consecutive versions with the same size keep the same distance between both numbers.
    runs = sizes.withColumn("run", F.col("n") - F.row_number().over(same))
    return runs.groupBy("repo_name", "language", "language_size", "run").agg(
        F.min("timestamp").alias("valid_from"), F.max_by("until", "n").alias("valid_to")).drop("run")


def keep_latest_languages(source: DataFrame, table: str, path: str, checkpoint: str, trigger: dict | None = None):
    """Keep ``table`` at each repository's newest language map; returns the started query."""
    create_keyed_table(source.sparkSession, table, struct_of(*((f.name, f.dataType.simpleString()) for f in [*LATEST, *POSITION])), path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(table, path, batch, "repo_name", merge_latest, batch_id)

    return start_batches(valid_records(source, LANGUAGE, keep_value=False), handle, checkpoint, trigger)


def keep_language_history(source: DataFrame, table: str, versions: str, path: str, checkpoint: str, trigger: dict | None = None):
    """Keep ``table`` at the history of each repository's languages; returns the started query.

    ``versions`` names a second table with every version's map: a late message can split or join
    intervals, so those of its repository are derived again.
    """
    spark = source.sparkSession
    create_keyed_table(spark, versions, VERSIONS, f"{path}/versions")
    create_keyed_table(spark, table, HISTORY, f"{path}/history")

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = merge_batch(versions, f"{path}/versions", batch, "repo_name", merge_versions, batch_id)
        merge_batch(table, f"{path}/history", known.select("repo_name", "languages", "timestamp"), "repo_name",
                    lambda _, all_versions: language_intervals(all_versions), batch_id)

    return start_batches(valid_records(source, LANGUAGE, keep_value=False), handle, checkpoint, trigger)


def upsert_latest_languages(spark: SparkSession, root: str, folder: str | None = None, database: str | None = None) -> DataFrame:
    """Each repository's latest language map, as table ``latest_languages``.

    A micro-batch inserts new repositories and replaces older maps; the table can be read by name at any time.
    """
    use_utc(spark)
    base, db = job_folder(spark, "latest-languages", folder), job_database(spark, "latest_languages", database)
    run(keep_latest_languages(read_topic(spark, "languages", root=root), f"{db}.latest_languages", f"{base}/table", f"{base}/checkpoint"))
    return spark.table(f"{db}.latest_languages").select(*LATEST.names)


def repo_language_history(spark: SparkSession, root: str, folder: str | None = None, database: str | None = None) -> DataFrame:
    """The history of each repository's languages, as table ``language_history``."""
    use_utc(spark)
    base, db = job_folder(spark, "language-history", folder), job_database(spark, "language_history", database)
    run(keep_language_history(read_topic(spark, "languages", root=root), f"{db}.language_history", f"{db}.language_versions",
                              base, f"{base}/checkpoint"))
    return spark.table(f"{db}.language_history").select(*HISTORY.names)
