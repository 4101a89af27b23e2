"""Continuously maintained aggregates over the commit and message topics.

No aggregate here drops late data: author dates range over decades, so no
event-time watermark is set and state lives as long as the query (use the
RocksDB state store provider for large state). Exact distinct counts are a
streaming ``dropDuplicates`` on (group, hash) followed by a count, two
stateful operators that Spark chains in update mode.

Results are written as keyed change tables: each micro-batch overwrites a
``batch_id`` partition with the rows whose value changed, and the current
table is the latest row per key (:func:`current_rows`). Replaying a batch
after a failure rewrites the same partition, so nothing is double-counted.

Each job takes the ``folder`` of its state and results. Called again with the
same folder it resumes; without one it starts from nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repolens.functions.frames import decode_frames
from repolens.schemas import COMMIT, TOPIC_RECORDS, struct_of
from repolens.session import job_folder, use_utc
from repolens.sources.topics import read_topic
from repolens.streaming.landing import (
    current_rows,
    overwrite_batch,
    read_batches,
    run,
    start_batches,
    use_rocksdb_state,
)

HOUR = 3600
DAY = 24 * HOUR


def _changes(sdf: DataFrame, path: str, checkpoint: str, trigger=None, output_mode: str = "update"):
    use_rocksdb_state(sdf.sparkSession)
    return start_batches(sdf, lambda df, bid: overwrite_batch(df, path, bid), checkpoint, trigger, output_mode)


def valid_commits(source: DataFrame) -> DataFrame:
    return decode_frames(source, COMMIT).where(F.col("error").isNull())


# ---------------------------------------------------------------- windows

def hourly_counts(commits: DataFrame) -> DataFrame:
    """Distinct hashes per one-hour window of author time (non-empty arrays)."""
    rows = commits.where(F.size("repo_names") > 0).select(
        (F.floor(F.col("date") / HOUR) * HOUR).alias("start"), "commit"
    )
    return rows.dropDuplicates(["start", "commit"]).groupBy("start").agg(F.count("*").alias("n_commits"))


def sliding_day_counts(commits: DataFrame, size: int = DAY, slide: int = HOUR) -> DataFrame:
    """Distinct hashes per 24-hour window sliding by one hour."""
    steps = size // slide
    rows = commits.where(F.size("repo_names") > 0).select(
        "commit", (F.floor(F.col("date") / slide) * slide).alias("last_start")
    )
    spread = rows.select(
        "commit", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("k"), "last_start"
    ).select("commit", (F.col("last_start") - F.col("k") * slide).alias("start"))
    return spread.dropDuplicates(["start", "commit"]).groupBy("start").agg(F.count("*").alias("n_commits"))


WINDOW_SCHEMA = struct_of(("start", "bigint"), ("n_commits", "bigint"))


def _windows(spark: SparkSession, root: str, name: str, counts, size: int, folder: str | None) -> DataFrame:
    use_utc(spark)
    base = job_folder(spark, name, folder)
    sdf = counts(valid_commits(read_topic(spark, "commits", root=root)))
    run(_changes(sdf, f"{base}/changes", f"{base}/checkpoint"))
    cur = current_rows(read_batches(spark, f"{base}/changes", WINDOW_SCHEMA), ["start"])
    return cur.select(
        F.timestamp_seconds("start").alias("window_start"),
        F.timestamp_seconds(F.col("start") + size).alias("window_end"),
        "n_commits",
    )


def stream_hourly_commit_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Running distinct-commit counts per hour of author time."""
    return _windows(spark, root, "hourly-counts", hourly_counts, HOUR, folder)


def stream_sliding_day_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Running distinct-commit counts per 24-hour window sliding hourly."""
    return _windows(spark, root, "sliding-day-counts", sliding_day_counts, DAY, folder)


# ---------------------------------------------------------------- dedup

def dedup_stream(commits: DataFrame) -> DataFrame:
    return commits.select("commit", "repo_names", "author", "date").dropDuplicates(["commit"])


def stream_dedup_commits(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Emit each commit hash once to an append-only table, across restarts."""
    use_utc(spark)
    base = job_folder(spark, "stream-dedup", folder)
    sdf = dedup_stream(valid_commits(read_topic(spark, "commits", root=root)))
    use_rocksdb_state(spark)
    q = (sdf.writeStream.format("parquet").option("checkpointLocation", f"{base}/checkpoint")
         .trigger(availableNow=True).start(f"{base}/commits"))
    run(q)
    return spark.read.parquet(f"{base}/commits")


# ---------------------------------------------------------------- per repository

def repo_commit_counts(commits: DataFrame) -> DataFrame:
    rows = commits.select(F.explode("repo_names").alias("repo_name"), "commit")
    return rows.dropDuplicates(["repo_name", "commit"]).groupBy("repo_name").agg(F.count("*").alias("n_commits"))


def repo_last_dates(commits: DataFrame) -> DataFrame:
    rows = commits.select(F.explode("repo_names").alias("repo_name"), "date")
    return rows.groupBy("repo_name").agg(F.max("date").alias("last_date"))


def stream_repo_activity(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Per repository: distinct commits and newest author time, kept current.

    The count needs a dedup before its aggregate and the maximum must see
    every row, so they run as two queries on the same topic, each with its
    own checkpoint, joined when read.
    """
    use_utc(spark)
    base = job_folder(spark, "repo-activity", folder)
    source = read_topic(spark, "commits", root=root)
    counts_q = _changes(repo_commit_counts(valid_commits(source)), f"{base}/counts", f"{base}/counts-checkpoint")
    dates_q = _changes(repo_last_dates(valid_commits(source)), f"{base}/dates", f"{base}/dates-checkpoint")
    run(counts_q)
    run(dates_q)
    counts = current_rows(read_batches(spark, f"{base}/counts", struct_of(("repo_name", "string"), ("n_commits", "bigint"))), ["repo_name"])
    dates = current_rows(read_batches(spark, f"{base}/dates", struct_of(("repo_name", "string"), ("last_date", "bigint"))), ["repo_name"])
    return dates.join(counts, "repo_name", "left").select(
        "repo_name", F.coalesce("n_commits", F.lit(0)).alias("n_commits"), "last_date"
    )


# ---------------------------------------------------------------- throughput

def throughput(sources: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for topic, sdf in sources.items():
        dec = decode_frames(sdf.select("timestamp", "value"), TOPIC_RECORDS[topic])
        parts.append(dec.select(
            F.lit(topic).alias("topic"), F.date_trunc("minute", "timestamp").alias("minute"),
            F.col("error").isNotNull().cast("int").alias("broken"), F.length("value").alias("n_bytes"),
        ))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("topic", "minute").agg(
        F.count("*").alias("n_messages"), F.sum("broken").cast("bigint").alias("n_broken"),
        F.sum("n_bytes").cast("bigint").alias("n_bytes"),
    )


THROUGHPUT_SCHEMA = struct_of(("topic", "string"), ("minute", "timestamp"), ("n_messages", "bigint"), ("n_broken", "bigint"), ("n_bytes", "bigint"))


def stream_topic_throughput(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Messages, broken frames and bytes per topic and publish minute."""
    use_utc(spark)
    base = job_folder(spark, "throughput", folder)
    sources = {t: read_topic(spark, t, root=root) for t in ("commits", "languages", "repos")}
    run(_changes(throughput(sources), f"{base}/changes", f"{base}/checkpoint"))
    return current_rows(read_batches(spark, f"{base}/changes", THROUGHPUT_SCHEMA), ["topic", "minute"])
