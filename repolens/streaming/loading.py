"""Loading all topics run by run, with a report of what each run added.

A run reads what arrived since the last one. Counts are kept per micro-batch and the
keys seen so far in a table, with the batch that brought them, so a batch that runs again after
a crash counts once. What a crashed run had loaded is reported with the run that follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.schemas import struct_of
from repolens.session import job_database, job_folder, use_utc
from repolens.sources.topics import read_topic
from repolens.streaming.keyed import create_keyed_table, merge_batch
from repolens.streaming.landing import BATCH_COL, PERMISSIVE, overwrite_batch, read_batches, run
from repolens.streaming.pipelines import commit_pipeline, flat_commits, flat_languages, language_pipeline, repo_pipeline, repos_of

# Per topic: its table, its pipeline, the rows it lands and the column that identifies a record.
TOPICS = {
    "commits": ("commits_exploded", commit_pipeline, flat_commits, "commit"),
    "languages": ("languages_exploded", language_pipeline, flat_languages, "repo_name"),
    "repos": ("repos", repo_pipeline, repos_of, "repo_name"),
}
COUNTS = struct_of(("n_messages", "bigint"), ("n_broken", "bigint"), ("n_rows", "bigint"))
RUNS = struct_of(("topic", "string"), ("run", "int"), ("last", "bigint"))
KEYS = struct_of(("key", "string"), ("first_batch", "bigint"))


def _note_batch(base: str, table: str, shape, key: str):
    """A handler that counts a micro-batch and remembers its keys."""
    def note(batch: DataFrame, batch_id: int) -> None:
        counts = batch.agg(F.count("*").alias("n_messages"), F.count_if(F.col("error").isNotNull()).alias("n_broken"))
        overwrite_batch(counts.withColumn("n_rows", F.lit(shape(batch).count()).cast("bigint")), f"{base}/counts", batch_id)
        keys = batch.where(F.col("error").isNull()).select(F.col(key).alias("key"), F.lit(batch_id).cast("bigint").alias("first_batch"))
        merge_batch(table, f"{base}/keys", keys.distinct(), "key", lambda known, new: known.unionByName(new).groupBy("key").agg(
            F.min("first_batch").alias("first_batch")), batch_id)
    return note


def load_topics(spark: SparkSession, root: str, folder: str, database: str) -> DataFrame:
    """Load what is new in the three topics under ``root``, and report all runs so far.

    ``folder`` and ``database`` keep the job's state and tables from run to run. Returns ``topic, run, n_messages,
    n_broken, n_rows, n_new_keys``; a run that found nothing has zeros.
    """
    use_utc(spark)
    database = job_database(spark, "topics", database)
    reports = []
    for topic, (name, pipeline, shape, key) in TOPICS.items():
        base, keys = job_folder(spark, f"load-{topic}", folder), f"{database}.known_{topic}"
        create_keyed_table(spark, keys, KEYS, f"{base}/keys")
        run(pipeline(read_topic(spark, topic, root=root), f"{database}.{name}", f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint",
                     mode=PERMISSIVE, note=_note_batch(base, keys, shape, key)))
        counts = read_batches(spark, f"{base}/counts", COUNTS)
        # One row per run so far, and one number per run and topic, reach the driver.
        before = read_batches(spark, f"{base}/runs", RUNS).drop(BATCH_COL).collect()
        last = counts.agg(F.max(BATCH_COL)).first()[0]
        runs = [*before, (topic, len(before) + 1, -1 if last is None else last)]
        overwrite_batch(spark.createDataFrame(runs[-1:], RUNS), f"{base}/runs", len(before) + 1)
        ends = sorted(r[2] for r in runs)

        def run_of(batch: str):
            return (F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end < F.col(batch))) + 1).alias("run")

        found = counts.groupBy(run_of(BATCH_COL)).agg(*(F.sum(c).alias(c) for c in COUNTS.names))
        new = spark.table(keys).groupBy(run_of("first_batch")).agg(F.count("*").alias("n_new_keys"))
        every = spark.createDataFrame(runs, RUNS).select("topic", "run")
        reports.append(every.join(found, "run", "left").join(new, "run", "left").fillna(0).select("topic", "run", *COUNTS.names, "n_new_keys"))
    return reports[0].union(reports[1]).union(reports[2])
