"""Health of the message topics: broken frames, replays, offsets and clocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolens.functions.frames import decode_frames, valid_records
from repolens.schemas import COMMIT, INT32_MAX, INT32_MIN, LANGUAGE, TOPIC_RECORDS, TOPIC_TABLES
from repolens.session import run_dir, use_utc
from repolens.sources.tables import read_table
from repolens.sources.topics import read_topic

BINARY_TOPICS = ("commits", "languages", "repos")


def _topics(spark: SparkSession, root: str, topics=BINARY_TOPICS) -> dict[str, DataFrame]:
    use_utc(spark)
    return {t: read_topic(spark, t, root=root, stream=False) for t in topics}


# ---------------------------------------------------------------- broken frames

def broken_frames(messages: dict[str, DataFrame]) -> DataFrame:
    """Every message that is not a valid frame of its topic, with the reason."""
    parts = []
    for topic, df in messages.items():
        dec = decode_frames(
            df.select(F.lit(topic).alias("topic"), "partition", "offset", "timestamp", "value"),
            TOPIC_RECORDS[topic],
        )
        parts.append(
            dec.where(F.col("error").isNotNull()).select(
                "topic", "partition", "offset", "timestamp", "schema_id",
                F.col("error").alias("reason"), "error_detail", "value",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine(messages: dict[str, DataFrame], dead_letter: str) -> DataFrame:
    """Write broken frames, raw value included, to a dead-letter folder
    partitioned by topic; return what was written."""
    broken = broken_frames(messages)
    broken.write.mode("overwrite").partitionBy("topic").parquet(dead_letter)
    # With the schema given, a folder without any broken frame reads as an empty table.
    return broken.sparkSession.read.schema(broken.schema).parquet(dead_letter)


def quarantine_bad_messages(spark: SparkSession, root: str) -> DataFrame:
    """List every broken frame of the three binary topics with its reason."""
    out = quarantine(_topics(spark, root), f"{run_dir(spark, 'dead-letter')}")
    return out.select("topic", "partition", "offset", "schema_id", "reason")


# ---------------------------------------------------------------- replays

def first_copies(messages: DataFrame) -> DataFrame:
    """One decoded record per commit hash: the copy at the smallest
    (partition, offset), with the number of valid copies."""
    rec = valid_records(messages.select("partition", "offset", "value"), COMMIT, keep_value=False)
    agg = rec.groupBy("commit").agg(
        F.min(F.struct("partition", "offset", "repo_names", "author", "date")).alias("f"),
        F.count("*").alias("n_copies"),
    )
    return agg.select(
        "commit", "f.repo_names", "f.author", "f.date", "n_copies",
        F.col("f.partition").alias("first_partition"), F.col("f.offset").alias("first_offset"),
    )


def dedup_commit_messages(spark: SparkSession, root: str) -> DataFrame:
    """Drop replayed commit messages, keeping each hash's first position;
    the result is written as a table and read back."""
    path = run_dir(spark, "commits-dedup")
    first_copies(_topics(spark, root, ("commits",))["commits"]).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- sizes

def oversized_sizes(messages: DataFrame) -> DataFrame:
    rec = valid_records(messages.select("value"), LANGUAGE, keep_value=False)
    rows = rec.select("repo_name", F.explode("languages").alias("language", "language_size"))
    big = rows.where((F.col("language_size") > INT32_MAX) | (F.col("language_size") < INT32_MIN))
    return big.groupBy("repo_name", "language", "language_size").agg(F.count("*").alias("n_messages"))


def oversized_language_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Language sizes that a 32-bit size field would corrupt, with message counts."""
    return oversized_sizes(_topics(spark, root, ("languages",))["languages"])


# ---------------------------------------------------------------- offsets

def _positions(spark: SparkSession, root: str, with_json: bool) -> DataFrame:
    tables = list(TOPIC_TABLES.values()) + (["json_messages"] if with_json else [])
    parts = [read_table(spark, root, t).select("topic", "partition", "offset", "timestamp") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def offset_gaps(positions: DataFrame) -> DataFrame:
    agg = positions.groupBy("topic", "partition").agg(
        F.count("*").alias("n_messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_distinct("offset").alias("n_offsets"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return agg.select(
        "topic", "partition", "n_messages", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_offsets")).alias("n_missing"),
        "first_ts", "last_ts",
    )


def offset_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: messages, offset range, missing offsets, first and last time."""
    use_utc(spark)
    return offset_gaps(_positions(spark, root, with_json=True))


OFFSET_GAP_REPORT_SQL = """
WITH m AS (SELECT topic, "partition", "offset", "timestamp" FROM commit_messages
           UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM language_messages
           UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM repo_messages
           UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM json_messages)
SELECT topic, "partition", count(*) AS n_messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS n_missing,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM m GROUP BY ALL
"""


def late_messages(positions: DataFrame, chunk: int = 1 << 20) -> DataFrame:
    """Messages stamped earlier than some message before them in their
    partition, with the lag behind the latest earlier stamp.

    The running maximum is computed per chunk of ``chunk`` offsets and
    carried across chunks from a small per-chunk table, so one busy topic
    partition is not sorted in a single task.
    """
    rows = positions.withColumn("chunk", F.floor(F.col("offset") / F.lit(chunk)))
    keys = ["topic", "partition"]
    w_in = Window.partitionBy(*keys, "chunk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("prev_in", F.max("timestamp").over(w_in))
    chunks = rows.groupBy(*keys, "chunk").agg(F.max("timestamp").alias("chunk_max"))
    w_chunks = Window.partitionBy(*keys).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.withColumn("prev_chunks", F.max("chunk_max").over(w_chunks)).drop("chunk_max")
    joined = rows.join(carried, [*keys, "chunk"])
    prev = F.greatest("prev_in", "prev_chunks")
    return (
        joined.withColumn("prev", prev)
        .where(F.col("prev") > F.col("timestamp"))
        .select(*keys, "offset", "timestamp",
                (F.unix_micros("prev") - F.unix_micros("timestamp")).alias("lag_us"))
    )


def out_of_order_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages stamped earlier than an earlier message of their partition."""
    use_utc(spark)
    return late_messages(_positions(spark, root, with_json=False))


OUT_OF_ORDER_MESSAGES_SQL = """
WITH m AS (SELECT topic, "partition", "offset", "timestamp" FROM commit_messages
           UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM language_messages
           UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM repo_messages),
p AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM m)
SELECT topic, "partition", "offset", "timestamp", epoch_us(prev) - epoch_us("timestamp") AS lag_us
FROM p WHERE prev > "timestamp"
"""


def late_commit_days(messages: DataFrame, chunk: int = 1 << 20) -> DataFrame:
    """Per UTC day of author date: distinct commits in valid frames, those
    carried by an out-of-order message, and the largest such lag."""
    from repolens.functions.time import utc_date

    frames = valid_records(messages.select("topic", "partition", "offset", "timestamp", "value"), COMMIT,
                           keep_value=False)
    frames = frames.select("partition", "offset", "commit", utc_date("date").alias("day"))
    late = late_messages(messages.select("topic", "partition", "offset", "timestamp"), chunk)
    flagged = frames.join(late.select("partition", "offset", "lag_us"), ["partition", "offset"], "left")
    per_commit = flagged.groupBy("day", "commit").agg(F.max("lag_us").alias("lag_us"))
    return per_commit.groupBy("day").agg(
        F.count("*").alias("n_commits"),
        F.count("lag_us").alias("n_late_commits"),
        F.max("lag_us").alias("max_lag_us"),
    )


def late_publish_impact(spark: SparkSession, root: str) -> DataFrame:
    """How many commits of each author day arrived in out-of-order messages."""
    return late_commit_days(_topics(spark, root, ("commits",))["commits"])
