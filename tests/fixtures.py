"""Small hand-built inputs with boundaries, ties, forks, replays and empties.

All names, hashes and authors here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from repolens.functions.avro import encode_message
from repolens.schemas import COMMIT, LANGUAGE

COMMITS = [
    (["a/x", "b/x"], "c1", "u1", 6400),   # a fork; exactly on the lower bound
    (["a/x"], "c2", "u2", 6399),          # one second too early
    (["b/x", "b/x"], "c3", "u1", 10000),  # a repeated element; on the upper bound
    (["a/x"], "c4", "u2", 10000),         # a tie for latest
    ([], "c5", "u3", 9000),               # no repository
    (["d/z"], "c6", "u3", 8000),          # a repository with no language record
    (["a/x", "b/x"], "c1", "u1", 6400),   # a replayed message
]

LANGUAGES = [
    ("a/x", {"Go": 100, "Shell": 5}),
    ("b/x", {"Go": 3000000000}),
    ("c/y", {"Go": 1, "Rust": 0}),
    ("e/w", {}),
]


def _messages(spark, df, record, topic):
    framed = df.select(encode_message(record).alias("value"))
    return framed.select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit(topic).alias("topic"),
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )


def commit_messages(spark, extra_values=()):
    df = spark.createDataFrame(COMMITS, COMMIT.ddl)
    msgs = _messages(spark, df, COMMIT, "commits")
    if extra_values:
        bad = spark.createDataFrame([(bytearray(v),) for v in extra_values], "value binary")
        msgs = msgs.unionByName(_messages_raw(bad, "commits"))
    return msgs


def _messages_raw(df, topic):
    return df.select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit(topic).alias("topic"),
        F.lit(1).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )


def language_messages(spark):
    df = spark.createDataFrame(LANGUAGES, LANGUAGE.ddl)
    return _messages(spark, df, LANGUAGE, "languages")
