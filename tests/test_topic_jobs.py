"""Topic and ingest jobs against plain-Python computations on real tables."""

import collections

from pyspark.sql import functions as F

from repolens.functions.frames import decode_frames
from repolens.plans import ingest as I
from repolens.plans import topics as T
from repolens.schemas import COMMIT, LANGUAGE, REPO


def test_dedup_commit_messages(spark, sf001):
    msgs = spark.read.parquet(f"{sf001}/commit_messages.parquet")
    frames = [r for r in decode_frames(msgs, COMMIT).collect() if r.error is None]
    first, copies = {}, collections.Counter()
    for r in frames:
        copies[r.commit] += 1
        if r.commit not in first or (r.partition, r.offset) < (first[r.commit].partition, first[r.commit].offset):
            first[r.commit] = r
    got = {r.commit: (tuple(r.repo_names), r.author, r.date, r.n_copies, r.first_partition, r.first_offset)
           for r in T.dedup_commit_messages(spark, sf001).collect()}
    want = {c: (tuple(r.repo_names), r.author, r.date, copies[c], r.partition, r.offset) for c, r in first.items()}
    assert got == want


def test_oversized_language_sizes(spark, sf001):
    msgs = spark.read.parquet(f"{sf001}/language_messages.parquet")
    want = collections.Counter()
    for r in decode_frames(msgs, LANGUAGE).collect():
        if r.error is None:
            for lang, size in r.languages.items():
                if size > 2**31 - 1 or size < -(2**31):
                    want[(r.repo_name, lang, size)] += 1
    got = {(r.repo_name, r.language, r.language_size): r.n_messages
           for r in T.oversized_language_sizes(spark, sf001).collect()}
    assert got == dict(want) and got


def test_quarantine_partitions_every_message(spark, sf001):
    bad = T.quarantine_bad_messages(spark, sf001)
    for topic, record, table in (("commits", COMMIT, "commit_messages"), ("languages", LANGUAGE, "language_messages"),
                                 ("repos", REPO, "repo_messages")):
        msgs = spark.read.parquet(f"{sf001}/{table}.parquet")
        valid = decode_frames(msgs, record).where("error is null").select("partition", "offset")
        broken = bad.where(F.col("topic") == topic).select("partition", "offset")
        assert valid.count() + broken.count() == msgs.count()
        assert valid.intersect(broken).count() == 0


def test_ingest_counts(spark, sf001):
    langs = spark.read.parquet(f"{sf001}/source_languages.parquet")
    clean = langs.where(~F.exists("language", lambda e: e["bytes"].isNull()))
    assert I.ingest_languages(spark, sf001).count() == clean.count()
    commits = spark.read.parquet(f"{sf001}/source_commits.parquet")
    in_range = commits.where(F.col("author.date.seconds").between(1640995200, 1669852800))
    publishable = in_range.where(F.col("author.name").isNotNull() & ~F.exists("repo_name", lambda x: x.isNull()))
    assert I.ingest_commits(spark, sf001).count() == publishable.count()
