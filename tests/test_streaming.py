"""Streaming jobs: the final result equals the batch computation over the
whole topic, and a restart on the same checkpoint adds nothing."""

import collections
import os

import pytest

from repolens.functions.frames import decode_frames
from repolens.schemas import COMMIT, LANGUAGE, REPO
from repolens.session import run_dir
from repolens.sources.topics import read_topic
from repolens.streaming import landing as LD
from repolens.streaming import language_tables as LT
from repolens.streaming import stateful as S


def multiset(df, cols=None):
    cols = cols or df.columns
    return collections.Counter(tuple(r[c] if not isinstance(r[c], list) else tuple(r[c]) for c in cols)
                               for r in df.collect())


def batch_decoded(spark, root, topic, record):
    return decode_frames(read_topic(spark, topic, root=root, stream=False), record)


@pytest.fixture(scope="module")
def commits(spark, sf001):
    return batch_decoded(spark, sf001, "commits", COMMIT).where("error is null").cache()


def _hour_counts(rows, size, slide):
    cells = collections.defaultdict(set)
    for r in rows:
        if not r.repo_names:
            continue
        last = (r.date // slide) * slide
        for k in range(size // slide):
            cells[last - k * slide].add(r.commit)
    return {s: len(c) for s, c in cells.items()}


def test_window_counts(spark, sf001, commits):
    rows = commits.select("repo_names", "commit", "date").collect()
    got = {int(r.window_start.timestamp()): r.n_commits for r in S.stream_hourly_commit_counts(spark, sf001).collect()}
    assert got == _hour_counts(rows, 3600, 3600)
    got = {int(r.window_start.timestamp()): r.n_commits for r in S.stream_sliding_day_counts(spark, sf001).collect()}
    assert got == _hour_counts(rows, 86400, 3600)


def test_stream_dedup(spark, sf001, commits):
    got = S.stream_dedup_commits(spark, sf001)
    assert got.count() == got.select("commit").distinct().count() == commits.select("commit").distinct().count()


def test_repo_activity(spark, sf001, commits):
    want = {}
    seen = collections.defaultdict(set)
    for r in commits.select("repo_names", "commit", "date").collect():
        for repo in r.repo_names:
            seen[repo].add(r.commit)
            want[repo] = max(want.get(repo, r.date), r.date)
    got = {r.repo_name: (r.n_commits, r.last_date) for r in S.stream_repo_activity(spark, sf001).collect()}
    assert got == {k: (len(seen[k]), want[k]) for k in want}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_throughput(spark, request, which):
    sf001 = request.getfixturevalue(which)
    got = {(r.topic, r.minute): (r.n_messages, r.n_broken, r.n_bytes) for r in S.stream_topic_throughput(spark, sf001).collect()}
    want = collections.defaultdict(lambda: [0, 0, 0])
    for topic, rec in (("commits", COMMIT), ("languages", LANGUAGE), ("repos", REPO)):
        for r in batch_decoded(spark, sf001, topic, rec).collect():
            cell = want[(topic, r.timestamp.replace(second=0, microsecond=0))]
            cell[0] += 1
            cell[1] += r.error is not None
            cell[2] += len(r.value)
    assert got == {k: tuple(v) for k, v in want.items()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_upsert_latest_languages(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r.repo_name: (dict(r.languages), r.n_versions) for r in LT.upsert_latest_languages(spark, root).collect()}
    best = {}
    n = collections.Counter()
    for r in batch_decoded(spark, root, "languages", LANGUAGE).where("error is null").collect():
        n[r.repo_name] += 1
        key = (r.timestamp, r.partition, r.offset)
        if r.repo_name not in best or key > best[r.repo_name][0]:
            best[r.repo_name] = (key, dict(r.languages))
    assert got == {k: (v[1], n[k]) for k, v in best.items()}


def test_dedup_restart_emits_nothing_again(spark, sf001):
    base = run_dir(spark, "dedup-restart")

    def once():
        sdf = S.dedup_stream(S.valid_commits(read_topic(spark, "commits", root=sf001)))
        q = (sdf.writeStream.format("parquet").option("checkpointLocation", f"{base}/ck")
             .trigger(availableNow=True).start(f"{base}/out"))
        LD.run(q)
        return spark.read.parquet(f"{base}/out").count()

    first = once()
    assert first > 0 and once() == first
