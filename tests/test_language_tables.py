"""Keyed language tables against plain Python, for several orders of arrival."""

import uuid
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from repolens.functions.frames import valid_records
from repolens.schemas import LANGUAGE
from repolens.session import run_dir
from repolens.sources.topics import read_topic
from repolens.streaming import keyed
from repolens.streaming import language_tables as L


def versions_of(messages):
    """Per repository: its maps in order, one for each timestamp."""
    repos = {}
    for r in sorted(valid_records(messages, LANGUAGE).collect(), key=lambda r: (r.timestamp, r.partition, r.offset)):
        repos.setdefault(r.repo_name, {})[r.timestamp] = dict(r.languages)
    return repos


def history_of(repos):
    rows = set()
    for repo, versions in repos.items():
        times = list(versions)
        for language in {name for v in versions.values() for name in v}:
            at = 0
            for size, run in groupby(versions[t].get(language) for t in times):
                n = len(list(run))
                if size is not None:
                    rows.add((repo, language, size, times[at], times[at + n] if at + n < len(times) else None))
                at += n
    return rows


@pytest.fixture(scope="module")
def busy(spark, sf001):
    """Messages of few repositories, so that each has many versions (the names are made up for the test)."""
    source = read_topic(spark, "languages", root=sf001, stream=False)
    maps = [{}, {"C": 1}, {"C": 1, "Go": 0}, {"Go": 0}, {"C": 2, "Go": 0}]
    from repolens.functions.avro import encode_message

    rows = [(f"made/up{i % 3}", maps[i * 7 % 5], i % 2, i, 1_670_000_000 + i * 13 % 40) for i in range(90)]
    df = spark.createDataFrame(rows, "repo_name string, languages map<string,bigint>, partition int, offset bigint, s bigint")
    return df.select(F.lit(None).cast("binary").alias("key"), encode_message(LANGUAGE).alias("value"), F.lit("languages").alias("topic"),
                     "partition", "offset", F.timestamp_seconds("s").alias("timestamp"), F.lit(0).alias("timestampType")
                     ).select(*source.columns)


@pytest.mark.parametrize("order", ["timestamp", "-timestamp", "offset"])
def test_any_order_of_arrival_and_stops(spark, busy, order):
    root, folder = run_dir(spark, "arrivals"), run_dir(spark, "job")
    db = f"d{uuid.uuid4().hex[:8]}"
    name = order.lstrip("-")
    times = sorted(r[0] for r in busy.select(name).collect())
    cuts = [times[30], times[60]]
    part = (F.col(name) >= cuts[0]).cast("int") + (F.col(name) >= cuts[1]).cast("int")
    for i in (range(3) if order == name else reversed(range(3))):
        busy.where(part == i).write.mode("append").parquet(f"{root}/language_messages.parquet")
        history = L.repo_language_history(spark, root, folder, db)
        latest = L.upsert_latest_languages(spark, root, folder, db)
    wanted = history_of(versions_of(busy))
    rows = [tuple(r) for r in history.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == wanted
    current = {(r.repo_name, k, v) for r in latest.collect() for k, v in r.languages.items()}
    assert current == {r[:3] for r in wanted if r[4] is None}
    assert {r.repo_name: r.n_versions for r in latest.collect()} == {f"made/up{i}": 30 for i in range(3)}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_history_of_topic(spark, request, which):
    root = request.getfixturevalue(which)
    rows = [tuple(r) for r in L.repo_language_history(spark, root).collect()]
    wanted = history_of(versions_of(read_topic(spark, "languages", root=root, stream=False)))
    assert len(rows) == len(wanted) and set(rows) == wanted


def test_batch_rewrites_only_its_buckets_and_once(spark):
    path, table = run_dir(spark, "keyed"), f"k{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {table} LOCATION '{path}/db'")
    table = f"{table}.counts"
    keyed.create_keyed_table(spark, table, L.struct_of(("k", "string"), ("n", "bigint")), path)

    def add(current, changes):
        return current.unionByName(changes).groupBy("k").agg(F.sum("n").alias("n"))

    def apply(keys, batch):
        keyed.merge_batch(table, path, spark.createDataFrame([(k, 1) for k in keys], "k string, n bigint"), "k", add, batch)
        return {r.k: (r.n, r.batch_id) for r in spark.table(table).collect()}

    assert apply("abcd", 0) == dict.fromkeys("abcd", (1, 0))
    once = apply("a", 1)
    assert once["a"] == (2, 1) and sum(b == 0 for _, b in once.values()) >= 2
    assert apply("a", 1) == once
