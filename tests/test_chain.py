"""Jobs that keep tables, topics and checkpoints from run to run."""

import collections

from pyspark.sql import functions as F

from repolens.plans import chain, merge, repair
from repolens.plans.activity import shared_repo_pairs
from repolens.plans.daily import backfill_commit_pages, build_daily_commit_table
from repolens.plans.models import cluster_repos
from repolens.plans.questions import answer
from repolens.sources.topics import read_topic
from tests.oracle import assert_same, duck

PERIOD = (1669852800 - 24 * 3600, 1669852800)


def expected_answers(root):
    """The five questions over the source tables, in plain Python."""
    con = duck(root)
    commits = con.sql("SELECT repo_name, \"commit\", author.name, author.date.seconds FROM source_commits "
                      "WHERE author.date.seconds BETWEEN 1640995200 AND 1669852800").fetchall()
    has, repos_of, recent = collections.defaultdict(set), collections.defaultdict(set), collections.defaultdict(set)
    for repo, entries in con.sql("SELECT repo_name, language FROM source_languages").fetchall():
        if all(e["bytes"] is not None for e in entries):
            has[repo] |= {e["name"] for e in entries}
    newest = None
    for names, commit, author, seconds in commits:
        if author is None or None in names:
            continue
        for repo in names:
            repos_of[repo].add(commit)
            newest = min(newest or (1, ""), (-seconds, commit))
            if PERIOD[0] <= seconds <= PERIOD[1]:
                recent[repo].add(commit)
    users, hits = collections.defaultdict(list), collections.defaultdict(set)
    for repo, names in has.items():
        for name in names:
            users[name].append(len(repos_of[repo]))
            hits[name] |= recent.get(repo, set())
    averages = sorted((-sum(n) / len(n), name) for name, n in users.items())
    top = sorted((-len(c), name) for name, c in hits.items() if c)[:3]
    out = {("commits_in_last_hours", 1, None, float(len(set().union(*recent.values()))))}
    out |= {("avg_commits_per_language", i + 1, name, round(-n, 9)) for i, (n, name) in enumerate(averages)}
    out |= {("top_languages", i + 1, name, float(-n)) for i, (n, name) in enumerate(top)}
    out.add(("latest_commit", 1, newest[1], float(-newest[0])))
    busiest = min((-len(c), repo) for repo, c in recent.items())
    out.add(("most_active_repo", 1, busiest[1], float(-busiest[0])))
    return out


def test_sources_to_answers_twice(spark, sf001, tmp_path):
    places = {"topics_root": f"{tmp_path}/topics", "folder": f"{tmp_path}/landing", "database": "answers_twice"}
    want = expected_answers(sf001)
    for _ in range(2):
        got = chain.source_to_answers(spark, sf001, **places).collect()
        assert {(r.question, r["rank"], r.subject, round(r.value, 9)) for r in got} == want
    topic = read_topic(spark, "commits", root=places["topics_root"], stream=False)
    assert topic.count() == topic.select("partition", "offset").distinct().count() > 0


def test_merge_matches_oracle_and_repeats(spark, sf001, odd):
    for name, root in (("merged", sf001), ("merged_odd", odd)):
        assert_same(merge.merge_commit_updates(spark, root, name), duck(root), merge.MERGE_COMMIT_UPDATES_SQL)
        updates = spark.read.parquet(f"{root}/commit_updates.parquet")
        assert merge.merge_daily(f"{name}.daily_commits", updates) == []


def test_merge_empties_a_day(spark):
    schema = "repo_name array<string>, commit string, author struct<name:string,date:struct<seconds:bigint>>"
    build = spark.createDataFrame([(["r"], "a", ("n", (1641000000,))), (["r"], "b", ("n", (1650000000,)))], schema)
    spark.sql("CREATE DATABASE IF NOT EXISTS emptied")
    merge.daily_rows(build).write.partitionBy("author_day").mode("overwrite").saveAsTable("emptied.daily_commits")
    update = spark.createDataFrame([(["r"], "a", ("n", (5,)))], schema).withColumn("extracted_at", F.current_timestamp())
    assert len(merge.merge_daily("emptied.daily_commits", update)) == 1
    assert [r.commit for r in spark.table("emptied.daily_commits").collect()] == ["b"]


def test_daily_table_keeps_its_name(spark, odd):
    n = build_daily_commit_table(spark, odd, database="daily_again").count()
    assert build_daily_commit_table(spark, odd, database="daily_again").count() == n
    assert spark.table("daily_again.daily_commits").count() == n


def test_backfill_offsets_follow_pages(spark, odd, tmp_path):
    pages = backfill_commit_pages(spark, odd, topics_root=f"{tmp_path}/topics", quarantine=f"{tmp_path}/held")
    held = {r.position for r in spark.read.parquet(f"{tmp_path}/held").collect()}
    offsets = sorted(r.offset for r in read_topic(spark, "commits", root=f"{tmp_path}/topics", stream=False).collect())
    assert offsets == sorted(r.position - 1 for r in pages.collect() if r.position not in held)


def test_repair_completes_the_topics(spark, sf001, tmp_path):
    tables = [spark.read.parquet(f"{sf001}/source_{t}.parquet") for t in ("repos", "languages")]
    topics = [read_topic(spark, t, root=sf001, stream=False) for t in ("repos", "languages")]
    found = repair.repair(*tables, *topics, f"{tmp_path}/first").collect()
    assert {r.topic for r in found} == {"repos", "languages"}
    whole = [t.select("value").union(read_topic(spark, n, root=f"{tmp_path}/first", stream=False).select("value"))
             for t, n in zip(topics, ("repos", "languages"))]
    assert sum(r.n_published for r in found) == sum(w.count() - t.count() for w, t in zip(whole, topics))
    again = repair.repair(*tables, *whole, f"{tmp_path}/second").collect()
    assert {(r.topic, r.repo_name) for r in again} == {(r.topic, r.repo_name) for r in found if not r.n_published}


def test_large_fork_network_gives_every_pair(spark):
    rows = spark.createDataFrame([(["r%04d" % i for i in range(2000)], "c"), (["r0000", "r0001"], "d")],
                                 "repo_name array<string>, commit string")
    pairs = shared_repo_pairs(rows)
    assert pairs.count() == 2000 * 1999 // 2
    assert [r.n_shared for r in pairs.where("repo_a = 'r0000' and repo_b = 'r0001'").collect()] == [2]


def test_pairs_are_counted_where_they_are_formed(spark):
    rows = spark.createDataFrame([(["b", "a", "c", "a"], "x"), (["c"], "y"), (["a", None], "y"), (["a", "b"], "z"), (["a", "b"], None)],
                                 "repo_name array<string>, commit string")
    pairs = shared_repo_pairs(rows)
    # Members are dealt out once; the pairs, which are far more, are not shuffled again.
    assert pairs._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(map(tuple, pairs.collect())) == [("a", "b", 2), ("a", "c", 2), ("b", "c", 1)]


def test_many_requests_for_one_day(spark):
    rows = spark.createDataFrame([("r", f"c{i}", "a", 86400 + i) for i in range(50)] + [("r", "c7", "a", 5)],
                                 "repo_name string, commit string, author string, date bigint")
    langs = spark.createDataFrame([("r", "Go", 1)], "repo_name string, language string, language_size bigint")
    names = ("commits_in_last_hours", "most_active_repo", "top_languages")
    requests = spark.createDataFrame([(i, names[i % 3], 1, 3, 86400 + i % 50) for i in range(300)],
                                     "request_id bigint, intent string, hours int, top_x int, as_of bigint")
    got = {r.request_id: r.value for r in answer(requests, rows, langs).collect()}
    assert got == {i: float(i % 50 + 1) for i in range(300)}


def test_clusters_of_unusual_language_names(spark):
    rows = [(f"r{i}", [(name, 10), ("C", 1)]) for i, name in enumerate(["ASP.NET", "Go", "go", "ASP.NET"])]
    languages = spark.createDataFrame(rows, "repo_name string, language array<struct<name:string,bytes:bigint>>")
    got = {r.repo_name: (r.cluster, r.top_language) for r in cluster_repos(languages, k=3).collect()}
    assert got["r0"] == got["r3"] and {t for _, t in got.values()} == {"ASP.NET", "Go", "go"}
