from pyspark.sql import functions as F

from repolens.functions.frames import valid_records
from repolens.operators.paging import number_rows
from repolens.plans import daily as D
from repolens.plans import ingest as I
from repolens.schemas import COMMIT, LANGUAGE, REPO
from repolens.session import run_database
from repolens.sources.topics import read_topic
from tests.oracle import assert_same, duck, rows_of_duck, rows_of_spark


def test_daily_table_matches_oracle(spark, odd):
    assert_same(D.build_daily_commit_table(spark, odd), duck(odd), D.BUILD_DAILY_COMMIT_TABLE_SQL)


def test_daily_table_rerun_replaces(spark, sf001):
    rows = D.daily_rows(spark.read.parquet(f"{sf001}/source_commits.parquet"))
    db = run_database(spark, "daily-rerun")
    D.write_daily_partitions(rows, f"{db}.t")
    D.write_daily_partitions(rows, f"{db}.t")
    assert spark.read.table(f"{db}.t").count() == rows.count()
    plan = spark.read.table(f"{db}.t").where("author_day = date'2022-03-05'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(author_day" in plan


def test_range_bounds_inclusive(spark):
    df = spark.createDataFrame(
        [(["r"], "a", ("n", (1640995200,))), (["r"], "b", ("n", (1669852800,))),
         (["r"], "c", ("n", (1640995199,))), (["r"], "d", ("n", (1669852801,)))],
        "repo_name array<string>, commit string, author struct<name:string,date:struct<seconds:bigint>>",
    )
    assert sorted(r.commit for r in D.daily_rows(df).collect()) == ["a", "b"]


def test_scan_footprint(spark, sf001):
    out = D.scan_footprint(spark, sf001)
    rows = out.collect()
    assert rows and all(r.within_budget for r in rows)
    truth = (spark.read.parquet(f"{sf001}/source_commits.parquet")
             .where(F.col("author.date.seconds").between(1646092800, 1648684800 + 86399))
             .groupBy(F.to_date(F.timestamp_seconds("author.date.seconds")).alias("d")).count().collect())
    assert {r.d: r["count"] for r in truth} == {r.author_day: r.n_rows for r in rows}
    assert all(r.n_files >= 1 and r.n_bytes > 0 for r in rows)
    assert D.scan_footprint(spark, sf001, max_gb=1e-9).where("within_budget").count() == 0


def test_commit_page_and_backfill(spark, sf001):
    con = duck(sf001)
    page = D.commit_page(spark, sf001)
    want = rows_of_duck(con, D.COMMIT_PAGE_SQL, ["seconds", "commit"])
    assert rows_of_spark(page, ["seconds", "commit"]) == want
    pages = D.backfill_commit_pages(spark, sf001)
    got = rows_of_spark(pages, ["position", "page", "seconds", "commit"])
    want = rows_of_duck(con, D.BACKFILL_COMMIT_PAGES_SQL, ["position", "page", "seconds", "commit"])
    assert got == want
    deep = D.commit_page(spark, sf001, limit=7, offset=10)
    assert rows_of_spark(deep, ["seconds", "commit"]) == sorted(
        (r[2], r[3]) for r in want if 11 <= r[0] <= 17
    )


def test_number_rows_many_partitions(spark, sf001):
    rows = D.backfill_rows(spark.read.parquet(f"{sf001}/source_commits.parquet"))
    numbered = number_rows(rows, ["seconds", "commit"], partitions=13)
    got = [(r.seconds, r.commit) for r in numbered.orderBy("position").collect()]
    assert got == sorted(got)
    assert [r.position for r in numbered.orderBy("position").collect()] == list(range(1, len(got) + 1))


def test_ingest_round_trip(spark, odd):
    repos = I.ingest_repos(spark, odd)
    back = valid_records(repos.select("value"), REPO)
    assert back.count() == repos.count() == spark.read.parquet(f"{odd}/source_repos.parquet").count()
    assert back.where(F.col("error").isNotNull()).count() == 0
    langs = I.ingest_languages(spark, odd)
    dec = valid_records(langs.select(F.col("languages").alias("m0"), "value"), LANGUAGE)
    assert dec.count() == langs.count()
    assert dec.where(F.to_json("m0") != F.to_json("languages")).count() == 0
    commits = I.ingest_commits(spark, odd)
    dec = valid_records(commits.select("value", F.col("commit").alias("c0")), COMMIT)
    assert dec.count() == commits.count()
    assert dec.where(F.col("c0") != F.col("commit")).count() == 0


def test_backfill_quarantines_what_it_cannot_publish(spark, odd, tmp_path):
    pages = D.backfill_commit_pages(spark, odd, topics_root=f"{tmp_path}/topics", quarantine=f"{tmp_path}/held")
    published = read_topic(spark, "commits", root=f"{tmp_path}/topics", stream=False).count()
    held = spark.read.parquet(f"{tmp_path}/held")
    assert published + held.count() == pages.count()
    assert held.where(F.size("null_fields") == 0).count() == 0
