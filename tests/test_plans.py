"""Physical plans: filters and column pruning reach the scan, and questions
over landed tables stay in the JVM."""

from repolens.plans import ingest as I
from repolens.plans import questions as Q


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_extract_commits_pushes_range_and_prunes(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    df = I.extract_commits(spark.read.parquet(f"{sf001}/source_commits.parquet"))
    plan = plan_of(df)
    assert "GreaterThanOrEqual(author.date.seconds,1640995200)" in plan
    assert "LessThanOrEqual(author.date.seconds,1669852800)" in plan
    assert "message" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_questions_over_landed_tables_have_no_python(spark, sf001):
    rows = spark.createDataFrame([("r", "c", "a", 5)], "repo_name string, commit string, author string, date bigint")
    langs = spark.createDataFrame([("r", "Go", 1)], "repo_name string, language string, language_size bigint")
    reqs = spark.createDataFrame(
        [(1, "top_languages", 24, 3, 10)], "request_id bigint, intent string, hours int, top_x int, as_of bigint"
    )
    for df in (Q.answer(reqs, rows, langs), Q.rank_languages(rows, langs), Q.busiest_repo(rows)):
        plan = plan_of(df)
        assert "ArrowEvalPython" not in plan and "MapInArrow" not in plan and "PythonUDF" not in plan


def test_decoding_is_the_only_python_step(spark, sf001):
    plan = plan_of(Q.commit_rows(spark.read.parquet(f"{sf001}/commit_messages.parquet")))
    assert plan.count("MapInArrow") == 1
    assert "ReadSchema: struct<value:binary>" in plan


def test_author_queries_normalise_names_once(spark, sf001):
    from repolens.plans import activity as A

    for fn in (A.commits_per_day, A.top_authors, A.author_monthly_activity, A.repo_commit_span,
               A.commit_timezone_activity, A.repo_bus_factor):
        plan = plan_of(fn(spark, sf001))
        assert plan.count("ArrowEvalPython") == 1, fn.__name__


def test_dispatcher_has_no_cross_join(spark, sf001):
    rows = spark.createDataFrame([("r", "c", "a", 5)], "repo_name string, commit string, author string, date bigint")
    langs = spark.createDataFrame([("r", "Go", 1)], "repo_name string, language string, language_size bigint")
    reqs = spark.createDataFrame(
        [(1, "top_languages", 24, 3, 10), (2, "latest_commit", None, None, None)],
        "request_id bigint, intent string, hours int, top_x int, as_of bigint",
    )
    plan = plan_of(Q.answer(reqs, rows, langs))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
