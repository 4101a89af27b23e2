from pyspark.sql import functions as F

from repolens.functions.frames import unframe_messages
from repolens.functions.time import epoch_to_time, filter_time_range
from repolens.operators.reshape import (
    explode_commits,
    explode_languages,
    flatten_structs,
    project_nested,
    shape_commits,
)


def nested(spark):
    return spark.createDataFrame(
        [(["a/x", "b/x", "b/x"], "c1", ("u1", ("e", 60, (1368114069, 0)))), ([], "c2", ("u2", ("f", 0, (5, 0))))],
        "repo_name array<string>, commit string, "
        "author struct<name:string, info:struct<email:string, tz:int, date:struct<seconds:bigint, nanos:int>>>",
    )


def test_project_and_flatten(spark):
    df = nested(spark)
    got = project_nested(df, {"author_name": "author.name", "secs": "author.info.date.seconds"}).collect()
    assert [tuple(r) for r in got] == [("u1", 1368114069), ("u2", 5)]
    flat = flatten_structs(df)
    assert "author.info.date.seconds" in flat.columns and "author.name" in flat.columns
    only = flatten_structs(df, root="author")
    assert only.columns[:2] == ["repo_name", "commit"] and "info.tz" in only.columns
    arr = spark.createDataFrame([([("a", 1), ("b", 2)],)], "xs array<struct<k:string,v:int>>")
    assert flatten_structs(arr).columns == ["xs"]


def test_shape_explode_and_time(spark):
    df = nested(spark).select("repo_name", "commit", F.struct(F.col("author.name").alias("name"),
                              F.col("author.info.date").alias("date")).alias("author"))
    shaped = shape_commits(df)
    assert shaped.columns == ["repo_names", "commit", "author", "date"]
    rows = explode_commits(shaped).collect()
    assert [(r.repo_name, r.commit) for r in rows] == [("a/x", "c1"), ("b/x", "c1"), ("b/x", "c1")]
    timed = epoch_to_time(shaped, "date").collect()[0]
    assert str(timed.author_day) == "2013-05-09"
    assert filter_time_range(shaped, "date", "2013-05-09", "2013-05-10").count() == 1
    langs = spark.createDataFrame([("r", {"Go": 1, "C": 2}), ("e", {})], "repo_name string, languages map<string,bigint>")
    assert sorted(tuple(r) for r in explode_languages(langs).collect()) == [("r", "C", 2), ("r", "Go", 1)]


def test_unframe(spark):
    df = spark.createDataFrame([(bytearray(b"\x00\x00\x00\x01\x02\x06a/x"),), (bytearray(b"\x07\x01"),)], "value binary")
    got = [(r.magic, r.schema_id, None if r.payload is None else bytes(r.payload)) for r in unframe_messages(df).collect()]
    assert got == [(0, 258, b"\x06a/x"), (7, None, None)]


def test_time_parts_of_extreme_seconds(spark):
    from repolens.functions.time import iso_weekday, utc_date, utc_hour

    df = spark.createDataFrame([(-1,), (0,), (2**31,), (9 * 10**18,)], "s bigint")
    got = [tuple(r) for r in df.select(utc_date("s"), iso_weekday("s"), utc_hour("s")).collect()]
    assert [str(g[0]) for g in got[:3]] == ["1969-12-31", "1970-01-01", "2038-01-19"]
    assert got[0][1:] == (3, 23) and got[1][1:] == (4, 0)
    assert got[3][0] is None


def test_preview_of_empty_table(spark):
    from repolens.plans.requests import preview

    empty = spark.createDataFrame([], "request_id bigint, x string")
    assert preview(empty, ["request_id"]).collect() == []
