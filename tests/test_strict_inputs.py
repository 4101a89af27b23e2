"""Inputs at the edge of what the jobs accept; all records are made up for the test."""

import pytest
from pyspark.sql import functions as F

from repolens.functions.json_rules import parsed
from repolens.functions.json_schema import is_integer
from repolens.plans.ingest import language_message_rows
from repolens.plans.topics import quarantine
from repolens.session import run_dir
from repolens.sources.tables import read_stream_table


@pytest.mark.parametrize("text, ok", [
    ('{"a": 1}', True), (' {"a": 1} ', True), ('{"a": 1} xyz', False), ('{"a": 1}{"b": 2}', False),
    ('{"a": 1}, "mark": 5} {', False), ("[1]", False), ("", False),
])
def test_one_json_object_and_nothing_else(spark, text, ok):
    assert spark.createDataFrame([(text,)], "v string").select(parsed(F.col("v")).isNotNull()).first()[0] is ok


@pytest.mark.parametrize("number, ok", [
    ("1", True), ("1.0", True), ("1e3", True), ("100000000000000000000", True),
    ("1.00000000000000000001", False), ("9007199254740993.5", False), ("1.5", False),
])
def test_integers_are_judged_exactly(spark, number, ok):
    row = spark.createDataFrame([(number,)], "v string").select(is_integer(F.parse_json("v"))).first()
    assert row[0] is ok


def test_language_list_with_a_missing_size_is_quarantined(spark):
    schema = "repo_name string, language array<struct<name:string,bytes:bigint>>"
    rows = spark.createDataFrame([("a/b", [("Go", None), ("Go", 5)]), ("c/d", [("Go", 5)])], schema)
    good, bad = language_message_rows(rows)
    assert [r.repo_name for r in good.collect()] == ["c/d"]
    assert [r.repo_name for r in bad.collect()] == ["a/b"]


def test_healthy_topics_have_no_broken_frames(spark, sf001):
    empty = spark.read.parquet(f"{sf001}/repo_messages.parquet").limit(0)
    assert quarantine({"repos": empty}, run_dir(spark, "letters")).count() == 0


@pytest.mark.parametrize("prefix", ["", "file://"])
def test_a_folder_streams_by_path_and_by_uri(spark, tmp_path, prefix):
    spark.range(30).repartition(3).write.parquet(f"{tmp_path}/numbers.parquet")
    query = (read_stream_table(spark, f"{prefix}{tmp_path}", "numbers").writeStream.trigger(availableNow=True)
             .format("parquet").option("checkpointLocation", f"{tmp_path}/state").start(f"{tmp_path}/out"))
    query.awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/out").count() == 30
