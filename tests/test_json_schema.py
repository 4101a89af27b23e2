"""JSON Schema documents as column expressions, against a plain-Python reading of the same keywords."""

import json
import logging

import pytest
from pyspark.sql import functions as F

from repolens.functions.json_rules import TOPIC_SCHEMAS, parsed
from repolens.functions.json_schema import check_schema, read_schema, violations
from repolens.plans.json_records import NEXT_SCHEMAS, schema_change_impact, validate, validate_json
from repolens.session import run_dir
from repolens.sources.tables import read_table

KINDS = {"string": str, "boolean": bool, "null": type(None), "array": list, "object": dict}


def number(x) -> bool:
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def accepts(schema, x) -> bool:
    if isinstance(schema, bool):
        return schema
    types = schema.get("type", [])
    types = [types] if isinstance(types, str) else types
    if types and not any(number(x) and (t == "number" or x == int(x)) if t in ("number", "integer") else isinstance(x, KINDS[t]) for t in types):
        return False
    if "minimum" in schema and number(x) and x < schema["minimum"]:
        return False
    if isinstance(x, dict):
        known = schema.get("properties", {})
        return all(n in x for n in schema.get("required", [])) and all(
            accepts(known.get(k, schema.get("additionalProperties", True)), v) for k, v in x.items())
    return not isinstance(x, list) or all(accepts(schema.get("items", True), v) for v in x)


SCHEMAS = [
    *TOPIC_SCHEMAS.values(), *NEXT_SCHEMAS.values(), True, False, {}, {"title": "anything", "default": 1},
    {"required": ["a"], "properties": {"b": {"type": ["integer", "null"], "minimum": 2}}},
    {"properties": {"a": {"type": "object", "required": ["x"], "properties": {"x": {"type": "boolean"}}}}, "additionalProperties": False},
    {"additionalProperties": {"type": "array", "items": {"type": "array", "items": {"type": "number"}}}},
    {"properties": {'q"t': {"type": "string"}, "": {"type": "null"}, "it's a.b": {"minimum": 3}}},
    {"type": "array"}, {"properties": {"a": False}}, {"properties": {"a": {"items": False}}},
]
DOCS = [
    {}, {"a": None}, {"a": 1}, {"a": 1, "b": None}, {"a": 0, "b": 1}, {"a": "", "b": 2.0}, {"a": 1, "b": 2.5}, {"a": {}}, {"a": {"x": True}},
    {"a": {"x": 1}}, {"a": [[1, 2.5], []]}, {"a": [["1"]]}, {"a": []}, {'q"t': 1}, {'q"t': "s", "": None}, {"": 0}, {"it's a.b": 2}, {"it's a.b": 3},
    {"repo_name": "r"}, {"repo_name": None, "watch_count": 1}, {"repo_name": "r", "watch_count": 0}, {"repo_name": "r", "watch_count": -1},
    {"repo_name": "r", "languages": {"Go": 0}}, {"repo_name": "r", "languages": {"Go": 1}}, {"repo_name": "r", "languages": {"Go": None}},
    {"repo_names": ["a"], "commit": "c", "author": "u", "date": 1}, {"repo_names": ["a"], "commit": "c", "date": 1},
    {"repo_names": ["a", None], "commit": "c", "author": None, "date": 1},
]


def test_schemas_equal_plain_python(spark):
    df = spark.createDataFrame([(i, json.dumps(d)) for i, d in enumerate(DOCS)], "i int, value string").withColumn("doc", parsed(F.col("value")))
    rows = df.select("i", *(violations(s, F.col("doc")).alias(f"s{k}") for k, s in enumerate(SCHEMAS))).collect()
    wrong = [(SCHEMAS[k], DOCS[r.i], r[f"s{k}"]) for r in rows for k in range(len(SCHEMAS))
             if (r[f"s{k}"] == []) != accepts(SCHEMAS[k], DOCS[r.i])]
    assert wrong == []


@pytest.mark.parametrize("schema", [{"pattern": "a"}, {"properties": {"a": {"maximum": 1}}}, {"items": {"type": "text"}}, {"items": [{}]}])
def test_unsupported_documents_are_refused(schema):
    with pytest.raises(ValueError):
        check_schema(schema)


def test_text_after_a_record_makes_it_invalid(spark):
    # Made-up records, deliberately malformed.
    values = ['{"repo_name": "a"}', '{"repo_name": "a"}, "x": 2', '{"repo_name": "a"}, 2', '{"repo_name": "a"}]', '{"repo_name": "a"} {}', ""]
    df = spark.createDataFrame([("repos-json", i, v) for i, v in enumerate(values)], "topic string, i int, value string")
    assert [r.valid for r in validate(df).orderBy("i").collect()] == [True] + [False] * 5


def test_a_further_schema_comes_from_a_file(spark):
    path = run_dir(spark, "schema")
    document = {"$id": "tags", "type": "object",
                "required": ["tag"], "properties": {"tag": {"type": "string"}}}
    spark.createDataFrame([(json.dumps(document, indent=1),)], "value string").coalesce(1).write.text(path)
    df = spark.createDataFrame([("tags-json", '{"tag": "v1"}'), ("tags-json", '{"tag": 1}'), ("other", "{}")], "topic string, value string")
    got = [tuple(r) for r in validate(df, {"tags-json": read_schema(spark, path)}).select("valid", "errors").collect()]
    assert got == [(True, []), (False, ["tag: must be a string"]), (False, ["topic: no schema for other"])]


def test_impact_is_the_difference_of_two_validations(spark, sf001, odd, caplog):
    caplog.set_level(logging.INFO)
    for root in (sf001, odd):
        before, after = ({(r.topic, r.partition, r.offset, r.valid) for r in validate_json(spark, root, s).collect()} for s in (None, NEXT_SCHEMAS))
        changes = schema_change_impact(spark, root).collect()
        assert {(r.topic, r.partition, r.offset, r.valid_after) for r in changes} == after - before
        assert {(r.topic, r.partition, r.offset, r.valid_before) for r in changes} == before - after
        assert schema_change_impact(spark, root, TOPIC_SCHEMAS).count() == 0
    assert "records would become invalid" in caplog.text


def test_each_record_is_parsed_once(spark, sf001):
    messages = read_table(spark, sf001, "json_messages")
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in (validate(messages), messages.select(parsed(F.col("value"))))]
    assert plans[0].count("parseJson") == plans[1].count("parseJson") > 0
