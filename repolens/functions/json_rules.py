"""Record rules of the three JSON topics.

Each topic has a JSON Schema document; ``json_schema`` compiles it to column
expressions. A record (white space around it allowed) must be one JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from repolens.functions.json_schema import kind, violations

TOPIC_SCHEMAS = {
    "commits-json": {
        "type": "object",
        "required": ["repo_names", "commit", "author", "date"],
        "properties": {
            "repo_names": {"type": "array", "items": {"type": "string"}},
            "commit": {"type": "string"},
            "author": {"type": "string"},
            "date": {"type": "integer", "minimum": 0},
        },
    },
    "languages-json": {
        "type": "object",
        "required": ["repo_name", "languages"],
        "properties": {
            "repo_name": {"type": "string"},
            "languages": {"type": "object", "additionalProperties": {"type": "integer", "minimum": 0}},
        },
    },
    "repos-json": {"type": "object", "required": ["repo_name"], "properties": {"repo_name": {"type": "string"}}},
}


def parsed(value: Column) -> Column:
    """The document as a variant, null unless it is one JSON object."""
    # The parser ignores what follows the first value. In an array that ends with a hash of
    # the text, anything that follows breaks the array or moves the hash from its place.
    mark = F.xxhash64(value)
    whole = F.try_parse_json(F.concat(F.lit("["), F.trim(value), F.lit(","), mark.cast("string"), F.lit("]")))
    doc = F.try_variant_get(whole, "$[0]", "variant")
    return F.when((F.try_variant_get(whole, "$[1]", "long") == mark) & kind(doc).startswith("OBJECT"), doc)


def json_errors(doc: Column, topic: Column | str, schemas: dict[str, dict] | None = None) -> Column:
    """Array of rule violations of a ``parsed`` record under its topic's schema; empty when valid.

    Give ``doc`` as a column of its own, so that the text is parsed once and not for every rule.
    """
    topic = F.lit(topic) if isinstance(topic, str) else topic
    errors = F.when(doc.isNull(), F.array(F.lit("value: not a single JSON object")))
    for name, schema in (TOPIC_SCHEMAS if schemas is None else schemas).items():
        errors = errors.when(topic == name, violations(schema, doc))
    return errors.otherwise(F.array(F.concat(F.lit("topic: no schema for "), F.coalesce(topic, F.lit("null")))))


def typed_commit(doc: Column) -> list[Column]:
    """The commit record's fields from a valid ``parsed`` document, typed."""
    return [
        F.try_variant_get(doc, "$.repo_names", "array<string>").alias("repo_names"),
        F.try_variant_get(doc, "$.commit", "string").alias("commit"),
        F.try_variant_get(doc, "$.author", "string").alias("author"),
        F.try_variant_get(doc, "$.date", "decimal(38,0)").try_cast("bigint").alias("date"),
    ]
