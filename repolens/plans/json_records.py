"""Validation of JSON topic records against each topic's JSON Schema document."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.functions.json_rules import TOPIC_SCHEMAS, json_errors, parsed
from repolens.session import run_dir, use_utc
from repolens.sources.tables import read_table

log = logging.getLogger(__name__)

# One change in each topic: the author becomes optional, languages have at least one byte, watchers are counted.
COMMITS, LANGUAGES, REPOS = (TOPIC_SCHEMAS[topic] for topic in ("commits-json", "languages-json", "repos-json"))
NEXT_SCHEMAS = {
    "commits-json": COMMITS | {"required": ["repo_names", "commit", "date"]},
    "languages-json": LANGUAGES | {"properties": LANGUAGES["properties"] | {
        "languages": {"type": "object", "additionalProperties": {"type": "integer", "minimum": 1}}}},
    "repos-json": REPOS | {"required": ["repo_name", "watch_count"], "properties": REPOS["properties"] | {
        "watch_count": {"type": "integer", "minimum": 0}}},
}


def validate(messages: DataFrame, schemas: dict[str, dict] | None = None) -> DataFrame:
    """Adds ``valid`` and ``errors`` (one text per broken rule)."""
    doc = "_doc"
    errors = json_errors(F.col(doc), F.col("topic"), schemas)
    return messages.withColumn(doc, parsed(F.col("value"))).withColumn("errors", errors).withColumn(
        "valid", F.size("errors") == 0).drop(doc)


def validate_json(spark: SparkSession, root: str, schemas: dict[str, dict] | None = None) -> DataFrame:
    """Mark every JSON topic record valid or invalid, with the reasons.

    ``schemas`` maps topics to JSON Schema documents; without it the topics' own ones apply.
    """
    use_utc(spark)
    out = validate(read_table(spark, root, "json_messages"), schemas)
    return out.select("topic", "partition", "offset", "valid", "errors")


def changed_validity(messages: DataFrame, before: dict[str, dict], after: dict[str, dict]) -> DataFrame:
    """``topic, partition, offset, valid_before, valid_after`` of the messages that one set of schemas accepts and the other refuses.

    Topics that ``after`` leaves out keep their schema.
    """
    docs = messages.select("topic", "partition", "offset", parsed(F.col("value")).alias("doc"))
    was, will = (F.size(json_errors(F.col("doc"), F.col("topic"), s)) == 0 for s in (before, before | after))
    judged = docs.select("topic", "partition", "offset", was.alias("valid_before"), will.alias("valid_after"))
    return judged.where("valid_before != valid_after")


def schema_change_impact(spark: SparkSession, root: str, schemas: dict[str, dict] | None = None) -> DataFrame:
    """Stored records that would stop or start being valid if ``schemas`` replaced the present documents.

    The number of changes per topic goes to the log.
    """
    path = run_dir(spark, "schema-change")
    after = NEXT_SCHEMAS if schemas is None else schemas
    changed_validity(read_table(spark, root, "json_messages"), TOPIC_SCHEMAS, after).write.parquet(path)
    changes = spark.read.parquet(path)
    for row in changes.groupBy("topic").agg(F.count_if("valid_before").alias("refused"), F.count_if("valid_after").alias("accepted")).collect():
        log.info("%s: %d records would become invalid, %d valid", row["topic"], row["refused"], row["accepted"])
    return changes
