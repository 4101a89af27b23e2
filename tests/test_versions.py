"""Reading several schema versions as one table, with messages encoded by hand."""

import pytest

from repolens.functions import avro
from repolens.schemas import COMMIT, REPO


def schema(**fields):
    return {"type": "record", "name": "r", "fields": [
        {"name": n, **(t if isinstance(t, dict) and "default" in t else {"type": t})} for n, t in fields.items()]}


NEWEST = schema(name=["null", "string"], size={"type": "long", "default": -1}, tags={"type": {"type": "array", "items": "string"}, "default": []})
VERSIONS = {1: schema(name="string"), 2: schema(gone="string", size="int", name=["string", "null"])}


def frame(schema_id, payload):
    return bytes([0]) + schema_id.to_bytes(4, "big") + payload


def test_null_in_required_field_is_named(spark):
    good = spark.createDataFrame([("a",)], "repo_name string")
    assert bytes(avro.encode_messages(good, REPO).first().value) == frame(41, b"\x02a")
    bad = spark.createDataFrame([(["a"], "c", None, 1)], "repo_names array<string>, commit string, author string, date bigint")
    with pytest.raises(Exception, match="commit: author"):
        avro.encode_messages(bad, COMMIT).collect()
