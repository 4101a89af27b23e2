"""JSON Schema documents compiled to column expressions.

A schema says what a JSON value must look like. Supported are ``type``, ``required``,
``properties``, ``items``, ``additionalProperties`` and ``minimum``; notes such as ``title``
restrict nothing, and any other keyword is refused, so that no rule is silently ignored.
As the standard says, a keyword only restricts values of its own kind: ``minimum`` numbers,
``required`` objects. An integer is a number without a non-zero fraction.

The compiled checks work on variants and run in the JVM.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

NOTES = {"$schema", "$id", "title", "default", "examples"}
RULES = {"type", "required", "properties", "items", "additionalProperties", "minimum"}
NUMBERS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
# A type's name for one value and for several.
NAMES = {
    "string": ("a string", "strings"), "integer": ("an integer", "integers"), "number": ("a number", "numbers"),
    "boolean": ("true or false", "booleans"), "null": ("null", "nulls"), "array": ("an array", "arrays"),
    "object": ("an object", "objects"),
}


def read_schema(spark: SparkSession, path: str) -> dict:
    """The schema document in a file of any store that Spark reads."""
    return json.loads(spark.read.text(path, wholetext=True).first()[0])


def check_schema(schema: dict | bool, where: str = "schema") -> None:
    """Raise ``ValueError`` for keywords and types that are not supported."""
    if isinstance(schema, bool):
        return
    if not isinstance(schema, dict):
        raise ValueError(f"{where}: must be an object, true or false")
    unknown = sorted(schema.keys() - NOTES - RULES)
    if unknown:
        raise ValueError(f"{where}: unsupported keywords {', '.join(unknown)}")
    strange = [t for t in types_of(schema) if t not in NAMES]
    if strange:
        raise ValueError(f"{where}: unknown types {', '.join(map(str, strange))}")
    for name, inner in schema.get("properties", {}).items():
        check_schema(inner, f"{where}.{name}")
    for keyword in ("items", "additionalProperties"):
        check_schema(schema.get(keyword, True), f"{where}.{keyword}")


def types_of(schema: dict) -> list[str]:
    """The types a schema allows; none if it allows all."""
    named = schema.get("type", [])
    return [named] if isinstance(named, str) else list(named)


def kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def is_number(value: Column) -> Column:
    return kind(value).isin(*NUMBERS) | kind(value).startswith("DECIMAL")


def as_double(value: Column) -> Column:
    return F.try_variant_get(value, "$", "double")


def is_integer(value: Column) -> Column:
    """A number without a fraction, judged by its decimal digits; only numbers beyond
    38 digits or in exponent notation are doubles."""
    d = as_double(value)
    digits = F.try_variant_get(value, "$", "string")
    return is_number(value) & F.when(kind(value).isin("DOUBLE", "FLOAT"), d == F.rint(d)).otherwise(digits.rlike(r"^-?\d+(\.0*)?$"))


def _has_type(value: Column, name: str) -> Column:
    if name == "integer":
        return is_integer(value)
    if name == "number":
        return is_number(value)
    return kind(value).startswith({"null": "VOID"}.get(name, name.upper()))


def _members(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string,variant>")


def field(value: Column, name: str) -> Column:
    """A member of an object; SQL null only where it is missing."""
    if name and '"' not in name:
        return F.try_variant_get(value, f'$["{name}"]', "variant")
    return F.try_element_at(_members(value), F.lit(name))


def _all(conditions: list[Column]) -> Column:
    return reduce(Column.__and__, conditions, F.lit(True))


def conforms(schema: dict | bool, value: Column) -> Column:
    """Whether a variant that is not a SQL null is as the schema says."""
    if isinstance(schema, bool):
        return F.lit(schema)
    rules = []
    if "type" in schema:
        rules.append(reduce(Column.__or__, (_has_type(value, t) for t in types_of(schema)), F.lit(False)))
    if "minimum" in schema:
        rules.append(~is_number(value) | (as_double(value) >= schema["minimum"]))
    inside = [field(value, name).isNotNull() for name in schema.get("required", [])]
    known = schema.get("properties", {})
    inside += [field(value, name).isNull() | conforms(inner, field(value, name)) for name, inner in known.items()]
    others = schema.get("additionalProperties", True)
    if others not in (True, {}):
        inside.append(F.forall(F.map_entries(_members(value)), lambda e: e["key"].isin(*known) | conforms(others, e["value"])))
    if inside:
        rules.append(~_has_type(value, "object") | _all(inside))
    if schema.get("items", True) not in (True, {}):
        elements = F.try_variant_get(value, "$", "array<variant>")
        rules.append(~_has_type(value, "array") | F.forall(elements, lambda x: conforms(schema["items"], x)))
    return F.coalesce(_all(rules), F.lit(False))


def describe(schema: dict | bool, several: bool = False) -> str:
    """What a schema asks for, in words."""
    if isinstance(schema, bool):
        return "anything" if schema else "absent"
    text = " or ".join(NAMES[t][several] for t in types_of(schema)) or "a value"
    if "minimum" in schema:
        text += f" >= {schema['minimum']}"
    inner = schema.get("items", schema.get("additionalProperties", True))
    if isinstance(inner, dict) and types_of(inner):
        text += f" of {describe(inner, True)}"
    if schema.get("required"):
        text += f" with {', '.join(schema['required'])}"
    return text


def violations(schema: dict | bool, document: Column) -> Column:
    """One text for each broken rule of a document; none for a valid one.

    Members of the document are reported one by one, what is inside them as a whole.
    """
    check_schema(schema)
    if isinstance(schema, bool):
        return F.array() if schema else F.array(F.lit("value: nothing is allowed"))
    known, required = schema.get("properties", {}), schema.get("required", [])
    found = []
    for name in dict.fromkeys([*required, *known]):
        member, inner = field(document, name), known.get(name, True)
        # A null is as good as missing, unless the schema allows it.
        wrong = F.when(~conforms(inner, member), F.when((kind(member) == "VOID") & F.lit(name in required), F.lit(
            f"{name}: required field missing or null")).otherwise(F.lit(f"{name}: must be {describe(inner)}")))
        missing = F.lit(f"{name}: required field missing or null") if name in required else F.lit(None).cast("string")
        found.append(F.when(_has_type(document, "object"), F.when(member.isNull(), missing).otherwise(wrong)))
    rest = {k: v for k, v in schema.items() if k not in ("required", "properties")}
    others = rest.pop("additionalProperties", True)
    found.append(F.when(~conforms(rest, document), F.lit(f"value: must be {describe(rest)}")))
    if others not in (True, {}):
        found.append(F.when(~conforms({"properties": dict.fromkeys(known, True), "additionalProperties": others}, document),
                            F.lit(f"value: other fields must be {describe(others)}")))
    return F.array_compact(F.array(*found))
