"""Record layouts of the three topics and their schema ids.

Every Avro field is required. ``date`` and sizes are carried as 64-bit
integers; values that fit in 32 bits encode to the same Avro bytes as an
``int`` field would.
"""

from __future__ import annotations

from dataclasses import dataclass

# Field kinds understood by the Avro encoder and decoder.
STRING = "string"
LONG = "long"
STRING_ARRAY = "array<string>"
LONG_MAP = "map<long>"

SPARK_TYPES = {
    STRING: "string",
    LONG: "bigint",
    STRING_ARRAY: "array<string>",
    LONG_MAP: "map<string,bigint>",
}


@dataclass(frozen=True)
class Record:
    name: str
    schema_id: int
    fields: tuple[tuple[str, str], ...]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{n}` {SPARK_TYPES[k]}" for n, k in self.fields)

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.fields]


# Schema ids of the published topics: repos 41, languages 42, commits 43.
REPO = Record("repo", 41, (("repo_name", STRING),))
LANGUAGE = Record("language", 42, (("repo_name", STRING), ("languages", LONG_MAP)))
COMMIT = Record(
    "commit",
    43,
    (("repo_names", STRING_ARRAY), ("commit", STRING), ("author", STRING), ("date", LONG)),
)
# Flattened records republished to the *-exploded topics (ids are job parameters).
COMMIT_EXPLODED = Record(
    "commit_exploded",
    44,
    (("repo_name", STRING), ("commit", STRING), ("author", STRING), ("date", LONG)),
)
LANGUAGE_EXPLODED = Record(
    "language_exploded",
    45,
    (("repo_name", STRING), ("language", STRING), ("language_size", LONG)),
)

# Topic name -> record carried on it.
TOPIC_RECORDS = {"repos": REPO, "languages": LANGUAGE, "commits": COMMIT}
# Message tables as a topic reader returns them, by topic.
TOPIC_TABLES = {
    "repos": "repo_messages",
    "languages": "language_messages",
    "commits": "commit_messages",
}

MESSAGE_DDL = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)
JSON_MESSAGE_DDL = "topic string, partition int, offset bigint, timestamp timestamp, value string"

# Names of the five questions; a request's intent must equal one exactly.
QUESTION_NAMES = (
    "commits_in_last_hours",
    "avg_commits_per_language",
    "top_languages",
    "latest_commit",
    "most_active_repo",
)

INT32_MIN = -2147483648
INT32_MAX = 2147483647


def _spark_type(name: str):
    from pyspark.sql import types as T

    return {
        "string": T.StringType(),
        "int": T.IntegerType(),
        "bigint": T.LongType(),
        "timestamp": T.TimestampType(),
        "boolean": T.BooleanType(),
        "double": T.DoubleType(),
        "array<string>": T.ArrayType(T.StringType()),
        "map<string,bigint>": T.MapType(T.StringType(), T.LongType()),
    }[name]


def struct_of(*fields: tuple[str, str]):
    """A nullable StructType from (name, type name) pairs, usable before a
    session exists (unlike parsing a DDL string)."""
    from pyspark.sql import types as T

    return T.StructType([T.StructField(n, _spark_type(t), True) for n, t in fields])
