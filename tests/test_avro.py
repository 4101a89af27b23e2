import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from repolens.functions.avro import encode_message, record_payload
from repolens.functions.avro_decode import DecodeError, decode_record
from repolens.functions.frames import decode_frames
from repolens.schemas import COMMIT, LANGUAGE, REPO

# Payloads from the Apache Avro Java library (framing not included).
GOLDEN = [
    (REPO, ("a/x",), "06612f78"),
    (LANGUAGE, ("a/x", [("Shell", 528), ("Go", 60704)]), "06612f78040a5368656c6ca00804476fc0b40700"),
    (LANGUAGE, ("e/w", []), "06652f7700"),
    (LANGUAGE, ("b/x", [("Go", 3000000000)]), "06622f780204476f80f882ad1600"),
    (LANGUAGE, ("b/x", [("Go", 1099511627776)]), "06622f780204476f80808080804000"),
    (COMMIT, (["a/x", "b/x"], "c1", "u1", 1368114069), "0406612f7806622f7800046331047531aa8ede980a"),
]


@pytest.mark.parametrize("record,values,hexed", GOLDEN)
def test_golden_decode(record, values, hexed):
    assert decode_record(record, bytes.fromhex(hexed)) == values


def test_golden_encode(spark):
    for record, values, hexed in GOLDEN:
        row = list(values)
        if record is LANGUAGE:
            df = spark.createDataFrame([(row[0], row[1])], "repo_name string, l array<struct<k:string,v:bigint>>")
            df = df.select("repo_name", F.map_from_entries("l").alias("languages"))
        else:
            df = spark.createDataFrame([tuple(row)], record.ddl)
        got = df.select(F.hex(record_payload(record)).alias("h")).collect()[0].h.lower()
        assert got == hexed


def test_multi_block_and_negative_counts():
    # Array of 3 strings in two blocks, the second with a negative count and a byte size.
    payload = bytes([0x02, 0x02, ord("a"), 0x03, 0x08]) + bytes([0x02, ord("b"), 0x02, ord("c"), 0x00])
    # repo_names block1: count 1 ("a"); block2: count -2 (zigzag 3), size 4 (zigzag 8), "b", "c"; end.
    rest = bytes([0x02, ord("h"), 0x02, ord("u"), 0x0A])
    assert decode_record(COMMIT, payload + rest) == (["a", "b", "c"], "h", "u", 5)


# Deliberately corrupted payloads, made up for the test.
@pytest.mark.parametrize("payload,why", [
    (bytes.fromhex("06612f"), "ran out"),
    (bytes.fromhex("06612f7800"), "left over"),
    (bytes.fromhex("05612f"), "negative"),
    (bytes.fromhex("04ffff"), "UTF-8"),
    (bytes.fromhex("ffffffffffffffffffffff01"), "varint"),
])
def test_broken_payloads(payload, why):
    with pytest.raises(DecodeError, match=why):
        decode_record(REPO, payload)


texts = st.text(max_size=30)
longs = st.integers(min_value=-(1 << 63), max_value=(1 << 63) - 1)
commits = st.tuples(st.lists(texts, max_size=5), texts, texts, longs)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(commits, min_size=1, max_size=40))
def test_commit_round_trip(spark, rows):
    df = spark.createDataFrame(rows, COMMIT.ddl).withColumn("value", encode_message(COMMIT))
    back = decode_frames(df.select(F.monotonically_increasing_id().alias("i"), "value"), COMMIT)
    got = sorted((tuple(r.repo_names), r.commit, r.author, r.date) for r in back.collect())
    assert got == sorted((tuple(a), b, c, d) for a, b, c, d in rows)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(texts, st.dictionaries(texts, longs, max_size=6)), min_size=1, max_size=40))
def test_language_round_trip(spark, rows):
    df = spark.createDataFrame(rows, LANGUAGE.ddl).withColumn("value", encode_message(LANGUAGE))
    back = decode_frames(df.select("value"), LANGUAGE)
    got = sorted((r.repo_name, tuple(sorted(r.languages.items()))) for r in back.collect())
    assert got == sorted((a, tuple(sorted(b.items()))) for a, b in rows)


def test_decode_messages_modes(spark):
    from repolens.functions.avro import encode_messages
    from repolens.functions.frames import decode_messages

    good = encode_messages(spark.createDataFrame([("a/x",)], REPO.ddl), REPO).select("value")
    # A deliberately broken frame, made up for the test.
    bad = spark.createDataFrame([(bytearray(b"\x00\x00\x00\x00\x29\x09"),)], "value binary")
    assert [r.repo_name for r in decode_messages(good, REPO).collect()] == ["a/x"]
    both = good.union(bad)
    assert decode_messages(both, REPO, mode="PERMISSIVE").where("error is not null").count() == 1
    with pytest.raises(Exception, match="broken frame"):
        decode_messages(both, REPO).collect()
