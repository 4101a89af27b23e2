"""Checks and decoding of framed Avro messages.

A frame is valid when it has at least 5 bytes, byte 0 is 0, bytes 1-4 hold
the topic's schema id (big-endian), and the rest decodes to exactly one
record. The header checks are Spark expressions; the payload is decoded by
a small Arrow-batched helper, because Avro's variable-length encoding needs
a sequential reader that Spark SQL does not offer without the spark-avro
module.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repolens.functions import avro_decode
from repolens.schemas import Record

TOO_SHORT = "too_short"
BAD_MAGIC = "bad_magic"
UNKNOWN_SCHEMA = "unknown_schema"
UNDECODABLE = "undecodable"


def schema_id_of(value: Column) -> Column:
    """The big-endian id in bytes 1-4, null for a value under 5 bytes."""
    return F.when(
        F.length(value) >= 5, F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint")
    )


def header_error(value: Column, schema_id: Column | int) -> Column:
    """First failing header check, or null when the header is fine."""
    expected = F.lit(schema_id) if isinstance(schema_id, int) else schema_id
    return (
        F.when(F.length(value) < 5, F.lit(TOO_SHORT))
        .when(F.substring(value, 1, 1) != F.unhex(F.lit("00")), F.lit(BAD_MAGIC))
        .when(schema_id_of(value) != expected.cast("bigint"), F.lit(UNKNOWN_SCHEMA))
    )


def payload_of(value: Column) -> Column:
    return F.substring(value, 6, F.length(value) - 5)


def decode_frames(df: DataFrame, record: Record, *, value_col: str = "value",
                  schema_id: int | None = None, keep_value: bool = True) -> DataFrame:
    """Add ``schema_id``, ``error``, ``error_detail`` and the record's fields.

    ``error`` is null for a valid frame and otherwise the first failing check:
    too_short, bad_magic, unknown_schema or undecodable. The record fields are
    null for an invalid frame. Works on batch and streaming DataFrames.
    """
    from repolens.session import ship_package

    ship_package(df.sparkSession)
    sid = record.schema_id if schema_id is None else schema_id
    value = F.col(value_col)
    staged = df.withColumn("schema_id", schema_id_of(value)).withColumn(
        "error", header_error(value, sid)
    )
    kept = [f for f in staged.schema.fields if keep_value or f.name != value_col]
    out_fields = kept + [
        T.StructField("error_detail", T.StringType(), True)
    ] + [T.StructField(n, T.DataType.fromDDL(t), True)
         for n, t in _field_types(record)]
    out_schema = T.StructType(out_fields)
    return staged.mapInArrow(avro_decode.batch_decoder(record, value_col, keep_value), out_schema)


def _field_types(record: Record):
    from repolens.schemas import SPARK_TYPES

    return [(n, SPARK_TYPES[k]) for n, k in record.fields]


def valid_records(df: DataFrame, record: Record, **kw) -> DataFrame:
    """Only the valid frames, with their decoded fields."""
    return decode_frames(df, record, **kw).where(F.col("error").isNull())


def unframe_messages(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Split each frame into ``magic`` (byte 0), ``schema_id`` (bytes 1-4,
    big-endian; null under 5 bytes) and ``payload`` (the rest)."""
    value = F.col(value_col)
    return df.select(
        "*",
        F.when(F.length(value) >= 1, F.conv(F.hex(F.substring(value, 1, 1)), 16, 10).cast("int")).alias("magic"),
        schema_id_of(value).alias("schema_id"),
        F.when(F.length(value) >= 5, payload_of(value)).alias("payload"),
    )


def decode_messages(df: DataFrame, record: Record, mode: str = "FAILFAST", value_col: str = "value",
                    schema_id: int | None = None) -> DataFrame:
    """Decode a column of framed messages into the record's typed columns.

    ``FAILFAST`` fails the job at the first broken frame, naming its reason;
    ``PERMISSIVE`` keeps every row, with ``error`` set and null fields for
    broken ones.
    """
    decoded = decode_frames(df, record, value_col=value_col, schema_id=schema_id)
    if mode == "PERMISSIVE":
        return decoded
    if mode != "FAILFAST":
        raise ValueError(f"unknown mode {mode}")
    fail = F.raise_error(F.concat(F.lit("broken frame: "), F.col("error"), F.lit(" "),
                                  F.coalesce(F.col("error_detail"), F.lit(""))))
    # The filter keeps every valid row and raises on the first broken one.
    return decoded.where(F.col("error").isNull() | fail.isNull()).drop("error", "error_detail")
