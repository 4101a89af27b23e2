"""Avro binary encoding as Spark column expressions.

Messages are framed as byte 0x00, a 4-byte big-endian schema id, then one
Avro binary record. Encoding is pure Spark SQL (shifts, hex and binary
concatenation), so publishing stays inside the JVM and whole-stage codegen.

Avro rules used here: ``long`` is a zig-zag varint; ``string`` is its UTF-8
byte length as a long, then the bytes; an array or map is written as one
block (item count, items) followed by a 0 count, and an empty one as a
single 0 byte.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from repolens.schemas import LONG, LONG_MAP, STRING, STRING_ARRAY, Record

_ZERO_BYTE = "00"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def varint_hex(value) -> Column:
    """Hex digits of the zig-zag varint of a 64-bit integer column."""
    v = _col(value).cast("bigint")
    z = F.shiftleft(v, 1).bitwiseXOR(F.shiftright(v, 63))
    parts = []
    for i in range(10):
        rest = F.shiftrightunsigned(z, 7 * i) if i else z
        low = rest.bitwiseAND(F.lit(127))
        if i < 9:
            more = F.shiftrightunsigned(z, 7 * (i + 1)) != 0
            byte = F.when(more, low.bitwiseOR(F.lit(128))).otherwise(low)
        else:
            byte = low
        digits = F.lpad(F.hex(byte), 2, "0")
        if i == 0:
            parts.append(digits)
        else:
            parts.append(F.when(rest != 0, digits).otherwise(F.lit("")))
    return F.concat(*parts)


def string_hex(value) -> Column:
    s = _col(value)
    return F.concat(varint_hex(F.octet_length(s)), F.hex(F.encode(s, "UTF-8")))


def string_array_hex(value) -> Column:
    a = _col(value)
    items = F.array_join(F.transform(a, string_hex), "")
    return F.when(F.size(a) == 0, F.lit(_ZERO_BYTE)).otherwise(
        F.concat(varint_hex(F.size(a)), items, F.lit(_ZERO_BYTE))
    )


def long_map_hex(value) -> Column:
    m = _col(value)
    entries = F.array_join(
        F.transform(
            F.map_entries(m),
            lambda e: F.concat(string_hex(e["key"]), varint_hex(e["value"])),
        ),
        "",
    )
    return F.when(F.size(m) == 0, F.lit(_ZERO_BYTE)).otherwise(
        F.concat(varint_hex(F.size(m)), entries, F.lit(_ZERO_BYTE))
    )


_FIELD_HEX = {
    STRING: string_hex,
    LONG: varint_hex,
    STRING_ARRAY: string_array_hex,
    LONG_MAP: long_map_hex,
}


def record_payload(record: Record, columns: dict[str, Column] | None = None) -> Column:
    """Avro binary record of ``record`` from same-named (or given) columns."""
    columns = columns or {}
    parts = [_FIELD_HEX[kind](columns.get(name, F.col(name))) for name, kind in record.fields]
    return F.unhex(F.concat(*parts))


def frame_header(schema_id: int) -> Column:
    return F.unhex(F.lit("00" + format(schema_id, "08x")))


def encode_message(record: Record, schema_id: int | None = None, columns=None) -> Column:
    """Framed message bytes for every row: header, then the Avro record."""
    sid = record.schema_id if schema_id is None else schema_id
    return F.concat(frame_header(sid), record_payload(record, columns))


def null_fields(record: Record, columns: dict[str, Column] | None = None) -> Column:
    """Names of required fields (and array items or map values) that are null.

    Avro has no null in these records, so such a row cannot be encoded; the
    array lets publishers quarantine it with an error that names the field.
    """
    columns = columns or {}
    checks = []
    for name, kind in record.fields:
        c = columns.get(name, F.col(name))
        checks.append(F.when(c.isNull(), F.lit(name)))
        if kind == STRING_ARRAY:
            checks.append(F.when(F.exists(c, lambda x: x.isNull()), F.lit(f"{name}[]")))
        if kind == LONG_MAP:
            checks.append(
                F.when(F.exists(F.map_values(c), lambda x: x.isNull()), F.lit(f"{name}{{}}"))
            )
    return F.array_compact(F.array(*checks))


def encode_messages(df, record: Record, schema_id: int | None = None, out_col: str = "value"):
    """Add ``out_col`` with every row encoded as a framed message of ``record``.

    A null in a required field fails the job with an error that names the field.
    """
    missing = F.array_join(null_fields(record), ", ")
    message = F.when(missing == "", encode_message(record, schema_id)).otherwise(
        F.raise_error(F.concat(F.lit(f"null in required field of {record.name}: "), missing)))
    return df.withColumn(out_col, message)
