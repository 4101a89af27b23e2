"""Decoder of Avro binary records, run inside Spark tasks on Arrow batches.

It handles the four field kinds of this project's records (string, long,
array of string, map of long), including multi-block collections with
negative block counts, and rejects truncated input, bytes left over,
negative lengths, over-long varints and strings that are not UTF-8.
"""

from __future__ import annotations

from typing import Callable, Iterator

import pyarrow as pa

from repolens.schemas import LONG, LONG_MAP, STRING, STRING_ARRAY, Record


class DecodeError(ValueError):
    pass


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    if pos < len(buf):
        b = buf[pos]
        if b < 0x80:  # one-byte varint: lengths, counts and small values
            return (b >> 1) ^ -(b & 1), pos + 1
    shift = 0
    acc = 0
    end = len(buf)
    for _ in range(10):
        if pos >= end:
            raise DecodeError("ran out of bytes in a varint")
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if not b & 0x80:
            value = (acc >> 1) ^ -(acc & 1)
            if value < -(1 << 63) or value >= (1 << 63):
                raise DecodeError("varint beyond 64 bits")
            return value, pos
        shift += 7
    raise DecodeError("varint longer than 10 bytes")


def _read_string(buf: bytes, pos: int) -> tuple[str, int]:
    n, pos = _read_long(buf, pos)
    if n < 0:
        raise DecodeError("negative string length")
    end = pos + n
    if end > len(buf):
        raise DecodeError("ran out of bytes in a string")
    try:
        return buf[pos:end].decode("utf-8"), end
    except UnicodeDecodeError as exc:
        raise DecodeError("string is not UTF-8") from exc


def _read_blocks(buf: bytes, pos: int, item: Callable[[bytes, int], tuple[object, int]]):
    items = []
    while True:
        count, pos = _read_long(buf, pos)
        if count == 0:
            return items, pos
        if count < 0:
            count = -count
            _, pos = _read_long(buf, pos)  # block size in bytes, not needed
        for _ in range(count):
            value, pos = item(buf, pos)
            items.append(value)


def _map_entry(buf: bytes, pos: int):
    key, pos = _read_string(buf, pos)
    value, pos = _read_long(buf, pos)
    return (key, value), pos


def _read_field(kind: str, buf: bytes, pos: int):
    if kind == STRING:
        return _read_string(buf, pos)
    if kind == LONG:
        return _read_long(buf, pos)
    if kind == STRING_ARRAY:
        return _read_blocks(buf, pos, _read_string)
    if kind == LONG_MAP:
        entries, pos = _read_blocks(buf, pos, _map_entry)
        # A repeated key keeps its later value.
        return list(dict(entries).items()), pos
    raise ValueError(kind)


def decode_record(record: Record, payload: bytes) -> tuple:
    """Decode exactly one record from ``payload`` or raise DecodeError."""
    pos = 0
    values = []
    for _, kind in record.fields:
        value, pos = _read_field(kind, payload, pos)
        values.append(value)
    if pos != len(payload):
        raise DecodeError("bytes left over after the record")
    return tuple(values)


_ARROW_TYPES = {
    STRING: pa.string(),
    LONG: pa.int64(),
    STRING_ARRAY: pa.list_(pa.string()),
    LONG_MAP: pa.map_(pa.string(), pa.int64()),
}


def batch_decoder(record: Record, value_col: str, keep_value: bool = True) -> Callable:
    """A ``mapInArrow`` function that decodes the payload of valid headers.

    Rows whose ``error`` is already set pass through with null fields; rows
    whose payload fails to decode get ``error = 'undecodable'`` and a detail.
    Without ``keep_value`` the raw value is not sent back.
    """
    names = [n for n, _ in record.fields]
    kinds = [k for _, k in record.fields]
    arrow_types = [_ARROW_TYPES[k] for k in kinds]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(value_col).to_pylist()
            errors = batch.column("error").to_pylist()
            details = [None] * len(values)
            columns = [[None] * len(values) for _ in names]
            for i, raw in enumerate(values):
                if errors[i] is not None:
                    continue
                try:
                    decoded = decode_record(record, raw[5:])
                except DecodeError as exc:
                    errors[i] = "undecodable"
                    details[i] = str(exc)
                    continue
                for j, v in enumerate(decoded):
                    columns[j][i] = v
            out = dict(zip(batch.schema.names, batch.columns))
            if not keep_value:
                del out[value_col]
            out |= {"error": pa.array(errors, pa.string()), "error_detail": pa.array(details, pa.string())}
            out |= {n: pa.array(c, t) for n, c, t in zip(names, columns, arrow_types)}
            yield pa.RecordBatch.from_arrays(list(out.values()), names=list(out))

    return decode
