"""Token sequences in length-delimited binary files with a separate offset index.

A record is::

    length        8 bytes, little-endian, of the payload
    length check  4 bytes, masked CRC-32 of the length bytes
    payload       token ids, little-endian, 2 or 4 bytes each
    payload check 4 bytes, masked CRC-32 of the payload

The mask rotates a checksum by 15 bits and adds a constant, so that a checksum
stored inside checked data does not weaken the check. The offset index is a
Parquet table with one row per record; a trainer shuffles its rows and reads
the records at those offsets.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolens.llm.texts import byte_view, read_documents
from repolens.session import run_dir, ship_package

TOKENIZER = "word_bpe_49k.json"
END_OF_TEXT = 2
HEADER, FOOTER = struct.Struct("<QI"), struct.Struct("<I")
# Bytes of a record besides its payload.
AROUND = HEADER.size + FOOTER.size
INDEX = "doc_id long, file string, position long, offset long, n_tokens long"
# Encoded words that a Python worker keeps between texts.
CACHED_WORDS = 1_000_000


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, FOOTER.pack(masked(length)), payload, FOOTER.pack(masked(payload))))


def unframe(data: bytes, at: int = 0) -> tuple[bytes, int]:
    """The payload of the record at ``at`` and where the next begins; ``ValueError`` if a check fails."""
    length, check = HEADER.unpack_from(data, at)
    if check != masked(data[at : at + 8]):
        raise ValueError(f"record length at byte {at} is damaged")
    at += HEADER.size
    payload = data[at : at + length]
    if len(payload) != length or FOOTER.unpack_from(data, at + length)[0] != masked(payload):
        raise ValueError(f"record payload at byte {at} is damaged")
    return payload, at + length + FOOTER.size


def _folded(text: bytes) -> list[bytes]:
    """Words in lower case, but for those that may hold a control token, which only match as written."""
    if b"<|" in text:
        return [w if b"<|" in w else w.lower() for w in text.split(b" ")]
    return text.lower().split(b" ")


class WordEncoder:
    """Encodes texts word by word with a tokenizer that never joins across white space.

    Each distinct word is encoded once while it stays in the cache.
    """

    _shared: dict[str, WordEncoder] = {}

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.words: dict[bytes, bytes] = {b"": b""}

    @classmethod
    def shared(cls, path: str) -> WordEncoder:
        """One encoder per Python worker, kept from task to task."""
        if path not in cls._shared:
            cls._shared[path] = cls(path)
        return cls._shared[path]

    def _learn(self, words: list[bytes]) -> None:
        for at in range(0, len(words), 1000):
            some = words[at : at + 1000]
            texts = [w.decode() for w in some]
            starts = np.cumsum([0] + [len(t) + 1 for t in texts])
            encoding = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
            ids = np.array(encoding.ids, self.dtype)
            begins = np.array(encoding.offsets, np.int64).reshape(-1, 2)[:, 0]
            cuts = np.searchsorted(begins, starts)
            for i, word in enumerate(some):
                self.words[word] = ids[cuts[i] : cuts[i + 1]].tobytes()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text as little-endian integers."""
        split = [_folded(t.replace(b"\n", b" ")) for t in texts]
        # Looks up the texts' words only; a set difference would walk the whole cache.
        unknown = set(filterfalse(self.words.__contains__, chain.from_iterable(split)))
        if len(self.words) + len(unknown) > CACHED_WORDS:
            self.words = {b"": b""}
            unknown = set().union(*split) - {b""}
        self._learn(list(unknown))
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


def _store(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def _writer(folder: str, tokenizer: str, end: int | None):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(tokenizer)
        tail = b"" if end is None else np.array([end], encoder.dtype).tobytes()
        store, base = _store(folder)
        name = f"part-{TaskContext.get().partitionId():06d}.records"
        # Written aside and renamed, so that a retried or duplicate task leaves one whole file.
        aside = f"{base}/.{name}.{uuid.uuid4().hex}"
        store.create_dir(base, recursive=True)
        at = position = 0
        with store.open_output_stream(aside) as out:
            for batch in batches:
                offsets, counts = [], []
                data, starts = byte_view(batch["text"])
                data = data.tobytes()
                for i in range(0, len(batch), 200):
                    edges = starts[i : i + 201].tolist()
                    for ids in encoder.encode([data[a:b] for a, b in zip(edges, edges[1:])]):
                        record = frame(ids + tail)
                        out.write(record)
                        offsets.append(at)
                        counts.append((len(ids) + len(tail)) // encoder.dtype.itemsize)
                        at += len(record)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].cast(pa.int64()), "file": pa.array([name] * len(batch), pa.string()),
                    "position": pa.array(np.arange(position, position + len(batch))),
                    "offset": pa.array(offsets, pa.int64()), "n_tokens": pa.array(counts, pa.int64())})
                position += len(batch)
        if position:
            store.move(aside, f"{base}/{name}")
        else:
            store.delete_file(aside)
    return write


def write_records(docs: DataFrame, folder: str, tokenizer: str, end: int | None = END_OF_TEXT) -> DataFrame:
    """Encode ``docs`` (``doc_id, text``) into record files under ``folder``; return the offset index.

    Files follow each other in ascending ``doc_id``, as do the records in each.
    Rows with equal ids keep one record each. ``end`` is appended to every
    sequence. The index is stored as ``<folder>/index`` and has ``doc_id, file,
    position`` (in the file), ``offset`` (in bytes), ``n_tokens`` and ``start``,
    the number of ids in all records before.
    """
    spark = docs.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange(
        parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_writer(f"{folder}/data", tokenizer, end), INDEX).write.parquet(f"{folder}/index")
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    # One row per file gives where each begins; inside a file a window adds up.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("file").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return index.withColumn("start", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(
        files, "file").withColumn("start", F.col("start") + F.col("base")).drop("base")


def _reader(folder: str, width: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        name, source = None, None
        for batch in batches:
            payloads = []
            for file, offset, n in zip(*(batch[c].to_pylist() for c in ("file", "offset", "n_tokens"))):
                if file != name:
                    name, source = file, store.open_input_file(f"{base}/{file}")
                source.seek(offset)
                payload, _ = unframe(source.read(n * width + AROUND))
                payloads.append(np.frombuffer(payload, f"<u{width}").astype("<u4").tobytes())
                if len(payloads) == 1000:
                    yield _rows(batch, payloads)
                    batch, payloads = batch.slice(1000), []
            if payloads:
                yield _rows(batch, payloads)
    return read


def _rows(batch: pa.RecordBatch, payloads: list[bytes]) -> pa.RecordBatch:
    batch = batch.slice(0, len(payloads)).select(["doc_id", "start"])
    return pa.record_batch([*batch.columns, pa.array(payloads, pa.binary())], ["doc_id", "start", "ids"])


def read_records(index: DataFrame, folder: str, width: int = 2) -> DataFrame:
    """``doc_id, start, ids`` of the records that ``index`` lists, in any order or subset.

    ``ids`` holds unsigned 32-bit little-endian integers. Both checksums are
    verified. ``width`` is the bytes per id in the files.
    """
    ship_package(index.sparkSession)
    return index.select("doc_id", "start", "file", "offset", "n_tokens").mapInArrow(
        _reader(f"{folder}/data", width), "doc_id long, start long, ids binary")


def tokenize_to_records(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document as a record, read the files back and describe what they hold."""
    folder = run_dir(spark, "token-records")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    index = write_records(read_documents(spark, root), folder, path)
    return read_records(index, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
