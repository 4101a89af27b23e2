"""Byte-level BPE encoding and decoding as a tree reduction over text chunks.

A text is halved until chunks are short. Each chunk becomes a node: token ids
of the part that no neighbour can change, with the open text left and right of
it. Two neighbours join by encoding the open text between them, and the result
is a node again. The join is associative, so chunks may be combined in any
grouping and give the ids of the whole text.

Text may be cut wherever white space follows a character that is no white
space: the split pattern never matches across such a place and never looks back
over it. Open text therefore reaches from a node's edge to the nearest such
place, and grows with each join while there is none.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from repolens.llm.texts import read_documents
from repolens.session import ship_package

RANKS = "byte_bpe_multi_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 14
_CUT = re.compile(r"(?<=[^\s])(?=[ \n])")
# Searched from the end, character by character, without a scan of the whole chunk.
_BLANK = " \n"


@dataclass
class Node:
    """``head`` and ``tail`` are open text; without a cut in it, all text is ``head`` and ``ids`` is None."""

    head: str
    ids: list[int] | None = None
    tail: str = ""


def last_cut(text: str) -> int:
    """The last place where ``text`` may be cut, or -1."""
    at = len(text)
    while True:
        at = max(text.rfind(_BLANK[0], 1, at), text.rfind(_BLANK[1], 1, at))
        if at < 1 or not text[at - 1].isspace():
            return at if at > 0 else -1


class TreeEncoder:
    def __init__(self, path: str, chunk: int = CHUNK):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.plain = self.encoding.encode_ordinary
        self.chunk = chunk

    def leaf(self, text: str) -> Node:
        first = _CUT.search(text)
        if first is None:
            return Node(text)
        a, b = first.start(), last_cut(text)
        return Node(text[:a], self.plain(text[a:b]), text[b:])

    def join(self, left: Node, right: Node) -> Node:
        if left.ids is None and right.ids is None:
            return self.leaf(left.head + right.head)
        if left.ids is None:
            opened = self.leaf(left.head + right.head)
            if opened.ids is None:
                return Node(opened.head, right.ids, right.tail)
            return Node(opened.head, opened.ids + self.plain(opened.tail) + right.ids, right.tail)
        if right.ids is None:
            opened = self.leaf(left.tail + right.head)
            if opened.ids is None:
                return Node(left.head, left.ids, opened.head)
            return Node(left.head, left.ids + self.plain(opened.head) + opened.ids, opened.tail)
        left.ids += self.plain(left.tail + right.head)
        left.ids += right.ids
        return Node(left.head, left.ids, right.tail)

    def reduce(self, text: str) -> Node:
        if len(text) <= self.chunk:
            return self.leaf(text)
        half = len(text) // 2
        return self.join(self.reduce(text[:half]), self.reduce(text[half:]))

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.chunk:
            return self.plain(text)  # a tree of one leaf has no open edges
        node = self.reduce(text)
        return self.plain(node.head) + (node.ids or []) + self.plain(node.tail)

    def decode(self, ids: list[int]) -> bytes:
        """Bytes of ``ids``, concatenated up the same kind of tree."""
        if len(ids) <= self.chunk:
            return self.encoding.decode_bytes(ids)
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@lru_cache(maxsize=2)
def encoder(path: str) -> TreeEncoder:
    return TreeEncoder(path)


@lru_cache(maxsize=1)
def _decimal(n: int) -> list[str]:
    return [str(i) for i in range(n)]


def _rows(path: str, digest: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = encoder(path)
        names = _decimal(tree.encoding.n_vocab)
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                ids = [tree.encode(t or "") for t in batch["text"].to_pylist()]
                texts = [tree.decode(x) for x in ids]
                out = {"doc_id": batch["doc_id"], "n_tokens": pa.array(map(len, ids), pa.int64())}
                if digest:
                    out["ids_sha256"] = [hashlib.sha256(",".join(map(names.__getitem__, x)).encode()).hexdigest() for x in ids]
                    out["decoded_sha256"] = [hashlib.sha256(t).hexdigest() for t in texts]
                else:
                    out |= {"ids": pa.array(ids, pa.list_(pa.int32())), "decoded": pa.array(texts, pa.binary())}
                yield pa.record_batch(out)
    return run


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded`` for every row of ``docs``; a null text has no ids.

    ``ranks`` is a file of merge ranks that every executor can open.
    """
    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        _rows(ranks, False), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids array<int>, decoded binary")


def digest_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """As :func:`encode_documents`, with SHA-256 digests in place of ids and decoded bytes."""
    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        _rows(ranks, True), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def rank_file(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)


def round_trip_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document, with digests of both."""
    return digest_documents(read_documents(spark, root), rank_file())
