"""SentencePiece BPE encoding and decoding by vectorised merge rounds.

A batch of new words becomes one flat array of symbols. Each round finds the
lowest pair rank of every word, merges the places that have it from left to
right in all words at once, and closes the gaps, until no pair can merge. Words
are cut further where no piece holds both neighbouring characters, as no merge
ever crosses such a place.

Merging all places of a word at once equals merging one after the other, unless
the new piece can form a pair that ranks no later than itself. For those pieces
only the leftmost place merges in a round; a word that is long as well (thousands
of spaces in a row) is finished with a queue instead.

Defined results: a null or empty text has no ids; texts of any length are encoded
in parts cut between words; characters outside the vocabulary become byte pieces.
Rows are independent, so repeated rows give repeated results.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from repolens.llm.texts import small_batches, texts_of
from repolens.session import ship_package
from repolens.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
UNKNOWN = " ⁇ "
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
NONE = np.iinfo(np.int32).max
# Characters that are encoded in one go, words that are remembered, and the length from which a queue takes over.
PART, REMEMBERED, LONG = 1 << 20, 1 << 19, 256

# Every byte that starts no valid character is one replacement character.
codecs.register_error("each_byte", lambda e: ("�", e.start + 1))


class PieceEncoder:
    """Encodes and decodes by the pieces and scores of a BPE model without text normalisation."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = size = model.vocab_size()
        names = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
        self.ids = {name: i for i, name in enumerate(names) if not special[i]}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.surface = [name.replace(SPACE, " ").encode() for name in names]
        for i in range(size):
            if special[i]:
                self.surface[i] = UNKNOWN.encode() if model.is_unknown(i) else b""
        for b, i in enumerate(self.byte_ids):
            self.surface[i] = bytes([b])
        # Equal scores share a rank, and the leftmost of them merges first.
        scores = np.array([model.get_score(i) for i in range(size)])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        self._index_pairs()
        self.control = {i for i in range(size) if model.is_control(i)}
        self.spaced = {i for name, i in self.ids.items() if name.startswith(SPACE)}
        self.known: dict[str, tuple[int, ...]] = {}

    def _index_pairs(self) -> None:
        """Tables of mergeable pairs, of ranks that merge one at a time, and of neighbouring characters."""
        pairs, self.single = {}, np.zeros(self.size + 1, bool)
        characters = {name: i for name, i in self.ids.items() if len(name) == 1}
        neighbours = set()
        for name, whole in self.ids.items():
            neighbours.update(zip(name, name[1:]))
            for at in range(1, len(name)):
                left, right = self.ids.get(name[:at]), self.ids.get(name[at:])
                if left is None or right is None:
                    continue
                pairs[left * self.size + right] = whole
                for part in (left, right):
                    self.single[self.rank[part]] |= self.rank[whole] <= self.rank[part]
        self.pairs = pairs
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_pieces = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        # A character outside the vocabulary stands for itself, above all piece ids.
        self.symbol = np.arange(0x110000, dtype=np.int64) + self.size
        for name, i in characters.items():
            self.symbol[ord(name)] = i
        inside = sorted(set(chain.from_iterable(neighbours)))
        self.column = np.zeros(0x110000, np.int16)
        self.column[[ord(c) for c in inside]] = np.arange(1, len(inside) + 1)
        self.together = np.zeros((len(inside) + 1, len(inside) + 1), bool)
        for a, b in neighbours:
            self.together[self.column[ord(a)], self.column[ord(b)]] = True

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece each pair merges into, and its rank (``NONE`` where there is no such piece)."""
        keys = np.where((left < self.size) & (right < self.size), left * self.size + right, -1)
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        piece = self.pair_pieces[at]
        return piece, np.where(self.pair_keys[at] == keys, self.rank[piece], NONE)

    def merge(self, words: list[str]) -> list[tuple[int, ...]]:
        """Piece ids of each word, by merge rounds over all of them."""
        text = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(w) for w in words])
        column = self.column[text]
        first = np.ones(len(text), bool)
        first[1:] = ~self.together[column[:-1], column[1:]]
        first[ends[:-1]] = True
        symbol, place = self.symbol[text], np.arange(len(text))
        done = np.full(len(text), -1, np.int64)
        piece, rank = np.zeros(len(text), np.int64), np.full(len(text), NONE, np.int32)
        stale = np.flatnonzero(~first[1:])
        while len(symbol):
            piece[stale], rank[stale] = self._look_up(symbol[stale], symbol[stale + 1])
            starts = np.flatnonzero(first)
            sizes = np.diff(starts, append=len(symbol))
            lowest = np.minimum.reduceat(rank, starts)
            single = self.single[np.minimum(lowest, self.size)] & (lowest < NONE)
            for s in np.flatnonzero(single & (sizes > LONG)).tolist():
                a, b = starts[s], starts[s] + sizes[s]
                at, left = self._queue(symbol[a:b].tolist())
                done[place[a:b][at]] = left
                lowest[s] = NONE
                place[a:b] = -1
            open_ = np.repeat(lowest < NONE, sizes)
            closed = ~open_ & (place >= 0)
            done[place[closed]] = symbol[closed]
            # Of places next to each other every second one merges, from the left.
            hit = np.flatnonzero(open_ & (rank == np.repeat(lowest, sizes)))
            if not len(hit):
                break
            run = np.ones(len(hit), bool)
            run[1:] = np.diff(hit) > 1
            begin = hit[run][np.cumsum(run) - 1]
            owner = np.searchsorted(starts, hit, "right") - 1
            leader = np.ones(len(hit), bool)
            leader[1:] = owner[1:] != owner[:-1]
            hit = hit[((hit - begin) % 2 == 0) & (leader | ~single[owner])]
            symbol[hit] = piece[hit]
            keep = open_.copy()
            keep[hit + 1] = False
            # Pairs on both sides of a new piece are looked up again.
            changed = np.zeros(len(symbol), bool)
            changed[hit] = True
            symbol, place, first, piece, rank, changed = (
                x[keep] for x in (symbol, place, first, piece, rank, changed))
            last = np.ones(len(symbol), bool)
            last[:-1] = first[1:]
            rank[last] = NONE
            changed[:-1] |= changed[1:]
            stale = np.flatnonzero(changed & ~last)
        kept = done >= 0
        counts = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], ends])].tolist()
        flat = tuple(done[kept].tolist())
        out = [flat[a:b] for a, b in zip(counts[:-1], counts[1:])]
        if done.max(initial=0) >= self.size:
            out = [x if max(x) < self.size else self._with_bytes(x) for x in out]
        return out

    def _with_bytes(self, symbols: tuple[int, ...]) -> tuple[int, ...]:
        ids = []
        for s in symbols:
            ids += [s] if s < self.size else map(self.byte_ids.__getitem__, chr(s - self.size).encode())
        return tuple(ids)

    def _queue(self, symbols: list[int]) -> tuple[list[int], list[int]]:
        """The places and ids that are left of one long word, merged pair by pair."""
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = []

        def offer(a: int) -> None:
            b = after[a] if a >= 0 else n
            if b < n and symbols[a] < self.size and symbols[b] < self.size:
                piece = self.pairs.get(symbols[a] * self.size + symbols[b])
                if piece is not None:
                    heapq.heappush(queue, (int(self.rank[piece]), a, symbols[a], symbols[b], piece))

        for a in range(n):
            offer(a)
        while queue:
            _, a, left, right, piece = heapq.heappop(queue)
            b = after[a]
            if symbols[a] != left or b >= n or symbols[b] != right:
                continue
            symbols[a], symbols[b] = piece, -1
            after[a] = after[b]
            if after[b] < n:
                before[after[b]] = a
            offer(a)
            offer(before[a])
        at = [i for i in range(n) if symbols[i] >= 0]
        return at, [symbols[i] for i in at]

    def split(self, text: str) -> Iterator[list[str]]:
        """The words of ``text`` in lists of about ``PART`` characters."""
        text = SPACE + text.replace(" ", SPACE)
        at = 0
        while at < len(text):
            end = text.find(SPACE, at + PART)
            while end > 0 and text[end - 1] == SPACE:
                end = text.find(SPACE, end + 1)
            end = end if end > 0 else len(text)
            yield WORD.findall(text, at, end)
            at = end

    def encode(self, texts: list[str]) -> Iterator[tuple[int, list[int]]]:
        """``(row, ids)`` in order; a long text comes in several parts, an empty one in none."""
        waiting, held = [], 0
        for row, text in enumerate(texts):
            for words in self.split(text) if text else ():
                waiting.append((row, words))
                held += len(words)
                if held > PART // 4:
                    yield from self._encode_words(waiting)
                    waiting, held = [], 0
        yield from self._encode_words(waiting)

    def _encode_words(self, lists: list[tuple[int, list[str]]]) -> Iterator[tuple[int, list[int]]]:
        # Words that were met before are not merged again.
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set(chain.from_iterable(words for _, words in lists)).difference(self.known))
        if new:
            self.known.update(zip(new, self.merge(new)))
        for row, words in lists:
            yield row, list(chain.from_iterable(map(self.known.__getitem__, words)))
        for word in new:
            if len(word) > LONG:
                del self.known[word]

    def decode(self, ids: list[int], begins: bool = True) -> str:
        """The text of ``ids``; where it begins a text, without the space that encoding puts in front."""
        # Bytes on both sides of a control id never form a character.
        runs = [ids] if self.control.isdisjoint(ids) else [list(run) for _, run in groupby(ids, self.control.__contains__)]
        text = "".join(b"".join(map(self.surface.__getitem__, run)).decode("utf-8", "each_byte") for run in runs)
        return text[1:] if begins and next((i for i in ids if self.surface[i]), None) in self.spaced else text


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def _rows(path: str, digest: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(path)
        names = [str(i) for i in range(model.size)]
        for batch in small_batches(batches, "text"):
            n = len(batch)
            counts = [0] * n
            if digest:
                ids_hash, text_hash = ([hashlib.sha256() for _ in range(n)] for _ in range(2))
            else:
                all_ids, all_text = [[] for _ in range(n)], [""] * n
            for row, ids in model.encode(batch["text"].to_pylist()):
                text = model.decode(ids, counts[row] == 0)
                if digest:
                    ids_hash[row].update((("," if counts[row] else "") + ",".join(map(names.__getitem__, ids))).encode())
                    text_hash[row].update(text.encode())
                else:
                    all_ids[row] += ids
                    all_text[row] += text
                counts[row] += len(ids)
            out = {"doc_id": batch["doc_id"], "n_tokens": pa.array(counts, pa.int64())}
            if digest:
                out |= {"ids_sha256": [h.hexdigest() for h in ids_hash], "decoded_sha256": [h.hexdigest() for h in text_hash]}
            else:
                out |= {"ids": pa.array(all_ids, pa.list_(pa.int32())), "decoded": pa.array(all_text, pa.string())}
            yield pa.record_batch(out)
    return run


def _encoded(docs: DataFrame, model: str, digest: bool, columns: str) -> DataFrame:
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts_of(docs).mapInArrow(_rows(model, digest), f"doc_id {kind}, n_tokens long, {columns}")


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded`` for every row of ``docs``.

    ``model`` is a SentencePiece BPE model file that every executor can open.
    """
    return _encoded(docs, model, False, "ids array<int>, decoded string")


def digest_documents(docs: DataFrame, model: str) -> DataFrame:
    """As :func:`encode_documents`, with SHA-256 digests in place of ids and decoded text."""
    return _encoded(docs, model, True, "ids_sha256 string, decoded_sha256 string")


def model_file(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL)


def round_trip_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document, with digests of both."""
    return digest_documents(read_table(spark, root, "documents"), model_file())
