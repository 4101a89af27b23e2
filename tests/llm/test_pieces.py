"""SentencePiece merge rounds against the sentencepiece library, on made-up text."""

import hashlib
import random

import pytest
import sentencepiece

from repolens.llm import pieces

rng = random.Random(6)
TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "▁", "▁▁ a", "\x00x", "aaaaaaaaaaaaaaaaaaaaaaa", "你好世界" * 30, "naïve \U0001f600 café " * 3,
    " " * 700 + "x", " " * 5000, "ab" * 1000, "a" * 3000, "\n\n\t  x　y ﬁ①", "<s> </s> <unk> <0x41>", "=-" * 500 + "=" * 900 + "-" * 70,
]
TEXTS += ["".join(rng.choices(" ▁aeinrst\n-=.你ß\U0001f600é", k=rng.randint(1, 60))) for _ in range(2000)]
TEXTS += ["".join(rng.choice([" ", "a", "e", "=", "in", "ing", "-"]) * rng.randint(1, 40) for _ in range(12)) for _ in range(500)]
LONG = " ".join("".join(rng.choices("etaoins", k=rng.randint(1, 9))) for _ in range(400_000))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=pieces.model_file())


def test_ids_and_text_equal_the_library(library):
    own = pieces.PieceEncoder(pieces.model_file())
    texts = [t or "" for t in TEXTS] + [LONG]
    ids, decoded = [[] for _ in texts], [""] * len(texts)
    parts = 0
    for row, part in own.encode(texts):
        decoded[row] += own.decode(part, not ids[row])
        ids[row] += part
        parts += row == len(texts) - 1
    assert parts > 1
    wanted = library.encode(texts)
    assert ids == wanted
    assert decoded == [library.decode(x) for x in wanted]


def test_any_ids_decode_like_the_library(library):
    own = pieces.PieceEncoder(pieces.model_file())
    for _ in range(5000):
        ids = [rng.randrange(own.size if rng.random() < 0.5 else 260) for _ in range(rng.randint(0, 6))]
        assert own.decode(ids) == library.decode(ids)


def test_documents(spark, library):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS[:60] + TEXTS[:60])], "doc_id int, text string, ids int")
    encoded = {r.doc_id: r for r in pieces.encode_documents(docs, pieces.model_file()).collect()}
    digests = {r.doc_id: r for r in pieces.digest_documents(docs, pieces.model_file()).collect()}
    for i, text in enumerate(TEXTS[:60] + TEXTS[:60]):
        ids = library.encode(text or "")
        assert (encoded[i].n_tokens, encoded[i].ids, encoded[i].decoded) == (len(ids), ids, library.decode(ids))
        assert digests[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert pieces.digest_documents(docs.limit(0), pieces.model_file()).collect() == []
