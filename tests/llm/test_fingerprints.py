"""Fingerprints of whole tables against plain Python, and how likeness answers to small edits.

All texts are made up for the test.
"""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from repolens.llm import merkle
from repolens.session import run_dir

rng = random.Random(11)
WORDS = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(900)]


def fingerprints(spark, rows):
    root = run_dir(spark, "fingerprints")
    spark.createDataFrame(rows, "text string, doc_id long, `a.b` string").write.parquet(f"{root}/documents.parquet")
    return {r.doc_id: r for r in merkle.fingerprint_documents(spark, root).collect()}


def test_query_equals_plain_python(spark):
    texts = {3: " ".join(rng.choices(WORDS, k=300)), 5: None, 8: "", 9: "\n\n \n", 12: "naïve \U0001f600 café\n" * 40,
             20: "你好世界" * 90, 21: "nul\x00 inside", 30: "line of text\n" * 20_000, 31: "same", 40: "same"}
    got = fingerprints(spark, [(t, i, "x") for i, t in texts.items()])
    ids = sorted(texts)
    assert sorted(got) == ids
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, following = texts[i] or "", texts[after] or ""
        tail = len(text) // 4
        edited = text[: len(text) - tail] + following[:tail]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (got[i].fingerprint == got[i].edited_fingerprint) == (text == edited) == (got[i].changed == [])
        assert 0 <= got[i].near_next <= 1 and 0 <= got[i].near_edited <= 1
    assert got[31].fingerprint == got[40].fingerprint and got[5].fingerprint == got[8].fingerprint
    assert got[31].near_next == 1


def test_empty_table(spark):
    assert fingerprints(spark, []) == {}


@pytest.mark.parametrize("words, glue", [(WORDS, " "), ([chr(0x4E00 + i) for i in range(900)], "")])
def test_one_inserted_word_keeps_most_of_the_likeness(spark, words, glue):
    plain = rng.choices(words, k=200)
    rows = [(glue.join(plain), glue.join([words[0], *plain]), glue.join(rng.choices(words, k=200)))]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    a, b, c = (merkle.phrases_of(merkle.tree(F.col(name))) for name in "abc")
    near, far = df.select(merkle.likeness(a, b), merkle.likeness(a, c)).first()
    assert near > 0.9 and far < 0.1 * near + 0.15
