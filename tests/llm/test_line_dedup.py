"""Fuzzy line dedup against a comparison of all lines, on made-up text."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from repolens.llm import line_dedup

rng = random.Random(8)
WORDS = ["".join(rng.choices("abcdefghijklm", k=rng.randint(2, 8))) for _ in range(900)]
SHINGLE = re.compile(r"(?s)(?<![a-z])(?=(.{1,12}))")


def variant(line: str, changes: int) -> str:
    parts = line.split(" ")
    for _ in range(changes):
        parts[rng.randrange(len(parts))] = rng.choice(WORDS)
    return " ".join(parts)


def corpus() -> dict[int, str | None]:
    texts, number = {0: None, 1: "", 2: " \n\t\n"}, 3
    for _ in range(60):
        line = " ".join(rng.choices(WORDS, k=rng.randint(8, 60)))
        for _ in range(rng.randint(1, 6)):
            texts[number] = "\n".join([" ".join(rng.choices(WORDS, k=9)), variant(line, rng.randint(0, 3)), "Read more"])
            number += 1
    return texts


def expected(texts: dict[int, str | None]) -> dict[int, int]:
    """Lines left in each document: one of each group of equal or near lines, in its first document."""
    first = {}
    for i, text in sorted(texts.items()):
        for line in (text or "").lower().split("\n"):
            if line.strip():
                first.setdefault(line, i)
    lines = list(first)
    sets = {x: set(SHINGLE.findall(x)) if len(x.strip()) >= line_dedup.MIN_CHARS else set() for x in lines}
    group = {x: x for x in lines}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for i, a in enumerate(lines):
        for b in lines[:i]:
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                group[root(a)] = root(b)
    kept = {}
    for x in lines:
        kept[root(x)] = min(kept.get(root(x), 1 << 30), first[x])
    left = dict.fromkeys(texts, 0)
    for i in kept.values():
        left[i] += 1
    return left


def test_equals_comparison_of_all_lines(spark):
    texts = corpus()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    gone = {}
    for r in line_dedup.repeated_lines(docs).collect():
        gone.setdefault(r.doc_id, set()).add(r.line_no)
    found = {i: sum(bool(x.strip()) and n not in gone.get(i, ()) for n, x in enumerate((t or "").split("\n"))) for i, t in texts.items()}
    assert found == expected(texts)


def test_removal_takes_time_in_proportion(spark):
    def seconds(n: int) -> float:
        docs = spark.createDataFrame([(1, "\n".join(f"line {i}" for i in range(n)), "x")], "doc_id long, text string, _gone string")
        gone = spark.range(0, n, 2).select(F.lit(1).cast("long").alias("doc_id"), F.col("id").cast("int").alias("line_no"))
        start = time.time()
        text = line_dedup.drop_lines(docs, gone).first().text
        assert text.split("\n") == [f"line {i}" for i in range(1, n, 2)]
        return time.time() - start

    seconds(1000)
    assert seconds(100_000) < 20


def test_columns_with_odd_names_stay(spark):
    docs = spark.createDataFrame([(1, "a\nb", 5, 6), (2, "a", 7, 8)], "doc_id long, text string, `x.y` int, _gone int")
    left = line_dedup.drop_lines(docs, line_dedup.repeated_lines(docs))
    assert left.columns == docs.columns and [tuple(r) for r in left.collect()] == [(1, "a\nb", 5, 6)]


def test_long_documents_look_lines_up_by_join(spark, monkeypatch):
    texts = corpus()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    plain = sorted(line_dedup.repeated_lines(docs).select("doc_id", "line_no").collect())
    monkeypatch.setattr(line_dedup, "SEARCHED", 0)
    assert sorted(line_dedup.repeated_lines(docs).select("doc_id", "line_no").collect()) == plain


def test_no_table_that_grows_with_the_lines_is_sent_to_every_executor(spark):
    # Made-up lines: near copies, exact copies and others.
    text = "the quick brown fox jumps over the lazy dog near the river bank"
    docs = spark.createDataFrame([(i, f"{text} {i % 7}\n{text}\nline {i}") for i in range(40)], "doc_id long, text string")
    plan = line_dedup.repeated_lines(docs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_comparison_computes_nothing_twice(spark):
    rows = spark.createDataFrame([(1, 7, 2, True), (1, 8, 5, True), (1, 9, 9, False), (2, 7, 2, True), (3, 8, 5, False), (3, 9, 9, False)],
                                 "key long, id long, weight long, open boolean")
    seated = line_dedup._seated(rows)
    # The hub of a bucket is found without sorting all lines.
    assert "SortAggregate" not in seated._jdf.queryExecution().executedPlan().toString()
    assert {(r.key, r.id, r.hub) for r in seated.collect()} == {(1, 7, 8), (1, 8, 8), (1, 9, 8)}
    sets = spark.createDataFrame([(1, 3, i, i, [*range(9), i], True) for i in (20, 21, 22)], "key long, n long, id long, root long, set array<int>, open boolean")
    links = line_dedup._compare_all(sets, 0.8)
    assert {tuple(r) for r in links.collect()} == {(20, 21), (20, 22), (21, 22)}
    # Bitmaps are not computed a second time to look for nulls.
    assert not any("Filter" in x and "isnotnull(aggregate(" in x for x in links._jdf.queryExecution().optimizedPlan().toString().split("\n"))


def test_documents_are_cut_once_to_list_repeats(spark):
    # Made-up lines: repeats in the same document, in others, in both, and lines that begin with other than ASCII.
    texts = ["a b\nÄ c\n \na B\nown\nown", "ä C\nx", None, "own\n　z\n~\nx\nx", "~\n　Z\n  "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    repeated = line_dedup.repeated_lines(docs)
    assert {(r.doc_id, r.line_no) for r in repeated.collect()} == {(0, 3), (0, 5), (1, 0), (3, 0), (3, 3), (3, 4), (4, 0), (4, 1)}
    assert repeated._jdf.queryExecution().optimizedPlan().toString().count("Generate posexplode") == 1
