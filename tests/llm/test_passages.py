"""Repeated passages: near-equal paragraphs against a comparison of all pairs. Texts are made up for the test."""

import random

import pytest

from repolens.llm import passages

rng = random.Random(5)
VOCABULARY = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(3000)]


def paragraph(n: int) -> list[str]:
    return rng.choices(VOCABULARY, k=n)


def removed(spark, texts: dict[int, str]) -> dict[int, set[int]]:
    """Positions of the removed words of each document."""
    found: dict[int, set[int]] = {}
    for r in passages.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect():
        found.setdefault(r.doc_id, set()).update(range(r.start, r.stop))
    return found


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_near_paragraphs_equal_a_comparison_of_all(spark):
    kept = [paragraph(60) for _ in range(100)]
    texts = {i: " ".join(p) for i, p in enumerate(kept)}
    expected = 0
    for i, p in enumerate(kept):
        copy = list(p)
        # Further edits put every third copy below the threshold.
        for at in (rng.randrange(60),) if i % 3 else (10, 25, 40):
            copy[at] = "changed"
        a, b = shingles(p), shingles(copy)
        expected += 60 if len(a & b) >= 0.8 * len(a | b) else 0
        texts[1000 + i] = f"{' '.join(paragraph(30))}\n{' '.join(copy)}\n{' '.join(paragraph(30))}"
    found = removed(spark, texts)
    assert not found.keys() & set(range(100))
    near = sum(len(found.get(1000 + i, set()) & set(range(30, 90))) for i in range(100) if i % 3)
    assert near >= 0.98 * expected
    # Neighbouring paragraphs are new text and stay.
    assert all(words <= set(range(30, 90)) for words in found.values())


def test_chain_of_variants_is_one_group(spark):
    base = paragraph(80)
    texts = {}
    for i in range(8):
        base = list(base)
        base[i * 10] = f"new{i}"
        texts[i] = " ".join(base)
    assert {i: len(w) for i, w in removed(spark, texts).items()} == {i: 80 for i in range(1, 8)}


def test_short_lines_are_found(spark):
    verse = "\n".join(" ".join(paragraph(3)) for _ in range(12))
    found = removed(spark, {1: verse, 2: f"{' '.join(paragraph(20))}\n{verse}", 3: "one two\nthree"})
    assert found == {2: set(range(20, 56))}


@pytest.mark.parametrize("text", ["", " \n ", "a b c", "a b c d\n" * 3])
def test_texts_with_little_in_them_stay(spark, text):
    assert removed(spark, {1: text, 2: text}) == {}


def test_long_text(spark):
    words = paragraph(200_000)
    found = removed(spark, {1: " ".join(words), 2: " ".join(["first", *words])})
    assert len(found[2]) >= 200_000 and 1 not in found
