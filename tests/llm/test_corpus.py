"""Corpus operators against brute force over small made-up texts, odd rows included.

Credentials in these texts are invented for the test.
"""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from repolens.llm import (
    bpe, decontaminate, language, line_dedup, merkle, passages, records, secrets, similarity_join, suffixes)
from repolens.session import run_dir

rng = random.Random(7)
VOCABULARY = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(400)]


def words(n: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=n))


PASSAGE = words(60)
LONG = words(3000)
ROWS = [
    (1, words(120)), (2, LONG), (3, LONG), (4, LONG.replace(" ", "  ", 1)), (5, None), (6, ""), (7, " \n \n"),
    (8, f"{words(40)} {PASSAGE} {words(40)}"), (9, f"{words(90)} {PASSAGE} {words(9)}"), (10, "zz"), (11, "zz"),
    (12, "that " * 200), (13, "你好世界" * 80), (14, "naïve \U0001f600 café " * 30),
    (15, 'password = "abcdefgh12" token=short ' + "0123456789abcdef" * 3), (16, LONG + " " + words(20)),
]
TEXTS = {i: t or "" for i, t in ROWS}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "src", 0) for i, t in ROWS], "doc_id long, text string, lang string, source string, n_chars long")


@pytest.fixture(scope="module")
def texts(docs):
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def test_records_round_trip(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], records.TOKENIZER)
    plain = Tokenizer.from_file(path)
    folder = run_dir(docs.sparkSession, "records")
    index = records.write_records(docs, folder, path)
    start = 0
    for row in records.read_records(index, folder).orderBy("doc_id").collect():
        ids = [*plain.encode(TEXTS[row.doc_id], add_special_tokens=False).ids, records.END_OF_TEXT]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_control_tokens_in_texts_as_in_the_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], records.TOKENIZER)
    plain, own = Tokenizer.from_file(path), records.WordEncoder(path)
    texts = ["a <|ENDOFTEXT|> b", "a <|endoftext|> b", "A<|endoftext|>B <|StartOfText|>", "<| X |> <|endoftext|", "plain Text"]
    for text, ids in zip(texts, own.encode([t.encode() for t in texts])):
        assert np.frombuffer(ids, own.dtype).tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_damaged_record_is_found():
    data = bytearray(records.frame(b"payload"))
    assert records.unframe(bytes(data)) == (b"payload", len(data))
    for at in (0, 9, 14, len(data) - 1):
        broken = data.copy()
        broken[at] ^= 1
        with pytest.raises(ValueError):
            records.unframe(bytes(broken))


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("crowd", [suffixes.CROWD, 1])
def test_repeated_bytes(texts, keep_first, crowd):
    found = {r.doc_id: suffixes.merged([s.asDict() for s in r.spans])
             for r in suffixes.repeated_spans(texts, 200, keep_first, crowd).collect()}
    data = {i: t.encode() for i, t in TEXTS.items()}
    count = Counter(b[k : k + 200] for b in data.values() for k in range(len(b) - 199))
    seen = set()
    for i, b in sorted(data.items()):
        spans = []
        for k in range(len(b) - 199):
            window = b[k : k + 200]
            if window in seen if keep_first else count[window] > 1:
                spans.append({"start": k, "stop": k + 200})
            seen.add(window)
        assert found[i] == suffixes.merged(spans), i


def test_language_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("length(text) > 200")
    fitted = language.fit_text_model(docs.where("doc_id % 2 = 0"))
    held = docs.where("doc_id % 2 = 1").withColumn("declared", F.lit(None).cast("string"))
    evidence = language.document_evidence(held).withColumn("declared", F.lit(None).cast("string"))
    right = language.identify(evidence, fitted).join(held, "doc_id").agg(F.avg((F.col("language") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97


def test_rare_language_has_a_model(spark):
    rows = [(i, "en", "the cat and the dog") for i in range(3000)] + [(3000, "el", "η γάτα και ο σκύλος")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    assert language.fit_text_model(docs, rows=20).languages == ["el", "en", language.UNKNOWN]


def test_markup_and_address_decide_short_texts(spark):
    fitted = language.TextModel.fit([("fr", "le la les des une " * 50), ("de", "der die das und ein " * 50)])
    pages = [(i, f"http://a{i % 3}.example.fr/{i}", '<html lang="fr"><p>le la des une les</p>') for i in range(60)]
    pages += [(99, "http://a1.example.fr/x", '<html lang="fr"><script>das</script><p>ok</p>'), (100, None, None)]
    evidence = language.page_evidence(spark.createDataFrame(pages, "page_id long, url string, html string"))
    found = {r.doc_id: r.language for r in language.identify(evidence, fitted).collect()}
    assert found[99] == "fr" and len(found) == 62


def test_every_page_is_identified(spark, sf001):
    found = language.identify_pages(spark, sf001)
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    assert found.count() == pages.count() and found.join(pages, "page_id", "left_anti").isEmpty()


def test_texts_without_letters_are_in_no_language(spark):
    fitted = language.TextModel.fit([("fr", "le la les des une " * 50), ("de", "der die das und ein " * 50)])
    rows = [(i, "12 + 34   = 46") for i in range(200)] + [(200 + i, "le la des une les") for i in range(5)] + [(300, None), (301, "le")]
    evidence = spark.createDataFrame(rows, "doc_id long, text string").select(
        "*", F.lit("host").alias("host"), F.lit(None).alias("suffix"), F.lit(None).alias("declared"))
    found = {r.doc_id: r.language for r in language.identify(evidence, fitted).collect()}
    assert {found[i] for i in range(200)} == {language.UNKNOWN}
    # The numbers on the host do not count as German, so what is too short to tell follows its French texts.
    assert {found[i] for i in found if i >= 200} == {"fr"}


def test_similar_components(docs):
    sets = {}
    for i, t in TEXTS.items():
        w = re.findall("[^\x20\x09-\x0D]+", t.lower())
        sets[i] = {tuple(w[k : k + 3]) for k in range(len(w) - 2)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 90 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.similar_components(docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}


def test_secret_ledger_scans_only_what_is_new(docs):
    first = secrets.scan_unseen(docs).cache()
    assert first.count() == len(set(TEXTS.values()))
    assert secrets.scan_unseen(docs, first).count() == 0
    assert secrets.scan_unseen(docs, first, rules_version=2).count() == first.count()
    found = {r.doc_id: [(s.rule, s.start, s.stop) for s in r.spans] for r in secrets.findings_by_path(docs, first).collect()}
    assert found[15] == [(0, 0, 22), (2, 36, 84)] and not any(v for k, v in found.items() if k != 15)


def test_tree_encoding_equals_whole_encoding():
    plain = bpe.TreeEncoder(bpe.rank_file())
    for chunk in (1, 3, 50):
        tree = bpe.TreeEncoder(bpe.rank_file(), chunk)
        for text in [t[:3000] for t in TEXTS.values()] + ["a  \n\n b's  ", "x" * 99, " " * 40, "  a  b"]:
            ids = plain.encoding.encode_ordinary(text)
            assert tree.encode(text) == ids and tree.decode(ids) == text.encode()


def test_benchmark_matches_in_one_or_many_passes(docs, spark):
    items = [("a", PASSAGE), ("b", " ".join(PASSAGE.split()[5:20])), ("c", "zz"), ("d", None), (None, words(30)), ("a", PASSAGE)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for size in (decontaminate.BLOCK_BYTES, 200):
        found = {r.doc_id: r for r in decontaminate.find_matches(docs, benchmark, block_bytes=size).withColumn(
            "n_hit", decontaminate.covered(F.col("spans"))).collect()}
        assert {i: (r.n_hit, r["items"]) for i, r in found.items() if r.n_hit} == {
            8: (60, ["a", "b"]), 9: (60, ["a", "b"]), 10: (1, ["c"]), 11: (1, ["c"])}
    assert decontaminate.remove_contaminated(docs, benchmark).columns == docs.columns


def test_near_equal_lines(spark):
    line = words(40)
    near = line.rsplit(" ", 1)[0] + " other"
    rows = [(1, f"{line}\n\nshort"), (2, f"{near}\nshort\n{words(30)}"), (3, line), (4, None), (5, ""), (6, f"{line}\n{line}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    gone = line_dedup.repeated_lines(docs)
    assert {(r.doc_id, r.line_no) for r in gone.collect()} == {(2, 0), (2, 1), (3, 0), (6, 0), (6, 1)}
    left = {r.doc_id: r.text for r in line_dedup.drop_lines(docs, gone).collect()}
    assert left.keys() == {1, 2, 4, 5} and left[1] == rows[0][1] and left[2] == rows[1][1].split("\n")[2]


def test_exact_repeats_of_short_lines(spark):
    rows = [(1, "Sign in\n\n今天天气很好。"), (2, "今天天气很好。\n\n\nSign in"), (3, "Sign on\n \nSign on")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    gone = line_dedup.repeated_lines(docs)
    assert {(r.doc_id, r.line_no) for r in gone.collect()} == {(2, 0), (2, 3), (3, 2)}
    assert {r.doc_id for r in line_dedup.drop_lines(docs, gone).collect()} == {1, 3}


@pytest.mark.parametrize("crowd", [line_dedup.CROWD, 50])
def test_near_lines_meet_in_a_shared_bucket(spark, monkeypatch, crowd):
    monkeypatch.setattr(line_dedup, "CROWD", crowd)
    monkeypatch.setattr(line_dedup, "BLOCK", 7)
    # All lines have the same signature, though only the two of each couple are alike.
    couples = [words(80) for _ in range(20)]
    rows = [(2 * i + k, line + end) for i, line in enumerate(couples) for k, end in enumerate(("", " more"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    signed = line_dedup.signatures(line_dedup.lines_of(docs)).select(
        "id", "first", "last", "weight", *(F.lit(0).alias(f"m{i}") for i in range(line_dedup.BANDS * line_dedup.ROWS)))
    place = {r["id"]: r["first"] for r in signed.select("id", "first").collect()}
    groups = {}
    for r in line_dedup.near_groups(docs, signed).collect():
        groups.setdefault(r.root, []).append(place[r.id])
    assert sorted(map(sorted, groups.values())) == [[2 * i, 2 * i + 1] for i in range(20)]


def test_fingerprints_tell_equality_and_place_of_edits(spark):
    rows = [(1, "a b c d e\nsecond line\n\nthird part"), (2, "a b c d e\nsecond line!\n\nthird part"), (3, ""), (4, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("t", merkle.tree(F.col("text")))
    roots = {r.doc_id: r.root for r in df.select("doc_id", merkle.root_of(F.col("t")).alias("root")).collect()}
    assert roots[3] == roots[4] and len(set(roots.values())) == 3
    pair = df.where("doc_id = 1").select(F.col("t").alias("a")).crossJoin(df.where("doc_id = 2").select(F.col("t").alias("b")))
    assert [tuple(x) for x in pair.select(merkle.changed_paragraphs(F.col("a"), F.col("b")).alias("c")).first().c] == [(0, 1)]


def test_next_document_wraps_around(texts):
    ids = sorted(TEXTS)
    for blocks in (1, 5):
        got = {r.doc_id: r.next_doc_id for r in merkle.with_next(texts, ["doc_id"], blocks).collect()}
        assert got == dict(zip(ids, ids[1:] + ids[:1]))


def test_pasted_passage_is_found_inside_other_text(texts):
    found = {r.doc_id: r for r in passages.repeated_passages(texts).collect()}
    assert found[9].first_doc == 8 and 90 <= found[9].start and found[9].stop <= 150
    assert {3, 4, 16} <= found.keys() and not found.keys() & {1, 2, 5, 6, 7, 8, 10, 11}


@pytest.mark.parametrize("job", [
    similarity_join.similar_components, line_dedup.repeated_lines, passages.repeated_passages, suffixes.remove_repeats])
def test_empty_table(texts, job):
    assert job(texts.limit(0)).count() == 0


def test_word_hashes_ignore_case_and_respect_rows():
    from repolens.llm.texts import Words, byte_view, separators

    found = Words(*byte_view(pa.array(["Ab c", "", "ab", "c"])), separators("space"))
    assert found.first.tolist() == [0, 2, 2, 3, 4]
    assert found.hash[0] == found.hash[2] and found.hash[1] == found.hash[3] != found.hash[0]
