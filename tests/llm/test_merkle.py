from __future__ import annotations

import hashlib
import random

import regex
import xxhash
from pyspark.sql import functions as F

from baize.llm.merkle import edits, fingerprints, likeness as tree_likeness, tree

SCHEMA = "doc_id bigint, text string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaves(text: str) -> set[str]:
    """Runs of words within a line, each up to a word that ends a leaf."""
    space, found = r"[\p{P} \t\n\x0b\f\r]", set()
    for line in regex.findall(r"[^\n]*\n|[^\n]+", text):
        run = ""
        for word in regex.findall(rf"(?:(?!{space}).)+{space}*|{space}+", line, regex.DOTALL):
            run += word
            if xxhash.xxh64_intdigest(word.encode(), 42) % 4 == 0:
                found.add(run)
                run = ""
        found |= {run} - {""}
    return found


def likeness(a: str, b: str) -> float:
    every = leaves(a) | leaves(b)
    return round(len(leaves(a) & leaves(b)) / len(every), 12) if every else 1.0


def check(spark, rows) -> None:
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("edited", F.lit(1)).withColumn("range", F.lit(2))
    got = {r.doc_id: r for r in fingerprints(docs).collect()}
    rows = sorted((i, t or "") for i, t in rows)
    assert sorted(got) == [i for i, _ in rows]
    prints: dict[str, str] = {}
    for k, (i, text) in enumerate(rows):
        after = rows[(k + 1) % len(rows)][1]
        n = len(text) // 4
        edited = text[: len(text) - n] + after[:n]
        r = got[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), digest(edited))
        assert (round(r.near_edited, 12), round(r.near_next, 12)) == (likeness(text, edited), likeness(text, after))
        assert (r.fingerprint == r.edited_fingerprint) == (text == edited)
        assert text != edited or r.edits == []
        for t, mark in ((text, r.fingerprint), (edited, r.edited_fingerprint)):
            assert prints.setdefault(t, mark) == mark
    assert len(set(prints.values())) == len(prints)


def test_every_document_is_edited_with_the_next(spark):
    rng = random.Random(2)
    texts = [None, "", "\n", "\n\n", "a", "ab\n\ncd", "ab\ncd", "abcd", "é漢😀x" * 50, "same\n" * 30, "same\n" * 30]
    texts += ["".join(rng.choice("ab \né") for _ in range(rng.randrange(400))) for _ in range(150)]
    ids = rng.sample(range(-(10**17), 10**17), len(texts) - 40) + list(range(40))
    check(spark, list(zip(ids, texts, strict=True)))


def test_one_document_and_none(spark):
    check(spark, [(5, "alone and its own next")])
    assert fingerprints(spark.createDataFrame([], SCHEMA)).count() == 0


def test_branches_lead_to_the_edited_paragraphs(spark):
    rows = [
        ("a\nb\n\nc\nd\n", "a\nX\n\nc\nd\n", [(0, 1)]),
        ("a\n\nb", "a\n\nb", []),
        ("a\n\nb", "a\n\nb\n\nnew", [(1, 0), (1, 1), (2, 0)]),
        ("a\nb\nc\n\nd\n", "a\nnew\nb\nc\n\nd\n", [(0, 1)]),
        ("a\n\nb\n\nc\n\n", "a\n\nnew\n\nb\n\nc\n\n", [(1, 0)]),
        ("a\nb\nc\n", "a\nc\n", []),
        ("", "a", [(0, 0)]),
    ]
    df = spark.createDataFrame([r[:2] for r in rows], "a string, b string").coalesce(1)
    got = df.select(edits(tree(F.col("a")), tree(F.col("b"))).alias("edits")).collect()
    assert [[(e.section, e.paragraph) for e in r.edits] for r in got] == [r[2] for r in rows]


def test_a_word_put_in_front_leaves_texts_alike(spark):
    text = " ".join(f"word{i}" for i in range(200))
    df = spark.createDataFrame([(text, "new " + text)], "a string, b string")
    assert df.select(tree_likeness(tree(F.col("a")), tree(F.col("b")))).first()[0] > 0.9
