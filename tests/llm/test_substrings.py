from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from baize.llm.substrings import equal_strings, repeated_spans, without_repeats

SCHEMA = "doc_id bigint, text string"


def brute_force(rows, threshold: int) -> dict[int, tuple[bytes, int]]:
    """What is left of each text and the number of cuts, from a table of every string."""
    first: dict[bytes, int] = {}
    for i, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - threshold + 1):
            s = data[at : at + threshold]
            first[s] = min(i, first.get(s, i))
    out = {}
    for i, text in rows:
        data = (text or "").encode()
        cut = bytearray(len(data))
        for at in range(len(data) - threshold + 1):
            if first[data[at : at + threshold]] < i:
                cut[at : at + threshold] = b"\x01" * threshold
        out[i] = (bytes(b for b, c in zip(data, cut, strict=True) if not c), len([x for x in bytes(cut).split(b"\0") if x]))
    return out


def found(df) -> dict[int, tuple[bytes, int]]:
    rows = df.collect()
    out = {r.doc_id: (bytes(r.kept), r.n_spans) for r in rows}
    assert len(out) == len(rows)
    return out


def test_equals_a_table_of_every_string(spark, monkeypatch):
    rng = random.Random(3)

    def prose(n: int) -> str:
        return "".join(rng.choice("abcé ñ") for _ in range(n))

    passages = [prose(n) for n in (20, 21, 22, 40, 300)]
    texts = [None, "", "short", "a" * 500, "a" * 40, "ab" * 200, "xyz " * 90, "xyz " * 91]
    for _ in range(150):
        text = prose(rng.randrange(200))
        for _ in range(rng.randrange(3)):
            text += rng.choice(passages) + prose(rng.randrange(30))
        texts.append(text)
    for text in rng.sample([t for t in texts if t], 30):
        at = rng.randrange(len(text))
        texts += [text, text[:at] + "#" + text[at + 1 :], text[at:] + text[:at]]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-3))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for threshold in (21, 50):
        assert found(without_repeats(docs, threshold)) == brute_force(rows, threshold)


def test_one_passage_in_many_surroundings(spark):
    rng = random.Random(8)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(120))
    rows = [(i, f"{rng.getrandbits(200):x} {passage} {rng.getrandbits(200):x}") for i in range(1000)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    assert found(without_repeats(docs)) == brute_force(rows, 50)


def test_long_texts_in_parts(spark, monkeypatch):
    rng = random.Random(4)
    base = "".join(rng.choice("abcdefgh") for _ in range(5000))
    rows = [(1, base), (2, base[2500:] + "-" + base[:2500]), (3, base[100:170])]
    import baize.llm.substrings as module

    whole = [np.concatenate(c) for c in zip(*module.anchors(np.frombuffer(base.encode(), np.uint8), 50), strict=True)]
    monkeypatch.setattr(module, "_STRETCH", 64)
    parts = [np.concatenate(c) for c in zip(*module.anchors(np.frombuffer(base.encode(), np.uint8), 50), strict=True)]
    assert set(whole[0]) == set(parts[0])
    assert found(without_repeats(spark.createDataFrame(rows, SCHEMA))) == brute_force(rows, 50)


def test_equal_strings_are_those_equal_to_the_depth():
    data = np.frombuffer(b"abcdefghijkXabcdefghijkYabcdefghij", np.uint8)
    starts, groups = np.array([0, 12, 24, 1]), np.zeros(4, np.int64)
    assert (equal_strings(data, starts, groups, 10) >= 0).tolist() == [True, True, True, False]
    assert (equal_strings(data, starts[:2], groups[:2], 12) >= 0).tolist() == [False, False]


def test_empty_table_and_columns_with_clashing_names(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repeated_spans(empty).count() == 0
    assert without_repeats(empty).count() == 0
    docs = spark.createDataFrame([(1, "q" * 60), (2, "q" * 60)], SCHEMA)
    for name in ("spans", "kept", "anchors", "size", "text_key"):
        docs = docs.withColumn(name, F.lit(1))
    assert found(without_repeats(docs)) == {1: (b"q" * 60, 0), 2: (b"", 1)}


def test_cuts_between_characters(spark):
    rows = [(1, "é" * 40 + "xé"), (2, "yé" + "é" * 40)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r.doc_id: bytes(r.kept).decode() for r in without_repeats(docs, 51, characters=True).collect()}
    assert kept == {1: rows[0][1], 2: "y"}
    rows = [(1, "è" + "é" * 30), (2, "\u00a9" + "é" * 30 + "\u0169")]  # share parts of other characters
    kept = {r.doc_id: bytes(r.kept).decode() for r in without_repeats(spark.createDataFrame(rows, SCHEMA), 51, characters=True).collect()}
    assert kept == {1: rows[0][1], 2: "\u00a9\u0169"}
