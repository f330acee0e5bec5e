from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from baize.llm.sentences import without_repeated_sentences

SCHEMA = "doc_id bigint, text string"


def brute_force(rows, run: int) -> dict[int, tuple]:
    pattern = re.compile(r"[^ \t\n\x0b\x0c\r](?:[^\n]*?[^ \t\n\x0b\x0c\r])??(?:(?<=[.!?])(?=[ \t\n\x0b\x0c\r]|\Z)|(?=[ \t\x0b\x0c\r]*(?:\n|\Z)))")
    seen, out = set(), {}
    for i, text in sorted(rows):
        spans = [m.span() for m in pattern.finditer(text or "")]
        gone = set()
        for k in range(len(spans) - run + 1):
            key = tuple(text[a:b] for a, b in spans[k : k + run])
            if key in seen:
                gone |= set(range(k, k + run))
            seen.add(key)
        kept = text
        if gone:
            edges = [a for a, _ in spans] + [len(text)]
            kept = text[: edges[0]] + "".join(text[edges[k] : edges[k + 1]] for k in range(len(spans)) if k not in gone)
        out[i] = (kept, len(spans), len(gone))
    return out


def found(df) -> dict[int, tuple]:
    return {r.doc_id: (r.text, r.n_sentences, r.n_removed) for r in df.collect()}


def test_equals_reading_in_order(spark, monkeypatch):
    rng = random.Random(9)
    some = [f"{rng.choice(['Óne', 'two', '3.5', 'a b'])} x{k}{rng.choice('.!?')}" for k in range(12)] + ["no end", "dots... here"]
    texts = [None, "", " \n ", "One.", "A. B. C.", "A. B. C.", "A.  B.\nC. D.", "  A. A. A. A. A.  "]
    texts += ["".join(rng.choice(some) + rng.choice([" ", "\n", "  ", " \n\n"]) for _ in range(rng.randrange(14))) for _ in range(200)]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-9))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("places", F.lit(1)).withColumn("run", F.lit(1))
    for run in (2, 3):
        assert found(without_repeated_sentences(docs, run)) == brute_force(rows, run)


def test_no_long_passage_stays_twice(spark):
    rng = random.Random(4)

    def words(n: int) -> list[str]:
        return [f"w{rng.randrange(10**6)}{rng.choice(['', '', '', '', '', '', '', '', '', '.'])}" for _ in range(n)]

    shared = [words(n) for n in (50, 51, 60, 120, 400)] + [["same"] * 70, [f"{w}," for w in words(55)]]
    shared[0] = [w.strip(".") for w in shared[0]]  # a part of one sentence
    own = [[words(rng.randrange(1, 70)) for _ in range(3)] for _ in range(60)]
    texts = [[*a, *rng.choice(shared), *b, *rng.choice(shared), *c] for a, b, c in own]
    rows = [(i, "".join(w + rng.choice([" ", "  ", "\n"]) for w in text)) for i, text in enumerate(texts)]
    got = found(without_repeated_sentences(spark.createDataFrame(rows, SCHEMA).repartition(5)))

    seen = {}
    for i, (text, _, removed) in sorted(got.items()):
        left = text.split()
        assert (removed > 0) == (left != texts[i])
        assert set(sum(own[i], [])) <= set(left) or removed
        for k in range(len(left) - 49):
            assert seen.setdefault(tuple(left[k : k + 50]), (i, k)) == (i, k)
    assert got[0][0].split()[: len(own[0][0])] == own[0][0]
    assert {w for text in texts for w in text} == {w for text, _, _ in got.values() for w in text.split()}  # one copy stays


def test_null_and_repeated_ids(spark):
    rows = [(None, "A. B. C."), (3, "A. B. C. D."), (3, "A. B. C. D."), (None, "E."), (None, None)]
    got = without_repeated_sentences(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted((r.doc_id or 0, r.text or "", r.n_removed) for r in got) == [(0, "", 0), (0, "", 3), (0, "E.", 0), (3, "", 4), (3, "A. B. C. D.", 0)]


def test_empty_table(spark):
    assert without_repeated_sentences(spark.createDataFrame([], SCHEMA)).count() == 0
