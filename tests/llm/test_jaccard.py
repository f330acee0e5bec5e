from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from baize.llm import jaccard
from baize.llm.jaccard import _common, shingles, similar_sets, sketch

SCHEMA = "doc_id bigint, text string"


def brute_force(rows, n: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in rows:
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        k = min(n, len(words))
        sets[i] = {tuple(words[j : j + k]) for j in range(len(words) - k + 1)} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for x, a in enumerate(ids):
        for b in ids[x + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def found(df) -> dict[int, tuple[int, int]]:
    rows = df.collect()
    out = {r.doc_id: (r.n_shingles, r.component_id) for r in rows}
    assert len(out) == len(rows)
    return out


def edited(words: list[str], changes: int, rng: random.Random) -> str:
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_equals_comparing_every_pair(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "one", "ONE", "one two", "One\x0btwo", "three four five", "é É", "é é", "x" * 50_000]
    for length in (5, 8, 12, 30, 100, 400, 3000):
        for _ in range(3):
            base = [f"w{rng.randrange(300)}" for _ in range(length)]
            texts += [" ".join(base)] * 2
            texts += [edited(base, rng.randrange(1 + length // 12), rng) for _ in range(12)]
            texts += [" ".join(base[: int(length * 0.86)]), " ".join(base[: int(length * 0.84)])]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-5))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    for n, percent in ((4, 85), (5, 80)):
        assert found(similar_sets(docs, n, percent)) == brute_force(rows, n, percent)


def test_a_large_family_is_compared_in_blocks(spark, monkeypatch):
    rng = random.Random(6)
    base = [f"w{i}" for i in range(60)]
    rows = [(i, edited(base, rng.randrange(4), rng)) for i in range(300)]
    monkeypatch.setattr("baize.llm.jaccard.BLOCK_SETS", 70)
    assert found(similar_sets(spark.createDataFrame(rows, SCHEMA), 4, 85)) == brute_force(rows, 4, 85)


def test_sketches_are_compared_in_blocks_and_tiles(spark, monkeypatch):
    rng = random.Random(7)
    bases = [[f"w{rng.randrange(900)}" for _ in range(60)] for _ in range(4)]
    rows = [(i, edited(bases[i % 4], rng.randrange(7), rng)) for i in range(200)]
    monkeypatch.setattr(jaccard, "SKETCH_SETS", 40)
    monkeypatch.setattr(jaccard, "TILE", 16)
    assert found(similar_sets(spark.createDataFrame(rows, SCHEMA), 4, 85)) == brute_force(rows, 4, 85)


def test_texts_that_only_share_a_passage_are_not_compared_in_full(spark, monkeypatch):
    rng = random.Random(8)
    shared = [f"s{i}" for i in range(80)]
    rows = [(i, " ".join(shared + [f"w{rng.randrange(10**6)}" for _ in range(80)])) for i in range(60)]
    rows.append((60, rows[3][1] + " more"))
    tables = []

    def written(df, label, write=jaccard.written):
        out = write(df, label)
        tables.append((label, out))
        return out

    monkeypatch.setattr(jaccard, "written", written)
    assert found(similar_sets(spark.createDataFrame(rows, SCHEMA))) == brute_force(rows, 5, 80)
    compared = [table for label, table in tables if label == "members"][-1]
    assert {r.doc_id for r in compared.collect()} == {3, 60}


def test_sketches_differ_no_more_than_the_sets():
    rng = np.random.default_rng(2)
    words = rng.integers(0, 1 << 63, 400, dtype=np.uint64)
    for changed in (0, 1, 5, 60):
        other = words.copy()
        other[rng.permutation(400)[:changed]] += np.uint64(1)
        a, b = shingles(words, 5), shingles(other, 5)
        bits = np.unpackbits(np.frombuffer(sketch(a), np.uint8) ^ np.frombuffer(sketch(b), np.uint8))
        assert (bits.sum() == 0) == (changed == 0)
        assert bits.sum() <= len(np.setxor1d(a, b))


def test_common_members_of_rare_and_frequent_shingles():
    rng = np.random.default_rng(1)
    for count, domain in ((1, 5), (2, 9), (40, 60), (90, 4000)):
        sets = [np.unique(rng.integers(0, domain, rng.integers(1, domain))).astype(np.uint64) for _ in range(count)]
        common = _common(sets)
        for i in range(count):
            for j in range(i):
                assert common[i, j] == common[j, i] == len(np.intersect1d(sets[i], sets[j]))


def test_empty_table_and_columns_with_clashing_names(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert similar_sets(empty).columns == ["doc_id", "n_shingles", "component_id"]
    assert similar_sets(empty).count() == 0
    docs = spark.createDataFrame([(1, "a b"), (2, "a b")], SCHEMA)
    for name in ("node", "component_id", "n_shingles", "set_key"):
        docs = docs.withColumn(name, F.lit("x"))
    assert found(similar_sets(docs)) == {1: (1, 1), 2: (1, 1)}
