from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from baize.llm import benchmarks
from baize.llm.benchmarks import find_benchmarks, tiles

DOCS, ITEMS = "doc_id bigint, text string", "item_id bigint, text string"


def slow_tiles(a: list, b: list, least: int) -> list[tuple[int, int, int]]:
    used_a, used_b, out = set(), set(), []
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                k = 0
                while i + k < len(a) and j + k < len(b) and a[i + k] == b[j + k] and i + k not in used_a and j + k not in used_b:
                    k += 1
                if k > best[2]:
                    best = (i, j, k)
        if best[2] < least:
            return out
        out.append(best)
        used_a |= set(range(best[0], best[0] + best[2]))
        used_b |= set(range(best[1], best[1] + best[2]))


def test_tiles_equal_a_plain_search():
    rng = random.Random(1)
    for _ in range(150):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(30))] for _ in range(2))
        for least in (1, 3):
            assert tiles(np.array(a, np.uint64), np.array(b, np.uint64), least) == slow_tiles(a, b, least)


def test_finds_whole_partial_and_reordered_passages(spark, monkeypatch):
    rng = random.Random(2)
    items = [[f"w{rng.randrange(500)}" for _ in range(40)] for _ in range(30)]
    rows, want = [(0, None), (1, ""), (2, " ".join(items[0][:20]))], set()
    for i, item in enumerate(items):
        pieces = [item[k : k + 10] for k in range(0, 40, 10)]
        rng.shuffle(pieces)
        filler = [f"f{rng.randrange(10**6)}" for _ in range(50)]
        moved = [w for p in pieces for w in [*p, rng.choice(filler)]]
        for k, words in enumerate((filler + item + filler, moved, filler)):
            rows.append((100 * i + k + 10, " ".join(words).upper()))
            if k < 2:
                want.add((100 * i + k + 10, i))
    table = [(i, " ".join(w)) for i, w in enumerate(items)] + [(900, None), (901, ""), (902, "f1 only three")]
    rows.append((5000, "so F1 only\tthree here"))
    want.add((5000, 902))
    docs = spark.createDataFrame(rows, DOCS).repartition(4).withColumn("item_id", F.lit("x"))
    for size in (benchmarks.BLOCK_BYTES, 2000):  # in one pass over the documents and in several
        monkeypatch.setattr(benchmarks, "BLOCK_BYTES", size)
        got = find_benchmarks(docs, spark.createDataFrame(table, ITEMS)).collect()
        assert {(r.doc_id, r.item_id) for r in got} == want
        assert len(got) == len(want)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c d e f")], DOCS), spark.createDataFrame([(1, "a b c d e f")], ITEMS)
    assert find_benchmarks(docs, items).count() == 1
    assert find_benchmarks(docs, items.limit(0)).count() == 0
    assert find_benchmarks(docs.limit(0), items).count() == 0
