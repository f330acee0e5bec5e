"""SimHash groups equal those found by comparing every pair."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from baize.llm import simhash

SCHEMA = "doc_id bigint, text string, component_id string"


def plain_fingerprint(text: str | None) -> int:
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(run.encode(), seed=42).intdigest() for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int]) -> dict[int, int]:
    """The smallest key that each key reaches over pairs at most three bits apart."""
    root = {k: k for k in prints}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(prints)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {k: find(k) for k in keys}


def test_documents_are_grouped_as_by_comparing_every_pair(spark):
    random.seed(5)
    base = [random.choice("river stone lamp bridge cloud paper garden Winter copper quiet".split()) for _ in range(150)]
    texts = [None, "", " \t\n", "one", "one two", "one two three", "ÉTÉ à la plage", "x" * 200_000, " ".join(base * 300)]
    for _ in range(60):
        near = list(base)
        near[random.randrange(150)] = random.choice(["river", "other", "words"])
        texts += [" ".join(near), "  ".join(near).upper()]
    texts += [" ".join(random.choices(base, k=random.randrange(1, 60))) for _ in range(60)]
    rows = [(3 * i + 1, t, "clashing name") for i, t in enumerate(texts)]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    tied = groups(prints)
    assert got == {i: (f"{prints[i]:016x}", tied[i]) for i in prints}
    assert len(set(tied.values())) < len(tied) - 50


def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    rows = [(None, "a b c d", ""), (7, "a b c d", ""), (7, "a b c d", ""), (9, "A b  c d", ""), (None, "else where", "")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in got if r.component_id) == [("7", 7), ("7", 7), ("9", 7), ("None", 7)]
    assert len(got) == 5
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("limit", [1, 20])
def test_crowded_signatures_are_halved_again_without_losing_links(spark, monkeypatch, limit):
    """Fingerprints made up around one centre, so that most meet under most signatures."""
    random.seed(limit)
    prints = {}
    for i in range(300):
        value = 0x0123456789ABCDEF
        for b in random.sample(range(64), random.randrange(9)):
            value ^= 1 << b
        prints[value] = value
    signed = np.array(list(prints), np.uint64).view(np.int64).tolist()
    monkeypatch.setattr(simhash, "_GROUP", limit)
    rounds, frame = [], spark.createDataFrame([(p,) for p in signed], "print bigint")
    index = simhash._index
    batches = frame.toArrow().to_batches()
    links, left = [], [(b.column("print").to_numpy(), np.zeros(len(b), np.int64)) for b in batches]

    while left:
        rows = pa.table({"print": np.concatenate([p for p, _ in left]), "mask": np.concatenate([m for _, m in left])}).to_batches()
        indexed = pa.Table.from_batches(list(index(iter(rows)))).sort_by([("mask", "ascending"), ("bits", "ascending")])
        found = [b for b in simhash._link(iter(indexed.to_batches(max_chunksize=97)))]
        rounds.append(len(indexed))
        table = pa.Table.from_batches(found)
        mask, one, other = (table.column(c).to_numpy() for c in ("mask", "print", "linked"))
        links += zip(one[mask == 0].tolist(), other[mask == 0].tolist(), strict=True)
        left = [(one[mask != 0], mask[mask != 0])] if (mask != 0).any() else []
    assert len(rounds) > 1
    root = {p: p for p in signed}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in links:
        root[find(a)] = find(b)
    got = {}
    for p in signed:
        got.setdefault(find(p), set()).add(p % 2**64)
    want = {}
    for p, low in groups(prints).items():
        want.setdefault(low, set()).add(p)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))
