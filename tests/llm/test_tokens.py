from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from baize.llm import packing, tokens
from baize.llm.packing import best_fit, fewest, pack_documents
from baize.llm.tokens import count_tokens

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR has no byte_bpe_50k.json")
SCHEMA = "doc_id bigint, text string"


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(VOCABULARY)


def odd_texts() -> list[str | None]:
    rng = random.Random(8)
    letters = "aeth nrs'  \n\t\r\x0b\x1c\x85 éß12٣½Ⅷ!?.,-_漢字😀‍́"
    texts = [None, "", " ", "\n\n ", "a" * 3000, "<|endoftext|>", "x <|endoftext|><|endoftext|> y", "<|endoftext", "don't I'LL we're"]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randrange(200))) for _ in range(300)]
    return texts + [" ".join(rng.choice(["the", "thing", "unbelievable", "  ", "\n"]) for _ in range(5000))]


def test_counts_equal_the_tokenizers_library(spark, library, monkeypatch):
    rows = list(enumerate(odd_texts()))
    want = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows}
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("n_tokens", F.lit("clash"))
    got = {r.doc_id: r for r in count_tokens(docs, VOCABULARY).collect()}
    assert {i: (r.n_bytes, r.n_tokens) for i, r in got.items()} == want
    assert {i for i, r in got.items() if r.over_limit} == {i for i, (_, n) in want.items() if n > 1024}
    assert count_tokens(docs.limit(0), VOCABULARY).count() == 0
    monkeypatch.setattr(tokens, "_PART", 7)
    counts = tokens.Counter(VOCABULARY)
    assert [counts.count(t or "") for _, t in rows] == [want[i][1] for i, _ in rows]


def test_every_character_is_split_alike(library):
    counts, encode = tokens.Counter(VOCABULARY), tokens.encoder(VOCABULARY).encode
    texts = [f"a{chr(c)}b {chr(c)}{chr(c)} 1{chr(c)}" for c in range(0x3100) if not 0xD800 <= c < 0xE000]
    ids = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [t for t, i in zip(texts, ids, strict=True) if counts.count(t) != len(i)] == []
    assert [t for t, i in zip(texts, ids, strict=True) if encode(t, allowed_special="all") != i] == []


def check_packing(rows, packed, library, size: int = 1024) -> int:
    """The sequences used; every token of every document must lie in exactly one place."""
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in packed:
        assert r.piece not in pieces[r.doc_id]
        pieces[r.doc_id][r.piece] = r
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == {i for i, _ in rows}
    for i, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = [pieces[i][k] for k in range(len(pieces[i]))]
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert sum(r.length for r in own) == len(ids)
        assert all(r.length == size for r in own[1:])
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own]
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= size
    return len(sequences)


def test_packing_keeps_every_token_once(spark, library, monkeypatch):
    rows = list(enumerate([*odd_texts(), "the " * 1023, "the " * 1024, "the " * 2048]))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumn("length", F.lit(None))
    one = check_packing(rows, pack_documents(docs, VOCABULARY).collect(), library)
    monkeypatch.setattr(packing, "GROUP", 40)
    several = check_packing(rows, pack_documents(docs, VOCABULARY).collect(), library)
    assert one <= several <= one + 8
    assert pack_documents(docs.limit(0), VOCABULARY).count() == 0


def test_bound_and_packing_on_known_cases():
    for lengths, need in (([6, 6, 6], 3), ([5, 5, 5, 5], 2), ([7, 3, 4, 6], 2), ([10], 1), ([4, 4, 4, 4, 4], 3), ([1] * 10, 1)):
        sequence, _ = best_fit(np.array(lengths), 10)
        assert fewest(np.array(lengths), 10) <= need == sequence.max() + 1
    assert fewest(np.array([6, 6, 6]), 10) == 3
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 1025, 20_000)
    assert best_fit(lengths, 1024)[0].max() + 1 <= fewest(lengths, 1024) * 1.005
