"""Tokenizer alignment equals comparing every pair of tokens of a text."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from baize.llm.alignment import align_tokenizers, intersect
from baize.llm.tokens import byte_letters

SCHEMA = "doc_id bigint, text string, n_a string"


def test_intersection_equals_that_of_sets():
    random.seed(2)
    for size, more in [(0, 5), (1, 1), (10, 5000), (3000, 4000), (5000, 10), (2048, 2048)]:
        a, b = (np.array(sorted(random.sample(range(9000), k)), np.int64) for k in (size, more))
        in_a, in_b = intersect(a, b)
        assert a[in_a].tolist() == b[in_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def spans(pieces: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([len(p) for p in pieces]).tolist()
    return list(zip([0, *ends[:-1]], ends, strict=True))


def plain(texts: list[str | None], folder: str) -> list[tuple]:
    """Every pair of tokens compared, by the vocabularies' own libraries."""
    one = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    byte = {letter: b for b, letter in enumerate(byte_letters())}
    found = []
    for text in texts:
        a = one.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = other.encode(text) if text else []
        bytes_a = [bytes(byte[c] for c in one.id_to_token(i)) for i in a]
        names = [other.id_to_piece(i) for i in b]
        bytes_b = [bytes([int(n[3:5], 16)]) if other.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names, strict=True)]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            found.append(None)
            continue
        at_a, at_b = spans(bytes_a), spans(bytes_b)
        links = [(a[i], b[j]) for i, (s, e) in enumerate(at_a) for j, (t, f) in enumerate(at_b) if s < f and t < e]
        groups, i, j = [], 0, 0
        for end in sorted({e for _, e in at_a} & {e for _, e in at_b}):
            upto_a, upto_b = next(k for k, x in enumerate(at_a) if x[1] == end) + 1, next(k for k, x in enumerate(at_b) if x[1] == end) + 1
            groups.append(",".join(map(str, a[i:upto_a])) + "|" + ",".join(map(str, b[j:upto_b])))
            i, j = upto_a, upto_b
        found.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(link for f in found if f for link in f[3])
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    return [
        (*f[:3], len(f[3]), sum(counts[x] == highest[x[1]] for x in f[3]), sum(counts[x] for x in f[3]), f[4]) if f else (0, 0, 0, 0, 0, 0, "")
        for f in found
    ]


def test_alignment_equals_comparing_every_pair(spark, monkeypatch):
    from baize.llm import alignment

    random.seed(3)
    words = "The river runs quietly; tokenization isn't trivial, naïve 東京 число 12345 <|endoftext|> <s> é ﬁne 🙂 \t a  b".split(" ")
    texts = [None, "", " ", "a", "two  spaces", " leading", "line\nbreak", "<|endoftext|>", "same text", "same text", "z" * 3000]
    texts += [" ".join(random.choices(words, k=random.randrange(1, 60))) for _ in range(80)]
    rows = [(i if i % 7 else None, t, "clashing") for i, t in enumerate(texts)]
    folder = os.environ["TOKENIZER_DIR"]
    want = Counter((i, *r) for (i, _, _), r in zip(rows, plain(texts, folder), strict=True))
    paths = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    for share in (1 << 20, 1 << 6):  # With the smaller share, most pairs are joined instead of sent.
        monkeypatch.setattr(alignment, "_SHARE", share)
        assert Counter(tuple(r) for r in align_tokenizers(spark.createDataFrame(rows, SCHEMA), *paths).collect()) == want
    assert align_tokenizers(spark.createDataFrame([], SCHEMA), *paths).collect() == []
