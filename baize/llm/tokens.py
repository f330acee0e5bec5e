"""Token counts and ids of byte-level byte-pair vocabularies.

A vocabulary is a ``tokenizers`` JSON file, named by its path, which every machine must have.
Counting merges byte pairs with a heap and needs no token ids; it meets each distinct word of a
task once.  Ids come from a compiled encoder that is built from the same file.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level vocabularies split text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Characters encoded at once, and words remembered by a task.
_PART = 1 << 20
_REMEMBER = 1 << 19


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a vocabulary file.

    Bytes that print in Latin-1 stand for themselves, the others for the characters from 256 on.
    """
    printing = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    other = iter(range(256, 512))
    return [chr(b) if b in printing else chr(next(other)) for b in range(256)]


def parts(text: str) -> Iterator[str]:
    """Cut a long text before white space that follows a word, where no token crosses."""
    at = 0
    while len(text) - at > _PART:
        cut = _GAP.search(text, at + _PART)
        if not cut:
            break
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:] if at else text


_GAP = regex.compile(r"(?<=\S)\s")


def _read(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError(f"{path} is not a plain byte-level vocabulary")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
        raise ValueError(f"{path} has special tokens that take in their surroundings")
    return spec


class Counter(dict):
    """Token counts by word, filled as words are met; ``count`` gives a text's."""

    def __init__(self, path: str):
        spec = _read(path)
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {(a, b): i for i, (a, b) in enumerate(pairs)}
        self.letters = byte_letters()
        self.words = regex.compile(WORDS)
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def __missing__(self, word: str) -> int:
        count = self.merge(word)
        if len(word) < 100:
            self[word] = count
        return count

    def merge(self, word: str) -> int:
        """Merge the lowest-ranked adjacent pair until none is left: symbols less merges.

        The heap holds pairs by rank and place.  ``after`` and ``before`` link the symbols that are
        left, so that a merge touches its neighbours only; a pair whose symbols have changed since
        it was put on the heap is passed over.
        """
        symbols: list[str | None] = [self.letters[b] for b in word.encode()]
        count, ranks = len(symbols), self.ranks
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        heap = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)) if pair in ranks]
        heapq.heapify(heap)
        left = count
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if j >= count or symbols[i] is None or ranks.get((symbols[i], symbols[j])) != rank:
                continue
            symbols[i] += symbols[j]
            symbols[j] = None
            after[i] = k = after[j]
            left -= 1
            if k < count:
                before[k] = i
                if (new := ranks.get((symbols[i], symbols[k]))) is not None:
                    heapq.heappush(heap, (new, i))
            if (h := before[i]) >= 0 and (new := ranks.get((symbols[h], symbols[i]))) is not None:
                heapq.heappush(heap, (new, h))
        return left

    def count(self, text: str) -> int:
        if len(self) > _REMEMBER:
            self.clear()
        pieces = self.special.split(text) if self.special else [text]
        return len(pieces) - 1 + sum(sum(map(self.__getitem__, self.words.findall(part))) for piece in pieces for part in parts(piece))


@lru_cache(maxsize=1)
def counter(path: str) -> Counter:
    return Counter(path)


@lru_cache(maxsize=1)
def encoder(path: str):
    """A compiled encoder with the file's ids; token ids of byte pairs follow their merge order."""
    import tiktoken

    spec = _read(path)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte = {letter: b for b, letter in enumerate(byte_letters())}
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def _count(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = counter(path)
        for batch in batches:
            n = [counts.count(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(n, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """Count the tokens of every text under a byte-level vocabulary file.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored and repeated rows stay.
    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``
    tokens).  A special token's string inside a text is that one token.  Null counts as empty: 0.
    """
    texts = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    counted = texts.mapInArrow(_count(vocabulary), "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
