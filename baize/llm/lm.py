"""Score documents by how much better a target domain's language model predicts them.

Two bigram models, of the target text and of the background text, share one vocabulary: every word of
either.  Each word is predicted from the word before and from its own frequency.  The counts are tables
that grow with the texts.  A document's score is the mean over its words of the target model's loss less
the background model's: the lower, the more it reads like the target.

Counts are kept by key: one for each word, one for each word as the one before, and one for each pair.
Documents are dealt into chunks.  A chunk asks for the counts of its different keys, each once, however
often its texts have them, and is then scored with the answers.  Keys are hashes, and each range of them
is counted apart, so no word or pair is too frequent for a task.  Answers come in the order of the keys
and need not repeat them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baize.llm.scratch import written
from baize.llm.words import hash_words, mix, slices

# Bytes of text in a chunk, on average.
CHUNK = 1 << 23
# Keys that a task gathers before it adds up equal ones.
_GATHER = 1 << 21
# Weight of the word pair against the single word.
_PAIR_WEIGHT = 0.7
_ODD = np.uint64(0xD6E8FEB86659FD93)


# The lowest bit of a key tells words from the other keys.
_WORD = np.uint64(1)
_BLOCKS = "range bigint, chunk bigint, keys binary, target binary, background binary"
_COUNTS = "range bigint, chunk bigint, target binary, background binary, n_target bigint, n_background bigint"


def word_keys(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of each word, of the word before it (or of a text's beginning) and of their pair, as
    three rows, and where each text's words begin."""
    words, first = hash_words(data, bounds)
    before = np.zeros_like(words)
    before[1:] = words[:-1]
    before[first[:-1][first[:-1] < len(words)]] = 0
    return np.stack([words | _WORD, mix(before + np.uint64(1)) & ~_WORD, mix(before * _ODD + words) & ~_WORD]), first


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers in little space if they are small: their high bytes lie together."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, and the place of each given key among them.  The given keys are a few
    sorted runs, which a stable sort merges."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place


def _added_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, with both models' counts as two rows."""
    if len(parts) == 1:
        return parts[0]
    keys, place = _places(np.concatenate([k for k, _ in parts]))
    return keys, np.stack([np.bincount(place, n, len(keys)) for n in np.hstack([n for _, n in parts])]).astype(np.int64)


class _Keys:
    """The different keys of texts, with their counts for the target and the background."""

    def __init__(self) -> None:
        self.held: list[tuple[np.ndarray, np.ndarray]] = []
        self.rows = 0

    def add(self, column: pa.Array, target: np.ndarray, background: bool) -> None:
        """``target`` tells which texts belong to the target, ``background`` whether all are background."""
        for start, end, data, bounds in slices(column):
            wanted, first = word_keys(data, bounds)
            keys, n = np.unique(wanted, return_counts=True)
            counts = np.zeros((2, len(keys)), np.int64)
            counts[1] = n * background
            of_target, n = np.unique(wanted[:, np.repeat(target[start:end], np.diff(first))], return_counts=True)
            counts[0, np.searchsorted(keys, of_target)] = n
            self.held.append((keys, counts))
            self.rows += len(keys)
            if self.rows >= _GATHER:
                self.held, self.rows = [_added_up(self.held)], 0

    def blocks(self, ranges: int, chunk: int | None) -> pa.Table:
        """A row for each range of keys that occurs."""
        keys, counts = _added_up(self.held) if self.held else (np.zeros(0, np.uint64), np.zeros((2, 0), np.int64))
        edges = np.array([(i << 64) // ranges for i in range(ranges)], np.uint64)
        bounds = np.append(np.searchsorted(keys, edges), len(keys))
        some = np.flatnonzero(np.diff(bounds))
        parts = [slice(bounds[i], bounds[i + 1]) for i in some]
        return pa.table({
            "range": pa.array(some.astype(np.int64)),
            "chunk": pa.array([chunk] * len(some), pa.int64()),
            "keys": pa.array([_packed(np.diff(keys[part], prepend=np.uint64(0))) for part in parts], pa.binary()),
            **{name: pa.array([_packed(n[part]) for part in parts], pa.binary()) for name, n in zip(("target", "background"), counts, strict=True)},
        })


def _asked(ranges: int, background: bool):
    """The keys of a chunk's texts, which may belong to the background, and some of them to the target."""

    def run(key: tuple[pa.Scalar, ...], texts: pa.Table, members: pa.Table) -> pa.Table:
        keys, ids = _Keys(), members.column("doc_id").combine_chunks()
        for batch in texts.to_batches():
            target = pc.is_in(batch.column("doc_id"), value_set=ids, skip_nulls=True).to_numpy(zero_copy_only=False)
            keys.add(batch.column("text"), target, background)
        return keys.blocks(ranges, key[0].as_py())

    return run


def _counted(ranges: int, target: bool):
    """The keys of texts that belong to one model."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = _Keys()
        for batch in batches:
            keys.add(batch.column("text"), np.full(len(batch), target), not target)
            if keys.held and len(keys.held[0][0]) >= _GATHER // 2:
                yield from keys.blocks(ranges, None).to_batches()
                keys = _Keys()
        yield from keys.blocks(ranges, None).to_batches()

    return run


def _count_range(key: tuple[pa.Scalar, ...], blocks: pa.Table) -> pa.Table:
    """Add up the counts of a range of keys, and answer each chunk in the order of its keys.

    A row without a chunk has each model's number of words plus the number of different words.
    """
    parts = [np.cumsum(_unpacked(k.as_py()).view(np.uint64)) for k in blocks.column("keys")]
    keys, place = _places(np.concatenate(parts))
    counts = [
        np.bincount(place, np.concatenate([_unpacked(n.as_py()) for n in blocks.column(name)]), len(keys)).astype(np.int64)
        for name in ("target", "background")
    ]
    words = (keys & _WORD) == _WORD
    different = np.count_nonzero(words & (counts[0] + counts[1] > 0))
    range_, rows = key[0].as_py(), []
    for chunk, where in zip(blocks.column("chunk").to_pylist(), np.split(place, np.cumsum([len(p) for p in parts])[:-1]), strict=True):
        if chunk is not None:
            rows.append((range_, chunk, *(_packed(n[where]) for n in counts), None, None))
    rows.append((range_, None, None, None, *(int(n[words].sum()) + different for n in counts)))
    names = ("range", "chunk", "target", "background", "n_target", "n_background")
    types = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64())
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def _score(sizes: list[int]):
    """Score a chunk's texts by the counts of its keys.  ``sizes`` are both models' numbers of words
    and of possible words, added up."""

    def run(docs: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("range")
        known = [np.concatenate([np.zeros(0, np.int64), *(_unpacked(n.as_py()) for n in counts.column(c))]) for c in ("target", "background")]
        parts = [np.unique(word_keys(data, bounds)[0]) for column in docs.column("text").chunks for _, _, data, bounds in slices(column)]
        keys = np.unique(np.concatenate([np.zeros(0, np.uint64), *parts]))
        mean, words, at = np.zeros((2, len(docs))), np.zeros(len(docs), np.int64), 0
        for column in docs.column("text").chunks:
            for start, end, data, bounds in slices(column):
                wanted, first = word_keys(data, bounds)
                rows = slice(at + start, at + end)
                words[rows] = np.diff(first)
                where = np.searchsorted(keys, wanted)
                for out, n, size in zip(mean, known, sizes, strict=True):
                    word, before, pair = n[where]
                    loss = -np.log(_PAIR_WEIGHT * pair / np.maximum(before, 1) + (1 - _PAIR_WEIGHT) * (word + 1) / size)
                    total = np.concatenate(([0.0], np.cumsum(loss)))
                    out[rows] = (total[first[1:]] - total[first[:-1]]) / np.maximum(words[rows], 1)
            at += len(column)
        return pa.table([docs.column("doc_id"), words, *mean, mean[0] - mean[1]], names=["doc_id", "n_words", "target_loss", "background_loss", "score"])

    return run


def score_domain(docs: DataFrame, target: DataFrame, background: DataFrame | None = None) -> DataFrame:
    """Score every whole text of ``docs`` by the difference of its losses under two models.

    ``target`` has a column ``text``, or else ``doc_id``, which names the documents of ``docs`` that are
    the target.  ``background`` has a column ``text``; it is ``docs`` itself unless another is given.
    Returns ``doc_id``, ``n_words``,
    ``target_loss`` and ``background_loss`` (nats a word), and ``score``, the first loss less the
    second.  A null or wordless text has losses and a score of 0; repeated rows stay.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = size // CHUNK + 1

    def chunk(*values: Column | str) -> Column:
        return F.pmod(F.xxhash64(F.coalesce(*values)), F.lit(chunks)).alias("chunk")

    dealt = docs.select("doc_id", "text", chunk("doc_id", F.xxhash64("text")))
    separate = "text" in target.columns
    members = docs.sparkSession.createDataFrame([], "doc_id bigint") if separate else target.select("doc_id")
    members = members.select("doc_id", chunk("doc_id"))
    blocks = dealt.groupBy("chunk").cogroup(members.groupBy("chunk")).applyInArrow(_asked(chunks, background is None), _BLOCKS)
    for texts, is_target in ((target if separate else None, True), (background, False)):
        if texts is not None:
            blocks = blocks.union(texts.select("text").mapInArrow(_counted(chunks, is_target), _BLOCKS))
    counts = written(blocks.groupBy("range").applyInArrow(_count_range, _COUNTS), "counts")

    # The vocabulary has an unknown word besides.
    totals = counts.where("chunk is null").agg(*(F.coalesce(F.sum(c), F.lit(0)) + 1 for c in ("n_target", "n_background"))).first()
    return dealt.groupBy("chunk").cogroup(counts.where("chunk is not null").select("chunk", "range", "target", "background").groupBy("chunk")).applyInArrow(
        _score(list(totals)),
        "doc_id bigint, n_words bigint, target_loss double, background_loss double, score double",
    )
