"""Find documents that contain benchmark texts, also in pieces that were moved around.

A document and a benchmark text that share a run of words are compared by greedy string tiling:
the longest runs that both have are marked first, and marked words are not used again, until no
run of the least length is left.  The share of the benchmark text that ends up marked is how much
of it the document gives away, whatever the order of the pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baize.llm.words import hash_runs, hash_words, slices

# Bytes of benchmark text that each pass over the documents looks for.
BLOCK_BYTES = 1 << 23


def tiles(a: np.ndarray, b: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """The longest runs that two word sequences share, as (place in a, place in b, length).

    Runs do not overlap in either sequence, and longer ones go first; of equally long ones, the
    first in ``a`` and then in ``b``.  Runs of the length in question are found by their running
    hash, and the length goes down by halves.
    """
    free_a, free_b = np.ones(len(a), bool), np.ones(len(b), bool)
    found = []
    length = min(len(a), len(b))
    while length >= least > 0:
        runs_a, runs_b = (_free_runs(x, free, length) for x, free in ((a, free_a), (b, free_b)))
        order = np.argsort(runs_b[0], kind="stable")
        hashes, places = runs_b[0][order], runs_b[1][order]
        low, high = np.searchsorted(hashes, runs_a[0]), np.searchsorted(hashes, runs_a[0], "right")
        best = (0, 0, 0)
        for i, x, y in zip(runs_a[1], low, high, strict=True):
            for j in places[x:y]:
                size = length
                while i + size < len(a) and j + size < len(b) and free_a[i + size] and free_b[j + size] and a[i + size] == b[j + size]:
                    size += 1
                if size > best[2]:
                    best = (int(i), int(j), size)
        if best[2]:
            i, j, size = best
            free_a[i : i + size] = free_b[j : j + size] = False
            found.append(best)
        elif length == least:
            break
        else:
            length = max(least, length // 2)
    return found


def _free_runs(words: np.ndarray, free: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the runs of ``length`` words that are all free."""
    taken = np.concatenate(([0], np.cumsum(~free)))
    places = np.flatnonzero(taken[length:] == taken[:-length])
    return hash_runs(words, length)[places], places


@dataclass(frozen=True)
class Items:
    """Benchmark texts as word hashes, and an index from their runs of words to the texts."""

    ids: list[int]
    words: list[np.ndarray]
    runs: dict[int, tuple[np.ndarray, np.ndarray]]

    @staticmethod
    def of(table: pa.Table, least: int) -> Items:
        ids, words, runs = table.column("item_id").to_pylist(), [], {}
        for _, _, data, bounds in slices(table.column("text").combine_chunks()):
            hashes, first = hash_words(data, bounds)
            words += np.split(hashes, first[1:-1])
        for length in {min(least, len(w)) for w in words} - {0}:
            own = [(i, np.unique(hash_runs(w, length))) for i, w in enumerate(words) if min(least, len(w)) == length]
            hashes, item = np.concatenate([h for _, h in own]), np.repeat([i for i, _ in own], [len(h) for _, h in own])
            order = np.argsort(hashes, kind="stable")
            runs[length] = hashes[order], item[order]
        return Items(ids, words, runs)

    def touched(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The rows that may share a run with a text; ``first`` has where each row's words begin."""
        rows = [np.zeros(0, np.int64)]
        for length, (known, _) in self.runs.items():
            hashes = hash_runs(words, length)
            hits = np.flatnonzero(known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes)
            rows.append(np.searchsorted(first, hits, "right") - 1)
        return np.unique(np.concatenate(rows))

    def compare(self, words: np.ndarray, least: int) -> Iterator[tuple[int, int, int, int]]:
        """Each text that shares a run with the words: id, its words, those marked, and tiles."""
        for length, (known, item) in self.runs.items():
            hashes = hash_runs(words, length)
            low, high = np.searchsorted(known, hashes), np.searchsorted(known, hashes, "right")
            hits = np.flatnonzero(high > low)
            count = (high - low)[hits]
            place = np.repeat(hits, count)
            which = item[np.repeat(low[hits] - np.cumsum(count) + count, count) + np.arange(count.sum())]
            order = np.argsort(which, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(which[order])) + 1) if len(order) else ():
                i = int(which[part[0]])
                text = self.words[i]
                marked = tiles(text, _around(words, place[part], length), length)
                yield self.ids[i], len(text), sum(size for _, _, size in marked), len(marked)


def _around(words: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """The words in runs that begin at ascending places; what lies between becomes one odd word."""
    covered = np.unique(places[:, None] + np.arange(length))
    gaps = np.flatnonzero(np.diff(covered) > 1) + 1
    return np.insert(words[covered], gaps, np.arange(len(gaps), dtype=np.uint64))


def find_benchmarks(docs: DataFrame, benchmark: DataFrame, least: int = 5, share: float = 0.8) -> DataFrame:
    """Find the documents that hold at least ``share`` of a benchmark text's words in shared runs.

    ``docs`` has ``doc_id`` and ``text``, and ``benchmark`` has ``item_id`` and ``text``.  Runs have
    at least ``least`` words; a shorter benchmark text must occur whole.  A-Z are lower-cased, and
    words end at ASCII white space.  Returns a row per document and benchmark text found:
    ``doc_id``, ``item_id``, ``item_words``, ``marked_words``, ``tiles`` and ``coverage``.  Null and
    wordless texts on either side are in no row.  The documents are read once for each block of
    benchmark text, whose size is bounded.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)
    schema = "doc_id bigint, item_id bigint, item_words bigint, marked_words bigint, tiles bigint, coverage double"

    def search(block: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(Items.of(own, least))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                ids = batch.column("doc_id").to_pylist()
                for start, _, data, bounds in slices(batch.column("text")):
                    words, first = hash_words(data, bounds)
                    for i in index.value.touched(words, first):
                        for item, size, marked, count in index.value.compare(words[first[i] : first[i + 1]], least):
                            if marked >= share * size:
                                rows.append((ids[start + i], item, size, marked, count, marked / size))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["doc_id", "item_id", "item_words", "marked_words", "tiles", "coverage"])

        return docs.select("doc_id", "text").mapInArrow(run, schema)

    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        found = found.union(search(block))
    return found
