"""Remove sentences that repeat across the corpus in runs of several, and long repeated passages.

A passage may begin and end within a sentence, so it is found by its words.  Of all the runs of
``WINDOW`` words in ``PASSAGE`` words, the one with the smallest hash stands for them.  Two equal
passages choose the same run, wherever they are, so only the chosen runs need to be compared.  As
chosen runs overlap or touch, a longer passage is covered but for a few words at its edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baize.llm.groups import starts_of
from baize.llm.scratch import numbered, written
from baize.llm.words import hash_runs, hash_spans, hash_words, least_of, slices, word_spans

_END = np.zeros(256, bool)
_END[[*b".!?"]] = True
# Words of a passage that never stays twice, and of the runs that passages are found by.
PASSAGE = 50
WINDOW = 40
# Runs that a task gathers before it sends them on.
_GATHER = 1 << 20


def sentences(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each sentence, and the first sentence of each row.

    A sentence ends with a word that ends in ``.``, ``!`` or ``?``, at a line break, or with the
    text.  White space around it is not part of it.
    """
    start, end, first = word_spans(data, bounds)
    breaks = np.concatenate(([0], np.cumsum(data == 10)))
    last = _END[data[end - 1]] if len(end) else np.zeros(0, bool)
    last[:-1] |= breaks[start[1:]] > breaks[end[:-1]]
    last[first[1:][first[1:] > 0] - 1] = True
    ends = np.flatnonzero(last)
    starts = np.concatenate(([0], ends[:-1] + 1)) if len(ends) else ends
    return start[starts], end[ends], np.searchsorted(starts, first)


def chosen_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of words that stand for the passages around them: their hashes and first words."""
    runs, count, choice = hash_runs(words, WINDOW), len(words) - PASSAGE + 1, PASSAGE - WINDOW + 1
    if count <= 0:
        return runs[:0], np.zeros(0, np.int64)
    least, at = least_of(runs, choice), np.arange(count)
    least[at + PASSAGE > first[np.searchsorted(first, at, "right")]] = 0  # not into the next document
    edge = np.zeros(choice - 1, np.uint64)
    greatest = ~least_of(~np.concatenate([edge, least, edge]), choice)
    chosen = np.flatnonzero(runs == greatest)
    return runs[chosen], chosen


def _find(run: int):
    """Runs of sentences and of words.  Within a task, all but the first of equal runs are settled.

    The place of a run is twice its first sentence, or twice its first word and one.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def gathered() -> Iterator[pa.RecordBatch]:
            if held:
                columns = _in_order(*(np.concatenate(c) for c in zip(*held, strict=True)))
                held.clear()
                again = ~starts_of(columns[0]) if len(columns[0]) else np.zeros(0, bool)
                yield from pa.Table.from_arrays([*map(pa.array, columns), pa.array(again)], ["run", "row_id", "place", "again"]).to_batches(1 << 17)

        rows = 0
        for batch in batches:
            docs = batch.column("row_id").to_numpy()
            for at, _, data, bounds in slices(batch.column("text")):
                start, end, first = sentences(data, bounds)
                runs = hash_runs(hash_spans(data, start, end), run)
                row = np.searchsorted(first, np.arange(len(runs)), "right") - 1
                whole = np.arange(len(runs)) + run <= first[row + 1]  # not into the next document
                place = 2 * (np.arange(len(runs)) - first[row])
                held.append((runs[whole].view(np.int64), docs[at + row[whole]], place[whole]))
                words, first = hash_words(data, bounds, fold=False)
                runs, word = chosen_runs(words, first)
                row = np.searchsorted(first, word, "right") - 1
                held.append((runs.view(np.int64), docs[at + row], 2 * (word - first[row]) + 1))
                rows += len(held[-2][0]) + len(held[-1][0])
                if rows > _GATHER:
                    yield from gathered()
                    rows = 0
        yield from gathered()

    return find


def _in_order(runs: np.ndarray, docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
    order = np.lexsort((places, docs, runs))
    return runs[order], docs[order], places[order]


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places in each document where a run begins that occurred before."""
    batches = [b for b in batches if len(b)]
    if batches:
        runs, docs, places, again = (c.to_numpy() for c in pa.Table.from_batches(batches).columns)
        settled = docs[again], places[again]
        runs, docs, places = _in_order(runs[~again], docs[~again], places[~again])
        later = ~starts_of(runs) if len(runs) else again[:0]
        columns = np.concatenate([settled[0], docs[later]]), np.concatenate([settled[1], places[later]])
        yield from pa.Table.from_arrays([*map(pa.array, columns)], ["row_id", "place"]).to_batches(1 << 17)


def _remove(run: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, count, removed = batch.column("text").to_pylist(), np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            places = batch.column("places")
            for at, end_row, data, bounds in slices(batch.column("text")):
                start, _, first = sentences(data, bounds)
                word, _, first_word = word_spans(data, bounds)
                opens = np.append(np.searchsorted(word, start), len(word))
                count[at:end_row] = np.diff(first)
                for i in range(end_row - at):
                    if not places[at + i].is_valid:
                        continue
                    place, by_word = np.divmod(places[at + i].values.to_numpy(), 2)
                    sentence, passage = place[by_word == 0] + first[i], place[by_word == 1]
                    own = word[first_word[i] : first_word[i + 1]]
                    begin = np.concatenate([opens[sentence] - first_word[i], passage])
                    end = np.concatenate([opens[sentence + run] - first_word[i], passage + WINDOW])
                    size = len(own) + 1
                    gone = np.cumsum(np.bincount(begin, minlength=size) - np.bincount(end, minlength=size))[:-1] > 0
                    removed[at + i] = np.logical_or.reduceat(gone, opens[first[i] : first[i + 1]] - first_word[i]).sum()
                    stays = np.repeat(~gone, np.diff(own, append=bounds[i + 1]))
                    kept[at + i] = (data[bounds[i] : own[0]].tobytes() + data[own[0] : bounds[i + 1]][stays].tobytes()).decode()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.string()), pa.array(count), pa.array(removed)], ["doc_id", "text", "n_sentences", "n_removed"])

    return remove


def without_repeated_sentences(docs: DataFrame, run: int = 3) -> DataFrame:
    """Remove every run of ``run`` sentences, and every long passage, that occurred before.

    ``docs`` has ``doc_id`` and ``text``; ids may repeat or be null, and null ones come last.  The first of equal runs is the one in
    the smallest ``doc_id``, and the earliest there; it stays.  White space between words counts in
    sentences, white space between sentences does not.  No ``PASSAGE`` words in a row stay twice,
    wherever they begin, and white space does not count in them; at least ``WINDOW`` words of a
    repeated passage go, and a shorter one stays unless it has ``run`` sentences.  Returns
    ``doc_id``, ``text`` without the repeated words and the white space after them, ``n_sentences``
    and ``n_removed``, the number of sentences that lost words.  A null stays as it is.
    """
    docs = numbered(docs.select("doc_id", "text"))
    found = docs.where("text is not null").select("row_id", "text").mapInArrow(_find(run), "run bigint, row_id bigint, place bigint, again boolean")
    met = found.repartition(F.when(F.col("again"), F.xxhash64("row_id", "place")).otherwise(F.col("run")))
    places = written(met.mapInArrow(_settle, "row_id bigint, place bigint"), "sentences")
    places = places.groupBy("row_id").agg(F.collect_list("place").alias("places"))
    return docs.join(places, "row_id", "left").mapInArrow(_remove(run), "doc_id bigint, text string, n_sentences bigint, n_removed bigint")
