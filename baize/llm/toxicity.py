"""A toxicity classifier over bags of character n-grams, so that new misspellings are recognised.

A word's vector is the average of the vectors of its character n-grams, and a linear softmax turns
it into the chance that the word is toxic.  Both are learnt together.  Labels belong to documents,
not words: at first every word of a toxic document counts as toxic, and then only those that stand
out in it.  A document is as toxic as its worst word, so length hides nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baize.llm.words import hash_spans, hash_windows, slices

BUCKETS = 1 << 18
GRAMS = (3, 4, 5)
_SPLIT = np.zeros(256, bool)
_SPLIT[[*range(33), 127, *b".,:;!?\"()[]{}<>|/\\"]] = True
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[_SPLIT] = 32


Words = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _words(column: pa.Array) -> Iterator[Words]:
    """Slices of a text column: plain bytes, and each word's start, end and row in the column.

    A word takes in the blank before and after it, which marks where it begins and ends.
    """
    column = pc.binary_join_element_wise(" ", pc.fill_null(column, ""), " ", "")
    for first, _, data, bounds in slices(column):
        data = _PLAIN[data]
        blank = data == 32
        edge = np.flatnonzero(blank[1:] != blank[:-1])
        begin, stop = edge[::2], edge[1::2] + 2
        yield data, begin, stop, np.searchsorted(bounds, begin, "right") - 1 + first


def _buckets(data: np.ndarray, n: int) -> np.ndarray:
    return (hash_windows(data, n) >> np.uint64(8)).astype(np.int64) & (BUCKETS - 1)


@dataclass(frozen=True)
class Toxicity:
    """What each n-gram adds to the log-odds of a word, and of the document that has it."""

    gram: np.ndarray
    bias: float

    def worst(self, column: pa.Array) -> np.ndarray:
        """The log-odds of the most toxic word of each text; a text without words gets -20."""
        out = np.full(len(column), -20.0)
        for data, begin, stop, row in _words(column):
            total, count = np.zeros(len(begin)), np.zeros(len(begin))
            for n in GRAMS:
                sums = np.concatenate(([0.0], np.cumsum(self.gram[_buckets(data, n)], dtype=np.float64)))
                last = np.maximum(stop - n + 1, begin)  # a word shorter than n has none
                total += np.where(last > begin, sums[np.minimum(last, len(sums) - 1)] - sums[np.minimum(begin, len(sums) - 1)], 0)
                count += last - begin
            np.maximum.at(out, row, total / count + self.bias)
        return out

    def score(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.worst(column), -50, 50)))


def _vocabulary(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The n-gram buckets of each distinct word and where they start, and which row has which word."""
    names, rows, grams, sizes = [], [], [], []
    known = np.zeros(0, np.uint64)
    for data, begin, stop, row in _words(column):
        # Words share the blank between them, so they are hashed without it.
        name = hash_spans(data, begin + 1, stop - 1)
        names.append(name)
        rows.append(row)
        fresh, at = np.unique(name, return_index=True)
        at = at[~np.isin(fresh, known)]
        known = np.concatenate([known, name[at]])
        size = np.zeros(len(at), np.int64)
        parts = []
        for n in GRAMS:
            count = np.maximum(stop[at] - begin[at] - n + 1, 0)
            offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            parts.append((np.repeat(np.arange(len(at)), count), _buckets(data, n)[np.repeat(begin[at], count) + offset]))
            size += count
        owner, gram = (np.concatenate(x) for x in zip(*parts, strict=True))
        grams.append(gram[np.argsort(owner, kind="stable")])
        sizes.append(size)
    start = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
    order = np.argsort(known)
    word = order[np.searchsorted(known[order], np.concatenate(names))]
    pairs = np.unique(np.concatenate(rows) * len(known) + word)
    return np.concatenate(grams), start, pairs // len(known), pairs % len(known)


def train(column: pa.Array, toxic: np.ndarray) -> Toxicity:
    """Learn from whole texts and their labels; there must be texts of both kinds, with words.

    The log-odds at which a document counts as toxic come from a fifth of the texts, from which the
    words are not learnt.
    """
    apart = np.zeros(len(toxic), bool)
    for kind in (True, False):
        own = np.flatnonzero(toxic == kind)
        apart[own[4::5]] = True
    model = _train(column.filter(pa.array(~apart)), toxic[~apart])
    if not toxic[apart].any() or toxic[apart].all():
        apart[:] = True  # too few texts to set any apart
    threshold = _threshold(model.worst(column.filter(pa.array(apart))), toxic[apart])
    return Toxicity(model.gram, model.bias - threshold)


def _train(column: pa.Array, toxic: np.ndarray, width: int = 8, rounds: int = 4, steps: int = 500, seed: int = 0) -> Toxicity:
    rng = np.random.default_rng(seed)
    grams, start, row, word = _vocabulary(column)
    words = len(start) - 1
    seen = np.bincount(word, minlength=words)
    bad = toxic[row]
    # To begin with, an n-gram is as toxic as the documents that it occurs in.
    size = np.diff(start)
    found = np.bincount(grams, np.repeat(seen, size), BUCKETS)
    share = (np.bincount(grams, np.repeat(np.bincount(word[bad], minlength=words), size), BUCKETS) + 3 * toxic.mean()) / (found + 3)
    odds = np.log(share / (1 - share))
    vectors = rng.normal(0, 0.1, (BUCKETS, width)).astype(np.float32)
    softmax = rng.normal(0, 0.5, (width, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    pace, softmax_pace, bias_pace = np.full(BUCKETS, 1e-6, np.float32), 1e-6, 1e-6
    for _ in range(rounds):
        # In a toxic document, the words that stand out carry the label.
        chance = np.add.reduceat(odds[grams], start[:-1]) / size
        worst = np.full(len(column), -np.inf)
        np.maximum.at(worst, row, chance[word])
        marked = np.bincount(word[bad & (chance[word] >= np.minimum(worst[row] - 0.2, 1))], minlength=words) / seen
        # Few words are toxic: a quarter of each batch is drawn from those, by how often they occur.
        draws = [(256, marked * seen), (768, np.sqrt(seen))]
        draws = [(n, np.cumsum(weight) / weight.sum()) for n, weight in draws]
        for _ in range(steps):
            batch = np.concatenate([np.searchsorted(total, rng.random(n), "right") for n, total in draws])
            count = size[batch]
            first = np.cumsum(count) - count
            ids = grams[np.repeat(start[batch] - first, count) + np.arange(count.sum())]
            mean = np.add.reduceat(vectors[ids], first) / count[:, None]
            out = mean @ softmax + bias
            out = np.exp(out - out.max(1, keepdims=True))
            out /= out.sum(1, keepdims=True)
            target = np.stack([1 - marked[batch], marked[batch]], axis=1)
            slope = (out - target).astype(np.float32)
            back = (slope @ softmax.T) / count[:, None]
            used, place = np.unique(ids, return_inverse=True)
            of = np.repeat(np.arange(len(batch)), count)
            grad = np.stack([np.bincount(place, column[of]) for column in back.T], axis=1)
            pace[used] += (grad * grad).sum(1)
            vectors[used] -= 0.3 * grad / np.sqrt(pace[used])[:, None]
            step = mean.T @ slope / len(batch)
            softmax_pace += float((step * step).sum())
            softmax -= 0.2 * step / np.sqrt(softmax_pace)
            bias_step = slope.mean(0)
            bias_pace += float((bias_step * bias_step).sum())
            bias -= 0.2 * bias_step / np.sqrt(bias_pace)
        odds = vectors @ (softmax[:, 1] - softmax[:, 0])
    return Toxicity(odds.astype(np.float32), float(bias[1] - bias[0]))


def _threshold(x: np.ndarray, y: np.ndarray) -> float:
    """The value that divides labelled values with the fewest errors, low in the widest such gap.

    Harmless words are many and well known; misspelt and rare insults fall into the gap.
    """
    order = np.argsort(x)
    x, y = x[order], y[order]
    errors = np.concatenate(([0], np.cumsum(y))) + np.concatenate((np.cumsum(~y[::-1])[::-1], [0]))
    edges = np.concatenate(([x[0] - 1], x, [x[-1] + 1]))
    best = np.flatnonzero(errors == errors.min())
    widest = best[np.argmax(edges[best + 1] - edges[best])]
    return float(edges[widest] + (edges[widest + 1] - edges[widest]) / 4)


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = 2000) -> Toxicity | None:
    """Learn from the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic`` 0 or 1) names.

    Learns from at most ``most`` documents of either kind, picked by a hash of their ids; null
    labels are ignored.  Returns None when there are no worded texts of one kind.
    """
    ids = labels.where("toxic in (0, 1)").select("doc_id", "toxic").distinct()
    picked = [ids.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for kind in (0, 1)]
    rows = docs.select("doc_id", "text").where(r"text rlike '[^\\s\\p{Punct}]'").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    table = rows.select("text", "toxic").toArrow()
    toxic = table.column("toxic").to_numpy() == 1
    return train(table.column("text").combine_chunks(), toxic) if toxic.any() and not toxic.all() else None


def score_toxicity(docs: DataFrame, model: Toxicity | None) -> DataFrame:
    """Score every whole text from 0 (harmless) to 1 (toxic): ``doc_id`` and ``score``.

    A null, empty or wordless text gets the lowest score.  Without a model, every score is 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(batch.column("text")) if model else np.zeros(len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")
