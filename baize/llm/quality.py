"""A quality classifier learnt from good documents and unlabelled ones.

There are trusted good documents and web text of unknown quality, and no labelled bad documents.
The classifier minimises the non-negative unbiased risk: unlabelled documents count as bad ones,
less the share of that loss which good documents among them would cause.  How many of the
unlabelled documents are good is estimated first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baize.llm.traits import COUNT, traits


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass(frozen=True)
class Net:
    """A net with one hidden layer over standardised traits."""

    mean: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.maximum((x - self.mean) / self.scale @ a + b, 0) @ c + d[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(x).astype(np.float64))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 3000, hidden: int = 16, seed: int = 0) -> Net:
    """Minimise the non-negative risk under a given share of good documents, with Adam.

    When the estimated loss on bad documents falls below zero, the net has begun to learn the
    unlabelled sample by heart; that step goes back instead.
    """
    rng = np.random.default_rng(seed)
    both = np.concatenate([good, unlabelled])
    mean, scale = both.mean(0), both.std(0) + 0.02
    good, unlabelled = (good - mean) / scale, (unlabelled - mean) / scale
    width = good.shape[1]
    weights = [rng.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        p, u = good[rng.integers(0, len(good), 512)], unlabelled[rng.integers(0, len(unlabelled), 512)]
        x = np.concatenate([p, u])
        layer = np.maximum(x @ weights[0] + weights[1], 0)
        out = layer @ weights[2] + weights[3]
        as_good, as_bad = _sigmoid(out) - 1, _sigmoid(out)  # slopes of the logistic losses
        bad_loss = np.logaddexp(0, out[512:]).mean() - prior * np.logaddexp(0, out[:512]).mean()
        slope_bad = np.concatenate([-prior * as_bad[:512], as_bad[512:]]) / 512
        if bad_loss >= 0:
            slope = slope_bad + np.concatenate([prior * as_good[:512], np.zeros(512)]) / 512
        else:
            slope = -slope_bad
        back = np.outer(slope, weights[2]) * (layer > 0)
        grads = [x.T @ back, back.sum(0), layer.T @ slope, slope.sum(keepdims=True)]
        rate = 0.01 * (1 - step / (steps + 1))
        for w, g, m, v in zip(weights, grads, first, second, strict=True):
            g = g + 1e-4 * w
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Net(mean, scale, tuple(weights))


def levels(good: np.ndarray) -> np.ndarray:
    """Scores of good documents between which unlabelled ones are counted."""
    return np.quantile(good, np.linspace(0, 0.95, 200))


def estimate_prior(good: np.ndarray, counts: np.ndarray) -> float:
    """The share of good documents among the unlabelled, from scores that tell the two apart.

    ``counts`` has the number of unlabelled documents below the first of the :func:`levels` of
    ``good``, and from each level up to the next.  Above any level lies at least that share times the
    part of the good documents above it.  The bound is tightest where hardly any bad documents are
    left; its margin allows for chance.
    """
    above = 1 - np.searchsorted(np.sort(good), levels(good)) / len(good)
    found = np.cumsum(counts[::-1])[::-1][1:] / counts.sum()
    margin = np.sqrt(np.log(20) / 2) * (len(good) ** -0.5 + counts.sum() ** -0.5)
    best = np.argmin((found + margin) / above)
    return float(np.clip(found[best] / above[best], 0.01, 0.99))


def _count_levels(docs: DataFrame, unlabelled: DataFrame, net: Net, at: np.ndarray) -> np.ndarray:
    """How many of all unlabelled documents score between levels."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            level = np.searchsorted(at, net.logits(traits(batch.column("text"))), "right")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(level.astype(np.int32))], ["doc_id", "level"])

    scored = docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, level int")
    rows = scored.join(unlabelled.select("doc_id"), "doc_id", "left_semi").groupBy("level").count().collect()
    counts = np.zeros(len(at) + 1, np.int64)
    counts[[r["level"] for r in rows]] = [r["count"] for r in rows]
    return counts


def _traits_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = traits(batch.column("text")).reshape(-1)
        lists = pa.FixedSizeListArray.from_arrays(pa.array(rows), COUNT).cast(pa.list_(pa.float32()))
        yield pa.RecordBatch.from_arrays([lists], ["traits"])


def _sample(docs: DataFrame, ids: DataFrame, most: int) -> np.ndarray:
    """Traits of at most ``most`` of the named documents, picked by a hash of their ids."""
    ids = ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi").select("text")
    return np.array([r.traits for r in rows.mapInArrow(_traits_of, "traits array<float>").collect()], np.float64).reshape(-1, COUNT)


def learn_quality(docs: DataFrame, good: DataFrame, unlabelled: DataFrame, most: int = 10_000) -> Net | None:
    """Learn from trusted good documents and unlabelled ones, both named by ``doc_id``.

    The net is fitted to a sample of at most ``most`` of either.  The share of good documents among the
    unlabelled is taken over all of these.  Returns None when there are none of a kind.
    """
    some_good, some = _sample(docs, good, most), _sample(docs, unlabelled, most)
    if not len(some_good) or not len(some):
        return None
    # The share is read from good documents that the net has not seen.
    net = fit(some_good[::2], some[::2], 0.5)
    unseen = net.logits(some_good[1::2] if len(some_good) > 1 else some_good)
    return fit(some_good, some, estimate_prior(unseen, _count_levels(docs, unlabelled, net, levels(unseen))))


def score_quality(docs: DataFrame, net: Net | None) -> DataFrame:
    """Score every whole text from 0 (bad) to 1 (good): ``doc_id`` and ``score``, a row per row.

    Null, empty and blank texts are scored like any other, by their traits.  Without a net, every
    score is 0.5.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = net.score(traits(batch.column("text"))) if net else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")


def keep_good(docs: DataFrame, net: Net | None, least: float = 0.7) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose texts score at least ``least``.

    Without a net, all rows stay.
    """
    if not net:
        return docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(net.score(traits(batch.column("text"))) >= least))

    return docs.mapInArrow(run, docs.schema)
