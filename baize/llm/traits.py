"""What the form of a text shows: shares of byte kinds, word lengths and repetition.

The traits say nothing about a document's topic, language label or source.  They are the inputs of
the quality classifier.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from baize.llm.words import hash_spans, slices, word_spans

_MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# Kinds of bytes whose shares are traits: capitals, small letters, digits, white space, bytes of
# other scripts, control bytes, and each mark on its own.
_KIND = np.full(256, 5, np.intp)
_KIND[65:91], _KIND[97:123], _KIND[48:58] = 0, 1, 2
_KIND[[9, 10, 11, 12, 13, 32]], _KIND[128:] = 3, 4
for _i, _mark in enumerate(_MARKS):
    _KIND[_mark] = 6 + _i
_KINDS = 6 + len(_MARKS)

COUNT = _KINDS + 8


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def _sums(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags)))
    return total[first[1:]] - total[first[:-1]]


def traits(column: pa.Array) -> np.ndarray:
    """A row of ``COUNT`` numbers for each text, most of them shares from 0 to 1.

    Shares are square roots, which sets a little apart from none.  A null, empty or blank text has
    zeros and a mark of its own.
    """
    out = np.zeros((len(column), COUNT), np.float32)
    for start, end, data, bounds in slices(column):
        rows, size = np.arange(end - start), np.diff(bounds)
        kinds = np.bincount(np.repeat(rows * _KINDS, size) + _KIND[data], minlength=len(rows) * _KINDS)
        begin, stop, first = word_spans(data, bounds)
        words, length = hash_spans(data, begin, stop, True), stop - begin
        count = np.diff(first)
        of = np.repeat(rows, count)
        again = np.zeros(len(words), bool)
        again[1:] = (words[1:] == words[:-1]) & (of[1:] == of[:-1])
        order = np.lexsort((words, of))
        new = np.ones(len(words), bool)
        new[1:] = (words[order][1:] != words[order][:-1]) | (of[1:] != of[:-1])
        marks = ~((_KIND[data[stop - 1]] < 3) | (_KIND[data[stop - 1]] == 4)) if len(stop) else again
        shouted = (_KIND[data[begin]] == 0) & (length > 1) & (_KIND[data[np.minimum(begin + 1, stop - 1)]] == 0) if len(stop) else again
        more = [
            _share(_sums(again, first), count),
            _share(_sums(new, first), count),
            _share(_sums(marks, first), count),
            _share(_sums(shouted, first), count),
            _share(_sums(length, first), count) / 20,
            _share(_sums(length == 1, first), count),
            np.log1p(count) / 10,
            count == 0,
        ]
        out[start:end, :_KINDS] = np.sqrt(_share(kinds.reshape(-1, _KINDS), size[:, None]))
        out[start:end, _KINDS:] = np.sqrt(np.stack(more, axis=1))
    return out
