"""Word splitting and hashing over Arrow text columns, without a Python object per word.

Documents reach the operators as Arrow batches.  ``slices`` hands them on as flat byte arrays of
bounded size, and ``hash_words`` finds and hashes every word of such an array with a handful of
numpy passes.  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at once: each needs a few temporary 8-byte numbers.
SLICE_BYTES = 1 << 21

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base & (2**64 - 1), np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_POWERS = {base: _powers(base, SLICE_BYTES) for base in (_BASE, pow(_BASE, -1, 2**64))}


def _power_table(base: int, n: int) -> np.ndarray:
    """Powers of an odd number modulo 2**64; only a single word beyond the slice size needs more."""
    return _POWERS[base][:n] if n <= SLICE_BYTES else _powers(base, n)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the row bounds in them; null rows are empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole rows of at most ``limit`` bytes (a longer row stands alone).

    Yields first row, end row, their bytes, and the row bounds within those bytes.
    """
    data, bounds = text_bytes(column)
    first, rows = 0, len(bounds) - 1
    while first < rows:
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield first, end, data[bounds[first] : bounds[end]], bounds[first : end + 1] - bounds[first]
        first = end


def _hash_block(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[_FOLD[data] if fold else data] * _power_table(_BASE, len(data)), out=sums[1:])
    back = _power_table(pow(_BASE, -1, 2**64), len(data))
    return mix((sums[ends] - sums[starts]) * back[starts])


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """64-bit hashes of ascending, non-overlapping spans of ``data``; ``fold`` lower-cases A-Z."""
    out, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        low = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, low + SLICE_BYTES, "right")))
        high = ends[upto - 1]
        out[at:upto] = _hash_block(data[low:high], starts[at:upto] - low, ends[at:upto] - low, fold)
        at = upto
    return out


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs of bytes that are not ASCII white space), and the first
    word of each row; rows never share a word."""
    word = ~_SPACE[data]
    before = np.empty_like(word)
    before[:1] = False
    before[1:] = word[:-1]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    before[inner] = False
    starts = np.flatnonzero(word & ~before)
    after = np.empty_like(word)
    after[-1:] = False
    after[:-1] = word[1:]
    after[inner - 1] = False
    ends = np.flatnonzero(word & ~after) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def hash_words(data: np.ndarray, bounds: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and where each row's words begin among them."""
    starts, ends, first = word_spans(data, bounds)
    return hash_spans(data, starts, ends, fold), first


def hash_runs(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` consecutive words, by first word; fewer words give none."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = words[:count].copy()
    for i in range(1, n):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += words[i : i + count]
    return mix(out)


def hash_windows(data: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` bytes, by first byte."""
    count = len(data) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _power_table(_BASE, len(data)), out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * _power_table(pow(_BASE, -1, 2**64), len(data))[:count])


def least_of(values: np.ndarray, run: int) -> np.ndarray:
    """The smallest of every ``run`` consecutive values."""
    size = 1
    while 2 * size <= run:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = run - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values
