"""Grouping of number pairs in numpy, for rows that one task gathers."""

from __future__ import annotations

import numpy as np


def starts_of(*columns: np.ndarray) -> np.ndarray:
    """Whether each row of sorted columns differs from the row before it."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = False
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return new


def group_pairs(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs sorted and without repeats, and the smallest value under each pair's key."""
    order = np.lexsort((values, keys))
    keys, values = keys[order], values[order]
    fresh = starts_of(keys, values)
    keys, values = keys[fresh], values[fresh]
    first = starts_of(keys)
    return keys, values, values[np.flatnonzero(first)[np.cumsum(first) - 1]] if len(keys) else values


def smallest_by(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each row, the smallest value in its group."""
    if not len(groups):
        return values
    order = np.lexsort((values, groups))
    first = starts_of(groups[order])
    out = np.empty_like(values)
    out[order] = values[order][np.flatnonzero(first)[np.cumsum(first) - 1]]
    return out
