"""Array helpers for tasks that pair the rows of two blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def spread(first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every place of the ranges that start at ``first``: (range, place)."""
    of = np.repeat(np.arange(len(counts)), counts)
    return of, np.arange(len(of)) + (first - np.cumsum(counts) + counts)[of]


def steps(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Neighbouring rows whose sizes add up to about ``most``, or to that of one larger row."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // max(most, 1))) + 1
    yield from zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)])


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each of ``values`` is in the sorted ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values
