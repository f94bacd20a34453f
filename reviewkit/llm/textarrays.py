"""Words, hashes and character n-grams of many texts as numpy arrays.

Texts arrive as Arrow string arrays.  Their UTF-8 bytes lie in one buffer, so
word bounds and hashes of all texts come from a few array operations instead
of a Python loop over words.  Texts are handled in pieces of half a MB, always
whole; only a single text longer than that makes a larger piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 19
PIECE_TEXTS = 1 << 11

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, bool)  # ASCII letters and digits, and every byte of other characters
_LETTER[48:58] = _LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True

# Classes of bytes: runs of equal non-zero class are tokens.
WORDS = np.where(_SPACE, 0, 1).astype(np.uint8)
LETTERS = _LETTER.astype(np.uint8)
WORDS_AND_MARKS = np.where(_SPACE, 0, np.where(_LETTER, 1, 2)).astype(np.uint8)

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can choose a bucket."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


@dataclass
class Piece:
    """Whole texts ``first`` to ``last`` (exclusive) of an array, in ASCII lower case."""

    first: int
    last: int
    raw: np.ndarray      # bytes as they are
    data: np.ndarray     # bytes with A-Z in lower case
    bounds: np.ndarray   # start of each text in ``data``, and the end of the last


@dataclass
class Tokens:
    """Tokens of a piece: byte bounds, 64-bit hashes, and the first token of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


_powers: tuple[np.ndarray, np.ndarray] = (np.ones(0, np.uint64), np.ones(0, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, PIECE_BYTES)
        tables = []
        for base in (_ODD, _ODD_INVERSE):
            steps = np.full(size, base)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        if size > 4 * PIECE_BYTES:  # of one very long text: not kept
            return tables[0], tables[1]
        _powers = (tables[0], tables[1])
    return _powers


def pieces(texts: pa.Array | pa.ChunkedArray, size: int = PIECE_BYTES) -> Iterator[Piece]:
    """Consecutive runs of whole texts of at most about ``size`` bytes; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    for begin in range(0, len(texts), PIECE_TEXTS):  # filling nulls copies texts, so only a few at a time
        part = texts.slice(begin, PIECE_TEXTS).cast(pa.large_string()).fill_null("")
        n = len(part)
        _, offsets, data = part.buffers()
        offsets = np.frombuffer(offsets, np.int64, n + 1, part.offset * 8)
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        first = 0
        while first < n:
            last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
            last = min(max(last, first + 1), n)
            raw = data[offsets[first]:offsets[last]]
            yield Piece(begin + first, begin + last, raw, _LOWER[raw], offsets[first:last + 1] - offsets[first])
            first = last


def tokens(piece: Piece, classes: np.ndarray = WORDS) -> Tokens:
    """Runs of bytes of one class, with hashes that depend on the lower-cased bytes alone."""
    kind = classes[piece.raw]
    n = len(kind)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Tokens(none, none, np.zeros(0, np.uint64), np.zeros(len(piece.bounds), np.int64))
    change = np.empty(n + 1, bool)
    change[0] = change[n] = True
    np.not_equal(kind[1:], kind[:-1], out=change[1:n])
    change[piece.bounds] = True
    edges = np.flatnonzero(change)
    real = kind[edges[:-1]] != 0
    starts, ends = edges[:-1][real], edges[1:][real]
    return Tokens(starts, ends, range_hashes(piece.data, starts, ends), np.searchsorted(starts, piece.bounds))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes in each range, wherever the range lies."""
    n = len(data)
    up, down = _power_tables(n + 1)
    total = np.empty(n + 1, np.uint64)
    total[0] = 0
    np.cumsum(_BYTE_VALUES[data] * up[:n], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def gram_hashes(data: np.ndarray, n: int) -> np.ndarray:
    """32-bit hash of the ``n`` bytes from every position; the last ``n`` - 1 wrap round."""
    out = np.zeros(len(data), np.uint32)
    wide = data.astype(np.uint32)
    for k in range(n):
        out *= np.uint32(0x01000193)
        out += np.roll(wide, -k) if k else wide
    out ^= out >> np.uint32(15)
    out *= np.uint32(0x85EBCA6B)
    return out ^ (out >> np.uint32(13))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (rows of a matrix, or numbers) between consecutive bounds; 0 if empty."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), np.float64)
    full = np.flatnonzero(bounds[1:] > bounds[:-1])
    if len(full):
        out[full] = np.add.reduceat(values, bounds[full], axis=0, dtype=np.float64)
    return out


class Lookup:
    """Positions of known 64-bit hashes by their leading bits, checked against the whole hash."""

    def __init__(self, keys: np.ndarray) -> None:
        """``keys``: distinct hashes, those that matter most first; under 1% of the last may be left out."""
        self.keys = np.append(keys, np.uint64(0))
        bits = max(8, int(8 * len(keys)).bit_length())
        self.shifts = np.uint64(64 - bits), np.uint64(max(0, 64 - 2 * bits))
        self.mask = np.uint64((1 << bits) - 1)
        self.tables = []
        left = np.arange(len(keys))
        for shift in self.shifts:
            table = np.full(1 << bits, len(keys), np.int32)
            slots = self._slots(keys[left], shift)
            table[slots[::-1]] = left[::-1]
            self.tables.append(table)
            left = left[table[slots] != left]

    def _slots(self, hashes: np.ndarray, shift: np.uint64) -> np.ndarray:
        return ((hashes >> shift) & self.mask).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Position of each hash among the keys, or their number where it is unknown."""
        none = len(self.keys) - 1
        at = self.tables[0][self._slots(hashes, self.shifts[0])]
        at = np.where(self.keys[at] == hashes, at, none)
        miss = np.flatnonzero(at == none)
        second = self.tables[1][self._slots(hashes[miss], self.shifts[1])]
        at[miss] = np.where(self.keys[second] == hashes[miss], second, none)
        return at
