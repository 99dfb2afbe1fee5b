"""Hashes of words, word sequences and byte strings at every position of a text.

All are polynomials modulo 2^64 with a random value per byte, so equal content
has equal hashes wherever it stands, and one pass of array operations gives
the hash of every window.
"""

from __future__ import annotations

import functools

import numpy as np

_RANDOM = np.random.Generator(np.random.PCG64(20))
VALUES = _RANDOM.integers(1, 1 << 64, 256, np.uint64) | np.uint64(1)
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
WORD_VALUES = np.where(SPACE, np.uint64(0), VALUES)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


@functools.lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(size - 1, base, np.uint64)))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the power of 0, 1, ..., n - 1."""
    return _powers(base, max(1 << 17, 1 << max(0, n - 1).bit_length()))[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """The hashes with every bit spread over all others."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word (a run without ASCII white space)."""
    space = SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]])) if len(data) else np.zeros(0, np.intp)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    ends = np.append(starts[1:], len(data))
    offset = np.arange(starts[0], len(data)) - np.repeat(starts, ends - starts)
    terms = WORD_VALUES[data[starts[0]:]] * powers(BASE, int(offset.max()) + 1)[offset]
    return mixed(np.add.reduceat(terms, starts - starts[0])), starts


def sequences(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of every window of ``length`` values; none if there are fewer."""
    n = len(values)
    if n < length or not n:
        return np.zeros(0, np.uint64)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(BASE, n))])
    return mixed((total[length:] - total[:n - length + 1]) * powers(INVERSE, n - length + 1))


def window_minima(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring keys."""
    span = 1
    while 2 * span <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    return np.minimum(keys[:len(keys) - (width - span)], keys[width - span:]) if width > span else keys


def anchors(grams: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` grams, the position of the one whose hash is smallest.

    The choice depends on the window's content alone (the first of equal ones
    wins), so equal windows have their anchor at the same place.
    """
    if len(grams) < width:
        return np.zeros(0, np.int64)
    keys = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    return (window_minima(keys, width) & np.uint64(0xFFFFFFFF)).astype(np.int64)
