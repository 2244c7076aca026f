"""Word splitting and rolling hashes used inside tasks.

A word is a longest run of bytes other than the six ASCII white-space bytes,
which is the same as a run of ``[^\\x20\\x09-\\x0D]`` characters, because no
other UTF-8 character contains those bytes. Texts arrive as UTF-8 bytes, so
nothing is decoded. Hashes are 64-bit polynomials over odd bases, taken from
running sums, so hashing every window of a text costs one pass.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

IN_WORD = np.ones(256, dtype=bool)
IN_WORD[[9, 10, 11, 12, 13, 32]] = False

BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD1B54A32D192ED03
SECOND_BASE = 0xAEF17502108EF2D9


@lru_cache(maxsize=64)
def _power_table(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    tables = []
    for factor in (base, pow(base, -1, 1 << 64)):
        steps = np.full(size, factor, dtype=np.uint64)
        steps[0] = 1
        tables.append(np.cumprod(steps, dtype=np.uint64))
    return tables[0], tables[1]


def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo 2**64, ``size`` of each."""
    room = max(4096, 1 << (size - 1).bit_length())
    up, down = _power_table(base, room) if room <= 1 << 20 else _power_table.__wrapped__(base, size)
    return up[:size], down[:size]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte offsets of the words of ``text``."""
    inside = np.zeros(len(text) + 2, dtype=bool)
    inside[1:-1] = IN_WORD[np.frombuffer(text, dtype=np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash per word, in text order."""
    starts, ends = word_bounds(text)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    up, down = _powers(BYTE_BASE, len(text))
    sums = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum((np.frombuffer(text, dtype=np.uint8) + np.uint64(1)) * up, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def window_hashes(words: np.ndarray, length: int, base: int = WORD_BASE) -> np.ndarray:
    """Hashes of all windows of ``length`` consecutive words; none if there are fewer words."""
    count = len(words) - length + 1
    if count < 1:
        return np.empty(0, dtype=np.uint64)
    up, down = _powers(base, len(words))
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up, out=sums[1:])
    return mixed((sums[length:] - sums[:count]) * down[:count])


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return values.view(np.int64)
