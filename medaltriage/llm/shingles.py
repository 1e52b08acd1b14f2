"""Sets of hashed word shingles of whole texts, computed with NumPy inside tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return; A-Z count as a-z.  Words and shingles are 64-bit hashes.
"""

from __future__ import annotations

from functools import cache

import numpy as np

BLOCK_BYTES = 1 << 18
_STEP = 0x9E3779B97F4A7C15


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Value per byte, white-space flag per byte, powers of the base and of its inverse."""
    values = np.random.default_rng(20260101).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    blank = np.zeros(256, dtype=bool)
    blank[[9, 10, 11, 12, 13, 32]] = True
    values[blank] = 0
    return values, blank, _powers(_STEP, BLOCK_BYTES), _powers(pow(_STEP, -1, 1 << 64), BLOCK_BYTES)


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word of the text, in order.  Works through blocks that end between
    words, so memory beyond the result is bounded by the block or the longest word."""
    values, blank, powers, inverses = _tables()
    data, found, start = np.frombuffer(text, dtype=np.uint8), [], 0
    while start < len(data):
        end = min(start + BLOCK_BYTES, len(data))
        if end < len(data):
            gaps = np.flatnonzero(blank[data[start:end]])
            if len(gaps):
                end = start + int(gaps[-1]) + 1
            else:
                while end < len(data) and not blank[data[end]]:
                    end += 1
        part = data[start:end]
        if len(part) > len(powers):
            powers, inverses = _powers(_STEP, len(part)), _powers(pow(_STEP, -1, 1 << 64), len(part))
        sums = np.concatenate(([np.uint64(0)], np.cumsum(values[part] * powers[: len(part)], dtype=np.uint64)))
        edges = np.flatnonzero(np.diff(np.concatenate(([True], blank[part], [True]))))
        first, last = edges[::2], edges[1::2]
        found.append(mix((sums[last] - sums[first]) * inverses[first] + (last - first).astype(np.uint64)))
        start = end
    return np.concatenate(found) if found else np.empty(0, dtype=np.uint64)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``width`` words.  A text of fewer words
    gives its whole word sequence as one shingle; without words the set is empty."""
    words = word_hashes((text or "").encode("utf-8", "surrogatepass"))
    if not len(words):
        return words
    size = min(width, len(words))
    joined = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for at in range(size):
        joined = joined * np.uint64(0xD6E8FEB86659FD93) + words[at: len(words) - size + 1 + at]
    return np.unique(mix(joined))
