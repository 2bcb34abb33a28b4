"""64-bit hashes of words and word shingles, computed in numpy over whole texts."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
BLOCK = 1 << 18
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
STEP = np.uint64(0xD6E8FEB86659FD93)


def powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, base, dtype=np.uint64))])


UP, DOWN = powers(BASE, BLOCK), powers(INVERSE, BLOCK)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end byte of every word between ASCII white space."""
    gap = np.ones(len(data) + 2, dtype=bool)
    np.logical_or(data == 32, data - np.uint8(9) < 5, out=gap[1:-1])
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word of a UTF-8 text of any length.

    A word's hash is a polynomial over its bytes, taken from running sums;
    these are built in blocks, so memory follows the number of words.  Words
    longer than a block are hashed as the sum of their parts.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    starts, ends = word_spans(data)
    sums = np.zeros(len(starts), dtype=np.uint64)
    for at in range(0, len(data), BLOCK):
        part = data[at : at + BLOCK]
        running = np.concatenate([[np.uint64(0)], np.cumsum((part + np.uint64(1)) * UP[: len(part)], dtype=np.uint64)])
        first, last = np.searchsorted(ends, at, side="right"), np.searchsorted(starts, at + len(part))
        low = np.maximum(starts[first:last] - at, 0)
        high = np.minimum(ends[first:last] - at, len(part))
        # Where a word goes on from an earlier block, its bytes keep their place in the word.
        ahead = UP[np.minimum(np.maximum(at - starts[first:last], 0), BLOCK)]
        sums[first:last] += (running[high] - running[low]) * DOWN[low] * ahead
    return starts, ends, mixed(sums)


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of the whole text if it has fewer."""
    size = min(size, len(words))
    total = np.full(max(1, len(words) - size + 1), size, dtype=np.uint64)
    for offset in range(size):
        total = total * STEP + words[offset : offset + len(total)]
    return mixed(total)
