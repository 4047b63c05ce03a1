"""Word and shingle hashes of texts, and MinHash signatures, as numpy arrays."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values; one-to-one."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words; empty if there are fewer words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = mixed(out * MIX + hashes[i : i + n])
    return out


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct ``size``-word shingles of a text, A-Z in lower case.

    A text of fewer words has one shingle, the whole sequence; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.unique(window_hashes(word_hashes(words), min(size, len(words)))) if words else np.empty(0, np.uint64)


def minhashes(hashes: np.ndarray, count: int) -> np.ndarray:
    """``count`` minima, each under another multiplication of the hashes' upper 32 bits."""
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 2**31, count, np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 2**32, count, np.uint32)
    top = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.full(count, 2**32 - 1, np.uint32)
    for i in range(0, len(top), 1024):  # bounded memory for long texts
        np.minimum(out, (top[i : i + 1024, None] * factors + shifts).min(axis=0), out=out)
    return out
