"""Lower-cased words of a text and 64-bit hashes of their shingles."""

from __future__ import annotations

import re

import numpy as np
from xxhash import xxh64_intdigest

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)

words_of = re.compile(r"\w+").findall


def word_hash(word: str) -> int:
    return xxh64_intdigest(word)


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words; no hash for a shorter text."""
    n = len(word_hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    mixed = np.zeros(n, np.uint64)
    for i in range(size):
        mixed = mixed * _MULTIPLIER + word_hashes[i : i + n]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX
    return mixed ^ mixed >> np.uint64(29)
