"""Hashed words and word shingles of a text, as numpy arrays."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range (the splitmix64 finisher)."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


#: What a byte does to a word: ASCII punctuation and control characters are left out, white space ends it.
OMITTED, SPACE, PART = range(3)
BYTE_KINDS = np.full(256, OMITTED, np.uint8)
BYTE_KINDS[[*range(ord("a"), ord("z") + 1), *range(ord("0"), ord("9") + 1), *range(0x80, 0x100)]] = PART
BYTE_KINDS[list(b" \t\n\v\f\r")] = SPACE
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
#: Powers of an odd number, so that the order of a word's bytes counts; they repeat in words over 65,536 bytes.
POWERS = np.multiply.accumulate(np.full(1 << 16, 0x9E3779B97F4A7C15, np.uint64))


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's words in order, without case and ASCII punctuation.

    Words end at ASCII white space; runs of punctuation alone are no words.
    """
    raw = np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8)
    kinds = BYTE_KINDS[raw]
    kept = kinds != OMITTED
    raw, part = raw[kept], kinds[kept] == PART
    begins = part.copy()
    begins[1:] &= ~part[:-1]
    letters, starts = raw[part], np.flatnonzero(begins[part])
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(len(letters)) - np.repeat(starts, np.diff(starts, append=len(letters)))
    return mix(np.add.reduceat(BYTE_VALUES[letters] * POWERS[place & 0xFFFF], starts))


def shingles(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """One hash per run of `width` words, in order; a shorter text is a single run."""
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    total = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(width):
            total = (total ^ words[k:k + n]) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k)
    return mix(total)
