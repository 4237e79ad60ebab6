"""Hashes of words and of word shingles, many texts at once.

Words are the runs between ASCII white space, A-Z in lower case. A text of fewer
words than a shingle takes has one shingle, all its words; one without words has none.
"""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash

SHINGLE_WORDS = 5
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers evenly (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").lower().split()


def text_key(words: list[bytes]) -> int:
    """A signed 64-bit key that texts of the same words share."""
    return int.from_bytes(hashlib.md5(b" ".join(words)).digest()[:8], "little", signed=True)


def hash_words(words: list[list[bytes]]) -> np.ndarray:
    """Hashes of all words of all texts in a row."""
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(w) for ws in words for w in ws), np.uint64, sum(map(len, words)))


def window_hashes(hashes: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every ``width``-word window; short texts give one window of all their words."""
    text = np.repeat(np.arange(len(counts)), counts)
    ends = np.repeat(np.cumsum(counts), counts)
    at = np.arange(len(hashes))
    starts = np.flatnonzero((at + width <= ends) | ((counts[text] < width) & (at == ends - counts[text])))
    out = np.zeros(len(starts), np.uint64)
    for k in range(width):
        inside = starts + k < ends[starts]
        out = np.where(inside, mix(out * _PRIME + hashes[np.minimum(starts + k, len(hashes) - 1)]), out)
    return out, text[starts]


def distinct_shingles(words: list[list[bytes]], width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles: hash and text number."""
    counts = np.array([len(w) for w in words], np.int64)
    hashes, text = window_hashes(hash_words(words), counts, width)
    _, first = np.unique(hashes + mix(text.astype(np.uint64) + np.uint64(1)), return_index=True)
    order = np.argsort(text[first], kind="stable")
    return hashes[first][order], text[first][order]


def local_minima(hashes: np.ndarray, group: np.ndarray, width: int) -> np.ndarray:
    """Where a hash is the least of some ``width`` neighbouring ones of its group (numbered, ascending).

    Equal runs of ``width`` hashes have a marked place in common.
    """
    if not len(hashes):
        return np.zeros(0, bool)
    at = np.arange(len(hashes)) + group * width  # groups stand apart, so that none sees the next one
    least = np.full(at[-1] + width + 1, np.iinfo(hashes.dtype).max, hashes.dtype)
    least[at] = hashes
    span = 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least, np.r_[least[step:], least[:step]])
        span += step
    span = 1
    while span < width:
        step = min(span, width - span)
        least = np.maximum(least, np.r_[least[-step:], least[:-step]])
        span += step
    return least[at] == hashes
