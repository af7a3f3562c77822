"""Vectorised 64-bit hashes of words and word n-grams for code inside tasks.

Words are runs of bytes other than ASCII white space. A batch of UTF-8 texts is
hashed in one go: no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)
# Bytes of text hashed at a time; a longer single text is hashed whole.
CHUNK_BYTES = 4 << 20
CHUNK_TEXTS = 1 << 16


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def chunks(texts: list[bytes | None]) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into runs ``(from, to)`` of bounded total size."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or b"")
        if size >= CHUNK_BYTES or i + 1 - start >= CHUNK_TEXTS:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def hash_words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one more at the end)."""
    joined = b" ".join([text or b"" for text in texts]) + b" "
    data = np.frombuffer(joined, dtype=np.uint8)
    inside = np.concatenate([[False], ~WHITE_SPACE[data]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    offsets = np.cumsum([0] + [len(text or b"") + 1 for text in texts])
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), bounds
    begins = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum()), dtype=np.int32) - np.repeat(begins.astype(np.int32), lengths)
    powers = np.cumprod(np.full(int(lengths.max()), BASE, dtype=np.uint64))
    codes = BYTE_CODES[data[inside[1:]]] * powers[within]
    return mix(np.add.reduceat(codes, begins)), bounds


def ngrams(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on (text borders are ignored)."""
    count = max(0, len(words) - size + 1)
    out = np.zeros(count, dtype=np.uint64)
    for i in range(size if count else 0):
        out = out * BASE + words[i:i + count]
    return mix(out)


def room(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word: the index of its text, and how many words of it follow, itself included."""
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, bounds[1:][owner] - np.arange(bounds[-1])


def positions(group_lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive groups begins."""
    return np.cumsum(group_lengths) - group_lengths
