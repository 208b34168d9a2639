"""Sets of word n-grams as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
PIECE_BYTES = 1 << 21
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
SPACE = np.isin(np.arange(256), [*range(9, 14), 32])
BYTE_VALUE = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def powers(n: int, base: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n - 1, base, np.uint64)), dtype=np.uint64)


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word: a run of bytes other than ASCII white space, with A-Z in lower case."""
    raw = LOWER[np.frombuffer(data, np.uint8)]
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    edge = np.diff(np.concatenate([[True], SPACE[raw], [True]]).astype(np.int8))
    start, end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    size = max(PIECE_BYTES, 1 << len(raw).bit_length())
    sums = np.append(np.uint64(0), np.cumsum(BYTE_VALUE[raw] * powers(size, FACTOR)[:len(raw)], dtype=np.uint64))
    inverse = powers(size, pow(FACTOR, -1, 1 << 64))
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64)), start


def text_word_hashes(text: bytes) -> np.ndarray:
    """Word hashes of a text of any length, read in pieces that end at white space."""
    hashes, at = [], 0
    while at < len(text):
        end = at + PIECE_BYTES
        while end < len(text) and not SPACE[text[end]]:
            end += 1
        hashes.append(word_hashes(text[at:end])[0])
        at = end
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)


def join_words(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of each run of ``n`` words."""
    out = words[:len(words) - n + 1]
    for k in range(1, n):
        out = mix(out) + words[k:len(words) - n + 1 + k]
    return mix(out + np.uint64(n))


def shingle_sets(texts: list[str | None], n: int) -> list[np.ndarray]:
    """Each text's distinct ``n``-word shingles in ascending order of their hash.

    A text of fewer words has its whole word sequence as its only shingle; without words the set is empty.
    """
    data = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    words: list[np.ndarray] = []
    group: list[bytes] = []

    def flush() -> None:
        if group:
            hashes, start = word_hashes(b" ".join(group))
            ends = np.cumsum([len(t) + 1 for t in group])
            words.extend(np.split(hashes, np.searchsorted(start, ends[:-1])))
            group.clear()

    waiting = 0
    for t in data:
        if len(t) > PIECE_BYTES // 2 or waiting + len(t) + 1 > PIECE_BYTES // 2:
            flush()
            waiting = 0
        if len(t) > PIECE_BYTES // 2:
            words.append(text_word_hashes(t))
        else:
            group.append(t)
            waiting += len(t) + 1
    flush()
    return [np.unique(join_words(w, min(n, len(w)))) if len(w) else w for w in words]
