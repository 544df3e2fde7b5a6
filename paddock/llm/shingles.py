"""Sets of word shingles as sorted arrays of 64-bit hashes, computed a whole text at a time."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2**64
MASK = (1 << 64) - 1


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, BASE, dtype=np.uint64)
    down = np.full(size, pow(BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted different hashes of every ``words`` successive words; of all words together if there are fewer.

    Words are separated by ASCII white space and compared with A-Z in lower case.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    solid = np.concatenate([[False], (data != 32) & ((data < 9) | (data > 13)), [False]])
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _powers(1 << max(20, len(data).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * up[: len(data)], dtype=np.uint64)])
    word = _mixed((sums[ends] - sums[starts]) * down[starts])
    n = min(words, len(word))
    total = np.zeros(len(word) - n + 1, np.uint64)
    for i in range(n):
        total = _mixed(total + np.uint64(i + 1)) ^ word[i : i + len(total)]
    return np.unique(_mixed(total))
