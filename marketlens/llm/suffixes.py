"""Suffix sorting by prefix doubling: ranks of short prefixes give those of longer ones."""

from __future__ import annotations

import numpy as np


def _dense(values: np.ndarray) -> np.ndarray:
    """The rank of each value among the different ones, from 1."""
    order = np.argsort(values)
    ordered = values[order]
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.cumsum(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(values)])
    return ranks


def prefix_ranks(text: bytes, depth: int) -> np.ndarray:
    """Rank of every suffix of ``text`` by its first ``depth`` bytes (7 at least),
    from 1. Suffixes that agree in all of them have one rank."""
    size, known = len(text), 7
    words = np.ndarray(size, ">u8", text + bytes(8), 0, (1,)).astype(np.uint64)
    # A suffix that ends within the word precedes those that go on with zero bytes.
    words = words & np.uint64(0xFFFFFFFFFFFFFF00) | np.minimum(np.arange(size, 0, -1), known).astype(np.uint64)
    ranks = _dense(words)
    while known < min(depth, size) and ranks.max() < size:
        step = min(known, depth - known)
        ranks = _dense(ranks * (size + 1) + np.concatenate([ranks[step:], np.zeros(min(step, size), np.int64)]))
        known += step
    return ranks


def suffix_array(text: bytes) -> list[int]:
    """Starts of the suffixes of ``text`` in ascending order."""
    return np.argsort(prefix_ranks(text, len(text))).tolist() if text else []
