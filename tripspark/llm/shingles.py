"""Hashed shingles of many texts at once, as numpy arrays, and their Jaccard similarity."""

from __future__ import annotations

import numpy as np
import pandas as pd

WORDS = 5
SIMILARITY = 0.8
COLUMNS_AT_ONCE = 4096
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mixed_bits(x: np.ndarray) -> np.ndarray:
    """A finaliser for 64-bit hashes (splitmix64): near inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def numbered(owner: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Makes repeated items of an owner distinct by their occurrence number; returned sorted by owner and item.

    The Jaccard similarity of the resulting sets is the weighted similarity of the counts.
    """
    order = np.lexsort((item, owner))
    owner, item = owner[order], item[order]
    start = np.ones(len(item), bool)
    start[1:] = (item[1:] != item[:-1]) | (owner[1:] != owner[:-1])
    at = np.arange(len(item))
    occurrence = at - np.maximum.accumulate(np.where(start, at, 0))
    return owner, mixed_bits(item + occurrence.astype(np.uint64) * GOLDEN)


def shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """``(index of the text, hash)`` of each shingle occurrence, repeats numbered.

    Words are separated by white space. A text of fewer than five words is one shingle; null and
    blank texts have none.
    """
    words = [(t or "").split() for t in texts]
    length = np.array([len(w) for w in words], np.int64)
    flat = np.array([w for ws in words for w in ws], object)
    if not len(flat):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashed = pd.util.hash_array(flat, categorize=True)
    owner = np.repeat(np.arange(len(texts)), length)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(length) - length, length)
    total = mixed_bits(hashed)
    for k, step in enumerate(np.arange(1, WORDS, dtype=np.uint64) * GOLDEN, 1):
        # A word k places on belongs to the same text if its own place is at least k.
        total[: max(len(flat) - k, 0)] += np.where(place[k:] >= k, mixed_bits(hashed[k:] + step), np.uint64(0))
    starts = place < np.maximum(length - WORDS + 1, 1)[owner]
    return numbered(owner[starts], total[starts])


def keyed(owner: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, np.uint64]:
    """Sorted numbers with the owner in the higher bits and as much of the item's hash as fits below, and the lower bits' number.

    Plain numbers sort many times faster than pairs.
    """
    low = np.uint64(64 - int(owner.max(initial=0) + 1).bit_length())
    return np.sort(owner.astype(np.uint64) << low | item >> np.uint64(64) - low), low


def distinct(owner: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each owner's items without repeats, sorted by owner; the items' hashes lose the bits that number owners."""
    key, low = keyed(owner, item)
    key = key[np.append(True, key[1:] != key[:-1])[: len(key)]]
    return (key >> low).astype(np.int64), key << np.uint64(64) - low


def similar_pairs(owner: np.ndarray, item: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of ``n`` sets, given as ``(owner, item)``, whose Jaccard similarity is ``SIMILARITY`` or more."""
    size = np.bincount(owner, minlength=n)
    _, column, count = np.unique(item, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    width = int(column[-1]) + 1 if len(column) else 0
    for at in range(0, width, COLUMNS_AT_ONCE):
        lo, hi = np.searchsorted(column, [at, at + COLUMNS_AT_ONCE])
        block = np.zeros((n, min(COLUMNS_AT_ONCE, width - at)), np.float32)
        block[owner[lo:hi], column[lo:hi] - at] = 1
        common += block @ block.T
    return np.nonzero(np.triu(common >= SIMILARITY * (size[:, None] + size - common) - 1e-3, 1))


def similar_couples(owner: np.ndarray, item: np.ndarray, first: np.ndarray, n: int) -> np.ndarray:
    """Those sets of ``first`` that are similar to the next set. No set is in two couples; there are ``n`` sets."""
    couple = np.full(n, -1)
    couple[first] = couple[first + 1] = np.arange(len(first))
    size = np.bincount(owner, minlength=n)
    of = couple[owner]
    key, low = keyed(of[of >= 0], item[of >= 0])
    common = np.bincount((key[1:][key[1:] == key[:-1]] >> low).astype(np.int64), minlength=len(first))
    return first[common >= SIMILARITY * (size[first] + size[first + 1] - common) - 1e-3]


def similar_in_tiles(owner: np.ndarray, item: np.ndarray, tile: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The similar pairs inside each run of equal numbers in ``tile``, which has one entry per set.

    ``owner`` and ``item`` are sorted by owner and have no repeats.
    """
    ends = np.append(np.flatnonzero(np.diff(tile)) + 1, len(tile))
    starts = np.append(0, ends[:-1])
    # Most tiles have two sets, and all of these are compared together.
    couples = similar_couples(owner, item, starts[ends - starts == 2], len(tile))
    found = [(couples, couples + 1)]
    larger = ends - starts > 2
    for first, end in zip(starts[larger].tolist(), ends[larger].tolist(), strict=True):
        lo, hi = np.searchsorted(owner, [first, end])
        a, b = similar_pairs(owner[lo:hi] - first, item[lo:hi], end - first)
        found.append((a + first, b + first))
    a, b = map(np.concatenate, zip(*found, strict=True))
    return a, b
