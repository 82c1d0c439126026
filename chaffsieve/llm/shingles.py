"""Word shingles of whole texts as sorted 64-bit hashes, computed with NumPy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

WORDS = 5
GROUP = 1 << 18
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _byte_values() -> np.ndarray:
    """A 64-bit value for each byte, 0 for white space (0x20 and 0x09 to 0x0D); A-Z have those of a-z."""
    values = mixed((np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64) + np.uint64(1)) * _STEP)
    values[[0x20, *range(0x09, 0x0E)]] = 0
    return values


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word between white space, and where the words start."""
    values = _byte_values()[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(values != 0, prepend=False, append=False))
    starts = edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts
    longest = int((edges[1::2] - starts).max())
    place = np.arange(len(values)) - np.repeat(
        np.concatenate([[0], starts]), np.diff(starts, prepend=0, append=len(values)))
    powers = np.cumprod(np.full(longest + 1, _STEP))
    return mixed(np.add.reduceat(values * powers[np.minimum(place, longest)], starts)), starts


def _hash_runs(words: np.ndarray, run: int) -> np.ndarray:
    rolling = words[:len(words) - run + 1].copy()
    for i in range(1, run):
        rolling = rolling * _STEP + words[i:len(words) - run + 1 + i]
    return mixed(rolling + np.uint64(run))


def _distinct(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])] if len(hashes) else hashes


def shingle_sets(texts: list[str | None], words: int = WORDS) -> Iterator[np.ndarray]:
    """For each text the distinct hashes of all runs of ``words`` words, ascending.

    A text of fewer words is one shingle; a text without words or a null has none. Texts are
    hashed in groups of about ``GROUP`` bytes, because single ones are too short for NumPy.
    """
    def of_group(group: list[bytes]) -> Iterator[np.ndarray]:
        hashes, starts = word_hashes(b" ".join(group))
        runs = _hash_runs(hashes, words) if len(hashes) >= words else hashes[:0]
        ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in group]))
        for first, last in zip([0, *ends[:-1]], ends, strict=True):
            if last - first >= words:
                yield _distinct(runs[first:last - words + 1])
            else:
                yield _hash_runs(hashes[first:last], last - first) if last > first else hashes[:0]

    group: list[bytes] = []
    size = 0
    for text in texts:
        group.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(group[-1])
        if size >= GROUP:
            yield from of_group(group)
            group, size = [], 0
    if group:
        yield from of_group(group)
