"""Pairs of close 64-bit fingerprints among the rows that one task holds.

Rows are compared when they agree on one *piece* of bits and differ in at most a few bits of
the *band* around it. They are sorted by band, so those that can match lie in runs, and whole
runs are compared with NumPy at once. No pair of rows is held longer than it takes to compare.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Pairs compared in one step: bounds the memory of a task, whatever the size of the runs.
STEP_PAIRS = 1_000_000
#: From this many pairs on, two runs are compared in a step of their own.
LARGE = 1_500


@dataclass(frozen=True)
class Piece:
    """Bits on which a pair agrees, the band that holds them, and how far the pair may differ there."""

    bits: int
    band: int
    radius: int

    def flips(self) -> list[int]:
        """The differences that a pair may have in the band."""
        free = [1 << i for i in range(64) if (self.band & ~self.bits) >> i & 1]
        return [sum(c) for r in range(self.radius + 1) for c in itertools.combinations(free, r)]

    def finds(self, difference: np.ndarray) -> np.ndarray:
        """Whether pairs with this XOR are found by the piece."""
        in_band = np.bitwise_count(difference & np.uint64(self.band)) <= self.radius
        return in_band & (difference & np.uint64(self.bits) == 0)


def _runs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different values of sorted ``codes``, where each starts and how often it occurs."""
    starts = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
    return codes[starts], starts, np.diff(np.r_[starts, len(codes)])


def _compare(a: np.ndarray, b: np.ndarray, runs: tuple[np.ndarray, ...], distance: int) -> Iterator[tuple]:
    """Positions (in a, in b) of close fingerprints; ``runs``: start and length in a, then in b."""
    large = runs[1] * runs[3] >= LARGE
    for at, n, to, m in zip(*(r[large].tolist() for r in runs)):
        step = max(1, STEP_PAIRS // m)
        for first in range(at, at + n, step):
            near = np.bitwise_count(a[first:min(first + step, at + n), None] ^ b[to:to + m]) <= distance
            found = np.flatnonzero(near)
            if len(found):
                yield first + found // m, to + found % m
    at, n, to, m = (r[~large] for r in runs)
    if not len(at):
        return
    # one entry for each row of a, with the run of b that it meets
    rows = np.arange(n.sum()) + np.repeat(at - np.cumsum(n) + n, n)
    to, m = np.repeat(to, n), np.repeat(m, n)
    ends = np.cumsum(m)
    cuts = np.unique(np.r_[0, np.searchsorted(ends, np.arange(STEP_PAIRS, ends[-1], STEP_PAIRS)), len(m)])
    for lo, hi in itertools.pairwise(cuts.tolist()):
        size = m[lo:hi]
        i = np.repeat(rows[lo:hi], size)
        j = np.arange(len(i)) + np.repeat(to[lo:hi] - np.cumsum(size) + size, size)
        near = np.bitwise_count(a[i] ^ b[j]) <= distance
        yield i[near], j[near]


def close_rows(piece: Piece, earlier: list[Piece], distance: int, a: tuple[np.ndarray, np.ndarray],
               b: tuple[np.ndarray, np.ndarray] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers (in a, in b) of fingerprints that ``piece`` finds within ``distance`` bits.

    ``a`` and ``b`` are (blocks, fingerprints) as uint64; only rows of the same block match. Pairs
    that one of the ``earlier`` pieces finds are left to it. Without ``b`` the rows of ``a`` are
    matched with each other, each pair once, and equal fingerprints are no pair.
    """
    sides = []
    for block, fps in (a,) if b is None else (a, b):
        if not len(fps):
            return
        code = block ^ fps & np.uint64(piece.band)
        order = np.argsort(code)
        sides.append((order, block[order], fps[order], *_runs(code[order])))
    (order_a, block_a, fps_a, code_a, start_a, size_a), (order_b, block_b, fps_b, code_b, start_b, size_b) = sides[0], sides[-1]
    for flip in piece.flips():
        wanted = code_a ^ np.uint64(flip)
        at = np.minimum(np.searchsorted(code_b, wanted), len(code_b) - 1)
        hit = code_b[at] == wanted
        if b is None and flip:
            hit &= wanted > code_a
        at = at[hit]
        for i, j in _compare(fps_a, fps_b, (start_a[hit], size_a[hit], start_b[at], size_b[at]), distance):
            difference = fps_a[i] ^ fps_b[j]
            keep = block_a[i] == block_b[j]
            if b is None:
                keep &= difference != 0
                if not flip:
                    keep &= i < j
            for other in earlier:
                keep &= ~other.finds(difference)
            if keep.any():
                yield order_a[i[keep]], order_b[j[keep]]
