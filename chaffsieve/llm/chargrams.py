"""Hashed character n-grams of whole texts as NumPy arrays, for the text classifiers.

Letters are folded to lower case and everything else becomes a gap between words. An
n-gram may start or end with a gap but never runs across one, so ``" sc"`` and ``"um "``
mark the borders of a word. Buckets depend on the characters alone, in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

GAP = 32
PIECE = 1 << 20


@cache
def _letter_table() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def folded_pieces(text: str | None) -> Iterator[np.ndarray]:
    """Code points of the whole text in runs of at most ``PIECE``, so long texts need little memory.

    Each run has a gap on both sides. A null or empty text gives no runs.
    """
    for start in range(0, len(text or ""), PIECE):
        folded = text[start:start + PIECE].lower().encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(folded, dtype=np.uint32)
        padded = np.full(len(codes) + 2, GAP, dtype=np.uint32)
        np.copyto(padded[1:-1], codes, where=_letter_table()[codes])
        yield padded


def grams(codes: np.ndarray, orders: tuple[int, ...], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length in ``orders`` (from 3): start positions and buckets below ``2 ** bits``."""
    inner = codes != GAP
    rolling, whole = codes, np.ones(len(codes), dtype=bool)
    for n in range(2, max(orders) + 1):
        if len(codes) < n:
            return
        rolling = rolling[:-1] * np.uint32(0x01000193) + codes[n - 1:]
        whole = whole[:-1] & inner[n - 2:-1] if n > 2 else whole[:-1]
        if n in orders:
            at = np.flatnonzero(whole)
            mixed = rolling[at] * np.uint32(0x9E3779B1)
            yield at, (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA77) >> np.uint32(32 - bits)
