"""Close fingerprints within a task, and what the join moves between tasks."""

import numpy as np
import pytest

from chaffsieve.functions import close
from chaffsieve.operators.hamming import band_plan, piece_rows


def crowded(seed: int, n: int) -> np.ndarray:
    """Different fingerprints with few free bits, so that many share their pieces."""
    rng = np.random.default_rng(seed)
    return np.unique(rng.integers(0, 1 << 10, n, dtype=np.uint64) * np.uint64(0x0001_0000_8001_0001))


@pytest.mark.parametrize("radius", [1, 2, 3])
@pytest.mark.parametrize("step,large", [(50, 20), (1_000_000, 1_500)])
def test_each_close_pair_is_found_once(monkeypatch, radius, step, large):
    monkeypatch.setattr(close, "STEP_PAIRS", step)
    monkeypatch.setattr(close, "LARGE", large)
    a, b = crowded(1, 300), crowded(2, 200)
    blocks = [np.arange(len(x), dtype=np.uint64) % np.uint64(3) for x in (a, b)]
    pieces = band_plan(7, None, radius).pieces()
    for other, other_blocks in ((None, blocks[0]), (b, blocks[1])):
        second = a if other is None else other
        found = []
        for k, piece in enumerate(pieces):
            for i, j in close.close_rows(piece, pieces[:k], 7, (blocks[0], a), None if other is None else (other_blocks, b)):
                found += [(min(p), max(p)) if other is None else p for p in zip(i.tolist(), j.tolist())]
        near = (np.bitwise_count(a[:, None] ^ second) <= 7) & (blocks[0][:, None] == other_blocks)
        want = [(i, j) for i, j in zip(*map(np.ndarray.tolist, np.nonzero(near))) if other is not None or i < j]
        assert sorted(found) == sorted(want) and want


def test_a_fingerprint_moves_once_per_piece_in_every_layout(spark):
    fps = spark.range(100).selectExpr("id * 7919 as fingerprint")
    for radius in (1, 2, 3):
        assert piece_rows(fps, "fingerprint", band_plan(7, None, radius)).count() == 8 * 100
