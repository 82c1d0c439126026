"""Whitened embeddings against NumPy on small tables made up for the test."""

import math
import random

import numpy as np
import pytest

from chaffsieve.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, part int, label int"


def made_rows(dimensions=6):
    rng = random.Random(5)
    rows = [[rng.gauss(0, 1 + i) * (i != 3) + (i == 2) * 7 for i in range(dimensions)] for _ in range(200)]
    rows += [rows[0]] * 60
    bad = [None, [], [1.0] * (dimensions - 1), [None] + [0.0] * (dimensions - 1), [math.nan] * dimensions,
           [math.inf] + [0.0] * (dimensions - 1), [3e38] * dimensions]
    return [(None if i == 4 else i // 2, v, "x", 1, i) for i, v in enumerate(rows + bad)], len(rows)


def check(found, rows, components):
    x = np.floor(64 * np.array([np.array(r[1], np.float32).astype(float) for r in rows])).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    assert found.n == n
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(found.explained, values[::-1][:components] / values.sum())
    assert found.identity_error < 1e-9
    got = {r.label: r for r in found.rows.collect()}
    assert len(got) == n
    want = (x - sums / n) @ axes[:, ::-1][:, :components] / np.sqrt(values[::-1][:components])
    have = np.array([got[r[4]].whitened for r in rows])
    assert np.allclose(np.abs(have), np.abs(want), atol=1e-6)
    assert np.allclose(have.T @ have / n, np.eye(components), atol=1e-9)
    assert [got[r[4]].deviation for r in rows] == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums, strict=True)) for v in x]


@pytest.mark.parametrize("directions,matrix_rows", [(32, 1 << 30), (2, 100)])
def test_equals_numpy(spark, monkeypatch, directions, matrix_rows):
    monkeypatch.setattr(whitening, "BLOCK", 64)
    monkeypatch.setattr(whitening, "BLOCK_COLUMNS", 4)
    rows, usable = made_rows()
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), directions=directions, matrix_rows=matrix_rows)
    assert found.rows.columns == ["vec_id", "label", "deviation", "whitened"]
    check(found, rows[:usable], min(5, directions))  # one of the six dimensions is constant


@pytest.mark.parametrize("rows", [[], [(1, None, "x", 1, 1)], [(i, [1.0, 2.0], "x", 1, i) for i in range(3)]])
def test_nothing_to_whiten(spark, rows):
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA))
    assert (found.n, found.explained) == (len([r for r in rows if r[1]]), [])
    assert all((r.whitened, r.deviation) == ([], 0) for r in found.rows.collect())


def test_whole_table(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/embeddings.parquet")
    got = whitening.whitened_embeddings(spark, odd_dir).toPandas()
    usable = [r for r in table.collect() if r.embedding and all(c is not None and math.isfinite(c) for c in r.embedding)]
    assert len(got) == 32 * len(usable) and set(got.n) == {len(usable)}
    assert set(got.component) == set(range(1, 33))
    assert got.groupby("component").explained.first().is_monotonic_decreasing
    assert got.identity_error.max() < 1e-6 and abs((got.whitened ** 2).mean() - 1) < 1e-6
