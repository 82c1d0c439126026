"""Near duplicates by MinHash against a comparison of all pairs of sets. All texts are made up for the test."""

import random

import numpy as np
import pytest
from test_similar import SCHEMA, brute_force, made_rows

from chaffsieve.llm import bitmap, components, minhash


@pytest.mark.parametrize("seed", [3, 4])
def test_groups_equal_those_of_all_pairs(spark, seed):
    rows = made_rows(seed)
    got = minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == brute_force(rows, 4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_empty_table(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_batches_drop_unlike_sets_and_keep_similar_ones():
    rng = np.random.default_rng(1)

    def pairs(equal):
        a = rng.integers(0, 1 << 16, (3_000, minhash.HASHES), np.uint16)
        return a, np.where(rng.random(a.shape) < equal, a, a + 1)

    assert minhash.plausible(*pairs(0.8)).all()
    assert minhash.plausible(*pairs(0.5)).mean() < 0.02


def test_components_of_chains_and_stars(spark):
    rng = random.Random(2)
    names = rng.sample(range(-10_000, 10_000), 600)
    links = [*zip(names[:300], names[1:300]), *((names[300], x) for x in names[301:500]), (names[501], names[501])]
    frame = spark.createDataFrame(links, "a long, b long")
    maps = components.component_maps(frame)
    assert len(maps) <= 9  # half of 300 nodes go each time
    got = dict(components.renamed(frame.selectExpr("a as node", "a as c").union(frame.selectExpr("b", "b")), "c", maps).collect())
    assert [len({got[x] for x in part}) for part in (names[:300], names[300:500], [names[501]])] == [1, 1, 1]
    assert len(set(got.values())) == 3


def test_bitmap_loses_nothing(spark):
    rows = spark.range(100_000).selectExpr("id", "xxhash64(id) as h")
    wanted = rows.filter("id % 97 = 0 or id < 3").selectExpr("h").union(spark.sql("select cast(null as long)"))
    got = {r.id for r in bitmap.maybe_in(rows, "h", wanted).collect()}
    assert {i for i in range(100_000) if i % 97 == 0 or i < 3} <= got and len(got) < 1_100
