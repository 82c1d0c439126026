"""Loads that follow each other on one state, the store's clean-up, reports on near-copies and sampled fits.

Compared with the sequential model on whole tables.
"""

import collections
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import model
from chaffsieve.operators import hamming_wide
from chaffsieve.operators.fingerprint_index import build_index, open_index
from chaffsieve.plans import dedup_jobs, load_jobs, point_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    from conftest import data_dir

    folder = f"{data_dir()}/{request.param}"
    return folder, model.Tables(folder)


def with_arrivals(folder, target, arrivals):
    """A folder of tables that has ``arrivals`` and otherwise the tables of ``folder``."""
    os.makedirs(target, exist_ok=True)
    for name in ("chat_export", "message_store", "lexicon", "stop_words"):
        os.symlink(f"{folder}/{name}.parquet", f"{target}/{name}.parquet")
    arrivals.coalesce(1).write.parquet(f"{target}/chat_arrivals.parquet")
    return str(target)


def changed(snapshot):
    return {r.uid for r in snapshot.collect() if r.status != "kept"}


def test_admitted_messages_join_the_comparison_set(spark, tables, tmp_path):
    folder, t = tables
    root = str(tmp_path / "state")
    corpus = set(t.fps.values())
    novel = [(k, fp, k) for k, fp in t.new_fps.items() if all(model.hamming(fp, c) > 7 for c in corpus)]
    admitted = set(model.keep_first(novel))
    assert changed(load_jobs.incremental_load_growing(spark, folder, root)) == {t.newcomers[k]["uid"] for k in admitted}
    # the same messages under new ids
    again = spark.read.parquet(f"{folder}/chat_arrivals.parquet").withColumn("arrival_id", F.col("arrival_id") + 10 ** 9)
    again = again.withColumn("raw", F.regexp_replace("raw", r'"uid"(\s*):(\s*)"', '"uid"$1:$2"again-'))
    later = with_arrivals(folder, tmp_path / "later", again)
    assert changed(load_jobs.incremental_load_growing(spark, later, root)) == set()


def test_arrivals_added_to_a_folder_are_loaded_once(spark, tables, tmp_path):
    folder, t = tables
    root = str(tmp_path / "state")
    arrivals = spark.read.parquet(f"{folder}/chat_arrivals.parquet")
    early = F.col("arrival_id") % 3 != 0
    growing = with_arrivals(folder, tmp_path / "tables", arrivals.where(early))
    corpus = set(t.fps.values())
    novel = {k for k, fp in t.new_fps.items() if all(model.hamming(fp, c) > 7 for c in corpus)}
    assert changed(load_jobs.incremental_load_global(spark, growing, root)) == {t.newcomers[k]["uid"] for k in novel if k % 3}
    arrivals.where(~early).coalesce(1).write.mode("append").parquet(f"{growing}/chat_arrivals.parquet")
    second = load_jobs.incremental_load_global(spark, growing, root)
    assert changed(second) == {t.newcomers[k]["uid"] for k in novel if k % 3 == 0}
    assert sorted(load_jobs.incremental_load_global(spark, growing, root).collect()) == sorted(second.collect())


def test_entries_of_unfinished_loads_do_not_count(spark, tmp_path):
    def frame(*values):
        return spark.createDataFrame([(v,) for v in values], "fingerprint long")

    build_index(frame(0, -1, -1, 1 << 40), str(tmp_path))
    index = open_index(spark, str(tmp_path))
    index.add(frame(0xFF00), 3)
    newcomers = frame(0x7F, 0xFF, -(1 << 62), 0xFF01, 0xFF01)
    assert sorted(r.fingerprint for r in index.novel(newcomers, [2]).collect()) == [0xFF, 0xFF01, 0xFF01]
    assert sorted(r.fingerprint for r in index.novel(newcomers, [2, 3]).collect()) == [0xFF]


def test_near_copies_count_for_their_first_kept_message(spark, tables):
    folder, t = tables
    kept = sorted(model.keep_first([(k, fp, k) for k, fp in t.fps.items()]))
    copies = collections.defaultdict(list)
    for k in set(t.fps) - set(kept):
        copies[next(x for x in kept if model.hamming(t.fps[k], t.fps[x]) <= 7)].append(k)
    want = set()
    for k, own in copies.items():
        both = [t.corpus[x] for x in [k, *own]]
        counts = [len({m[f] for m in both} - {None}) for f in ("group_no", "name")]
        want.add((k, t.corpus[k]["uid"], t.corpus[k]["body"], len(own), *counts, max(own)))
    assert set(map(tuple, dedup_jobs.near_copy_report(spark, folder).collect())) == want


def test_keep_first_by_wide_fingerprints(spark, tables):
    folder, t = tables
    kept = []
    for k in sorted(t.corpus):
        fp = model.simhash(t.words[k], 128)
        if all((fp ^ other).bit_count() > 7 for _, other in kept):
            kept.append((k, fp))
    got = {(r.line_id, r.uid, r.fp_hi, r.fp_lo) for r in dedup_jobs.dedup_keep_first_128(spark, folder).collect()}
    assert got == {(k, t.corpus[k]["uid"], model.signed(fp >> 64), model.signed(fp & (1 << 64) - 1)) for k, fp in kept}


@pytest.mark.parametrize("distance", [0, 1, 4, 9])
def test_wide_pairs_equal_all_pairs(spark, monkeypatch, distance):
    rng = random.Random(distance)
    fps = [rng.getrandbits(128) for _ in range(40)]
    fps += [fp ^ sum(1 << b for b in rng.sample(range(128), rng.randrange(1, distance + 3))) for fp in fps for _ in range(4)]
    fps = list(dict.fromkeys(fps))
    rows = [(model.signed(fp >> 64), model.signed(fp & (1 << 64) - 1), i) for i, fp in enumerate(fps)]
    frame = spark.createDataFrame(rows, "fp_hi long, fp_lo long, node long")
    want = {(i, j) for j in range(len(fps)) for i in range(j) if (fps[i] ^ fps[j]).bit_count() <= distance}
    for bands, radius in hamming_wide._layouts(distance)[:2]:
        monkeypatch.setattr(hamming_wide, "_layouts", lambda _, layout=(bands, radius): [layout])
        assert set(map(tuple, hamming_wide.near_pairs_128(frame, distance).collect())) == want
        monkeypatch.undo()


def test_descent_on_parts_of_the_points(spark, tables):
    folder, _ = tables

    def weights(table):
        return np.array([r.weight for r in table.orderBy("feature").collect()])

    exact = weights(point_jobs.least_squares_fit(spark, folder))
    half = weights(point_jobs.linear_fit_sampled(spark, folder))
    assert np.linalg.norm(half - exact) <= 0.05 * np.linalg.norm(exact)
    whole = weights(point_jobs.linear_fit(spark, folder))
    assert np.allclose(weights(point_jobs.linear_fit_sampled(spark, folder, 1.0)), whole, rtol=1e-12)
    assert not np.array_equal(half, whole)
