"""Reports on copies, senders and errors, and loads of bundles, against the sequential model."""

import collections
import json

import numpy as np
import pytest

import model
from chaffsieve.plans import dedup_jobs, load_jobs, message_jobs, point_jobs
from chaffsieve.streaming import jobs as stream_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    from conftest import data_dir

    folder = f"{data_dir()}/{request.param}"
    return folder, model.Tables(folder)


def test_drops_without_a_similar_kept_message(spark, tables):
    folder, t = tables
    kept = sorted(model.keep_first([(k, fp, k) for k, fp in t.fps.items()]))
    want = set()
    for k in set(t.fps) - set(kept):
        found = []
        for x in kept:
            distance = model.hamming(t.fps[k], t.fps[x])
            if distance <= 7:
                a, b = set(t.words[k]), set(t.words[x])
                found.append((-(len(a & b) / len(a | b) if a | b else 1.0), x, distance))
        overlap, x, distance = min(found)
        if -overlap < 0.5:
            want.add((k, t.corpus[k]["uid"], t.corpus[k]["body"], x, distance, -overlap))
    assert set(map(tuple, dedup_jobs.wrong_drop_report(spark, folder).collect())) == want


def test_origin_of_requested_messages(spark, tables):
    folder, t = tables
    first = {}
    for k in sorted(t.corpus):
        first.setdefault(t.corpus[k]["uid"], k)
    want = set()
    for uid in {r["uid"] for r in t.requests} & set(first):
        near = [k for k in t.fps if model.hamming(t.fps[k], t.fps[first[uid]]) <= 7]
        origin = t.corpus[min(near)]
        want.add((uid, first[uid], len(near) - 1, min(near), origin["uid"], origin["name"], origin["group_no"]))
    assert set(map(tuple, dedup_jobs.trace_origin(spark, folder).collect())) == want


def test_bundles_bring_only_new_texts(spark, tables):
    folder, t = tables
    texts = [model.simhash(r.words) for r in load_jobs.store_scan(spark, folder).collect()]
    rows = sorted(message_jobs.unnest_json_arrays(spark, folder).collect(), key=lambda r: (r.bundle_id, r.pos))
    winners = {}
    for r in rows:
        fields = {f: r[f] for f in model.FIELDS}
        if not r.uid or r.body is None or any(model.MARKER in (v or "") for v in fields.values()):
            continue
        words = model.words_of(r.body, t.lexicon, t.stops)
        fp = model.simhash(words)
        if len(words) >= 3 and all(model.hamming(fp, other) > 7 for other in texts):
            texts.append(fp)
            winners[r.uid] = fields
    old = {d["uid"]: d for d in t.store}
    got = {r.uid: r for r in load_jobs.load_bundles(spark, folder).collect()}
    assert set(got) == set(old) | set(winners) and winners
    for uid, r in got.items():
        if uid in winners:
            assert json.loads(r.raw) == winners[uid]
            assert (r.status, r.version) == (("updated", old[uid]["version"] + 1) if uid in old else ("created", 1))
        else:
            assert (r.status, r.raw, r.version) == ("kept", old[uid]["raw"], old[uid]["version"])


def test_texts_that_spread_in_a_day(spark, tables):
    folder, t = tables
    day = {r["arrival_id"]: r["arrived_at"].date() for r in t.arrivals}
    posted = collections.defaultdict(list)
    for k, fp in t.new_fps.items():
        posted[day[k], fp].append(k)
    want = set()
    for (date, fp), ids in posted.items():
        names, groups = ({t.newcomers[k][f] for k in ids} - {None} for f in ("name", "group_no"))
        if len(names) > 1:
            want.add((date, fp, len(ids), len(names), len(groups), min(ids)))
    assert set(map(tuple, stream_jobs.stream_spreading_texts(spark, folder).collect())) == want


def test_error_on_points_left_out(spark, tables):
    folder, _ = tables
    rows = point_jobs.scan_labeled_points(spark, folder).collect()
    got = {r.fold: r for r in point_jobs.regression_test_error(spark, folder).collect()}
    x, y = np.array([list(r.features) for r in rows]), np.array([r.label for r in rows])
    fold = np.array([r.line_no % 5 for r in rows])
    assert set(got) == set(fold.tolist())
    for k, r in got.items():
        train, w = fold != k, np.zeros(x.shape[1])
        for i in range(1, 101):
            change = (x[train] @ w - y[train]) @ x[train] / train.sum() / i ** 0.5
            w = w - change
            if i > 1 and np.linalg.norm(change) < 0.001 * max(np.linalg.norm(w), 1):
                break
        assert (r.train_points, r.test_points) == (train.sum(), (~train).sum())
        assert abs(r.rmse - ((x[~train] @ w - y[~train]) ** 2).mean() ** 0.5) < 1e-9
