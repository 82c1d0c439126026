"""Points, regression, k-means, LIBSVM, text lines, the store and the streaming jobs."""

import math

import numpy as np
import pytest

import model
from chaffsieve.operators import regression as reg
from chaffsieve.plans import load_jobs, message_jobs, point_jobs
from chaffsieve.sources.libsvm import read_libsvm, write_libsvm
from chaffsieve.sources.lines import (
    latest_grouped_lines,
    read_grouped_lines,
    scan_lines,
    scan_lines_charset,
    write_grouped_lines,
    write_lines,
)
from chaffsieve.sources.points import parse_labeled_points, parse_vectors
from chaffsieve.streaming import jobs as stream_jobs


def test_parse_vectors_rules(spark):
    lines = ["1 2 3", "  1.5\t-2  3e-2 ", "", "1 2", "1 2 3 4", "nan 1 2", "inf 1 2",
             "1,2,3", "a b c", "1.2.3 4 5", "1e999 0 0", "-0.5  +2 .5"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, value string")
    points, rejects = parse_vectors(df)
    got = {r.line_no: list(r.features) for r in points.collect()}
    want = {i: v for i, v in enumerate(map(model.parse_vector, lines)) if v is not None}
    assert got == want
    assert {r.line_no for r in rejects.collect()} == set(range(len(lines))) - set(want)


def test_parse_labeled_rules(spark):
    lines = ["1.5,1 2 3 4 5 6 7 8", " 2 , 1 2 3 4 5 6 7 8 ", "1.0 2 3 4 5 6 7 8 9",
             "1.0;1 2 3 4 5 6 7 8", "NaN,1 2 3 4 5 6 7 8", "abc,1 2 3 4 5 6 7 8",
             "1,1 2 3 4 5 6 7", "1,1 2 3 4 5 6 7 8 9", "", "1,2,1 2 3 4 5 6 7 8"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, value string")
    points, rejects = parse_labeled_points(df)
    got = {r.line_no: (r.label, list(r.features)) for r in points.collect()}
    want = {i: v for i, v in enumerate(map(model.parse_labeled, lines)) if v is not None}
    assert got == want and set(want) == {0, 1}
    assert rejects.count() == len(lines) - 2


def test_gradient_descent_example(spark):
    rows = [(2.0, [1.0, 0.0]), (-1.0, [0.0, 1.0]), (1.2, [1.0, 1.0]), (-2.4, [-1.0, 0.5])]
    df = spark.createDataFrame(rows, "label double, features array<double>")
    fit = reg.gradient_descent(df, 2)
    assert fit.weights == pytest.approx([2.0075, -0.8772], abs=1e-4)
    # The same iteration in NumPy, stop rule included.
    x = np.array([r[1] for r in rows])
    y = np.array([r[0] for r in rows])
    w = np.zeros(2)
    for t in range(1, 101):
        new = w - (x.T @ (x @ w - y) / len(y)) / math.sqrt(t)
        done = t > 1 and np.linalg.norm(new - w) < 0.001 * max(np.linalg.norm(new), 1)
        w = new
        if done:
            break
    assert fit.weights == pytest.approx(list(w), abs=1e-12) and fit.iterations == t
    exact = reg.least_squares(df, 2)
    assert exact == pytest.approx(list(np.linalg.lstsq(x, y, rcond=None)[0]), abs=1e-9)
    scored = reg.predict(df, fit.weights)
    rmse = reg.rmse(scored).first()
    assert rmse.examples == 4
    assert rmse.rmse == pytest.approx(math.sqrt(np.mean((x @ w - y) ** 2)))


def test_regression_jobs_on_tables(spark, small_dir):
    import pyarrow.parquet as pq

    lines = pq.read_table(f"{small_dir}/labeled_lines.parquet").to_pylist()
    parsed = {r["line_no"]: model.parse_labeled(r["value"]) for r in lines}
    parsed = {k: v for k, v in parsed.items() if v}
    assert point_jobs.count_examples(spark, small_dir).first().examples == len(parsed)
    x = np.array([v[1] for _, v in sorted(parsed.items())])
    y = np.array([v[0] for _, v in sorted(parsed.items())])
    exact = {r.feature: r.weight for r in point_jobs.least_squares_fit(spark, small_dir).collect()}
    assert [exact[i] for i in range(8)] == pytest.approx(list(np.linalg.lstsq(x, y, rcond=None)[0]), abs=1e-8)
    demo = point_jobs.regression_demo(spark, small_dir).first()
    w = np.array(demo.weights)
    assert demo.examples == len(parsed)
    assert demo.rmse == pytest.approx(math.sqrt(np.mean((x @ w - y) ** 2)))
    preview = point_jobs.preview_predictions(spark, small_dir).collect()
    assert [r.line_no for r in preview] == sorted(parsed)[:50]


def test_model_roundtrip(spark, small_dir):
    rows = point_jobs.model_roundtrip(spark, small_dir).collect()
    assert rows and all(r.cluster_before == r.cluster_after for r in rows)
    assert len({r.cluster_before for r in rows}) <= 2


def test_libsvm_round_trip(spark, tmp_path):
    rows = [(1.5, [0.0, 2.0, 0.0, 1e-7]), (0.0, [0.0, 0.0, 0.0, 0.0]), (-3.0, [1.0, 1.0, 1.0, 1.0])]
    df = spark.createDataFrame(rows, "label double, features array<double>")
    path = str(tmp_path / "svm")
    write_libsvm(df, path)
    lines = sorted(r.value for r in spark.read.text(path).collect())
    assert lines == sorted(["1.5 2:2.0 4:1.0E-7", "0.0", "-3.0 1:1.0 2:1.0 3:1.0 4:1.0"])
    back = sorted((r.label, list(r.features)) for r in read_libsvm(spark, path, 4).collect())
    assert back == sorted((label, feats) for label, feats in rows)


def test_lines_utf8_and_gbk(spark, tmp_path):
    # Made-up lines: Han text, full-width forms, punctuation, an empty line.
    texts = ["第一行，你好", "", "ＡＢＣ ｄｅ！", '{"uid":"1","body":"加入本群"}']
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    write_lines(df, "raw", str(tmp_path / "u8"))
    assert sorted(r.value for r in scan_lines(spark, str(tmp_path / "u8")).collect()) == sorted(texts)
    write_lines(df, "raw", str(tmp_path / "gbk"), charset="GBK")
    raw_bytes = b"".join(p.read_bytes() for p in (tmp_path / "gbk").glob("part-*"))
    assert "第一行".encode("gbk") in raw_bytes
    back = scan_lines_charset(spark, str(tmp_path / "gbk"), "GBK").collect()
    assert sorted(r.value for r in back) == sorted(texts)
    with pytest.raises(FileNotFoundError):
        scan_lines_charset(spark, str(tmp_path / "missing"), "GBK")


def test_grouped_lines(spark, tmp_path):
    rows = [("007", "a"), ("007", "b"), ("x/y", "c"), (None, "d"), ("586301274", "e")]
    df = spark.createDataFrame(rows, "group_no string, uid string")
    root = str(tmp_path / "ids")
    first = write_grouped_lines(df, "group_no", "uid", root)
    second = write_grouped_lines(df, "group_no", "uid", root)
    assert latest_grouped_lines(spark, root) == second != first
    back = read_grouped_lines(spark, second, "group_no", "uid").collect()
    assert sorted((r.group_no or "", r.uid) for r in back) == sorted((g or "", u) for g, u in rows)
    assert {r.group_no for r in back} >= {"007", "x/y", "586301274", None}


def test_streams_match_batch_jobs(spark, small_dir, tmp_path):
    out = str(tmp_path / "scan")
    streamed = {r.line_id for r in stream_jobs.stream_scan_messages(spark, small_dir, out).collect()}
    batch = {r.line_id for r in message_jobs.scan_messages(spark, small_dir).collect()}
    assert streamed == batch
    # Restarting on the same folder reads nothing new and writes nothing twice.
    again = stream_jobs.stream_scan_messages(spark, small_dir, out).collect()
    assert len(again) == len(batch)
    rejects = {r.line_id for r in stream_jobs.stream_rejects(spark, out).collect()}
    assert rejects == {r.line_id for r in message_jobs.scan_rejects(spark, small_dir).collect()}

    store = {r.uid: (r.raw, r.status) for r in
             stream_jobs.stream_store_upsert(spark, small_dir, str(tmp_path / "st")).collect()}
    want = {r.uid: (r.raw, r.status) for r in load_jobs.store_upsert(spark, small_dir).collect()}
    assert store == want

    from chaffsieve.plans import dedup_jobs

    admitted = stream_jobs.stream_admission(spark, small_dir, str(tmp_path / "adm")).collect()
    novel = dedup_jobs.novel_messages(spark, small_dir).collect()
    assert sorted((r.arrival_id, r.fingerprint) for r in admitted) == sorted(
        (r.arrival_id, r.fingerprint) for r in novel)
    # A restart on the same folders admits nothing twice and loses nothing.
    again = stream_jobs.stream_admission(spark, small_dir, str(tmp_path / "adm")).collect()
    assert sorted(r.arrival_id for r in again) == sorted(r.arrival_id for r in admitted)
    store_again = {r.uid: (r.raw, r.status) for r in
                   stream_jobs.stream_store_upsert(spark, small_dir, str(tmp_path / "st")).collect()}
    assert store_again == want


def test_versions_never_overwrite(spark, tmp_path):
    from chaffsieve.plans.load_jobs import finish_state, latest_state, new_state_dir

    root = str(tmp_path / "state")
    first = new_state_dir(spark, root)
    spark.range(3).write.parquet(f"{first}/fingerprints")
    finish_state(spark, first)
    # A load that stopped before finishing leaves a version without its marker.
    stopped = new_state_dir(spark, root)
    spark.range(1).write.parquet(f"{stopped}/fingerprints")
    assert latest_state(spark, root) == first
    third = new_state_dir(spark, root)
    assert third not in (first, stopped)
    assert spark.read.parquet(f"{stopped}/fingerprints").count() == 1


def test_nothing_may_follow_a_message(spark):
    from chaffsieve.sources.messages import classify_messages

    good = '{"uid": "1", "body": "b"}'
    lines = [good, f" {good} ", f"{good} trailing", good + "}", good + good, f"[{good}]", "null", "", None, '{"uid": "1"']
    rows = classify_messages(spark.createDataFrame(list(enumerate(lines)), "n int, raw string")).collect()
    assert [r.n for r in rows if r.reason is None] == [0, 1]


def test_empty_groups_and_carriage_returns_survive(spark, tmp_path):
    rows = [("", "a\rb"), (None, "c"), ("x/y", "d"), (":", "e")]
    path = write_grouped_lines(spark.createDataFrame(rows, "g string, v string"), "g", "v", str(tmp_path))
    back = read_grouped_lines(spark, path, "g", "v").collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_tables_of_several_files(spark, small_dir, tmp_path, parts):
    from chaffsieve.plans.message_jobs import scan_messages
    from chaffsieve.streaming.jobs import stream_scan_messages

    export = spark.read.parquet(f"{small_dir}/chat_export.parquet")
    export.repartition(parts).write.parquet(f"{tmp_path}/chat_export.parquet")
    streamed = stream_scan_messages(spark, str(tmp_path)).count()
    assert streamed == scan_messages(spark, small_dir).count() > 0


def test_small_files_share_a_batch(spark, tmp_path):
    store = spark.createDataFrame([("a", "{}", 1, None)], "uid string, raw string, version long, updated_at timestamp_ntz")
    store.write.parquet(f"{tmp_path}/message_store.parquet")
    # messages made up for the test
    rows = spark.range(6).selectExpr(
        "id as arrival_id", "timestamp'2026-01-01 00:00:00' as arrived_at",
        """concat('{"uid":"u', id % 4, '","body":"text ', id, '"}') as raw""")
    rows.repartition(6, "arrival_id").write.parquet(f"{tmp_path}/chat_arrivals.parquet")
    got = stream_jobs.stream_store_upsert(spark, str(tmp_path), f"{tmp_path}/out")
    assert {r.uid: r.status for r in got.collect()} == {"a": "kept", **{f"u{i}": "created" for i in range(4)}}
    assert len([p for p in (tmp_path / "out" / "store").iterdir() if p.name.startswith("snapshot-")]) == 1
