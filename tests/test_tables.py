"""Jobs over whole tables, compared with the sequential model of the same rules.

Runs on the smallest tables and on the copy with nulls, repeated rows and repeated keys.
"""

import collections
import json

import pytest

import model
from chaffsieve.plans import dedup_jobs, load_jobs, message_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    from conftest import data_dir

    folder = f"{data_dir()}/{request.param}"
    return folder, model.Tables(folder)


def test_scan_and_rejects(spark, tables):
    folder, t = tables
    got = {r.line_id: r for r in message_jobs.scan_messages(spark, folder).collect()}
    assert set(got) == set(t.messages)
    for k, m in t.messages.items():
        assert {f: getattr(got[k], f) for f in model.FIELDS} == {f: m[f] for f in model.FIELDS}
        assert got[k].raw == m["raw"]
    rejects = {r.line_id: r.reason for r in message_jobs.scan_rejects(spark, folder).collect()}
    assert rejects == t.rejects
    counts = {r.reason: r.lines for r in message_jobs.rejects_by_reason(spark, folder).collect()}
    assert counts == dict(collections.Counter(t.rejects.values()))


def test_words_and_corpus(spark, tables):
    folder, t = tables
    got = {r.line_id: list(r.words) for r in message_jobs.remove_stopwords(spark, folder).collect()}
    assert got == t.words
    corpus = {r.line_id for r in message_jobs.filter_corpus(spark, folder).collect()}
    assert corpus == set(t.corpus)


def test_fingerprints_and_hashes(spark, tables):
    folder, t = tables
    got = {r.line_id: r.fingerprint for r in message_jobs.fingerprint_corpus(spark, folder).collect()}
    assert got == t.fps
    wide = {r.line_id: r for r in message_jobs.fingerprint_corpus_128(spark, folder).collect()}
    assert all(wide[k].fp_lo == t.fps[k] for k in t.fps)
    hashes = {r.token: r.hash for r in message_jobs.token_hashes(spark, folder).collect()}
    assert set(hashes) == {w for k in t.corpus for w in t.words[k]}
    assert all(hashes[w] == model.signed(model.token_hash(w)) for w in list(hashes)[:500])


def test_keep_first_jobs(spark, tables):
    folder, t = tables
    rows = [(k, fp, k) for k, fp in t.fps.items()]
    kept = {r.line_id for r in dedup_jobs.dedup_keep_first(spark, folder).collect()}
    assert kept == set(model.keep_first(rows))
    grouped = {r.line_id for r in dedup_jobs.dedup_within_groups(spark, folder).collect()}
    assert grouped == set(model.keep_first(rows, block=lambda k: t.corpus[k]["group_no"]))
    pairs = {(r.fingerprint_a, r.fingerprint_b) for r in dedup_jobs.near_duplicate_pairs(spark, folder).collect()}
    vals = sorted(set(t.fps.values()))
    want = {(a, b) for i, a in enumerate(vals) for b in vals[i + 1:] if model.hamming(a, b) <= 7}
    assert pairs == want
    summary = dedup_jobs.dedup_summary_by_group(spark, folder).collect()
    assert sum(r.messages for r in summary) == len(t.corpus)
    assert sum(r.kept_global for r in summary) == len(kept)
    assert sum(r.kept_in_group for r in summary) == len(grouped)


def test_admission_jobs(spark, tables):
    folder, t = tables
    corpus_fps = set(t.fps.values())

    def is_novel(fp, pool):
        return all(model.hamming(fp, c) > 7 for c in pool)

    want = {k for k, fp in t.new_fps.items() if is_novel(fp, corpus_fps)}
    got = {r.arrival_id for r in dedup_jobs.novel_messages(spark, folder).collect()}
    assert got == want
    by_group = collections.defaultdict(set)
    for k, fp in t.fps.items():
        by_group[t.corpus[k]["group_no"]].add(fp)
    want_g = {k for k, fp in t.new_fps.items()
              if is_novel(fp, by_group.get(t.newcomers[k]["group_no"], set()))}
    got_g = {r.arrival_id for r in dedup_jobs.novel_messages_by_group(spark, folder).collect()}
    assert got_g == want_g and got <= got_g
    admitted, pool = set(), []
    for k in sorted(want):
        if is_novel(t.new_fps[k], pool):
            admitted.add(k)
            pool.append(t.new_fps[k])
    got_a = {r.arrival_id for r in dedup_jobs.admit_with_self_dedup(spark, folder).collect()}
    assert got_a == admitted
    matches = {r.arrival_id: (r.match_line_id, r.distance)
               for r in dedup_jobs.admission_matches(spark, folder).collect()}
    assert set(matches) == set(t.new_fps) - want
    for k, (line, dist) in matches.items():
        best = min((model.hamming(t.new_fps[k], fp), line_id) for line_id, fp in t.fps.items())
        assert (dist, line) == best


def test_reports(spark, tables):
    folder, t = tables
    by_uid = collections.defaultdict(list)
    for k, m in t.messages.items():
        by_uid[m["uid"]].append(k)
    report = {r.uid: r for r in message_jobs.repeated_uid_report(spark, folder).collect()}
    assert set(report) == {u for u, ks in by_uid.items() if len(ks) > 1}
    for u, r in report.items():
        ks = by_uid[u]
        assert (r.lines, r.first_line_id, r.last_line_id) == (len(ks), min(ks), max(ks))
        assert r.distinct_raws == len({t.messages[k]["raw"] for k in ks})
    occ, msgs = collections.Counter(), collections.Counter()
    for k in t.corpus:
        occ.update(t.words[k])
        msgs.update(set(t.words[k]))
    ranked = sorted(occ, key=lambda w: (-occ[w], w))[:100]
    top = message_jobs.top_tokens(spark, folder).orderBy("rank").collect()
    assert [r.token for r in top] == ranked
    assert [r.rank for r in top] == list(range(1, len(ranked) + 1))
    assert all(r.occurrences == occ[r.token] and r.messages == msgs[r.token] for r in top)
    vocab = message_jobs.approx_vocabulary_size(spark, folder).first().distinct_words
    assert abs(vocab - len(occ)) <= 0.02 * len(occ)
    pairs = message_jobs.score_pairs(spark, folder).collect()
    corpus_by_uid = collections.defaultdict(list)
    for k, m in t.corpus.items():
        corpus_by_uid[m["uid"]].append(k)
    assert len(pairs) == sum(len(v) * (len(v) - 1) // 2 for v in corpus_by_uid.values())
    assert all(r.distance == model.hamming(t.fps[r.line_id_a], t.fps[r.line_id_b]) for r in pairs)


def test_lookup_and_store(spark, tables):
    folder, t = tables
    first = {}
    for k in sorted(t.messages):
        first.setdefault(t.messages[k]["uid"], k)
    wanted = {r["uid"] for r in t.requests if r["uid"] is not None}
    got = {r.uid: (r.line_id, r.raw) for r in load_jobs.lookup_raw(spark, folder).collect()}
    assert got == {u: (first[u], t.messages[first[u]]["raw"]) for u in wanted if u in first}
    stored = {r["uid"]: r for r in t.store}
    fetched = {r.request_id: r for r in load_jobs.store_get(spark, folder).collect()}
    assert len(fetched) == len(t.requests)
    for req in t.requests:
        r = fetched[req["request_id"]]
        doc = stored.get(req["uid"]) if req["uid"] is not None else None
        assert r.found == (doc is not None)
        assert (r.raw, r.version) == ((doc["raw"], doc["version"]) if doc else (None, None))
    winners = {}
    for k in sorted(t.records):
        winners[t.records[k]["uid"]] = t.records[k]["raw"]
    snap = {r.uid: r for r in load_jobs.store_upsert(spark, folder).collect()}
    assert set(snap) == set(stored) | set(winners)
    for u, r in snap.items():
        if u in winners:
            assert r.raw == winners[u]
            assert r.status == ("updated" if u in stored else "created")
            assert r.version == (stored[u]["version"] + 1 if u in stored else 1)
        else:
            assert (r.status, r.raw, r.version) == ("kept", stored[u]["raw"], stored[u]["version"])
            assert r.updated_at == stored[u]["updated_at"]


def test_store_scan(spark, tables):
    folder, t = tables
    want = {}
    for doc in t.store:
        try:
            obj = json.loads(doc["raw"])
        except ValueError:
            continue
        if not isinstance(obj, dict) or obj.get("body") is None:
            continue
        body = obj["body"] if isinstance(obj["body"], str) else json.dumps(obj["body"])
        words = model.words_of(body, t.lexicon, t.stops)
        if len(words) < 3 and model.MARKER in body:
            continue
        want[doc["uid"]] = words
    got = {r.uid: list(r.words) for r in load_jobs.store_scan(spark, folder).collect()}
    assert got == want


def test_loads(spark, tables, tmp_path):
    folder, t = tables
    snap = {r.uid: r for r in load_jobs.bulk_load_global(spark, folder, str(tmp_path / "bulk")).collect()}
    kept = set(model.keep_first([(k, fp, k) for k, fp in t.fps.items()]))
    survivors = {}
    for k in sorted(kept):
        survivors[t.corpus[k]["uid"]] = t.corpus[k]["raw"]
    changed = {u: r.raw for u, r in snap.items() if r.status != "kept"}
    assert changed == survivors
    inc = load_jobs.incremental_load_global(spark, folder, str(tmp_path / "inc"))
    novel = {r.uid for r in dedup_jobs.novel_messages(spark, folder).collect()}
    assert {r.uid for r in inc.collect() if r.status != "kept"} == novel
    rejects = spark.read.parquet(str(tmp_path / "inc" / "arrival_rejects-*"))
    assert rejects.count() == message_jobs.scan_chat_rejects(spark, folder).count()


def test_a_finished_load_is_not_repeated(spark, tables, tmp_path):
    folder, _ = tables
    root = str(tmp_path / "state")
    first = sorted(load_jobs.bulk_load_global(spark, folder, root).collect())
    assert sorted(load_jobs.bulk_load_global(spark, folder, root).collect()) == first
    later = sorted(load_jobs.incremental_load_global(spark, folder, root).collect())
    assert sorted(load_jobs.incremental_load_global(spark, folder, root).collect()) == later
    assert later != first


def test_a_lexicon_too_large_to_ship_is_refused(spark, tables):
    from chaffsieve.functions.segment import lexicon_words

    folder, _ = tables
    with pytest.raises(ValueError, match="more than 10 words"):
        lexicon_words(spark.read.parquet(f"{folder}/lexicon.parquet"), bound=10)


def test_json_exports(spark, tables):
    folder, t = tables
    objects = {r.line_id: json.loads(r.json) for r in message_jobs.export_json(spark, folder).collect()}
    assert objects == {k: {f: m[f] for f in model.FIELDS} for k, m in t.messages.items()}
    arrays = message_jobs.export_json_arrays(spark, folder).collect()
    assert sum(r.messages for r in arrays) == len(t.messages)
    flat = [obj for r in sorted(arrays, key=lambda r: r.file_name) for obj in json.loads(r.json)]
    assert sorted(map(json.dumps, flat)) == sorted(map(json.dumps, objects.values()))


def test_plan_evaluates_parse_and_udfs_once(spark, small_dir):
    """Filters must not copy the JSON parse or the Python UDFs into extra evaluations."""
    import re

    plan = message_jobs.fingerprint_corpus(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"from_json\(", plan)) == 1
    assert len(re.findall(r"_cut\(", plan)) == 1
    assert len(re.findall(r"_fingerprint64\(", plan)) == 1
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
