"""Operator-level tests on small rows built here, including odd ones (nulls, empties)."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import model
from chaffsieve.functions import simhash
from chaffsieve.functions.segment import cut_text, segmenter
from chaffsieve.functions.text import clean_collapse, clean_delete
from chaffsieve.operators.admission import admit_with_self_dedup, closest_matches, novel
from chaffsieve.operators.hamming import band_plan, near_matches, near_pairs, with_near_target
from chaffsieve.operators.screening import screen_corpus, screen_incoming
from chaffsieve.sources import messages as msg


def s64(v):
    return v - (1 << 64) if v >> 63 else v


# --- SimHash -------------------------------------------------------------------------


@pytest.mark.parametrize(
    "token,expected",
    [("", 0), ("a", 12416037344), ("spark", -1666155750501020454), ("白", 3882635636220),
     ("国内", 2850449115414712368), ("满月", 3633301778689646441),
     ("😀", 7085738459004652149)],
)
def test_token_hash_vectors(token, expected):
    assert int(simhash.token_hash64([token]).view(np.int64)[0]) == expected
    assert model.signed(model.token_hash(token)) == expected


def test_token_hash_128():
    hi, lo = simhash.token_hash128(["spark"])
    assert (int(hi[0]) << 64) | int(lo[0]) == 0x0002D5C34F0A7B8EE8E0A02C2EE98CDA


@pytest.mark.parametrize(
    "words,expected",
    [([], -1), (["spark"], -1666155750501020454), (["a", "spark"], -1666155738689585670),
     (["a", "a", "spark"], 12416037344), (["国内", "满月", "白"], 2453358538980744568)],
)
def test_fingerprint_vectors(words, expected):
    assert int(simhash.fingerprint64_batch(pd.Series([words]))[0]) == expected


def test_fingerprints_match_model_on_random_words():
    rng = random.Random(7)
    alphabet = "ab国内满月白😀Zé1"
    lists = [
        ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 6))) for _ in range(rng.randint(0, 30))]
        for _ in range(300)
    ]
    got = simhash.fingerprint64_batch(pd.Series(lists))
    hi, lo = simhash.fingerprint128_batch(pd.Series(lists))
    for words, fp, h, l in zip(lists, got, hi, lo):
        assert int(fp) == model.signed(model.simhash(words))
        full = model.simhash(words, 128)
        assert int(l) == model.signed(full & ((1 << 64) - 1))
        assert int(h) == model.signed(full >> 64)


def test_fingerprint_udf_handles_null_and_empty(spark):
    df = spark.createDataFrame([(1, None), (2, []), (3, ["spark"])], "id int, words array<string>")
    out = {r.id: r.fp for r in df.select("id", simhash.fingerprint(F.col("words")).alias("fp")).collect()}
    assert out == {1: -1, 2: -1, 3: -1666155750501020454}


# --- cleaning and segmentation ---------------------------------------------------------


def test_clean_examples(spark):
    df = spark.createDataFrame(
        [("a [表情] b",), ("图表情片",), ("表图片情",), (" a [表情]  b\n",), ("x　y",), (None,)], "b string"
    )
    rows = df.select(clean_delete(F.col("b")).alias("d"), clean_collapse(F.col("b")).alias("c")).collect()
    assert [r.d for r in rows] == ["ab", "", "表情", "ab", "x　y", None]
    assert rows[3].c == "a b"
    for body, r in zip(["a [表情] b", "图表情片", "表图片情"], rows):
        assert r.d == model.clean_delete(body)


def test_segmentation_example(spark):
    words = {"加入", "本群"}
    assert cut_text("vx:abc12已加入本群", frozenset(words), 2) == ["vx", "abc12", "已", "加入", "本群"]
    cut = segmenter(spark, sorted(words))
    df = spark.createDataFrame([("vx:abc12已加入本群",), ("",), (None,), ("ＡＢ😀Ab",)], "t string")
    got = [r.w for r in df.select(cut(F.col("t")).alias("w")).collect()]
    assert got == [["vx", "abc12", "已", "加入", "本群"], [], [], ["ＡＢ", "Ab"]]


def test_longest_match_prefers_longer_words():
    lex = frozenset({"国内", "国内外", "外交", "交"})
    assert cut_text("国内外交", lex, 3) == ["国内外", "交"]
    assert cut_text("国内外交", lex, 3) == model.tokenize("国内外交", lex)


def test_screens(spark):
    # Made-up messages: a join notice, a short greeting, a long message, a notice in raw.
    rows = [
        (1, "已加入本群", ["加入", "本群"], '{"body":"已加入本群"}'),
        (2, "好的", ["好的"], '{"body":"好的"}'),
        (3, "a b c", ["a", "b", "c"], '{"body":"a b c","group_desc":"加入本群"}'),
        (4, "a b c 加入本群", ["a", "b", "c"], '{"body":"a b c 加入本群"}'),
    ]
    df = spark.createDataFrame(rows, "id int, body string, words array<string>, raw string")
    assert sorted(r.id for r in screen_corpus(df).collect()) == [2, 3, 4]
    assert sorted(r.id for r in screen_incoming(df).collect()) == []
    assert sorted(r.id for r in screen_incoming(df.where("id != 4"), marker="zzz").collect()) == [3]


# --- message parsing -------------------------------------------------------------------


def test_parse_and_rejects(spark):
    # Made-up export lines covering every reject reason and the field rules.
    lines = [
        "", "  \t", "{bad", '["not","an","object"]', "null", '"text"',
        '{"body":"x"}', '{"uid":"","body":"x"}', '{"uid":"u1"}', '{"uid":"u2","content":"x"}',
        '{"uid":"u3","body":"","group_no":586301274,"ext":{"a":1},"words":["z"]}',
        '{ "body" : "\\u4f60\\u597d", "uid":"u4", "time": null }',
        '{"uid":"u5","body":null}',
    ]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, raw string")
    good, bad = msg.split_messages(df, ["line_id"])
    reasons = {r.line_id: r.reason for r in bad.collect()}
    assert reasons == {0: "blank", 1: "blank", 2: "malformed", 3: "malformed", 4: "malformed",
                       5: "malformed", 6: "no_uid", 7: "no_uid", 8: "no_body", 9: "no_body",
                       12: "no_body"}
    rows = {r.line_id: r for r in good.collect()}
    assert set(rows) == {10, 11}
    assert rows[10].group_no == "586301274" and rows[10].body == "" and rows[10].raw == lines[10]
    assert rows[11].body == "你好" and rows[11].time is None and rows[11].name is None
    for line_id, raw in enumerate(lines):
        m, why = model.parse(raw)
        assert (why is None) == (line_id in rows)
        if why:
            assert reasons[line_id] == why


def test_unnest_json_arrays(spark):
    payloads = [
        '[{"uid":"a"},3,{"uid":"b","body":"x"}]', '{"uid":"a"}', '[{"uid":"c"},', "[]",
        '["{\\"uid\\":\\"s\\"}", null, {"body":"no id"}]',
    ]
    df = spark.createDataFrame(list(enumerate(payloads)), "bundle_id long, payload string")
    got = sorted((r.bundle_id, r.pos, r.uid) for r in msg.unnest_json_arrays(df).collect())
    assert got == [(0, 0, "a"), (0, 2, "b"), (4, 2, None)]


def test_export_json_round_trip(spark):
    import json

    df = spark.createDataFrame(
        [(1, "u", "b", None, "7", None, "g", "")],
        "line_id long, uid string, body string, name string, group_no string, group_desc string, "
        "group_name string, time string",
    )
    obj = json.loads(msg.export_json(df).first().json)
    assert obj == {"uid": "u", "body": "b", "name": None, "group_no": "7", "group_desc": None,
                   "group_name": "g", "time": ""}


# --- Hamming joins, keep-first and admission ---------------------------------------------


def fp_frame(spark, values, extra=None):
    rows = [(i, s64(v), (extra[i] if extra else None)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "id long, fingerprint long, block string")


def brute_pairs(values, d):
    vals = sorted({s64(v) for v in values})
    return {(a, b) for i, a in enumerate(vals) for b in vals[i + 1:] if model.hamming(a, b) <= d}


def test_band_plans_are_lossless():
    for d, radius in [(d, r) for d in range(0, 12) for r in (1, 2, 3)]:
        for order in (None, list(range(63, -1, -1)), [5 * i % 64 for i in range(64)]):
            plan = band_plan(d, order, radius)
            assert sum(b.radius + 1 for b in plan.bands) >= d + 1
            assert sum(b.width for b in plan.bands) == 64
            assert sorted(plan.order) == list(range(64))


def test_pair_examples(spark):
    values = [0, 0x7F, 0xFF, 0x0001010101010101]
    pairs = near_pairs(fp_frame(spark, values).select("fingerprint"))
    got = {(r.fp_a, r.fp_b, r.distance) for r in pairs.collect()}
    assert got == {(0, 0x7F, 7), (0, 0x0001010101010101, 7), (0x7F, 0xFF, 1)}


def planted(rng, n, spread=9):
    base = [rng.getrandbits(64) for _ in range(max(1, n // 6))]
    out = []
    for _ in range(n):
        v = rng.choice(base)
        for _ in range(rng.randint(0, spread)):
            v ^= 1 << rng.randrange(64)
        out.append(v)
    return out


@pytest.mark.parametrize("d,radius", [(0, None), (1, None), (2, None), (3, None), (7, None), (7, 2), (4, 2)])
def test_band_join_equals_brute_force(spark, d, radius):
    rng = random.Random(d)
    values = planted(rng, 400) + [0, 1, 3, (1 << 64) - 1, (1 << 63)]
    fps = spark.createDataFrame([(s64(v),) for v in set(values)], "fingerprint long")
    got = {(r.fp_a, r.fp_b) for r in near_pairs(fps, max_distance=d, radius=radius).collect()}
    assert got == brute_pairs(values, d)


@pytest.mark.parametrize("radius", [None, 2])
def test_near_matches_equals_brute_force(spark, radius):
    rng = random.Random(3)
    corpus = planted(rng, 300)
    probes = planted(rng, 100) + corpus[:5]
    c = spark.createDataFrame([(s64(v),) for v in set(corpus)], "fingerprint long")
    p = spark.createDataFrame([(s64(v),) for v in set(probes)], "fingerprint long")
    got = {(r.probe_fp, r.target_fp) for r in near_matches(p, c, radius=radius).collect()}
    want = {(s64(a), s64(b)) for a in set(probes) for b in set(corpus) if model.hamming(a, b) <= 7}
    assert got == want


def test_near_targets_are_found_inside_blocks_only(spark):
    rng = random.Random(5)
    corpus, probes = planted(rng, 200), planted(rng, 100)
    probes += corpus[:20]
    blocks = ["a", "b", None]
    known = {(blocks[i % 3], s64(v)) for i, v in enumerate(corpus)}
    fresh = {(blocks[i % 2 * 2], s64(v)) for i, v in enumerate(probes)}
    c, p = (spark.createDataFrame(list(x), "block string, fingerprint long") for x in (known, fresh))
    got = [tuple(r) for r in with_near_target(p, c, block_cols=("block",)).collect()]
    mask = (1 << 64) - 1
    want = {(b, v) for b, v in fresh if any(b == k and model.hamming(v & mask, t & mask) <= 7 for k, t in known)}
    assert sorted(got, key=str) == sorted(want, key=str)


def test_admission_examples(spark):
    corpus = fp_frame(spark, [0, 0x7F])
    new = fp_frame(spark, [0x3FFF, 0xFFFF_0000_0000, 0xFFFF_0000_0000])
    assert sorted(r.id for r in novel(new, corpus).collect()) == [1, 2]
    assert sorted(r.id for r in admit_with_self_dedup(new, corpus, "id").collect()) == [1]
    corpus2 = spark.createDataFrame([(10, 1), (11, 2), (12, 1)], "line_id long, fingerprint long")
    probe = spark.createDataFrame([(0, 3)], "arrival_id long, fingerprint long")
    m = closest_matches(probe, corpus2, "line_id").first()
    assert (m.match_line_id, m.distance) == (10, 1)


# --- features ------------------------------------------------------------------------------


def test_map_and_filter(spark):
    from chaffsieve.operators.basics import filter_threshold, from_collection, project_scaled

    nums = from_collection(spark, [(i,) for i in range(1, 10)], "x int", 3)
    assert nums.rdd.getNumPartitions() == 3
    got = sorted(r.scaled for r in filter_threshold(project_scaled(nums, "x"), "scaled").collect())
    assert got == [12, 14, 16, 18]


def test_band_join_property(spark):
    """Random fingerprint sets with planted neighbours: the join equals brute force."""
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    word = st.integers(min_value=0, max_value=(1 << 64) - 1)
    flips = st.lists(st.integers(min_value=0, max_value=63), max_size=9)

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(st.tuples(word, flips, flips), min_size=1, max_size=40), st.integers(0, 9))
    def check(seeds, d):
        values = set()
        for base, f1, f2 in seeds:
            values.add(base)
            for f in (f1, f2):
                v = base
                for bit in f:
                    v ^= 1 << bit
                values.add(v)
        fps = spark.createDataFrame([(s64(v),) for v in values], "fingerprint long")
        got = {(r.fp_a, r.fp_b) for r in near_pairs(fps, max_distance=d).collect()}
        assert got == brute_pairs(values, d)

    check()
