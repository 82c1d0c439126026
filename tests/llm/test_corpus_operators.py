"""Corpus operators against plain Python on small tables. All texts are made up for the test."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chaffsieve.llm import bilinear, decontaminate, exact_dedup, language, line_dedup, mixing, sharding, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, size long"


def made_rows():
    rng = random.Random(3)
    lines = ["A line that many documents share", "  a LINE that many documents share\t", "short", "", "x" * 300]
    texts = ["\n".join(rng.choice([*lines, f"own line number {i} of document"]) for _ in range(rng.randrange(1, 9)))
             for i in range(120)]
    texts += ["same text"] * 40 + [None, "", None, "same text ", "word " * 5_000]
    return [(None if i in (5, 130) else i // 2 if 20 < i < 30 else i, t, "en", rng.choice(["a", "b", "c", "é", None]), 1)
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_common_lines_go(docs, rows):
    def key(line):
        return re.sub("[A-Z]", lambda m: m.group().lower(), line.strip(" \t\n\x0b\f\r"))

    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if doc_id is None else doc_id)
    common = {k: max(v) for k, v in holders.items() if len(k) >= 20 and len(v - {-1}) >= 3}
    expected = Counter()
    for doc_id, text, *_ in rows:
        split = (text or "").split("\n")
        kept = [x for x in split if key(x) not in common or common[key(x)] == doc_id]
        expected[doc_id, "\n".join(kept), len(split), len(split) - len(kept)] += 1
    got = line_dedup.drop_common_lines(docs).select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert Counter(map(tuple, got)) == expected


@pytest.mark.parametrize("parts", [1, 5])
def test_exact_copies(spark, docs, rows, tmp_path, parts):
    docs.repartition(parts).write.parquet(f"{tmp_path}/documents.parquet")
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    got = exact_dedup.exact_copies(spark, f"{tmp_path}/documents.parquet").collect()
    assert len(got) == len(rows)
    expected = Counter((d, max((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256(t.encode()).hexdigest())
                       for t, ids in groups.items() for d in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.digest) for r in got) == expected
    assert Counter(r.digest for r in got if r.kept) == Counter(hashlib.sha256(t.encode()).hexdigest() for t in groups)


def test_a_later_run_reads_only_new_files(spark, docs, tmp_path):
    table, state = f"{tmp_path}/documents.parquet", f"{tmp_path}/state"
    docs.coalesce(1).write.parquet(table)
    exact_dedup.exact_copies(spark, table, state).count()
    docs.limit(7).coalesce(1).write.mode("append").parquet(table)
    sizes = exact_dedup.exact_copies(spark, table, state).filter("kept").agg({"group_size": "sum"}).first()[0]
    assert sizes == docs.count() + 7


def test_clashing_digests_are_told_apart(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = exact_dedup.exact_copies(spark, f"{tmp_path}/documents.parquet", digest=lambda t: exact_dedup.sha256(t.substr(1, 1)))
    same = exact_dedup.exact_copies(spark, f"{tmp_path}/documents.parquet")
    columns = ["doc_id", "keep_id", "group_size"]
    assert Counter(map(tuple, got.select(columns).collect())) == Counter(map(tuple, same.select(columns).collect()))


def test_shards_are_even_and_gapless(docs, rows):
    got = sharding.shard(docs, shards=4).collect()
    sizes = Counter()
    slots = defaultdict(list)
    for r in got:
        assert r["size"] == len((r.text or "").encode()) + 1
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert sorted((r.doc_id, r.text) for r in got if r.doc_id is not None and r.text) == sorted(
        (r[0], r[1]) for r in rows if r[0] is not None and r[1])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(sizes) <= set(range(4))


def test_sharded_documents_move_their_texts(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    plan = sharding.sharded_documents(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.index("crc32(") < plan.index("Window ")  # the root comes first


def test_mix_meets_targets(spark):
    rng = random.Random(9)
    rows = [(i, " ".join("w" * rng.randrange(1, 40)), "en", "abcdef"[min(5, i % 11)], 0) for i in range(3_000)]
    rows += [(None, None, None, None, None)] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    words = Counter()
    for r in rows:
        words[r[3]] += len((r[1] or "").split())
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(sorted(s for s in words if s))}
    target, full = {}, set()
    while True:
        left = sum(words.values()) - sum(3 * words[s] for s in full)
        target = {s: 3 * words[s] if s in full else left * w / sum(x for t, x in weight.items() if t not in full)
                  for s, w in weight.items()}
        over = {s for s in weight if target[s] > 3 * words[s]}
        if not over:
            break
        full |= over
    taken = Counter()
    mixed = [tuple(r) for r in mixing.mix(docs).collect()]
    for r in mixed:
        taken[r[3]] += len((r[1] or "").split())
    for s, t in target.items():
        assert abs(taken[s] - t) <= 0.02 * t + 40
    assert max(Counter(r for r in mixed if r[0] is not None).values()) <= 3
    assert Counter(map(tuple, mixing.mix(docs).collect())) == Counter(mixed)


def test_contamination(spark):
    rng = random.Random(4)
    items = [(str(i), " ".join(f"B{rng.randrange(60)}," for _ in range(n))) for i, n in enumerate((40, 13, 14, 5, 1, 0, 30))]
    items += [("none", None), ("copy", items[0][1])]

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))

    docs = []
    for i in range(150):
        parts = [f"z{rng.randrange(99)}" for _ in range(rng.randrange(0, 80))]
        source = words(rng.choice(items)[1])
        start = rng.randrange(0, len(source) + 1)
        at = rng.randrange(0, len(parts) + 1)
        docs.append((i, " ".join(parts[:at] + source[start:start + rng.randrange(8, 30)] + parts[at:])))
    docs += [(150, None), (151, ""), (151, "")]
    windows = {tuple(w[i:i + 13]) for w in (words(t) for _, t in items) if w for i in range(max(1, len(w) - 12))}
    expected = []
    for doc_id, text in docs:
        own, hit = words(text), set()
        for w in windows:
            for i in range(len(own) - len(w) + 1):
                if tuple(own[i:i + len(w)]) == w:
                    hit.update(range(i, i + len(w)))
        expected.append((doc_id, len(own), len(hit), len(hit) > 0 and 20 * len(hit) >= len(own)))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = decontaminate.measure(table, decontaminate.benchmark_windows(benchmark)).select(
        "doc_id", "n_words", "n_hit", "contaminated").collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    kept = decontaminate.remove_contaminated(table, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(e[0] for e in expected if not e[3])


def test_language_of_held_out_texts():
    words = {"en": "the and with this thing house", "de": "der und mit dieses ding haus straße", "fr": "le et avec cette chose maison",
             "es": "el y con esta cosa casa año"}
    rng = random.Random(1)
    made = [(" ".join(rng.choice(w.split()) for _ in range(30)), lang) for lang, w in words.items() for _ in range(40)]
    model = language.fit_languages([t for t, _ in made[::2]], [lang for _, lang in made[::2]])
    assert all(model.predict(t)[0] == lang for t, lang in made[1::2])
    assert [model.predict(t) for t in (None, "", "12 !")] == [("und", 0.0)] * 3


def test_toxicity_knows_misspellings():
    rng = random.Random(2)
    made = []
    for i in range(400):
        text = [f"{rng.choice('bdfgk')}{rng.choice('aeiou')}{rng.choice('lmnrt')}{rng.choice('aeiou')}" for _ in range(60)]
        if i % 4 == 0:
            text[rng.randrange(60)] = rng.choice(["wretched", "despicable"])
        made.append(" ".join(text))
    model = toxicity.fit_toxicity(made, [i % 4 == 0 for i in range(400)])
    logits, bias = model.bucket_logits(), float(model.bias[1] - model.bias[0])
    assert toxicity.score_text("bala dena wretchedd fomi", logits, bias) > 0.7 > toxicity.score_text("bala dena fomi", logits, bias)
    assert 0 <= toxicity.score_text(None, logits, bias) <= 1


def test_language_model_is_normalised_and_beats_word_counts(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(f"{'ab'[(i + j) % 2]}{rng.randrange(9)}" for j in range(40))) for i in range(200)] + [(None, None)]
    scored = bilinear.fit_and_score(spark.createDataFrame(rows, "doc_id long, text string"), F.coalesce(F.col("doc_id") % 2 == 0, F.lit(True))).collect()
    assert all(r.n_tokens == 41 and r.train_tokens == 101 * 41 - 40 for r in scored if r.doc_id is not None)
    assert sum(r.score for r in scored) > sum(r.base_score for r in scored)
    model = bilinear.fit_bilinear(np.ones(bilinear.CLASSES ** 3), steps=5)
    assert abs((10 ** model.log_table()).reshape(-1, bilinear.CLASSES).sum(axis=1) - 1).max() < 1e-9


@pytest.mark.parametrize("operator", [line_dedup.drop_common_lines, sharding.shard, mixing.mix])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_class_model_learns_from_every_triple():
    def fitted(rare):
        triples = np.zeros((bilinear.CLASSES,) * 3)
        triples[5, 6, 7] = 1e9
        for triple in rare:
            triples[triple] = 1
        return bilinear.fit_bilinear(triples.ravel(), steps=5)

    # the classes are equally frequent in both, only what follows what differs
    one, other = fitted([(1, 2, 3), (3, 4, 5)]), fitted([(1, 2, 5), (3, 4, 3)])
    assert (one.two_before[1] != other.two_before[1]).any()
