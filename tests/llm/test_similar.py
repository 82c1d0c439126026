"""Near-duplicate groups against a comparison of all pairs of sets."""

import random

import pytest
from pyspark.sql import Row

from chaffsieve.llm import similar

SCHEMA = "doc_id long, text string, component string"


def brute_force(rows, shingle=5):
    """(doc_id, n_shingles, component_id) by comparing every pair."""
    sets = []
    for _, text, _ in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        run = min(shingle, len(words))
        sets.append({tuple(words[i:i + run]) for i in range(len(words) - run + 1)} if words else set())
    leader = list(range(len(rows)))

    def find(i):
        while leader[i] != i:
            i = leader[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                leader[find(i)] = find(j)
    ids = {}
    for i, (doc_id, _, _) in enumerate(rows):
        ids.setdefault(find(i), []).append(doc_id)
    smallest = {k: min((x for x in v if x is not None), default=None) for k, v in ids.items()}
    return sorted(((d, len(s), smallest[find(i)]) for i, ((d, _, _), s) in enumerate(zip(rows, sets, strict=True))), key=str)


def made_rows(seed):
    """Texts made up for the test: edited copies of a few bases, chains of edits, short and odd rows."""
    rng = random.Random(seed)
    texts = []
    for length in (6, 8, 10, 14, 15, 16, 18, 40, 120, 300):
        base = [f"w{rng.randrange(10_000)}" for _ in range(length)]
        for _ in range(14):
            copy = list(base)
            for _ in range(rng.choice((0, 1, 1, 2, 3, max(1, length // 40)))):
                at = rng.choice((0, len(copy) - 1, rng.randrange(len(copy))))
                copy[at:at + 1] = rng.choice(([], [f"x{rng.randrange(50)}"], [copy[at], "y"]))
            texts.append(" ".join(copy))
            if rng.random() < 0.3:
                base = copy
    shared = " ".join(f"s{i}" for i in range(30))
    texts += [f"{shared} " + " ".join(f"u{rng.randrange(10 ** 6)}" for _ in range(rng.randrange(1, 40))) for _ in range(40)]
    texts += [None, "", "  \n", "one", "One", "a b", "A  B", texts[0], texts[0].upper(), "é è", "É È"]
    rng.shuffle(texts)
    return [(None if i == 7 else i // 2 if i > 150 else i, t, "other") for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_those_of_all_pairs(spark, seed):
    rows = made_rows(seed)
    got = similar.grouped(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == brute_force(rows)


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(5, text, "a"), (3, text + " z", "b"), (3, text + " z", "b"), (None, text, "c"), (9, None, "d"), (8, "", "e"),
            (7, "other words", "f")]
    kept = similar.keep_one_of_each(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(kept) == [Row(doc_id=3, text=text + " z", component="b"), Row(doc_id=7, text="other words", component="f"),
                            Row(doc_id=8, text="", component="e"), Row(doc_id=9, text=None, component="d")]


def test_empty_table(spark):
    assert similar.grouped(spark.createDataFrame([], SCHEMA)).count() == 0
