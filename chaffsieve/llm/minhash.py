"""Near duplicates by MinHash, with candidates checked step by step.

The lowest value of a hash function over a set is the same for two sets with a probability
equal to their Jaccard similarity. ``BANDS`` groups of ``ROWS`` such values give the keys under
which sets meet: two sets of similarity 0.8 miss each other with a probability of 5e-9.

Sets that meet are compared by further values, a batch at a time. After each batch the values
that agree give a posterior distribution of the similarity; where 0.8 or more has become less
likely than ``MISS``, the pair is dropped. Most pairs go after the first batch. Whole sets are
compared for those that stay, so every link is exact.

A group of thousands of near copies must not be compared pair by pair: under each key the
members are compared with one pivot, and only members of different components go on.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from chaffsieve.llm.bitmap import maybe_in
from chaffsieve.llm.components import component_maps, renamed
from chaffsieve.llm.shingles import mixed, shingle_sets
from chaffsieve.session import release, ship_package, stored

WORDS, PERCENT = 4, 80
BANDS, ROWS = 48, 5
HASHES, BATCH = BANDS * ROWS, 40
MISS = 1e-9
MORE_PIVOTS = 4

_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(0, 1 << 31, (HASHES, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_ADDED = _RANDOM.integers(0, 1 << 32, (HASHES, 1), np.uint32)


def lowest_values(own: np.ndarray) -> np.ndarray:
    """For each hash function its lowest value over the set of 64-bit hashes ``own``."""
    low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    short = (own >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 1024):
        np.minimum(low, (short[i:i + 1024] * _FACTORS + _ADDED).min(axis=1), out=low)
    return low


def band_keys(low: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of lowest values."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in low.reshape(BANDS, ROWS).T:
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys


def fewest_equal(compared: int) -> int:
    """With fewer equal values of so many ``compared``, a similarity of ``PERCENT`` is less likely than ``MISS``.

    Before the comparison all similarities count as equally likely. The posterior is then a beta
    distribution, whose upper tail is a sum of binomial terms.
    """
    t, below, equal = PERCENT / 100, 0.0, 0
    while True:
        below += comb(compared + 1, equal) * t ** equal * (1 - t) ** (compared + 1 - equal)
        if below >= MISS:
            return equal
        equal += 1


def plausible(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row of the value tables ``a`` and ``b``, whether all batches leave the pair plausible."""
    left, equal = np.arange(len(a)), np.zeros(len(a), int)
    for start in range(0, HASHES, BATCH):
        batch = slice(start, start + BATCH)
        equal = equal + (a[left, batch] == b[left, batch]).sum(axis=1)
        stay = equal >= fewest_equal(start + BATCH)
        left, equal = left[stay], equal[stay]
    return np.isin(np.arange(len(a)), left)


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, row_hash, n, node, values, keys) per row: set size, set identity, hash values, band keys.

    A task lists values and keys of a set once; later rows with an equal set have null there.
    ``node`` is null for texts without words.
    """
    @pandas_udf("n long, node long, values binary, keys array<long>")
    def measure(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        listed: set[int] = set()
        for texts in parts:
            rows = []
            for own in shingle_sets(texts.tolist(), WORDS):
                if not len(own):
                    rows.append((0, None, None, None))
                    continue
                node = int(mixed(own.sum(keepdims=True) + np.uint64(len(own))).view(np.int64)[0])
                if node in listed:
                    rows.append((len(own), node, None, None))
                    continue
                if len(listed) > 1_000_000:
                    listed.clear()
                listed.add(node)
                low = lowest_values(own)
                values = (low * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.uint16)
                rows.append((len(own), node, values.tobytes(), band_keys(low).view(np.int64)))
            yield pd.DataFrame({"n": [r[0] for r in rows], "node": pd.array([r[1] for r in rows], "Int64"),
                                "values": [r[2] for r in rows], "keys": [r[3] for r in rows]})

    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_hash"), measure("text").alias("s")).select(
        "doc_id", "row_hash", "s.*")


def candidates(docs: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(key, node) of sets that meet others, and (node, n, values, text) of each such set."""
    listed = sets.filter(F.col("keys").isNotNull())
    keyed = listed.select("node", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low != high").select("key")
    members = stored(keyed.join(shared, "key").distinct(), "minhash-members")
    meeting = members.select("node").distinct()
    chosen = stored(listed.join(meeting, "node", "left_semi").groupBy("node")
                    .agg(F.min(F.struct("row_hash", "n", "values")).alias("s")).select("node", "s.*"), "minhash-chosen")
    row = docs.select(F.xxhash64("doc_id", "text").alias("row_hash"), "text")
    texts = maybe_in(row, "row_hash", chosen.select("row_hash")).groupBy("row_hash").agg(F.first("text").alias("text"))
    likely = stored(chosen.join(texts, "row_hash").select("node", "n", "values", "text"), "minhash-likely")
    release(chosen)
    return members, likely


def similar_pairs(pairs: DataFrame, likely: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) with a Jaccard similarity of at least ``PERCENT`` percent."""
    @pandas_udf("boolean")
    def stay(a: pd.Series, b: pd.Series) -> pd.Series:
        tables = [np.frombuffer(b"".join(x), np.uint16).reshape(-1, HASHES) for x in (a, b)]
        return pd.Series(plausible(*tables))

    @pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        texts = list({*a, *b})
        sets = dict(zip(texts, shingle_sets(texts, WORDS), strict=True))

        def enough(x: np.ndarray, y: np.ndarray) -> bool:
            same = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * same >= PERCENT * (len(x) + len(y) - same)

        return pd.Series([enough(sets[x], sets[y]) for x, y in zip(a, b, strict=True)], dtype=bool)

    def with_both(pairs: DataFrame, column: str) -> DataFrame:
        for end in ("a", "b"):
            pairs = pairs.join(likely.select(F.col("node").alias(end), F.col(column).alias(f"{column}_{end}")), end)
        return pairs

    left = stored(with_both(pairs, "values").filter(stay("values_a", "values_b")).select("a", "b"), "minhash-survivors")
    links = stored(with_both(left, "text").filter(similar("text_a", "text_b")).select("a", "b"), "minhash-links")
    release(left)
    return links


def linked_sets(members: DataFrame, likely: DataFrame) -> DataFrame:
    """(node, component) of all sets in ``likely``.

    In the first round each set is compared with one pivot only, which joins most groups. From
    then on every member of a key that still holds several components is compared with the
    key's pivots. Those are done and leave it, until no key has anything left to compare.
    """
    names = stored(likely.select("node", F.col("node").alias("component")), "minhash-names")
    sizes = likely.select("node", "n")
    members = members.join(sizes, "node")
    pivots, turn = 1, 0
    compared_before = None
    while True:
        named = members.join(names, "node")
        part = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(pivots))
        first = F.min(F.struct(F.xxhash64("node").alias("rank"), "node", "n", "component"))
        ends = (F.min("component").alias("low"), F.max("component").alias("high"))
        open_keys = (named.groupBy("key", part.alias("part")).agg(first.alias("pivot"), *ends)
                     .groupBy("key").agg(F.collect_list("pivot").alias("pivots"), F.min("low").alias("low"), F.max("high").alias("high"))
                     .filter("low != high").select("key", "pivots"))
        partners = F.filter("pivots", lambda p: (p["component"] != F.col("component"))
                            & (100 * F.least(p["n"], F.col("n")) >= PERCENT * F.greatest(p["n"], F.col("n"))))
        compared = stored(named.join(open_keys, "key").select(
            "key", "node", "n", partners.alias("partners"),
            F.exists("pivots", lambda p: p["node"] == F.col("node")).alias("is_pivot")), "minhash-compared")
        if compared.isEmpty():
            return names
        if turn:
            partner = compared.select("node", F.explode("partners.node").alias("other")).distinct()
        else:
            partner = (compared.filter(F.size("partners") > 0).groupBy("node")
                       .agg(F.min(F.array_min("partners"))["node"].alias("other")))
        pairs = partner.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
        if compared_before is not None:
            pairs = pairs.join(compared_before, ["a", "b"], "left_anti")
        pairs = stored(pairs, "minhash-pairs")
        compared_before = pairs if compared_before is None else compared_before.unionByName(pairs)
        links = similar_pairs(pairs, likely)
        for end in ("a", "b"):
            links = links.join(names, F.col(end) == F.col("node")).drop(end, "node").withColumnRenamed("component", end)
        maps = component_maps(links)
        if maps:
            names = stored(renamed(names, "component", maps), "minhash-names")
        members = compared.filter(~F.col("is_pivot") if turn else F.lit(True)).select("key", "node", "n")
        pivots, turn = pivots * MORE_PIVOTS if turn else 1, turn + 1


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id and kept.

    Two documents are linked when the Jaccard similarity of their sets of four-word shingles is
    at least ``PERCENT`` percent; letters A-Z match a-z. ``component_id`` is the smallest doc_id
    that can be reached by links, and ``kept`` marks the rows that have it. A null or empty
    text, or one without words, is linked with nothing and kept. Rows without an id take part,
    but name no component unless all in it lack one. Equal texts are linked, and repeated rows
    get equal results. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    sets = stored(sketches(docs), "minhash-sketches")
    names = linked_sets(*candidates(docs, sets))
    firsts = (sets.filter("node is not null").groupBy("node").agg(F.min("doc_id").alias("first")).join(names, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    leaders = firsts.groupBy("component").agg(F.min("first").alias("leader"))
    found = firsts.join(leaders, "component").select(F.col("node").alias("of"), "leader")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("leader"))
    return sets.join(found, F.col("node") == F.col("of"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def grouped_documents(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every row of ``documents``, and whether the row stays."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
