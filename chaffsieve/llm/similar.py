"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

A size-aware join with exact results. Two small sets are similar exactly when they share a
subset of a size that follows from both sizes, so small sets enumerate such subsets as keys.
That explodes for larger sets, which go through inverted lists instead. The size that
separates them is the one with the lowest estimated cost.

Only documents that could have a partner reach the inverted lists: a similar pair shares
many of its lowest hashes, and at least four fifths of each set must occur elsewhere. Each
list then compares its members with a few pivots, those with the least text of their own.
Members that end up in one component need no further comparison, so a group of thousands of
near copies costs few comparisons per member. The pivots leave the list, and lists that
still hold several components go on with more pivots until nothing is left to compare.

Sets are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from chaffsieve.llm.shingles import mixed, shingle_sets
from chaffsieve.session import ship_package, stored

PERCENT = 80
LARGEST_SMALL = 12
#: Cost of a hash in the inverted lists, in subset keys: it is counted, joined and compared.
SCAN_COST = 4
MORE_PIVOTS = 8


def overlap(a: int, b: int) -> int:
    """Shingles that sets of sizes ``a`` and ``b`` must share to be similar."""
    return -(-PERCENT * (a + b) // (100 + PERCENT))


def least_overlap(n: int) -> int:
    """Shingles that a set of size ``n`` shares with any similar set."""
    return -(-PERCENT * n // 100)


def prefix_length(n: int) -> int:
    """So many of the lowest hashes of a similar pair have ``1 + smaller size // 20`` in common."""
    return n if n <= LARGEST_SMALL else n - least_overlap(n) + 1 + n // 20


def subset_sizes(n: int, largest: int) -> list[tuple[int, int, int]]:
    """(smaller size, larger size, subset size) for every pair of sizes up to ``largest`` that ``n`` is part of."""
    pairs = {(n, m) for m in range(n, min(largest, 100 * n // PERCENT) + 1)}
    pairs |= {(m, n) for m in range(least_overlap(n), n + 1)}
    return sorted((a, b, overlap(a, b)) for a, b in pairs)


def shingle_table(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, n, node, hashes) per row: set size, set identity, lowest hashes.

    A task lists the hashes of a set once; later equal sets have none. ``node`` is null for
    texts without words.
    """
    @pandas_udf("n long, node long, hashes array<long>")
    def measure(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        listed: set[int] = set()
        for texts in parts:
            rows = []
            for own in shingle_sets(texts.tolist()):
                node = int(mixed(own.sum(keepdims=True) + np.uint64(len(own))).view(np.int64)[0]) if len(own) else None
                known = node is None or node in listed
                if len(listed) > 1_000_000:
                    listed.clear()
                listed.add(node)
                rows.append((len(own), node, None if known else own[:prefix_length(len(own))].view(np.int64)))
            yield pd.DataFrame({"n": [r[0] for r in rows], "node": pd.array([r[1] for r in rows], "Int64"),
                                "hashes": [r[2] for r in rows]})

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), measure(F.col("text")).alias("s")).select(
        "doc_id", "text_hash", "s.*")


def choose_boundary(sets: DataFrame) -> int:
    """The size up to which enumerating subsets is cheaper than scanning lists, from the counts of all sizes."""
    counts = {r["n"]: r["count"] for r in sets.filter(F.col("n").between(1, LARGEST_SMALL) & F.col("hashes").isNotNull())
              .groupBy("n").count().collect()}

    def cost(largest: int) -> float:
        keys = sum(c * sum(len(list(combinations(range(n), k))) for _, _, k in subset_sizes(n, largest))
                   for n, c in counts.items() if n <= largest)
        return keys + SCAN_COST * sum(c * n for n, c in counts.items() if n >= least_overlap(largest + 1))

    return min(range(1, LARGEST_SMALL + 1), key=cost)


def small_links(sets: DataFrame, largest: int) -> DataFrame:
    """(a, b): links that connect all similar sets of at most ``largest`` shingles."""
    @pandas_udf("array<struct<key:long,low:boolean>>")
    def subset_keys(sizes: pd.Series, hashes: pd.Series) -> pd.Series:
        def of(n: int, own: np.ndarray) -> list[tuple[int, bool]]:
            keys = []
            for low, high, k in subset_sizes(n, largest):
                sums = np.array([own[list(c)].sum() for c in combinations(range(n), k)])
                tagged = mixed(sums.view(np.uint64) + np.uint64(low * 1000 + high)).view(np.int64)
                keys += [(int(x), n == low) for x in tagged]
            return keys
        return pd.Series([of(n, np.asarray(h, np.int64)) for n, h in zip(sizes, hashes, strict=True)])

    small = sets.filter(F.col("n").between(1, largest) & F.col("hashes").isNotNull())
    keys = stored(small.select("node", F.explode(subset_keys("n", "hashes")).alias("k")).select("node", "k.*"),
                  "similar-subsets")
    # any set of the smaller size is similar to all others with the key
    centres = keys.groupBy("key").agg(F.min(F.when(F.col("low"), F.col("node"))).alias("b"),
                                      F.count("*").alias("members")).filter("members > 1 and b is not null")
    return keys.join(centres, "key").filter("node != b").select(F.col("node").alias("a"), "b").distinct()


def _shared(rows: DataFrame) -> DataFrame:
    """Hashes of (node, n, hash) rows that occur in different sets, and how often."""
    return (rows.groupBy("hash").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("times"))
            .filter("low != high").select("hash", "times"))


def likely_sets(docs: DataFrame, sets: DataFrame, smallest: int) -> DataFrame:
    """(node, n, m, shared) of the sets that may have a similar one, of at least ``smallest`` shingles.

    ``shared`` are the ``m`` hashes that other such sets have too, the rarest first.
    """
    lowest = sets.filter((F.col("n") >= smallest) & F.col("hashes").isNotNull()).select(
        "node", "n", F.explode("hashes").alias("hash"))
    needed = F.ceil(F.col("n") * PERCENT / 100)
    hits = lowest.join(_shared(lowest).select("hash"), "hash").distinct().groupBy("node", "n").agg(F.count("*").alias("hits"))
    likely = hits.filter(F.col("hits") >= 1 + F.floor(needed / 20)).select("node")
    # one document for each set
    chosen = stored(sets.join(likely, "node").groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("d"))
                    .select(F.col("d.doc_id").alias("chosen id"), F.col("d.text_hash").alias("chosen hash")),
                    "similar-chosen")
    texts = docs.select("doc_id", "text").join(
        chosen, F.col("doc_id").eqNullSafe(F.col("chosen id")) & (F.xxhash64("text") == F.col("chosen hash")), "left_semi")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [s for s in shingle_sets(batch.column(0).to_pylist()) if len(s)]
            nodes = [int(mixed(s.sum(keepdims=True) + np.uint64(len(s))).view(np.int64)[0]) for s in own]
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array([len(s) for s in own], pa.int64()),
                 pa.array([s.view(np.int64) for s in own], pa.list_(pa.int64()))], ["node", "n", "hashes"])

    full = stored(texts.select("text").mapInArrow(whole, "node long, n long, hashes array<long>"), "similar-sets")
    rows = full.select("node", "n", F.explode("hashes").alias("hash"))
    shared = F.array_sort(F.collect_set(F.struct("times", "hash")))
    kept = (rows.join(_shared(rows), "hash").groupBy("node", "n").agg(shared.alias("s"))
            .select("node", "n", F.size("s").cast("long").alias("m"), F.col("s.hash").alias("shared")))
    return stored(kept.filter(F.col("m") >= needed), "similar-likely")


def components(links: DataFrame) -> list[DataFrame]:
    """Maps (from, to) that, applied in turn, give all nodes linked in (a, b) the same name.

    Every node points to its smallest neighbour, pointers are followed, and what remains
    linked goes into the next map. At least half of the linked nodes vanish each time.
    """
    maps = []
    while True:
        both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        to = both.groupBy("a").agg(F.least("a", F.min("b")).alias("b"))
        step = stored(to.select(F.col("a").alias("from"), F.col("b").alias("to")), "similar-pointers")
        if step.isEmpty():
            return maps
        twice = step.select(F.col("from").alias("to"), F.col("to").alias("next"))
        maps.append(stored(step.join(twice, "to").select("from", F.col("next").alias("to")), "similar-names"))
        links = links.select("a", "b")
        for end in ("a", "b"):
            links = links.join(maps[-1], F.col(end) == F.col("from")).drop(end, "from").withColumnRenamed("to", end)
        links = stored(links.filter("a != b").distinct(), "similar-links")


def renamed(table: DataFrame, column: str, maps: list[DataFrame]) -> DataFrame:
    """``table`` with the names in ``column`` replaced by what ``maps`` lead to."""
    for names in maps:
        table = (table.join(names, F.col(column) == F.col("from"), "left")
                 .withColumn(column, F.coalesce("to", column)).drop("from", "to"))
    return table


def _may_link(m: Column, n: Column, other_m: Column, other_n: Column) -> Column:
    return F.least(m, other_m) * (100 + PERCENT) >= PERCENT * (n + other_n)


def linked_sets(likely: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component) of all sets that are linked, by ``links`` (a, b) or by similarity within ``likely``."""
    ends = links.select(F.col("a").alias("node")).unionByName(links.select(F.col("b").alias("node")))
    names = stored(renamed(likely.select("node").unionByName(ends).distinct().withColumn("component", F.col("node")),
                           "component", components(links)), "similar-components")
    to_match = F.col("m") - F.ceil(F.col("n") * PERCENT / 100) + 1
    lists = likely.select("node", "n", "m", F.explode(F.slice("shared", F.lit(1), to_match.cast("int"))).alias("hash"))
    pivots, turn = 1, 0
    while True:
        members = lists.join(names, "node")
        best = F.min(F.struct(((F.col("n") - F.col("m")) / F.col("n")).alias("own"), "node", "n", "m", "component"))
        open_lists = (members.groupBy("hash", F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(pivots)).alias("part"))
                      .agg(best.alias("p"), F.min("component").alias("low"), F.max("component").alias("high"),
                           F.min("n").alias("smallest"))
                      .groupBy("hash").agg(F.collect_list("p").alias("pivots"), F.min("low").alias("low"),
                                           F.max("high").alias("high"), F.min("smallest").alias("smallest"))
                      .filter("low != high").select("hash", "pivots", "smallest"))
        partners = F.filter("pivots", lambda p: (p["component"] != F.col("component"))
                            & _may_link(F.col("m"), F.col("n"), p["m"], p["n"]))
        compared = stored(
            members.join(open_lists, "hash").filter(_may_link(F.col("m"), F.col("n"), F.col("m"), F.col("smallest")))
            .select("node", "n", "m", "hash", F.transform(partners, lambda p: p["node"]).alias("partners"),
                    F.exists("pivots", lambda p: p["node"] == F.col("node")).alias("done")), "similar-lists")
        if compared.isEmpty():
            return names
        # the lists of a group have mostly the same pivots
        once = compared.filter(F.size("partners") > 0).groupBy("node").agg(
            F.array_distinct(F.flatten(F.collect_set("partners"))).alias("partners"))
        pairs = (once.select("node", F.explode("partners").alias("other"))
                 .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())
        a = likely.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("shared").alias("s_a"))
        b = likely.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("shared").alias("s_b"))
        same = F.size(F.array_intersect("s_a", "s_b"))
        similar = stored(pairs.join(a, "a").join(b, "b").filter(
            100 * same >= PERCENT * (F.col("n_a") + F.col("n_b") - same)).select("a", "b"), "similar-pairs")
        of = names.select(F.col("node").alias("of"), "component")
        for end in ("a", "b"):
            similar = similar.join(of, F.col(end) == F.col("of")).drop(end, "of").withColumnRenamed("component", end)
        maps = components(similar.filter("a != b").distinct())
        if maps:
            names = stored(renamed(names, "component", maps), "similar-components")
        lists = compared.filter("not done").select("node", "n", "m", "hash")
        pivots, turn = pivots * MORE_PIVOTS, turn + 1


def grouped(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_hash, n_shingles and component_id.

    Two documents are linked when the Jaccard similarity of their sets of five-word shingles
    is at least ``PERCENT`` percent; letters A-Z match a-z. ``component_id`` is the smallest
    doc_id that can be reached by links. A null or empty text, or one without words, is
    linked with nothing; rows without an id take part but name no component, unless all in
    it lack one. Equal texts and repeated rows are linked. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    sets = stored(shingle_table(docs.select("doc_id", "text")), "similar-shingles")
    boundary = choose_boundary(sets)
    likely = likely_sets(docs, sets, least_overlap(boundary + 1))
    names = linked_sets(likely, stored(small_links(sets, boundary), "similar-links"))
    named = (sets.drop("hashes").join(names, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    first = named.filter("component is not null").groupBy(F.col("component").alias("of")).agg(
        F.min("doc_id").alias("component_id"))
    return named.join(first, F.col("component") == F.col("of"), "left").select(
        "doc_id", "text_hash", F.col("n").alias("n_shingles"),
        F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        "component")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the row with the smallest doc_id.

    Rows come unchanged with all their columns. Documents without words all stay. Rows
    without an id come last in their group; of equal ids the text decides by its hash, and
    of rows that are equal in both one stays.
    """
    found = stored(grouped(docs), "similar-groups")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    best = (found.filter("component is not null").groupBy("component").agg(F.min(order).alias("k"))
            .select(F.col("k.doc_id").alias("keep id"), F.col("k.text_hash").alias("keep hash")))
    times = found.groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).agg(F.count("*").alias("rows"))
    best = best.join(times, F.col("keep id").eqNullSafe(F.col("id")) & (F.col("keep hash") == F.col("hash"))).select(
        "keep id", "keep hash", "rows")
    wordless = (found.filter("component is null").select(F.col("doc_id").alias("keep id"), F.col("text_hash").alias("keep hash"))
                .distinct().withColumn("rows", F.lit(1).cast("long")))
    row = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("row id"), F.xxhash64("text").alias("row hash"))
    kept = row.join(best.unionByName(wordless), F.col("row id").eqNullSafe(F.col("keep id"))
                    & (F.col("row hash") == F.col("keep hash")))
    once = kept.filter("rows = 1").select("row.*")
    return once.unionByName(kept.filter("rows > 1").dropDuplicates(["row id", "row hash"]).select("row.*"))


def grouped_documents(spark, tables_dir: str) -> DataFrame:
    """Shingles and near-duplicate group of every row of ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return grouped(docs).select("doc_id", "n_shingles", "component_id")
