"""Finding benchmark passages in training documents and removing them.

Benchmark texts are cut into windows of ``WINDOW`` consecutive words. The windows and the
hashes of shorter grams inside them travel to every task as hash sets within the filter
itself. Documents are scanned for the hashes, and a window counts only when its words
themselves are in the set. A set holds at most ``SET_SIZE`` windows; a larger benchmark
is cut into several sets that are looked up in turn.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaffsieve.session import stored, with_column_once

WINDOW = 13
SET_SIZE = 200_000
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.filter(F.split(lowered, NOT_A_WORD), lambda w: w != "")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct (item_id, length, gram): every item's windows, shorter items as one window."""
    words = with_column_once(benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text"),
                             "words", words_of(F.col("text"))).filter(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    return (words.select("item_id", "words", length.alias("length"), F.explode(starts).alias("at"))
            .select("item_id", "length", F.array_join(F.slice("words", F.col("at"), F.col("length")), " ").alias("gram"))
            .distinct())


def _stride(length: int) -> int:
    """How far apart words can be probed so that every window of ``length`` holds a whole probe."""
    return (length + 1) // 2


def _hits(words: Column, grams: dict[int, list[str]], probes: dict[int, list[int]]) -> Column:
    """Array of (start, length) of the windows of ``words`` that are among ``grams``.

    At every ``_stride``-th word a shorter gram is hashed and looked up in ``probes``. Only
    the windows around a probe that is found are compared word by word.
    """
    def hits_of(length: int) -> Column:
        stride = _stride(length)
        probe = length - stride + 1
        starts = F.when(F.size(words) >= length,
                        F.sequence(F.lit(1), F.size(words) - probe + 1, F.lit(stride))) \
            .otherwise(F.array().cast("array<int>"))
        found = F.filter(starts, lambda i: F.xxhash64(F.slice(words, i, probe)).isin(probes[length]))
        around = F.flatten(F.transform(found, lambda i: F.filter(
            F.sequence(i - stride + 1, i), lambda j: (j >= 1) & (j <= F.size(words) - length + 1))))
        sure = F.filter(around, lambda i: F.array_join(F.slice(words, i, length), " ").isin(grams[length]))
        return F.transform(sure, lambda i: F.struct(i.alias("start"), F.lit(length).alias("length")))

    return F.concat(*[hits_of(length) for length in sorted(grams)])


def scan(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``docs`` with ``words`` and ``hits``, the sorted (start, length) of benchmark windows in them."""
    windows = windows.select("length", "gram").distinct()
    blocks = max(1, -(-windows.count() // SET_SIZE))
    scanned = with_column_once(docs, "words", words_of(F.col("text")))
    parts = []
    for block in range(blocks):
        of_block = windows.filter(F.pmod(F.xxhash64("gram"), F.lit(blocks)) == block)
        grams = {r["length"]: r["grams"] for r in
                 of_block.groupBy("length").agg(F.collect_list("gram").alias("grams")).collect()}
        probes = {}
        for length in grams:
            stride = _stride(length)
            offsets = of_block.filter(F.col("length") == length).select(
                F.split("gram", " ").alias("words"), F.explode(F.sequence(F.lit(1), F.lit(stride))).alias("at"))
            hashes = offsets.select(F.xxhash64(F.slice("words", F.col("at"), length - stride + 1)).alias("hash"))
            probes[length] = [r["hash"] for r in hashes.distinct().collect()]
        if grams:
            parts.append(f"hits {block}")
            scanned = with_column_once(scanned, parts[-1], _hits(F.col("words"), grams, probes))
    none = F.array().cast("array<struct<start:int,length:int>>")
    hits = reduce(lambda a, b: F.concat(a, b), [F.col(p) for p in parts], none)
    return with_column_once(scanned.withColumn("all hits", hits).drop(*parts),
                            "hits", F.array_sort("all hits")).drop("all hits")


def hit_words(hits: Column) -> Column:
    """How many words lie inside the union of the sorted ``hits``."""
    start = F.struct(F.lit(0).alias("until"), F.lit(0).alias("words"))
    return F.aggregate(hits, start, lambda a, h: F.struct(
        F.greatest(a["until"], h["start"] + h["length"]).alias("until"),
        (a["words"] + F.greatest(F.lit(0), h["start"] + h["length"] - F.greatest(a["until"], h["start"])))
        .alias("words")), lambda a: a["words"].cast("long"))


def measure(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``docs`` with words, hits, n_words, n_hit and contaminated.

    A document is contaminated when at least a twentieth of its words lie in benchmark
    windows. A null text has no words and no hits; an empty benchmark hits nothing.
    """
    measured = with_column_once(scan(docs, windows), "n_hit", hit_words(F.col("hits")))
    n_words = F.size("words").cast("long")
    return measured.withColumns({
        "n_words": n_words, "contaminated": (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= n_words)})


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, unchanged, with all their columns."""
    kept = docs.select(F.struct("*").alias("row"), "text")
    return (measure(kept, stored(benchmark_windows(benchmark, window), "benchmark-windows"))
            .filter(~F.col("contaminated")).select("row.*"))


def items_found(scanned: DataFrame, windows: DataFrame) -> DataFrame:
    """(doc_id, grams, items): the sorted ids of all benchmark items with a window in a row.

    ``scanned`` has doc_id and ``grams``, the distinct window texts found in the row. Rows
    equal in both share one result row.
    """
    found = scanned.filter(F.size("grams") > 0).select("doc_id", "grams").distinct()
    return (found.select("doc_id", "grams", F.explode("grams").alias("gram"))
            .join(windows.select("gram", "item_id"), "gram")
            .groupBy("doc_id", "grams").agg(F.array_sort(F.collect_set("item_id")).alias("items")))


def contamination_report(spark, tables_dir: str) -> DataFrame:
    """Words, hit words and benchmark items found, for every row of ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    windows = stored(benchmark_windows(spark.read.parquet(f"{tables_dir}/benchmark.parquet")), "benchmark-windows")
    grams = F.array_distinct(F.transform("hits", lambda h: F.array_join(F.slice("words", h["start"], h["length"]), " ")))
    scanned = stored(measure(docs, windows).select(
        "doc_id", "n_words", "n_hit", "contaminated", grams.alias("grams")), "contamination")
    items = items_found(scanned, windows).select(F.col("doc_id").alias("id"), F.col("grams").alias("found"), "items")
    listed = F.coalesce("items", F.array().cast("array<string>"))
    return scanned.join(items, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("grams") == F.col("found")),
                        "left").select(
        "doc_id", "n_words", "n_hit", F.size(listed).cast("long").alias("n_items"),
        F.sha2(F.array_join(listed, ","), 256).alias("items_sha256"), "contaminated")
