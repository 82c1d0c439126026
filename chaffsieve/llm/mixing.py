"""Mixing sources to target weights by repeating or thinning their documents.

Every source gets a target number of words: a share of the whole corpus by weight, never
above ``max_repeats`` times what it holds. Its repetition rate is target over size, and a
document is emitted floor(rate) times plus one more time when a hash of its id, read as a
number between 0 and 1, falls below the rate's fraction. Nothing is drawn at random, so a
rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaffsieve.session import stored

WORD = r"[^\x20\x09-\x0D]+"
SEEDS = 32


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = (1, 2, 3),
                   max_repeats: int = 3) -> DataFrame:
    """(source, source_size, target, rate) from rows of (source, size).

    Sources in code point order, null last, take ``weights`` in turn. What a source cannot
    take because of ``max_repeats`` goes to the others by weight: every source ends at
    ``least(max_repeats * size, level * weight)`` for one common level. Sorted by the level
    at which each source is full, the level that uses up the corpus is the largest one that
    a source can still follow. A source without words has target and rate 0.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    by_fill = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full_before = F.coalesce(
        F.sum(F.col("source_size") * max_repeats).over(by_fill.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0))
    weight_left = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    return (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                           (turn % len(weights) + 1).cast("int")))
        .withColumn("full_at", F.col("source_size") * max_repeats / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) - full_before) / weight_left)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level")))
                    .over(everything))
        .withColumn("target", F.least(F.col("source_size") * float(max_repeats),
                                      F.col("level") * F.col("weight")))
        .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                    .otherwise(0.0))
        .select("source", "source_size", "target", "rate")
    )


def _copies(rate: Column, seed: Column, doc_id: Column) -> Column:
    """floor(rate) copies, and one more with the fraction of the rate as its probability."""
    chance = F.shiftrightunsigned(F.xxhash64(doc_id, seed), 11) / float(1 << 53)
    return F.floor(rate).cast("int") + (chance < rate - F.floor(rate)).cast("int")


def mixing_plan(sized: DataFrame, weights: tuple[float, ...] = (1, 2, 3),
                max_repeats: int = 3) -> DataFrame:
    """One row per source: (source, source_size, target, rate, seed), from (doc_id, source, size).

    A few long documents can move a small source far from its target. So the outcome of
    ``SEEDS`` hash seeds is summed per source in one aggregation, and the seed whose words
    come nearest to the target is the source's own.
    """
    targets = stored(source_targets(sized, weights, max_repeats), "mixing-targets")
    joined = sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    taken = joined.groupBy("of").agg(*[
        F.sum(F.col("size") * _copies(F.col("rate"), F.lit(s), F.col("doc_id"))).alias(f"s{s}")
        for s in range(SEEDS)])
    best = taken.join(targets, F.col("of").eqNullSafe(F.col("source"))).select(
        "source", "source_size", "target", "rate",
        F.array_min(F.array(*[F.struct(F.abs(F.col(f"s{s}") - F.col("target")).alias("miss"),
                                       F.lit(s).alias("seed")) for s in range(SEEDS)]))["seed"].alias("seed"))
    return stored(best, "mixing-plan")


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` with source_size, target and copies: how often the mix takes each document.

    Columns of these names that ``docs`` already has are replaced. Equal rows get equal
    numbers of copies; null sources count as a source of their own, null ids as one id.
    """
    made = ["source_size", "target", "copies"]
    p = plan.select(*[F.col(c).alias(f"mix plan {c}") for c in plan.columns])
    joined = docs.join(p, docs["source"].eqNullSafe(p["mix plan source"]))
    return joined.select(
        *[docs[c] for c in docs.columns if c not in made],
        F.col("mix plan source_size").alias("source_size"), F.col("mix plan target").alias("target"),
        _copies(F.col("mix plan rate"), F.col("mix plan seed"), docs["doc_id"]).alias("copies"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as its source's rate asks.

    ``docs`` has doc_id, text and source; other columns pass through. Documents without
    words are taken by the same rule. An empty table gives an empty mix.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing-sizes")
    plan = mixing_plan(sized, weights, max_repeats)
    copies = with_copies(docs.select("*", F.struct("*").alias("mix row")), plan)
    return (copies.select("mix row", F.explode(F.array_repeat(F.lit(True), F.col("copies"))).alias("taken"))
            .select("mix row.*"))


def mixed_documents(spark, tables_dir: str) -> DataFrame:
    """Per document of ``documents``: its words, its source's words and target, the words taken."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing-sizes")
    return with_copies(sized, mixing_plan(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
