"""Admission of newcomers against a corpus of fingerprints.

A newcomer is novel when no corpus fingerprint (of its block, if blocked) lies within
``max_distance`` bits; an equal fingerprint is a match at distance 0. The corpus side is
every corpus message, including those keep-first deduplication drops. Newcomers are not
compared with each other here; ``admit_with_self_dedup`` adds that.

All matching is the banded Hamming join over *distinct* fingerprints on both sides, so
the join work depends on the number of different fingerprints, not on repeated texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .dedup import keep_first
from .hamming import near_matches, with_near_target


def _distinct_fps(df: DataFrame, fp_col: str, block_cols: tuple[str, ...]) -> DataFrame:
    return df.select(*block_cols, F.col(fp_col).alias("fingerprint")).distinct()


def matched_fingerprints(
    newcomers: DataFrame,
    corpus: DataFrame,
    fp_col: str = "fingerprint",
    block_cols: tuple[str, ...] = (),
    max_distance: int = 7,
) -> DataFrame:
    """Distinct (block, newcomer fingerprint) that have some corpus match."""
    block_cols = tuple(block_cols)
    matched = with_near_target(
        _distinct_fps(newcomers, fp_col, block_cols),
        stored(_distinct_fps(corpus, fp_col, block_cols), "corpus-fingerprints"),
        max_distance=max_distance,
        block_cols=block_cols,
    )
    return matched.withColumnRenamed("fingerprint", fp_col)


def novel(
    newcomers: DataFrame,
    corpus: DataFrame,
    fp_col: str = "fingerprint",
    block_cols: tuple[str, ...] = (),
    max_distance: int = 7,
) -> DataFrame:
    """Newcomer rows with no corpus fingerprint within ``max_distance`` (same columns)."""
    block_cols = tuple(block_cols)
    matched = matched_fingerprints(newcomers, corpus, fp_col, block_cols, max_distance)
    cond = newcomers[fp_col] == matched[fp_col]
    for c in block_cols:
        cond = cond & newcomers[c].eqNullSafe(matched[c])
    return newcomers.join(matched, cond, "left_anti")


def closest_matches(
    newcomers: DataFrame,
    corpus: DataFrame,
    order_col: str,
    fp_col: str = "fingerprint",
    max_distance: int = 7,
) -> DataFrame:
    """For newcomers with a match: the closest corpus row, ties to the lowest order key.

    Output: the newcomer's columns plus ``match_<order_col>`` and ``distance``.
    """
    corpus_fps = stored(
        corpus.groupBy(F.col(fp_col).alias("fingerprint")).agg(F.min(order_col).alias("first")),
        "corpus-fingerprints",
    )
    new_fps = _distinct_fps(newcomers, fp_col, ())
    pairs = near_matches(
        new_fps, corpus_fps, max_distance=max_distance, target_payload=("first",)
    )
    best = pairs.groupBy("probe_fp").agg(
        F.min(F.struct("distance", "first_t")).alias("best")
    )
    joined = newcomers.join(best, newcomers[fp_col] == best["probe_fp"], "inner")
    return joined.select(
        *[newcomers[c] for c in newcomers.columns],
        F.col("best.first_t").alias(f"match_{order_col}"),
        F.col("best.distance").alias("distance"),
    )


def admit_with_self_dedup(
    newcomers: DataFrame,
    corpus: DataFrame,
    order_col: str,
    fp_col: str = "fingerprint",
    max_distance: int = 7,
) -> DataFrame:
    """Admit newcomers novel against the corpus and against earlier admitted newcomers.

    Among the corpus-novel newcomers, in ``order_col`` order, one is admitted unless an
    earlier admitted one is within ``max_distance``: keep-first over the novel set.
    """
    # keep-first reads its input twice
    fresh = stored(novel(newcomers, corpus, fp_col, (), max_distance), "novel")
    return keep_first(fresh, order_col, fp_col, (), max_distance)
