"""Lossless Hamming-distance self-join on 128-bit fingerprints, held as two 64-bit words.

The 128 bits are dealt to bands that run over both words. Two fingerprints within the distance
agree on some band up to its probe radius, as in the join on single words, so an equality
join on (band, key) finds every pair. Bits that split the fingerprints evenly are spread over
all bands, because a band of near-constant bits would put most rows under one key.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.simhash import hamming
from ..session import spread, with_column_once

BITS = 128


def _bit(hi: Column, lo: Column, at: int) -> Column:
    word = lo if at < 64 else hi
    return F.shiftrightunsigned(word, at % 64).bitwiseAND(F.lit(1))


def _layouts(max_distance: int) -> list[tuple[int, int]]:
    """(bands, radius) pairs that lose no pair: ``bands * (radius + 1)`` exceeds the distance."""
    found = [(max(3, -(-(max_distance + 1) // (radius + 1))), radius) for radius in range(3)]
    return [(bands, radius) for bands, radius in found if bands <= BITS]


def _cost(n: int, bands: int, radius: int) -> float:
    """Rows that ``n`` evenly spread fingerprints emit, and pairs that meet under a key."""
    width = BITS // bands
    probes = sum(comb(width, r) for r in range(radius + 1))
    return n * bands * (1 + probes) + float(n) * n * bands * probes / 2 ** width


def _by_balance(fps: DataFrame) -> tuple[int, list[int]]:
    """How many fingerprints there are, and the bits from most to least evenly set."""
    hi, lo = F.col("fp_hi"), F.col("fp_lo")
    row = fps.agg(F.count(F.lit(1)), *[F.sum(_bit(hi, lo, i)) for i in range(BITS)]).first()
    n, ones = row[0], [v or 0 for v in row[1:]]
    return n, sorted(range(BITS), key=lambda i: (abs(2 * ones[i] - n), i))


def near_pairs_128(nodes: DataFrame, max_distance: int = 7) -> DataFrame:
    """(node_a, node_b) of all fingerprints within ``max_distance`` bits of each other.

    ``nodes`` (fp_hi, fp_lo, node) holds each fingerprint once; node_a is below node_b.
    """
    if max_distance < 0:
        raise ValueError("max_distance must be non-negative")
    n, order = _by_balance(nodes)
    bands, radius = min(_layouts(max_distance), key=lambda layout: _cost(n, *layout))
    keys = []
    for band in range(bands):
        key = F.lit(0).cast("bigint")
        for place, at in enumerate(order[band::bands]):
            key = key.bitwiseOR(F.shiftleft(_bit(F.col("fp_hi"), F.col("fp_lo"), at), place))
        keys.append(key)
    widest = len(order[::bands])
    masks = [sum(1 << b for b in flipped) for r in range(radius + 1) for flipped in combinations(range(widest), r)]
    keyed = with_column_once(spread(nodes), "keys", F.array(*keys))
    rows = keyed.select("fp_hi", "fp_lo", "node", F.posexplode("keys").alias("band", "key"))
    x = rows.select("band", "key", *[F.col(c).alias(f"{c}_x") for c in ("fp_hi", "fp_lo", "node")])
    probes = rows
    if radius:
        flips = F.array(*[F.lit(m).cast("bigint") for m in masks])
        probes = rows.withColumn("flip", F.explode(flips)).withColumn("key", F.col("key").bitwiseXOR(F.col("flip")))
    distance = hamming(F.col("fp_hi_x"), F.col("fp_hi")) + hamming(F.col("fp_lo_x"), F.col("fp_lo"))
    near = probes.join(x.hint("merge"), ["band", "key"]).where((F.col("node_x") < F.col("node")) & (distance <= max_distance))
    # near pairs are few; most of them agree in several bands
    return near.select(F.col("node_x").alias("node_a"), F.col("node").alias("node_b")).distinct()
