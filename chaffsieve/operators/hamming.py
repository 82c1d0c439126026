"""Lossless Hamming-distance joins on 64-bit fingerprints.

A bare ``bit_count(a ^ b) <= d`` predicate has no equality in it, so Spark could only
plan it as a nested loop over all pairs. Instead the 64 bits are cut into bands and each
band gets a probe radius r_k. If ``sum(r_k + 1) >= d + 1`` then any two fingerprints within
distance d agree on some band k up to r_k bits (pigeonhole; compare Manku, Jain and Das
Sarma, WWW 2007). Cut into r_k + 1 pieces, that band has a piece on which they agree fully.

So every fingerprint is sent once per piece, d + 1 times in all, to the task that holds the
value of its piece. There the rows that differ in at most r_k bits of the band are compared
(``functions.close``). What moves grows with the number of fingerprints alone; the flipped keys
are only looked up inside a task. Each pair is emitted by the first piece that finds it, so no
distinct is needed afterwards. Inputs should be distinct fingerprints (per block); callers
collapse duplicates first. Pairs never cross blocks.

Scale: comparisons grow with the square of the fingerprints, a few thousandths of all pairs at
radius 1. Wider bands with a larger radius need more lookups and far fewer comparisons; a cost
model picks the layout. A task holds some hundred thousand rows, or the rows of one piece value
if these are more: about a 256th of a block.

Skew: a piece value shared by many fingerprints makes one slow task. Bits are therefore dealt
to bands by how evenly they split the fingerprints (measured with one aggregation), so that
no band is made of near-constant bits; the pigeonhole argument holds for any disjoint bit sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.close import Piece, close_rows
from ..functions.simhash import hamming
from ..session import ship_package, spread, with_column_once

#: Rows that one task compares.
TASK_ROWS = 250_000
#: Pairs returned at once.
OUT_PAIRS = 100_000


def _signed(v: int) -> int:
    """A 64-bit pattern as the signed long Spark stores."""
    v &= (1 << 64) - 1
    return v - (1 << 64) if v >> 63 else v


@dataclass(frozen=True)
class Band:
    """A contiguous range of (permuted) fingerprint bits forming one join key."""

    shift: int
    width: int
    radius: int

    def pieces(self) -> list[Piece]:
        """``radius + 1`` parts of the band: fingerprints within the radius agree on one of them."""
        cuts = [self.shift + self.width * i // (self.radius + 1) for i in range(self.radius + 2)]
        band = ((1 << self.width) - 1) << self.shift
        return [Piece((1 << hi) - (1 << lo), band, self.radius) for lo, hi in zip(cuts, cuts[1:])]


@dataclass(frozen=True)
class BandPlan:
    """Bands over a bit permutation: bit ``order[j]`` of a fingerprint moves to bit j."""

    bands: tuple[Band, ...]
    order: tuple[int, ...]

    def pieces(self) -> list[Piece]:
        return [piece for band in self.bands for piece in band.pieces()]

    def permute(self, fp: Column) -> Column:
        return _move_bits(fp, self.order)

    def restore(self, permuted: Column) -> Column:
        """The fingerprint that ``permute`` was given."""
        return _move_bits(permuted, sorted(range(64), key=self.order.__getitem__))


def _move_bits(fp: Column, order) -> Column:
    """Bit ``order[j]`` of ``fp`` at place j, for every j."""
    if list(order) == list(range(64)):
        return fp
    out = None
    for dst, src in enumerate(order):
        bit = F.shiftleft(F.shiftrightunsigned(fp, src).bitwiseAND(F.lit(1)), dst)
        out = bit if out is None else out.bitwiseOR(bit)
    return out


def _layout(max_distance: int, radius: int) -> list[int]:
    """Radii of a band layout using probe radius ``radius``: sum(r + 1) = d + 1."""
    slots = max_distance + 1
    full, rest = divmod(slots, radius + 1)
    return [radius] * full + ([rest - 1] if rest else [])


def _probes(width: int, radius: int) -> int:
    return sum(math.comb(width, j) for j in range(radius + 1))


def _widths(n_bands: int) -> list[int]:
    base, extra = divmod(64, n_bands)
    return [base + (1 if k < extra else 0) for k in range(n_bands)]


def plan_cost(radii: list[int], n: int, n_probes: int | None = None) -> float:
    """Nanoseconds that looking up and comparing ``n`` fingerprints takes, roughly.

    ``n_probes`` fingerprints look for them, or the same set, when None. Bits are never quite
    even, so a lookup meets about three times the fingerprints that it would meet if they were.
    """
    lookups = pairs = 0.0
    for width, radius in zip(_widths(len(radii)), radii):
        free = width - width // (radius + 1)
        probes = (radius + 1) * _probes(free, radius)
        lookups += probes
        pairs += probes / 2.0 ** width
    met = n * n / 2 if n_probes is None else float(n) * n_probes
    return 50 * lookups * (n if n_probes is None else min(n, n_probes)) + 3 * 3 * pairs * met


def choose_radius(max_distance: int, n: int, n_probes: int | None = None,
                  radii: tuple[int, ...] = (1, 2, 3)) -> int:
    """The probe radius whose band layout is cheapest for ``n`` distinct fingerprints."""
    usable = [r for r in radii if len(_layout(max_distance, r)) <= 64]
    return min(usable, key=lambda r: plan_cost(_layout(max_distance, r), n, n_probes))


def band_plan(max_distance: int, bit_order: list[int] | None = None,
              radius: int = 1) -> BandPlan:
    """Bands with ``sum(r + 1) >= d + 1``: lossless for distance d.

    ``radius`` is the largest probe radius (one band may get less). ``bit_order`` lists
    bit positions from most to least informative; they are dealt to the bands in a snake
    order so that every band gets a similar share of informative bits. Without it, bands
    are contiguous ranges of the original bits.
    """
    if max_distance < 0:
        raise ValueError("max_distance must be non-negative")
    radii = _layout(max_distance, radius)
    n_bands = len(radii)
    if n_bands > 64:
        raise ValueError("max_distance too large for banded search")
    widths = _widths(n_bands)
    if bit_order is None:
        order = list(range(64))
    else:
        groups = [[] for _ in range(n_bands)]
        k, step = 0, 1
        for pos in bit_order:
            while len(groups[k]) >= widths[k]:
                k, step = _next_band(k, step, n_bands)
            groups[k].append(pos)
            k, step = _next_band(k, step, n_bands)
        order = [pos for g in groups for pos in sorted(g)]
    bands, shift = [], 0
    for width, r in zip(widths, radii):
        bands.append(Band(shift, width, r))
        shift += width
    return BandPlan(tuple(bands), tuple(order))


def _next_band(k: int, step: int, n: int) -> tuple[int, int]:
    """Snake order over bands: 0, 1, ..., n-1, n-1, ..., 0, 0, 1, ..."""
    nxt = k + step
    if 0 <= nxt < n:
        return nxt, step
    return k, -step


def fingerprint_stats(df: DataFrame, fp_col: str = "fingerprint") -> tuple[int, list[int]]:
    """Row count and bit positions from most to least balanced (one aggregation).

    A bit that is set in about half of the fingerprints splits them best; a bit that is
    almost always 0 (as the high bits are for messages of single-character words) adds
    nothing to a join key and would concentrate rows on a few keys.
    """
    fp = F.col(fp_col)
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.shiftrightunsigned(fp, i).bitwiseAND(F.lit(1))).alias(f"b{i}") for i in range(64)],
    ).first()
    n = int(row["n"])
    share = {i: (row[f"b{i}"] or 0) / max(n, 1) for i in range(64)}
    return n, sorted(range(64), key=lambda i: (abs(share[i] - 0.5), i))


def _plan_for(df: DataFrame, fp_col: str, max_distance: int, balance: bool,
              radius: int | None, n_probes: int | None = None) -> tuple[BandPlan, int]:
    """Band plan for ``df`` and how many rows it has; ``n_probes`` others look for them."""
    n, order = fingerprint_stats(df, fp_col)
    if radius is None:
        radius = choose_radius(max_distance, n, n_probes)
    return band_plan(max_distance, order if balance else None, radius), n


def piece_rows(df: DataFrame, fp_col: str, plan: BandPlan, block_cols: tuple[str, ...] = (),
               others: tuple[Column, ...] = ()) -> DataFrame:
    """One row per fingerprint and piece: ``piece``, permuted fingerprint ``pfp``, ``block``, ``others``."""
    block = F.xxhash64(*block_cols) if block_cols else F.lit(0).cast("bigint")
    chosen = df.select(F.col(fp_col).alias("pfp"), block.alias("block"), *others)
    permuted = with_column_once(chosen, "pfp", plan.permute(F.col("pfp")))
    numbers = F.array(*[F.lit(k).cast("tinyint") for k in range(len(plan.pieces()))])
    return permuted.select("*", F.explode(numbers).alias("piece"))


def piece_value(plan: BandPlan) -> Column:
    """The bits of ``pfp`` that make up its ``piece``."""
    masks = F.array(*[F.lit(_signed(p.bits)).cast("bigint") for p in plan.pieces()])
    return F.col("pfp").bitwiseAND(F.get(masks, F.col("piece").cast("int")))


def _unsigned(table: pa.Table, column: str) -> np.ndarray:
    return table[column].to_numpy().view(np.uint64)


def close_in_table(table: pa.Table, pieces: list[Piece], distance: int,
                   targets: pa.Table | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the close rows of ``table``, or of close rows of ``table`` and ``targets``."""
    sides = [(t["piece"].to_numpy(), _unsigned(t, "block"), _unsigned(t, "pfp")) for t in (table, targets) if t is not None]
    for k, piece in enumerate(pieces):
        rows = [np.flatnonzero(number == k) for number, _, _ in sides]
        parts = [(block[at], fps[at]) for at, (_, block, fps) in zip(rows, sides)]
        for i, j in close_rows(piece, pieces[:k], distance, *parts):
            yield rows[0][i], rows[-1][j]


def _in_portions(pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same pairs, in fewer and larger arrays."""
    held, size = [], 0
    for pair in pairs:
        held.append(pair)
        size += len(pair[0])
        if size >= OUT_PAIRS:
            yield tuple(map(np.concatenate, zip(*held)))
            held, size = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def _together(rows: DataFrame, n: int, plan: BandPlan) -> DataFrame:
    """``rows`` (see ``piece_rows``) of ``n`` fingerprints, those with the same piece value in one task."""
    ship_package(rows.sparkSession)
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-n * len(plan.pieces()) // TASK_ROWS))
    return rows.repartition(tasks, "block", "piece", piece_value(plan))


def _meet(rows: DataFrame, n: int, plan: BandPlan, distance: int, x: list[str], y: list[str],
          two_sides: bool = False) -> DataFrame:
    """All close pairs of ``rows`` (see ``piece_rows``): columns ``x`` of one row, ``y`` of the other.

    Columns come back as ``<name>_x`` and ``<name>_y``. With ``two_sides``, rows with and without
    ``probe`` are matched with each other only, the probes being x.
    """
    pieces = plan.pieces()
    fields = [T.StructField(f"{c}_{side}", rows.schema[c].dataType) for side, names in (("x", x), ("y", y)) for c in names]

    def search(batches):
        held = list(batches)
        if not held:
            return
        table = other = pa.Table.from_batches(held)
        if two_sides:
            probe = table["probe"]
            table, other = table.filter(probe), table.filter(pc.invert(probe))
        found = close_in_table(table, pieces, distance, other if two_sides else None)
        for i, j in _in_portions(found):
            columns = [table[c].take(i) for c in x] + [other[c].take(j) for c in y]
            yield from pa.table(columns, names=[f.name for f in fields]).combine_chunks().to_batches()

    return _together(rows, n, plan).mapInArrow(search, T.StructType(fields))


def _carried(columns) -> list[Column]:
    """The caller's columns under names of their own."""
    return [F.col(c).alias(f"v_{c}") for c in columns]


def _same_block(block_cols: tuple[str, ...]) -> Column:
    same = F.lit(True)
    for c in block_cols:
        same = same & F.col(f"v_{c}_x").eqNullSafe(F.col(f"v_{c}_y"))
    return same


def near_pairs(
    df: DataFrame,
    fp_col: str = "fingerprint",
    max_distance: int = 7,
    block_cols: tuple[str, ...] = (),
    payload: tuple[str, ...] = (),
    balance: bool = True,
    radius: int | None = None,
) -> DataFrame:
    """All unordered pairs of distinct fingerprints within ``max_distance`` (self-join).

    ``df`` must hold each (block, fingerprint) once. Output columns: block columns,
    ``fp_a < fp_b``, each side's payload columns suffixed ``_a``/``_b``, ``distance``.
    Equal fingerprints are not paired.
    """
    plan, n = _plan_for(df, fp_col, max_distance, balance, radius)
    carried = list(dict.fromkeys([*block_cols, *payload]))
    rows = piece_rows(spread(df), fp_col, plan, tuple(block_cols), tuple(_carried(carried)))
    columns = ["pfp", *[f"v_{c}" for c in carried]]
    pairs = _meet(rows, n, plan, max_distance, columns, columns).where(_same_block(tuple(block_cols)))
    pairs = pairs.withColumns({"fp_x": plan.restore(F.col("pfp_x")), "fp_y": plan.restore(F.col("pfp_y"))})
    x_first = F.col("fp_x") < F.col("fp_y")
    out = [F.col(f"v_{c}_x").alias(c) for c in block_cols]
    out += [F.least("fp_x", "fp_y").alias("fp_a"), F.greatest("fp_x", "fp_y").alias("fp_b")]
    for c in payload:
        out += [
            F.when(x_first, F.col(f"v_{c}_x")).otherwise(F.col(f"v_{c}_y")).alias(f"{c}_a"),
            F.when(x_first, F.col(f"v_{c}_y")).otherwise(F.col(f"v_{c}_x")).alias(f"{c}_b"),
        ]
    return pairs.select(*out, hamming(F.col("pfp_x"), F.col("pfp_y")).alias("distance"))


def weigh_near_pairs(df: DataFrame, weight: str, max_distance: int = 7, block_cols: tuple[str, ...] = (),
                     fp_col: str = "fingerprint") -> DataFrame:
    """Sums ``pairs`` of the products of both ``weight`` over the pairs that ``near_pairs`` finds.

    Every task returns one sum, so no pair leaves it. ``df`` must hold each (block, fingerprint) once.
    """
    plan, n = _plan_for(df, fp_col, max_distance, True, None)
    pieces, blocks = plan.pieces(), [f"v_{c}" for c in block_cols]

    def search(batches):
        held = list(batches)
        if not held:
            return
        table, total = pa.Table.from_batches(held), 0
        weights, codes = table[f"v_{weight}"].to_numpy(), [_codes(table[c]) for c in blocks]
        for i, j in close_in_table(table, pieces, max_distance):
            for code in codes:
                same = code[i] == code[j]
                i, j = i[same], j[same]
            total += int((weights[i] * weights[j]).sum())
        yield pa.RecordBatch.from_pydict({"pairs": [total]})

    rows = piece_rows(spread(df), fp_col, plan, tuple(block_cols), tuple(_carried([*block_cols, weight])))
    return _together(rows, n, plan).mapInArrow(search, "pairs long")


def near_matches(
    probes: DataFrame,
    targets: DataFrame,
    probe_fp: str = "fingerprint",
    target_fp: str = "fingerprint",
    max_distance: int = 7,
    block_cols: tuple[str, ...] = (),
    probe_payload: tuple[str, ...] = (),
    target_payload: tuple[str, ...] = (),
    balance: bool = True,
    radius: int | None = None,
) -> DataFrame:
    """Every (probe, target) pair within ``max_distance``, equal fingerprints included.

    Each side should hold each (block, fingerprint) once; bands are balanced on the targets. Output:
    block columns, ``probe_fp``, ``target_fp``, payloads with ``_p``/``_t`` suffixes,
    ``distance``.
    """
    n_probes = probes.count()
    plan, n = _plan_for(targets, target_fp, max_distance, balance, radius, n_probes)
    block_cols = tuple(block_cols)
    own = {True: [f"p_{c}" for c in probe_payload], False: [f"t_{c}" for c in target_payload]}

    def side(df: DataFrame, fp_col: str, payload: tuple[str, ...], probe: bool) -> DataFrame:
        others = [F.lit(probe).alias("probe"), *_carried(block_cols)]
        others += [F.col(c).alias(name) for c, name in zip(payload, own[probe])]
        return piece_rows(spread(df), fp_col, plan, block_cols, tuple(others))

    rows = side(probes, probe_fp, probe_payload, True).unionByName(
        side(targets, target_fp, target_payload, False), allowMissingColumns=True)
    shared = ["pfp", *[f"v_{c}" for c in block_cols]]
    x, y = [*shared, *own[True]], [*shared, *own[False]]
    pairs = _meet(rows, n + n_probes, plan, max_distance, x, y, two_sides=True).where(_same_block(block_cols))
    return pairs.select(
        *[F.col(f"v_{c}_x").alias(c) for c in block_cols],
        plan.restore(F.col("pfp_x")).alias("probe_fp"), plan.restore(F.col("pfp_y")).alias("target_fp"),
        *[F.col(f"p_{c}_x").alias(f"{c}_p") for c in probe_payload],
        *[F.col(f"t_{c}_y").alias(f"{c}_t") for c in target_payload],
        hamming(F.col("pfp_x"), F.col("pfp_y")).alias("distance"),
    )


def _codes(column: pa.ChunkedArray) -> np.ndarray:
    """A number for each value of ``column``, the same for equal values; null has its own."""
    return column.combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()


def with_near_target(
    probes: DataFrame,
    targets: DataFrame,
    max_distance: int = 7,
    block_cols: tuple[str, ...] = (),
    fp_col: str = "fingerprint",
) -> DataFrame:
    """The distinct (block columns, ``fp_col``) of ``probes`` that have a target within ``max_distance``.

    Both sides should hold each (block, fingerprint) once. Tasks return each probe at most once,
    however many targets are near it, so what leaves them grows with the probes alone.
    """
    n_probes = probes.count()
    plan, n = _plan_for(targets, fp_col, max_distance, True, None, n_probes)
    block_cols, pieces = tuple(block_cols), plan.pieces()
    blocks = [f"v_{c}" for c in block_cols]
    sides = [piece_rows(spread(df), fp_col, plan, block_cols, (F.lit(probe).alias("probe"), *_carried(block_cols)))
             for df, probe in ((probes, True), (targets, False))]

    def search(batches):
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        probe = table["probe"].to_numpy()
        # hashes of different blocks may be equal
        codes = [(code[probe], code[~probe]) for code in (_codes(table[c]) for c in blocks)]
        fresh, known = table.filter(probe), table.filter(~probe)
        matched = np.zeros(len(fresh), dtype=bool)
        for i, j in close_in_table(fresh, pieces, max_distance, known):
            for own, other in codes:
                same = own[i] == other[j]
                i, j = i[same], j[same]
            matched[i] = True
        yield from fresh.select([*blocks, "pfp"]).filter(matched).combine_chunks().to_batches()

    rows = sides[0].unionByName(sides[1])
    fields = [rows.schema[c] for c in (*blocks, "pfp")]
    found = _together(rows, n + n_probes, plan).mapInArrow(search, T.StructType(fields)).distinct()
    return found.select(*[F.col(f"v_{c}").alias(c) for c in block_cols], plan.restore(F.col("pfp")).alias(fp_col))
