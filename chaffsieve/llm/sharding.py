"""Cutting a corpus into shards of near-equal bytes by a histogram sort.

Documents are ordered by a 63-bit key: the hash of the text above, a hash of the id in
the lowest ``ID_BITS``. Equal texts are therefore neighbours. To find the keys that cut
this order into equal parts, candidate keys are probed: one distributed pass counts the
exact bytes between neighbouring probes, the driver narrows the interval around every
missing splitter, and the next pass probes only there. The rows themselves move once,
when the splitters are settled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from chaffsieve.session import ship_package, stored

ID_BITS = 24
KEY_END = 1 << 63


def with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size`` (UTF-8 bytes plus one for a separator; 1 for null) and ``shard_key``."""
    text_part = F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 1 + ID_BITS)
    id_part = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - ID_BITS)
    return docs.withColumns({
        "size": (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long"),
        "shard_key": F.shiftleft(text_part, ID_BITS).bitwiseOR(id_part)})


def bytes_below(keys: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, int]:
    """Exact bytes of rows whose key is below each of the sorted ``probes``, and of all rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(probes) + 1, dtype=np.int64)
        for b in batches:
            at = np.searchsorted(probes, b.column(0).to_numpy(), side="right")
            np.add.at(sums, at, b.column(1).to_numpy())
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], ["bin", "bytes"])

    rows = (keys.select("shard_key", "size").mapInArrow(count, "bin long, bytes long")
            .groupBy("bin").agg(F.sum("bytes").alias("bytes")).collect())
    sums = np.zeros(len(probes) + 1, dtype=np.int64)
    for r in rows:
        sums[r["bin"]] = r["bytes"]
    below = np.cumsum(sums)
    return below[:-1], int(below[-1])


def find_splitters(keys: DataFrame, parts: int, tolerance: float, group_slack: float,
                   share_of: int, probes_each: int = 64) -> np.ndarray:
    """``parts`` - 1 sorted keys that cut the bytes into near-equal parts.

    A splitter is settled when the bytes below it are within ``tolerance`` of their target,
    in units of one of ``share_of`` equal shares. Splitters fall between groups of equal
    texts, unless that would miss the target by more than ``group_slack`` of a share.
    """
    low, high = [0] * (parts - 1), [KEY_END] * (parts - 1)
    miss_low: list[float] = [float("inf")] * (parts - 1)
    miss_high = list(miss_low)
    settled: list[int | None] = [None] * (parts - 1)
    grid = {KEY_END // 4096 * i for i in range(1, 4096)}
    edge = 1 << ID_BITS
    while grid:
        probes = np.array(sorted(grid), dtype=np.int64)
        below, total = bytes_below(keys, probes)
        share, grid = max(1.0, total / share_of), set()
        for i in range(parts - 1):
            if settled[i] is not None:
                continue
            target = total * (i + 1) / parts
            at = int(np.searchsorted(below, target, side="right"))
            if at and int(probes[at - 1]) >= low[i]:
                low[i], miss_low[i] = int(probes[at - 1]), target - float(below[at - 1])
            if at < len(probes) and int(probes[at]) <= high[i]:
                high[i], miss_high[i] = int(probes[at]), float(below[at]) - target
            near, miss = min(((low[i], min(miss_low[i], target)), (high[i], min(miss_high[i], total - target))),
                             key=lambda x: x[1])
            width = high[i] - low[i]
            one_group = width <= edge and low[i] % edge == 0
            if miss <= tolerance * share or width <= 1 or one_group and miss <= group_slack * share:
                settled[i] = near
                continue
            step = max(1 if width <= edge else edge, width // probes_each)
            start = low[i] if width <= edge else low[i] // edge * edge
            step = step if width <= edge else step // edge * edge
            grid.update(p for p in range(start + step, high[i], step) if p > low[i])
            if not any(low[i] < p < high[i] for p in range(start + step, high[i], step)):
                settled[i] = near
    return np.maximum.accumulate(np.array([min(s, KEY_END - 1) for s in settled], dtype=np.int64))


def shard(docs: DataFrame, shards: int = 16, tolerance: float = 0.01, group_slack: float = 0.1,
          parts_per_shard: int = 8) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in each shard).

    Every shard holds near the same number of bytes. Equal texts share a shard unless a
    group is so large that keeping it whole would unbalance the shards. Each shard is
    numbered in ``parts_per_shard`` parts at once, so that no task sorts a whole shard.
    Columns named size, shard or slot are replaced; rows equal in id and text are kept and
    lie side by side; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    keyed = with_key(docs)
    keys = stored(keyed.select("shard_key", "size"), "shard-keys")
    parts = shards * parts_per_shard
    splitters = find_splitters(keys, parts, tolerance, group_slack, shards)

    @pandas_udf("int")
    def part_of(key):
        import pandas as pd
        return pd.Series(np.searchsorted(splitters, key.to_numpy(), side="right").astype("int32"))

    rows = np.zeros(parts, dtype=np.int64)
    for r in keys.groupBy(part_of("shard_key").alias("part")).count().collect():
        rows[r["part"]] = r["count"]
    before = [int(rows[p // parts_per_shard * parts_per_shard:p].sum()) for p in range(parts)]
    in_part = Window.partitionBy("shard_part").orderBy("shard_key", "doc_id")
    offset = F.element_at(F.array(*[F.lit(b).cast("long") for b in before]), F.col("shard_part") + 1)
    return (keyed.withColumn("shard_part", part_of("shard_key"))
            .withColumn("slot", offset + F.row_number().over(in_part) - 1)
            .withColumn("shard", F.floor(F.col("shard_part") / parts_per_shard).cast("int"))
            .drop("shard_part", "shard_key"))


def sharded_documents(spark, tables_dir: str) -> DataFrame:
    """Shard, slot, bytes and CRC-32 of the text for every row of ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return shard(docs).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
