"""A saved comparison set of fingerprints, laid out for the Hamming join.

Every fingerprint is stored once per piece of its bits, in the cell of the piece's value, and
the table is bucketed by cell. A load that looks up its
newcomers therefore moves the newcomers only, however large the set is, and adds the ones it
admits as new files beside the old ones. Every entry carries the number of the load that added
it, and readers name the loads that count: what a stopped load has left behind is never seen.

The layout (band widths, probe radius, order of the bits) is measured once, when the set is
built, and saved with it. Sessions know the stored table under a name made from its path.
"""

from __future__ import annotations

import hashlib
import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import attempt_path, numbered_children, path_exists, ship_package, spread, stored
from .hamming import band_plan, choose_radius, close_in_table, fingerprint_stats, piece_rows, piece_value

PREFIX = "index"
BUILT = 0
#: Entries in a bucket when the set is built; a bucket is searched by one task, cell by cell.
BUCKET_ENTRIES = 1_000_000
BUCKET_CELLS = 8


class FingerprintIndex:
    """The comparison set stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str, layout: dict):
        self.spark, self.path, self.layout = spark, path, layout
        self.plan = band_plan(layout["max_distance"], layout["bit_order"], layout["radius"])
        self.table = f"chaffsieve_index_{hashlib.md5(path.encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (cell BIGINT, piece TINYINT, pfp BIGINT, load BIGINT) "
            f"USING parquet CLUSTERED BY (cell) INTO {layout['buckets']} BUCKETS LOCATION '{path}/entries'"
        )

    def _cell(self) -> Column:
        return F.pmod(F.xxhash64("piece", piece_value(self.plan)), F.lit(self.layout["buckets"] * BUCKET_CELLS)).alias("cell")

    def add(self, fingerprints: DataFrame, load: int) -> None:
        """Add the distinct values of ``fingerprint`` as entries of ``load``."""
        rows = piece_rows(spread(fingerprints.select("fingerprint").distinct()), "fingerprint", self.plan)
        rows = rows.select(self._cell(), "piece", "pfp", F.lit(load).cast("bigint").alias("load"))
        rows.repartition(self.layout["buckets"], "cell").write.insertInto(self.table)

    def novel(self, newcomers: DataFrame, loads: list[int] | None = None) -> DataFrame:
        """The rows of ``newcomers`` with no entry within the distance.

        Entries count that were there when the set was built or that one of ``loads`` added.
        """
        ship_package(self.spark)
        self.spark.catalog.refreshTable(self.table)
        entries = self.spark.table(self.table).where(F.col("load").isin([BUILT, *(loads or [])]))
        entries = entries.select("cell", "piece", "pfp", F.lit(0).cast("bigint").alias("block"))
        probes = piece_rows(newcomers.select("fingerprint").distinct(), "fingerprint", self.plan)
        pieces, distance = self.plan.pieces(), self.layout["max_distance"]

        def near(fresh: pa.Table, known: pa.Table) -> pa.Table:
            found = {row for i, _ in close_in_table(fresh, pieces, distance, known) for row in i.tolist()}
            return fresh.select(["pfp"]).take(pa.array(sorted(found), pa.int64()))

        matched = probes.select("*", self._cell()).groupBy("cell").cogroup(entries.groupBy("cell")).applyInArrow(near, "pfp long")
        matched = matched.distinct().select(self.plan.restore(F.col("pfp")).alias("fingerprint"))
        return newcomers.join(matched.hint("merge"), "fingerprint", "left_anti").select(*newcomers.columns)


def build_index(fingerprints: DataFrame, root: str, max_distance: int = 7) -> FingerprintIndex:
    """Store the distinct values of ``fingerprint`` as a new comparison set under ``root``."""
    spark = fingerprints.sparkSession
    distinct = stored(fingerprints.select("fingerprint").distinct())
    n, bit_order = fingerprint_stats(distinct)
    radius = choose_radius(max_distance, n, n // 10)
    pieces = len(band_plan(max_distance, None, radius).pieces())
    layout = {
        "max_distance": max_distance, "radius": radius, "bit_order": bit_order,
        "buckets": max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n * pieces // BUCKET_ENTRIES)),
    }
    index = FingerprintIndex(spark, attempt_path(spark, root, PREFIX, 1), layout)
    index.add(distinct, BUILT)
    # written last: a set without it is unfinished and never opened
    spark.createDataFrame([(json.dumps(layout),)], "value string").coalesce(1).write.text(f"{index.path}/layout")
    return index


def open_index(spark: SparkSession, root: str) -> FingerprintIndex | None:
    """The finished comparison set under ``root``, if there is one."""
    for _, _, path in numbered_children(spark, root, PREFIX):
        if path_exists(spark, f"{path}/layout/_SUCCESS"):
            return FingerprintIndex(spark, path, json.loads(spark.read.text(f"{path}/layout").first().value))
    return None
