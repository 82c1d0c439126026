"""Connected components of links between 64-bit nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaffsieve.session import release, stored


def component_maps(links: DataFrame) -> list[DataFrame]:
    """Maps (from, to) that, applied in turn, give all nodes linked in (a, b) the same name.

    In each round every node points to its neighbour with the most links, if that has more than
    the node itself; hashes decide between equals. Pointers are followed to their ends. Only
    nodes that no neighbour outranks remain. Those are at most half: such a node has neighbours
    with at most as many links as itself, so it can be charged in equal parts to them, and no
    neighbour is charged more than once in all.
    """
    maps: list[DataFrame] = []
    links = stored(links.select("a", "b").filter("a != b").distinct(), "component-links")
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = F.struct((-F.count("*")).alias("links"), F.xxhash64("a").alias("hash"), F.col("a").alias("node"))
        ranks = stored(both.groupBy("a").agg(rank.alias("rank")), "component-ranks")
        lowest = both.join(ranks.select(F.col("a").alias("b"), "rank"), "b").groupBy("a").agg(F.min("rank").alias("low"))
        names = stored(lowest.join(ranks, "a").select(F.col("a").alias("from"), F.least("rank", "low")["node"].alias("to")),
                       "component-names")
        release(ranks)
        while True:
            ends = names.select(F.col("from").alias("to"), F.col("to").alias("end"))
            followed = stored(names.join(ends, "to").select("from", F.col("end").alias("to"), (F.col("end") != F.col("to")).alias("moved")),
                              "component-names")
            release(names)
            names = followed
            if names.filter("moved").isEmpty():
                break
        maps.append(names.select("from", "to"))
        for end in ("a", "b"):
            links = links.join(maps[-1], F.col(end) == F.col("from")).drop(end, "from").withColumnRenamed("to", end)
        links = stored(links.filter("a != b").distinct(), "component-links")
    return maps


def renamed(table: DataFrame, column: str, maps: list[DataFrame]) -> DataFrame:
    """``table`` with the names in ``column`` replaced by what ``maps`` lead to."""
    for names in maps:
        table = (table.join(names, F.col(column) == F.col("from"), "left")
                 .withColumn(column, F.coalesce("to", column)).drop("from", "to"))
    return table
