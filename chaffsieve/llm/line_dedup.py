"""Removing lines that many documents share: headers, footers, licence texts, menus.

Lines are exploded with their positions and reduced to a 128-bit hash of their normalised
form. Counting the documents per hash moves only hashes; the positions to drop then meet
the texts again by document, and the remaining lines are joined in their old order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaffsieve.session import stored, with_column_once

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without white space at both ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


def drop_common_lines(docs: DataFrame, min_length: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with ``text`` freed of common lines, ``n_lines`` (before) and ``n_dropped``.

    A line is common when its key has at least ``min_length`` code points and occurs in at
    least ``min_docs`` different doc_ids. It stays in the largest doc_id that holds it and
    goes everywhere else. A null or empty text is one empty line and becomes ''. Rows equal
    in id and text are treated alike and all returned; rows without an id count as one
    document, smaller than all others. Columns named n_lines or n_dropped are replaced.
    """
    keyed = docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("text hash", F.xxhash64("text"))
    lines = keyed.select("doc_id", "text hash", F.posexplode(F.split("text", "\n")).alias("position", "line"))
    lines = (with_column_once(lines, "key", line_key(F.col("line")))
             .filter(F.char_length("key") >= min_length)
             .select("doc_id", "text hash", "position",
                     F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")))
    lines = stored(lines, "line-hashes")
    common = (lines.select("h1", "h2", "doc_id").distinct()
              .groupBy("h1", "h2").agg(F.count("*").alias("n"), F.max("doc_id").alias("holder"))
              .filter(F.col("n") >= min_docs).drop("n"))
    drops = (lines.join(stored(common, "common-lines"), ["h1", "h2"])
             .filter(~F.col("doc_id").eqNullSafe(F.col("holder")))
             .groupBy(F.col("doc_id").alias("drop id"), F.col("text hash").alias("drop hash"))
             .agg(F.collect_set("position").alias("drop positions")))
    joined = keyed.join(drops, F.col("doc_id").eqNullSafe(F.col("drop id"))
                        & (F.col("text hash") == F.col("drop hash")), "left")
    split = with_column_once(joined, "lines", F.split("text", "\n"))
    dropped = F.coalesce("drop positions", F.array().cast("array<int>"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), dropped)
    kept = F.when(F.size(dropped) == 0, F.col("text")).otherwise(
        F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n"))
    return split.withColumns({"text": kept, "n_lines": F.size("lines").cast("long"),
                              "n_dropped": F.size(dropped).cast("long")}).drop(
        "lines", "text hash", "drop id", "drop hash", "drop positions")


def documents_without_common_lines(spark, tables_dir: str) -> DataFrame:
    """Lines, dropped lines and the SHA-256 of what is left, for every row of ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                          F.sha2("text", 256).alias("kept_sha256"))
