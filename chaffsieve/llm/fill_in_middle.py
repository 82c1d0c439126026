"""Rearranging texts so that a language model learns to fill in their middle.

A text is a row of units: runs of letters A-Z, and single other characters. Two cuts between
units give a prefix, a middle and a suffix, which are written in another order with marks in
front of them. The middle comes last, so a model that reads from left to right sees both
sides first.

One match of a repeated group finds all units of a text at once: the ends that the group has
kept are the number of units and the places of both cuts. Ids and texts alone decide the
cuts, so a repeated task or a later run gives the same result.
"""

from __future__ import annotations

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf
from pyspark.sql.types import StructType

from chaffsieve.session import ship_package, with_column_once

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Nothing is given back to an earlier repetition: every text matches as it is read.
UNITS = regex.compile(r"([A-Za-z]++|[^A-Za-z])*+")


def cut_text(text: str, first: int, second: int) -> tuple[int, int, int]:
    """The units of ``text`` and its two cuts, in characters.

    ``first`` and ``second`` are any numbers from 0; the remainders by one more than the
    units say after how many units the cuts are.
    """
    ends = [0, *UNITS.fullmatch(text).ends(1)]
    low, high = sorted((first % len(ends), second % len(ends)))
    return len(ends) - 1, ends[low], ends[high]


@pandas_udf(StructType().add("n", "long").add("low", "long").add("high", "long"))
def _cuts(texts: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([cut_text(*row) for row in zip(texts, first, second, strict=True)], columns=["n", "low", "high"])


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 that follow from the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, plain_percent: int = 10, suffix_first_percent: int = 20, seed: int = 1) -> DataFrame:
    """``docs`` with the rearranged text as ``output``, and n, form, prefix_chars and middle_chars.

    ``n`` counts the units of the text. ``form`` is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix, prefix, middle; ``suffix_first_percent`` of the rest) or ``plain`` (unchanged:
    ``plain_percent`` of all, and every text that is empty or holds one of the marks).
    Lengths are in characters, and null for plain texts. A null text counts as empty and a
    null id as an empty one; rows with equal ids and texts get equal results. Columns of
    ``docs`` with the names of new ones are replaced, all others stay as they are.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(docs["text"], F.lit(""))
    first, second, rest, order = _draws(docs["doc_id"], seed)
    row = docs.select(F.struct("*").alias("row"), text.alias("whole"), first.alias("first"), second.alias("second"),
                      rest.alias("rest"), order.alias("order"))
    row = with_column_once(row, "cut", _cuts("whole", "first", "second"))
    low, high = F.col("cut.low"), F.col("cut.high")
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("whole", F.lit(mark))
    plain = (F.col("whole") == "") | marked | (F.col("rest") % 100 >= 100 - plain_percent)
    row = row.withColumn("form", F.when(plain, "plain").when(F.col("order") % 100 < suffix_first_percent, "spm").otherwise("psm"))
    prefix = F.concat(F.lit(PREFIX), F.substring("whole", F.lit(1), low.cast("int")))
    middle = F.concat(F.lit(MIDDLE), F.substring("whole", low.cast("int") + 1, (high - low).cast("int")))
    suffix = F.concat(F.lit(SUFFIX), F.substring("whole", high.cast("int") + 1, F.length("whole")))
    new = {
        "n": F.col("cut.n"), "form": F.col("form"),
        "prefix_chars": F.when(F.col("form") != "plain", low), "middle_chars": F.when(F.col("form") != "plain", high - low),
        "output": F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
                  .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.col("whole"))}
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in new]
    return row.select(*kept, *[c.alias(name) for name, c in new.items()])


def restored(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def rearranged_documents(spark, tables_dir: str) -> DataFrame:
    """Form, cuts and digests of the rearranged and of the restored text for every row of ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return fill_in_middle(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
