"""LIBSVM text: ``label index:value …`` with one-based indices of the non-zero features.

Writing builds each line with column expressions (only non-zero features, increasing
index, single spaces, no trailing space) and uses the text writer; numbers are written
in Java's shortest round-trip form, so they read back as the same doubles. Reading uses
Spark's ``libsvm`` source with a fixed feature count and turns the sparse vectors back
into dense arrays.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def libsvm_line(label: Column, features: Column) -> Column:
    """One LIBSVM line for a label and an ``array<double>`` of features."""
    indexed = F.transform(features, lambda v, i: F.struct((i + 1).alias("i"), v.alias("v")))
    nonzero = F.filter(indexed, lambda e: e["v"] != F.lit(0.0))
    pairs = F.transform(
        nonzero, lambda e: F.concat(e["i"].cast("string"), F.lit(":"), e["v"].cast("string"))
    )
    head = label.cast("string")
    return F.when(F.size(nonzero) == 0, head).otherwise(
        F.concat_ws(" ", head, F.array_join(pairs, " "))
    )


def write_libsvm(points: DataFrame, path: str, label: str = "label",
                 features: str = "features", mode: str = "errorifexists") -> None:
    """Write (label, features) rows as LIBSVM text under ``path``."""
    lines = points.select(libsvm_line(F.col(label), F.col(features)).alias("value"))
    lines.write.mode(mode).text(path)


def read_libsvm(spark: SparkSession, path: str, n_features: int) -> DataFrame:
    """Read LIBSVM text into (label double, features array<double> of ``n_features``)."""
    df = spark.read.format("libsvm").option("numFeatures", str(n_features)).load(path)
    return df.select(
        F.col("label").cast("double").alias("label"),
        vector_to_array(F.col("features")).alias("features"),
    )
