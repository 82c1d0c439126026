"""Map and filter building blocks, and local records as a partitioned table.

These are the plain projection and predicate steps of a pipeline (scale a column, keep
values above a threshold), written as column expressions so Catalyst pushes the filter
into the scan and keeps both inside generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def project_scaled(df: DataFrame, col: str, factor: float = 2, out: str = "scaled") -> DataFrame:
    """Add ``out = col * factor``."""
    return df.withColumn(out, F.col(col) * F.lit(factor))


def filter_threshold(df: DataFrame, col: str, threshold: float = 10) -> DataFrame:
    """Keep rows whose ``col`` is above ``threshold`` (nulls are not above anything)."""
    return df.where(F.col(col) > F.lit(threshold))


def from_collection(spark: SparkSession, rows: list, schema: str, partitions: int) -> DataFrame:
    """Local records (a small driver-side list) as a table of ``partitions`` partitions."""
    return spark.createDataFrame(rows, schema).repartition(partitions)
