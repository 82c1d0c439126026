"""The map-and-filter steps applied to a table: doubled line quantities above ten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.basics import filter_threshold as keep_above
from ..operators.basics import project_scaled as scale
from ..session import read_table

# What the two jobs return, stated in SQL over the tables (DuckDB dialect).
PROJECT_SCALED_SQL = """
SELECT l_orderkey, l_linenumber, l_quantity * 2 AS scaled FROM lineitem
"""
FILTER_THRESHOLD_SQL = """
SELECT l_orderkey, l_linenumber, l_quantity * 2 AS scaled FROM lineitem
WHERE l_quantity * 2 > 10
"""


def _quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = read_table(spark, tables_dir, "lineitem").select("l_orderkey", "l_linenumber", "l_quantity")
    return scale(items, "l_quantity", 2, "scaled").select("l_orderkey", "l_linenumber", "scaled")


def project_scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line item's quantity doubled."""
    return _quantities(spark, tables_dir)


def filter_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line items whose doubled quantity is above 10."""
    return keep_above(_quantities(spark, tables_dir), "scaled", 10)
