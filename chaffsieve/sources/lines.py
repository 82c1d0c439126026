"""Text files as lines: plain UTF-8, named character sets, and one folder per group.

Spark's text reader splits files on line ends and keeps each line's bytes as they are,
without checking that they are UTF-8. That makes other character sets readable without
a custom reader: the line's bytes are taken back out (``cast(value as binary)``) and
decoded with the named charset, all inside the JVM and split across tasks like any text
scan. Writing works the same way in reverse.

Spark restricts ``encode``/``decode`` to the Unicode charsets unless the session enables
``spark.sql.legacy.javaCharsets``; the charset readers and writers switch it on for the
session when another charset (such as GBK) is named.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import attempt_path, latest_committed, next_number

_UNICODE_CHARSETS = {"UTF-8", "UTF8", "US-ASCII", "ISO-8859-1", "UTF-16", "UTF-16BE",
                     "UTF-16LE", "UTF-32"}


def _allow_charset(spark: SparkSession, charset: str) -> None:
    if charset.upper() not in _UNICODE_CHARSETS:
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def _require_path(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"input path does not exist: {path}")


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``), without the line end; nothing is trimmed."""
    _require_path(spark, path)
    return spark.read.option("lineSep", "\n").text(path)


def scan_lines_charset(spark: SparkSession, path: str, charset: str) -> DataFrame:
    """One row per line of text written in ``charset``, decoded to a string ``value``.

    A missing path raises instead of reading as empty.
    """
    _require_path(spark, path)
    _allow_charset(spark, charset)
    raw = spark.read.option("lineSep", "\n").text(path)
    return raw.select(F.decode(F.col("value").cast("binary"), charset).alias("value"))


def encoded_text(col: Column, charset: str) -> Column:
    """A string column whose bytes are ``col`` encoded in ``charset``, for the text writer."""
    return F.encode(col, charset).cast("string")


def write_lines(df: DataFrame, col: str, path: str, mode: str = "errorifexists",
                charset: str = "UTF-8") -> None:
    """Write one line per row of ``col`` as text in ``charset``.

    ``mode`` is Spark's save mode; by default the path must be new, and ``append`` adds
    files next to earlier ones.
    """
    if charset.upper() in ("UTF-8", "UTF8"):
        out = df.select(F.col(col).alias("value"))
    else:
        _allow_charset(df.sparkSession, charset)
        out = df.select(encoded_text(F.col(col), charset).alias("value"))
    out.write.mode(mode).option("lineSep", "\n").text(path)


GROUP_MARK = ":"


def write_grouped_lines(df: DataFrame, group_col: str, value_col: str, root: str) -> str:
    """Write ``value_col`` as UTF-8 lines, one folder per value of ``group_col``.

    Each run publishes a new numbered version under ``root`` (``ids-000001``, ...), which
    replaces earlier output for readers (``latest_grouped_lines``) without deleting it.
    Returns the version's path. Rows are rebalanced by group first, so each group folder
    gets few files instead of one per input task; adaptive execution splits a very large
    group over several tasks and merges small ones. Folder names use Spark's partition
    naming (``group=:value``, escaped; null goes to the default partition folder, and the mark
    before the value keeps the empty group apart from it).
    """
    spark = df.sparkSession
    path = attempt_path(spark, root, "ids", next_number(spark, root, "ids"))
    named = F.concat(F.lit(GROUP_MARK), F.col(group_col)).alias(group_col)
    rows = df.select(F.col(value_col).alias("value"), named).hint("rebalance", group_col)
    rows.write.partitionBy(group_col).option("lineSep", "\n").text(path)
    return path


def latest_grouped_lines(spark: SparkSession, root: str) -> str | None:
    """The newest completely written version under ``root``, if any."""
    found = latest_committed(spark, root, "ids")
    return found[1] if found else None


def read_grouped_lines(spark: SparkSession, path: str, group_col: str, value_col: str) -> DataFrame:
    """Read lines written by ``write_grouped_lines``; the group is taken as text, unchanged."""
    schema = T.StructType(
        [T.StructField("value", T.StringType()), T.StructField(group_col, T.StringType())]
    )
    df = spark.read.schema(schema).option("basePath", path).option("lineSep", "\n").text(path)
    return df.select(F.expr(f"substring(`{group_col}`, {len(GROUP_MARK) + 1})").alias(group_col), F.col("value").alias(value_col))
