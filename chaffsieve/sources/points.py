"""Numeric text lines to points: ``x1 x2 x3`` vectors and ``label,x1 … xn`` labeled points.

Parsing is pure column work (trim, split, a number pattern, casts), so it stays in the
JVM. Lines that do not parse go to a rejects DataFrame with their line number and text;
they never fail the job.

A number is an optional sign, digits with an optional fraction (or a fraction alone) and
an optional exponent, and it must be finite after conversion to the nearest double:
``nan``, ``inf`` and values beyond the double range are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
_MAX = 1.7976931348623157e308


def _finite(x: Column) -> Column:
    return x.between(F.lit(-_MAX), F.lit(_MAX))


def _numbers(tokens: Column) -> Column:
    return F.transform(tokens, lambda t: F.when(t.rlike(f"\\A{NUMBER}\\z"), t.cast("double")))


def _all_finite(values: Column) -> Column:
    return F.forall(values, lambda v: v.isNotNull() & _finite(v))


def _trim_blank(col: Column) -> Column:
    return F.regexp_replace(col, r"\A[ \t]+|[ \t]+\z", "")


def parse_vectors(lines: DataFrame, dim: int = 3, key: str = "line_no",
                  value: str = "value") -> tuple[DataFrame, DataFrame]:
    """Split ``lines`` into (points (key, features), rejects (key, value))."""
    tokens = F.split(_trim_blank(F.col(value)), r"[ \t]+")
    parsed = lines.select(key, value, _numbers(tokens).alias("features"))
    ok = (F.size("features") == F.lit(dim)) & _all_finite(F.col("features"))
    parsed = parsed.withColumn("ok", F.coalesce(ok, F.lit(False)))
    return (
        parsed.where("ok").select(key, "features"),
        parsed.where(~F.col("ok")).select(key, value),
    )


def parse_labeled_points(lines: DataFrame, n_features: int = 8, key: str = "line_no",
                         value: str = "value") -> tuple[DataFrame, DataFrame]:
    """Split ``label,x1 … xn`` lines into (points (key, label, features), rejects)."""
    parts = F.split(F.col(value), ",", -1)
    label_text = _trim_blank(F.get(parts, 0))
    feature_tokens = F.split(_trim_blank(F.get(parts, 1)), " +")
    parsed = lines.select(
        key,
        value,
        F.size(parts).alias("n_parts"),
        F.when(label_text.rlike(f"\\A{NUMBER}\\z"), label_text.cast("double")).alias("label"),
        _numbers(feature_tokens).alias("features"),
    )
    ok = (
        (F.col("n_parts") == 2)
        & F.col("label").isNotNull()
        & _finite(F.col("label"))
        & (F.size("features") == F.lit(n_features))
        & _all_finite(F.col("features"))
    )
    parsed = parsed.withColumn("ok", F.coalesce(ok, F.lit(False)))
    return (
        parsed.where("ok").select(key, "label", "features"),
        parsed.where(~F.col("ok")).select(key, value),
    )
