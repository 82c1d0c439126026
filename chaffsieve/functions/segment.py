"""Word segmentation: letter/digit runs, with Han runs cut by longest lexicon match.

Rules, applied to the cleaned text:

* Maximal runs of Han-script characters, and maximal runs of other letters or digits
  (Unicode categories L and N), are found; every other character only separates runs.
* A non-Han run is one token, unchanged (no case folding or normalization).
* A Han run is cut from its left end: take the longest lexicon word starting there, or
  the single character if none does, and continue after it.

Greedy longest match is a left-to-right scan with state, which no built-in Spark
expression performs, so the cut runs in a vectorized pandas UDF: Arrow hands over whole
batches and the loop only touches Han characters. The lexicon is a fixed dictionary; it
ships to executors once as a broadcast set whose size is checked first.
"""

from __future__ import annotations

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package

# Han runs, or runs of letters/digits that are not Han.
_RUNS = regex.compile(r"(\p{Han}+)|((?:(?!\p{Han})[\p{L}\p{N}])+)")
_HAN_ONLY = regex.compile(r"\A\p{Han}+\Z")

# Upper bound on lexicon words shipped to executors. Every Python worker (one per task
# slot) holds its own copy of the set, so 500k words (about 30 MB each) is the limit.
MAX_BROADCAST_WORDS = 500_000

# Upper bound on stop words written into the plan as a hashed IN-set literal.
MAX_INLINE_STOP_WORDS = 20_000


def cut_text(text: str | None, words: frozenset, max_len: int) -> list[str]:
    """Segment one cleaned text; an empty or null text gives no tokens."""
    if not text:
        return []
    out: list[str] = []
    for han, other in _RUNS.findall(text):
        if other:
            out.append(other)
            continue
        i, n = 0, len(han)
        while i < n:
            step = 1
            for size in range(min(max_len, n - i), 1, -1):
                if han[i : i + size] in words:
                    step = size
                    break
            out.append(han[i : i + step])
            i += step
    return out


def lexicon_words(lexicon: DataFrame, word_col: str = "word",
                  bound: int = MAX_BROADCAST_WORDS) -> list[str]:
    """The Han words of a lexicon table; an error when there are too many to ship.

    Words with a non-Han character can never match inside a Han run and are left out.
    The count is taken first, so an oversized lexicon never reaches the driver.
    """
    words = lexicon.select(F.col(word_col).alias("w")).where(
        F.col("w").rlike(r"\A\p{IsHan}{2,}\z")
    )
    if words.count() > bound:
        raise ValueError(f"the lexicon has more than {bound} words")
    return [r.w for r in words.distinct().collect()]


def segmenter(spark: SparkSession, words: list[str]) -> "callable":
    """Build a column function ``cut(col) -> array<string>`` over a broadcast lexicon."""
    ship_package(spark)
    vocabulary = frozenset(w for w in words if _HAN_ONLY.match(w))
    max_len = max((len(w) for w in vocabulary), default=1)
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def _cut(texts: pd.Series) -> pd.Series:
        vocab = shared.value
        return pd.Series([cut_text(t, vocab, max_len) for t in texts])

    def cut(col: Column) -> Column:
        return _cut(col)

    return cut
