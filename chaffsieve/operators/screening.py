"""Noise screens for chat corpora: join notices and messages too short to compare.

Two screens exist on purpose and differ:

* ``screen_corpus`` (bulk loads) drops a message only when it is short **and** its body
  holds the join notice; a short message without the notice stays.
* ``screen_incoming`` (later loads) drops a record when it is short **or** its whole raw
  line holds the notice anywhere, group description included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The text chat servers put into "X joined this group" notices.
JOIN_NOTICE = "加入本群"
MIN_WORDS = 3


def screen_corpus(
    df: DataFrame,
    marker: str = JOIN_NOTICE,
    min_words: int = MIN_WORDS,
    words_col: str = "words",
    body_col: str = "body",
) -> DataFrame:
    """Keep a message unless it has fewer than ``min_words`` words and its body has the marker."""
    short = F.size(F.col(words_col)) < F.lit(min_words)
    noticed = F.col(body_col).contains(F.lit(marker))
    return df.where(~(short & noticed))


def screen_incoming(
    df: DataFrame,
    marker: str = JOIN_NOTICE,
    min_words: int = MIN_WORDS,
    words_col: str = "words",
    raw_col: str = "raw",
) -> DataFrame:
    """Keep a record with at least ``min_words`` words whose raw line lacks the marker."""
    long_enough = F.size(F.col(words_col)) >= F.lit(min_words)
    clean = ~F.col(raw_col).contains(F.lit(marker))
    return df.where(long_enough & clean)
