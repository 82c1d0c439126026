"""The message chain every job shares: parse, clean, segment, drop stop words, screen.

Functions here take DataFrames; the jobs in the sibling modules bind them to a folder of
Parquet tables (``chat_export``, ``chat_arrivals``, ``message_store``, ``lexicon``,
``stop_words``, ...).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.segment import (
    MAX_INLINE_STOP_WORDS,
    lexicon_words,
    segmenter,
)
from ..functions.simhash import fingerprint
from ..functions.text import clean_collapse, clean_delete
from ..operators.screening import JOIN_NOTICE, MIN_WORDS, screen_corpus, screen_incoming
from ..session import read_table, spread, with_column_once
from ..sources.messages import scan_chat_messages, split_messages

# Tables whose rows go through segmentation and hashing.
TEXT_TABLES = ("chat_export", "chat_arrivals", "message_store", "chat_bundles")


@dataclass(frozen=True)
class TextSettings:
    """How message words are made; saved with fingerprints so later loads match."""

    clean_mode: str = "delete"
    marker: str = JOIN_NOTICE
    min_words: int = MIN_WORDS
    max_distance: int = 7


class WordChain:
    """Clean, segment and stop-word filtering bound to one lexicon and stop list.

    Both are fixed dictionaries: each is counted, read once and shipped to executors, the
    lexicon as a broadcast set, the stop list as a hashed IN-set inside the plan. More than
    ``MAX_BROADCAST_WORDS`` lexicon words or ``MAX_INLINE_STOP_WORDS`` stop words are an error.
    """

    def __init__(self, spark: SparkSession, lexicon: DataFrame, stop_words: DataFrame,
                 settings: TextSettings = TextSettings()):
        self.settings = settings
        self.cut = segmenter(spark, lexicon_words(lexicon))
        if stop_words.count() > MAX_INLINE_STOP_WORDS:
            raise ValueError(f"the stop list has more than {MAX_INLINE_STOP_WORDS} words")
        self.stops = sorted({r[0] for r in stop_words.select("word").collect()})

    def clean(self, text):
        return clean_delete(text) if self.settings.clean_mode == "delete" else clean_collapse(text)

    def tokens(self, text):
        """Tokens of a body column."""
        return self.cut(self.clean(text))

    def drop_stops(self, tokens):
        if not self.stops:
            return tokens
        return F.filter(tokens, lambda t: ~t.isin(self.stops))

    def words(self, text):
        """The message words of a body column: clean, segment, remove stop words."""
        return self.drop_stops(self.tokens(text))

    def add_tokens(self, df: DataFrame, body_col: str,
                   out_col: str = "tokens") -> DataFrame:
        return with_column_once(df, out_col, self.tokens(F.col(body_col)))

    def add_words(self, df: DataFrame, body_col: str = "body") -> DataFrame:
        """Add ``words``: the message words of ``body_col``."""
        return with_column_once(df, "words", self.words(F.col(body_col)))


@dataclass
class ChatTables:
    """The chat tables of one folder, read lazily."""

    spark: SparkSession
    tables_dir: str

    def table(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.tables_dir, name)
        return spread(df) if name in TEXT_TABLES else df

    def chain(self, settings: TextSettings = TextSettings()) -> WordChain:
        return WordChain(self.spark, self.table("lexicon"), self.table("stop_words"), settings)


def export_messages(export: DataFrame, with_file: bool = False) -> tuple[DataFrame, DataFrame]:
    keys = ["line_id", "file_name"] if with_file else ["line_id"]
    return split_messages(export.select(*keys, "raw"), keys)


def corpus_of(messages: DataFrame, chain: WordChain, with_fingerprint: bool = True) -> DataFrame:
    """Screened corpus messages with their words (and fingerprints)."""
    s = chain.settings
    corpus = screen_corpus(chain.add_words(messages, "body"), s.marker, s.min_words)
    if with_fingerprint:
        corpus = corpus.withColumn("fingerprint", fingerprint(F.col("words")))
    return corpus


def newcomers_of(arrivals: DataFrame, chain: WordChain, with_fingerprint: bool = True) -> DataFrame:
    """Screened arrivals (one per arrival_id) with their words (and fingerprints)."""
    records, _ = scan_chat_messages(arrivals)
    return screened_newcomers(records, chain, with_fingerprint)


def screened_newcomers(records: DataFrame, chain: WordChain, with_fingerprint: bool = True) -> DataFrame:
    """Parsed arrivals that pass the screen, with their words (and fingerprints)."""
    s = chain.settings
    fresh = screen_incoming(
        chain.add_words(records, "body"), s.marker, s.min_words
    )
    if with_fingerprint:
        fresh = fresh.withColumn("fingerprint", fingerprint(F.col("words")))
    return fresh


def corpus_from_tables(t: ChatTables, with_fingerprint: bool = True) -> DataFrame:
    messages, _ = export_messages(t.table("chat_export"))
    return corpus_of(messages, t.chain(), with_fingerprint)


def newcomers_from_tables(t: ChatTables, chain: WordChain | None = None) -> DataFrame:
    return newcomers_of(t.table("chat_arrivals"), chain or t.chain())
