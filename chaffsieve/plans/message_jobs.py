"""Jobs over a folder of chat tables: parsing, text preparation, fingerprints, reports.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.simhash import fingerprint128, hamming, token_hash
from ..functions.text import clean_collapse, clean_delete
from ..sources import messages as msg
from ..session import cut_lineage
from .corpus import ChatTables, corpus_from_tables, export_messages, newcomers_of

MESSAGE_COLUMNS = ["line_id", *msg.MESSAGE_FIELDS, "raw"]


def scan_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines parsed into messages; the raw line is kept unchanged."""
    messages, _ = export_messages(ChatTables(spark, tables_dir).table("chat_export"))
    return messages.select(*MESSAGE_COLUMNS)


def scan_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines that are not messages, with the first reason that applies."""
    _, rejects = export_messages(ChatTables(spark, tables_dir).table("chat_export"))
    return rejects.select("line_id", "raw", "reason")


def rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many export lines were rejected for each reason."""
    return (
        scan_rejects(spark, tables_dir)
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def scan_chat_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arriving records parsed into chat messages, one per arrival_id."""
    records, _ = msg.scan_chat_messages(ChatTables(spark, tables_dir).table("chat_arrivals"))
    return records.select("arrival_id", "arrived_at", *msg.MESSAGE_FIELDS, "raw")


def scan_chat_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arriving records that are not messages, one per arrival_id, with the reason."""
    _, rejects = msg.scan_chat_messages(ChatTables(spark, tables_dir).table("chat_arrivals"))
    return rejects.select("arrival_id", "raw", "reason")


def _messages_with(spark, tables_dir, settings=None):
    t = ChatTables(spark, tables_dir)
    messages, _ = export_messages(t.table("chat_export"))
    return messages, (t.chain(settings) if settings else t.chain())


def clean_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies with white space and placeholders deleted: the segmenter's input."""
    messages, _ = export_messages(ChatTables(spark, tables_dir).table("chat_export"))
    return messages.select("line_id", "uid", clean_delete(F.col("body")).alias("cleaned"))


def clean_corpus_collapse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies cleaned without gluing words: white space runs become one space."""
    messages, _ = export_messages(ChatTables(spark, tables_dir).table("chat_export"))
    return messages.select("line_id", "uid", clean_collapse(F.col("body")).alias("cleaned"))


def tokenize_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered word tokens of every cleaned message."""
    messages, chain = _messages_with(spark, tables_dir)
    return chain.add_tokens(messages, "body").select("line_id", "uid", "tokens")


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message words: tokens without stop words."""
    messages, chain = _messages_with(spark, tables_dir)
    return chain.add_words(messages, "body").select("line_id", "uid", "words")


def filter_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bulk-load corpus: short messages holding the join notice are dropped."""
    corpus = corpus_from_tables(ChatTables(spark, tables_dir), with_fingerprint=False)
    return corpus.select("line_id", "uid", "body", "words")


def filter_incoming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screened arrivals: at least three words and no join notice in the raw line."""
    t = ChatTables(spark, tables_dir)
    fresh = newcomers_of(t.table("chat_arrivals"), t.chain(), with_fingerprint=False)
    return fresh.select("arrival_id", "uid", "body", "words")


def token_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 64-bit token hash of every distinct corpus word."""
    corpus = corpus_from_tables(ChatTables(spark, tables_dir), with_fingerprint=False)
    words = corpus.select(F.explode("words").alias("token")).distinct()
    return words.select("token", token_hash(F.col("token")).alias("hash"))


def fingerprint_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 64-bit SimHash of every corpus message."""
    corpus = corpus_from_tables(ChatTables(spark, tables_dir))
    return corpus.select("line_id", "uid", "fingerprint")


def fingerprint_corpus_128(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 128-bit SimHash of every corpus message, as signed high and low halves."""
    corpus = corpus_from_tables(ChatTables(spark, tables_dir), with_fingerprint=False)
    fp = fingerprint128(F.col("words"))
    return corpus.select("line_id", "uid", fp.alias("fp")).select(
        "line_id", "uid", "fp.fp_hi", "fp.fp_lo"
    )


def score_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hamming distances between the corpus versions of each repeated uid."""
    corpus = cut_lineage(
        corpus_from_tables(ChatTables(spark, tables_dir)).select("uid", "line_id", "fingerprint")
    )
    # Only uids on two or more lines can pair; find them with a cheap count first so the
    # self-join never sees the (many) single-line uids.
    repeated = corpus.groupBy("uid").count().where(F.col("count") > 1).select("uid")
    rows = corpus.join(repeated, "uid", "left_semi")
    a, b = rows.alias("a"), rows.alias("b")
    pairs = a.join(b, (F.col("a.uid") == F.col("b.uid")) & (F.col("a.line_id") < F.col("b.line_id")))
    return pairs.select(
        F.col("a.uid").alias("uid"),
        F.col("a.line_id").alias("line_id_a"),
        F.col("b.line_id").alias("line_id_b"),
        hamming(F.col("a.fingerprint"), F.col("b.fingerprint")).alias("distance"),
    )


def repeated_uid_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """uids found on two or more export lines, with their count of distinct raw lines."""
    messages = scan_messages(spark, tables_dir).select("uid", "line_id", "raw")
    per_raw = messages.groupBy("uid", "raw").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_id").alias("lo"), F.max("line_id").alias("hi")
    )
    per_uid = per_raw.groupBy("uid").agg(
        F.sum("n").alias("lines"),
        F.count(F.lit(1)).alias("distinct_raws"),
        F.min("lo").alias("first_line_id"),
        F.max("hi").alias("last_line_id"),
    )
    return per_uid.where(F.col("lines") > 1).select(
        "uid",
        F.col("lines").cast("bigint").alias("lines"),
        F.col("distinct_raws").cast("bigint").alias("distinct_raws"),
        "first_line_id",
        "last_line_id",
    )


def top_tokens(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent corpus words, ties to the first in code-point order."""
    corpus = corpus_from_tables(ChatTables(spark, tables_dir), with_fingerprint=False)
    # every word of a message, and once more each different one: nothing is grouped by message
    marked = F.concat(
        F.transform("words", lambda w: F.struct(w.alias("token"), F.lit(1).alias("occurrences"), F.lit(0).alias("messages"))),
        F.transform(F.array_distinct("words"), lambda w: F.struct(
            w.alias("token"), F.lit(0).alias("occurrences"), F.lit(1).alias("messages"))),
    )
    per_token = corpus.select(F.explode(marked).alias("w")).groupBy("w.token").agg(
        F.sum("w.occurrences").alias("occurrences"), F.sum("w.messages").alias("messages")
    )
    top = per_token.orderBy(F.col("occurrences").desc(), F.col("token").asc()).limit(n)
    # The window sees only the n rows of the top-n, so one partition is fine.
    rank = F.row_number().over(Window.orderBy(F.col("occurrences").desc(), F.col("token").asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        "token",
        F.col("occurrences").cast("bigint").alias("occurrences"),
        F.col("messages").cast("bigint").alias("messages"),
    )


# HyperLogLog sketch size (log2 of the bucket count): 2**16 buckets give a relative
# standard error of about 0.4%, so a 2% allowance is five standard errors.
SKETCH_LG_K = 16


def approx_distinct(col) -> "F.Column":
    """Distinct-count estimate from mergeable HyperLogLog sketches (one pass, tiny shuffle)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_LG_K)).cast("double")


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An estimate of the number of distinct corpus words, to size the feature buckets."""
    corpus = corpus_from_tables(ChatTables(spark, tables_dir), with_fingerprint=False)
    return corpus.select(F.explode("words").alias("w")).agg(
        approx_distinct(F.col("w")).alias("distinct_words")
    )


def approx_distinct_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An estimate of the number of distinct corpus fingerprints."""
    corpus = corpus_from_tables(ChatTables(spark, tables_dir))
    return corpus.agg(approx_distinct(F.col("fingerprint")).alias("distinct_fingerprints"))


def export_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export message as a JSON object with null fields written out."""
    messages, _ = export_messages(ChatTables(spark, tables_dir).table("chat_export"))
    return msg.export_json(messages)


def export_json_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages of each export file as one JSON array, in line order."""
    messages, _ = export_messages(
        ChatTables(spark, tables_dir).table("chat_export"), with_file=True
    )
    return msg.export_json_arrays(messages)


def unnest_json_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bundled JSON arrays as one row per object element."""
    return msg.unnest_json_arrays(ChatTables(spark, tables_dir).table("chat_bundles"))
