"""Jobs for near-duplicate pairs, keep-first deduplication and admission of arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.admission import admit_with_self_dedup as admit_self
from ..operators.admission import closest_matches, novel
from ..operators.dedup import first_kept_neighbours, keep_first, keep_first_128
from ..operators.hamming import near_matches, near_pairs
from ..session import stored, stored_alone, work_dir
from ..sources.lines import latest_grouped_lines, read_grouped_lines, write_grouped_lines
from .corpus import ChatTables, corpus_from_tables, newcomers_from_tables
from .message_jobs import fingerprint_corpus_128


def near_duplicate_pairs(spark: SparkSession, tables_dir: str, max_distance: int = 7) -> DataFrame:
    """Every pair of distinct corpus fingerprints within ``max_distance`` bits."""
    fps = stored(
        corpus_from_tables(ChatTables(spark, tables_dir)).select("fingerprint").distinct()
    )
    pairs = near_pairs(fps, "fingerprint", max_distance)
    return pairs.select(
        F.col("fp_a").alias("fingerprint_a"), F.col("fp_b").alias("fingerprint_b"), "distance"
    )


def dedup_keep_first(spark: SparkSession, tables_dir: str, max_distance: int = 7) -> DataFrame:
    """Corpus messages kept by keep-first deduplication in line order, no blocking."""
    corpus = stored(
        corpus_from_tables(ChatTables(spark, tables_dir)).select("line_id", "uid", "fingerprint")
    )
    return keep_first(corpus, "line_id", "fingerprint", (), max_distance)


def dedup_keep_first_128(spark: SparkSession, tables_dir: str, max_distance: int = 7) -> DataFrame:
    """Corpus messages kept when 128-bit fingerprints decide, in line order and without blocks."""
    corpus = stored(fingerprint_corpus_128(spark, tables_dir))
    return keep_first_128(corpus, "line_id", max_distance)


def dedup_within_groups(spark: SparkSession, tables_dir: str, max_distance: int = 7) -> DataFrame:
    """Keep-first deduplication where messages only compete inside their chat group."""
    corpus = stored(
        corpus_from_tables(ChatTables(spark, tables_dir)).select(
            "line_id", "uid", "group_no", "fingerprint"
        )
    )
    return keep_first(corpus, "line_id", "fingerprint", ("group_no",), max_distance)


def dedup_summary_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chat group: corpus messages, and survivors of global and in-group dedup."""
    corpus = stored(
        corpus_from_tables(ChatTables(spark, tables_dir)).select(
            "line_id", "group_no", "fingerprint"
        )
    )

    def kept(column: str, block_cols: tuple[str, ...]) -> DataFrame:
        return stored_alone(lambda: keep_first(corpus, "line_id", block_cols=block_cols).groupBy("group_no").agg(
            F.count(F.lit(1)).alias(column)), column)

    counts = corpus.groupBy("group_no").agg(F.count(F.lit(1)).alias("messages"))
    for part in (kept("kept_global", ()), kept("kept_in_group", ("group_no",))):
        counts = counts.unionByName(part, allowMissingColumns=True)
    return counts.groupBy("group_no").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("messages", "kept_global", "kept_in_group")])


def near_copy_report(spark: SparkSession, tables_dir: str, max_distance: int = 7) -> DataFrame:
    """Texts that spread as near-copies: copies, chat groups and senders of each kept message.

    Every message that keep-first deduplication drops counts as a copy of the first kept
    message within ``max_distance`` bits. Kept messages without copies are left out.
    """
    corpus = stored(
        corpus_from_tables(ChatTables(spark, tables_dir)).select(
            "line_id", "uid", "body", "group_no", "name", "fingerprint"
        )
    )
    kept = stored(keep_first(corpus, "line_id", max_distance=max_distance).select("line_id", "fingerprint"))
    owners = first_kept_neighbours(corpus, kept, "line_id", max_distance=max_distance)
    is_copy = F.col("line_id") != F.col("owner")
    spreads = corpus.join(owners, "fingerprint").groupBy("owner").agg(
        F.count(F.when(is_copy, 1)).alias("copies"),
        F.countDistinct("group_no").alias("groups"),
        F.countDistinct("name").alias("senders"),
        F.max(F.when(is_copy, F.col("line_id"))).alias("last_line_id"),
    ).where("copies > 0")
    return corpus.join(spreads, F.col("line_id") == F.col("owner")).select(
        "line_id", "uid", "body", "copies", "groups", "senders", "last_line_id"
    )


def wrong_drop_report(spark: SparkSession, tables_dir: str, max_distance: int = 7,
                      least_overlap: float = 0.5) -> DataFrame:
    """Messages that deduplication drops although no kept message near them is really similar.

    Similar means an overlap, the share of common words among the different words of both, of
    at least ``least_overlap``. Each such message comes with the kept one nearest in words.
    """
    corpus = stored(
        corpus_from_tables(ChatTables(spark, tables_dir)).select(
            "line_id", "uid", "body", "fingerprint", F.array_distinct("words").alias("words")
        )
    )
    # the search takes no texts along
    prints = corpus.select("line_id", "fingerprint")
    kept = stored_alone(lambda: keep_first(prints, "line_id", max_distance=max_distance), "kept")
    dropped = corpus.join(kept.select("line_id").hint("merge"), "line_id", "left_anti").select("line_id", "fingerprint", "words")
    near = stored(near_matches(
        prints.join(kept.select("line_id").hint("merge"), "line_id", "left_anti").select("fingerprint").distinct(), kept,
        max_distance=max_distance, target_payload=("line_id",),
    ).select(F.col("probe_fp").alias("fingerprint"), F.col("line_id_t").alias("kept_line_id"), "distance"), "near")
    kept_words = corpus.select(F.col("line_id").alias("kept_line_id"), F.col("words").alias("kept_words"))
    common, either = F.size(F.array_intersect("words", "kept_words")), F.size(F.array_union("words", "kept_words"))
    overlap = F.when(either == 0, 1.0).otherwise(common / F.greatest(either, F.lit(1)))

    def compared(messages: DataFrame, with_kept: DataFrame) -> DataFrame:
        return messages.join(with_kept.join(kept_words, "kept_line_id"), "fingerprint").withColumn("overlap", overlap)

    # most are similar to the closest kept one, and need no other
    closest = near.groupBy("fingerprint").agg(F.min(F.struct("distance", "kept_line_id")).alias("c")).select("fingerprint", "c.*")
    doubtful = compared(dropped, closest).groupBy("line_id").agg(F.max("overlap").alias("overlap")).where(F.col("overlap") < least_overlap)
    unlike = stored(corpus.join(doubtful, "line_id", "left_semi").select("line_id", "fingerprint", "words"), "unlike")
    left = near.join(unlike.select("fingerprint").distinct(), "fingerprint", "left_semi")
    choice = F.struct((-F.col("overlap")).alias("overlap"), "kept_line_id", "distance")
    best = compared(unlike, left).groupBy("line_id").agg(F.min(choice).alias("best"))
    wrong = best.where(-F.col("best.overlap") < least_overlap)
    return corpus.join(wrong, "line_id").select(
        "line_id", "uid", "body", "best.kept_line_id", "best.distance", (-F.col("best.overlap")).alias("overlap")
    )


def trace_origin(spark: SparkSession, tables_dir: str, max_distance: int = 7) -> DataFrame:
    """For every requested message that exists: its near-copies, and the first of all of them.

    Fingerprints are searched once each, with their count and first line, so a text that was
    sent thousands of times costs one comparison.
    """
    t = ChatTables(spark, tables_dir)
    corpus = stored(corpus_from_tables(t).select("line_id", "uid", "name", "group_no", "fingerprint"))
    asked = t.table("id_requests").where("uid is not null").select("uid").distinct()
    found = stored(
        corpus.join(asked, "uid", "left_semi").groupBy("uid").agg(F.min(F.struct("line_id", "fingerprint")).alias("m"))
        .select("uid", "m.line_id", "m.fingerprint")
    )
    texts = stored(corpus.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n"), F.min("line_id").alias("first")))
    near = near_matches(
        found.select("fingerprint").distinct(), texts, max_distance=max_distance, target_payload=("n", "first")
    ).groupBy(F.col("probe_fp").alias("fingerprint")).agg(
        (F.sum("n_t") - 1).alias("copies"), F.min("first_t").alias("first_line_id")
    )
    origin = corpus.select(
        F.col("line_id").alias("first_line_id"), F.col("uid").alias("first_uid"),
        F.col("name").alias("first_name"), F.col("group_no").alias("first_group_no"),
    )
    return found.join(near, "fingerprint").join(origin, "first_line_id").select(
        "uid", "line_id", "copies", "first_line_id", "first_uid", "first_name", "first_group_no"
    )


def write_id_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write kept ids as UTF-8 text, one folder per chat group, and read them back.

    Each run publishes a new version under ``out_dir`` that replaces the earlier ones
    for readers; the newest complete version is read back.
    """
    kept = dedup_within_groups(spark, tables_dir)
    root = out_dir or work_dir(spark, "id-files")
    write_grouped_lines(kept, "group_no", "uid", root)
    return read_grouped_lines(spark, latest_grouped_lines(spark, root), "group_no", "uid")


def novel_messages(spark: SparkSession, tables_dir: str, max_distance: int = 7) -> DataFrame:
    """Screened arrivals with no corpus message within ``max_distance`` bits."""
    t = ChatTables(spark, tables_dir)
    chain = t.chain()
    corpus = corpus_from_tables(t).select("fingerprint")
    fresh = stored(
        newcomers_from_tables(t, chain).select("arrival_id", "uid", "fingerprint")
    )
    return novel(fresh, corpus, "fingerprint", (), max_distance)


def novel_messages_by_group(spark: SparkSession, tables_dir: str, max_distance: int = 7) -> DataFrame:
    """Screened arrivals with no corpus message of their own chat group nearby."""
    t = ChatTables(spark, tables_dir)
    corpus = corpus_from_tables(t).select("group_no", "fingerprint")
    fresh = stored(
        newcomers_from_tables(t).select("arrival_id", "uid", "group_no", "fingerprint")
    )
    return novel(fresh, corpus, "fingerprint", ("group_no",), max_distance)


def admit_with_self_dedup(spark: SparkSession, tables_dir: str, max_distance: int = 7) -> DataFrame:
    """Arrivals novel against the corpus and against earlier admitted arrivals."""
    t = ChatTables(spark, tables_dir)
    corpus = corpus_from_tables(t).select("fingerprint")
    fresh = stored(newcomers_from_tables(t).select("arrival_id", "uid", "fingerprint"))
    return admit_self(fresh, corpus, "arrival_id", "fingerprint", max_distance)


def admission_matches(spark: SparkSession, tables_dir: str, max_distance: int = 7) -> DataFrame:
    """For each refused arrival, its closest corpus message (ties to the lowest line)."""
    t = ChatTables(spark, tables_dir)
    corpus = corpus_from_tables(t).select("line_id", "fingerprint")
    fresh = stored(newcomers_from_tables(t).select("arrival_id", "uid", "fingerprint"))
    matches = closest_matches(fresh, corpus, "line_id", "fingerprint", max_distance)
    return matches.select("arrival_id", "uid", "match_line_id", "distance")
