"""Loads into the keyed store: bulk (first) load, incremental loads, lookups and scans.

Saved state of a bulk load: each load writes a new numbered version folder under a
state root (``state-000001``, ``state-000002``, ...), finished by a ``_state_done``
marker, and later loads read the newest finished version. Nothing is overwritten, so a
stopped load leaves the previous state current. A version holds:

    corpus/         line_id, uid, group_no, raw, words, fingerprint of every corpus message
    fingerprints/   line_id, uid, group_no, fingerprint of every corpus message
    rejects/        export lines that are not messages, with the reason
    lexicon/        the segmentation dictionary used
    stop_words/     the stop list used
    settings/       the text settings (clean mode, marker, minimum words, distance)
and the store snapshots live beside the versions in ``<state root>/store``. Arrivals that
are not messages are in ``<state root>/arrival_rejects-<snapshot number>``.

A load has a name, by default made of its kind, its folder of tables and a mark of the files
that it reads. Running a load again that has finished returns the snapshot it wrote and
changes nothing. When records have been added to the folder since, it is a new load, and it
takes only arrivals that no finished load from that folder has taken (their ids are in
``taken``), so each record is admitted once.

Later loads read the fingerprints and the word settings back instead of recomputing or
retraining anything, so their words and fingerprints agree with the corpus's.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.admission import novel
from ..operators.dedup import first_kept_neighbours, keep_first
from ..operators.fingerprint_index import FingerprintIndex, build_index, open_index
from ..functions.simhash import fingerprint
from ..operators.screening import screen_corpus
from ..session import (
    attempt_path,
    content_mark,
    next_number,
    numbered_children,
    path_exists,
    read_table,
    stored,
    work_dir,
)
from ..sources import messages as msg
from ..sources.store import SnapshotStore, latest_chosen, latest_per_key, store_get as get_docs, upsert
from .corpus import ChatTables, TextSettings, WordChain, corpus_of, export_messages, screened_newcomers


# What store_get returns, stated in SQL over the tables (DuckDB dialect).
STORE_GET_SQL = """
SELECT r.request_id, r.uid, s.uid IS NOT NULL AS found, s.raw, s.version
FROM id_requests r LEFT JOIN message_store s ON r.uid = s.uid
"""


def _save_settings(spark: SparkSession, path: str, settings: TextSettings) -> None:
    payload = json.dumps(settings.__dict__, ensure_ascii=False)
    spark.createDataFrame([(payload,)], "value string").coalesce(1).write.text(path)


def _load_settings(spark: SparkSession, path: str) -> TextSettings:
    row = spark.read.text(path).first()
    return TextSettings(**json.loads(row.value))


def save_word_chain(
    lexicon: DataFrame, stop_words: DataFrame, state_dir: str, settings: TextSettings = TextSettings()
) -> WordChain:
    """Save the dictionaries and text settings and return the word chain that uses them."""
    spark = lexicon.sparkSession
    lexicon.select("word", "freq", "tag").write.parquet(f"{state_dir}/lexicon")
    stop_words.select("word", "lang").write.parquet(f"{state_dir}/stop_words")
    _save_settings(spark, f"{state_dir}/settings", settings)
    return load_word_chain(spark, state_dir)


def save_corpus_state(
    spark: SparkSession,
    export: DataFrame,
    lexicon: DataFrame,
    stop_words: DataFrame,
    state_dir: str,
    settings: TextSettings = TextSettings(),
) -> tuple[DataFrame, DataFrame]:
    """Parse, screen and fingerprint the export; save fingerprints and word settings.

    Returns (corpus with fingerprints as saved, rejects).
    """
    chain = save_word_chain(lexicon, stop_words, state_dir, settings)
    messages, rejects = export_messages(export)
    corpus = corpus_of(messages, chain).select(
        "line_id", "uid", "group_no", "raw", "words", "fingerprint"
    )
    corpus.write.parquet(f"{state_dir}/corpus")
    saved = spark.read.parquet(f"{state_dir}/corpus")
    saved.select("line_id", "uid", "group_no", "fingerprint").write.parquet(
        f"{state_dir}/fingerprints"
    )
    rejects.write.parquet(f"{state_dir}/rejects")
    return saved, spark.read.parquet(f"{state_dir}/rejects")


def load_word_chain(spark: SparkSession, state_dir: str) -> WordChain:
    """The word chain a bulk load used, from its saved dictionaries and settings."""
    return WordChain(
        spark,
        spark.read.parquet(f"{state_dir}/lexicon"),
        spark.read.parquet(f"{state_dir}/stop_words"),
        _load_settings(spark, f"{state_dir}/settings"),
    )


STATE_PREFIX = "state"
_DONE = "_state_done"


def new_state_dir(spark: SparkSession, state_root: str) -> str:
    """A fresh, numbered version folder under ``state_root``."""
    return attempt_path(spark, state_root, STATE_PREFIX, next_number(spark, state_root, STATE_PREFIX))


def finish_state(spark: SparkSession, state_dir: str) -> None:
    """Mark a state version complete; readers only take finished versions."""
    spark.createDataFrame([("done",)], "value string").coalesce(1).write.text(
        f"{state_dir}/{_DONE}"
    )


def latest_state(spark: SparkSession, state_root: str, needs: str | None = None) -> str | None:
    """The newest finished state version under ``state_root`` (holding ``needs``, if given)."""
    for _, _, path in reversed(numbered_children(spark, state_root, STATE_PREFIX)):
        if path_exists(spark, f"{path}/{_DONE}/_SUCCESS") and (
            needs is None or path_exists(spark, f"{path}/{needs}")
        ):
            return path
    return None


def load_name(spark: SparkSession, kind: str, tables_dir: str, table: str) -> str:
    """The name of loading ``table`` with the files it has now."""
    return f"{kind} {tables_dir} {content_mark(read_table(spark, tables_dir, table))}"


def fresh_arrivals(t: ChatTables, chain: WordChain, root: str, store: SnapshotStore, number: int) -> DataFrame:
    """Screened arrivals not loaded before (arrival_id, uid, raw, words, fingerprint), segmented once.

    Arrivals that finished loads have taken from the same folder are left out; the ids of the
    others are noted for load ``number``. Arrivals that are not messages are written to
    ``arrival_rejects-<number>`` under ``root``.
    """
    arrivals, taken = t.table("chat_arrivals"), f"{root}/taken"
    if path_exists(t.spark, taken):
        done = t.spark.read.parquet(taken).where(
            (F.col("folder") == t.tables_dir) & F.col("load").isin(store.committed_numbers()))
        arrivals = arrivals.join(done.select("arrival_id"), "arrival_id", "left_anti").select(arrivals.columns)
    arrivals.select(
        F.lit(t.tables_dir).alias("folder"), F.lit(number).cast("bigint").alias("load"), "arrival_id"
    ).distinct().write.mode("append").parquet(taken)
    records, rejects = msg.scan_chat_messages(arrivals)
    rejects.select("arrival_id", "raw", "reason").write.parquet(attempt_path(t.spark, root, "arrival_rejects", number))
    return stored(screened_newcomers(records, chain).select(
        "arrival_id", "uid", "raw", "words", "fingerprint"))


def corpus_state(spark: SparkSession, tables_dir: str, root: str) -> tuple[WordChain, FingerprintIndex, str]:
    """Word chain, comparison set and folder of the newest finished state under ``root``.

    Without a state the corpus of ``chat_export`` becomes one. The comparison set is built once,
    by the first load that needs it.
    """
    version = latest_state(spark, root)
    if version is None:
        version = new_state_dir(spark, root)
        t = ChatTables(spark, tables_dir)
        save_corpus_state(spark, t.table("chat_export"), t.table("lexicon"), t.table("stop_words"), version)
        finish_state(spark, version)
    chain = load_word_chain(spark, version)
    index = open_index(spark, version) or build_index(
        spark.read.parquet(f"{version}/fingerprints"), version, chain.settings.max_distance)
    return chain, index, version


def bulk_load_global(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None,
    settings: TextSettings = TextSettings(), load_id: str | None = None,
) -> DataFrame:
    """First load: parse, screen, fingerprint, keep-first over the whole corpus, upsert.

    Survivors are upserted into the store that starts as ``message_store``; per uid the
    surviving line with the highest line_id wins and its raw is stored unchanged. Returns
    the new snapshot as written; a finished load is not repeated.
    """
    t = ChatTables(spark, tables_dir)
    root = state_dir or work_dir(spark, "bulk-load")
    load_id = load_id or load_name(spark, "bulk", tables_dir, "chat_export")
    store = SnapshotStore(spark, f"{root}/store", base=t.table("message_store"))
    if (done := store.finished_load(load_id)) is not None:
        return done
    number = store.begin_load(load_id)
    version = new_state_dir(spark, root)
    corpus, _ = save_corpus_state(
        spark, t.table("chat_export"), t.table("lexicon"), t.table("stop_words"), version, settings
    )
    finish_state(spark, version)
    kept = keep_first(corpus.select("line_id", "uid", "fingerprint"), "line_id", max_distance=settings.max_distance)
    winners = latest_chosen(kept, corpus.select("uid", "line_id", "raw"), "uid", "line_id", "raw")
    return store.commit_as(number, upsert(store.before(number), winners))


def incremental_load_global(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, load_id: str | None = None
) -> DataFrame:
    """Later load: admit arrivals novel against the saved corpus fingerprints, upsert them.

    ``state_dir`` is the state root of a bulk load; its newest finished version is used.
    Without one the corpus state is first built from ``chat_export``; the old
    store snapshot is the store's current one, or ``message_store``. Admitted records do
    not join the comparison set. Per uid the highest admitted arrival_id wins. A finished
    load is not repeated.
    """
    return _incremental_load(spark, tables_dir, state_dir, load_id, grows=False)


def incremental_load_growing(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, load_id: str | None = None
) -> DataFrame:
    """Later load whose admitted messages join the comparison set.

    As ``incremental_load_global``, but arrivals are taken in arrival_id order and each admitted
    one counts for the rest of this load and for all later growing loads on the same state. So
    of several copies of a new text only the first is admitted, now or later.
    """
    return _incremental_load(spark, tables_dir, state_dir, load_id, grows=True)


def _incremental_load(spark, tables_dir, state_dir, load_id, grows: bool) -> DataFrame:
    t = ChatTables(spark, tables_dir)
    root = state_dir or work_dir(spark, "corpus-state")
    load_id = load_id or load_name(spark, "growing arrivals" if grows else "arrivals", tables_dir, "chat_arrivals")
    store = SnapshotStore(spark, f"{root}/store", base=t.table("message_store"))
    if (done := store.finished_load(load_id)) is not None:
        return done
    number = store.begin_load(load_id)
    chain, index, _ = corpus_state(spark, tables_dir, root)
    arrivals = fresh_arrivals(t, chain, root, store, number)
    fresh = arrivals.select("arrival_id", "uid", "fingerprint")
    admitted = index.novel(fresh, store.committed_numbers() if grows else None)
    if grows:
        admitted = stored(admitted)
        admitted = stored(keep_first(admitted, "arrival_id", max_distance=chain.settings.max_distance))
        # the entries count once this load's snapshot is committed
        index.add(admitted, number)
    winners = latest_chosen(admitted, arrivals.select("uid", "arrival_id", "raw"), "uid", "arrival_id", "raw")
    return store.commit_as(number, upsert(store.before(number), winners))


def store_upsert(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Upsert every parsed arrival (unscreened) into the store; newest arrival_id wins."""
    t = ChatTables(spark, tables_dir)
    records, _ = msg.scan_chat_messages(t.table("chat_arrivals"))
    winners = latest_per_key(records, "uid", "arrival_id", "raw")
    store = SnapshotStore(
        spark, store_dir or f"{work_dir(spark, 'store')}/store", base=t.table("message_store")
    )
    return store.commit(upsert(store.current(), winners))


def store_get(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch stored documents for every id request, flagging ids that are not found."""
    t = ChatTables(spark, tables_dir)
    return get_docs(t.table("id_requests"), t.table("message_store"))


def stored_corpus(documents: DataFrame, chain: WordChain) -> DataFrame:
    """Stored documents (uid, raw) as a screened corpus of (uid, body, words)."""
    # the document id is the store key, so only the body decides here
    bodies = msg.classify_messages(documents.select(F.col("uid").alias("key"), "raw")).where(
        F.col("reason").isNull() | (F.col("reason") == "no_uid") & F.col("body").isNotNull()
    ).select(F.col("key").alias("uid"), "body")
    s = chain.settings
    return screen_corpus(chain.add_words(bodies, "body"), s.marker, s.min_words).select(
        "uid", "body", "words"
    )


def store_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store read back as a screened corpus of (uid, body, words)."""
    t = ChatTables(spark, tables_dir)
    return stored_corpus(t.table("message_store"), t.chain())


def load_bundles(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load history that was fetched in bundles: only texts that the store does not hold yet.

    Messages are taken by bundle and position. One is admitted unless a stored document or an
    earlier admitted message is within the distance of the text settings. The last admitted
    record of each uid is upserted as a JSON object of its fields. Returns the new snapshot.
    """
    t = ChatTables(spark, tables_dir)
    chain = t.chain()
    store = SnapshotStore(
        spark, store_dir or f"{work_dir(spark, 'store')}/store", base=t.table("message_store")
    )
    old, distance = store.current(), chain.settings.max_distance
    records = msg.unnest_json_arrays(t.table("chat_bundles")).where("uid != '' and body is not null")
    records = records.select(F.struct("bundle_id", "pos").alias("place"), "uid", "body", msg.message_json().alias("raw"))
    fresh = stored(screened_newcomers(records, chain).select("place", "uid", "raw", "fingerprint"))
    stored_texts = stored_corpus(old, chain).select(fingerprint(F.col("words")).alias("fingerprint"))
    admitted = stored(novel(fresh, stored_texts, max_distance=distance))
    admitted = keep_first(admitted, "place", max_distance=distance)
    return store.commit(upsert(old, latest_per_key(admitted, "uid", "place", "raw")))


def compact_store(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Remove stored messages that are near-copies of another stored one, whichever loads let them in.

    Documents are taken in uid order, and one is removed if a kept one is within the distance of
    the text settings. Documents that ``store_scan`` leaves out stay. The rest is written as a new
    snapshot of the store at ``store_dir``, which starts as ``message_store``. Returns for every
    document of the old snapshot whether it was kept or removed, and for a removed one the
    first kept document that it copies.
    """
    t = ChatTables(spark, tables_dir)
    chain = t.chain()
    store = SnapshotStore(
        spark, store_dir or f"{work_dir(spark, 'store')}/store", base=t.table("message_store")
    )
    old, distance = store.current(), chain.settings.max_distance
    compared = stored(stored_corpus(old, chain).select("uid", fingerprint(F.col("words")).alias("fingerprint")))
    kept = stored(keep_first(compared, "uid", max_distance=distance))
    owners = first_kept_neighbours(compared, kept, "uid", max_distance=distance)
    removed = stored(compared.join(owners, "fingerprint").where("uid != owner").select("uid", F.col("owner").alias("duplicate_of")))
    store.commit(old.join(removed, "uid", "left_anti").withColumn("status", F.lit("kept")))
    return old.select("uid").join(removed, "uid", "left").select(
        "uid", F.when(F.col("duplicate_of").isNull(), "kept").otherwise("removed").alias("status"), "duplicate_of"
    )


def lookup_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first raw export line (lowest line_id) of every requested message id."""
    t = ChatTables(spark, tables_dir)
    messages, _ = export_messages(t.table("chat_export"))
    wanted = t.table("id_requests").where(F.col("uid").isNotNull()).select("uid").distinct()
    hits = messages.select("uid", "line_id", "raw").join(wanted, "uid", "left_semi")
    first = hits.groupBy("uid").agg(F.min(F.struct("line_id", "raw")).alias("first"))
    return first.select("uid", F.col("first.line_id").alias("line_id"), F.col("first.raw").alias("raw"))
