"""Structured Streaming jobs: ingestion into tables, store upserts and admission.

All three read their source table as a file stream and finish their micro-batches with
``foreachBatch``. Exactly-once results come from two pieces:

* the streaming checkpoint (offsets and state) decides which input a batch holds, so a
  batch that is run again after a restart sees the same rows; and
* every write a batch makes is keyed by its batch id (``batch-<id>`` folders, snapshot
  number ``id + 1``); a batch run again finds its committed output and leaves it, and an
  unfinished attempt is left in place while a new attempt folder is written, so running
  a batch twice leaves one copy and nothing is deleted.

Redelivered arrivals (identical records under the same arrival_id) are removed with a
stateful ``dropDuplicates`` on arrival_id whose state lives in the checkpoint. No
watermark is used: a redelivery may come arbitrarily late, and matches never expire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.corpus import WordChain, screened_newcomers
from ..plans.load_jobs import corpus_state
from ..session import (
    attempt_path,
    committed,
    committed_output,
    cut_lineage,
    numbered_children,
    read_table,
    release,
    stored,
    work_dir,
)
from ..sources import messages as msg
from ..sources.store import SnapshotStore, load_time_literal

STREAM_STORE_COLUMNS = ["uid", "raw", "version", "status", "updated_at", "last_order"]


#: Files are taken together up to this size. Each batch rewrites the store and has fixed costs,
#: so a backlog of many small files must not become as many batches.
BATCH_BYTES = 1 << 30


def _stream_of(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream a table that is one Parquet file or a folder of part files."""
    schema = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").schema
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .option("maxFileAge", "36500d")  # a file added later counts, however old it is
        # a pattern may match a file, a plain path must be a folder
        .parquet(f"{tables_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet")
    )


def _write_batch(df: DataFrame, root: str, batch_id: int) -> str:
    """Write a batch's rows once: a committed earlier attempt is kept as it is."""
    spark = df.sparkSession
    done = committed_output(spark, root, "batch", batch_id)
    if done is None:
        done = attempt_path(spark, root, "batch", batch_id)
        df.write.parquet(done)
    return done


def _read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All committed batch outputs under ``root``, one attempt per batch."""
    paths = {}
    for n, _, path in numbered_children(spark, root, "batch"):
        if n not in paths and committed(spark, path):
            paths[n] = path
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[paths[n] for n in sorted(paths)])


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def stream_scan_messages(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the export as a stream into a message table and a rejects table.

    Restarting with the same ``out_dir`` continues from the checkpoint; every line ends
    up exactly once in one of the two tables. Returns the message table.
    """
    out = out_dir or work_dir(spark, "stream-scan")
    lines = _stream_of(spark, tables_dir, "chat_export").select("line_id", "raw")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = msg.classify_messages(batch).persist()
        _write_batch(
            classified.where(F.col("reason").isNull()).select("line_id", *msg.MESSAGE_FIELDS, "raw"),
            f"{out}/messages", batch_id,
        )
        _write_batch(
            classified.where(F.col("reason").isNotNull()).select("line_id", "raw", "reason"),
            f"{out}/rejects", batch_id,
        )
        classified.unpersist()

    _run(lines.writeStream.foreachBatch(write_batch), f"{out}/_checkpoint")
    schema = "line_id bigint, uid string, body string, name string, group_no string, " \
             "group_desc string, group_name string, time string, raw string"
    return _read_batches(spark, f"{out}/messages", schema).select(
        "line_id", *msg.MESSAGE_FIELDS, "raw"
    )


def stream_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejects table written by ``stream_scan_messages`` into ``out_dir``."""
    return _read_batches(spark, f"{out_dir}/rejects", "line_id bigint, raw string, reason string")


def merge_batch(old: DataFrame, batch: DataFrame, load_time) -> DataFrame:
    """Fold one batch of records (uid, raw, order) into a streaming store snapshot.

    Per uid the record with the highest order wins, also across batches (an older record
    arriving late does not replace a newer one). Status is relative to the store the
    stream started from: created for new uids, updated for stored uids with records.
    """
    best = batch.groupBy("uid").agg(F.max(F.struct("order", "raw")).alias("b")).select(
        "uid", F.col("b.order").alias("new_order"), F.col("b.raw").alias("new_raw")
    )
    o = old.select(
        "uid",
        F.col("raw").alias("old_raw"),
        F.col("version").alias("old_version"),
        F.col("status").alias("old_status"),
        F.col("updated_at").alias("old_updated_at"),
        F.col("last_order").alias("old_order"),
    )
    m = o.join(best, "uid", "full_outer")
    is_new = F.col("old_version").isNull()
    touched = F.col("new_order").isNotNull()
    wins = touched & (F.col("old_order").isNull() | (F.col("new_order") > F.col("old_order")))
    return m.select(
        "uid",
        F.when(wins, F.col("new_raw")).otherwise(F.col("old_raw")).alias("raw"),
        F.when(is_new, F.lit(1).cast("bigint"))
        .when(wins, F.col("old_version") + 1)
        .otherwise(F.col("old_version"))
        .alias("version"),
        F.when(is_new, F.lit("created"))
        .when(touched & (F.col("old_status") != "created"), F.lit("updated"))
        .otherwise(F.col("old_status"))
        .alias("status"),
        F.when(wins | is_new, load_time).otherwise(F.col("old_updated_at")).alias("updated_at"),
        F.when(wins, F.col("new_order")).otherwise(F.col("old_order")).alias("last_order"),
    )


def _stream_store(spark: SparkSession, base: DataFrame, root: str) -> SnapshotStore:
    start = base.select(
        "uid", "raw", "version",
        F.lit("kept").alias("status"), "updated_at",
        F.lit(None).cast("bigint").alias("last_order"),
    )
    return SnapshotStore(spark, root, base=start)


def _arrivals(spark, tables_dir):
    return _stream_of(spark, tables_dir, "chat_arrivals").dropDuplicates(["arrival_id"])


def _newcomers(batch: DataFrame, chain: WordChain) -> DataFrame:
    """Screened messages of a batch of ``_arrivals``, which holds every arrival_id once already."""
    records, _ = msg.split_messages(batch, ["arrival_id", "arrived_at"])
    return screened_newcomers(records, chain)


def stream_store_upsert(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep the store current from the arrival stream, upserting every parsed record.

    A new store snapshot is written after each micro-batch. Returns the final snapshot.
    """
    out = out_dir or work_dir(spark, "stream-store")
    store = _stream_store(spark, read_table(spark, tables_dir, "message_store"), f"{out}/store")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        records, rejects = msg.split_messages(batch, ["arrival_id"])
        _write_batch(rejects, f"{out}/rejects", batch_id)
        records = records.select("uid", "raw", F.col("arrival_id").alias("order"))
        old = store.before(batch_id + 1)
        store.commit_as(batch_id + 1, merge_batch(old, records, load_time_literal()),
                        STREAM_STORE_COLUMNS)

    _run(_arrivals(spark, tables_dir).writeStream.foreachBatch(write_batch), f"{out}/_checkpoint")
    return store.current().select("uid", "raw", "version", "status", "updated_at")


def stream_admission(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Admit arriving messages continuously when novel against the saved corpus.

    Each micro-batch parses and screens its arrivals, fingerprints them, admits those with
    no corpus fingerprint within the distance, appends them to the admitted table and
    upserts them into the store (per uid the highest admitted arrival_id wins, across
    batches). Rejected records go to a side table. Returns the admitted table.
    """
    out = out_dir or work_dir(spark, "stream-admission")
    root = state_dir or f"{out}/corpus-state"
    chain, index, _ = corpus_state(spark, tables_dir, root)
    store = _stream_store(spark, read_table(spark, tables_dir, "message_store"), f"{out}/store")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _, rejects = msg.split_messages(batch, ["arrival_id"])
        _write_batch(rejects, f"{out}/rejects", batch_id)
        # the search reads them twice
        fresh = stored(_newcomers(batch, chain).select("arrival_id", "uid", "raw", "fingerprint"), "newcomers")
        done = spark.read.parquet(_write_batch(index.novel(fresh), f"{out}/admitted", batch_id))
        release(fresh)
        old = store.before(batch_id + 1)
        records = done.select("uid", "raw", F.col("arrival_id").alias("order"))
        store.commit_as(batch_id + 1, merge_batch(old, records, load_time_literal()),
                        STREAM_STORE_COLUMNS)
        batch.unpersist()

    _run(_arrivals(spark, tables_dir).writeStream.foreachBatch(write_batch), f"{out}/_checkpoint")
    schema = "arrival_id bigint, uid string, raw string, fingerprint bigint"
    return _read_batches(spark, f"{out}/admitted", schema).select("arrival_id", "uid", "fingerprint")


def stream_spreading_texts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Watch the arrival stream for texts that more than one sender posts on the same day.

    Each micro-batch adds its screened messages to a table of postings; the report counts over
    all of them, so neither batch boundaries nor late records change it. Texts are the same if
    their fingerprints are, and the day is that of arrival.
    """
    out = out_dir or work_dir(spark, "stream-spreading")
    chain = WordChain(spark, read_table(spark, tables_dir, "lexicon"), read_table(spark, tables_dir, "stop_words"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        postings = _newcomers(batch, chain).select(
            F.to_date("arrived_at").alias("day"), "fingerprint", "arrival_id", "name", "group_no"
        )
        _write_batch(postings, f"{out}/postings", batch_id)

    _run(_arrivals(spark, tables_dir).writeStream.foreachBatch(write_batch), f"{out}/_checkpoint")
    schema = "day date, fingerprint bigint, arrival_id bigint, name string, group_no string"
    return _read_batches(spark, f"{out}/postings", schema).groupBy("day", "fingerprint").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("name").alias("senders"),
        F.countDistinct("group_no").alias("groups"),
        F.min("arrival_id").alias("first_arrival_id"),
    ).where("senders > 1")
