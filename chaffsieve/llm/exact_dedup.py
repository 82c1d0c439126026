"""Exact deduplication of a growing table with keyed streaming state.

A structured stream reads the table's files and keeps one state row per text digest: how
many rows carried it, and the identifier and place (file and row) of the copy that stays.
The state lives in RocksDB on the executors' disks with its changes in the checkpoint
folder, and never expires, so a later run with the same folder reads only new files. A
digest seen more than once is a hit; the full texts of all hits are compared before
anything is called a copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chaffsieve.llm.bitmap import maybe_in
from chaffsieve.session import stored, work_dir

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # no disk reserved ahead, which would outweigh the state where partitions are many
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _located(table: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return table.select("doc_id", text.alias("text"), digest(text).alias("digest"),
                        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def update_state(spark: SparkSession, table_path: str, state_dir: str,
                 digest: Callable[[Column], Column] = sha256, files_per_batch: int = 1000) -> DataFrame:
    """Stream the table's unread files into the state; return (digest, n, keeper).

    ``keeper`` is the struct (doc_id, file, row) with the largest id, ties by place.
    The table may be one Parquet file or a folder of them.
    """
    session = spark.newSession()
    for key, value in {**STATE_SETTINGS, "spark.sql.shuffle.partitions":
                       spark.conf.get("spark.sql.shuffle.partitions")}.items():
        session.conf.set(key, value)
    folder, name = table_path.rstrip("/").rsplit("/", 1)
    source = (session.readStream.schema(session.read.parquet(table_path).schema)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(f"{folder}/[{name[0]}]{name[1:]}"))  # a pattern may match a file or a folder
    state = (_located(source, digest).groupBy("digest")
             .agg(F.count("*").alias("n"), F.max(F.struct("doc_id", "file", "row")).alias("keeper")))
    (state.writeStream.format("noop").outputMode("update").option("checkpointLocation", state_dir)
     .trigger(availableNow=True).start().awaitTermination())
    return session.read.format("statestore").load(state_dir).select(
        F.col("key.digest").alias("digest"), F.col("value.count").alias("n"), F.col("value.max").alias("keeper"))


def exact_copies(spark: SparkSession, table_path: str, state_dir: str | None = None,
                 digest: Callable[[Column], Column] = sha256, files_per_batch: int = 1000) -> DataFrame:
    """One row per row of the table: doc_id, digest, keep_id, group_size, kept.

    Texts are equal when all their bytes are; a null text counts as empty. Of equal texts
    the row with the largest doc_id is kept (null ids come last); of rows that also share
    the id, the one stored last, so exactly one row of every group is kept. An empty table
    gives no rows. Only doc_id and text are read.
    """
    state_dir = state_dir or work_dir(spark, "exact-dedup-state")
    # read back by the caller's session, and small where few texts repeat
    groups = update_state(spark, table_path, state_dir, digest, files_per_batch).filter("n > 1")
    path = f"{work_dir(spark, 'exact-dedup-hits')}/table"
    groups.write.parquet(path)
    hits = spark.read.schema(groups.schema).parquet(path)
    rows = _located(spark.read.parquet(table_path), digest)

    # Texts without copies stay where they are, whatever the size of the table. Few pass the
    # filter by chance, and those differ from no other text. Each task sends a text once.
    repeated = maybe_in(rows.select("digest", "text", F.xxhash64("digest").alias("hash")), "hash", hits.select(F.xxhash64("digest").alias("hash")))
    clashes = stored(repeated.select("digest", "text").distinct().groupBy("digest").count().filter("count > 1").select("digest"),
                     "exact-dedup-clashes")

    same_text = Window.partitionBy("digest", "text")
    clashing = rows.join(clashes, "digest").select(
        "doc_id", "digest", "file", "row", F.count("*").over(same_text).alias("n"),
        F.max(F.struct("doc_id", "file", "row")).over(same_text).alias("keeper"))
    plain = (rows.drop("text").join(clashes, "digest", "left_anti").join(hits, "digest", "left")
             .select("doc_id", "digest", "file", "row", F.coalesce("n", F.lit(1)).alias("n"),
                     F.coalesce("keeper", F.struct("doc_id", "file", "row")).alias("keeper")))
    return plain.unionByName(clashing).select(
        "doc_id", "digest", F.col("keeper.doc_id").alias("keep_id"), F.col("n").alias("group_size"),
        ((F.col("file") == F.col("keeper.file")) & (F.col("row") == F.col("keeper.row"))).alias("kept"))


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every row of ``documents``: the copy that stays, the size of its group, its SHA-256."""
    return exact_copies(spark, f"{tables_dir}/documents.parquet").select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
