"""Preparing a training corpus from a table of documents.

The stages run in order; each reads what the one before kept, as a stored table. Documents
in no language go first, then near duplicates and documents with benchmark passages. The
rest is mixed to the target weights of its sources and cut into shards. Only the newest of
these tables is kept.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chaffsieve.llm import decontaminate, language, mixing, sharding, similar
from chaffsieve.session import release, ship_package, stored_alone


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and fill in missing languages, which are learnt from ``lang``."""
    ship_package(spark)
    sample = language.language_sample(docs).toPandas()
    return language.keep_identified(docs, language.fit_languages(sample["text"].tolist(), sample["lang"].tolist()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return similar.keep_one_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are passages of ``benchmark``."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source until its words come near its target."""
    return mixing.mix(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of each document and its place there."""
    return sharding.shard(docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_copies),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the sharded corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    before = None
    for name, stage in STAGES[:-1]:
        docs = stored_alone(partial(stage, spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
        if before is not None:
            release(before)
        before = docs
    return STAGES[-1][1](spark, docs, sf_dir)
