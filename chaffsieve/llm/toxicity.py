"""Toxicity scores from subword embeddings.

A passage of ``PASSAGE`` words is the average of the embeddings of its character n-grams,
and a linear softmax over that average says how likely it is toxic. Embeddings and softmax
are trained together. A misspelt or inflected insult shares most n-grams with the known
one, and so its vectors. A document is as toxic as its worst passage, because a few insults
would vanish in the average over a long text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from chaffsieve.llm.chargrams import GAP, folded_pieces, grams
from chaffsieve.session import ship_package

ORDERS = (3, 4, 5)
BITS = 18
DIMENSIONS = 8
PASSAGE = 10
TOXIC_SAMPLE, CLEAN_SAMPLE = 2_000, 2_500
LONGEST_SAMPLE = 10_000


@dataclass
class ToxicityModel:
    """``embeddings``: a row for each n-gram bucket; ``weights`` and ``bias``: the two-class softmax."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def bucket_logits(self) -> np.ndarray:
        """What each n-gram adds to the toxic logit: averaging and softmax are both linear."""
        return self.embeddings @ (self.weights[1] - self.weights[0])


def _passages(codes: np.ndarray) -> np.ndarray:
    """The passage that each position belongs to."""
    starts = np.zeros(len(codes), dtype=np.int64)
    starts[:-1] = (codes[:-1] == GAP) & (codes[1:] != GAP)
    return np.maximum(np.cumsum(starts) - 1, 0) // PASSAGE


def score_text(text: str | None, logits: np.ndarray, bias: float) -> float:
    """Probability that the worst passage of the whole text is toxic; a text without letters has one empty passage."""
    worst = None
    for codes in folded_pieces(text):
        passage = _passages(codes)
        total, count = np.zeros(passage[-1] + 1), np.zeros(passage[-1] + 1)
        for at, bucket in grams(codes, ORDERS, BITS):
            where = passage[at]
            total += np.bincount(where, logits[bucket], len(total))
            count += np.bincount(where, minlength=len(total))
        highest = float((total / np.maximum(count, 1)).max())
        worst = highest if worst is None else max(worst, highest)
    return float(1 / (1 + np.exp(-np.clip((worst or 0.0) + bias, -40, 40))))


def _features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets ordered by passage, where each passage starts, and the text it is from."""
    buckets, lengths, owners = [], [], []
    for i, text in enumerate(texts):
        for codes in folded_pieces(text):
            passage = _passages(codes)
            found = list(grams(codes, ORDERS, BITS))
            if not any(len(at) for at, _ in found):
                continue
            where = np.concatenate([passage[at] for at, _ in found])
            order = np.argsort(where, kind="stable")
            buckets.append(np.concatenate([b for _, b in found]).astype(np.int32)[order])
            counts = np.bincount(where)
            lengths.append(counts[counts > 0])
            owners.append(np.full(len(lengths[-1]), i))
    sizes = np.concatenate(lengths)
    return np.concatenate(buckets), np.concatenate([[0], np.cumsum(sizes)]), np.concatenate(owners)


def fit_toxicity(texts: list[str], toxic: list[bool], epochs: int = 8, warm_up: int = 3,
                 batch: int = 512, rate: float = 0.2, seed: int = 7) -> ToxicityModel:
    """Train on labelled texts with adaptive gradient steps; both labels weigh the same.

    The ``warm_up`` epochs take every passage of a toxic text as toxic. After them only the
    passage that the model finds worst in each toxic text counts, and of the clean texts the
    worst passages weigh twice as much as all passages together.
    Texts without letters are skipped. Without both labels the model answers 0.5 throughout.
    """
    rng = np.random.default_rng(seed)
    model = ToxicityModel(rng.uniform(-1, 1, (1 << BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS,
                          np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32))
    order = [i for i in rng.permutation(len(texts)) if any((c != GAP).any() for c in folded_pieces(texts[i]))]
    label = np.array([bool(toxic[i]) for i in order], dtype=bool)
    if label.all() or not label.any():
        return model
    buckets, starts, owner = _features([texts[i] for i in order])
    target, lengths = label[owner], np.diff(starts)
    seen_e = np.full(1 << BITS, 1e-3, np.float32)
    seen_w = np.full((2, DIMENSIONS), 1e-6, np.float32)
    for epoch in range(epochs):
        logits_of = model.bucket_logits()
        toxic_part, clean_part = target.astype(float), (~target).astype(float)
        if epoch >= warm_up:
            means = np.add.reduceat(logits_of[buckets], starts[:-1]) / lengths
            ranked = np.lexsort((-means, owner))
            worst = np.zeros(len(owner), dtype=bool)
            worst[ranked[np.flatnonzero(np.diff(owner[ranked], prepend=-1))]] = True
            toxic_part *= worst
            clean_part = clean_part / clean_part.sum() + 2 * clean_part * worst / (clean_part * worst).sum()
        weight = (toxic_part / toxic_part.sum() + clean_part / clean_part.sum()) * len(owner) / 2
        for first in rng.permutation(np.arange(0, len(owner), batch)):
            last = min(first + batch, len(owner))
            own = buckets[starts[first]:starts[last]]
            size = lengths[first:last]
            mean = np.add.reduceat(model.embeddings[own], starts[first:last] - starts[first]) / size[:, None]
            logits = mean @ model.weights.T + model.bias
            chance = 1 / (1 + np.exp(-np.clip(logits[:, 1] - logits[:, 0], -40, 40)))
            error = (weight[first:last] * (chance - target[first:last])).astype(np.float32)
            slope = np.outer([-1, 1], error @ mean) / len(size)
            push = np.bincount(own, np.repeat(error / size, size), 1 << BITS).astype(np.float32)
            hit = np.flatnonzero(push)
            seen_e[hit] += push[hit] ** 2
            step = rate * push[hit] / np.sqrt(seen_e[hit])
            model.embeddings[hit] -= np.outer(step, model.weights[1] - model.weights[0])
            seen_w += slope ** 2
            model.weights -= (rate * slope / np.sqrt(seen_w)).astype(np.float32)
            model.bias -= np.array([-1, 1], np.float32) * rate * error.mean()
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, toxic_texts: int = TOXIC_SAMPLE,
                    clean_texts: int = CLEAN_SAMPLE, longest: int = LONGEST_SAMPLE) -> DataFrame:
    """(text, toxic) of at most so many toxic and clean documents, chosen by a hash of their ids.

    Texts over ``longest`` characters are left out of the sample, which bounds its size.
    ``docs`` has doc_id and text, ``labels`` doc_id and toxic.
    """
    known = labels.filter("doc_id is not null and toxic is not null").select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    chosen = [known.filter(side).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
              for side, n in ((F.col("toxic"), toxic_texts), (~F.col("toxic"), clean_texts))]
    return (docs.filter(F.char_length("text").between(1, longest)).select("doc_id", "text")
            .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("text", "toxic"))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score between 0 and 1 of each whole text; null and empty texts get the score of an empty passage."""
    logits, bias = model.bucket_logits(), float(model.bias[1] - model.bias[0])

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([score_text(t, logits, bias) for t in texts], dtype="float64")

    return score(text)


def scored_documents(spark, tables_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learnt from ``labels`` outside the held-out third."""
    ship_package(spark)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~held_out)
    sample = labelled_sample(docs, labels).toPandas()
    model = fit_toxicity(sample["text"].tolist(), sample["toxic"].tolist())
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score")).select(
        "*", (F.col("score") >= 0.7).cast("int").alias("predicted"))
