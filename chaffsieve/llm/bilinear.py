"""A log-bilinear language model over word classes, trained with noise-contrastive estimation.

Every word belongs to a class: the most frequent words are classes of their own, all others
share ``POOLS`` classes by their last letters. The network predicts the next class from the
two before it. As there are few classes, the corpus reaches it as exact counts of class
triples over all training text. Within a class, words follow their smoothed counts, with
one share for words never seen, so the probabilities of all tokens sum to one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaffsieve.session import ship_package, stored

CLASSES, POOLS = 128, 31
END = b""
#: Words with at least this share of all tokens are shipped to the tasks, so at most its inverse many.
FREQUENT = 1 / 2_000_000
DIMENSIONS = 16


def tokens(text: str | None) -> list[bytes]:
    """Words between white space with A-Z in lower case, then the end token."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def pool_of(word: bytes) -> int:
    """The shared class of a word, by its last two bytes."""
    return CLASSES - POOLS + crc32(word[-2:]) % POOLS


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[str | None]:
    for batch in batches:
        for value in batch.column(0):
            yield value.as_py()


def word_counts(texts: DataFrame, held_words: int = 500_000) -> DataFrame:
    """(word, n) over all rows of the single-column table ``texts``; a task holds about ``held_words`` words."""
    def flushed(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                          ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for text in _texts(batches):
            counts.update(tokens(text))
            if len(counts) > held_words:
                yield flushed(counts)
                counts.clear()
        yield flushed(counts)

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Classes and counts of the frequent words, and what the counts of all words add up to."""

    index: dict[bytes, int]
    classes: np.ndarray
    counts: np.ndarray
    n_tokens: int
    n_distinct: int
    pool_sizes: np.ndarray

    def classes_of(self, words: list[bytes], at: np.ndarray) -> np.ndarray:
        """Classes of ``words``, whose places in the vocabulary are ``at`` (-1: not in it)."""
        found = self.classes[at]
        for i in np.flatnonzero(at < 0):
            found[i] = pool_of(words[i])
        return found

    def places(self, words: list[bytes]) -> np.ndarray:
        get = self.index.get
        return np.fromiter((get(w, -1) for w in words), dtype=np.int64, count=len(words))


def vocabulary(counts: DataFrame, frequent: float = FREQUENT) -> Vocabulary:
    """Read the sums and the frequent words from a stored table of (word, n)."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    common = sorted(counts.filter(F.col("n") >= total["n"] * frequent).collect(), key=lambda r: (-r["n"], r["word"]))
    words = [END, *(bytes(r["word"]) for r in common if r["word"])]
    own = CLASSES - POOLS
    pool = (F.crc32(F.substring("word", -2, 2)) % POOLS).cast("int")
    alone = F.col("word").isin([bytearray(w) for w in words[:own]])
    sizes = np.ones(CLASSES)  # the share of unseen words
    for r in counts.filter(~alone).groupBy(pool.alias("pool")).agg(F.sum(F.col("n") + 1).alias("size")).collect():
        sizes[own + r["pool"]] += r["size"]
    of_word = {bytes(r["word"]): r["n"] for r in common}
    return Vocabulary({w: i for i, w in enumerate(words)},
                      np.array([i if i < own else pool_of(w) for i, w in enumerate(words)] + [0]),
                      np.array([of_word.get(w, 0) for w in words] + [0]), total["n"], total["words"], sizes)


def _triples(classes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Numbers of the class triples that end at each token; texts begin after two end tokens."""
    one, two = np.roll(classes, 1), np.roll(classes, 2)
    first = np.roll(ends, 1)
    first[:1] = True
    second = np.roll(first, 1)
    second[:1] = False
    one[first] = 0
    two[first | second] = 0
    return (two * CLASSES + one) * CLASSES + classes


def triple_counts(texts: DataFrame, words: Vocabulary) -> np.ndarray:
    """How often each class triple occurs in all rows of ``texts``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES ** 3, dtype=np.int64)
        for text in _texts(batches):
            own = tokens(text)
            ends = np.zeros(len(own), dtype=bool)
            ends[-1] = True
            np.add.at(total, _triples(words.classes_of(own, words.places(own)), ends), 1)
        seen = np.flatnonzero(total)
        for start in range(0, len(seen), 100_000):
            part = seen[start:start + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(total[part])], ["triple", "n"])

    rows = (texts.mapInArrow(count, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n"))
            .toPandas())
    total = np.zeros(CLASSES ** 3)
    total[rows["triple"].to_numpy(np.int64)] = rows["n"].to_numpy(float)
    return total


@dataclass
class BilinearModel:
    """Class embeddings for both context places, for the predicted class, and its bias."""

    two_before: np.ndarray
    one_before: np.ndarray
    target: np.ndarray
    bias: np.ndarray

    def log_table(self) -> np.ndarray:
        """log10 probability of every class triple, normalised over the predicted class."""
        context = (self.two_before[:, None] + self.one_before[None, :]).reshape(CLASSES ** 2, -1)
        scores = context @ self.target.T + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        return ((scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.log(10)).ravel()


def fit_bilinear(triples: np.ndarray, steps: int = 300, noise: int = 16, rate: float = 0.5,
                 seed: int = 11) -> BilinearModel:
    """Noise-contrastive training on the counts of all class triples.

    Each occurrence is told from ``noise`` others that follow the plain frequency of the classes,
    with which the biases start. Every step takes all triples by their counts, and the noise by
    its expectation, so nothing is drawn at random but the embeddings' first values. Without
    examples every class is equally likely.
    """
    rng = np.random.default_rng(seed)
    counts = triples.reshape(-1, CLASSES)
    plain = counts.sum(axis=0) + 1.0
    plain /= plain.sum()
    parts = [rng.normal(0, 0.1, (CLASSES, DIMENSIONS)) for _ in range(3)]
    bias = np.log(plain)
    seen = np.flatnonzero(counts.any(axis=1))
    if not len(seen):
        return BilinearModel(*parts, bias)
    two, one = seen // CLASSES, seen % CLASSES
    real = (counts[seen] / counts.sum()).astype(np.float32)
    fake = (noise * real.sum(axis=1, keepdims=True) * plain).astype(np.float32)
    both = real + fake
    in_two, in_one = (np.equal.outer(np.arange(CLASSES), c).astype(np.float32) for c in (two, one))
    squares = [np.full((CLASSES, DIMENSIONS), 1e-4) for _ in range(3)] + [np.full(CLASSES, 1e-4)]
    expected = np.log(noise * plain)
    for step in range(steps):
        context = (parts[0][two] + parts[1][one]).astype(np.float32)
        logits = context @ parts[2].T.astype(np.float32) + (bias - expected).astype(np.float32)
        error = both / (1 + np.exp(-logits.clip(-40, 40))) - real
        pull = error @ parts[2].astype(np.float32)
        slopes = [in_two @ pull, in_one @ pull, error.T @ context, error.sum(axis=0)]
        pace = rate * (1 - step / steps)
        for values, slope, square in zip([*parts, bias], slopes, squares, strict=True):
            square += slope.astype(float) ** 2
            values -= pace * slope / np.sqrt(square)
    return BilinearModel(*parts, bias)


def score_texts(docs: DataFrame, counts: DataFrame, words: Vocabulary, model: BilinearModel) -> DataFrame:
    """``docs`` with n_tokens, n_known, train_tokens, base_score and score of the whole ``text``.

    ``score`` is the model's log10 probability of the text, ``base_score`` that of smoothed
    word counts alone. Null texts count as empty: one end token. The frequent words are
    looked up inside the tasks; the rest meet their counts in a join. Columns of ``docs``
    with these names are replaced.
    """
    smoothing = np.log10(words.n_tokens + words.n_distinct + 1)
    within = np.where(np.arange(CLASSES) < CLASSES - POOLS, 0.0, np.log10(words.pool_sizes))
    in_pool = words.classes >= CLASSES - POOLS
    log_counts = np.log10(words.counts + 1.0)

    @F.pandas_udf("n_tokens long, n_known long, base double, score double, rare array<binary>")
    def measure(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = model.log_table()
        for texts in parts:
            rows = []
            for text in texts:
                own = tokens(text)
                at = words.places(own)
                classes = words.classes_of(own, at)
                ends = np.zeros(len(own), dtype=bool)
                ends[-1] = True
                known = log_counts[at]
                rows.append((len(own), int((words.counts[at] > 0).sum()), float(known.sum() - smoothing * len(own)),
                             float(table[_triples(classes, ends)].sum() + known[in_pool[at]].sum() - within[classes].sum()),
                             [own[i] for i in np.flatnonzero(at < 0)]))
            yield pd.DataFrame(rows, columns=["n_tokens", "n_known", "base", "score", "rare"])

    made = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [c for c in docs.columns if c not in made]
    measured = stored(docs.select(F.struct(*kept).alias("doc"), F.monotonically_increasing_id().alias("row"),
                                  measure(F.col("text")).alias("m")), "bilinear-scores")
    rare = (measured.select("row", F.explode("m.rare").alias("word")).join(counts, "word")
            .groupBy(F.col("row").alias("rare row"))
            .agg(F.count("*").alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("add")))
    add = F.coalesce("add", F.lit(0.0))
    return (measured.select("doc", "row", "m.n_tokens", "m.n_known", "m.base", "m.score")
            .join(rare, F.col("row") == F.col("rare row"), "left")
            .select("doc.*", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
                    F.lit(words.n_tokens).cast("long").alias("train_tokens"),
                    (F.col("base") + add).alias("base_score"), (F.col("score") + add).alias("score")))


def fit_and_score(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Learn from the rows where ``learn_from`` holds and score all rows; see ``score_texts``."""
    ship_package(docs.sparkSession)
    texts = docs.filter(learn_from).select("text")
    counts = stored(word_counts(texts), "word-counts")
    words = vocabulary(counts)
    return score_texts(docs, counts, words, fit_bilinear(triple_counts(texts, words)))


def probable_documents(spark, tables_dir: str) -> DataFrame:
    """log10 probability of every row of ``documents``, learnt outside the held-out seventh."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return fit_and_score(docs.withColumn("held_out", held_out), ~F.col("held_out")).drop("text")
