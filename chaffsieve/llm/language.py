"""Language identification in two steps: the family first, then the language within it.

A text is the relative frequency of its hashed character n-grams. One linear support
vector machine per pair of families votes for the family, then one per pair of its
languages separates these close relatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from chaffsieve.llm.chargrams import folded_pieces, grams
from chaffsieve.session import ship_package, with_column_once

ORDERS = (3, 4)
BITS = 13
SCALE = 30.0
PER_LANGUAGE = 400
LONGEST_SAMPLE = 20_000
UNDETERMINED = "und"
#: Families of ISO 639-1 codes. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no is af", "romance": "fr es it pt ro ca gl",
    "slavic": "ru uk pl cs sk bg sr hr sl", "uralic": "fi et hu", "baltic": "lt lv",
    "turkic": "tr az kk uz", "indic": "hi bn ur mr gu pa", "semitic": "ar he mt",
}


def family_of(language: str) -> str:
    return next((f for f, members in FAMILIES.items() if language in members.split()), language)


def frequencies(text: str | None) -> np.ndarray | None:
    """Scaled n-gram frequencies of the whole text; None if it has no letter."""
    counts = np.zeros(1 << BITS)
    for codes in folded_pieces(text):
        for _, bucket in grams(codes, ORDERS, BITS):
            counts += np.bincount(bucket, minlength=len(counts))
    total = counts.sum()
    return (counts * (SCALE / total)).astype(np.float32) if total else None


@dataclass
class Separator:
    """A linear decision between two names: positive for the first, negative for the second."""

    first: str
    second: str
    weights: np.ndarray
    bias: float

    def margin(self, x: np.ndarray) -> float:
        return float(x @ self.weights) + self.bias


def fit_separator(first: str, second: str, x: np.ndarray, is_first: np.ndarray,
                  steps: int = 150, regular: float = 1e-3) -> Separator:
    """Linear support vector machine with squared hinge loss; both sides weigh the same."""
    side = np.where(is_first, 1.0, -1.0).astype(np.float32)
    weight = np.where(is_first, 0.5 / is_first.sum(), 0.5 / (~is_first).sum()).astype(np.float32)
    reach = float((x * x).sum(axis=1).max()) + 1.0
    w, b = np.zeros(x.shape[1], np.float32), 0.0
    ahead_w, ahead_b, momentum = w, b, 1.0
    for _ in range(steps):  # accelerated gradient descent
        miss = weight * side * np.maximum(0, 1 - side * (x @ ahead_w + ahead_b))
        new_w = ahead_w + (2 * (x.T @ miss) - regular * ahead_w) / (2 * reach + regular)
        new_b = ahead_b + 2 * float(miss.sum()) / (2 * reach + regular)
        after = (1 + (1 + 4 * momentum ** 2) ** 0.5) / 2
        pull = (momentum - 1) / after
        ahead_w, ahead_b = new_w + pull * (new_w - w), new_b + pull * (new_b - b)
        w, b, momentum = new_w, new_b, after
    return Separator(first, second, w, b)


def _vote(names: list[str], separators: list[Separator], x: np.ndarray) -> tuple[str, float]:
    """The name with most votes, ties by summed margin; its least certain decision as a probability."""
    votes = {n: [0, 0.0] for n in names}
    worst = dict.fromkeys(names, np.inf)
    for s in separators:
        m = s.margin(x)
        for name, own in ((s.first, m), (s.second, -m)):
            votes[name][0] += own > 0
            votes[name][1] += own
            worst[name] = min(worst[name], own)
    best = max(sorted(names), key=lambda n: votes[n])
    return best, float(1 / (1 + np.exp(-np.clip(3 * worst[best], -40, 40))))


@dataclass
class LanguageModel:
    """``languages``: the known ones by family; separators between families and inside each."""

    languages: dict[str, list[str]]
    between: list[Separator]
    within: dict[str, list[Separator]]

    def predict(self, text: str | None) -> tuple[str, float]:
        x = frequencies(text)
        if x is None or not self.languages:
            return UNDETERMINED, 0.0
        family, sure = _vote(list(self.languages), self.between, x)
        language, surer = _vote(self.languages[family], self.within[family], x)
        return language, sure * surer


def fit_languages(texts: list[str], languages: list[str]) -> LanguageModel:
    """Train all separators on labelled texts; texts without letters are left out."""
    rows = [(frequencies(t), lang) for t, lang in zip(texts, languages, strict=True)]
    rows = [(x, lang) for x, lang in rows if x is not None]
    by_family: dict[str, list[str]] = {}
    for lang in sorted({lang for _, lang in rows}):
        by_family.setdefault(family_of(lang), []).append(lang)
    if not rows:
        return LanguageModel({}, [], {})
    x, own = np.stack([r[0] for r in rows]), np.array([r[1] for r in rows])
    families = np.array([family_of(lang) for lang in own])

    def pairs(names: list[str], of: np.ndarray) -> list[Separator]:
        return [fit_separator(a, b, x[(of == a) | (of == b)], of[(of == a) | (of == b)] == a)
                for a, b in combinations(names, 2)]

    return LanguageModel(by_family, pairs(list(by_family), families),
                         {f: pairs(members, own) for f, members in by_family.items()})


def language_sample(docs: DataFrame, per_language: int = PER_LANGUAGE, longest: int = LONGEST_SAMPLE) -> DataFrame:
    """(text, lang): about ``per_language`` documents of each language, chosen by a hash of their ids.

    Texts over ``longest`` characters and rows without id or lang are left out of the
    sample, which bounds its size. ``docs`` has doc_id, text and lang.
    """
    usable = docs.filter("doc_id is not null and lang is not null").filter(F.char_length("text").between(1, longest))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    wanted = [(F.col("lang") == lang) & (share < per_language / n) for lang, n in counts.items()]
    chosen = F.lit(False)
    for one in wanted:
        chosen = chosen | one
    return usable.filter(chosen).select("text", "lang")


def language(text: Column, model: LanguageModel) -> Column:
    """Struct (lang, score) for each whole text; ('und', 0) for null and for texts without letters."""
    @pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text has letters, with the predicted language where ``lang`` is null.

    A model that has learnt no language rejects no text with letters and leaves ``lang`` null.
    """
    @pandas_udf("string")
    def predict(texts: pd.Series) -> pd.Series:
        def name(text: str | None) -> str | None:
            if not model.languages:
                return None if frequencies(text) is None else UNDETERMINED
            found = model.predict(text)[0]
            return None if found == UNDETERMINED else found

        return pd.Series([name(t) for t in texts], dtype=object)

    found = with_column_once(docs.select(F.struct("*").alias("row"), "text"), "found", predict(F.col("text")))
    known = F.coalesce("row.lang", F.nullif("found", F.lit(UNDETERMINED)))
    return found.filter("found is not null").select(
        *[known.alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns])


def identified_documents(spark, tables_dir: str) -> DataFrame:
    """Language of every row of ``documents``, learnt outside the held-out quarter."""
    ship_package(spark)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    sample = language_sample(docs.filter(~held_out)).toPandas()
    model = fit_languages(sample["text"].tolist(), sample["lang"].tolist())
    return (docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))
