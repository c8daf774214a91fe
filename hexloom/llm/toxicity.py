"""Toxicity scores for documents, learned from labelled ones.

Texts are restored first (``deobfuscate``).  Telling words, whole or only their
beginnings, are chosen by greedy cover of the toxic documents.  Each has a
probability of making a document toxic, and a document is clean only if none of
its words makes it toxic.  One insult in a long text thus counts like one in a
short text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexloom.llm.deobfuscate import decoder, letter_costs, letter_counts, restored_words
from hexloom.llm.text import hashed_sample
from hexloom.session import checkpointed, ship_package

FIT_ROWS = 8_000
"""Labelled documents that the classifier is fitted on, at most; texts are decoded and scored without limit."""

CANDIDATES = 2_000
"""Word beginnings that boosting chooses from: those that tell most."""

LENGTHS = (3, 4, 5, 6, 7)
"""Letters of a word's beginning that may tell; a whole word ends with a blank."""

COVER = 3
"""Telling words sought for each toxic document, so that new documents with only some of them are found."""

LEAST_SHARE = 0.004
"""A telling word is new to at least this share of the toxic documents, and to three of them."""

TOXIC_FROM = 0.3


def word_starts(words: Iterable[str]) -> set[str]:
    """All beginnings of the words, and the words themselves with a blank behind."""
    words = list(words)
    return {w[:n] for w in words for n in LENGTHS if len(w) >= n} | {w + " " for w in words}


@dataclass(frozen=True)
class Model:
    """Letter costs for decoding, the rate among documents without telling words, and each word's probability."""

    costs: np.ndarray
    base: float
    words: dict[str, float]

    def scorer(self) -> Callable[[str], Column]:
        """A UDF that gives every text its probability of being toxic."""
        costs, base, telling = self.costs, self.base, self.words
        heads = {w[:2] for w in telling}
        ship_package()

        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            decode = decoder(costs)

            def clean(text: str) -> float:
                starts = word_starts(w for w in restored_words(text, decode) if w[:2] in heads)
                return math.prod(1 - telling[s] for s in starts if s in telling)

            return pd.Series([1 - (1 - base) * (clean(t) if t else 1.0) for t in texts], dtype=float)

        return score


def cover(holds: np.ndarray, toxic: np.ndarray, times: int = COVER) -> tuple[float, dict[int, float]]:
    """Columns of the 0/1 matrix ``holds`` that tell toxic rows from clean ones, with their probabilities.

    Takes the column with the largest surplus of toxic rows not yet covered
    ``times`` times over clean rows, again and again while the surplus is
    worth it.  Also returns the toxic rate of the rows that hold none of them.
    """
    least = max(3.0, LEAST_SHARE * toxic.sum())
    clean = (~toxic).astype(np.float32) @ holds
    hits = toxic.astype(np.float32) @ holds
    covered, chosen = np.zeros(len(toxic), int), {}
    while holds.shape[1]:
        surplus = (toxic & (covered < times)).astype(np.float32) @ holds - clean
        surplus[list(chosen)] = 0
        best = int(np.argmax(surplus))
        if surplus[best] < least:
            break
        chosen[best] = float((hits[best] + 0.5) / (hits[best] + clean[best] + 1))
        covered += holds[:, best] > 0
    rest = covered == 0
    return float(((toxic & rest).sum() + 0.5) / (rest.sum() + 1)), chosen


def fit(docs: DataFrame, labels: DataFrame, seed: int = 0, rows: int = FIT_ROWS) -> Model:
    """Learns from ``labels (doc_id, toxic)``; letters are counted over all ``docs``.

    Null labels are ignored.  Without any toxic or any clean label the score is
    the base rate for every text.
    """
    costs = letter_costs(letter_counts(docs))

    ship_package()

    @F.pandas_udf("array<string>")
    def starts(texts: pd.Series) -> pd.Series:
        decode = decoder(costs)
        return pd.Series([sorted(word_starts(restored_words(t or "", decode))) for t in texts])

    known = labels.where("toxic IS NOT NULL").select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    chosen = hashed_sample(known, "doc_id", rows, seed)
    sample = checkpointed(docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "toxic", starts("text").alias("starts")))
    toxic, every = sample.where("toxic").count(), sample.count()
    share = F.col("toxic") / toxic - F.col("clean") / max(every - toxic, 1)
    telling = (
        sample.select("toxic", F.explode("starts").alias("start"))
        .groupBy("start")
        .agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean"))
        .where((F.col("toxic") >= max(3, LEAST_SHARE * toxic)) & (F.col("toxic") > F.col("clean")))
        .orderBy(share.desc(), "start")
        .limit(CANDIDATES)
        .select("start")
    ) if toxic else None
    words = [r[0] for r in telling.collect()] if toxic else []
    found = sample.select("toxic", F.array_intersect("starts", F.lit(words).cast("array<string>")).alias("starts")).collect()
    place = {w: i for i, w in enumerate(words)}
    holds = np.zeros((len(found), len(words)), np.float32)
    for row, (_, has) in enumerate(found):
        holds[row, [place[w] for w in has]] = 1
    base, chosen = cover(holds, np.array([r[0] for r in found], bool))
    return Model(costs, base, {words[i]: p for i, p in chosen.items()})


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1.  Null and empty texts get the base score."""
    return docs.withColumn("toxicity", model.scorer()("text"))


def drop_toxic(docs: DataFrame, model: Model, limit: float = TOXIC_FROM) -> DataFrame:
    """``docs`` whose score is under ``limit``, all columns kept."""
    return docs.where(model.scorer()("text") < limit)
