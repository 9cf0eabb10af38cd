"""Text quality learned from pairs of documents, one better than the other."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.shared import ship_package

# At most so many labelled documents are read to fit a model: the first by a hash of their id.
TRAINING_ROWS = 20_000
# Preference pairs drawn for each document of the rarer label.
PAIRS = 40
SIGNS = b"!$%&*#|\\/<>{}[]=_~^@+"


def text_features(text: str | None) -> list[float]:
    """What can be told of a text without knowing its language: how long it is,
    how it is written, and how often it repeats itself."""
    text = text or ""
    raw = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
    size = max(1, raw.sum())
    words, lines = text.lower().split(), text.split("\n")
    n = max(1, len(words))
    again = sum(a == b for a, b in zip(words, words[1:])) / n
    pairs = len(set(zip(words, words[1:]))) / n
    shares = [raw[65:91].sum(), raw[48:58].sum(), raw[list(SIGNS)].sum(), raw[33], raw[124], raw[[44, 46]].sum(), raw[10]]
    long_run = max((len(w) for w in words), default=0)
    return [np.log1p(len(words)), np.log1p(size / n), len(set(words)) / n, pairs, again, len(set(lines)) / len(lines),
            np.log1p(long_run), float(not words), *[np.sqrt(s / size) for s in shares], *[float(s > size / 50) for s in shares[:5]]]


def features(text: Column) -> Column:
    ship_package()

    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts])

    return of(text)


@dataclass
class QualityModel:
    """A weight for each feature; texts that score over `threshold` are good."""

    weights: np.ndarray
    threshold: float

    def score(self, text: Column) -> Column:
        """Between 0 and 1, 0.5 at the threshold."""
        shared = SparkSession.active().sparkContext.broadcast(self)
        ship_package()

        @F.pandas_udf("double")
        def of(texts: pd.Series) -> pd.Series:
            model = shared.value
            worth = np.array([text_features(t) for t in texts]).reshape(len(texts), -1) @ model.weights - model.threshold
            return pd.Series(1 / (1 + np.exp(-np.clip(worth, -500, 500))))

        return of(text)


def fit_pairs(better: np.ndarray, worse: np.ndarray) -> np.ndarray:
    """Bradley-Terry: weights under which each better text wins over the worse
    one, by logistic loss on the difference of their features."""
    x, ridge = better - worse, 1e-2
    w = np.zeros(x.shape[1])
    loss = lambda w: np.logaddexp(0, -x @ w).mean() + ridge * w @ w / 2
    for _ in range(100):
        p = 1 / (1 + np.exp(np.clip(x @ w, -500, 500)))
        gradient = -(x * p[:, None]).mean(0) + ridge * w
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) / len(x) + ridge * np.eye(len(w)), gradient)
        rate = 1.0
        while rate > 1e-6 and loss(w - rate * step) > loss(w):
            rate /= 2
        w = w - rate * step
        if np.abs(rate * step).max() < 1e-6:
            break
    return w


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn from labelled documents (labels: doc_id, quality 0 or 1).

    At most `rows` of them are used, so what is collected has a bound. Labels
    that are null, or contradict each other for one id, are left out. With only
    one label every text scores the same. The threshold is the quantile of the
    scores below which the labelled documents have their share of bad ones.
    """
    agreed = (labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
              .agg(F.min("quality").alias("quality"), F.max("quality").alias("other")).where("quality = other")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    known = docs.select("doc_id", "text").join(F.broadcast(agreed), "doc_id").orderBy("doc_id")
    known = known.select(features(F.col("text")).alias("x"), "quality").toPandas()
    good = known["quality"].to_numpy() == 1
    if good.all() or not good.any():
        return QualityModel(np.zeros(len(text_features(""))), -1.0 if good.any() else 1.0)
    x = np.stack(known["x"].to_numpy())
    spread = x.std(0) + 1e-9
    rng, n = np.random.default_rng(0), min(good.sum(), (~good).sum()) * PAIRS
    pick = lambda which: (x / spread)[rng.choice(np.flatnonzero(which), n)]
    weights = fit_pairs(pick(good), pick(~good)) / spread
    return QualityModel(weights, float(np.quantile(x @ weights, (~good).mean())))


def held_out(doc_id: Column) -> Column:
    """Documents kept for judging the model: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.5) for every document.

    The model learns only from documents that aren't held out. Null texts score
    as empty ones; null ids have no label; repeated rows get equal scores. Extra
    columns are ignored.
    """
    model = fit(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(docs["doc_id"]).alias("held_out"), model.score(docs["text"]).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
