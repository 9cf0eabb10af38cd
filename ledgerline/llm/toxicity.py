"""Toxicity of whole texts, scored on what disguised words stand for."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.deobfuscation import LetterModel, letter_counts, units
from ledgerline.llm.shared import settle, ship_package
from ledgerline.llm.simhash import fingerprint, tile_links

# At most so many labelled documents are read to fit a model: the first by a hash of their id.
TRAINING_ROWS = 20_000
# Toxic documents that must share a feature before it can count as evidence.
LEAST_TOXIC = 3
# Differing fingerprint bits up to which two labelled texts count as copies of one.
COPY_BITS = 12
# Standard errors by which a feature's log odds are lowered.
CAUTION = 1.3
# Units of a text whose weights are added up.
TELLING = 3
# Units whose weight a Python worker keeps between texts.
KEPT_UNITS = 100_000


def features(word: str) -> list[str]:
    """A word and its beginnings, which its inflected forms share."""
    return ["=" + word, *(word[:n] for n in range(4, min(7, len(word))))]


@dataclass
class ToxicityModel:
    """What each feature says of a text, and how evidence turns into a score."""

    weights: dict[str, float]
    letters: LetterModel
    bias: float = -2.0
    slope: float = 0.5

    def evidence(self, text: str | None, known: dict[str, float]) -> float:
        """The weights of the three most telling units, added up. A long clean
        text thus isn't the sum of many weak signs, and one word that looks bad
        by chance counts less than several."""
        if len(known) > KEPT_UNITS:
            known.clear()
        most = [0.0] * TELLING
        for unit in units(text):
            weight = known.get(unit)
            if weight is None:
                weight = known[unit] = max((self.weights.get(f, 0.0) for word in self.letters.unit_words(unit)
                                            for f in features(word)), default=0.0)
            if weight > most[0]:
                most[0] = weight
                most.sort()
        return sum(most)

    def calibrate(self, evidence: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic regression of the labels on the evidence, by Newton's method."""
        x = np.stack([np.ones(len(evidence)), evidence], 1)
        w, ridge = np.array([self.bias, self.slope]), np.diag([1e-3, 1e-1])
        for _ in range(50):
            p = 1 / (1 + np.exp(-x @ w))
            w = w - np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (p - toxic) + ridge @ w)
            w = np.clip(w, [-12, 0], [-0.1, 12])
        self.bias, self.slope = map(float, w)


def evidence(text: Column, model: ToxicityModel) -> Column:
    """What `model` finds in each text; null texts count as empty."""
    shared = SparkSession.active().sparkContext.broadcast(model)
    known: dict[str, float] = {}

    @F.pandas_udf("double")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.evidence(t, known) for t in texts], dtype="float64")

    return found(text)


def _document_counts(rows: DataFrame, letters: LetterModel, only: frozenset[str] | None) -> dict[str, int]:
    """In how many texts each feature occurs: with `only` those, else all that enough texts share."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for frame in frames:
            for text in frame["text"]:
                found = {f for unit in units(text) for word in letters.unit_words(unit) for f in features(word)}
                seen.update(found if only is None else found & only)
        yield pd.DataFrame({"feature": list(seen), "n": list(seen.values())}).astype({"feature": "object", "n": "int64"})

    total = rows.select("text").mapInPandas(count, "feature string, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    return {r["feature"]: r["n"] for r in total.where(F.col("n") >= (1 if only else LEAST_TOXIC)).collect()}


def without_copies(rows: DataFrame) -> DataFrame:
    """`rows` of a bounded sample with one of each group of near copies, so
    that what a copied text happens to say doesn't pass for evidence."""
    rows = settle(rows.withColumn("fp", fingerprint(rows["text"])).dropDuplicates(["fp"]), "training")
    prints = np.array([r["fp"] for r in rows.select("fp").collect()], np.int64).view(np.uint64)
    later, first = tile_links(prints, prints, COPY_BITS)
    copies = np.unique(later[later != first]).view(np.int64)
    spark = rows.sparkSession
    return rows.join(F.broadcast(spark.createDataFrame([(int(c),) for c in copies], "fp long")), "fp", "left_anti")


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from labelled documents (labels: doc_id, toxic) and all texts.

    The letter model counts every text of `docs`. The evidence comes from at
    most `rows` labelled documents, so what is collected has a bound. Labels that
    are null, or contradict each other for one id, are left out. Without any
    toxic or any clean label, every text gets the same low score.
    """
    ship_package()
    letters = LetterModel(letter_counts(docs))
    agreed = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id")
              .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("other")).where("toxic = other")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    known = without_copies(docs.select("doc_id", "text").join(F.broadcast(agreed), "doc_id").select("text", "toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not good:
        return ToxicityModel({}, letters)
    toxic = _document_counts(known.where("toxic = 1"), letters, None)
    clean = _document_counts(known.where("toxic = 0"), letters, frozenset(toxic))
    weights = {}
    for feature, t in toxic.items():
        c = clean.get(feature, 0)
        odds = math.log((t + 0.5) / (bad + 1)) - math.log((c + 0.5) / (good + 1))
        share, chance = t / (t + c), bad / (bad + good)
        surprise = t * math.log(share / chance) + (c * math.log((1 - share) / (1 - chance)) if c else 0)
        if share <= chance or surprise < math.log(len(toxic)):
            continue  # among so many features, some go with toxic texts by chance
        odds -= CAUTION * math.sqrt(1 / (t + 0.5) + 1 / (c + 0.5))
        if odds > 0:
            weights[feature] = odds
    model = ToxicityModel(weights, letters)
    seen = known.select(evidence(known["text"], model).alias("evidence"), "toxic").toPandas()
    model.calibrate(seen["evidence"].to_numpy(), seen["toxic"].to_numpy())
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The score of each text, a double from 0 to 1."""
    return 1 / (1 + F.exp(-model.bias - model.slope * evidence(text, model)))


def held_out(doc_id: Column) -> Column:
    """Documents kept for judging the model: a fifth, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.5) for every document.

    The model learns only from documents that aren't held out. Null ids aren't
    held out and have no label; repeated rows get equal scores. Extra columns
    are ignored.
    """
    model = fit(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(docs["doc_id"]).alias("held_out"), toxicity(docs["text"], model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` without those that the model calls toxic, columns as they are."""
    model = fit(docs, labels.where(~held_out(F.col("doc_id"))))
    marked = docs.select(F.struct("*").alias("doc"), toxicity(docs["text"], model).alias("score"))
    return marked.where("score < 0.5").select("doc.*")
