"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, root), where `root` is the folder of the tables,
and returns the documents that the next stage gets. Between stages the documents
are written as Parquet, so a stage can be repeated without those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, decontamination, personal_data, simhash, toxicity
from ledgerline.llm.queries import table
from ledgerline.llm.shared import settle


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a model of the labelled ones calls toxic go."""
    return toxicity.drop_toxic(docs, table(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near copies the document with the smallest doc_id stays."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that contain an item of the benchmark go."""
    return decontamination.drop_contaminated(docs, table(spark, root, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Personal data in the text gives way to its kind; n_chars follows."""
    masked = personal_data.mask(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document's token ids beside its other columns, without the text."""
    return bpe.encode(docs, keep_ids=True).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of `root`."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
