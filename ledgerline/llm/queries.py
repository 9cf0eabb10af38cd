"""The corpus operators applied to the tables of a folder.

Each function takes a session and the folder that holds the tables as Parquet,
works on whole tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, decontamination, licenses, neighbours, personal_data, quality, resampling, sharding, simhash, toxicity, web_archive


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of each document, learned from the labelled ones."""
    return toxicity.score_documents(table(spark, root, "documents"), table(spark, root, "labels"))


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of each document's tokens, and the digest of the text they decode to."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return bpe.encode(docs).drop("text")


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item: where, and how similar."""
    return decontamination.contaminated(table(spark, root, "documents"), table(spark, root, "benchmark"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts and a digest of the known spans, and all spans as text."""
    kinds = list(personal_data.KINDS)
    found = personal_data.personal_data(table(spark, root, "documents"))
    names = F.array(*map(F.lit, kinds))
    by_kind = lambda spans: F.transform(spans, lambda s: F.struct(
        F.array_position(names, s["kind"]).alias("number"), s["start"].alias("start"), s["end"].alias("end")))
    written = lambda spans: F.array_join(F.transform(F.array_sort(by_kind(spans)), lambda s: F.concat_ws(
        ":", F.get(names, s["number"].cast("int") - 1), s["start"], s["end"])), ",")
    known = F.concat(*[personal_data.of_kind(F.col(k), F.lit(k)) for k in kinds])
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in kinds],
                        F.sha2(written(known), 256).alias("base_sha256"),
                        written(F.concat(known, personal_data.of_kind(F.col("more")))).alias("spans"))


def mixed_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of each document; every shard has the same mixture of sources."""
    placed = sharding.shard(table(spark, root, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")


def quality_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document, learned from the labelled ones."""
    return quality.score_documents(table(spark, root, "documents"), table(spark, root, "labels"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding, among all others."""
    return neighbours.nearest(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Each page as read back from web archives that were written from the table."""
    return web_archive.archive(table(spark, root, "pages")).drop("payload")


def target_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's likeness to the benchmark texts, and the tenth drawn by it."""
    found = resampling.resample(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that each document names or quotes, with where the names stand."""
    found = licenses.license_scan(table(spark, root, "documents"))
    starts, spans = F.col("phrases.start").cast("array<long>"), F.concat("phrases", "notices")
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(F.col("phrases")).alias("base_labels"), labels(spans).alias("labels"),
                        F.coalesce(F.array_max(spans["share"]), F.lit(0.0)).alias("score"))
