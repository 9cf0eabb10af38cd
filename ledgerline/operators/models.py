"""Learned scores on receipts, trained and applied with Spark ML.

Features come from the kept version of each receipt and its item objects,
computed with built-in expressions (higher-order functions over the item
array), so feature extraction is one narrow pass and training is Spark ML's
distributed fitting.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.operators.items import ITEM_LIST

OPEN_STATUSES = ("FLAGGED", "PENDING", "SUBMITTED")
# Receipts whose id ends in one of these digits are held out of training.
HOLDOUT_SUFFIXES = ("0", "1", "2")

REJECTION_FEATURES = [
    "log_total", "declared_items", "item_rows", "needs_review", "flagged_barcode", "flagged_price",
    "without_quantity", "without_barcode", "with_brand_code", "with_partner_sku", "has_purchase_date",
    "purchase_gap_days", "price_gap", "log_mean_price",
    "needs_review_share", "flagged_share", "brand_code_share", "quantity_missing_share", "declared_gap",
]


# What the features read from an item.
ITEM_FIELDS = ["needsReview", "flaggedBarcode", "flaggedPrice", "quantity", "barcode", "brandCode", "partnerSku", "linePrice"]


def _item_totals(doc: Column) -> Column:
    """Counts over a receipt's item objects and the sum of their prices, as one
    struct. The items are taken from the document once, for all totals together."""
    items = F.try_variant_get(doc, ITEM_LIST, f"array<struct<{', '.join(f'{f}: variant' for f in ITEM_FIELDS)}>>")
    missing = lambda value: value.isNull() | F.is_variant_null(value)
    tests = {
        "item_rows": lambda item: F.lit(True),
        "needs_review": lambda item: F.coalesce(J.get_flag(item["needsReview"], "$") == 1, F.lit(False)),
        "flagged_barcode": lambda item: ~missing(item["flaggedBarcode"]),
        "flagged_price": lambda item: ~missing(item["flaggedPrice"]),
        "without_quantity": lambda item: missing(item["quantity"]),
        "without_barcode": lambda item: missing(item["barcode"]),
        "with_brand_code": lambda item: ~missing(item["brandCode"]),
        "with_partner_sku": lambda item: ~missing(item["partnerSku"]),
    }

    def add(totals: Column, item: Column) -> Column:
        price = F.coalesce(J.get_number(item["linePrice"], "$"), F.lit(0.0))
        return F.struct(*[(totals[name] + test(item).cast("double")).alias(name) for name, test in tests.items()],
                        (totals["price_sum"] + price).alias("price_sum"))

    none = F.struct(*[F.lit(0.0).alias(name) for name in [*tests, "price_sum"]])
    # Elements that are no objects are null here.
    return F.aggregate(F.coalesce(F.array_compact(items), F.array()), none, add)


def feature_fields(doc: Column) -> dict:
    """Per kept receipt: item-level features, computed from its document
    before the keep-last shuffle."""
    return {"declared_items": F.coalesce(J.get_number(doc, "$.purchasedItemCount"), F.lit(-1.0)), "item_totals": _item_totals(doc)}


def receipt_features(kept: DataFrame) -> DataFrame:
    """Numeric features per kept receipt (status, finish and point fields
    are not used). `kept` carries feature_fields."""
    total = F.coalesce(F.col("totalSpent"), F.lit(0.0))
    n = F.col("item_rows")
    f = kept.where(F.col("_id").isNotNull()).select("*", "item_totals.*").select(
        F.col("_id").alias("receipt_id"), "rewardsReceiptStatus", "userId", "totalSpent",
        F.log1p(F.greatest(total, F.lit(0.0))).alias("log_total"),
        "declared_items", "item_rows", "needs_review", "flagged_barcode", "flagged_price",
        "without_quantity", "without_barcode", "with_brand_code", "with_partner_sku",
        F.col("purchaseDate").isNotNull().cast("double").alias("has_purchase_date"),
        F.coalesce((F.col("createDate") - F.col("purchaseDate")) / 86_400_000.0, F.lit(-1.0)).alias("purchase_gap_days"),
        (total - F.col("price_sum")).alias("price_gap"),
        F.log1p(F.when(n > 0, F.greatest(F.col("price_sum"), F.lit(0.0)) / n).otherwise(F.lit(0.0))).alias("log_mean_price"),
    )
    def share(c):
        return F.when(n > 0, F.col(c) / n).otherwise(F.lit(0.0))

    return f.select("*", share("needs_review").alias("needs_review_share"),
                 share("flagged_barcode").alias("flagged_share"),
                 share("with_brand_code").alias("brand_code_share"),
                 share("without_quantity").alias("quantity_missing_share"),
                 F.when(F.col("declared_items") >= 0, F.col("declared_items") - n).otherwise(F.lit(0.0))
                 .alias("declared_gap"))


def rejection_examples(features: DataFrame) -> DataFrame:
    s = F.col("rewardsReceiptStatus")
    lab = F.when(s == "FINISHED", 0.0).when(s == "REJECTED", 1.0)
    holdout = F.substring(F.col("receipt_id"), -1, 1).isin(*HOLDOUT_SUFFIXES)
    return features.withColumn("label", lab).withColumn("holdout", holdout)


def fit_rejection_model(examples: DataFrame, seed: int = 7) -> PipelineModel:
    """A random forest on the non-holdout labelled receipts (trees are grown
    in parallel by Spark ML; shallow trees keep it stable on few examples)."""
    train = examples.where(F.col("label").isNotNull() & ~F.col("holdout"))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=REJECTION_FEATURES, outputCol="features", handleInvalid="keep"),
        RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=200, maxDepth=6,
                               minInstancesPerNode=3, seed=seed),
    ])
    return pipe.fit(train)


def score_rejections(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Open receipts and holdout examples with their rejection probability."""
    targets = examples.where(F.col("rewardsReceiptStatus").isin(*OPEN_STATUSES)
                             | (F.col("label").isNotNull() & F.col("holdout")))
    scored = model.transform(targets)
    return scored.select("receipt_id", vector_to_array("probability")[1].alias("rejection_probability"))


ANOMALY_FEATURES = ["total_spent", "item_rows", "mean_price", "price_gap_ratio", "declared_gap"]


def anomaly_features(kept: DataFrame) -> DataFrame:
    f = receipt_features(kept)
    total = F.coalesce(F.col("totalSpent"), F.lit(0.0))
    return f.select(
        "receipt_id", "rewardsReceiptStatus", "totalSpent", "item_rows", total.alias("total_spent"),
        F.expm1("log_mean_price").alias("mean_price"),
        (F.abs(F.col("price_gap")) / (F.abs(total) + 1.0)).alias("price_gap_ratio"),
        F.abs(F.col("declared_gap")).alias("declared_gap"))


def fit_anomaly_model(features: DataFrame) -> DataFrame:
    """What is usual: the median and the spread of each feature, one row each.

    The spread is the interquartile range. Where half of all receipts agree and
    that is zero, the mean distance from zero stands in. A few extreme receipts
    hardly move either, so they can't pass for normal.
    """
    quartiles = [F.percentile_approx(c, [0.25, 0.5, 0.75], 10_000).alias(c) for c in ANOMALY_FEATURES]
    means = [F.avg(F.abs(F.col(c))).alias(f"{c}_mean") for c in ANOMALY_FEATURES]
    rows = [F.struct(F.lit(c).alias("feature"), F.col(c)[1].alias("median"),
                     F.when(F.col(c)[2] > F.col(c)[0], F.col(c)[2] - F.col(c)[0]).otherwise(F.col(f"{c}_mean")).alias("spread"))
            for c in ANOMALY_FEATURES]
    return features.agg(*quartiles, *means).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def score_anomalies(model: DataFrame, features: DataFrame, quantile: float = 0.99) -> DataFrame:
    """How far each receipt lies from what is usual. Each feature counts by the
    logarithm of its distance in spreads, so none drowns the others; the top
    `1 - quantile` share is flagged."""
    usual = {r["feature"]: r for r in model.collect()}
    parts = [F.log1p(F.abs(F.col(c) - float(usual[c]["median"] or 0.0)) / float(usual[c]["spread"] or 1.0)) for c in ANOMALY_FEATURES]
    scored = features.withColumn("anomaly_score", F.sqrt(sum((p * p for p in parts), F.lit(0.0))))
    cut = scored.agg(F.percentile_approx("anomaly_score", quantile, 10_000)).first()[0]
    return scored.select("receipt_id", "rewardsReceiptStatus", "totalSpent", F.col("item_rows").cast("int"),
                         "anomaly_score", (F.col("anomaly_score") > F.lit(cut)).alias("is_anomaly"))
