"""Model jobs: held-out accuracy of the rejection score and shape of the
anomaly score."""

from __future__ import annotations

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgerline.operators import models as M
from ledgerline.plans import jobs
from ledgerline.plans.context import ExportTables


def test_rejection_model_holdout_auc(spark, medium, scratch_dir):
    model_dir = os.path.join(scratch_dir, "rejection")
    scores = jobs.receipt_rejection_model(spark, medium, model_dir=model_dir)
    kept = ExportTables(spark, medium).kept_with(**M.feature_fields(F.col("doc")))
    examples = M.rejection_examples(M.receipt_features(kept))
    holdout = examples.where(F.col("label").isNotNull() & F.col("holdout")).select("receipt_id", "label")
    open_ids = examples.where(F.col("rewardsReceiptStatus").isin(*M.OPEN_STATUSES)).select("receipt_id")
    assert scores.count() == holdout.count() + open_ids.count()
    assert scores.select("receipt_id").distinct().count() == scores.count()
    assert scores.where((F.col("rejection_probability") < 0) | (F.col("rejection_probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="rejection_probability", labelCol="label").evaluate(
        scores.join(holdout, "receipt_id"))
    assert auc >= 0.70
    assert os.path.isdir(model_dir)


def test_rejection_model_never_trains_on_holdout(spark):
    # Made-up feature rows for the test: holdout ids end in 0, 1 or 2.
    rows = [(f"r{i}", "FINISHED" if i % 3 else "REJECTED") for i in range(30)]
    df = spark.createDataFrame(rows, "receipt_id string, rewardsReceiptStatus string")
    ex = M.rejection_examples(df)
    held = {r.receipt_id for r in ex.where("holdout").collect()}
    assert held == {f"r{i}" for i in range(30) if str(i)[-1] in "012"}


def test_spend_anomaly_scores_every_kept_receipt(spark, small, scratch_dir):
    scores = jobs.spend_anomaly_model(spark, small, model_dir=os.path.join(scratch_dir, "anomaly"))
    kept = jobs.receipts(spark, small).where(F.col("_id").isNotNull())
    assert scores.count() == kept.count()
    flagged = scores.where("is_anomaly").count()
    assert 0 < flagged <= 0.05 * scores.count() + 1
    assert scores.where(F.col("anomaly_score").isNull() | (F.col("anomaly_score") < 0)).count() == 0


def test_extreme_receipts_rank_first(spark):
    # Made-up feature rows: ordinary receipts, and one extreme in each way.
    usual = [(f"r{i}", "FINISHED", 10.0 + i % 30, 2.0 + i % 4, 10.0 + i % 30, 3.0 + i % 5, 0.1 * (i % 3), float(i % 9 == 0))
             for i in range(600)]
    odd = [("total", "FINISHED", 1e6, 3.0, 1e6, 4.0, 0.1, 0.0), ("gap", "FINISHED", 20.0, 3.0, 20.0, 4.0, 900.0, 0.0),
           ("items", "FINISHED", 20.0, 5000.0, 20.0, 4.0, 0.1, 0.0), ("declared", "FINISHED", 20.0, 3.0, 20.0, 4.0, 0.1, 5000.0)]
    features = spark.createDataFrame(usual + odd, "receipt_id string, rewardsReceiptStatus string, totalSpent double, "
                                     "item_rows double, total_spent double, mean_price double, price_gap_ratio double, declared_gap double")
    scores = M.score_anomalies(M.fit_anomaly_model(features), features)
    top = scores.orderBy(F.desc("anomaly_score")).limit(4).collect()
    assert {r.receipt_id for r in top} == {"total", "gap", "items", "declared"} and all(r.is_anomaly for r in top)


def test_item_features_come_from_one_read_of_the_items(spark):
    # A made-up receipt: items with missing and null fields, and elements that are no objects.
    doc = ('{"purchasedItemCount": 4, "rewardsReceiptItemList": [{"needsReview": true, "linePrice": "2.50", "barcode": null}, 7, null, '
           '{"needsReview": 1, "quantity": 2, "barcode": "1", "brandCode": "A", "flaggedPrice": 3}, {"needsReview": "true", "linePrice": 1}]}')
    docs = spark.createDataFrame([(doc,), ("{}",)], "text string").select(F.parse_json("text").alias("doc"))
    fields = M.feature_fields(F.col("doc"))
    assert sum(str(column).count("rewardsReceiptItemList") for column in fields.values()) == 1
    rows = docs.select(*[column.alias(name) for name, column in fields.items()]).select("declared_items", "item_totals.*").collect()
    assert rows[0].asDict() == {"declared_items": 4.0, "item_rows": 3.0, "needs_review": 2.0, "flagged_barcode": 0.0, "flagged_price": 1.0,
                                "without_quantity": 2.0, "without_barcode": 2.0, "with_brand_code": 1.0, "with_partner_sku": 0.0, "price_sum": 3.5}
    assert set(rows[1][1:]) == {0.0} and rows[1].declared_items == -1.0
