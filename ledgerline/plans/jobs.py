"""One job per question, each a function of (spark, root) returning a lazy
DataFrame, where `root` is the folder holding the landed-lines tables
(receipt_lines, user_lines, brand_lines as Parquet).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import approx as A
from ledgerline.operators import brands as B
from ledgerline.operators import business as Bu
from ledgerline.operators import history as H
from ledgerline.operators import items as I
from ledgerline.operators import quality as Q
from ledgerline.plans.context import ExportTables
from ledgerline.sinks.tables import ensure_checkpoint_dir
from ledgerline.sources import lines as L

# Reporting date of the checks that look back from "today", fixed so reruns
# of the same exports give the same answer.
AS_OF = "2021-03-01"
# Cut-off of the point-in-time tables.
SNAPSHOT_AT = "2021-01-01T00:00:00"


def _t(spark: SparkSession, root: str) -> ExportTables:
    return ExportTables(spark, root)


def _kept(spark: SparkSession, root: str, fields) -> DataFrame:
    """Kept receipt versions carrying the fields an operator derives from
    the document."""
    return _t(spark, root).kept_with(**fields(F.col("doc")))


def _items_kept(t: ExportTables) -> DataFrame:
    return t.kept_with(**B.item_summary_fields(F.col("doc")))


def _items_kept_once(spark: SparkSession, t: ExportTables) -> DataFrame:
    """Kept versions with item summaries, written once to the checkpoint
    folder for jobs that read them several times."""
    ensure_checkpoint_dir(spark)
    return _items_kept(t).checkpoint()


# ---- sources ----------------------------------------------------------------

def parse_export_lines(spark: SparkSession, root: str) -> DataFrame:
    return L.parse_export_lines(_t(spark, root).all_lines())


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    return L.quarantine_bad_lines(_t(spark, root).all_lines())


def file_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return H.file_quality_summary(_t(spark, root).all_lines())


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    return H.duplicate_documents(_t(spark, root).all_docs())


# ---- tables -----------------------------------------------------------------

def receipts(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root).receipts


def users(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root).users


def brands(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root).brands


def receipts_as_of(spark: SparkSession, root: str, as_of: str = SNAPSHOT_AT) -> DataFrame:
    return ExportTables(spark, root, landed_by=as_of).receipts


def users_as_of(spark: SparkSession, root: str, as_of: str = SNAPSHOT_AT) -> DataFrame:
    return ExportTables(spark, root, landed_by=as_of).users


def assign_item_ids(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root).items.select("item_id", "receipt_id", "file_name", "line_no", "item_index")


def infer_item_schema(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return I.infer_item_schema(t.docs("receipts"), texts=t.lines("receipts"))


def item_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    return I.item_schema_drift(_t(spark, root).docs("receipts"))


def item_fields_long(spark: SparkSession, root: str) -> DataFrame:
    return I.item_fields_long(_t(spark, root).items)


def receipt_items(spark: SparkSession, root: str) -> DataFrame:
    """The wide items table, typed by the inferred item schema."""
    t = _t(spark, root)
    schema = I.collect_schema(I.infer_item_schema(t.docs("receipts"), texts=t.lines("receipts")))
    return I.receipt_items_table(t.items, schema)


# ---- business ---------------------------------------------------------------

def avg_spend_by_status(spark: SparkSession, root: str) -> DataFrame:
    return Bu.avg_spend_by_status(_t(spark, root).receipts)


def item_count_by_status(spark: SparkSession, root: str) -> DataFrame:
    return Bu.item_count_by_status(_t(spark, root).docs("receipts"))


def quantity_by_status(spark: SparkSession, root: str) -> DataFrame:
    return Bu.quantity_by_status(_t(spark, root).docs("receipts"))


def business_answers(spark: SparkSession, root: str) -> DataFrame:
    return Bu.business_answers(_t(spark, root).docs("receipts"))


def spend_by_status_month(spark: SparkSession, root: str) -> DataFrame:
    return Bu.spend_by_status_month(_t(spark, root).receipts)


def items_per_receipt_histogram(spark: SparkSession, root: str) -> DataFrame:
    return Bu.items_per_receipt_histogram(_kept(spark, root, Bu.item_rows_field))


def daily_receipt_volume(spark: SparkSession, root: str) -> DataFrame:
    return Bu.daily_receipt_volume(_t(spark, root).receipts)


def user_receipt_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return Bu.user_receipt_summary(t.receipts, t.users)


def state_spend_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return Bu.state_spend_summary(t.receipts, t.users)


def role_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return Bu.role_activity_summary(t.receipts, t.users)


def signup_cohort_activity(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return Bu.signup_cohort_activity(t.receipts, t.users)


def receipt_points_summary(spark: SparkSession, root: str) -> DataFrame:
    return Bu.receipt_points_summary(_t(spark, root).receipts_with_points)


# ---- brands -----------------------------------------------------------------

def top_brands_latest_month(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    kept = _items_kept_once(spark, t)
    return B.top_brands_latest_month(kept, kept, t.brands)


def brand_rank_change(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    kept = _items_kept_once(spark, t)
    return B.brand_rank_change(kept, kept, t.brands)


def top_brand_spend_new_users(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return B.top_brand_spend_new_users(t.receipts, _items_kept(t), t.users, t.brands, as_of=AS_OF)


def top_brand_receipts_new_users(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return B.top_brand_receipts_new_users(t.receipts, _items_kept(t), t.users, t.brands, as_of=AS_OF)


def brands_shared_barcodes(spark: SparkSession, root: str) -> DataFrame:
    return B.brands_shared_barcodes(_t(spark, root).brands)


def brand_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return B.brand_duplicate_components(_t(spark, root).brands)


def cpg_brand_summary(spark: SparkSession, root: str) -> DataFrame:
    return B.cpg_brand_summary(_t(spark, root).brands)


def brand_category_spend(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return B.brand_category_spend(_items_kept(t), t.brands)


def item_barcode_match_rate(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return B.item_barcode_match_rate(_items_kept(t), t.brands)


def brand_monthly_items(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return B.brand_monthly_items(_items_kept(t), t.brands)


def receipt_item_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    return B.receipt_item_price_outliers(_items_kept_once(spark, _t(spark, root)))


def user_status_mix(spark: SparkSession, root: str) -> DataFrame:
    return Bu.user_status_mix(_t(spark, root).receipts)


# ---- quality ----------------------------------------------------------------

def receipts_missing_fields(spark: SparkSession, root: str) -> DataFrame:
    return Q.receipts_missing_fields(_t(spark, root).receipts)


def missing_fields_by_status(spark: SparkSession, root: str) -> DataFrame:
    return Q.missing_fields_by_status(_t(spark, root).receipts)


def inactive_users_recent_receipts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return Q.inactive_users_recent_receipts(t.users, t.receipts, AS_OF)


def users_without_receipts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return Q.users_without_receipts(t.users, t.receipts)


def users_without_receipts_list(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return Q.users_without_receipts_list(t.users, t.receipts)


def unusual_receipt_amounts(spark: SparkSession, root: str) -> DataFrame:
    return Q.unusual_receipt_amounts(_t(spark, root).receipts)


def unusual_receipt_list(spark: SparkSession, root: str) -> DataFrame:
    return Q.unusual_receipt_list(_t(spark, root).receipts)


def users_never_logged_in(spark: SparkSession, root: str) -> DataFrame:
    return Q.users_never_logged_in(_t(spark, root).users)


def orphan_receipts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return Q.orphan_receipts(t.receipts, t.users)


def orphan_receipt_list(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return Q.orphan_receipt_list(t.receipts, t.users)


def quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """The six checks on the same loaded tables: receipts and users are
    built once and checkpointed to the session's checkpoint folder, then
    every check reads them."""
    ensure_checkpoint_dir(spark)
    t = _t(spark, root)
    return Q.quality_checks(t.receipts.checkpoint(), t.users.checkpoint(), AS_OF)


def receipt_date_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return Q.receipt_date_anomalies(_t(spark, root).receipts)


def receipt_total_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return Q.receipt_total_mismatch(_kept(spark, root, Q.total_mismatch_fields))


def item_count_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return Q.item_count_mismatch(_kept(spark, root, Q.count_mismatch_fields))


def duplicate_receipt_scans(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_receipt_scans(_t(spark, root).receipts)


def validate_receipt_documents(spark: SparkSession, root: str) -> DataFrame:
    return Q.validate_receipt_documents(_t(spark, root).docs("receipts"))


def missing_values_report(spark: SparkSession, root: str, table: str = "receipts") -> DataFrame:
    """Missing-values report of one table, built in memory (not written)."""
    return Q.missing_values_report(getattr(_t(spark, root), table), table)


# ---- history ----------------------------------------------------------------

def receipt_versions(spark: SparkSession, root: str) -> DataFrame:
    return H.receipt_versions(_t(spark, root).docs("receipts"))


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    return H.status_transitions(_t(spark, root).docs("receipts"))


def stale_version_wins(spark: SparkSession, root: str) -> DataFrame:
    return H.stale_version_wins(_t(spark, root).docs("receipts"))


def late_receipts(spark: SparkSession, root: str, late_days: int = 14) -> DataFrame:
    return H.late_receipts(_t(spark, root).docs("receipts"), late_days)


def user_duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    return H.user_duplicate_records(_t(spark, root).docs("users"))


def user_history(spark: SparkSession, root: str) -> DataFrame:
    return H.user_history(_t(spark, root).docs("users"))


# ---- approximate ------------------------------------------------------------

def approx_distinct_users_by_month(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_distinct_users_by_month(_t(spark, root).receipts)


def approx_spend_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_spend_quantiles(_t(spark, root).receipts)


def approx_top_barcodes(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_top_barcodes(_t(spark, root).docs("receipts"))


def approx_landing_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_landing_lag_quantiles(H.landing_lags(_t(spark, root).docs("receipts")))


def flagship(spark: SparkSession, root: str) -> DataFrame:
    """The load's two business answers, the headline result."""
    return business_answers(spark, root).orderBy("rewardsReceiptStatus").select(
        "rewardsReceiptStatus", F.col("average_spend"), "item_count")


# ---- models -----------------------------------------------------------------

def receipt_rejection_model(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Train on finished/rejected receipts (holdout excluded), save the
    model, and score open receipts and the holdout examples."""
    from ledgerline.operators import models as M
    from ledgerline.sinks.tables import default_output_root, new_run_dir
    ensure_checkpoint_dir(spark)
    # Written once: fitting and scoring read these narrow rows, not the exports.
    examples = M.rejection_examples(M.receipt_features(_kept(spark, root, M.feature_fields))).checkpoint()
    model = M.fit_rejection_model(examples)
    path = model_dir or new_run_dir(default_output_root(spark) + "/models/receipt_rejection")
    model.write().save(path)
    return M.score_rejections(model, examples)


def spend_anomaly_model(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Learn what receipts are usually like, save it, and score every receipt
    by its distance from that."""
    from ledgerline.operators import models as M
    from ledgerline.sinks.tables import default_output_root, new_run_dir, write_table
    ensure_checkpoint_dir(spark)
    features = M.anomaly_features(_kept(spark, root, M.feature_fields)).checkpoint()
    model = M.fit_anomaly_model(features)
    path = model_dir or new_run_dir(default_output_root(spark) + "/models/spend_anomaly")
    return M.score_anomalies(write_table(model, path), features)
