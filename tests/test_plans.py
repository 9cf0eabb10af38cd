"""Physical plans: no Python UDF on the data path, and the JSON parse is
never pushed into a scan filter (where it would run a second time)."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerline.plans import jobs

JOBS = ["parse_export_lines", "receipts", "users", "brands", "assign_item_ids", "infer_item_schema",
        "business_answers", "receipt_versions", "status_transitions", "late_receipts", "user_history",
        "orphan_receipts", "user_receipt_summary", "item_barcode_match_rate", "approx_top_barcodes",
        "validate_receipt_documents", "file_quality_summary", "duplicate_documents"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_plan_stays_in_the_jvm(spark, small, name):
    text = plan_text(getattr(jobs, name)(spark, small))
    assert "EvalPython" not in text and "PythonUDF" not in text
    for line in text.splitlines():
        if line.strip().startswith("PushedFilters") or line.strip().startswith("DataFilters"):
            assert "parseJson" not in line, line


def test_parse_runs_once_per_line(spark, small):
    text = plan_text(jobs.receipt_versions(spark, small))
    assert text.count("VariantExpressionEvalUtils.parseJson") == 1


@pytest.mark.parametrize("name", ["user_receipt_summary", "state_spend_summary", "daily_receipt_volume",
                                  "orphan_receipts"])
def test_user_keyed_work_is_pre_aggregated(spark, small, name):
    # One user id can hold a large share of receipts: each of these plans
    # aggregates partially before its first shuffle on the user key.
    text = plan_text(getattr(jobs, name)(spark, small))
    assert "partial_" in text


@pytest.mark.parametrize("name", ["business_answers", "item_count_by_status", "quantity_by_status", "validate_receipt_documents"])
def test_documents_are_read_and_parsed_once(spark, small, name):
    text = plan_text(getattr(jobs, name)(spark, small))
    assert text.count("VariantExpressionEvalUtils.parseJson") == 1
    assert text.count("Scan parquet") == 2  # in the tree and in its details
