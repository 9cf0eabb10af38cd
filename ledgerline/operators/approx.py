"""Approximate summaries: distinct counts and quantiles from mergeable
sketches, so each group is summarised with bounded memory in one pass.

`approx_count_distinct` is a HyperLogLog++ sketch and `percentile_approx` a
Greenwald-Khanna summary; both build partial sketches on every task and merge
them after the shuffle, so a group holding a third of all rows costs no more
memory than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.time import utc_month
from ledgerline.operators.brands import barcode_text
from ledgerline.operators.items import object_elements

QUANTILES = (0.5, 0.9, 0.99)

# Relative standard deviation of the distinct-count sketch (about 1 %).
DISTINCT_RSD = 0.01
# Quantile summaries keep rank error below 1 / QUANTILE_ACCURACY of n.
QUANTILE_ACCURACY = 10_000


def approx_distinct_users_by_month(receipts: DataFrame) -> DataFrame:
    r = receipts.where(F.col("createDate").isNotNull() & F.col("userId").isNotNull())
    return (r.groupBy(utc_month(F.col("createDate")).alias("month"))
            .agg(F.approx_count_distinct("userId", DISTINCT_RSD).cast("double").alias("approx_users")))


def _quantiles(col: str):
    q = F.percentile_approx(col, list(QUANTILES), QUANTILE_ACCURACY)
    return [q[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))]


def approx_spend_quantiles(receipts: DataFrame) -> DataFrame:
    r = receipts.where(F.col("totalSpent").isNotNull())
    g = r.groupBy("rewardsReceiptStatus").agg(F.count(F.lit(1)).alias("n"),
                                              F.percentile_approx("totalSpent", list(QUANTILES),
                                                                  QUANTILE_ACCURACY).alias("q"))
    return g.select("rewardsReceiptStatus", "n", *[F.col("q")[i].alias(n) for i, n in
                                                   enumerate(("p50", "p90", "p99"))])


def approx_landing_lag_quantiles(lags: DataFrame) -> DataFrame:
    """`lags` has export_date and lag_hours per line."""
    g = lags.groupBy("export_date").agg(F.count(F.lit(1)).alias("n"),
                                        F.percentile_approx("lag_hours", list(QUANTILES),
                                                            QUANTILE_ACCURACY).alias("q"))
    return g.select("export_date", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_top_barcodes(docs: DataFrame, top: int = 20) -> DataFrame:
    """The most frequent item barcodes over all item rows of every version.

    Counts are exact: each line is reduced to its array of barcodes, copies
    of landed-twice rows are dropped on those narrow rows, and a grouped
    count with partial aggregation (bounded memory, one shuffle) is followed
    by a top-k taken per partition before the final merge.
    """
    codes = F.filter(F.transform(F.coalesce(object_elements(F.col("doc")), F.array()),
                                 lambda e: barcode_text(e["item"])),
                     lambda b: b.isNotNull() & (b != ""))
    lines = docs.select("file_name", "line_no", codes.alias("codes")).dropDuplicates(["file_name", "line_no"])
    counts = (lines.select(F.explode("codes").alias("barcode")).groupBy("barcode")
              .agg(F.count(F.lit(1)).cast("double").alias("approx_items")))
    return counts.orderBy(F.col("approx_items").desc(), F.col("barcode")).limit(top)
