"""Typed tables from export documents: receipts, users and brands.

Each export document becomes one typed row. A receipt, user or brand is
exported again whenever it changes, so per non-null `_id` only the last row in
export order is kept, whole. Rows without an id are all kept (one per line).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.sources.lines import EXPORT_ORDER, parsed_documents

RECEIPT_COLUMNS = [
    "_id", "bonusPointsEarned", "bonusPointsEarnedReason", "createDate", "dateScanned",
    "finishedDate", "modifyDate", "purchaseDate", "pointsAwardedDate", "pointsEarned",
    "purchasedItemCount", "rewardsReceiptStatus", "totalSpent", "userId",
]
RECEIPT_DATES = ["createDate", "dateScanned", "finishedDate", "modifyDate", "purchaseDate"]
# Point columns the default load declares but leaves empty.
POINT_COLUMNS = {
    "bonusPointsEarned": "double", "bonusPointsEarnedReason": "string",
    "pointsAwardedDate": "bigint", "pointsEarned": "double", "purchasedItemCount": "double",
}

USER_COLUMNS = ["_id", "state", "createdDate", "lastLogin", "role", "active"]
BRAND_COLUMNS = ["_id", "barcode", "brandCode", "category", "categoryCode", "cpg", "topBrand", "name"]


def receipt_columns(doc: Column, fill_points: bool = False) -> list[Column]:
    """The receipts table's columns read from a document.

    With `fill_points`, the five point columns are read from their
    same-named keys instead of being left null.
    """
    cols = {"_id": J.get_oid(doc, "_id")}
    for name in RECEIPT_DATES:
        cols[name] = J.get_date(doc, name)
    cols["rewardsReceiptStatus"] = J.get_string(doc, "$.rewardsReceiptStatus")
    cols["totalSpent"] = J.get_amount(doc, "$.totalSpent")
    cols["userId"] = J.get_string(doc, "$.userId")
    if fill_points:
        cols["bonusPointsEarned"] = J.get_number(doc, "$.bonusPointsEarned")
        cols["bonusPointsEarnedReason"] = J.get_string(doc, "$.bonusPointsEarnedReason")
        cols["pointsAwardedDate"] = J.get_date(doc, "pointsAwardedDate")
        cols["pointsEarned"] = J.get_number(doc, "$.pointsEarned")
        cols["purchasedItemCount"] = J.get_number(doc, "$.purchasedItemCount")
    else:
        for name, dtype in POINT_COLUMNS.items():
            cols[name] = F.lit(None).cast(dtype)
    return [cols[c].alias(c) for c in RECEIPT_COLUMNS]


def user_columns(doc: Column) -> list[Column]:
    return [
        J.get_oid(doc, "_id").alias("_id"),
        J.get_string(doc, "$.state").alias("state"),
        J.get_date(doc, "createdDate").alias("createdDate"),
        J.get_date(doc, "lastLogin").alias("lastLogin"),
        J.get_string(doc, "$.role").alias("role"),
        J.get_flag(doc, "$.active").alias("active"),
    ]


def cpg_text(doc: Column) -> Column:
    """`'<ref>: <oid>'` from the cpg reference; parts missing become empty,
    so {} gives ': '. Null when cpg is absent or null."""
    ref = F.coalesce(J.get_string(doc, "$.cpg['$ref']"), F.lit(""))
    oid = F.coalesce(J.get_string(doc, "$.cpg['$id']['$oid']"), F.lit(""))
    return F.when(J.vtype(doc, "$.cpg").startswith("OBJECT"), F.concat(ref, F.lit(": "), oid))


def brand_columns(doc: Column) -> list[Column]:
    return [
        J.get_oid(doc, "_id").alias("_id"),
        J.get_string(doc, "$.barcode").alias("barcode"),
        J.get_string(doc, "$.brandCode").alias("brandCode"),
        J.get_string(doc, "$.category").alias("category"),
        J.get_string(doc, "$.categoryCode").alias("categoryCode"),
        cpg_text(doc).alias("cpg"),
        J.get_flag(doc, "$.topBrand").alias("topBrand"),
        J.get_string(doc, "$.name").alias("name"),
    ]


def keep_last(df: DataFrame, key: str = "_id") -> DataFrame:
    """Per non-null `key`, the last row in export order; rows with a null key
    are all kept, one per (file_name, line_no).

    `df` needs the export-order columns. Rows that landed twice share their
    (file_name, line_no), so the same pass also drops copies. The window is
    keyed by the id (or by the line for null ids), which spreads evenly, and
    Spark runs the `row_number() == 1` filter as a partial top-1 before the
    shuffle.
    """
    k = F.col(key)
    part = [k.isNull(), F.coalesce(k, F.col("file_name")), F.when(k.isNull(), F.col("line_no"))]
    w = Window.partitionBy(*part).orderBy(*[F.col(c).desc() for c in EXPORT_ORDER])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def keep_last_with_totals(df: DataFrame, key: str = "_id", **totals: Column) -> DataFrame:
    """`keep_last`, and for each kept row the sums of `totals` over all lines
    that it stands for: its own and those that it replaced, copies once."""
    k = F.col(key)
    part = [k.isNull(), F.coalesce(k, F.col("file_name")), F.when(k.isNull(), F.col("line_no"))]
    w = Window.partitionBy(*part).orderBy(*[F.col(c).desc() for c in EXPORT_ORDER])
    copy = (F.lag("file_name").over(w) == F.col("file_name")) & (F.lag("line_no").over(w) == F.col("line_no"))
    ranked = df.withColumns({"_rn": F.row_number().over(w), "_copy": F.coalesce(copy, F.lit(False))})
    whole = Window.partitionBy(*part)
    summed = {name: F.sum(F.when(~F.col("_copy"), value)).over(whole) for name, value in totals.items()}
    return ranked.withColumns(summed).where(F.col("_rn") == 1).drop("_rn", "_copy")


def typed_receipts(docs: DataFrame, fill_points: bool = False) -> DataFrame:
    """One typed row per receipt document, with the export-order columns."""
    return docs.select(*EXPORT_ORDER, *receipt_columns(F.col("doc"), fill_points))


def typed_users(docs: DataFrame) -> DataFrame:
    return docs.select(*EXPORT_ORDER, *user_columns(F.col("doc")))


def typed_brands(docs: DataFrame) -> DataFrame:
    return docs.select(*EXPORT_ORDER, *brand_columns(F.col("doc")))


def receipts_table(lines: DataFrame, fill_points: bool = False) -> DataFrame:
    """The receipts table from landed receipt lines."""
    return keep_last(typed_receipts(parsed_documents(lines), fill_points)).select(RECEIPT_COLUMNS)


def users_table(lines: DataFrame) -> DataFrame:
    """The users table from landed user lines: the last version per id."""
    return keep_last(typed_users(parsed_documents(lines))).select(USER_COLUMNS)


def brands_table(lines: DataFrame) -> DataFrame:
    """The brands table from landed brand lines: the last version per id."""
    return keep_last(typed_brands(parsed_documents(lines))).select(BRAND_COLUMNS)


def row_identity(key: str = "_id") -> list[Column]:
    """What tells rows of a lasting table apart: the key, or the line that a row without a key came from."""
    return [F.col(key), *[F.when(F.col(key).isNull(), F.col(c)) for c in ("file_name", "line_no")]]
