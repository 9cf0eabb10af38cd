"""Version history of exported documents.

Every change to a receipt or user is exported again, so the landed lines
carry the history of each record. These operators read that history: how
many versions each receipt had, how statuses moved, which versions landed
late, and the slowly changing history of each user.

Windows here are partitioned by record id, so one task holds the versions of
one record (a handful), never a table-sized group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.functions.time import MS_PER_DAY
from ledgerline.operators.normalize import USER_COLUMNS, keep_last, user_columns
from ledgerline.sources.lines import EXPORT_ORDER, LINE_KEY, export_date


def _order():
    return F.struct(*[F.col(c) for c in EXPORT_ORDER])


def receipt_versions(docs: DataFrame) -> DataFrame:
    """Per receipt id: versions exported, the kept one, first and last landing."""
    v = (docs.select(*EXPORT_ORDER, J.get_oid(F.col("doc"), "_id").alias("_id")).where(F.col("_id").isNotNull())
         .dropDuplicates(list(LINE_KEY)))
    g = v.groupBy("_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max_by(F.struct("file_name", "line_no"), _order()).alias("kept"),
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"))
    return g.select("_id", "versions", F.col("kept.file_name").alias("kept_file_name"),
                    F.col("kept.line_no").alias("kept_line_no"), "first_landed_at", "last_landed_at")


def status_transitions(docs: DataFrame) -> DataFrame:
    """Status changes between consecutive exported versions of a receipt."""
    v = (docs.select(*EXPORT_ORDER, J.get_oid(F.col("doc"), "_id").alias("_id"),
                     J.get_string(F.col("doc"), "$.rewardsReceiptStatus").alias("to_status"))
         .where(F.col("_id").isNotNull()).dropDuplicates(list(LINE_KEY)))
    w = Window.partitionBy("_id").orderBy(*EXPORT_ORDER)
    t = (v.withColumn("from_status", F.lag("to_status").over(w))
         .withColumn("_n", F.row_number().over(w))
         .where((F.col("_n") > 1) & ~F.col("from_status").eqNullSafe(F.col("to_status"))))
    return t.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("_id").alias("receipts"))


def stale_version_wins(docs: DataFrame) -> DataFrame:
    """Receipts whose kept version has an older modifyDate than another."""
    d = F.col("doc")
    v = (docs.select(*EXPORT_ORDER, J.get_oid(d, "_id").alias("_id"),
                     J.get_date(d, "modifyDate").alias("m"),
                     J.get_string(d, "$.rewardsReceiptStatus").alias("s"))
         .where(F.col("_id").isNotNull()).dropDuplicates(list(LINE_KEY)))
    g = v.groupBy("_id").agg(
        F.max_by(F.struct("m", "s"), _order()).alias("kept"),
        F.max("m").alias("max_modify_date"),
        F.max_by("s", F.struct(F.col("m"), _order())).alias("newest_status"))
    km = F.col("kept.m")
    return (g.where(F.col("max_modify_date").isNotNull() & (km.isNull() | (F.col("max_modify_date") > km)))
            .select(F.col("_id").alias("receipt_id"), km.alias("kept_modify_date"), "max_modify_date",
                    F.col("kept.s").alias("kept_status"), "newest_status"))


def _lag_lines(docs: DataFrame) -> DataFrame:
    """Lines with an integer createDate and their landing lag in microseconds."""
    d = F.col("doc")
    c = J.get_date(d, "createDate")
    return (docs.select(*EXPORT_ORDER, J.get_oid(d, "_id").alias("receipt_id"), c.alias("createDate"))
            .where(F.col("createDate").isNotNull()).dropDuplicates(list(LINE_KEY))
            .withColumn("lag_us", F.unix_micros("landed_at") - F.col("createDate") * 1000))


def late_receipts(docs: DataFrame, late_days: int = 14) -> DataFrame:
    """Versions that landed more than `late_days` days after creation."""
    lag = _lag_lines(docs)
    day_us = MS_PER_DAY * 1000
    return (lag.where(F.col("lag_us") > late_days * day_us)
            .select("receipt_id", "file_name", "line_no", F.timestamp_millis("createDate").alias("create_time"),
                    "landed_at", F.floor(F.col("lag_us") / day_us).cast("int").alias("lag_days")))


def landing_lags(docs: DataFrame) -> DataFrame:
    """Lag in hours of every line with an integer createDate, by export date."""
    return _lag_lines(docs).select(export_date(F.col("file_name")).alias("export_date"),
                                   (F.col("lag_us") / 3.6e9).alias("lag_hours"))


_USER_VALUES = [c for c in USER_COLUMNS if c != "_id"]


def typed_user_versions(docs: DataFrame) -> DataFrame:
    """Typed users columns of every exported user line (copies dropped)."""
    return docs.select(*EXPORT_ORDER, *user_columns(F.col("doc"))).dropDuplicates(list(LINE_KEY))


def user_duplicate_records(docs: DataFrame) -> DataFrame:
    """Users exported two or more times, and the fields that changed."""
    v = typed_user_versions(docs).where(F.col("_id").isNotNull())

    def changed(c: str):
        # Values differ, nulls equal: two distinct non-null values, or a mix
        # of null and non-null.
        col = F.col(c)
        return (F.min(col) != F.max(col)) | ((F.count(col) > 0) & (F.count(col) < F.count(F.lit(1))))

    g = v.groupBy("_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct(F.struct(*_USER_VALUES)).alias("distinct_versions"),
        *[changed(c).alias(f"_c_{c}") for c in _USER_VALUES])
    names = sorted(_USER_VALUES)
    fields = F.filter(F.array(*[F.when(F.col(f"_c_{c}"), F.lit(c)) for c in names]), lambda x: x.isNotNull())
    return (g.where(F.col("lines") >= 2)
            .select(F.col("_id").alias("user_id"), "lines", "distinct_versions", fields.alias("changed_fields")))


def user_history(docs: DataFrame) -> DataFrame:
    """Periods in which each user's table values stayed the same.

    A user's version on an export date is its last line of that date; runs
    of equal consecutive versions merge into one period.
    """
    v = typed_user_versions(docs).where(F.col("_id").isNotNull()).withColumn(
        "export_date", export_date(F.col("file_name")))
    # Last line per (user, export date): keep_last over a composite key.
    per_date = keep_last(v.withColumn("_k", F.concat_ws("\u0000", "_id", F.col("export_date").cast("string"))), "_k")
    w = Window.partitionBy("_id").orderBy("export_date")
    same = F.lit(True)
    for c in _USER_VALUES:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = per_date.withColumn("_new", F.when(F.lag("export_date").over(w).isNull() | ~same, 1).otherwise(0))
    runs = starts.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    periods = runs.where(F.col("_new") == 1).select(
        F.col("_id").alias("user_id"), F.col("export_date").alias("valid_from"), *_USER_VALUES)
    wp = Window.partitionBy("user_id").orderBy("valid_from")
    return (periods.withColumn("valid_to", F.lead("valid_from").over(wp))
            .withColumn("is_current", F.col("valid_to").isNull())
            .select("user_id", "valid_from", "valid_to", *_USER_VALUES, "is_current"))


def duplicate_documents(docs: DataFrame) -> DataFrame:
    """Identical document texts exported on two or more lines, per export.

    Grouped by the SHA-256 of the text rather than the text, so the shuffle
    key stays small; partial aggregation collapses heavily repeated texts
    before the shuffle.
    """
    h = (docs.select("export", *EXPORT_ORDER, F.sha2(F.col("json"), 256).alias("json_sha256"))
         .dropDuplicates(list(LINE_KEY)))
    g = h.groupBy("export", "json_sha256").agg(
        F.count(F.lit(1)).alias("occurrences"), F.countDistinct("file_name").alias("files"),
        F.min(F.struct(*[F.col(c) for c in EXPORT_ORDER])).alias("first"))
    return (g.where(F.col("occurrences") >= 2)
            .select("export", "json_sha256", "occurrences", "files",
                    F.col("first.file_name").alias("first_file_name"), F.col("first.line_no").alias("first_line_no")))


def file_quality_summary(lines: DataFrame) -> DataFrame:
    """Per landed file: lines, parsed and quarantined counts, distinct ids
    and lines whose row landed more than once. `lines` are the raw rows.

    Every row is parsed where it is read and reduced to a narrow record
    (reason, id); copies are counted on those records, so no raw line text
    is shuffled.
    """
    from ledgerline.sources.lines import with_parse
    p = with_parse(lines).select("export", "file_name", "line_no", "landed_at", "reason",
                                 J.get_oid(F.col("doc"), "_id").alias("_id"))
    per_line = p.groupBy("export", "file_name", "line_no").agg(
        F.count(F.lit(1)).alias("copies"), F.first("landed_at").alias("landed_at"),
        F.first("reason").alias("reason"), F.first("_id").alias("_id"))
    return per_line.groupBy("file_name").agg(
        F.first("export").alias("export"), F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("parsed"),
        F.count(F.when(F.col("reason") == "no_json", 1)).alias("no_json"),
        F.count(F.when(F.col("reason") == "bad_json", 1)).alias("bad_json"),
        F.countDistinct(F.when(F.col("reason").isNull(), F.col("_id"))).alias("distinct_ids"),
        F.count(F.when(F.col("copies") > 1, 1)).alias("landed_twice"),
    ).select("export", "file_name", "landed_at", "lines", "parsed", "no_json", "bad_json", "distinct_ids",
             "landed_twice")
