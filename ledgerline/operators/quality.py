"""Data-quality checks on the loaded tables.

The six checks (missing fields, inactive users with recent receipts, users
without receipts, unusual amounts, users never logged in, orphan receipts)
plus listings that show the rows behind each count and a per-column
missing-values report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ledgerline.functions import json as J
from ledgerline.functions.time import midnight_days_before
from ledgerline.operators.business import user_ids
from ledgerline.operators.items import object_elements

REQUIRED_RECEIPT_FIELDS = ("userId", "purchaseDate", "totalSpent")


def _missing_aggs(columns: Sequence[str]) -> list[Column]:
    # sum() over no rows is null, which is what an empty result reports.
    return [F.count(F.lit(1)).alias("missing_fields_count")] + [
        F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("bigint").alias(f"null_{c}_count")
        for c in columns]


def _any_null(columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def receipts_missing_fields(receipts: DataFrame, columns: Sequence[str] = REQUIRED_RECEIPT_FIELDS) -> DataFrame:
    """One row: receipts with any required column null, and nulls per column
    among them (null, not 0, when no row qualifies)."""
    return receipts.where(_any_null(columns)).agg(*_missing_aggs(columns))


def missing_fields_by_status(receipts: DataFrame, columns: Sequence[str] = REQUIRED_RECEIPT_FIELDS) -> DataFrame:
    return receipts.where(_any_null(columns)).groupBy("rewardsReceiptStatus").agg(*_missing_aggs(columns))


def inactive_users_recent_receipts(users: DataFrame, receipts: DataFrame, as_of: str,
                                   days: int = 30) -> DataFrame:
    """Inactive users with receipts created on or after UTC midnight of
    `as_of - days`: how many (with an id) and the latest creation time."""
    cutoff = midnight_days_before(as_of, days)
    recent = (receipts.where((F.col("createDate") >= F.lit(cutoff)) & F.col("userId").isNotNull())
              .groupBy("userId")
              .agg(F.count("_id").alias("recent_receipts_count"),
                   F.max("createDate").alias("last_receipt_date")))
    inactive = (users.where(F.col("_id").isNotNull() & (F.col("active") == 0))
                .select(F.col("_id").alias("userId")).distinct())
    return (inactive.join(recent, "userId")
            .select(F.col("userId").alias("user_id"), "recent_receipts_count", "last_receipt_date"))


def _users_without_receipts(users: DataFrame, receipts: DataFrame) -> DataFrame:
    used = receipts.where(F.col("userId").isNotNull()).select(F.col("userId").alias("_id")).distinct()
    return users.where(F.col("_id").isNotNull()).join(used, "_id", "left_anti")


def users_without_receipts(users: DataFrame, receipts: DataFrame) -> DataFrame:
    """One row: users that no receipt refers to."""
    return _users_without_receipts(users, receipts).agg(F.count(F.lit(1)).alias("users_with_no_receipts"))


def users_without_receipts_list(users: DataFrame, receipts: DataFrame) -> DataFrame:
    return _users_without_receipts(users, receipts).select(
        F.col("_id").alias("user_id"), "createdDate", "lastLogin", "role", "state", "active")


def mean_spent(receipts: DataFrame) -> Column:
    """Mean totalSpent over all receipts, as a scalar subquery."""
    return receipts.agg(F.avg("totalSpent")).scalar()


def _unusual(receipts: DataFrame, high_factor: float, low_divisor: float):
    m = mean_spent(receipts)
    high = F.col("totalSpent") > m * high_factor
    low = F.col("totalSpent") < m / low_divisor
    return m, high, low


def unusual_receipt_amounts(receipts: DataFrame, high_factor: float = 2, low_divisor: float = 10) -> DataFrame:
    """One row: count and total of amounts strictly above high_factor × mean
    or strictly below mean / low_divisor.

    Receipts are first counted per amount. The mean and the answer both come
    from those counts, whose shuffle Spark reuses, so receipts are built once.
    """
    amount, n = F.col("totalSpent"), F.col("n")
    counts = receipts.where(amount.isNotNull()).groupBy("totalSpent").agg(F.count(F.lit(1)).alias("n"))
    mean = counts.agg(F.sum(amount * n) / F.sum(n)).scalar()
    return counts.where((amount > mean * high_factor) | (amount < mean / low_divisor)).agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("unusual_receipts_count"), F.sum(amount * n).alias("unusual_total_spent"))


def unusual_receipt_list(receipts: DataFrame, high_factor: float = 2, low_divisor: float = 10) -> DataFrame:
    m, high, low = _unusual(receipts, high_factor, low_divisor)
    return (receipts.where(F.col("_id").isNotNull() & (high | low))
            .select(F.col("_id").alias("receipt_id"), "userId", "rewardsReceiptStatus", "totalSpent",
                    F.when(high, F.lit("high")).otherwise(F.lit("low")).alias("direction"),
                    m.alias("mean_spent")))


def users_never_logged_in(users: DataFrame) -> DataFrame:
    return (users.where(F.col("_id").isNotNull() & F.col("lastLogin").isNull())
            .agg(F.count(F.lit(1)).alias("users_never_logged_in")))


def orphan_receipts(receipts: DataFrame, users: DataFrame) -> DataFrame:
    """One row: receipts whose userId is NOT IN users._id, three-valued.

    With no users every receipt counts; one null user id makes the count 0;
    otherwise receipts with a non-null userId matching no id count.
    Receipts are counted per userId first (the hot user id becomes one row),
    then meet the distinct user ids in an outer join; two facts about users
    (rows, null ids) decide the three-valued cases. Nothing is broadcast
    whatever the size of users.
    """
    per_user = receipts.groupBy("userId").agg(F.count(F.lit(1)).alias("n"))
    ids = user_ids(users).select(F.col("_id").alias("userId"), F.lit(True).alias("_known"))
    counted = per_user.join(ids, "userId", "left").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total"),
        F.coalesce(F.sum(F.when(F.col("userId").isNotNull() & F.col("_known").isNull(), F.col("n"))),
                   F.lit(0)).alias("orphans"))
    facts = users.agg(F.struct(F.count(F.lit(1)).alias("n"),
                               F.count(F.when(F.col("_id").isNull(), 1)).alias("nulls"))).scalar()
    return counted.select(
        F.when(facts["n"] == 0, F.col("total")).when(facts["nulls"] > 0, F.lit(0)).otherwise(F.col("orphans"))
        .cast("bigint").alias("invalid_user_id_count"))


def _trim_lower(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def orphan_receipt_list(receipts: DataFrame, users: DataFrame) -> DataFrame:
    """Receipts whose userId matches no user id, flagged when a trimmed,
    lower-cased userId would match."""
    ids = user_ids(users)
    orphans = (receipts.where(F.col("_id").isNotNull() & F.col("userId").isNotNull())
               .join(ids.withColumnRenamed("_id", "userId"), "userId", "left_anti"))
    near = ids.select(F.col("_id").alias("_norm"), F.lit(True).alias("near_match"))
    return (orphans.withColumn("_norm", _trim_lower(F.col("userId")))
            .join(near, "_norm", "left")
            .select(F.col("_id").alias("receipt_id"), "userId", "createDate", "rewardsReceiptStatus",
                    F.coalesce(F.col("near_match"), F.lit(False)).alias("near_match")))


def missing_values_report(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """Per column: rows where it is null (or NaN in a floating column) and
    that count as a percentage of all rows (null for an empty table).

    One pass with one partial aggregate per column, then unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        c = F.col("`" + f.name.replace("`", "``") + "`")
        miss = c.isNull()
        if isinstance(f.dataType, (DoubleType, FloatType)):
            miss = miss | F.isnan(c)
        aggs.append(F.sum(F.when(miss, 1).otherwise(0)).cast("bigint").alias(f"m{len(aggs)}"))
    counted = df.agg(*aggs)
    pairs = [F.struct(F.lit(f.name).alias("column_name"),
                      F.coalesce(F.col(f"m{i + 1}"), F.lit(0)).cast("bigint").alias("missing_values"))
             for i, f in enumerate(df.schema.fields)]
    long = counted.select("_rows", F.explode(F.array(*pairs)).alias("p")).select("_rows", "p.*")
    pct = F.when(F.col("_rows") > 0, F.col("missing_values") / F.col("_rows") * 100)
    out = long.select("column_name", "missing_values", pct.cast("double").alias("percentage_missing"))
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out


def quality_checks(receipts: DataFrame, users: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Every figure of the six checks as (check_name, metric, value)."""
    def melt(name: str, df: DataFrame, metrics: Sequence[str]) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("check_name"), F.lit(m).alias("metric"),
                     F.col(m).cast("double").alias("value")) for m in metrics])).alias("r")).select("r.*")

    inactive = inactive_users_recent_receipts(users, receipts, as_of, days).agg(
        F.count(F.lit(1)).alias("users"), F.sum("recent_receipts_count").alias("receipts"))
    parts = [
        melt("receipts_missing_fields", receipts_missing_fields(receipts),
             ["missing_fields_count"] + [f"null_{c}_count" for c in REQUIRED_RECEIPT_FIELDS]),
        melt("inactive_users_recent_receipts", inactive, ["users", "receipts"]),
        melt("users_without_receipts", users_without_receipts(users, receipts), ["users_with_no_receipts"]),
        melt("unusual_receipt_amounts", unusual_receipt_amounts(receipts),
             ["unusual_receipts_count", "unusual_total_spent"]),
        melt("users_never_logged_in", users_never_logged_in(users), ["users_never_logged_in"]),
        melt("orphan_receipts", orphan_receipts(receipts, users), ["invalid_user_id_count"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- row-level checks on receipt documents --------------------------------

def receipt_date_anomalies(receipts: DataFrame) -> DataFrame:
    """One row per receipt and broken date rule."""
    c, p = F.col("createDate"), F.col("purchaseDate")
    rules = [
        ("missing_create_date", c.isNull()),
        ("purchase_after_create", p > c),
        ("purchase_over_a_year_before", (c - p) > F.lit(365 * 86_400_000)),
        ("finished_before_create", F.col("finishedDate") < c),
        ("modified_before_create", F.col("modifyDate") < c),
    ]
    fired = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return (receipts.where(F.col("_id").isNotNull())
            .select(F.col("_id").alias("receipt_id"), "rewardsReceiptStatus",
                    F.explode(F.filter(fired, lambda x: x.isNotNull())).alias("rule"))
            .select("receipt_id", "rule", "rewardsReceiptStatus"))


def _sum_over_items(doc: Column, value) -> Column:
    objs = F.coalesce(object_elements(doc), F.array())
    return F.aggregate(objs, F.lit(0.0), lambda acc, e: acc + F.coalesce(value(e["item"]), F.lit(0.0)))


def total_mismatch_fields(doc: Column) -> dict:
    """Per kept receipt: the summed item linePrice and the item count."""
    return {"items_total": _sum_over_items(doc, lambda it: J.get_number(it, "$.linePrice")),
            "item_rows": F.coalesce(F.size(object_elements(doc)), F.lit(0)).cast("int")}


def receipt_total_mismatch(kept: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Kept receipt versions whose totalSpent differs from the sum of their
    items' linePrice by more than `tolerance` (`kept` carries
    total_mismatch_fields)."""
    return (kept.where(F.col("_id").isNotNull() & F.col("totalSpent").isNotNull() & (F.col("item_rows") > 0)
                       & (F.abs(F.col("totalSpent") - F.col("items_total")) > tolerance))
            .select(F.col("_id").alias("receipt_id"), "totalSpent", "items_total", "item_rows"))


def count_mismatch_fields(doc: Column) -> dict:
    """Per kept receipt: the declared item count (a JSON number) and the
    count from the items (their numeric quantity, else 1 each)."""
    return {"declared": J.get_json_number(doc, "$.purchasedItemCount"),
            "counted": _sum_over_items(doc, lambda it: F.coalesce(J.get_json_number(it, "$.quantity"),
                                                                  F.lit(1.0)))}


def item_count_mismatch(kept: DataFrame) -> DataFrame:
    """Kept receipt versions whose declared purchasedItemCount differs from
    the quantities on their items (`kept` carries count_mismatch_fields)."""
    return (kept.where(F.col("_id").isNotNull() & F.col("declared").isNotNull()
                       & (F.col("declared") != F.col("counted")))
            .select(F.col("_id").alias("receipt_id"), "declared", "counted"))


def duplicate_receipt_scans(receipts: DataFrame) -> DataFrame:
    """Receipts of one user with the same purchase day and amount."""
    from ledgerline.functions.time import utc_day
    r = receipts.where(F.col("_id").isNotNull() & F.col("userId").isNotNull()
                       & F.col("purchaseDate").isNotNull() & (F.col("totalSpent") > 0))
    return (r.groupBy("userId", utc_day(F.col("purchaseDate")).alias("purchase_day"), "totalSpent")
            .agg(F.countDistinct("_id").alias("receipts"), F.array_sort(F.collect_set("_id")).alias("receipt_ids"))
            .where(F.col("receipts") >= 2))


STATUSES = ("FINISHED", "REJECTED", "FLAGGED", "PENDING", "SUBMITTED")
DATE_FIELDS = ("createDate", "dateScanned", "finishedDate", "modifyDate", "purchaseDate", "pointsAwardedDate")


def validate_receipt_documents(docs: DataFrame) -> DataFrame:
    """Values of receipt documents that break the export schema, one row per
    (file_name, line_no, field, problem)."""
    d = F.col("doc")

    def present(path: str) -> Column:
        return ~J.is_missing(d, path)

    checks = [(F.lit("_id"), F.lit("missing_id"), J.get_oid(d, "_id").isNull())]
    for f in DATE_FIELDS:
        checks.append((F.lit(f), F.lit("bad_date"), present(f"$.{f}") & J.get_date(d, f).isNull()))
    num = J.get_number(d, "$.totalSpent")
    checks.append((F.lit("totalSpent"), F.lit("bad_amount"),
                   present("$.totalSpent") & (num.isNull() | F.isnan(num) | (F.abs(num) == float("inf")))))
    uid = J.get_string(d, "$.userId")
    checks.append((F.lit("userId"), F.lit("bad_user_id"),
                   present("$.userId") & (uid.isNull() | ~uid.rlike("^[0-9a-f]{24}$"))))
    status = J.get_string(d, "$.rewardsReceiptStatus")
    checks.append((F.lit("rewardsReceiptStatus"), F.lit("bad_status"),
                   status.isNull() | ~status.isin(*STATUSES)))
    arr = F.try_variant_get(d, "$.rewardsReceiptItemList", "array<variant>")
    list_present = J.vtype(d, "$.rewardsReceiptItemList").isNotNull()
    all_objects = F.forall(arr, lambda x: J.vtype(x).startswith("OBJECT"))
    checks.append((F.lit("rewardsReceiptItemList"), F.lit("bad_items"),
                   list_present & (arr.isNull() | ~all_objects)))
    found = F.array(*[F.when(cond, F.struct(field.alias("field"), problem.alias("problem")))
                      for field, problem, cond in checks])
    is_nested = lambda key, value: J.vtype(value).startswith("ARRAY") | J.vtype(value).startswith("OBJECT")
    keys = F.flatten(F.transform(object_elements(d), lambda e: F.map_keys(F.map_filter(
        F.try_variant_get(e["item"], "$", "map<string,variant>"), is_nested))))
    nested = F.transform(F.array_distinct(keys), lambda k: F.struct(k.alias("field"), F.lit("nested_item_value").alias("problem")))
    problems = F.concat(F.filter(found, lambda x: x.isNotNull()), F.coalesce(nested, F.array().cast("array<struct<field:string,problem:string>>")))
    return docs.select("file_name", "line_no", F.explode(problems).alias("p")).select("file_name", "line_no", "p.*").distinct()
