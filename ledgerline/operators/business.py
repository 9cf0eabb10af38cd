"""Business questions over the receipts, items and users tables.

Joins of receipts to users pre-aggregate receipts per user id first: one user
id may hold a large share of all receipts, and aggregating before the join
turns that hot key into a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.functions.time import utc_day, utc_month
from ledgerline.operators.items import item_count, object_elements
from ledgerline.operators.normalize import keep_last_with_totals
from ledgerline.sources.lines import EXPORT_ORDER

OUTCOMES = ("FINISHED", "REJECTED")


def avg_spend_by_status(receipts: DataFrame, statuses: Sequence[str] = OUTCOMES) -> DataFrame:
    """Mean totalSpent per status (exact, case-sensitive match), nulls
    skipped and defaulted 0.0 amounts counted."""
    return (receipts.where(F.col("rewardsReceiptStatus").isin(*statuses))
            .groupBy("rewardsReceiptStatus")
            .agg(F.avg("totalSpent").alias("average_spend")))


def _receipts_with_items(docs: DataFrame, **figures: Column) -> DataFrame:
    """Status and amount of each receipt's last version, with the sums of
    `figures` over all its exported versions.

    The documents are parsed once and only these few values are shuffled, by
    receipt id.
    """
    d = F.col("doc")
    typed = docs.select(*EXPORT_ORDER, J.get_oid(d, "_id").alias("_id"), J.get_amount(d, "$.totalSpent").alias("totalSpent"),
                        J.get_string(d, "$.rewardsReceiptStatus").alias("rewardsReceiptStatus"),
                        *[value.alias(name) for name, value in figures.items()])
    return keep_last_with_totals(typed, **{name: F.col(name) for name in figures})


def _of_known(column: str) -> Column:
    """Items of receipts without an id belong to no receipt row."""
    return F.when(F.col("_id").isNotNull(), F.col(column))


def item_count_by_status(docs: DataFrame, statuses: Sequence[str] = OUTCOMES) -> DataFrame:
    """Item rows (not quantities) of every exported version, counted under
    the receipt's surviving status. `docs` are the receipt documents."""
    return (_receipts_with_items(docs, items=item_count(F.col("doc")))
            .where(F.col("rewardsReceiptStatus").isin(*statuses))
            .groupBy("rewardsReceiptStatus").agg(F.sum(_of_known("items")).alias("item_count")).where(F.col("item_count") > 0))


def quantity_by_status(docs: DataFrame, statuses: Sequence[str] = OUTCOMES) -> DataFrame:
    """Purchased quantity per status: the items whose `quantity` key holds a
    JSON number, and their sum."""
    numbers = F.filter(F.transform(F.coalesce(object_elements(F.col("doc")), F.array()),
                                   lambda e: J.get_json_number(e["item"], "$.quantity")), lambda q: q.isNotNull())
    total = F.aggregate(numbers, F.lit(None).cast("double"), lambda acc, q: F.coalesce(acc, F.lit(0.0)) + q)
    return (_receipts_with_items(docs, items=item_count(F.col("doc")), numbers=F.size(numbers), quantity=total)
            .where(F.col("rewardsReceiptStatus").isin(*statuses)).groupBy("rewardsReceiptStatus")
            .agg(F.sum(_of_known("items")).alias("items"), F.sum(_of_known("numbers")).alias("items_with_quantity"),
                 F.sum(_of_known("quantity")).alias("total_quantity")).where(F.col("items") > 0).drop("items"))


def business_answers(docs: DataFrame, statuses: Sequence[str] = OUTCOMES) -> DataFrame:
    """Average spend and item rows side by side for FINISHED and REJECTED."""
    return (_receipts_with_items(docs, items=item_count(F.col("doc")))
            .where(F.col("rewardsReceiptStatus").isin(*statuses)).groupBy("rewardsReceiptStatus")
            .agg(F.avg("totalSpent").alias("average_spend"), F.coalesce(F.sum(_of_known("items")), F.lit(0)).alias("item_count")))


def spend_by_status_month(receipts: DataFrame) -> DataFrame:
    """Monthly receipt counts, spend total and mean per status."""
    return (receipts.where(F.col("createDate").isNotNull())
            .groupBy(utc_month(F.col("createDate")).alias("month"), "rewardsReceiptStatus")
            .agg(F.count(F.lit(1)).alias("receipts"), F.sum("totalSpent").alias("total_spent"),
                 F.avg("totalSpent").alias("average_spent")))


def item_rows_field(doc) -> dict:
    """Per kept receipt: its number of item objects."""
    return {"item_rows": F.coalesce(F.size(object_elements(doc)), F.lit(0)).cast("int")}


def items_per_receipt_histogram(kept: DataFrame) -> DataFrame:
    """How many receipts have each number of items, per status, over the
    version of each receipt that the load keeps (`kept` carries
    item_rows_field)."""
    return (kept.where(F.col("_id").isNotNull())
            .groupBy("rewardsReceiptStatus", "item_rows")
            .agg(F.count(F.lit(1)).alias("receipts")))


def daily_receipt_volume(receipts: DataFrame) -> DataFrame:
    """Receipts, outcomes, spend and distinct users per UTC day of creation."""
    s = F.col("rewardsReceiptStatus")
    return (receipts.where(F.col("createDate").isNotNull())
            .groupBy(utc_day(F.col("createDate")).alias("day"))
            .agg(F.count(F.lit(1)).alias("receipts"),
                 F.count(F.when(s == "FINISHED", 1)).alias("finished"),
                 F.count(F.when(s == "REJECTED", 1)).alias("rejected"),
                 F.sum("totalSpent").alias("total_spent"),
                 F.countDistinct("userId").alias("distinct_users")))


def per_user(receipts: DataFrame) -> DataFrame:
    """Receipts pre-aggregated per non-null userId (rows with a non-null
    receipt _id)."""
    return (receipts.where(F.col("userId").isNotNull() & F.col("_id").isNotNull())
            .groupBy("userId")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("totalSpent").alias("spent"),
                 F.count(F.when(F.col("rewardsReceiptStatus") == "FINISHED", 1)).alias("finished")))


def user_ids(users: DataFrame) -> DataFrame:
    """Distinct non-null user ids."""
    return users.where(F.col("_id").isNotNull()).select("_id").distinct()


def user_receipt_summary(receipts: DataFrame, users: DataFrame) -> DataFrame:
    """Per user id on receipts: receipts, spend, first and last creation,
    finished receipts and whether the user is known."""
    agg = (receipts.where(F.col("userId").isNotNull()).groupBy("userId")
           .agg(F.count(F.lit(1)).alias("receipts"), F.sum("totalSpent").alias("total_spent"),
                F.min("createDate").alias("first_create_date"),
                F.max("createDate").alias("last_create_date"),
                F.count(F.when(F.col("rewardsReceiptStatus") == "FINISHED", 1)).alias("finished_receipts")))
    known = user_ids(users).withColumnRenamed("_id", "userId").withColumn("known_user", F.lit(True))
    return (agg.join(known, "userId", "left")
            .withColumn("known_user", F.coalesce(F.col("known_user"), F.lit(False))))


def state_spend_summary(receipts: DataFrame, users: DataFrame) -> DataFrame:
    """Receipts, spend and finished share per user state (receipts without a
    known user left out)."""
    u = users.where(F.col("_id").isNotNull()).select(F.col("_id").alias("userId"), "state")
    j = per_user(receipts).join(u, "userId")
    return j.groupBy("state").agg(
        F.countDistinct("userId").alias("users"), F.sum("n").alias("receipts"),
        F.sum("spent").alias("total_spent"),
        (F.sum("finished") / F.sum("n")).alias("finished_share"))


def role_activity_summary(receipts: DataFrame, users: DataFrame) -> DataFrame:
    """Users, engagement and receipts per user role."""
    u = users.where(F.col("_id").isNotNull()).withColumnRenamed("_id", "userId")
    j = u.join(per_user(receipts), "userId", "left")
    return j.groupBy("role").agg(
        F.count(F.lit(1)).alias("users"),
        F.count("n").alias("users_with_receipts"),
        F.count(F.when(F.col("lastLogin").isNull(), 1)).alias("never_logged_in"),
        F.count(F.when(F.col("active") == 0, 1)).alias("inactive"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("receipts"),
        F.when(F.coalesce(F.sum("n"), F.lit(0)) == 0, F.lit(0.0)).otherwise(F.sum("spent")).alias("total_spent"))


def signup_cohort_activity(receipts: DataFrame, users: DataFrame) -> DataFrame:
    """Active users and receipts per signup month and activity month."""
    u = (users.where(F.col("_id").isNotNull() & F.col("createdDate").isNotNull())
         .select(F.col("_id").alias("userId"), utc_month(F.col("createdDate")).alias("cohort_month")))
    act = (receipts.where(F.col("createDate").isNotNull() & F.col("userId").isNotNull())
           .groupBy("userId", utc_month(F.col("createDate")).alias("activity_month"))
           .agg(F.count(F.lit(1)).alias("n")))
    sizes = u.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (act.join(u, "userId").groupBy("cohort_month", "activity_month")
            .agg(F.count(F.lit(1)).alias("active_users"), F.sum("n").alias("receipts"))
            .join(sizes, "cohort_month"))


def receipt_points_summary(receipts_with_points: DataFrame) -> DataFrame:
    """Points per bonus reason over receipts loaded with their point columns."""
    return (receipts_with_points.where(F.col("_id").isNotNull())
            .groupBy("bonusPointsEarnedReason")
            .agg(F.count(F.lit(1)).alias("receipts"),
                 F.sum("bonusPointsEarned").alias("total_bonus_points"),
                 F.sum("pointsEarned").alias("total_points_earned"),
                 F.avg("purchasedItemCount").alias("average_item_count")))


def user_status_mix(receipts: DataFrame) -> DataFrame:
    """Per user id, exactly as given: receipts by final status and the share of
    them that was rejected."""
    status = F.col("rewardsReceiptStatus")
    named = ("FINISHED", "REJECTED", "FLAGGED", "PENDING", "SUBMITTED")
    counts = [F.count(F.when(status == n, 1)).alias(n.lower()) for n in named]
    other = F.count(F.when(~F.coalesce(status.isin(*named), F.lit(False)), 1)).alias("other_status")
    return (receipts.where(F.col("userId").isNotNull()).groupBy("userId")
            .agg(F.count(F.lit(1)).alias("receipts"), *counts, other)
            .withColumn("rejection_share", F.col("rejected") / F.col("receipts")))
