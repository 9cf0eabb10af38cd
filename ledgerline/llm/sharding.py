"""Shards that each hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.shared import settle

SHARDS = 8
SEED = 7
# Rows that one task puts in order at once, on average.
BUCKET_ROWS = 10_000


def numbered(rows: DataFrame, groups: list[str], share: Column, order: list[str], buckets: int, name: str) -> DataFrame:
    """`rows` with their number, from 0, within each group by `order`.

    `share` says where a row lies in its group, from 0 up to 1, rises with
    `order` and is spread evenly. It deals each group over `buckets`, so even a
    group with most of the rows is put in order by many tasks; the rows before a
    bucket come from the small table of bucket sizes.
    """
    rows = rows.withColumn("bucket", F.least(F.floor(share * buckets), F.lit(buckets - 1)))
    sizes = rows.groupBy(*groups, "bucket").agg(F.count(F.lit(1)).alias("size_"))
    before = Window.partitionBy(*groups).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*groups, "bucket", F.coalesce(F.sum("size_").over(before), F.lit(0)).alias("start_"))
    inside = F.row_number().over(Window.partitionBy(*groups, "bucket").orderBy(*order))
    return (rows.withColumn("inside_", inside).join(starts, [*groups, "bucket"])
            .withColumn(name, F.col("start_") + F.col("inside_") - 1).drop("bucket", "start_", "inside_"))


def shard(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """doc_id, source, size, text_crc32, shard and slot for every document.

    The rows of each source are shuffled by a seeded hash. Row k of n then
    stands at (k + 1/2) / n of the whole, which interleaves all sources in
    proportion, and equal cuts of that order give the shards: their row counts
    are at most one apart, and each holds its part of every source to within a
    row or two. `slot` counts the rows of a shard from 0.

    `size` is the length of the text in UTF-8 plus 1, text_crc32 its checksum;
    a null text counts as empty. A null source is a source of its own. Repeated
    rows are all kept, in places that may be swapped.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    rows = settle(docs.select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
                  .withColumn("kind", F.xxhash64("source"))
                  .withColumn("order", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_crc32", "size"), 1)), "rows")
    total = rows.count()
    buckets = max(1, -(-total // BUCKET_ROWS))
    ranked = numbered(rows, ["kind"], F.col("order") / F.lit(float(1 << 63)), ["order", "doc_id"], buckets, "rank")
    sizes = rows.groupBy("kind").agg(F.count(F.lit(1)).alias("n"))
    placed = ranked.join(sizes, "kind").withColumn("place", (F.col("rank") + 0.5) / F.col("n"))
    placed = numbered(settle(placed.withColumn("all", F.lit(0)), "places"), ["all"], F.col("place"), ["place", "kind", "order", "doc_id"], buckets, "at")
    exact = F.expr(f"(at * {shards}) div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (placed.withColumn("shard", exact.cast("int")).withColumn("slot", (F.col("at") - first).cast("long"))
            .select("doc_id", "source", "size", "text_crc32", "shard", "slot"))
