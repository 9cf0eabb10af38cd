"""Distributed running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exclusive_prefix_sum(df: DataFrame, order_cols: Sequence[str], weight: str, out: str) -> DataFrame:
    """Add `out`: the sum of `weight` over all rows before this one in
    `order_cols` order (which must be unique per row and never null).

    Each value of the first order column takes its running total by itself;
    only one total per value is combined across them. The split depends on the
    data alone, so a task or plan that runs again gives the same sums. No task
    holds more rows than share a value of the first column.
    """
    group, rest = order_cols[0], order_cols[1:]
    within = Window.partitionBy(group).orderBy(*rest).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    starts = (df.groupBy(group).agg(F.sum(weight).alias("_total"))
              .select(group, F.coalesce(F.sum("_total").over(across), F.lit(0)).alias("_first")))
    return (df.withColumn("_before", F.coalesce(F.sum(weight).over(within), F.lit(0)))
            .join(starts, group)
            .withColumn(out, (F.col("_first") + F.col("_before")).cast("bigint"))
            .drop("_before", "_first"))
