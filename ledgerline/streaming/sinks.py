"""Durable, replay-safe outputs for micro-batch jobs.

A micro-batch writes its output to a fresh attempt folder under its batch
id and then records the attempt in a small commit log. A batch replayed
after a failure writes a new attempt instead of touching the old one;
readers take, per batch, the last committed attempt, so nothing is counted
twice and no earlier output is deleted. A small table that is replaced as
batches arrive is kept the same way: batch N reads what the newest batch before
N wrote, and that stays readable until the new one is committed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _read(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.option("recursiveFileLookup", "true").parquet(root)
    except AnalysisException:
        return None


def _committed(spark: SparkSession, root: str) -> dict[int, str]:
    """The last committed attempt of each batch; the log holds one tiny row per attempt."""
    log = _read(spark, f"{root}/_commits")
    if log is None:
        return {}
    last = log.withColumn("_r", F.row_number().over(
        Window.partitionBy("number").orderBy(F.col("committed_ns").desc()))).where("_r = 1")
    return {r["number"]: r["attempt"] for r in last.select("number", "attempt").collect()}


class BatchOutput:
    """What the micro-batches of one job write under `root`.

    The commit log is read when the job starts. From then on the job remembers
    its own commits, so a batch costs the same however many came before it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.attempts = _committed(spark, root)
        self.schema = None

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's rows as a new committed attempt of `batch_id`."""
        attempt = uuid.uuid4().hex
        df.write.mode("errorifexists").parquet(f"{self.root}/{batch_id}/{attempt}")
        (df.sparkSession.range(0, 1, 1, 1)
         .select(F.lit(int(batch_id)).cast("bigint").alias("number"), F.lit(attempt).alias("attempt"),
                 F.lit(time.time_ns()).cast("bigint").alias("committed_ns"))
         .write.mode("errorifexists").parquet(f"{self.root}/_commits/{batch_id}-{attempt}"))
        self.attempts[batch_id] = attempt
        self.schema = df.schema

    def _rows(self, spark: SparkSession, batches: list[int]) -> DataFrame | None:
        if not batches:
            return None
        paths = [f"{self.root}/{n}/{self.attempts[n]}" for n in batches]
        self.schema = self.schema or spark.read.parquet(paths[-1]).schema
        return spark.read.schema(self.schema).parquet(*paths)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """Rows of the committed batches (those before `before` when given);
        None when nothing was committed yet."""
        return self._rows(spark, sorted(n for n in self.attempts if before is None or n < before))

    def latest(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """Rows of the newest committed batch (older than `before` when given)."""
        return self._rows(spark, sorted(n for n in self.attempts if before is None or n < before)[-1:])
