"""Writing tables and reports as Parquet, and the catalog entries that name them.

Every load run writes to a new folder and nothing written earlier is changed.
What lasts is a view in Spark's catalog: it shows the tables of the newest
complete run under a fixed name, and it is switched in one step, after all data
are written. A table that is replaced shows the newest run only. A table that is
upserted is divided into buckets by key; a run writes the buckets that it
touches, and the view takes every other bucket from the run that wrote it last.

With a metastore the names last as long as it does, otherwise as long as the
Spark application.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import defaultdict
from hashlib import md5

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Buckets of an upserted table, fixed when the table is first written.
BUCKETS = 16


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; when none is set, one under the
    session's warehouse folder is set and returned."""
    d = checkpoint_root(spark)
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_ledgerline_checkpoints"
        spark.sparkContext.setCheckpointDir(d)
        d = spark.sparkContext.getCheckpointDir() or d
    return d


def default_output_root(spark: SparkSession) -> str:
    """Where jobs write tables when the caller names no folder: a folder under
    the session's warehouse location."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/ledgerline"


def new_run_dir(root: str) -> str:
    """A fresh, uniquely named run folder under `root`."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root.rstrip('/')}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new table at `path` (which must not exist yet) and
    return it read back. Replacing a table means writing it to a new run
    folder, so nothing already written is ever deleted."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def database_for(spark: SparkSession, out_root: str) -> str:
    """The database whose tables live under `out_root`; created when absent."""
    name = "ledgerline_" + md5(out_root.rstrip("/").encode()).hexdigest()[:12]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
    return name


def _quoted(names: list[str]) -> str:
    return ", ".join(f"`{n.replace('`', '``')}`" for n in names)


def replace_table(df: DataFrame, name: str, path: str, columns: list[str] | None = None) -> DataFrame:
    """Write `df` to the new folder `path`, then let the catalog's `name` show it.

    Readers of `name` get the earlier table until everything is written.
    `columns` are those that the table shows, by default all.
    """
    write_table(df, path)
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {_quoted(columns or df.columns)} FROM parquet.`{path}`")
    return df.sparkSession.table(name)


def _from_buckets(places: dict[int, str], columns: str) -> str:
    """A query for the given buckets, each in the folder that `places` names."""
    by_path = defaultdict(list)
    for bucket, path in places.items():
        by_path[path].append(str(bucket))
    return " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{path}` WHERE bucket IN ({', '.join(buckets)})"
                              for path, buckets in by_path.items())


def _bucket_places(spark: SparkSession, name: str) -> tuple[dict[int, str], int]:
    """Where the buckets of table `name` lie and how many there can be; none without such a table."""
    if not spark.catalog.tableExists(name):
        return {}, 0
    found = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return {int(k.removeprefix("bucket.")): v for k, v in found.items() if k.startswith("bucket.")}, int(found["buckets"])


def upsert_table(incoming: DataFrame, name: str, path: str, identity: list[Column], columns: list[str],
                 buckets: int = BUCKETS) -> DataFrame:
    """Merge `incoming` into the catalog's table `name` and return the table.

    An incoming row replaces the earlier row that agrees with it in all columns
    of `identity` (nulls agree with nulls); all other rows stay. `incoming` must
    not hold an identity twice. So the same rows can be merged again without any
    effect. Only buckets with incoming rows are written, under `path`.
    `columns` are those that the table shows; the others of `incoming` are stored.
    """
    spark = incoming.sparkSession
    places, buckets_before = _bucket_places(spark, name)
    buckets = buckets_before or buckets
    keys = [f"_key{i}" for i in range(len(identity))]
    rows = write_table(incoming.withColumns(dict(zip(keys, identity)))
                       .withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")), f"{path}/incoming")
    # One row per bucket at most.
    touched = [r["bucket"] for r in rows.select("bucket").distinct().collect()]
    merged = rows
    before = {b: places[b] for b in touched if b in places}
    if before:
        new, old = rows.select(*[F.col(k).alias(f"new{k}") for k in keys]), spark.sql(_from_buckets(before, "*"))
        same = [F.col(k).eqNullSafe(F.col(f"new{k}")) for k in keys]
        merged = old.join(new, same, "left_anti").unionByName(rows)
    if touched:
        merged.repartition("bucket").write.mode("errorifexists").partitionBy("bucket").parquet(f"{path}/merged")
    places |= dict.fromkeys(touched, f"{path}/merged")
    shown = _from_buckets(places, _quoted(columns)) if places else f"SELECT {_quoted(columns)} FROM parquet.`{path}/incoming`"
    properties = ", ".join(f"'{k}' = '{v}'" for k, v in [("buckets", buckets), *((f"bucket.{b}", p) for b, p in places.items())])
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ({properties}) AS {shown}")
    return spark.table(name)


def write_report(df: DataFrame, prefix: str, fmt: str = "parquet") -> DataFrame:
    """Write a report at `<prefix>_missing_values_report`; return it read back."""
    path = f"{prefix}_missing_values_report"
    w = df.coalesce(1).write.mode("errorifexists")
    if fmt == "csv":
        w.option("header", True).csv(path)
        return df.sparkSession.read.option("header", True).schema(df.schema).csv(path)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)
