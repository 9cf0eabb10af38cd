"""The load: landed exports into receipts, receipt_items, brands and users.

A run quarantines lines that do not parse, replaces receipts and receipt_items by
what the given lines hold, upserts brands and users by id, and reconciles
attempted against loaded rows. The four tables last: they live in one database
per output folder, and each keeps its rows until a later run replaces them.
Running a load again on the same lines leaves equal tables.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from hashlib import md5

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import items as I
from ledgerline.operators import normalize as N
from ledgerline.operators import quality as Q
from ledgerline.plans.context import ExportTables
from ledgerline.sinks.tables import (database_for, default_output_root, new_run_dir, replace_table, upsert_table,
                                     write_report, write_table)
from ledgerline.sources import lines as L

TABLE_NAMES = ("receipts", "receipt_items", "brands", "users")
TABLE_KEYS = {"receipts": "_id", "receipt_items": "item_id", "brands": "_id", "users": "_id"}

# The upserted tables and their columns.
UPSERTED = {"brands": N.BRAND_COLUMNS, "users": N.USER_COLUMNS}


def _receipt_values(doc: Column) -> list[Column]:
    return [*N.receipt_columns(doc), I.item_count(doc).alias("n_items")]


# What the row of a table takes from a document.
VALUES = {"receipts": _receipt_values, "brands": N.brand_columns, "users": N.user_columns}


@dataclass
class LoadResult:
    run_dir: str
    database: str
    tables: dict[str, DataFrame]
    reconciliation: DataFrame


def output_root(spark: SparkSession, root: str) -> str:
    """Where the exports under `root` are loaded to when the caller names no folder."""
    return f"{default_output_root(spark)}/{md5(root.rstrip('/').encode()).hexdigest()[:12]}"


def _parsed(lines: DataFrame, *values: Column) -> DataFrame:
    """Parsed lines with `values` of their documents, held for the tables that are made from them.
    Only rejected lines keep their raw text."""
    return (L.with_parse(lines)
            .select("export", *L.EXPORT_ORDER, F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"), "reason", *values)
            .persist(StorageLevel.MEMORY_AND_DISK))


def _side_by_side(spark: SparkSession, writes: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """The results of all `writes`, which run at the same time: the steps of one leave cores free for the others."""
    with ThreadPoolExecutor(len(writes)) as pool:
        started = {name: pool.submit(inheritable_thread_target(spark)(write)) for name, write in writes.items()}
        return {name: future.result() for name, future in started.items()}


def _rejected(parsed: DataFrame) -> DataFrame:
    """Quarantine rows of parsed lines: one per distinct rejected line."""
    return (parsed.where(F.col("reason").isNotNull()).dropDuplicates(list(L.LINE_KEY))
            .select("export", "file_name", "line_no", "line", "reason"))


def _kept(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).drop("reason", "line")


def _replace_receipts(kept: DataFrame, database: str, run: str) -> DataFrame:
    """Each stored row also says how many lines and items it stands for; the table doesn't show that."""
    typed = kept.select(*L.EXPORT_ORDER, *N.RECEIPT_COLUMNS, "n_items")
    counted = N.keep_last_with_totals(typed, lines=F.lit(1), items=F.col("n_items"))
    return replace_table(counted.select(*N.RECEIPT_COLUMNS, "lines", "items"), f"{database}.receipts", f"{run}/receipts",
                         N.RECEIPT_COLUMNS)


def _replace_items(kept: DataFrame, lines: DataFrame, database: str, run: str) -> DataFrame:
    schema = I.collect_schema(I.infer_item_schema(kept, lines))
    return replace_table(I.receipt_items_table(I.assign_item_ids(kept), schema), f"{database}.receipt_items", f"{run}/receipt_items")


def _upsert(name: str, kept: DataFrame, database: str, run: str) -> DataFrame:
    rows = N.keep_last_with_totals(kept.select(*L.EXPORT_ORDER, *UPSERTED[name]), lines=F.lit(1))
    return upsert_table(rows, f"{database}.{name}", f"{run}/{name}", N.row_identity(), UPSERTED[name])


def _load_tables(spark: SparkSession, lines: dict[str, DataFrame], run: str, database: str) -> dict[str, DataFrame]:
    """The quarantine and the four tables after a load of the given lines."""
    # Each export is parsed once; the parse feeds the quarantine and the tables.
    doc = F.col("doc")
    parsed = {e: _parsed(lines[e], *VALUES[e](doc), *([doc] if e == "receipts" else [])) for e in L.EXPORTS}
    try:
        quarantine = write_table(reduce(DataFrame.unionByName, map(_rejected, parsed.values())), f"{run}/quarantine")
        kept = {e: _kept(df) for e, df in parsed.items()}
        return {"quarantine": quarantine, **_side_by_side(spark, {
            "receipts": lambda: _replace_receipts(kept["receipts"], database, run),
            "receipt_items": lambda: _replace_items(kept["receipts"], lines["receipts"], database, run),
            "brands": lambda: _upsert("brands", kept["brands"], database, run),
            "users": lambda: _upsert("users", kept["users"], database, run)})}
    finally:
        for df in parsed.values():
            df.unpersist()


def load_exports(spark: SparkSession, lines: dict[str, DataFrame], out_root: str) -> LoadResult:
    """Run one load of the given landed lines (one DataFrame per export) into the tables of `out_root`."""
    run, database = new_run_dir(out_root), database_for(spark, out_root)
    tables = _load_tables(spark, lines, run, database)
    # The totals were written with the rows, so no line is read again for them.
    total = lambda path, column: spark.read.parquet(f"{run}/{path}").agg(F.coalesce(F.sum(column), F.lit(0))).scalar()
    recon = write_table(reconcile(tables, {
        "receipts": total("receipts", "lines"), "receipt_items": total("receipts", "items"),
        **{name: total(f"{name}/incoming", "lines") for name in UPSERTED}}), f"{run}/reconciliation")
    return LoadResult(run, database, tables, recon)


def reconcile(tables: dict[str, DataFrame], attempted: dict[str, int]) -> DataFrame:
    """One row per table: attempted input rows and loaded rows with a key."""
    parts = [tables[n].agg(F.count(TABLE_KEYS[n]).alias("loaded"))
             .select(F.lit(n).alias("table_name"), F.lit(attempted[n]).cast("bigint").alias("attempted"), "loaded")
             for n in TABLE_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _lines(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = ExportTables(spark, root)
    return {e: t.lines(e) for e in L.EXPORTS}


def load_exports_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Load the exports under `root`; return the reconciliation."""
    return load_exports(spark, _lines(spark, root), out_root or output_root(spark, root)).reconciliation


def _load_one(spark: SparkSession, root: str, export: str, out_root: str | None, load, values: list[Column] | None = None) -> DataFrame:
    """Quarantine the lines of one export that do not parse and give the others to `load`,
    with `values` of their documents, by default those of the export's table."""
    out = out_root or output_root(spark, root)
    run, database = new_run_dir(out), database_for(spark, out)
    parsed = _parsed(ExportTables(spark, root).lines(export), *(values or VALUES[export](F.col("doc"))))
    try:
        write_table(_rejected(parsed), f"{run}/quarantine")
        return load(_kept(parsed), database, run)
    finally:
        parsed.unpersist()


def load_receipts(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Quarantine the receipt lines that do not parse, replace the receipts
    table by the last version of every receipt and return it."""
    return _load_one(spark, root, "receipts", out_root, _replace_receipts)


def load_users(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Quarantine the user lines that do not parse, upsert the last version
    of every user into the users table and return it: users that these lines
    lack stay in it."""
    return _load_one(spark, root, "users", out_root, lambda *args: _upsert("users", *args))


def load_brands(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """As load_users, for brands."""
    return _load_one(spark, root, "brands", out_root, lambda *args: _upsert("brands", *args))


def load_receipt_items(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Replace the wide receipt_items table (one typed column per inferred item
    key) and return it."""
    lines = ExportTables(spark, root).lines("receipts")
    return _load_one(spark, root, "receipts", out_root, lambda kept, *args: _replace_items(kept, lines, *args), [F.col("doc")])


def reload_latest_export(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Load everything before each export's newest export date, then rerun
    with only the newest date's lines; return row counts after the rerun."""
    # A folder of its own, so that the first load finds no tables.
    out = new_run_dir(out_root or output_root(spark, root))
    t = ExportTables(spark, root)
    before, newest = {}, {}
    for e in L.EXPORTS:
        df = t.lines(e).withColumn("_d", L.export_date(F.col("file_name")))
        last = df.agg(F.max("_d")).scalar()
        before[e] = df.where(F.col("_d") < last).drop("_d")
        newest[e] = df.where(F.col("_d") == last).drop("_d")
    load_exports(spark, before, out)
    second = load_exports(spark, newest, out)
    return reduce(DataFrame.unionByName, [
        second.tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n in TABLE_NAMES])


def load_by_date(spark: SparkSession, lines: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Load one export date after the other into the tables of `out_root`.

    One row per date and table (receipts, users, brands): of the rows with an id,
    how many the load inserted, changed, left unchanged and removed.
    """
    database = database_for(spark, out_root)
    # Divided by date once, so that each load reads its own lines only.
    dated, divided = {}, new_run_dir(out_root)
    for e, df in lines.items():
        df = df.withColumn("export_date", L.export_date(F.col("file_name"))).where(F.col("export_date").isNotNull())
        df.write.mode("errorifexists").partitionBy("export_date").parquet(f"{divided}/{e}")
        dated[e] = spark.read.schema(df.schema).parquet(f"{divided}/{e}")
    # One row per export date.
    dates = sorted(r[0] for r in reduce(DataFrame.union, [df.select("export_date") for df in dated.values()]).distinct().collect())
    names, states = ("receipts", "users", "brands"), []
    for number, date in enumerate(dates):
        day = {e: df.where(F.col("export_date") == F.lit(date)).drop("export_date") for e, df in dated.items()}
        tables = _load_tables(spark, day, new_run_dir(out_root), database)
        # Each table as it is now; its files stay as they are when later loads switch to others.
        states += [tables[name].where(F.col("_id").isNotNull())
                   .select(F.lit(name).alias("table_name"), F.lit(number).alias("load"), "_id", F.to_json(F.struct("*")).alias("row"))
                   for name in names]
    loads = spark.createDataFrame([(n, d, name) for n, d in enumerate(dates) for name in names], "load int, export_date date, table_name string")
    if not states:
        return loads.selectExpr("export_date", "table_name", *[f"0L AS {c}" for c in ("inserted", "changed", "unchanged", "removed")])
    # Each row is what its load left and what the next load found.
    none = F.lit(None).cast("string")
    ends = F.array(F.struct("load", "row", none.alias("earlier")),
                   F.struct((F.col("load") + 1).alias("load"), none.alias("row"), F.col("row").alias("earlier")))
    pairs = (reduce(DataFrame.union, states).select("table_name", "_id", F.inline(ends))
             .groupBy("table_name", "load", "_id").agg(F.max("row").alias("row"), F.max("earlier").alias("earlier")))
    count = lambda test: F.count(F.when(test, 1))
    same, both = F.col("row") == F.col("earlier"), F.col("row").isNotNull() & F.col("earlier").isNotNull()
    changes = pairs.groupBy("table_name", "load").agg(
        count(F.col("earlier").isNull()).alias("inserted"), count(both & ~same).alias("changed"),
        count(same).alias("unchanged"), count(F.col("row").isNull()).alias("removed"))
    return loads.join(changes, ["table_name", "load"], "left").na.fill(0).drop("load").select("export_date", "table_name", *changes.columns[2:])


def weekly_load_changes(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The exports under `root` loaded date by date, as in weekly operation, and what each load changed."""
    out = new_run_dir(out_root or output_root(spark, root))
    return write_table(load_by_date(spark, _lines(spark, root), out), f"{out}/changes")


def missing_values_reports(spark: SparkSession, root: str, out_root: str | None = None,
                           fmt: str = "parquet") -> DataFrame:
    """Load the exports, then write a missing-values report per table at
    `<run>/<table>_missing_values_report`; return all reports stacked."""
    result = load_exports(spark, _lines(spark, root), out_root or output_root(spark, root))
    reports = []
    for name in TABLE_NAMES:
        rep = Q.missing_values_report(result.tables[name])
        written = write_report(rep, f"{result.run_dir}/{name}", fmt)
        reports.append(written.select(F.lit(name).alias("table_name"), "column_name", "missing_values",
                                      "percentage_missing"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
