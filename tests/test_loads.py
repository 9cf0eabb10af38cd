"""The load runs: written tables, reconciliation, reruns and reloads."""

from __future__ import annotations

import datetime as dt
import threading
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import normalize as N
from ledgerline.plans import loads
from ledgerline.plans.context import ExportTables
from ledgerline.sinks.tables import database_for, replace_table, upsert_table
from ledgerline.sources import lines as L

from . import model
from .helpers import dict_rows, rows_of


def test_load_exports_reconciles_and_reruns(spark, odd, scratch_dir):
    lines = {e: ExportTables(spark, odd).lines(e) for e in L.EXPORTS}
    first = loads.load_exports(spark, lines, scratch_dir)
    attempted = {e: len(model.docs(odd, e)) for e in L.EXPORTS}
    items = model.items(odd)
    want = {
        "receipts": (attempted["receipts"], sum(r["_id"] is not None for r in model.receipts(odd))),
        "receipt_items": (len(items), len(items)),
        "brands": (attempted["brands"], sum(r["_id"] is not None for r in model.brands(odd))),
        "users": (attempted["users"], sum(r["_id"] is not None for r in model.users(odd))),
    }
    got = {r.table_name: (r.attempted, r.loaded) for r in first.reconciliation.collect()}
    assert got == want
    assert rows_of(first.tables["receipts"]) == dict_rows(model.receipts(odd), N.RECEIPT_COLUMNS)
    assert first.tables["quarantine"].count() > 0

    second = loads.load_exports(spark, lines, scratch_dir)
    assert second.run_dir != first.run_dir
    for name in ("receipts", "receipt_items", "users", "brands", "quarantine"):
        assert rows_of(second.tables[name]) == rows_of(first.tables[name])
    assert rows_of(second.reconciliation) == rows_of(first.reconciliation)


def _export_date(row):
    return dt.date.fromisoformat(row["file_name"].split("/")[2])


def _newest_split(rows):
    d = _export_date
    last = max(d(r) for r in rows)
    return [r for r in rows if d(r) < last], [r for r in rows if d(r) == last]


def test_reload_latest_export(spark, odd, scratch_dir):
    out = {r.table_name: r.row_count for r in loads.reload_latest_export(spark, odd, scratch_dir).collect()}

    def keep(rows, to_row):
        return model.keep_last([dict(r, doc=model.parse(r["line"])[0]) for r in rows
                                if model.parse(r["line"])[1] is None], to_row)[0]

    r_before, r_new = _newest_split(model.read_lines(odd, "receipts"))
    assert out["receipts"] == len(keep(r_new, model.receipt_row))
    n_items = sum(len(model.item_objects(model.parse(r["line"])[0])) for r in r_new if model.parse(r["line"])[1] is None)
    assert out["receipt_items"] == n_items
    for export, to_row in (("users", model.user_row), ("brands", model.brand_row)):
        before, new = _newest_split(model.read_lines(odd, export))
        old_rows, new_rows = keep(before, to_row), keep(new, to_row)
        new_ids = {r["_id"] for r in new_rows if r["_id"] is not None}
        merged = [r for r in old_rows if r["_id"] is None or r["_id"] not in new_ids] + new_rows
        assert out[export] == len(merged), export


def test_missing_values_reports(spark, odd, scratch_dir):
    rep = loads.missing_values_reports(spark, odd, scratch_dir)
    rows = {(r.table_name, r.column_name): (r.missing_values, r.percentage_missing) for r in rep.collect()}
    receipts = model.receipts(odd)
    n = len(receipts)
    for c in ("bonusPointsEarned", "pointsEarned", "purchasedItemCount"):
        assert rows[("receipts", c)] == (n, 100.0)
    miss = sum(r["purchaseDate"] is None for r in receipts)
    assert rows[("receipts", "purchaseDate")][0] == miss
    assert abs(rows[("receipts", "purchaseDate")][1] - miss / n * 100) < 1e-9
    users = model.users(odd)
    assert rows[("users", "lastLogin")][0] == sum(u["lastLogin"] is None for u in users)
    assert {t for t, _ in rows} == {"receipts", "receipt_items", "brands", "users"}


def test_missing_values_report_of_empty_table(spark):
    from ledgerline.operators.quality import missing_values_report
    empty = spark.createDataFrame([], "a string, b double")
    got = {r.column_name: (r.missing_values, r.percentage_missing) for r in missing_values_report(empty).collect()}
    assert got == {"a": (0, None), "b": (0, None)}


def test_missing_values_counts_nan_in_floating_columns(spark):
    from ledgerline.operators.quality import missing_values_report
    df = spark.createDataFrame([(None, float("nan")), ("", 1.0), ("x", None), ("y", 2.0)], "a string, b double")
    got = {r.column_name: (r.missing_values, r.percentage_missing) for r in missing_values_report(df).collect()}
    assert got == {"a": (1, 25.0), "b": (2, 50.0)}


def test_upserted_table_keeps_absent_rows_and_replaces_touched_buckets_only(spark, scratch_dir):
    database = database_for(spark, scratch_dir)
    schema = "_id string, v string, file_name string, line_no long"
    show = lambda df: sorted(((r._id, r.v) for r in df.collect()), key=repr)
    load = lambda rows, run: upsert_table(spark.createDataFrame(rows, schema), f"{database}.t", f"{scratch_dir}/{run}", N.row_identity(), ["_id", "v"])
    old = load([("u1", "a", "f1", 1), ("u2", "b", "f1", 2), (None, "n1", "f1", 3)], "run1")
    new = load([("u1", "A", "f2", 1), (None, "n2", "f2", 2)], "run2")
    assert show(new) == show(spark.table(f"{database}.t")) == [("u1", "A"), ("u2", "b"), (None, "n1"), (None, "n2")]
    # Who reads the earlier table goes on with it.
    assert show(old) == [("u1", "a"), ("u2", "b"), (None, "n1")]
    # The same lines again change nothing, and a load without lines neither.
    assert show(load([("u1", "A", "f2", 1), (None, "n2", "f2", 2)], "run3")) == show(new)
    assert show(load([], "run4")) == show(new)
    written = {p.name for p in Path(f"{scratch_dir}/run3/merged").glob("bucket=*")}
    assert 1 <= len(written) <= 2


def test_replaced_table_shows_the_earlier_rows_until_the_switch(spark, scratch_dir):
    name = f"{database_for(spark, scratch_dir)}.t"
    first = replace_table(spark.range(3), name, f"{scratch_dir}/run1")
    broken = spark.range(3).select(F.raise_error(F.lit("stopped for the test")).alias("id"))
    with pytest.raises(Exception):
        replace_table(broken, name, f"{scratch_dir}/run2")
    assert spark.table(name).count() == 3
    replace_table(spark.range(5).select(F.lit("x").alias("a.b")), name, f"{scratch_dir}/run3")
    assert spark.table(name).columns == ["a.b"] and spark.table(name).count() == 5
    assert first.count() == 3


def test_keep_last_follows_export_order_not_input_order(spark):
    rows = [("r1", "exports/x/2021-01-04/b.json.gz", 1, "2021-01-04 01:00:00", "late file"),
            ("r1", "exports/x/2021-01-04/a.json.gz", 9, "2021-01-04 01:00:00", "same landing, earlier file"),
            ("r1", "exports/x/2020-12-28/z.json.gz", 5, "2021-01-05 00:00:00", "landed last"),
            (None, "exports/x/2021-01-04/a.json.gz", 2, "2021-01-04 01:00:00", "no id"),
            (None, "exports/x/2021-01-04/a.json.gz", 2, "2021-01-04 01:00:00", "no id")]
    df = (spark.createDataFrame(rows, "_id string, file_name string, line_no bigint, landed_at string, v string")
          .withColumn("landed_at", F.to_timestamp("landed_at")))
    got = sorted(((r._id, r.v) for r in N.keep_last(df.repartition(3)).collect()), key=lambda t: (t[0] or "", t[1]))
    assert got == [(None, "no id"), ("r1", "landed last")]


def test_load_users_twice_gives_equal_tables_and_keeps_absent_users(spark, odd, scratch_dir):
    first = loads.load_users(spark, odd, scratch_dir)
    assert first.where("_id IS NULL").count() > 0
    assert rows_of(loads.load_users(spark, odd, scratch_dir)) == rows_of(first)
    # A made-up user that no export mentions stays after the next load.
    extra = spark.createDataFrame([("zz-only-earlier", "WI", 1, None, "consumer", 1, "f", 1)],
                                  "_id string, state string, createdDate long, lastLogin long, role string, active long, file_name string, line_no long")
    upsert_table(extra.withColumns({"landed_at": F.current_timestamp(), "lines": F.lit(1).cast("long")}),
                 f"{database_for(spark, scratch_dir)}.users", f"{scratch_dir}/extra", N.row_identity(), N.USER_COLUMNS)
    again = loads.load_users(spark, odd, scratch_dir)
    assert again.where("_id = 'zz-only-earlier'").count() == 1
    assert again.count() == first.count() + 1


def test_changes_of_loads_date_by_date(spark, odd, scratch_dir):
    dates = sorted({_export_date(r) for e in L.EXPORTS for r in model.read_lines(odd, e)})[:3]
    lines = {e: df.where(L.export_date(F.col("file_name")) <= dates[-1]) for e, df in loads._lines(spark, odd).items()}
    got = {(r.export_date, r.table_name): tuple(r)[2:] for r in loads.load_by_date(spark, lines, scratch_dir).collect()}
    rows = {e: model.docs(odd, e) for e in L.EXPORTS}
    made = {"receipts": model.receipt_row, "users": model.user_row, "brands": model.brand_row}
    tables, want = {e: {} for e in L.EXPORTS}, {}
    for date in dates:
        for e in L.EXPORTS:
            new = {t["_id"]: t for t in model.keep_last([r for r in rows[e] if _export_date(r) == date], made[e])[0] if t["_id"] is not None}
            old, after = tables[e], new if e == "receipts" else {**tables[e], **new}
            both = after.keys() & old.keys()
            same = sum(after[k] == old[k] for k in both)
            want[(date, e)] = (len(after.keys() - old.keys()), len(both) - same, same, len(old.keys() - after.keys()))
            tables[e] = after
    assert got == want


def test_tables_of_a_load_are_written_at_the_same_time(spark, odd, scratch_dir, monkeypatch):
    # Each upsert waits for the other to begin.
    both, upsert = threading.Barrier(2, timeout=60), loads._upsert
    monkeypatch.setattr(loads, "_upsert", lambda *args: both.wait() >= 0 and upsert(*args))
    lines = {e: ExportTables(spark, odd).lines(e) for e in L.EXPORTS}
    assert loads.load_exports(spark, lines, scratch_dir).reconciliation.count() == 4
