"""Item rows, ids, inferred schema and long form against the model."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.operators import items as I
from ledgerline.sources import lines as L

from . import model


def receipt_docs(spark, root):
    return L.parsed_documents(L.unique_lines(L.read_lines(spark, root, "receipts")))


@pytest.mark.parametrize("which", ["odd", "small"])
def test_assign_item_ids(spark, which, request):
    root = request.getfixturevalue(which)
    got = sorted((r.item_id, r.receipt_id, r.file_name, r.line_no, r.item_index)
                 for r in I.assign_item_ids(receipt_docs(spark, root)).collect())
    want = [(r["item_id"], r["receipt_id"], r["file_name"], r["line_no"], r["item_index"])
            for r in model.items(root)]
    assert got == want


def test_item_ids_do_not_depend_on_partitioning(spark, odd):
    docs = receipt_docs(spark, odd).repartition(3)
    got = sorted((r.item_id, r.file_name, r.line_no, r.item_index)
                 for r in I.assign_item_ids(docs).collect())
    want = [(r["item_id"], r["file_name"], r["line_no"], r["item_index"]) for r in model.items(odd)]
    assert got == want


def model_schema(root):
    order, classes = [], {}
    for r in model.docs(root, "receipts"):
        for _, it in model.item_objects(r["doc"]):
            for k, v in it.items():
                if k not in classes:
                    order.append(k)
                    classes[k] = {model.value_class(v)}
                else:
                    classes[k].add(model.value_class(v))
    return [(i + 1, k, classes[k].pop() if len(classes[k]) == 1 else "TEXT") for i, k in enumerate(order)]


@pytest.mark.parametrize("which", ["odd", "small"])
def test_infer_item_schema(spark, which, request):
    root = request.getfixturevalue(which)
    got = sorted((r.position, r.field, r.type) for r in I.infer_item_schema(receipt_docs(spark, root)).collect())
    assert got == model_schema(root)


def test_item_fields_long(spark, odd):
    ids = I.assign_item_ids(receipt_docs(spark, odd))
    got = sorted((r.item_id, r.field, r.value, r.value_class) for r in I.item_fields_long(ids).collect())

    def text(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return str(int(v))
        if isinstance(v, str):
            return v
        return json.dumps(v, separators=(",", ":"))

    want = sorted((r["item_id"], k, text(v), model.value_class(v))
                  for r in model.items(odd) for k, v in r["item"].items())
    assert got == want


def test_value_classes_on_made_up_items(spark):
    # Made-up receipt lines for the test.
    lines = [
        '{"_id":{"$oid":"r1"},"rewardsReceiptItemList":[{"b":"1","q":1,"f":true,"m":1},'
        '{"q":2,"m":1.5,"w":1.0,"n":null}, 7, "s", {}]}',
        '{"_id":{"$oid":"r2"},"rewardsReceiptItemList":{"not":"a list"}}',
        '{"_id":{"$oid":"r3"},"rewardsReceiptItemList":[{"Qty":1,"qty":2.5,"a.b":[1,2]}]}',
    ]
    df = spark.createDataFrame(
        [("receipts", "exports/receipts/2021-01-04/r.json.gz", i + 1, "2021-01-04 00:00:00", s)
         for i, s in enumerate(lines)],
        "export string, file_name string, line_no bigint, landed_at string, line string",
    ).withColumn("landed_at", __import__("pyspark.sql.functions", fromlist=["x"]).to_timestamp("landed_at"))
    docs = L.parsed_documents(df)
    schema = [(r.position, r.field, r.type) for r in I.infer_item_schema(docs).orderBy("position").collect()]
    assert schema == [(1, "b", J.TEXT), (2, "q", J.INTEGER), (3, "f", J.INTEGER), (4, "m", J.TEXT),
                      (5, "w", J.REAL), (6, "n", J.TEXT), (7, "Qty", J.INTEGER), (8, "qty", J.REAL),
                      (9, "a.b", J.TEXT)]
    ids = I.assign_item_ids(docs)
    assert sorted((r.item_id, r.receipt_id, r.item_index) for r in ids.collect()) == [
        (1, "r1", 0), (2, "r1", 1), (3, "r1", 4), (4, "r3", 0)]
    wide = I.receipt_items_table(ids, [(f, t) for _, f, t in schema])
    assert wide.columns == ["item_id", "receipt_id", "b", "q", "f", "m", "w", "n", "Qty", "qty_2", "a.b"]
    first = wide.where("item_id = 1").first()
    assert (first["b"], first["q"], first["f"], first["m"]) == ("1", 1, 1, "1")
    assert wide.where("item_id = 2").first()["w"] == 1.0


@pytest.mark.parametrize("which", ["odd", "small"])
def test_infer_item_schema_job_reads_key_order_from_lines(spark, which, request):
    from ledgerline.plans import jobs
    root = request.getfixturevalue(which)
    got = sorted((r.position, r.field, r.type) for r in jobs.infer_item_schema(spark, root).collect())
    assert got == model_schema(root)


def test_item_ids_do_not_depend_on_reused_shuffles(spark, odd):
    settings = {"spark.sql.exchange.reuse": "false", "spark.sql.execution.rangeExchange.sampleSizePerPartition": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        ids = sorted(r.item_id for r in I.assign_item_ids(receipt_docs(spark, odd)).select("item_id").collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert ids == list(range(1, len(ids) + 1))


def _mixed_docs(spark):
    """A receipt that landed twice, made up for the test; three elements of its item list are objects."""
    line = '{"_id": {"$oid": "r1"}, "rewardsReceiptItemList": [{"_": "x", "a": 1}, null, "{}", {}, 7, [{}], {"a": 2.5}]}'
    row = ("receipts", "exports/receipts/2021-01-04/a.json.gz", 0, dt.datetime(2021, 1, 4), line)
    return L.parsed_documents(spark.createDataFrame([row, row], "export string, file_name string, line_no bigint, landed_at timestamp, line string"))


def test_items_are_counted_without_going_through_their_values(spark):
    counted = _mixed_docs(spark).select(I.item_count(F.col("doc")).alias("n"))
    assert [r["n"] for r in counted.collect()] == [3, 3]
    assert "schema_of_variant" not in str(I.item_count(F.col("doc")))


def test_item_rows_tell_objects_apart_without_going_through_their_values(spark):
    found = I.item_rows(_mixed_docs(spark))
    assert sorted(r["item_index"] for r in found.collect()) == [0, 0, 3, 3, 6, 6]
    assert "schema_of_variant" not in str(I.object_elements(F.col("doc")))


def test_schema_drift_drops_copies_of_lines_before_their_items_become_rows(spark):
    drift = I.item_schema_drift(_mixed_docs(spark))
    assert sorted((r["field"], r["items_with_field"], r["type"]) for r in drift.collect()) == [("_", 1, J.TEXT), ("a", 2, J.TEXT)]
    copies = next(line for line in drift._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [file_name" in line)
    assert "field" not in copies


def test_items_become_rows_once_to_be_numbered(spark, small, capsys):
    I.assign_item_ids(receipt_docs(spark, small)).explain()
    assert capsys.readouterr().out.count("Generate explode(filter(") == 1
