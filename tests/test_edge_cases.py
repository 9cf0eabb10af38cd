"""Hand-written export lines with answers worked out by hand.

All lines below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.functions.json import INTEGER, REAL, TEXT
from ledgerline.operators import business as Bu
from ledgerline.operators import items as I
from ledgerline.operators import normalize as N
from ledgerline.operators import quality as Q
from ledgerline.plans import loads
from ledgerline.sources import lines as L

RECEIPT_LINES = [
    'junk{"_id":{"$oid":"r1"},"userId":"u1","rewardsReceiptStatus":"REJECTED","totalSpent":"5.00",'
    '"rewardsReceiptItemList":[{"barcode":"a","qty":1}]}tail',
    '{"_id":{"$oid":"r1"},"userId":"u1","createDate":{"$date":1611000000000},"purchaseDate":{"$date":1610900000000},'
    '"rewardsReceiptStatus":"FINISHED","totalSpent":"20.00","pointsEarned":"5.0","rewardsReceiptItemList":'
    '[{"barcode":"b","qty":5,"flag":true,"mix":1},{"qty":2,"mix":1.5,"weight":1.0,"note":null}]}',
    '{"_id":{"$oid":"r2"},"userId":"u2","createDate":{"$date":1612000000000},"rewardsReceiptStatus":"FINISHED"}',
    '{"_id":{"$oid":"r3"},"userId":"ghost","purchaseDate":{"$date":1610900000000},"rewardsReceiptStatus":"REJECTED",'
    '"totalSpent":"100.00","rewardsReceiptItemList":[{}]}',
    '{"_id":{"$oid":"r4"},"rewardsReceiptStatus":"SUBMITTED","totalSpent":10,"rewardsReceiptItemList":[]}',
    '{"_id":{"$oid":"r5"},"userId":"u2","createDate":{"$date":1600000000000},"purchaseDate":{"$date":1599900000000},'
    '"rewardsReceiptStatus":"finished","totalSpent":"20.00"}',
    "no braces",
    '{"a":1}{"a":2}',
    "}{",
    "{'a':1}",
    '{"a":1},{"a":2}',
    '{"a":1}]}',
]
USER_LINES = [
    '{"_id":{"$oid":"u1"},"state":"XX","role":"staff","active":false}',
    '{"_id":{"$oid":"u1"},"state":"WI","lastLogin":{"$date":1610000000000},"active":true}',
    '{"_id":{"$oid":"u2"},"lastLogin":{"$date":1600000000000}}',
    '{"_id":{"$oid":"u3"},"active":true}',
]
BRAND_LINES = [
    '{"_id":{"$oid":"b1"},"name":"Acme","cpg":{"$ref":"Makers","$id":{"$oid":"c1"}},"topBrand":true}',
    '{"_id":{"$oid":"b2"},"brandCode":"","cpg":{}}',
    '{"name":"no id"}',
    '{"name":"no id"}',
]


def landed(spark, export, lines, date="2021-01-04"):
    rows = [(export, f"exports/{export}/{date}/{export}-p000-00.json.gz", i + 1,
             dt.datetime(2021, 1, 4, 1, 0, 0), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "export string, file_name string, line_no bigint, landed_at timestamp, "
                                       "line string")


@pytest.fixture(scope="module")
def t(spark):
    class T:
        pass
    x = T()
    x.r_lines = landed(spark, "receipts", RECEIPT_LINES)
    x.u_lines = landed(spark, "users", USER_LINES)
    x.b_lines = landed(spark, "brands", BRAND_LINES)
    x.receipts = N.receipts_table(x.r_lines)
    x.users = N.users_table(x.u_lines)
    x.brands = N.brands_table(x.b_lines)
    x.docs = L.parsed_documents(x.r_lines)
    return x


def test_parse_and_quarantine(t):
    assert L.parsed_documents(t.r_lines).count() == 6
    reasons = sorted(r.reason for r in L.quarantine_bad_lines(t.r_lines).collect())
    assert reasons == ["bad_json"] * 5 + ["no_json"]


def test_item_schema_and_rows(t):
    schema = [(r.position, r.field, r.type) for r in I.infer_item_schema(t.docs).orderBy("position").collect()]
    assert schema == [(1, "barcode", TEXT), (2, "qty", INTEGER), (3, "flag", INTEGER), (4, "mix", TEXT),
                      (5, "weight", REAL), (6, "note", TEXT)]
    ids = sorted((r.item_id, r.receipt_id) for r in I.assign_item_ids(t.docs).collect())
    assert ids == [(1, "r1"), (2, "r1"), (3, "r1"), (4, "r3")]


def test_tables(t):
    assert t.receipts.count() == 5
    r1 = t.receipts.where("_id = 'r1'").first()
    assert (r1.rewardsReceiptStatus, r1.totalSpent, r1.pointsEarned) == ("FINISHED", 20.0, None)
    assert t.receipts.where("_id = 'r2'").first().totalSpent == 0.0
    brands = {(r._id, r.cpg, r.topBrand) for r in t.brands.collect()}
    assert brands == {("b1", "Makers: c1", 1), ("b2", ": ", 0), (None, None, 0)}
    assert t.brands.count() == 4
    users = {r._id: r for r in t.users.collect()}
    assert len(users) == 3
    assert (users["u1"].state, users["u1"].role, users["u1"].active) == ("WI", None, 1)
    assert users["u2"].active == 0


def test_business_answers(t):
    avg = {r.rewardsReceiptStatus: r.average_spend for r in Bu.avg_spend_by_status(t.receipts).collect()}
    assert avg == {"FINISHED": 10.0, "REJECTED": 100.0}
    cnt = {r.rewardsReceiptStatus: r.item_count for r in Bu.item_count_by_status(t.docs).collect()}
    assert cnt == {"FINISHED": 3, "REJECTED": 1}


def test_quality_checks(t):
    assert tuple(Q.receipts_missing_fields(t.receipts).first()) == (2, 1, 2, 0)
    assert Q.users_without_receipts(t.users, t.receipts).first()[0] == 1
    assert Q.users_never_logged_in(t.users).first()[0] == 1
    assert Q.orphan_receipts(t.receipts, t.users).first()[0] == 1
    assert tuple(Q.unusual_receipt_amounts(t.receipts).first()) == (2, 100.0)
    recent = [tuple(r) for r in Q.inactive_users_recent_receipts(t.users, t.receipts, "2021-02-01").collect()]
    assert recent == [("u2", 1, 1612000000000)]
    report = {r.column_name: (r.missing_values, round(r.percentage_missing, 4))
              for r in Q.missing_values_report(t.users).collect()}
    assert report["lastLogin"] == (1, 33.3333)


def test_orphan_count_follows_not_in(spark, t):
    # A user row without an id makes NOT IN unknown for every receipt.
    with_null = t.users.unionByName(spark.createDataFrame(
        [(None, None, None, None, None, 0)], t.users.schema))
    assert Q.orphan_receipts(t.receipts, with_null).first()[0] == 0
    # With no users at all every receipt counts, null userId included.
    assert Q.orphan_receipts(t.receipts, t.users.limit(0)).first()[0] == 5


def test_no_qualifying_rows_gives_nulls(spark):
    complete = spark.createDataFrame([("r", "u", 1, 5.0)], "_id string, userId string, purchaseDate bigint, "
                                                           "totalSpent double")
    assert tuple(Q.receipts_missing_fields(complete).first()) == (0, None, None, None)
    assert tuple(Q.unusual_receipt_amounts(complete).first()) == (0, None)


def test_amount_rules(spark):
    lines = ['{"_id":{"$oid":"a"},"totalSpent":null}', '{"_id":{"$oid":"b"},"totalSpent":"abc"}',
             '{"_id":{"$oid":"c"},"totalSpent":"nan"}', '{"_id":{"$oid":"d"},"totalSpent":NaN}',
             '{"_id":{"$oid":"e"},"totalSpent":" 1.5e1 "}', '{"_id":{"$oid":"f"},"totalSpent":"1,234.50"}',
             '{"_id":{"$oid":"g"},"totalSpent":7}', '{"_id":{"$oid":"h"},"totalSpent":"Infinity"}']
    got = {r._id: r.totalSpent for r in N.receipts_table(landed(spark, "receipts", lines)).collect()}
    assert got == {"a": 0.0, "b": None, "c": None, "d": None, "e": 15.0, "f": None, "g": 7.0, "h": None}


def test_second_load_replaces_receipts_and_upserts_users(spark, t, scratch_dir):
    first = loads.load_exports(spark, {"receipts": t.r_lines, "users": t.u_lines, "brands": t.b_lines},
                               scratch_dir)
    recon = {r.table_name: (r.attempted, r.loaded) for r in first.reconciliation.collect()}
    assert recon == {"receipts": (6, 5), "receipt_items": (4, 4), "users": (4, 3), "brands": (4, 2)}
    only_r2 = landed(spark, "receipts", [RECEIPT_LINES[2]], "2021-01-11")
    only_u2 = landed(spark, "users", ['{"_id":{"$oid":"u2"},"active":true}'], "2021-01-11")
    second = loads.load_exports(spark, {"receipts": only_r2, "users": only_u2, "brands": t.b_lines.limit(0)},
                                scratch_dir)
    assert second.tables["receipts"].count() == 1
    assert second.tables["receipt_items"].count() == 0
    users = {r._id: r.active for r in second.tables["users"].collect()}
    assert users == {"u1": 1, "u2": 1, "u3": 1}
    assert second.tables["brands"].where(F.col("_id").isNotNull()).count() == 2


def test_non_finite_tokens_count_only_as_values(spark):
    # Lines made up for the test.
    lines = {'{"a":12Infinity}': False, '{"a":Infinity5}': False, '{NaN:1}': False,
             '{"a":NaN,"b":[-Infinity, NaN ]}': True, '{"a":"NaN, Infinity"}': True}
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    doc = J.parse_single_object(F.col("line"))
    assert {r[0]: r[1] for r in df.select("line", doc.isNotNull()).collect()} == lines
    text = spark.createDataFrame([('{"userId":NaN}',)], "line string").select(J.get_string(doc, "$.userId")).first()[0]
    assert text is None


def test_nan_is_a_number_without_a_value(spark):
    # Made-up receipt lines with bare NaN tokens.
    lines = ['{"_id":{"$oid":"a"},"rewardsReceiptItemList":[{"w":NaN,"n":1.5},{"w":2.5}]}', '{"_id":{"$oid":"b"},"rewardsReceiptItemList":NaN}']
    docs = L.parsed_documents(landed(spark, "receipts", lines))
    assert [(r.field, r.type) for r in I.infer_item_schema(docs).orderBy("position").collect()] == [("w", REAL), ("n", REAL)]
    ids = I.assign_item_ids(docs)
    assert sorted(r.value for r in I.item_fields_long(ids).where("field = 'w'").collect()) == ["2.5", "NaN"]
    assert sorted((r.w for r in I.receipt_items_table(ids, [("w", REAL)]).collect()), key=str) == [2.5, None]
    problems = {(r.line_no, r.field, r.problem) for r in Q.validate_receipt_documents(docs).collect()}
    assert (2, "rewardsReceiptItemList", "bad_items") in problems
    assert not any(p == "nested_item_value" for _, _, p in problems)


def test_items_of_surviving_versions_only(t):
    every, last = I.item_rows(t.docs), I.item_rows(t.docs, survivors_only=True)
    assert (every.where("receipt_id = 'r1'").count(), last.where("receipt_id = 'r1'").count()) == (3, 2)


def test_reads_of_many_fields_stay_in_code_that_the_jvm_compiles(spark):
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "65535")
    L.with_parse(landed(spark, "receipts", ['{"a": 1}']))
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_lines_of_one_partition_are_parsed_by_many_tasks(spark):
    lines = landed(spark, "receipts", ['{"a": %d}' % i for i in range(100)]).coalesce(1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = L.with_parse(lines).select(F.spark_partition_id().alias("task")).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert tasks > 1
