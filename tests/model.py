"""A small, single-process model of the export load, for tests.

It reads the landed-lines tables with pyarrow and applies the load rules line
by line with Python's json module. It is slow and only meant for the small
test tables; the Spark jobs are compared against it.
"""

from __future__ import annotations

import json
import math
import re

import pyarrow.parquet as pq

TABLES = {"receipts": "receipt_lines", "users": "user_lines", "brands": "brand_lines"}

_DECIMAL = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def read_lines(root, export):
    """Distinct lines of one export, in export order."""
    t = pq.read_table(f"{root}/{TABLES[export]}.parquet").to_pylist()
    seen = {}
    for r in t:
        seen[(r["file_name"], r["line_no"])] = r
    rows = sorted(seen.values(), key=lambda r: (r["landed_at"], r["file_name"], r["line_no"]))
    for r in rows:
        r["export"] = export
    return rows


def parse(line):
    """(document, reason): reason is None when the line is kept."""
    s = line.strip()
    if "{" not in s or "}" not in s:
        return None, "no_json"
    sl = s[s.find("{"): s.rfind("}") + 1]
    try:
        d = json.loads(sl)
    except ValueError:
        return None, "bad_json"
    if not isinstance(d, dict):
        return None, "bad_json"
    return d, None


def docs(root, export):
    """Kept lines of an export in export order, each with its `doc` and `json`."""
    out = []
    for r in read_lines(root, export):
        d, reason = parse(r["line"])
        if reason is None:
            s = r["line"].strip()
            r = dict(r, doc=d, json=s[s.find("{"): s.rfind("}") + 1])
            out.append(r)
    return out


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def oid(d, k="_id"):
    v = d.get(k)
    if isinstance(v, dict) and isinstance(v.get("$oid"), str):
        return v["$oid"]
    return None


def date(d, k):
    v = d.get(k)
    if isinstance(v, dict) and is_int(v.get("$date")):
        return v["$date"]
    return None


def string(d, k):
    v = d.get(k)
    return v if isinstance(v, str) else None


def number(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, str) and _DECIMAL.match(v):
        f = float(v)
        return f if math.isfinite(f) else None
    return None


def amount(d, k):
    if d.get(k) is None:
        return 0.0
    return number(d[k])


def flag(d, k):
    v = d.get(k)
    if v is None:
        return 0
    if isinstance(v, bool):
        return int(v)
    if is_int(v):
        return v
    return None


def receipt_row(d, fill_points=False):
    row = {
        "_id": oid(d), "bonusPointsEarned": None, "bonusPointsEarnedReason": None,
        "createDate": date(d, "createDate"), "dateScanned": date(d, "dateScanned"),
        "finishedDate": date(d, "finishedDate"), "modifyDate": date(d, "modifyDate"),
        "purchaseDate": date(d, "purchaseDate"), "pointsAwardedDate": None, "pointsEarned": None,
        "purchasedItemCount": None, "rewardsReceiptStatus": string(d, "rewardsReceiptStatus"),
        "totalSpent": amount(d, "totalSpent"), "userId": string(d, "userId"),
    }
    if fill_points:
        row.update(bonusPointsEarned=number(d.get("bonusPointsEarned")),
                   bonusPointsEarnedReason=string(d, "bonusPointsEarnedReason"),
                   pointsAwardedDate=date(d, "pointsAwardedDate"),
                   pointsEarned=number(d.get("pointsEarned")),
                   purchasedItemCount=number(d.get("purchasedItemCount")))
    return row


def user_row(d):
    return {"_id": oid(d), "state": string(d, "state"), "createdDate": date(d, "createdDate"),
            "lastLogin": date(d, "lastLogin"), "role": string(d, "role"), "active": flag(d, "active")}


def brand_row(d):
    cpg = None
    c = d.get("cpg")
    if isinstance(c, dict):
        ref = c.get("$ref") if isinstance(c.get("$ref"), str) else ""
        i = c.get("$id")
        o = i.get("$oid") if isinstance(i, dict) and isinstance(i.get("$oid"), str) else ""
        cpg = f"{ref}: {o}"
    return {"_id": oid(d), "barcode": string(d, "barcode"), "brandCode": string(d, "brandCode"),
            "category": string(d, "category"), "categoryCode": string(d, "categoryCode"),
            "cpg": cpg, "topBrand": flag(d, "topBrand"), "name": string(d, "name")}


def keep_last(rows_with_docs, to_row):
    """Typed rows: the last per non-null _id, every null-_id row."""
    by_id, nulls = {}, []
    for r in rows_with_docs:
        t = to_row(r["doc"])
        if t["_id"] is None:
            nulls.append(t)
        else:
            by_id[t["_id"]] = (r, t)
    return [t for _, t in by_id.values()] + nulls, {k: r for k, (r, _) in by_id.items()}


def receipts(root, fill_points=False):
    return keep_last(docs(root, "receipts"), lambda d: receipt_row(d, fill_points))[0]


def kept_receipt_lines(root):
    """Per non-null receipt id, the kept line (with its doc)."""
    return keep_last(docs(root, "receipts"), receipt_row)[1]


def users(root):
    return keep_last(docs(root, "users"), user_row)[0]


def brands(root):
    return keep_last(docs(root, "brands"), brand_row)[0]


def item_objects(doc):
    """(item_index, item) for each object element of the item list."""
    lst = doc.get("rewardsReceiptItemList")
    if not isinstance(lst, list):
        return []
    return [(i, x) for i, x in enumerate(lst) if isinstance(x, dict)]


def items(root):
    """Item rows of every receipt version, numbered 1..n in export order."""
    out, n = [], 0
    for r in docs(root, "receipts"):
        for i, it in item_objects(r["doc"]):
            n += 1
            out.append({"item_id": n, "receipt_id": oid(r["doc"]), "file_name": r["file_name"],
                        "line_no": r["line_no"], "item_index": i, "item": it,
                        "landed_at": r["landed_at"]})
    return out


def value_class(v):
    if isinstance(v, bool) or is_int(v):
        return "INTEGER"
    if isinstance(v, float):
        return "REAL"
    return "TEXT"
