"""Every batch job against a brute-force version computed with plain Python
over the single-process model of the load, on the table folder with nulls,
repeated rows and repeated keys."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import statistics
from collections import Counter, defaultdict

import pytest

from ledgerline.plans import jobs

from . import model
from .helpers import rows_of

DAY = 86_400_000


def utc_day(ms):
    return (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)).date()


def month(ms):
    return utc_day(ms).replace(day=1)


def norm(rows):
    def n(v):
        if isinstance(v, float):
            return round(v, 6)
        if isinstance(v, (list, tuple)):
            return tuple(n(x) for x in v)
        return v
    return sorted((tuple(n(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def m(odd):
    class M:
        pass
    x = M()
    x.root = odd
    x.R = model.receipts(odd)
    x.U = model.users(odd)
    x.B = model.brands(odd)
    x.kept = model.kept_receipt_lines(odd)
    x.items = model.items(odd)
    x.rdocs = model.docs(odd, "receipts")
    x.udocs = model.docs(odd, "users")
    return x


def got(spark, m, name, cols=None):
    df = getattr(jobs, name)(spark, m.root)
    return rows_of(df, cols)


def test_parse_and_quarantine(spark, m):
    want_kept, want_bad = [], []
    for e in ("receipts", "users", "brands"):
        for r in model.read_lines(m.root, e):
            d, reason = model.parse(r["line"])
            if reason is None:
                s = r["line"].strip()
                want_kept.append((e, r["file_name"], r["line_no"], s[s.find("{"): s.rfind("}") + 1]))
            else:
                want_bad.append((e, r["file_name"], r["line_no"], r["line"], reason))
    assert got(spark, m, "parse_export_lines") == norm(want_kept)
    assert got(spark, m, "quarantine_bad_lines") == norm(want_bad)


def _by_status(rows, statuses=("FINISHED", "REJECTED")):
    g = defaultdict(list)
    for r in rows:
        if r["rewardsReceiptStatus"] in statuses:
            g[r["rewardsReceiptStatus"]].append(r)
    return g


def test_business_answers(spark, m):
    avg = {}
    for s, rs in _by_status(m.R).items():
        vals = [r["totalSpent"] for r in rs if r["totalSpent"] is not None]
        avg[s] = sum(vals) / len(vals) if vals else None
    assert got(spark, m, "avg_spend_by_status") == norm(avg.items())
    status_of = {r["_id"]: r["rewardsReceiptStatus"] for r in m.R if r["_id"] is not None}
    cnt, qn, qs = Counter(), Counter(), defaultdict(float)
    for it in m.items:
        s = status_of.get(it["receipt_id"])
        if s in ("FINISHED", "REJECTED"):
            cnt[s] += 1
            q = it["item"].get("quantity")
            if isinstance(q, (int, float)) and not isinstance(q, bool):
                qn[s] += 1
                qs[s] += q
    assert got(spark, m, "item_count_by_status") == norm(cnt.items())
    assert got(spark, m, "quantity_by_status") == norm(
        (s, qn[s], qs[s] if qn[s] else None) for s in cnt)
    assert got(spark, m, "business_answers") == norm((s, avg[s], cnt.get(s, 0)) for s in avg)


def test_missing_fields(spark, m):
    q = [r for r in m.R if r["userId"] is None or r["purchaseDate"] is None or r["totalSpent"] is None]

    def counts(rows):
        if not rows:
            return (0, None, None, None)
        return (len(rows), sum(r["userId"] is None for r in rows), sum(r["purchaseDate"] is None for r in rows),
                sum(r["totalSpent"] is None for r in rows))
    assert got(spark, m, "receipts_missing_fields") == norm([counts(q)])
    g = defaultdict(list)
    for r in q:
        g[r["rewardsReceiptStatus"]].append(r)
    assert got(spark, m, "missing_fields_by_status") == norm((s,) + counts(rs) for s, rs in g.items())


def test_user_checks(spark, m):
    cutoff = int(dt.datetime(2021, 1, 30, tzinfo=dt.timezone.utc).timestamp() * 1000)
    inactive = {u["_id"] for u in m.U if u["_id"] is not None and u["active"] == 0}
    g = defaultdict(list)
    for r in m.R:
        if r["userId"] in inactive and r["createDate"] is not None and r["createDate"] >= cutoff:
            g[r["userId"]].append(r)
    want = [(u, sum(r["_id"] is not None for r in rs), max(r["createDate"] for r in rs)) for u, rs in g.items()]
    assert got(spark, m, "inactive_users_recent_receipts") == norm(want)

    used = {r["userId"] for r in m.R if r["userId"] is not None}
    without = [u for u in m.U if u["_id"] is not None and u["_id"] not in used]
    assert got(spark, m, "users_without_receipts") == [(len(without),)]
    assert got(spark, m, "users_without_receipts_list") == norm(
        (u["_id"], u["createdDate"], u["lastLogin"], u["role"], u["state"], u["active"]) for u in without)
    never = sum(1 for u in m.U if u["_id"] is not None and u["lastLogin"] is None)
    assert got(spark, m, "users_never_logged_in") == [(never,)]


def test_unusual_amounts(spark, m):
    vals = [r["totalSpent"] for r in m.R if r["totalSpent"] is not None]
    mean = sum(vals) / len(vals)
    un = [r for r in m.R if r["totalSpent"] is not None and (r["totalSpent"] > 2 * mean or r["totalSpent"] < mean / 10)]
    assert got(spark, m, "unusual_receipt_amounts") == norm([(len(un), sum(r["totalSpent"] for r in un))])
    want = [(r["_id"], r["userId"], r["rewardsReceiptStatus"], r["totalSpent"],
             "high" if r["totalSpent"] > 2 * mean else "low", mean) for r in un if r["_id"] is not None]
    assert got(spark, m, "unusual_receipt_list") == norm(want)


def test_orphans(spark, m):
    ids = [u["_id"] for u in m.U]
    if not ids:
        n = len(m.R)
    elif any(i is None for i in ids):
        n = 0
    else:
        n = sum(1 for r in m.R if r["userId"] is not None and r["userId"] not in set(ids))
    assert got(spark, m, "orphan_receipts") == [(n,)]
    known = {i for i in ids if i is not None}
    want = [(r["_id"], r["userId"], r["createDate"], r["rewardsReceiptStatus"],
             r["userId"].strip().lower() in known)
            for r in m.R if r["_id"] is not None and r["userId"] is not None and r["userId"] not in known]
    assert got(spark, m, "orphan_receipt_list") == norm(want)


def test_monthly_and_daily(spark, m):
    g = defaultdict(list)
    for r in m.R:
        if r["createDate"] is not None:
            g[(month(r["createDate"]), r["rewardsReceiptStatus"])].append(r["totalSpent"])

    def tot(v):
        v = [x for x in v if x is not None]
        return (sum(v) if v else None), (sum(v) / len(v) if v else None)
    assert got(spark, m, "spend_by_status_month") == norm((k[0], k[1], len(v)) + tot(v) for k, v in g.items())
    d = defaultdict(list)
    for r in m.R:
        if r["createDate"] is not None:
            d[utc_day(r["createDate"])].append(r)
    want = []
    for day, rs in d.items():
        sp = [r["totalSpent"] for r in rs if r["totalSpent"] is not None]
        want.append((day, len(rs), sum(r["rewardsReceiptStatus"] == "FINISHED" for r in rs),
                     sum(r["rewardsReceiptStatus"] == "REJECTED" for r in rs), sum(sp) if sp else None,
                     len({r["userId"] for r in rs if r["userId"] is not None})))
    assert got(spark, m, "daily_receipt_volume") == norm(want)


def test_user_summaries(spark, m):
    known = {u["_id"] for u in m.U if u["_id"] is not None}
    g = defaultdict(list)
    for r in m.R:
        if r["userId"] is not None:
            g[r["userId"]].append(r)
    want = []
    for uid, rs in g.items():
        sp = [r["totalSpent"] for r in rs if r["totalSpent"] is not None]
        cd = [r["createDate"] for r in rs if r["createDate"] is not None]
        want.append((uid, len(rs), sum(sp) if sp else None, min(cd) if cd else None, max(cd) if cd else None,
                     sum(r["rewardsReceiptStatus"] == "FINISHED" for r in rs), uid in known))
    assert got(spark, m, "user_receipt_summary") == norm(want)

    users = {u["_id"]: u for u in m.U if u["_id"] is not None}
    by_state = defaultdict(list)
    for r in m.R:
        if r["_id"] is not None and r["userId"] in users:
            by_state[users[r["userId"]]["state"]].append(r)
    want = []
    for st, rs in by_state.items():
        sp = [r["totalSpent"] for r in rs if r["totalSpent"] is not None]
        want.append((st, len({r["userId"] for r in rs}), len(rs), sum(sp) if sp else None,
                     sum(r["rewardsReceiptStatus"] == "FINISHED" for r in rs) / len(rs)))
    assert got(spark, m, "state_spend_summary") == norm(want)

    per_user = defaultdict(list)
    for r in m.R:
        if r["_id"] is not None and r["userId"] is not None:
            per_user[r["userId"]].append(r)
    by_role = defaultdict(list)
    for u in users.values():
        by_role[u["role"]].append(u)
    want = []
    for role, us in by_role.items():
        rs = [r for u in us for r in per_user.get(u["_id"], [])]
        sp = [r["totalSpent"] for r in rs if r["totalSpent"] is not None]
        want.append((role, len(us), sum(1 for u in us if per_user.get(u["_id"])),
                     sum(u["lastLogin"] is None for u in us), sum(u["active"] == 0 for u in us), len(rs),
                     0.0 if not rs else (sum(sp) if sp else None)))
    assert got(spark, m, "role_activity_summary") == norm(want)

    cohort = {u["_id"]: month(u["createdDate"]) for u in users.values() if u["createdDate"] is not None}
    size = Counter(cohort.values())
    act = defaultdict(lambda: [set(), 0])
    for r in m.R:
        if r["createDate"] is not None and r["userId"] in cohort:
            k = (cohort[r["userId"]], month(r["createDate"]))
            act[k][0].add(r["userId"])
            act[k][1] += 1
    assert got(spark, m, "signup_cohort_activity") == norm(
        (k[0], k[1], len(v[0]), v[1], size[k[0]]) for k, v in act.items())


def test_points_summary(spark, m):
    g = defaultdict(list)
    for r in model.receipts(m.root, fill_points=True):
        if r["_id"] is not None:
            g[r["bonusPointsEarnedReason"]].append(r)

    def s(vals):
        v = [x for x in vals if x is not None]
        return sum(v) if v else None

    def a(vals):
        v = [x for x in vals if x is not None]
        return sum(v) / len(v) if v else None
    want = [(k, len(rs), s(r["bonusPointsEarned"] for r in rs), s(r["pointsEarned"] for r in rs),
             a(r["purchasedItemCount"] for r in rs)) for k, rs in g.items()]
    assert got(spark, m, "receipt_points_summary") == norm(want)


def _barcode(it):
    b = it.get("barcode")
    if isinstance(b, str):
        return b
    if model.is_int(b):
        return str(b)
    return None


def _receipt_brands(m):
    bmap = defaultdict(list)
    for b in m.B:
        if b["_id"] is not None and b["barcode"]:
            bmap[b["barcode"]].append(b)
    out = defaultdict(set)
    for rid, line in m.kept.items():
        for _, it in model.item_objects(line["doc"]):
            bc = _barcode(it)
            if bc:
                for b in bmap.get(bc, []):
                    out[b["_id"]].add(rid)
    return out


def _ranked(m, rb, mon):
    created = {r["_id"]: r["createDate"] for r in m.R if r["_id"] is not None}
    counts = {b: sum(1 for rid in rids if created.get(rid) is not None and month(created[rid]) == mon)
              for b, rids in rb.items()}
    ranked = sorted(((c, b) for b, c in counts.items() if c > 0), key=lambda x: (-x[0], x[1]))
    return {b: (i + 1, c) for i, (c, b) in enumerate(ranked)}


def test_brand_rankings(spark, m):
    latest = month(max(r["createDate"] for r in m.R if r["createDate"] is not None))
    rb = _receipt_brands(m)
    cur = _ranked(m, rb, latest)
    names = {b["_id"]: b["name"] for b in m.B if b["_id"] is not None}
    want = [(rank, b, names[b], c) for b, (rank, c) in cur.items() if rank <= 5]
    assert got(spark, m, "top_brands_latest_month") == norm(want)
    prev_month = (latest - dt.timedelta(days=1)).replace(day=1)
    prev = _ranked(m, rb, prev_month)
    ids = {b for b, (r, _) in cur.items() if r <= 5} | {b for b, (r, _) in prev.items() if r <= 5}
    want = [(b, names[b], cur.get(b, (None, 0))[0], cur.get(b, (None, 0))[1], prev.get(b, (None, 0))[0],
             prev.get(b, (None, 0))[1]) for b in ids]
    assert got(spark, m, "brand_rank_change") == norm(want)

    lo = int(dt.datetime(2020, 9, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
    hi = int(dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
    new = {u["_id"] for u in m.U if u["_id"] is not None and u["createdDate"] is not None
           and lo <= u["createdDate"] < hi}
    rmap = {r["_id"]: r for r in m.R if r["_id"] is not None}
    totals = []
    for b, rids in rb.items():
        mine = [rmap[x] for x in rids if x in rmap and rmap[x]["userId"] in new]
        if mine:
            sp = [r["totalSpent"] for r in mine if r["totalSpent"] is not None]
            totals.append((b, names[b], len(mine), sum(sp) if sp else None))
    if totals:
        best = sorted(totals, key=lambda t: (-(t[3] if t[3] is not None else -math.inf), t[0]))[0]
        assert got(spark, m, "top_brand_spend_new_users") == norm([(best[0], best[1], best[3], best[2])])
        best = sorted(totals, key=lambda t: (-t[2], -(t[3] if t[3] is not None else -math.inf), t[0]))[0]
        assert got(spark, m, "top_brand_receipts_new_users") == norm([best])


def test_brand_tables(spark, m):
    bs = [b for b in m.B if b["_id"] is not None]
    g = defaultdict(list)
    for b in bs:
        if b["barcode"]:
            g[b["barcode"]].append(b)
    want = []
    for bc, lst in g.items():
        if len(lst) >= 2:
            lst = sorted(lst, key=lambda b: b["_id"])
            want.append((bc, len(lst), [b["_id"] for b in lst], [b["name"] for b in lst]))
    assert got(spark, m, "brands_shared_barcodes") == norm(want)
    c = defaultdict(list)
    for b in bs:
        c[b["cpg"]].append(b)
    want = [(k, len(v), sum(b["topBrand"] == 1 for b in v), len({b["category"] for b in v if b["category"] is not None}),
             sum(1 for b in v if not b["brandCode"])) for k, v in c.items()]
    assert got(spark, m, "cpg_brand_summary") == norm(want)

    parent = {b["_id"]: b["_id"] for b in bs}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for key in ("barcode", "brandCode"):
        first = {}
        for b in bs:
            v = b[key]
            if v:
                if v in first:
                    a, z = find(first[v]), find(b["_id"])
                    if a != z:
                        parent[max(a, z)] = min(a, z)
                else:
                    first[v] = b["_id"]
    comp = defaultdict(list)
    for i in parent:
        comp[find(i)].append(i)
    want = [(i, min(ms), len(ms)) for ms in comp.values() if len(ms) >= 2 for i in ms]
    assert got(spark, m, "brand_duplicate_components") == norm(want)


def test_item_brand_joins(spark, m):
    cats = defaultdict(set)
    known = set()
    for b in m.B:
        if b["_id"] is not None and b["barcode"]:
            cats[b["barcode"]].add(b["category"])
            known.add(b["barcode"])
    rows = defaultdict(lambda: [0, set(), []])
    months = defaultdict(lambda: [0, 0, 0])
    rmap = {r["_id"]: r for r in m.R if r["_id"] is not None}
    for rid, line in m.kept.items():
        cd = rmap[rid]["createDate"]
        for _, it in model.item_objects(line["doc"]):
            bc = _barcode(it)
            for cat in cats.get(bc, ()) if bc else ():
                rows[cat][0] += 1
                rows[cat][1].add(rid)
                p = model.number(it.get("linePrice"))
                if p is not None:
                    rows[cat][2].append(p)
            if cd is not None:
                mm = months[month(cd)]
                mm[0] += 1
                if bc:
                    mm[1] += 1
                    mm[2] += bc in known
    assert got(spark, m, "brand_category_spend") == norm(
        (k, v[0], len(v[1]), sum(v[2]) if v[2] else None) for k, v in rows.items())
    assert got(spark, m, "item_barcode_match_rate") == norm(
        (k, v[0], v[1], v[2], v[2] / v[1] if v[1] else None) for k, v in months.items())


def test_kept_version_checks(spark, m):
    rmap = {r["_id"]: r for r in m.R if r["_id"] is not None}
    hist = Counter()
    tot, cnt = [], []
    for rid, line in m.kept.items():
        objs = model.item_objects(line["doc"])
        hist[(rmap[rid]["rewardsReceiptStatus"], len(objs))] += 1
        ts = rmap[rid]["totalSpent"]
        if ts is not None and objs:
            s = sum(v for v in (model.number(it.get("linePrice")) for _, it in objs) if v is not None)
            if abs(ts - s) > 0.01:
                tot.append((rid, ts, s, len(objs)))
        dec = line["doc"].get("purchasedItemCount")
        if isinstance(dec, (int, float)) and not isinstance(dec, bool):
            c = 0.0
            for _, it in objs:
                q = it.get("quantity")
                c += q if isinstance(q, (int, float)) and not isinstance(q, bool) else 1
            if dec != c:
                cnt.append((rid, float(dec), c))
    assert got(spark, m, "items_per_receipt_histogram") == norm((k[0], k[1], v) for k, v in hist.items())
    assert got(spark, m, "receipt_total_mismatch") == norm(tot)
    assert got(spark, m, "item_count_mismatch") == norm(cnt)


def test_receipt_row_checks(spark, m):
    want = []
    for r in m.R:
        if r["_id"] is None:
            continue
        c, p = r["createDate"], r["purchaseDate"]
        rules = [("missing_create_date", c is None),
                 ("purchase_after_create", c is not None and p is not None and p > c),
                 ("purchase_over_a_year_before", c is not None and p is not None and c - p > 365 * DAY),
                 ("finished_before_create", c is not None and r["finishedDate"] is not None and r["finishedDate"] < c),
                 ("modified_before_create", c is not None and r["modifyDate"] is not None and r["modifyDate"] < c)]
        want += [(r["_id"], name, r["rewardsReceiptStatus"]) for name, hit in rules if hit]
    assert got(spark, m, "receipt_date_anomalies") == norm(want)
    g = defaultdict(set)
    for r in m.R:
        if r["_id"] and r["userId"] is not None and r["purchaseDate"] is not None and (r["totalSpent"] or 0) > 0:
            g[(r["userId"], utc_day(r["purchaseDate"]), r["totalSpent"])].add(r["_id"])
    want = [k + (len(v), sorted(v)) for k, v in g.items() if len(v) >= 2]
    assert got(spark, m, "duplicate_receipt_scans") == norm(want)


def test_versions_and_transitions(spark, m):
    per = defaultdict(list)
    for r in m.rdocs:
        rid = model.oid(r["doc"])
        if rid is not None:
            per[rid].append(r)
    want_v, trans, stale = [], defaultdict(lambda: [0, set()]), []
    for rid, rs in per.items():
        last = rs[-1]
        want_v.append((rid, len(rs), last["file_name"], last["line_no"],
                       min(x["landed_at"] for x in rs).replace(tzinfo=None),
                       max(x["landed_at"] for x in rs).replace(tzinfo=None)))
        sts = [model.string(x["doc"], "rewardsReceiptStatus") for x in rs]
        for a, b in zip(sts, sts[1:]):
            if a != b:
                trans[(a, b)][0] += 1
                trans[(a, b)][1].add(rid)
        mods = [model.date(x["doc"], "modifyDate") for x in rs]
        km = mods[-1]
        nn = [x for x in mods if x is not None]
        if nn and (km is None or max(nn) > km):
            best = max(i for i, x in enumerate(mods) if x == max(nn))
            stale.append((rid, km, max(nn), sts[-1], sts[best]))
    assert got(spark, m, "receipt_versions") == norm(want_v)
    assert got(spark, m, "status_transitions") == norm((k[0], k[1], v[0], len(v[1])) for k, v in trans.items())
    assert got(spark, m, "stale_version_wins") == norm(stale)


def test_late_receipts(spark, m):
    want = []
    for r in m.rdocs:
        c = model.date(r["doc"], "createDate")
        if c is None:
            continue
        landed = r["landed_at"]
        lag = landed - dt.datetime(1970, 1, 1, tzinfo=landed.tzinfo) - dt.timedelta(milliseconds=c)
        if lag > dt.timedelta(days=14):
            want.append((model.oid(r["doc"]), r["file_name"], r["line_no"],
                         dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=c), landed.replace(tzinfo=None),
                         lag.days))
    out = rows_of(jobs.late_receipts(spark, m.root))
    assert [(a, b, c, d, e.replace(tzinfo=None) if e.tzinfo else e, f) for a, b, c, d, e, f in out] == norm(want)


def test_user_history_and_duplicates(spark, m):
    per = defaultdict(list)
    for r in m.udocs:
        u = model.user_row(r["doc"])
        if u["_id"] is not None:
            per[u["_id"]].append((r, u))
    fields = ["state", "createdDate", "lastLogin", "role", "active"]
    dup = []
    for uid, vs in per.items():
        if len(vs) >= 2:
            versions = {tuple(u[f] for f in fields) for _, u in vs}
            changed = sorted(f for f in fields if len({u[f] for _, u in vs}) > 1)
            dup.append((uid, len(vs), len(versions), changed))
    assert got(spark, m, "user_duplicate_records") == norm(dup)

    hist = []
    for uid, vs in per.items():
        by_date = {}
        for r, u in vs:
            d = dt.date.fromisoformat(r["file_name"].split("/")[2])
            by_date[d] = tuple(u[f] for f in fields)
        dates = sorted(by_date)
        runs = []
        for d in dates:
            if not runs or runs[-1][1] != by_date[d]:
                runs.append((d, by_date[d]))
        for i, (d, vals) in enumerate(runs):
            nxt = runs[i + 1][0] if i + 1 < len(runs) else None
            hist.append((uid, d, nxt) + vals + (nxt is None,))
    assert got(spark, m, "user_history") == norm(hist)


def test_duplicate_documents_and_files(spark, m):
    g = defaultdict(list)
    for e in ("receipts", "users", "brands"):
        for r in model.docs(m.root, e):
            g[(e, hashlib.sha256(r["json"].encode("utf-8")).hexdigest())].append(r)
    want = []
    for (e, h), rs in g.items():
        if len(rs) >= 2:
            want.append((e, h, len(rs), len({r["file_name"] for r in rs}), rs[0]["file_name"], rs[0]["line_no"]))
    assert got(spark, m, "duplicate_documents") == norm(want)

    import pyarrow.parquet as pq
    files = {}
    for e, t in model.TABLES.items():
        raw = pq.read_table(f"{m.root}/{t}.parquet").to_pylist()
        copies = Counter((r["file_name"], r["line_no"]) for r in raw)
        for r in raw:
            f = files.setdefault(r["file_name"], {"export": e, "landed": r["landed_at"], "lines": {}, "ids": set()})
            f["lines"][r["line_no"]] = r["line"]
        for (fn, ln), c in copies.items():
            files[fn].setdefault("twice", 0)
            files[fn]["twice"] += c > 1
    want = []
    for fn, f in files.items():
        reasons = Counter()
        ids = set()
        for ln, line in f["lines"].items():
            d, reason = model.parse(line)
            reasons[reason] += 1
            if reason is None and model.oid(d) is not None:
                ids.add(model.oid(d))
        want.append((f["export"], fn, len(f["lines"]), reasons[None], reasons["no_json"], reasons["bad_json"],
                     len(ids), f.get("twice", 0)))
    out = got(spark, m, "file_quality_summary",
              ["export", "file_name", "lines", "parsed", "no_json", "bad_json", "distinct_ids", "landed_twice"])
    assert out == norm(want)


def test_item_schema_drift(spark, m):
    g = defaultdict(lambda: [0, set()])
    for r in m.rdocs:
        d = dt.date.fromisoformat(r["file_name"].split("/")[2])
        for _, it in model.item_objects(r["doc"]):
            for k, v in it.items():
                g[(k, d)][0] += 1
                g[(k, d)][1].add(model.value_class(v))
    want = [(k[0], k[1], v[0], v[1].pop() if len(v[1]) == 1 else "TEXT") for k, v in g.items()]
    assert got(spark, m, "item_schema_drift") == norm(want)


def test_approximate_summaries(spark, m):
    users_by_month = defaultdict(set)
    for r in m.R:
        if r["createDate"] is not None and r["userId"] is not None:
            users_by_month[month(r["createDate"])].add(r["userId"])
    out = dict(got(spark, m, "approx_distinct_users_by_month"))
    assert set(out) == set(users_by_month)
    for k, v in users_by_month.items():
        assert abs(out[k] - len(v)) <= 0.05 * len(v)

    def within(values, q, v):
        values = sorted(values)
        n = len(values)
        return any(abs(i + 1 - q * n) <= 0.01 * n + 1 for i, x in enumerate(values) if x == v)
    g = defaultdict(list)
    for r in m.R:
        if r["totalSpent"] is not None:
            g[r["rewardsReceiptStatus"]].append(r["totalSpent"])
    for status, n, p50, p90, p99 in got(spark, m, "approx_spend_quantiles"):
        vals = g[status]
        assert n == len(vals)
        assert within(vals, 0.5, p50) and within(vals, 0.9, p90) and within(vals, 0.99, p99)

    counts = Counter(_barcode(it["item"]) for it in m.items if _barcode(it["item"]))
    top = dict(got(spark, m, "approx_top_barcodes"))
    assert len(top) == min(20, len(counts))
    for b, c in top.items():
        assert c == counts[b]
    twentieth = sorted(counts.values(), reverse=True)[min(19, len(counts) - 1)]
    assert all(b in top for b, c in counts.items() if c > twentieth)


def test_validate_receipt_documents(spark, m):
    import math as _m
    import re
    statuses = {"FINISHED", "REJECTED", "FLAGGED", "PENDING", "SUBMITTED"}
    dates = ("createDate", "dateScanned", "finishedDate", "modifyDate", "purchaseDate", "pointsAwardedDate")
    want = set()
    for r in m.rdocs:
        d, key = r["doc"], (r["file_name"], r["line_no"])
        if model.oid(d) is None:
            want.add(key + ("_id", "missing_id"))
        for f in dates:
            if d.get(f) is not None and model.date(d, f) is None:
                want.add(key + (f, "bad_date"))
        t = d.get("totalSpent")
        if t is not None:
            ok = (isinstance(t, (int, float)) and not isinstance(t, bool) and _m.isfinite(t)) or \
                 (isinstance(t, str) and model.number(t) is not None)
            if not ok:
                want.add(key + ("totalSpent", "bad_amount"))
        u = d.get("userId")
        if u is not None and not (isinstance(u, str) and re.fullmatch(r"[0-9a-f]{24}", u)):
            want.add(key + ("userId", "bad_user_id"))
        if d.get("rewardsReceiptStatus") not in statuses:
            want.add(key + ("rewardsReceiptStatus", "bad_status"))
        if "rewardsReceiptItemList" in d:
            lst = d["rewardsReceiptItemList"]
            if not (isinstance(lst, list) and all(isinstance(x, dict) for x in lst)):
                want.add(key + ("rewardsReceiptItemList", "bad_items"))
        for _, it in model.item_objects(d):
            for k, v in it.items():
                if isinstance(v, (list, dict)):
                    want.add(key + (k, "nested_item_value"))
    assert got(spark, m, "validate_receipt_documents") == sorted(want, key=repr)


def test_point_in_time_tables(spark, m):
    cut = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)

    def table(export, to_row, columns):
        rows = [r for r in model.read_lines(m.root, export) if r["landed_at"] <= cut]
        parsed = [dict(r, doc=model.parse(r["line"])[0]) for r in rows if model.parse(r["line"])[1] is None]
        return norm(tuple(t[c] for c in columns) for t in model.keep_last(parsed, to_row)[0])

    from ledgerline.operators import normalize as N
    assert got(spark, m, "receipts_as_of") == table("receipts", model.receipt_row, N.RECEIPT_COLUMNS)
    assert got(spark, m, "users_as_of") == table("users", model.user_row, N.USER_COLUMNS)


def test_landing_lag_quantiles(spark, m):
    lags = defaultdict(list)
    for r in m.rdocs:
        c = model.date(r["doc"], "createDate")
        if c is None:
            continue
        landed = r["landed_at"]
        micros = (landed - dt.datetime(1970, 1, 1, tzinfo=landed.tzinfo)) // dt.timedelta(microseconds=1)
        lags[dt.date.fromisoformat(r["file_name"].split("/")[2])].append((micros - c * 1000) / 3.6e9)

    def within(values, q, v):
        values = sorted(values)
        n = len(values)
        return any(abs(i + 1 - q * n) <= 0.01 * n + 1 for i, x in enumerate(values) if abs(x - v) < 1e-5)
    out = got(spark, m, "approx_landing_lag_quantiles")
    assert {r[0] for r in out} == set(lags)
    for day, n, p50, p90, p99 in out:
        assert n == len(lags[day])
        assert within(lags[day], 0.5, p50) and within(lags[day], 0.9, p90) and within(lags[day], 0.99, p99)


def test_user_status_mix(spark, m):
    names = ["FINISHED", "REJECTED", "FLAGGED", "PENDING", "SUBMITTED"]
    by_user = defaultdict(Counter)
    for r in m.R:
        if r["userId"] is not None:
            s = r["rewardsReceiptStatus"]
            by_user[r["userId"]][s if s in names else "other"] += 1
    want = [(u, c.total(), *[c[n] for n in names], c["other"], c["REJECTED"] / c.total()) for u, c in by_user.items()]
    assert got(spark, m, "user_status_mix") == norm(want)


def _barcode(item):
    b = item.get("barcode")
    return str(b) if isinstance(b, int) and not isinstance(b, bool) else b if isinstance(b, str) else None


def test_monthly_items_and_price_outliers(spark, m):
    rmap = {r["_id"]: r for r in m.R if r["_id"] is not None}
    sold, rows = defaultdict(list), defaultdict(list)
    for b in m.B:
        if b["_id"] is not None and b["barcode"]:
            sold[b["barcode"]].append((b["_id"], b["name"]))
    for rid, line in m.kept.items():
        for _, it in model.item_objects(line["doc"]):
            if rmap[rid]["createDate"] is not None:
                for b in sold.get(_barcode(it), ()):
                    rows[(*b, month(rmap[rid]["createDate"]))].append(rid)
    assert got(spark, m, "brand_monthly_items") == norm((*k, len(v), len(set(v))) for k, v in rows.items())

    no_id = {(r["file_name"], r["line_no"]): r for r in m.rdocs if model.oid(r["doc"]) is None}
    prices = defaultdict(list)
    for line in [*m.kept.values(), *no_id.values()]:
        for i, it in model.item_objects(line["doc"]):
            p = model.number(it.get("linePrice"))
            if _barcode(it) and p is not None:
                prices[_barcode(it)].append((line["file_name"], line["line_no"], i, model.oid(line["doc"]), p))
    want = []
    for b, found in prices.items():
        mid = statistics.median(p for *_, p in found)
        if len(found) >= 10:
            want += [(*where, b, p, mid, "high" if p > 2 * mid else "low") for *where, p in found
                     if p > 2 * mid + 1e-5 or p < mid / 10 - 1e-5]
    assert got(spark, m, "receipt_item_price_outliers") == norm(want)
