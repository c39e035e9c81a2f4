"""Jobs without an SQL statement, checked against brute-force Python
computations over the same staged rows."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from learnerlake import jobs
from learnerlake.plans.tables import Tables

SF = ["sf0.01", "odd"]
NULL_LAST = (1, None)


def key_desc(v):
    # Descending with NULL last, as a sort key for ascending sort.
    if v is None:
        return (1, 0)
    if isinstance(v, dt.datetime):
        return (0, -v.timestamp())
    return (0, -v)


def key_asc(v):
    return (1, "") if v is None else (0, v)


@pytest.fixture(params=SF)
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def staged_txn(spark, root):
    return [r.asDict() for r in Tables(spark, root).transactions.collect()]


def test_dedupe_latest_transactions(spark, root):
    rows = staged_txn(spark, root)
    groups = defaultdict(list)
    for r in rows:
        groups[r["_id"]].append(r)
    want = {}
    for k, rs in groups.items():
        rs.sort(key=lambda r: (key_desc(r["updatedat"]), key_desc(r["createdat"]), key_asc(r["status"]), key_desc(r["amount_paid"])))
        best = rs[0]
        want[k] = (len(rs), best["updatedat"], best["createdat"], best["status"], best["amount_paid"])
    got = {r["_id"]: (r["versions"], r["updatedat"], r["createdat"], r["status"], r["amount_paid"])
           for r in jobs.run_dedupe_latest_transactions(spark, root).collect()}
    assert got == want


def test_latest_participant_state(spark, root):
    rows = [r.asDict() for r in Tables(spark, root).participants.collect()]
    groups = defaultdict(list)
    for r in rows:
        groups[r["_id"]].append(r)
    want = {}
    for k, rs in groups.items():
        rs.sort(key=lambda r: (key_desc(r["updated_date"]), key_desc(r["completed_date"]), key_desc(r["kicked_out_date"]), key_asc(r["status"])))
        b = rs[0]
        want[k] = (len(rs), b["updated_date"], b["completed_date"], b["kicked_out_date"], b["status"])
    got = {r["_id"]: tuple(r)[1:] for r in jobs.run_latest_participant_state(spark, root).collect()}
    assert got == want


def _success(rows):
    return [r for r in rows if r["status"] == "Success"]


def test_learner_purchase_gaps(spark, root):
    rows = [r for r in _success(staged_txn(spark, root)) if r["learnerobjectid"] and r["transactioncreatedat"]]
    by_learner = defaultdict(list)
    for r in rows:
        by_learner[r["learnerobjectid"]].append(r["transactioncreatedat"])
    want = Counter()
    for r in rows:
        earlier = [t for t in by_learner[r["learnerobjectid"]] if t < r["transactioncreatedat"]]
        prev = max(earlier) if earlier else None
        gap = None if prev is None else int((r["transactioncreatedat"] - prev).total_seconds() // 86400)
        want[(r["_id"], r["learnerobjectid"], r["transactioncreatedat"], prev, gap)] += 1
    got = Counter(tuple(r) for r in jobs.run_learner_purchase_gaps(spark, root).collect())
    assert got == want


def test_duplicate_payment_detection(spark, root):
    rows = [
        r for r in _success(staged_txn(spark, root))
        if r["amount_paid"] is not None and r["amount_paid"] > 0 and r["learnerobjectid"]
        and r["entityobjectid"] and r["transactioncreatedat"]
    ]
    groups = defaultdict(list)
    for r in rows:
        groups[(r["learnerobjectid"], r["entityobjectid"])].append(r)
    want = {}
    for (learner, entity), rs in groups.items():
        for a in rs:
            for b in rs:
                if a["_id"] < b["_id"]:
                    d = abs((a["transactioncreatedat"] - b["transactioncreatedat"]).total_seconds())
                    if d <= 600:
                        k = (learner, entity, a["_id"], b["_id"])
                        want[k] = min(want.get(k, 10**9), int(d // 1))
    got = {tuple(r)[:4]: r.seconds_apart for r in jobs.run_duplicate_payment_detection(spark, root).collect()}
    assert got == want


def test_learner_cohort_retention(spark, root):
    rows = [r for r in _success(staged_txn(spark, root)) if r["learnerobjectid"] and r["transactioncreatedat"]]
    months = defaultdict(set)
    for r in rows:
        t = r["transactioncreatedat"]
        months[r["learnerobjectid"]].add((t.year, t.month))
    cohort = {k: min(v) for k, v in months.items()}
    size = Counter(cohort.values())
    active = Counter()
    for k, ms in months.items():
        c = cohort[k]
        for m in ms:
            active[(c, (m[0] - c[0]) * 12 + m[1] - c[1])] += 1
    want = {(f"{c[0]:04d}-{c[1]:02d}", off): (n, size[c]) for (c, off), n in active.items()}
    got = {(r.cohort, r.month_offset): (r.active_learners, r.cohort_size) for r in jobs.run_learner_cohort_retention(spark, root).collect()}
    assert got == want


def test_top_products_rank_keeps_ties(spark, root):
    rows = [r for r in _success(staged_txn(spark, root)) if r["entityobjectid"] and r["transactioncreatedat"]]
    counts = Counter((r["transactioncreatedat"].year, r["purchasetype"], r["entityobjectid"]) for r in rows)
    groups = defaultdict(dict)
    for (y, t, e), n in counts.items():
        groups[(y, t)][e] = n
    want = set()
    for (y, t), ents in groups.items():
        for e, n in ents.items():
            rank = 1 + sum(1 for m in ents.values() if m > n)
            if rank <= 10:
                want.add((y, t, e, n, rank))
    got = {(r.year, r.product_type, r.entityobjectid, r.purchases, r.rank) for r in jobs.run_top_products_by_purchases(spark, root).collect()}
    assert got == want


def test_transaction_price_asof(spark, root):
    t = Tables(spark, root)
    ch = [r.asDict() for r in t.challenges.where("updated_date is not null").collect()]
    versions = defaultdict(dict)
    for r in ch:
        key = (r["_id"], r["updated_date"])
        cand = (key_desc(r["amount"]), key_desc(r["minamount"]), key_asc(r["currency"]))
        if key not in versions[r["_id"]] or cand < versions[r["_id"]][key][0]:
            versions[r["_id"]][key] = (cand, r)
    want = Counter()
    for r in staged_txn(spark, root):
        if r["purchasetype"] != "CHALLENGE" or not r["transactioncreatedat"] or not r["entityobjectid"]:
            continue
        froms = sorted(k[1] for k in versions.get(r["entityobjectid"], {}))
        hit = None
        for i, f in enumerate(froms):
            to = froms[i + 1] if i + 1 < len(froms) else None
            if f <= r["transactioncreatedat"] and (to is None or r["transactioncreatedat"] < to):
                hit = versions[r["entityobjectid"]][(r["entityobjectid"], f)][1]
        want[(r["_id"], r["entityobjectid"], r["transactioncreatedat"], r["amount_paid"],
              hit and hit["updated_date"], hit and hit["amount"], hit and hit["minamount"], hit and hit["currency"])] += 1
    got = Counter(tuple(r) for r in jobs.run_transaction_price_asof(spark, root).collect())
    assert got == want


def test_orphan_references(spark, root):
    t = Tables(spark, root)
    ids = {n: {r[0] for r in t.raw(n).select("_id").collect()} for n in ["challenge", "folder", "live_events"]}
    got = {(r.child_table, r.child_column, r.parent_table): (r.child_rows, r.orphan_rows, r.orphan_keys)
           for r in jobs.run_orphan_references(spark, root).collect()}
    refs = [r[0] for r in t.raw("challenge_participants").select("programobjectid").collect() if r[0] is not None]
    orphans = [x for x in refs if x not in ids["challenge"]]
    assert got[("challenge_participants", "programobjectid", "challenge")] == (len(refs), len(orphans), len(set(orphans)))
    pays = [r for r in t.raw("raw_transaction").select("purchasetype", "entityobjectid").collect() if r[1] is not None]
    for ptype, parent in [("CHALLENGE", "challenge"), ("FOLDER", "folder"), ("EVENT", "live_events")]:
        refs = [e for p, e in pays if p == ptype]
        orphans = [x for x in refs if x not in ids[parent]]
        assert got[("raw_transaction", "entityobjectid", parent)] == (len(refs), len(orphans), len(set(orphans)))


def test_duplicate_row_report(spark, root):
    t = Tables(spark, root)
    got = {r.table_name: tuple(r)[1:] for r in jobs.run_duplicate_row_report(spark, root).collect()}
    for name in ["raw_transaction", "folder_access"]:
        rows = [tuple(r) for r in t.raw(name).collect()]
        ids = Counter(r[0] for r in rows)
        distinct = set(rows)
        rep = [k for k, n in ids.items() if n > 1]
        assert got[name] == (len(rows), len(distinct), len(rep), sum(ids[k] for k in rep), len(distinct) - len(ids))


def test_monthly_active_learners(spark, root):
    from learnerlake.functions.parse import parse_timestamp

    t = Tables(spark, root)
    acts = defaultdict(lambda: [set(), set(), set()])

    def add(rows, paid_flag, enrol):
        for learner, at, ok in rows:
            if learner is None or at is None:
                continue
            m = at.strftime("%Y-%m")
            acts[m][0].add(learner)
            if paid_flag and ok:
                acts[m][1].add(learner)
            if enrol:
                acts[m][2].add(learner)

    add([(r["learnerobjectid"], r["transactioncreatedat"], r["status"] == "Success") for r in staged_txn(spark, root)], True, False)
    add(t.participants.select("learnerobjectid", "joined_date", "status").collect(), False, True)
    for name in ["event_attendees", "folder_access"]:
        add(t.raw(name).select("learnerobjectid", parse_timestamp("createdat"), "status").collect(), False, False)
    want = {m: tuple(len(s) for s in v) for m, v in acts.items()}
    got = {r.month: tuple(r)[1:] for r in jobs.run_monthly_active_learners(spark, root).collect()}
    assert got == want


def test_approx_distinct_within_bounds(spark, root):
    rows = [r for r in staged_txn(spark, root) if r["learnerobjectid"] and r["transactioncreatedat"]]
    exact = defaultdict(set)
    for r in rows:
        exact[r["transactioncreatedat"].strftime("%Y-%m")].add(r["learnerobjectid"])
    got = {r.month: r.learners_estimate for r in jobs.run_approx_distinct_learners_monthly(spark, root).collect()}
    assert set(got) == set(exact)
    for m, s in exact.items():
        assert abs(got[m] - len(s)) <= 0.05 * len(s)


def test_approx_heavy_entities(spark, root):
    rows = [r[0] for r in Tables(spark, root).raw("raw_transaction").select("entityobjectid").collect()]
    counts = Counter(e for e in rows if e is not None)
    got = {r.entityobjectid: r.est_rows for r in jobs.run_approx_heavy_entities(spark, root).collect()}
    for e, n in counts.items():
        if n / len(rows) >= 0.01:
            assert e in got
        if n / len(rows) < 0.009:
            assert e not in got
    for e, est in got.items():
        assert abs(est - counts[e]) <= 0.001 * len(rows)


def test_approx_quantiles_rank_error(spark, root):
    rows = [r for r in _success(staged_txn(spark, root)) if r["amount_paid"] is not None and r["amount_paid"] > 0]
    groups = defaultdict(list)
    for r in rows:
        groups[(r["purchasetype"], r["currency"])].append(r["amount_paid"])
    for r in jobs.run_approx_amount_quantiles(spark, root).collect():
        values = sorted(groups[(r.product_type, r.currency)])
        n = len(values)
        assert r.n == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            import math
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= max(0.01 * n, 1)


def test_held_out_accuracy_beats_majority(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = jobs.run_payment_success_model(spark, root).where("split = 'test' and label is not null").collect()
    acc = sum(r.label == r.prediction for r in rows) / len(rows)
    majority = max(sum(r.label for r in rows), len(rows) - sum(r.label for r in rows)) / len(rows)
    assert acc >= majority + 0.03


def test_learner_product_mix(spark, root):
    t = Tables(spark, root)
    types = {"CHALLENGE": 0, "FOLDER": 1, "EVENT": 2, "SUBSCRIPTION": 3}
    want = defaultdict(lambda: [0] * 8)
    for r in staged_txn(spark, root):
        if r["learnerobjectid"] is None:
            continue
        row = want[r["learnerobjectid"]]
        if r["status"] == "Success":
            row[types.get(r["purchasetype"], 4)] += 1
    for i, name in [(5, "challenge_participants"), (6, "event_attendees"), (7, "folder_access")]:
        for (learner,) in t.raw(name).select("learnerobjectid").collect():
            if learner is not None:
                want[learner][i] += 1
    got = {r.learnerobjectid: list(r)[1:] for r in jobs.run_learner_product_mix(spark, root).collect()}
    assert got == dict(want)


def test_community_catalog_summary(spark, root):
    t = Tables(spark, root)
    want = defaultdict(lambda: [set(), set(), set(), 0, set()])
    for i, name in [(0, "challenge"), (1, "folder"), (2, "live_events")]:
        for c, i_d in t.raw(name).select("communityobjectid", "_id").collect():
            if c is not None:
                want[c][i].add(i_d)
    for (c,) in t.raw("challenge_participants").select("communityobjectid").collect():
        if c is not None:
            want[c][3] += 1
    for r in staged_txn(spark, root):
        c = r["communityobjectid"]
        if c is not None:
            entry = want[c]
            if r["status"] == "Success" and r["learnerobjectid"] is not None:
                entry[4].add(r["learnerobjectid"])
    want = {c: [len(v[0]), len(v[1]), len(v[2]), v[3], len(v[4])] for c, v in want.items()}
    got = {r.communityobjectid: list(r)[1:] for r in jobs.run_community_catalog_summary(spark, root).collect()}
    assert got == want


def test_rolling_7day_revenue(spark, root):
    rows = [r for r in _success(staged_txn(spark, root))
            if r["communityobjectid"] and r["currency"] and r["transactioncreatedat"]]
    daily = defaultdict(list)
    for r in rows:
        daily[(r["communityobjectid"], r["currency"], r["transactioncreatedat"].date())].append(r["amount_paid"])
    want = {}
    for (c, cur, day), amounts in daily.items():
        def total(vals):
            vals = [v for v in vals if v is not None]
            return sum(vals) if vals else None
        window = [a for (c2, cur2, d2), am in daily.items() if c2 == c and cur2 == cur and 0 <= (day - d2).days <= 6 for a in am]
        want[(c, cur, day)] = (total(amounts), total(window))
    got = {(r.communityobjectid, r.currency, r.day): (r.day_revenue, r.revenue_7d)
           for r in jobs.run_rolling_7day_revenue_per_community(spark, root).collect()}
    assert got == want


def _py_money_ok(s):
    import re
    from decimal import Decimal, InvalidOperation

    if not re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", s):
        return False
    try:
        return abs(Decimal(s.strip())) < Decimal(10) ** 14
    except InvalidOperation:
        return False


def test_column_parse_failures_for_money(spark, root):
    t = Tables(spark, root)
    got = {(r.table_name, r.column_name): (r.non_null_values, r.failed_values)
           for r in jobs.run_column_parse_failures(spark, root).collect()}
    for table, col in [("raw_transaction", "amount_paid"), ("raw_transaction", "originalamount"), ("challenge", "minamount")]:
        values = [r[0] for r in t.raw(table).select(col).collect() if r[0] is not None]
        failed = sum(1 for v in values if not _py_money_ok(v))
        assert got[(table, col)] == (len(values), failed)


def test_json_payload_audit_items(spark, root):
    import json
    import re

    def parse(s):
        # Python's json, retried with single quotes mapped, as an independent parser.
        for text in (s, s.replace("'", '"')):
            try:
                v = json.loads(text)
            except ValueError:
                continue
            if isinstance(v, dict):
                return [v]
            if isinstance(v, list) and all(isinstance(x, dict) for x in v):
                return v
            return None
        return None

    cells = [r[0] for r in Tables(spark, root).raw("challenge_participants").select("items").collect()]
    counts = Counter()
    for c in cells:
        if c is None:
            counts["null"] += 1
            continue
        shape = "array" if re.match(r"\[.*\]", c) else "object" if re.fullmatch(r"\{.*\}\n?", c) else None
        parsed = parse(c)
        if shape is None:
            counts["rejected"] += 1
        elif parsed is None:
            counts["malformed"] += 1
        else:
            counts[shape] += 1
            counts["elements"] += len(parsed)
    row = [r for r in jobs.run_json_payload_audit(spark, root).collect() if r.column_name == "items"][0]
    assert (row.null_cells, row.array_cells, row.object_cells, row.rejected_cells, row.malformed_cells, row.elements) == (
        counts["null"], counts["array"], counts["object"], counts["rejected"], counts["malformed"], counts["elements"]
    )
