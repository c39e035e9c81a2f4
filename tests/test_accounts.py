"""Accounts, recoveries, subscriber movement and late payments against plain Python."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from learnerlake import jobs
from learnerlake.functions.parse import parse_timestamp
from learnerlake.plans.tables import Tables
from learnerlake.streaming import runs
from tests.test_bruteforce import key_asc, key_desc


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture
def txn(spark, root):
    return [r.asDict() for r in Tables(spark, root).transactions.collect()]


def label(at):
    return f"{at:%Y-%m}"


def month(at):
    return at.year * 12 + at.month - 1


def order(r):
    return (
        key_desc(r["createdat"]), key_asc(r["status"]), key_desc(r["amount_paid"]), key_desc(r["transactioncreatedat"])
    )


def near(value):
    return value if value is None else pytest.approx(value, rel=1e-9, abs=1e-6)


def test_closed_month_adjustments(spark, root, txn):
    versions = defaultdict(dict)
    for r in txn:
        if r["updatedat"] is not None:
            versions[r["_id"]].setdefault(r["updatedat"], []).append(r)
    known = defaultdict(lambda: defaultdict(Decimal))  # revenue by group and month end
    ends = sorted({label(at) for v in versions.values() for at in v})
    for held in versions.values():
        times = sorted(held)
        for at, until in zip(times, [*times[1:], None], strict=True):
            r = min(held[at], key=lambda r: (*order(r), key_asc(r["currency"])))
            if r["status"] == "Success" and r["amount_paid"] is not None and r["transactioncreatedat"] is not None:
                for end in ends:
                    if label(at) <= end and (until is None or label(until) > end):
                        known[label(r["transactioncreatedat"]), r["currency"]][end] += r["amount_paid"]
    want = set()
    for (paid, currency), by_end in known.items():
        for before, end in zip([None, *ends], ends, strict=False):
            low, high = by_end.get(before, Decimal(0)), by_end.get(end, Decimal(0))
            if end > paid and low != high:
                want.add((paid, currency, end, low, high, high - low))
    got = [tuple(r) for r in jobs.run_closed_month_adjustments(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def converted(txn):
    """Each successful payment's product type, month and value in US dollars."""
    code = lambda c: None if c is None else c.strip(" \t\n\v\f\r").upper()
    paid = [r for r in txn if r["status"] == "Success" and r["transactioncreatedat"] and r["amount_paid"] is not None]
    sums = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for r in paid:
        if code(r["currency"]) == "USD" and r["amount_paid"] > 0 and (r["originalamount"] or 0) > 0:
            total = sums[code(r["originalcurrency"]), month(r["transactioncreatedat"])]
            total[0] += r["amount_paid"]
            total[1] += r["originalamount"]
    rates = defaultdict(dict)
    for (currency, m), (usd, other) in sums.items():
        rates[currency][m] = float(usd) / float(other)

    def rate(currency, m):
        if currency == "USD":
            return 1.0
        known = rates.get(currency) if currency is not None else None
        if not known:
            return None
        before = [k for k in known if k <= m]
        return known[max(before) if before else min(known)]

    for r in paid:
        factor = rate(code(r["currency"]), month(r["transactioncreatedat"]))
        yield r, None if factor is None else float(r["amount_paid"]) * factor


def test_revenue_in_usd_monthly(spark, root, txn):
    want = defaultdict(lambda: [0, 0, None])
    for r, value in converted(txn):
        group = want[r["transactioncreatedat"].year, r["transactioncreatedat"].month, r["purchasetype"]]
        group[0] += 1
        group[1] += value is None
        group[2] = group[2] if value is None else (group[2] or 0) + value
    total = sum(v[2] or 0 for v in want.values())
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.run_revenue_in_usd_monthly(spark, root).collect()}
    assert got.keys() == want.keys()
    for key, (payments, unconverted, usd) in want.items():
        assert got[key][:2] == (payments, unconverted)
        assert got[key][2:] == (near(usd), near(None if usd is None else usd / total * 100))


def test_revenue_by_first_product(spark, root, txn):
    t, contacts, spent = Tables(spark, root), defaultdict(list), defaultdict(lambda: [False, None])
    for rows, kind, product, at in (
        (t.participants, "CHALLENGE", "programobjectid", "joined_date"),
        (t.raw("event_attendees"), "EVENT", "eventobjectid", None),
        (t.raw("folder_access"), "FOLDER", "folderobjectid", None),
    ):
        time = rows[at] if at else parse_timestamp(rows["createdat"])
        for r in rows.select("learnerobjectid", product, time).collect():
            if None not in tuple(r):
                contacts[r[0]].append((r[2], kind, r[1]))
    for r in txn:
        found = (r["transactioncreatedat"], r["purchasetype"], r["entityobjectid"])
        if r["status"] == "Success" and r["learnerobjectid"] is not None and None not in found:
            contacts[r["learnerobjectid"]].append(found)
        if r["status"] == "Success" and (r["amount_paid"] or 0) > 0:
            spent[r["learnerobjectid"]][0] = True
    for r, value in converted(txn):
        if value is not None:
            mine = spent[r["learnerobjectid"]]
            mine[1] = (mine[1] or 0) + value
    want = defaultdict(lambda: [0, 0, None])
    for learner, seen in contacts.items():
        group, (pays, usd) = want[min(seen)[1:]], spent[learner]
        group[0] += 1
        group[1] += pays
        group[2] = group[2] if usd is None else (group[2] or 0) + usd
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.run_revenue_by_first_product(spark, root).collect()}
    assert got.keys() == want.keys()
    for key, (people, paying, usd) in want.items():
        assert got[key] == (people, paying, near(usd))


def test_community_payout_statements(spark, root, txn):
    current, sums = {}, defaultdict(lambda: [Decimal(0), Decimal(0)])
    for r in txn:
        current.setdefault(r["_id"], []).append(r)
    flag = lambda b: (1, 0) if b is None else (0, b)
    for rows in current.values():
        r = min(rows, key=lambda r: (
            key_desc(r["updatedat"]), *order(r), key_asc(r["communityobjectid"]), key_asc(r["currency"]), flag(r["ischargeback"])
        ))
        if None in (r["communityobjectid"], r["currency"], r["transactioncreatedat"], r["amount_paid"]):
            continue
        group = sums[r["communityobjectid"], r["currency"], label(r["transactioncreatedat"])]
        if r["status"] == "Success" and not r["ischargeback"]:
            group[0] += r["amount_paid"]
        if r["status"] == "Refunded" and r["amount_paid"] < 0:
            group[1] -= r["amount_paid"]
    want, balance = [], defaultdict(Decimal)
    for (community, currency, at), (received, refunded) in sorted(sums.items()):
        if received or refunded:
            opening = balance[community, currency]
            due = opening + received - refunded
            balance[community, currency] = min(due, Decimal(0))
            want.append((community, currency, at, opening, received, refunded, max(due, Decimal(0)), min(due, Decimal(0))))
    got = sorted(tuple(r) for r in jobs.run_community_payout_statements(spark, root).collect())
    assert got == want and any(w[-1] < 0 for w in want)


def test_failed_payment_recovery(spark, root, txn):
    newest = defaultdict(lambda: dt.datetime.min)
    for r in txn:
        newest[r["_id"]] = max(newest[r["_id"]], r["updatedat"] or dt.datetime.min)
    failed, success = defaultdict(set), defaultdict(set)
    for r in txn:
        pair = (r["learnerobjectid"], r["entityobjectid"])
        if (r["updatedat"] or dt.datetime.min) == newest[r["_id"]] and None not in (*pair, r["transactioncreatedat"]):
            if r["status"] == "Failed":
                failed[pair].add((r["transactioncreatedat"], r["_id"]))
            elif r["status"] == "Success":
                success[pair].add(r["transactioncreatedat"])
    want = []
    for pair, found in failed.items():
        found_runs = defaultdict(set)
        for at, payment in found:
            found_runs[min((s for s in success[pair] if s >= at), default=None)].add((at, payment))
        for end, run in found_runs.items():
            first = min(run)[0]
            seconds = None if end is None else (end - first) // dt.timedelta(seconds=1)
            want.append((*pair, first, max(run)[0], len({p for _, p in run}), end, seconds))
    got = [tuple(r) for r in jobs.run_failed_payment_recovery(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) and any(w[-1] for w in want)


def test_subscriber_movement_monthly(spark, root, txn):
    active = defaultdict(lambda: defaultdict(set))
    for r in txn:
        if r["purchasetype"] == "SUBSCRIPTION" and r["status"] == "Success":
            if None not in (r["learnerobjectid"], r["entityobjectid"], r["transactioncreatedat"]):
                active[r["entityobjectid"]][month(r["transactioncreatedat"])].add(r["learnerobjectid"])
    last = max(max(months) for months in active.values())
    want = []
    for community, months in active.items():
        seen = set()
        for m in range(min(months), last + 1):
            now, before = months.get(m, set()), months.get(m - 1, set())
            counts = (len(now), len(now - seen), len(now & before), len((now & seen) - before), len(before - now))
            if any(counts):
                want.append((community, f"{m // 12}-{m % 12 + 1:02}", *counts))
            seen |= now
    got = sorted(tuple(r) for r in jobs.run_subscriber_movement_monthly(spark, root).collect())
    assert got == sorted(want)


def test_late_payment_drops(spark, root, txn):
    days = defaultdict(list)
    for r in txn:
        paid, arrived = r["transactioncreatedat"], r["createdat"]
        if r["status"] == "Success" and paid and arrived and paid.date() <= arrived.date():
            days[arrived.date()].append(paid)
    want, latest = defaultdict(lambda: [0, 0]), None
    for _, times in sorted(days.items()):
        for at in times:
            hour = at.replace(minute=0, second=0, microsecond=0)
            late = latest is not None and hour + dt.timedelta(hours=1) <= latest - dt.timedelta(days=2)
            want[hour][late] += 1
        latest = max([*times, *([latest] if latest else [])])
    got = {r["hour"]: [r["accepted"], r["dropped"]] for r in runs.run_stream_late_payment_drops(spark, root).collect()}
    assert got == want and sum(w[1] for w in want.values())
