"""Enrolment features and products bought together against plain Python."""

import datetime as dt
from bisect import bisect_left
from collections import defaultdict
from itertools import permutations

import pytest

from learnerlake import jobs
from learnerlake.plans import behaviour
from learnerlake.plans.tables import Tables
from tests.test_bruteforce import key_asc, key_desc


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_enrolment_history_features(spark, root):
    t = Tables(spark, root)
    current = defaultdict(list)
    for r in t.participants.collect():
        current[r._id].append(r)
    rows = [
        min(found, key=lambda r: (
            *map(key_desc, (r.updated_date, r.completed_date, r.kicked_out_date)), key_asc(r.status),
            key_desc(r.joined_date), key_asc(r.learnerobjectid), key_asc(r.programobjectid),
        ))
        for found in current.values()
    ]
    rows = [r for r in rows if None not in (r.joined_date, r.learnerobjectid, r.programobjectid)]
    joins, completions = defaultdict(list), defaultdict(list)
    for r in rows:
        for key in (("l", r.learnerobjectid), ("c", r.programobjectid)):
            joins[key].append(r.joined_date)
            if r.completed_date:
                completions[key].append(r.completed_date)
    for times in (*joins.values(), *completions.values()):
        times.sort()
    versions, ids_of = defaultdict(lambda: defaultdict(set)), defaultdict(set)
    for r in t.transactions.collect():
        if r.updatedat:
            versions[r._id][r.updatedat].add((r.learnerobjectid, r.status))
            ids_of[r.learnerobjectid].add(r._id)

    def paid(learner, at):
        known = (max((u for u in versions[i] if u < at), default=None) for i in ids_of[learner])
        return sum(u is not None and (learner, "Success") in versions[i][u] for i, u in zip(ids_of[learner], known, strict=True))

    want = {}
    for r in rows:
        at, counts = r.joined_date, []
        own = r.completed_date is not None and r.completed_date < at
        for key in (("l", r.learnerobjectid), ("c", r.programobjectid)):
            counts += [bisect_left(joins[key], at), bisect_left(completions[key], at) - own]
        last = joins["l", r.learnerobjectid][counts[0] - 1] if counts[0] else None
        days = None if last is None else (at - last) // dt.timedelta(days=1)
        want[r._id] = (
            r.learnerobjectid, r.programobjectid, at, *counts, days, r.completed_date is not None
        )
    got = jobs.run_enrolment_history_features(spark, root).collect()
    assert len(got) == len(want)
    assert {r._id: (*tuple(r)[1:9], r.completed) for r in got} == want
    # Payments take long to count this way, so the busiest learners are left to the others' rows.
    checked = [r for r in got if len(ids_of[r.learnerobjectid]) < 200]
    assert all(r.learner_payments == paid(r.learnerobjectid, r.joined_date) for r in checked)
    assert any(r.learner_payments for r in checked)


def pairs_of(rows, least):
    buyers = defaultdict(set)
    for learner, product in rows:
        buyers[product].add(learner)
    total = len(set().union(*buyers.values()))
    for a, b in permutations(buyers, 2):
        shared = len(buyers[a] & buyers[b])
        if shared >= least:
            share = shared / len(buyers[a]) * 100
            yield (a, b), (len(buyers[a]), shared, pytest.approx(share), pytest.approx(share / (len(buyers[b]) / total * 100)))


def test_products_bought_together(spark, root):
    rows = [
        (r.learnerobjectid, r.entityobjectid)
        for r in Tables(spark, root).transactions.collect()
        if r.status == "Success" and r.purchasetype in ("CHALLENGE", "FOLDER", "EVENT")
        and r.learnerobjectid is not None and r.entityobjectid is not None
    ]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.run_products_bought_together(spark, root).collect()}
    assert got == dict(pairs_of(rows, 5))
    assert all(got[b, a][3] == lift for (a, b), (_, _, _, lift) in got.items())


@pytest.mark.parametrize("least", [1, 2, 4])
def test_pairs_of_few_heavy_buyers(spark, least):
    # l0 to l2 buy everything, the others two products each; one row fails, one has no learner.
    rows = [(f"l{k}", f"p{p}") for k in range(3) for p in range(9)] + [(f"l{k}", f"p{(k + d) % 7}") for k in range(3, 12) for d in (0, 2)]
    made = [(*r, "FOLDER", "Success") for r in rows + rows[:5]] + [("l5", "p8", "EVENT", "Failed"), (None, "p8", "EVENT", "Success")]
    txn = spark.createDataFrame(made, "learnerobjectid string, entityobjectid string, purchasetype string, status string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in behaviour.products_bought_together(txn, least).collect()}
    assert got == dict(pairs_of(rows, least)) and got
