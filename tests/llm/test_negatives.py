"""Hard negatives against scores of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnerlake.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score long"


def brute_force(rows, every):
    good = {}
    for vec_id, vector, label, _ in rows:
        if None in (vec_id, vector, label) or None in vector or not np.isfinite(vector).all():
            continue
        point = [int(np.floor(256 * float(np.float32(x)))) for x in vector]
        good[vec_id] = (label, point)
    ids = sorted(good)
    longest = max(len(p) for _, p in good.values())
    points = np.array([good[i][1] + [0] * (longest - len(good[i][1])) for i in ids], np.int64)
    found = []
    for i in ids:
        if i % every:
            continue
        anchor = np.array(good[i][1] + [0] * (longest - len(good[i][1])))
        scores = dict(zip(ids, (points @ anchor).tolist(), strict=True))
        ranked = sorted(ids, key=lambda j: (-scores[j], j))
        positives = [j for j in ranked if j != i and good[j][0] == good[i][0]][:5]
        others = [j for j in ranked if good[j][0] != good[i][0]]
        for j in positives:
            fit = [k for k in others if 30 * scores[j] <= 100 * scores[k] <= 90 * scores[j]][:10]
            found += [(i, j, rank, k, scores[j], scores[k]) for rank, k in enumerate(fit, 1)]
    return sorted(found)


def sample_rows(size=1200):
    rng = np.random.default_rng(8)
    points = rng.standard_normal((size, 40)) / 6 * np.geomspace(2, 0.2, 40)
    for i in range(100, 400):
        points[i] = points[i % 9] + rng.standard_normal(40) * rng.choice([0, 0.01, 0.05])
    labels = np.where(rng.random(size) < 0.4, 0, rng.integers(0, 5, size))
    rows = [(i, p.tolist(), int(k), 0) for i, (p, k) in enumerate(zip(points, labels, strict=True))]
    one = points[3].tolist()
    odd = [None, [], [0.0] * 40, [None, *one[1:]], [float("nan"), *one[1:]], one[:5], [-x for x in one], [30.0, -1.0]]
    rows += [(5 * (2_000 + k), v, 1, None) for k, v in enumerate(odd)]
    return rows + [(20_000, one, None, 1), (None, one, 1, 1), (20_005, one, 77, 1), rows[5], rows[6]]


@pytest.mark.parametrize("rows_in_task", [40_000, 30])
def test_hard_negatives(spark, monkeypatch, rows_in_task):
    monkeypatch.setattr(negatives, "ROWS", rows_in_task)
    monkeypatch.setattr(negatives, "ANCHORS", 3 * rows_in_task)
    rows = sample_rows()
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = negatives.hard_negatives(frame, F.col("vec_id") % 5 == 0)
    expected = brute_force(rows, 5)
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert len(expected) > 5000


def test_no_rows(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


def test_thresholds_leave_nothing_out():
    rng = np.random.default_rng(2)
    points = np.floor(rng.standard_normal((900, 50)) * 60 * np.geomspace(3, 0.1, 50))
    anchors, scores = points[:40], points @ points[:40].T
    for share in (0.999, 0.9, 0.2, 0):
        least = np.quantile(scores, share, axis=0)
        a, row, score = negatives.Index(points).above(anchors, least)
        assert sorted(zip(a.tolist(), row.tolist(), score.tolist(), strict=True)) == sorted(
            (a, r, int(scores[r, a])) for a in range(40) for r in np.flatnonzero(scores[:, a] >= least[a]).tolist()
        )
