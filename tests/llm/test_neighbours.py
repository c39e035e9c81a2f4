"""Near-duplicate vectors against comparison of all pairs."""

import numpy as np
import pytest

from learnerlake.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, name string"


def brute_force(rows, least):
    size = len(rows)
    linked = np.zeros((size, size), bool)
    good = []
    for i, (vec_id, vector, label, _) in enumerate(rows):
        whole = vec_id is not None and label is not None and vector and None not in vector
        if whole and np.isfinite(vector).all() and np.any(vector):
            good.append(i)
    longest = max(len(r[1]) for r in rows if r[1])
    points = np.zeros((size, longest))
    for i in good:
        points[i, : len(rows[i][1])] = np.float32(rows[i][1])
        points[i] /= np.linalg.norm(points[i])
    labels = np.array([rows[i][2] for i in good])
    linked[np.ix_(good, good)] = (points[good] @ points[good].T >= least) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    reach = [r[0] for r in rows]
    changed = True
    while changed:
        changed = False
        for i in good:
            low = min([reach[i], *(reach[j] for j in np.flatnonzero(linked[i]))])
            changed |= low != reach[i]
            reach[i] = low
    return sorted(
        (((r[0], int(n), c, r[0] == c)) for r, n, c in zip(rows, linked.sum(1), reach, strict=True)), key=repr
    )


def sample_rows(size=1500):
    rng = np.random.default_rng(5)
    points = rng.standard_normal((size, 24))
    for i in range(200, 500):  # near copies in groups, at many distances
        points[i] = points[i % 7] + rng.standard_normal(24) * rng.choice([0, 0.05, 0.2, 0.35])
    rows = [(int(i) * 3, p.tolist(), int(rng.integers(0, 3)) if i >= 500 else i % 2, "x") for i, p in enumerate(points)]
    one = points[900].tolist()
    odd = [None, [], [0.0] * 24, [None, *one[1:]], [float("nan"), *one[1:]], [float("inf"), *one[1:]], one[:5], [-0.0, 1.0], [0.0, 1.0]]
    rows += [(10_000 + k, v, 1, "odd") for k, v in enumerate(odd)]
    rows += [(20_000, one, None, "no label"), (20_001, [2 * x for x in one], 2, None), rows[250], rows[250], rows[700]]
    return [(i, None if v is None else [x if x is None else float(np.float32(x)) for x in v], *r) for i, v, *r in rows]


@pytest.mark.parametrize(("leaf", "tile"), [(1000, 2000), (60, 2000), (60, 40)])
def test_near_vectors(spark, monkeypatch, leaf, tile):
    monkeypatch.setattr(neighbours, "TILE", tile)
    rows = sample_rows()
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = neighbours.near_vectors(frame, 0.93, leaf=leaf, trees=8).collect()
    expected = brute_force(rows, 0.93)
    links = sum(r[1] for r in expected)
    assert links > 5000
    assert len(found) == len(rows)
    if leaf == 1000:
        assert sorted((tuple(r) for r in found), key=repr) == expected
    else:  # the forest may miss a link, but never counts one twice or makes one up
        by_id = {r[0]: r for r in expected}
        assert all(r["n_links"] <= by_id[r["vec_id"]][1] for r in found)
        assert sum(r["n_links"] for r in found) >= 0.97 * links
        assert np.mean([r["component_id"] == by_id[r["vec_id"]][2] for r in found]) >= 0.99


def test_no_vectors(spark):
    assert neighbours.near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
