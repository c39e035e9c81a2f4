"""Rows are picked by keys exactly, and only those that may have one are moved."""

import pytest
from pyspark.sql import functions as F

from learnerlake.operators import keys, snapshots
from learnerlake.plans import erasure
from learnerlake.sources.store import Store


def values(rows):
    return sorted((r.k or "", r.v) for r in rows.collect())


@pytest.mark.parametrize("words", [1, 1 << 20])  # with one word, many keys share a bit
def test_rows_with_and_without_keys(spark, monkeypatch, words):
    monkeypatch.setattr(keys, "WORDS", words)
    rows = spark.range(600).select(F.when(F.col("id") % 50 != 0, F.concat(F.lit("k"), F.col("id") % 300)).alias("k"), F.col("id").alias("v"))
    asked = spark.createDataFrame([("k7",), ("k7",), ("k299",), ("none",), (None,)], "k string")
    having = {("k7", 7), ("k7", 307), ("k299", 299), ("k299", 599)}
    assert values(keys.with_keys(rows, asked, "k")) == sorted(having)
    assert values(keys.without_keys(rows, asked, "k")) == sorted(set(values(rows)) - having)


def test_a_merge_moves_only_what_the_batch_concerns(spark, monkeypatch):
    current = spark.range(1000).select(F.col("id").cast("string").alias("k"), F.col("id").alias("v"), F.lit(1).cast("bigint").alias("versions"))
    batch = spark.createDataFrame([("5", 5000), ("new", 1)], "k string, v long")
    ranked, rank = [], snapshots.latest_per_key
    monkeypatch.setattr(snapshots, "latest_per_key", lambda rows, *a, **b: ranked.append(rows.count()) or rank(rows, *a, **b))
    merged = {r.k: (r.v, r.versions) for r in snapshots.merge_latest(current, batch, ["k"], [("v", "desc")]).collect()}
    assert merged == {**{str(i): (i, 1) for i in range(1000)}, "5": (5000, 2), "new": (1, 1)}
    assert ranked[0] < 10


def test_an_erasure_sorts_no_rows_that_stay(spark, scratch, monkeypatch):
    store = Store(spark, scratch)
    store.overwrite_table(spark.range(1000).select(F.col("id").cast("string").alias("learnerobjectid")), "raw", "t")
    joined, split = [], keys.split_by_keys
    monkeypatch.setattr(keys, "split_by_keys", lambda *a: (found := split(*a), joined.append(found[0].count()))[0])
    found = erasure.erase_learners(store, spark.createDataFrame([("5",)], "id string"), "r1", [("raw", "t")]).first()
    assert tuple(found)[2:] == (1000, 1, 999) and store.read_table("raw", "t").count() == 999
    assert joined and max(joined) < 10
