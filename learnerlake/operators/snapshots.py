"""Tables that change in whole steps: parts replaced together, with a record of merged batches.

A table is split into parts by the hash of a key, and each part has two places.
A change writes the new parts to their free places and then, as its last step, one
row to the table of commits that says which places hold.  So a change stopped at
any moment leaves the table as it was, a retry writes over what the first try left,
and there is never more than one older copy.  The commits also name the batches
merged, so merging a batch again does nothing, even after a restart.

A table has one writer at a time.  What was read stays readable until the second
change after it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from learnerlake.operators.dedupe import latest_per_key
from learnerlake.operators.keys import split_by_keys

PART, PLACE = "__part", "__place"
# True in a row that only marks its part as written, for a part may have no rows.
MARK = "__mark"
COMMITS = "number long, places string, batch string"


class SnapshotTable:
    """``key`` and ``parts`` must be the same at every use of a table."""

    def __init__(self, spark: SparkSession, path: str, key: str | None = None, parts: int = 1):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.parts = parts if key else 1

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMITS).parquet(f"{self.path}/commits")
        except AnalysisException:
            return None

    def _latest(self) -> Row | None:
        commits = self._commits()
        return None if commits is None else commits.orderBy(F.desc("number")).first()

    def latest_snapshot(self) -> int | None:
        last = self._latest()
        return None if last is None else last["number"]

    def batches(self) -> DataFrame:
        """(number, batch) of every change so far."""
        commits = self._commits()
        return (self.spark.createDataFrame([], COMMITS) if commits is None else commits).select("number", "batch")

    def has_merged(self, batch_id: str) -> bool:
        return not self.batches().where(F.col("batch") == batch_id).isEmpty()

    def part_of(self, key: Column) -> Column:
        """The part that rows with this key lie in."""
        return F.pmod(F.xxhash64(key), F.lit(self.parts)).cast("int")

    def current(self, parts: Iterable[int] | None = None) -> DataFrame | None:
        """The rows as of the last change, of some parts or of all; None for a new table."""
        last = self._latest()
        if last is None:
            return None
        chosen = range(self.parts) if parts is None else sorted(parts)
        paths = [f"{self.path}/data/{PLACE}={last['places'][k]}/{PART}={k}" for k in chosen]
        rows = self.spark.read.option("basePath", f"{self.path}/data").parquet(*paths)
        return rows.where(F.col(MARK).isNull()).drop(MARK, PART, PLACE)

    def _write(self, rows: DataFrame, places: str) -> None:
        """Write the parts that have a letter in ``places`` there, and nothing else."""
        part = self.part_of(F.col(self.key)) if self.key else F.lit(0)
        data = rows.withColumn(MARK, F.lit(None).cast("boolean")).withColumn(PART, part)
        marks = self.spark.createDataFrame([(k,) for k, p in enumerate(places) if p != "-"], f"{PART} int").select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema.fields], F.lit(True).alias(MARK), PART
        )
        data = data.unionByName(marks).withColumn(PLACE, F.substring(F.lit(places), F.col(PART) + 1, F.lit(1)))
        data = data.where(F.col(PLACE) != "-")
        if self.parts > 1:
            data = data.hint("rebalance", PART)
        writer = data.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(PLACE, PART).parquet(f"{self.path}/data")

    def replace(
        self, rows: DataFrame, batch_id: str | None = None, parts: Iterable[int] | None = None
    ) -> DataFrame:
        """Let ``rows`` take the place of all rows of the given parts, or of the whole table."""
        last = self._latest()
        number, places = (-1, "b" * self.parts) if last is None else (last["number"], last["places"])
        chosen = set(range(self.parts)) if parts is None or last is None else set(parts)
        free = "".join(("a" if p == "b" else "b") if k in chosen else "-" for k, p in enumerate(places))
        if chosen:
            self._write(rows, free)
        held = "".join(new if new != "-" else old for new, old in zip(free, places, strict=True))
        commit = self.spark.createDataFrame([(number + 1, held, batch_id)], COMMITS).coalesce(1)
        commit.write.mode("append").parquet(f"{self.path}/commits")
        return self.current()

    def apply_batch(
        self,
        batch_id: str,
        change: Callable[[DataFrame | None], DataFrame],
    ) -> DataFrame:
        """Apply ``change(current) -> new rows`` once per ``batch_id``."""
        if self.has_merged(batch_id):
            return self.current()
        return self.replace(change(self.current()), batch_id)

    def clear_older_copies(self) -> None:
        """Write over what the places that don't hold still contain."""
        last = self._latest()
        if last is not None:
            self._write(self.current().limit(0), last["places"].translate(str.maketrans("ab", "ba")))


def merge_latest(
    current: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str, str]],
    versions_col: str = "versions",
) -> DataFrame:
    """Merge ``batch`` rows into ``current`` (kept rows with counts) by key.

    A batch row replaces the kept row when it comes first under ``order``
    and is inserted when its key is new; ``versions_col`` adds up.  Kept rows
    that the batch doesn't concern are passed on as they are.
    """
    incoming = batch.withColumn(versions_col, F.lit(1).cast("bigint"))
    if current is None:
        return latest_per_key(incoming, keys, order, versions_col=versions_col, weight_col=versions_col)
    met, others = split_by_keys(current, batch, keys)
    union = met.unionByName(incoming.select(*current.columns))
    merged = latest_per_key(union, keys, order, versions_col=versions_col, weight_col=versions_col)
    return merged.unionByName(others)


def replace_by_key(current: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` replace rows of ``current`` with the same key."""
    if current is None:
        return batch
    b = batch.select(*[F.col(k).alias(f"__key_{k}") for k in keys])
    cond = [current[k].eqNullSafe(b[f"__key_{k}"]) for k in keys]
    kept = current.join(b, cond, "left_anti")
    return kept.unionByName(batch.select(*current.columns))
