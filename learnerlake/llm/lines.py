"""Line dedup over levelled sorted runs of line hashes.

The index of lines seen so far is a set of runs: tables bucketed and sorted by
line hash, each row saying how many documents hold the line and which is the
newest.  A new batch is merge-anti-joined with what the runs have settled and
adds the rest as a run of its own; when a level has ``fan`` runs, they are
merged into one run of the next level.  So a batch costs work in proportion to
its own size, and a lookup reads few runs.  Only hashes move; a document's text
is shuffled once, to meet the marks of its lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnerlake.session import run_dir

WHITE_SPACE = " \t\n\v\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["hash_a", "hash_b"]


def line_key(line: Column) -> Column:
    """The line without outer white space and with A-Z in lower case."""
    key = F.btrim(line, F.lit(WHITE_SPACE))
    plain = F.octet_length(key) == F.char_length(key)
    return F.when(plain, F.lower(key)).otherwise(F.translate(key, UPPER, LOWER))


def line_hashes(docs: DataFrame, min_chars: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, line, hash_a, hash_b) of every line; short lines have no hashes.

    The two hashes have different seeds and make a 128-bit key together.
    """
    lines = docs.select(
        F.col(doc_id).alias("doc"),
        F.posexplode(F.split(F.coalesce(text, F.lit("")), "\n")).alias("line", "words"),
    ).select("doc", "line", line_key(F.col("words")).alias("words"))
    long_enough = F.char_length("words") >= min_chars
    return lines.select(
        "doc",
        "line",
        F.when(long_enough, F.xxhash64("words")).alias("hash_a"),
        F.when(long_enough, F.xxhash64(F.lit(1), "words")).alias("hash_b"),
    )


class LineRuns:
    """Levelled runs of (hash_a, hash_b, docs, newest) in the session's catalog."""

    def __init__(self, spark: SparkSession, min_docs: int = 3, fan: int = 3, buckets: int | None = None):
        self.spark, self.min_docs, self.fan = spark, min_docs, fan
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]  # names of tables
        self.folder = run_dir(spark, "line-runs")

    def _write(self, rows: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (
            rows.repartition(self.buckets, *KEY)
            .write.bucketBy(self.buckets, *KEY)
            .sortBy(*KEY)
            .option("path", f"{self.folder}/{name}")
            .saveAsTable(name)
        )
        return name

    def _merged(self, runs: list[str]) -> DataFrame:
        """One row for each line of several runs.

        The runs are read as plain files: Spark 4.1 may sum a union of bucketed
        tables without an exchange and then gives a line more than one row.
        """
        schema = self.spark.table(runs[0]).schema
        rows = self.spark.read.schema(schema).parquet(*(f"{self.folder}/{name}" for name in runs))
        return rows.groupBy(*KEY).agg(F.sum("docs").alias("docs"), F.max("newest").alias("newest"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (doc, hash_a, hash_b) rows, each document being in one batch only.

        Lines that a run has settled are left out by a merge join with it.
        """
        fresh = (
            lines.where("hash_a is not null")
            .groupBy("doc", *KEY).agg(F.lit(1).alias("docs"))
            .groupBy(*KEY).agg(F.sum("docs").alias("docs"), F.max("doc").alias("newest"))
        )
        for name in (name for level in self.levels for name in level):
            settled = self.spark.table(name).where(F.col("docs") >= self.min_docs).withColumnRenamed("newest", "kept_in")
            same = [fresh[k] == settled[k] for k in KEY]
            fresh = fresh.join(settled.hint("merge"), [*same, settled["kept_in"] >= fresh["newest"]], "left_anti")
        self.levels[0].append(self._write(fresh))
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fan:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._write(self._merged(runs)))
                self.levels[level] = []

    def common(self) -> DataFrame:
        """The lines held by ``min_docs`` documents or more, and the newest of these.

        They are written as a table, so that a join with them can split a line
        that very many documents hold.
        """
        every = self._merged([name for level in self.levels for name in level])
        found = every.where(F.col("docs") >= self.min_docs).select(*KEY, "newest")
        found.write.parquet(path := f"{self.folder}/common")
        return self.spark.read.parquet(path)


def dedup_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_docs: int = 3,
    batches: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The documents without lines that ``min_docs`` documents share.

    Adds ``n_lines``, ``n_dropped`` and ``kept_text``.  A common line stays in
    the largest id that holds it, with all its occurrences there.  A null text
    is one empty line.  Rows that share an id count as one document.  Rows
    without an id keep all their lines and don't count as holders of any.
    Batches go from the newest ids to the oldest, so the first run that has a
    line knows where it stays.
    """
    spark = docs.sparkSession
    runs = LineRuns(spark, min_docs)
    hashes = line_hashes(docs, min_chars, doc_id, text)
    cuts = docs.select(F.col(doc_id).cast("double").alias("doc")).approxQuantile(
        "doc", [i / batches for i in range(1, batches)], 0.02
    )
    cuts = sorted({int(c) for c in cuts}, reverse=True)
    for high, low in zip([None, *cuts], [*cuts, None], strict=True):
        batch = hashes
        if high is not None:
            batch = batch.where(F.col("doc") <= high)
        if low is not None:
            batch = batch.where(F.col("doc") > low)
        runs.add(batch)

    common = runs.common()
    dropped = hashes.where("hash_a is not null").join(common, KEY).where("doc < newest")
    marks = dropped.groupBy("doc").agg(F.collect_set("line").alias("dropped"), F.max("line").alias("last"))
    # One flag for each line up to the last dropped one, so that a line's fate is an array lookup.
    marks = marks.select(
        F.col("doc").alias("_doc"),
        F.size("dropped").alias("_gone"),
        F.expr(
            "transform(array_sort(concat("
            "transform(dropped, x -> named_struct('line', x, 'gone', true)),"
            "transform(array_except(sequence(0, last), dropped), x -> named_struct('line', x, 'gone', false))"
            ")), x -> x.gone)"
        ).alias("_flags"),
    )
    kept = docs.drop("n_lines", "n_dropped", "kept_text")
    joined = kept.join(marks, kept[doc_id] == marks["_doc"], "left")
    body = F.coalesce(F.col(text), F.lit(""))
    left = F.filter(F.split(body, "\n"), lambda _, i: ~F.coalesce(F.get("_flags", i), F.lit(False)))
    return joined.select(
        *kept.columns,
        (F.char_length(body) - F.char_length(F.replace(body, F.lit("\n"))) + 1).cast("long").alias("n_lines"),
        F.coalesce("_gone", F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("_gone").isNull(), body).otherwise(F.array_join(left, "\n")).alias("kept_text"),
    )
