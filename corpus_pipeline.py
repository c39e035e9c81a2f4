"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists the stages in order.  Each takes the session, the documents
its predecessor kept and the folder of input tables, and returns a DataFrame;
``run`` writes every stage's result as Parquet and reads it back for the next,
so a lost executor or a stopped run never repeats a finished stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnerlake.llm import decontaminate, lines, packing, quality, simhash
from learnerlake.session import run_dir


def apart(docs: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """The documents with columns that no operator adds to, and how to get the original ones back."""
    names = {c: f"given_{k}" for k, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    return docs.withColumnsRenamed(names), {c: F.col(names.get(c, c)).alias(c) for c in docs.columns}


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    docs, columns = apart(docs)
    return quality.quality_measures(docs).where("kept").select(*columns.values())


def line_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that three documents share out of all but the newest; drop what is empty then."""
    given, columns = apart(docs)
    found = lines.dedup_lines(given).where("n_dropped < n_lines")
    found = found.select(*(columns | {"text": F.col("kept_text").alias("text")}).values())
    return found.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else found


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of every group of near-duplicates, and one of rows that repeat it with the same text.

    Documents without an id are kept, but for such repeated rows.
    """
    groups = simhash.near_duplicates(docs, shingle=4, radius=4)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    # Only tables with repeated ids need their texts compared.
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept
    return kept.dropDuplicates(["doc_id", "text"])


def benchmark_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    docs, columns = apart(docs)
    return decontaminate.with_matches(docs, benchmark).where("size(matches) = 0").select(*columns.values())


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 1024."""
    return packing.pack_documents(docs, capacity=1024)


STAGES = [
    ("quality rules", quality_stage),
    ("line dedup", line_stage),
    ("near-duplicates", near_duplicate_stage),
    ("benchmark decontamination", benchmark_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the packed pieces."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
