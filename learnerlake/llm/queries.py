"""The corpus operators over whole tables, with production parameters.

Every function takes a session and a folder of Parquet tables, applies one
operator to a whole table and returns digests of what the operator gives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnerlake.llm import (
    decontaminate, lines, neighbours, packing, passages, phrases, private, quality, shards, simhash, suffixes, urls,
)
from learnerlake.session import apply_defaults


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")


def _sha256(text: str | Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def run_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that at least three of them share."""
    found = lines.dedup_lines(_documents(spark, root), min_chars=20, min_docs=3)
    return found.select("doc_id", "n_lines", "n_dropped", _sha256("kept_text").alias("kept_sha256"))


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures and the verdict for every document."""
    return quality.quality_measures(_documents(spark, root)).drop("text")


def run_simhash_near_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_documents(spark, root), shingle=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def run_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """The documents that hold passages of the benchmark, and which."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    found = decontaminate.with_matches(_documents(spark, root), benchmark, keep=["doc_id"])
    return found.where("size(matches) > 0").select(
        "doc_id", F.array_sort(F.array_distinct("matches.item_id")).alias("item_ids"), "matches"
    )


def run_packing(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    found = packing.pack_documents(_documents(spark, root), capacity=1024)
    return found.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def run_copied_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents without passages of 13 words or more that an earlier document holds."""
    apply_defaults(spark)
    found = passages.remove_copied_passages(_documents(spark, root), width=13)
    return found.select("doc_id", "n_words", "n_removed", _sha256("kept_text").alias("kept_sha256"))


def run_copied_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the bytes of strings of 100 bytes or more that occur earlier."""
    apply_defaults(spark)
    found = suffixes.remove_copied_bytes(_documents(spark, root), width=100)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def run_url_filters(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page's URL."""
    rules = (
        urls.site_rule("com", "/", "allow"),
        urls.site_rule("example.com", "/en/", "block"),
        urls.site_rule("www.example.com", "/en/", "allow"),
        urls.site_rule("net", "/es/", "block"),
        urls.site_rule("net", "/fr/", "block"),
    )
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return urls.judge_urls(pages, rules + urls.UNWANTED).drop("url")


def run_private_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data and secrets in every document."""
    found = private.find_private(_documents(spark, root))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, private.BASE), _sha256(listed("base")).alias("base_sha256"), listed("spans").alias("spans")
    )


def run_sharding(spark: SparkSession, root: str) -> DataFrame:
    """The shard, of 24 with near equal sizes, and the place there of every document."""
    records = _documents(spark, root).select(
        "doc_id",
        F.xxhash64("text").alias("key"),
        shards.text_size("text").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
    )
    return shards.assign_shards(records, 24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def run_near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every vector, within its label."""
    return neighbours.near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), least=0.93)


def run_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 most tightly bound phrases of each language."""
    return phrases.mine_phrases(spark.read.parquet(f"{root}/documents.parquet"), top=2000, min_count=100)
