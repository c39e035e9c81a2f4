"""Spark session defaults and the shared work folder.

Jobs pin the session time zone to UTC, enable adaptive execution (runtime
coalescing, broadcast conversion by measured size, and skew-join splitting)
and write their tables under the shared folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # With it, Spark 4.1 may group a union of bucketed tables without an exchange
    # and return a group in several rows.
    "spark.sql.unionOutputPartitioning": "false",
    # Ids and texts take a third less room than with Spark's own choice.
    "spark.sql.parquet.compression.codec": "zstd",
    # Rows go to Python in batches bounded by their size, for a text may be long.
    "spark.sql.execution.arrow.maxBytesPerBatch": "12m",
}


def get_session(
    app_name: str = "learnerlake",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build or fetch a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Pin UTC and the adaptive-execution settings on a running session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (to a folder every executor can reach).
    In local mode, where every task runs in this process, an unset value is
    replaced by a fresh temporary folder so jobs can run on a laptop.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if path:
        return path.rstrip("/")
    master = spark.conf.get("spark.master", "") or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder when running on a cluster"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="learnerlake-"))
    return spark.sparkContext.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "learnerlake", job, uuid.uuid4().hex)
