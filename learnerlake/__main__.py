"""Run one job by name and write its result, or bring a store of tables up to date.

    python -m learnerlake JOB RAW_ROOT OUTPUT [--format parquet]
    python -m learnerlake full_refresh EXPORTS STORE
    python -m learnerlake merge_transactions RAW_ROOT STORE
    python -m learnerlake refresh_monthly_revenue RAW_ROOT STORE
    python -m learnerlake --list

RAW_ROOT is the raw-layer folder (one ``<table>.parquet`` per export), EXPORTS the
folder of CSV exports.  OUTPUT must not exist yet; nothing there is ever replaced.
STORE is where tables stay from one run to the next: a full refresh replaces them and
publishes the dashboard views, the others add the payments of RAW_ROOT, once.
Set ``spark.checkpoint.dir`` (for example in spark-defaults) to the shared
folder jobs write their tables under.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``run_<name>`` function of the job modules, keyed by ``name``."""
    from learnerlake import jobs
    from learnerlake.plans import reports, staging, views
    from learnerlake.streaming import runs

    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in (staging, reports, views, jobs, runs):
        for attr in dir(module):
            fn = getattr(module, attr)
            if attr.startswith("run_") and callable(fn) and getattr(fn, "__module__", "") == module.__name__:
                found[attr[len("run_"):]] = fn
    return found


def full_refresh(spark: SparkSession, exports: str, root: str) -> DataFrame:
    """Ingest, staging, reports and views, all kept in the store."""
    from learnerlake.plans import pipeline, views
    from learnerlake.sources.store import Store

    store = Store(spark, root)
    counts = pipeline.full_refresh(spark, exports, store)
    views.publish_dashboard_views(store)
    return counts


def merge_transactions(spark: SparkSession, raw_root: str, root: str) -> DataFrame:
    """Merge new payments into the store's table of current payments; the folder names the batch."""
    from learnerlake.operators.snapshots import SnapshotTable
    from learnerlake.plans import history
    from learnerlake.plans.tables import Tables
    from learnerlake.sources.store import Store

    table = SnapshotTable(spark, Store(spark, root).path("staging", "raw_transaction_current"))
    merged = history.upsert_transactions(table, Tables(spark, raw_root).transactions, raw_root)
    return merged.groupBy("status").count()


def refresh_monthly_revenue(spark: SparkSession, raw_root: str, root: str) -> DataFrame:
    """Merge new payments and work out again the months that they touch."""
    from learnerlake.operators.snapshots import SnapshotTable
    from learnerlake.plans import history
    from learnerlake.plans.tables import Tables
    from learnerlake.sources.store import Store

    store, batch = Store(spark, root), Tables(spark, raw_root).transactions
    table = SnapshotTable(spark, store.path("staging", "raw_transaction_all"))
    rows = table.apply_batch(raw_root, lambda held: batch if held is None else held.unionByName(batch))
    return history.refresh_monthly_counts(spark, store.path("report", "monthly_product_counts"), rows, batch)


# Jobs that keep their tables in a store that the caller names.
STORE_JOBS = {f.__name__: f for f in (full_refresh, merge_transactions, refresh_monthly_revenue)}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="learnerlake")
    parser.add_argument("job", nargs="?")
    parser.add_argument("raw_root", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted([*registry, *STORE_JOBS])))
        return 0
    if args.job not in {*registry, *STORE_JOBS} or not args.raw_root or not args.output:
        parser.error("give a known JOB, RAW_ROOT and OUTPUT (see --list)")
    from learnerlake.session import get_session

    spark = get_session()
    if args.job in STORE_JOBS:
        STORE_JOBS[args.job](spark, args.raw_root, args.output).show(1000, truncate=False)
        return 0
    registry[args.job](spark, args.raw_root).write.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
