"""Access to the raw layer and its staged form for the analytics jobs.

``Tables`` reads raw tables from a folder of ``<name>.parquet`` and stages
them lazily: the staging projection is folded into each consumer's plan, so
a job reading two staged columns scans only those raw columns.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from learnerlake.plans import staging
from learnerlake.session import apply_defaults
from learnerlake.sources.store import RawSource


class Tables:
    def __init__(self, spark: SparkSession, root: str):
        apply_defaults(spark)
        self.spark = spark
        self.root = root
        self.source = RawSource(spark, root)

    def raw(self, name: str) -> DataFrame:
        return self.source.table(name)

    @cached_property
    def transactions(self) -> DataFrame:
        return staging.stage_raw_transaction(self.raw("raw_transaction"))

    @cached_property
    def challenges(self) -> DataFrame:
        return staging.stage_challenge(self.raw("challenge"))

    @cached_property
    def participants(self) -> DataFrame:
        return staging.stage_challenge_participants(self.raw("challenge_participants"))

    @cached_property
    def events(self) -> DataFrame:
        return staging.stage_events(self.raw("live_events"))

    @cached_property
    def attendees(self) -> DataFrame:
        return staging.stage_event_attendees(self.raw("event_attendees"))

    @cached_property
    def folders(self) -> DataFrame:
        return staging.stage_folder(self.raw("folder"))

    @cached_property
    def folder_access(self) -> DataFrame:
        return staging.stage_folder_access(self.raw("folder_access"))
