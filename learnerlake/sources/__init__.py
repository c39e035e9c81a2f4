"""Sources and sinks: CSV ingest, the layered table store, partitioned output."""

from learnerlake.sources.csv import MANIFEST, ingest_manifest, read_raw_csv, table_name_for
from learnerlake.sources.store import RawSource, Store, publish_view

__all__ = [
    "MANIFEST",
    "RawSource",
    "Store",
    "ingest_manifest",
    "publish_view",
    "read_raw_csv",
    "table_name_for",
]
