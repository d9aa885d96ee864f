"""Sources and sinks: declared schemas, raw-table readers, versioned table
storage, customer-source ingestion, stream-message parsing and seed data."""

from gatehouse.sources.schemas import (
    CLICK_MESSAGES,
    CLICKSTREAM_RAW,
    CUSTOMERS_RAW,
    RAW_TABLES,
    SIGNUP_FEED,
    USER_FEATURES,
)
from gatehouse.sources.tables import VersionedTable, Warehouse, new_workspace, read_raw, shared_dir

__all__ = [
    "CLICK_MESSAGES",
    "CLICKSTREAM_RAW",
    "CUSTOMERS_RAW",
    "RAW_TABLES",
    "SIGNUP_FEED",
    "USER_FEATURES",
    "VersionedTable",
    "Warehouse",
    "new_workspace",
    "read_raw",
    "shared_dir",
]
