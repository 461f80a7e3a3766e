"""Readers for the retail tables and the exported text feed."""

from tidecast.sources.tables import (
    SCHEMAS,
    STORE_DAILY_COLUMNS,
    STORE_DAILY_SCHEMA,
    STORE_DRIVERS,
    missing_as_null,
    nan_to_null,
    read_store_daily,
    read_store_sku_daily,
    read_table,
    table_path,
)

__all__ = [
    "SCHEMAS",
    "STORE_DAILY_COLUMNS",
    "STORE_DAILY_SCHEMA",
    "STORE_DRIVERS",
    "missing_as_null",
    "nan_to_null",
    "read_store_daily",
    "read_store_sku_daily",
    "read_table",
    "table_path",
]
