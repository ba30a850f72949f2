"""Where data comes from and goes to: raw Parquet tables, the table store, CSV files."""

from retailflow.sources.raw import RAW_TABLES, RawTables
from retailflow.sources.store import TableStore

__all__ = ["RAW_TABLES", "RawTables", "TableStore"]
