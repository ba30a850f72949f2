"""What every job needs: the raw tables it reads and a store it writes to."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from retailflow.session import new_run_root
from retailflow.sources.raw import RawTables
from retailflow.sources.store import TableStore


@dataclass
class JobContext:
    spark: SparkSession
    raw: RawTables
    store: TableStore

    @classmethod
    def open(cls, spark: SparkSession, raw_folder: str, label: str,
             store_root: str | None = None) -> "JobContext":
        """Raw tables from ``raw_folder``; outputs under ``store_root``, or a
        fresh folder in the session's shared checkpoint folder."""
        root = store_root or new_run_root(spark, label)
        return cls(spark, RawTables(spark, raw_folder), TableStore(spark, root))
