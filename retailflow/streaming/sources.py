"""Streaming sources: Parquet tables and CSV files as they land in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """The table as a stream: files named ``<table>*.parquet`` in ``folder``, or the
    part files of folders with such names.

    The schema is taken from the files present when the stream starts;
    new files are picked up oldest first.
    """
    files = f"{folder}/{table}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(files).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(files)


def csv_file_stream(spark: SparkSession, folder: str, pattern: str = "*.csv",
                    max_files: int | None = None) -> DataFrame:
    """Whole CSV files landing in ``folder`` as ``(file_path, modified_at, content)``,
    oldest first."""
    reader = spark.readStream.format("text").option("wholetext", "true").option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(folder).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("content"))
