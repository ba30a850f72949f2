"""A customer history whose nightly step rewrites only the buckets of customers that changed.

Customers with neighbouring keys share a bucket, a folder of its own. Keys are handed out
in order, so buckets stay equally large, new customers meet in the last ones, and a longer
history only means more buckets. A second, narrow table keeps one digest per customer of the values that are valid now.
A night compares the extract with the digests, and reads the history of the buckets with differences alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators.scd2 import KEY, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA, VALUE_COLUMNS, step_corrected, unique_source_rows
from retailflow.plans.context import JobContext
from retailflow.plans.customers import extract_dates

HISTORY, DIGESTS = "intermediate.customer_history", "intermediate.customer_digests"
HISTORY_DDL, DIGESTS_DDL = f"{SNAPSHOT_SCHEMA}, bucket bigint", f"{KEY} bigint, digest string, bucket bigint"
# Customer keys per bucket. A stored history keeps the figure that it was written with.
KEYS_TOGETHER = 100_000


def _bucket() -> Column:
    return F.floor(F.col(KEY) / KEYS_TOGETHER).cast("bigint")


def _digest() -> Column:
    """128 bits that stand for the 17 values; the names keep a NULL from passing for its neighbour."""
    return F.md5(F.to_json(F.struct(*VALUE_COLUMNS)))


def digests(history: DataFrame) -> DataFrame:
    """One digest per customer: NULL where several different versions are open, so that the next step looks at them."""
    valid = history.where("end_date IS NULL").select(KEY, "bucket", _digest().alias("digest"))
    return valid.groupBy(KEY, "bucket").agg(F.min("digest").alias("lo"), F.max("digest").alias("hi")).select(
        KEY, F.when(F.col("lo") == F.col("hi"), F.col("lo")).alias("digest"), "bucket")


def merge_night(ctx: JobContext, extract: DataFrame, as_of: dt.date) -> list[int]:
    """Merge one extract by the corrected rule; returns the buckets that were rewritten.

    History and digests are replaced as one step. A run that was cut off is finished by the next one,
    and merging the same extract again changes nothing.
    """
    store = ctx.store
    store.create_table(HISTORY, HISTORY_DDL, partition_by=["bucket"])
    store.create_table(DIGESTS, DIGESTS_DDL, partition_by=["bucket"])
    store.finish_publication()
    source, clashes = unique_source_rows(extract)
    source, _ = store.stage(source.withColumn("bucket", _bucket()), "customer-extract")
    known = store.read(DIGESTS, DIGESTS_DDL).withColumnRenamed("digest", "known")
    changed = source.join(known, ["bucket", KEY], "left").where(~_digest().eqNullSafe(F.col("known")))
    # One number per bucket, of which there is one for many customers.
    touched = sorted(row[0] for row in changed.select("bucket").distinct().collect())
    store.append_rows(clashes.select(F.lit(as_of).alias("extract_date"), KEY), f"{HISTORY}_rejects", ["extract_date", KEY])
    if touched:
        concerned = F.col("bucket").isin(touched)
        merged = step_corrected(store.read(HISTORY, HISTORY_DDL).where(concerned), source.where(concerned), as_of)
        rows, rows_at = store.stage(merged.select(*SNAPSHOT_COLUMNS, _bucket().alias("bucket")), "customer-history", ["bucket"])
        now, now_at = store.stage(digests(rows), "customer-digests", ["bucket"])
        store.publish_partitions("bucket", {HISTORY: (rows, rows_at, set(touched)), DIGESTS: (now, now_at, set(touched))})
    return touched


def customer_history_by_changed_buckets(spark: SparkSession, raw_folder: str) -> DataFrame:
    """The corrected history after one merge per extract, each of which rewrites only what changed."""
    ctx = JobContext.open(spark, raw_folder, "bucketed-history")
    extracts = ctx.raw.customer_extract
    for night in extract_dates(extracts.where("extract_date IS NOT NULL")):
        merge_night(ctx, extracts.where(F.col("extract_date") == F.lit(night)), night)
    return ctx.store.read(HISTORY, HISTORY_DDL).select(*SNAPSHOT_COLUMNS)
