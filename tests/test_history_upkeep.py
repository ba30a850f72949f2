"""Mending a stored history, and nightly merges that leave unchanged buckets alone."""

from __future__ import annotations

import datetime as dt

from oracle import assert_same, rows
from pyspark.sql import functions as F

from retailflow.operators.scd2 import SNAPSHOT_COLUMNS, mend_history
from retailflow.plans import bucketed_history, customers
from retailflow.plans.context import JobContext


def test_mended_history(spark, medium):
    mended = customers.repair_customer_history(spark, medium)
    assert_same(mended, customers.REPAIR_CUSTOMER_HISTORY_SQL, medium)
    again = mend_history(mended)
    assert rows(again.select(*SNAPSHOT_COLUMNS).collect()) == rows(mended.collect())


def test_mended_cases(spark):
    """Made-up histories: A, A, B, A with gaps and overlaps, a last version open in one row, and clashing starts."""
    day = lambda n: n and dt.datetime(2023, 1, n)
    stored = [(1, "A", 1, 9), (1, "A", 3, 4), (1, "B", 6, None), (1, "A", 8, 9), (1, "A", 8, None),
              (2, None, 1, 2), (2, None, 1, 5), (3, "A", 1, None), (3, None, 1, 2), (3, None, 1, 2), (3, "A", 4, 5)]
    history = spark.createDataFrame([(key, name, day(start), day(end)) for key, name, start, end in stored],
                                    "c_customer_sk bigint, c_login string, start_date timestamp_ntz, end_date timestamp_ntz")
    full = history.select(*(F.col(c) if c in history.columns else F.lit(None).cast("string").alias(c) for c in SNAPSHOT_COLUMNS))
    found = mend_history(full).select("c_customer_sk", "c_login", F.day("start_date"), F.day("end_date"), "as_stored")
    mended = [(1, "A", 1, 6, False), (1, "B", 6, 8, False), (1, "A", 8, None, False), (2, None, 1, 5, False)]
    assert rows(found.collect()) == rows(mended + [(*row, True) for row in stored if row[0] == 3])


def test_only_changed_buckets_are_rewritten(spark, small, monkeypatch):
    monkeypatch.setattr(bucketed_history, "KEYS_TOGETHER", 40)
    ctx = JobContext.open(spark, small, "bucket-test")
    extracts = ctx.raw.customer_extract.where("extract_date IS NOT NULL")
    for night in customers.extract_dates(extracts):
        bucketed_history.merge_night(ctx, extracts.where(F.col("extract_date") == F.lit(night)), night)
    history = lambda: ctx.store.read(bucketed_history.HISTORY, bucketed_history.HISTORY_DDL)
    expected = customers.scd2_customer_snapshot_corrected(spark, small)
    assert rows(history().select(*SNAPSHOT_COLUMNS).collect()) == rows(expected.collect())

    before = set(history().inputFiles())
    last, tomorrow = extracts.where(F.col("extract_date") == F.lit(night)), night + dt.timedelta(days=1)
    assert bucketed_history.merge_night(ctx, last, tomorrow) == [] and set(history().inputFiles()) == before
    one = history().where("end_date IS NULL").agg(F.min("c_customer_sk")).first()[0]
    moved = last.withColumn("c_login", F.when(F.col("c_customer_sk") == one, "moved").otherwise(F.col("c_login")))
    assert bucketed_history.merge_night(ctx, moved, tomorrow) == [one // 40]
    gone = before - set(history().inputFiles())
    assert gone and all(f"/bucket={one // 40}/" in path for path in gone)
    assert history().where("c_login = 'moved' AND end_date IS NULL").count() == 1
