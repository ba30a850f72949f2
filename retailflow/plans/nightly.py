"""The nightly run on kept tables: customer history and dimension, daily and
weekly facts, then the data-quality checks, with a log of every table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators.customers import DIMENSION_COLUMNS
from retailflow.operators.incremental import PERIOD_COLUMN
from retailflow.operators.quality import check_calendar_weeks
from retailflow.plans.context import JobContext
from retailflow.plans.customers import (
    DIMENSION_TABLE,
    SNAPSHOT_TABLE,
    extract_dates,
    rebuild_customer_dimension,
    refresh_customer_history,
)
from retailflow.plans.facts import DAILY_TABLE, WEEKLY_TABLE
from retailflow.plans.incremental import DAILY_STORED_DDL, WEEKLY_STORED_DDL, landed_lines, refresh_facts
from retailflow.plans.quality import stored_table_checks
from retailflow.operators.scd2 import SNAPSHOT_SCHEMA

SNAPSHOT = SNAPSHOT_TABLE["literal"]
LOG_TABLE, CHECKS_TABLE = "analytics.nightly_log", "analytics.nightly_checks"
LOG_DDL = "table_name string, row_count bigint, open_versions bigint, quantity bigint, run_date date"
LOG_COLUMNS = ["run_date", "table_name", "row_count", "open_versions", "quantity"]


def create_missing_tables(ctx: JobContext) -> None:
    """Create the output tables that the store lacks, empty and typed."""
    ctx.store.create_table(SNAPSHOT, SNAPSHOT_SCHEMA)
    ctx.store.create_table(DAILY_TABLE, DAILY_STORED_DDL, partition_by=[PERIOD_COLUMN])
    ctx.store.create_table(WEEKLY_TABLE, WEEKLY_STORED_DDL, partition_by=[PERIOD_COLUMN])
    if not ctx.store.exists(DIMENSION_TABLE):
        rebuild_customer_dimension(ctx)


def _described(ctx: JobContext) -> DataFrame:
    """Rows, open versions and summed quantity of the four tables."""
    none = F.lit(None).cast("bigint")

    def row(table: DataFrame, name: str, open_versions: Column = none, quantity: Column = none) -> DataFrame:
        return table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                         open_versions.alias("open_versions"), quantity.cast("bigint").alias("quantity"))

    total = lambda column: F.coalesce(F.sum(column), F.lit(0))
    still_open = F.count_if(F.col("end_date").isNull())
    store = ctx.store
    return (row(store.read(SNAPSHOT, SNAPSHOT_SCHEMA), "customer_snapshot", open_versions=still_open)
            .union(row(store.read(DIMENSION_TABLE).select(*DIMENSION_COLUMNS), "customer_dim", open_versions=still_open))
            .union(row(store.read(DAILY_TABLE, DAILY_STORED_DDL), "daily_aggregated_sales", quantity=total("daily_qty")))
            .union(row(store.read(WEEKLY_TABLE, WEEKLY_STORED_DDL), "weekly_sales_inventory", quantity=total("sum_qty_wk"))))


def run_night(ctx: JobContext, night: dt.date, lines: DataFrame) -> None:
    """One run: merge the night's extract, refresh both facts from ``lines``, check and log.

    Every step starts from the stored tables and may be repeated, so a run that was cut
    off is mended by running it again. While the calendar is broken the weekly fact
    keeps its rows; the next run with a sound one catches up.
    """
    raw, store = ctx.raw, ctx.store
    merged_upto = store.upto(SNAPSHOT)
    if merged_upto is None or merged_upto < night.isoformat():
        refresh_customer_history(ctx, raw.customer_extract.where(F.col("extract_date") == F.lit(night)), night,
                                 rebuild_dimension=False)
    rebuild_customer_dimension(ctx)
    sound = check_calendar_weeks(raw.date_dim).first()["passed"]
    refresh_facts(ctx, lines, None, raw.date_dim, raw.inventory, weekly=sound)
    store.write_partition(stored_table_checks(ctx), CHECKS_TABLE, "run_date", night)
    store.write_partition(_described(ctx), LOG_TABLE, "run_date", night)


def run_open_nights(ctx: JobContext) -> DataFrame:
    """One run for each extract date after the last one in the log, in order.

    A run sees the sales that had landed by its date; the latest sees all. Without
    a new extract the latest date runs again, on the sales that landed since.
    Returns the log.
    """
    raw = ctx.raw
    create_missing_tables(ctx)
    lines = landed_lines(raw.catalog_sales, raw.web_sales)
    dates = extract_dates(raw.customer_extract.where(F.col("extract_date").isNotNull()))
    logged = ctx.store.read(LOG_TABLE, LOG_DDL).agg(F.max("run_date")).first()[0]
    for night in [d for d in dates if logged is None or d > logged] or dates[-1:]:
        run_night(ctx, night, lines if night == dates[-1] else lines.where(F.col("arrival_date") <= F.lit(night)))
    return ctx.store.read(LOG_TABLE, LOG_DDL).select(*LOG_COLUMNS)


def nightly_warehouse_refresh(spark: SparkSession, raw_folder: str) -> DataFrame:
    """All nightly runs from empty tables; returns every table's size after every run."""
    return run_open_nights(JobContext.open(spark, raw_folder, "nightly"))
