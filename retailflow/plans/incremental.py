"""Incremental jobs: refresh the stored daily and weekly facts from newly
landed sales lines, replay the refresh over the landing history, restate
periods, and measure the late lines that the refresh never counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from retailflow.functions.measures import (
    amount_cents,
    cents,
    day_key,
    utc_date,
    utc_day_key,
    utc_day_start,
)
from retailflow.operators import refresh as rf
from retailflow.operators.incremental import (
    PERIOD_COLUMN,
    partitioned_high_water_mark,
    period_of,
    period_start,
    period_value,
)
from retailflow.operators.sales import (
    aggregate_daily,
    attach_sales_week,
    counted_lines,
    daily_fact,
    is_counted,
    sales_lines,
)
from retailflow.operators.weekly import WEEK_KEYS, week_block, weekly_changes, weekly_sales_inventory, weekly_stock
from retailflow.plans.context import JobContext
from retailflow.plans.facts import DAILY_TABLE, WEEKLY_TABLE, daily_sales
from retailflow.schemas import (
    DAILY_SALES_COLUMNS,
    DAILY_SALES_DDL,
    WEEKLY_SALES_INVENTORY_COLUMNS,
    WEEKLY_SALES_INVENTORY_DDL,
)

DAILY_STORED_DDL = DAILY_SALES_DDL + ", period bigint"
WEEKLY_STORED_DDL = WEEKLY_SALES_INVENTORY_DDL + ", period bigint"
# First day of the restated periods (2023-01-01).
RESTATE_FROM_DAY = 2459946


def landed_lines(catalog_sales: DataFrame, web_sales: DataFrame) -> DataFrame:
    """All landed sales lines of both channel tables, valid or not, with their
    arrival day (see ``line_arrivals``)."""
    return line_arrivals(sales_lines(catalog_sales, web_sales))


def line_arrivals(lines: DataFrame) -> DataFrame:
    """Sales lines in the shared shape with ``arrival_key`` (day key of the
    UTC landing date), ``arrival_date`` and ``counted`` (whether the facts
    count the line). Amounts stay exact."""
    return lines.select(
        "channel", "warehouse_sk", "item_sk", "sold_date_sk",
        F.col("quantity").alias("qty"),
        amount_cents("sales_price", "quantity").alias("amt"),
        cents("net_profit").alias("profit"),
        utc_day_key("loaded_at").alias("arrival_key"),
        utc_date("loaded_at").alias("arrival_date"),
        "loaded_at",
        is_counted().alias("counted"))


def _stored(ctx: JobContext) -> tuple[DataFrame, DataFrame]:
    return (ctx.store.read(DAILY_TABLE, DAILY_STORED_DDL),
            ctx.store.read(WEEKLY_TABLE, WEEKLY_STORED_DDL))


def refresh_facts(ctx: JobContext, lines: DataFrame, first_step_key: int | None,
                  calendar: DataFrame, inventory: DataFrame, weekly: bool = True) -> None:
    """Apply the daily and then the weekly refresh once per arrival day from
    ``first_step_key`` on, against the stored facts. Without a first step, all
    lines landed since the last refresh form a single step. ``weekly=False``
    leaves the weekly fact as it is.

    ``lines`` are all sales lines landed so far (``landed_lines``). Reads
    both high-water marks from the stored tables, rewrites the partitions
    from the marks on and leaves every older partition untouched.
    """
    store = ctx.store
    if first_step_key is not None and not (store.exists(DAILY_TABLE) and store.exists(WEEKLY_TABLE)):
        _first_load(ctx, lines, first_step_key, calendar, inventory)
        return
    store.finish_publication()
    daily0, weekly0 = _stored(ctx)
    h1 = partitioned_high_water_mark(daily0, "sold_date_sk", store.partition_values(daily0, PERIOD_COLUMN)) or 0
    w1 = partitioned_high_water_mark(weekly0, "sold_wk_sk", store.partition_values(weekly0, PERIOD_COLUMN)) or 0

    # Daily: days from the mark on are recomputed from the lines the
    # replayed steps count; the rest of the mark's partition is carried over.
    # Only this run's arrival days need a mark; earlier lines count from the
    # stored mark on. So a refresh reads the new lines and the lines sold
    # from the mark on, never the whole landing history.
    # Both filters are on stored columns, so the scan can skip row groups.
    if first_step_key is None:
        counted = lines.where(F.col("counted") & (F.col("sold_date_sk") >= F.lit(h1)))
    else:
        run_lines = lines.where(F.col("loaded_at") >= utc_day_start(first_step_key))
        counted = rf.refreshed_lines(lines, rf.arrival_schedule(run_lines, first_step_key, h1), h1)
    fresh = counted.select(
        "warehouse_sk", "item_sk", "sold_date_sk", F.col("qty").alias("quantity"),
        F.col("amt").alias("amt_cents"), F.col("profit").alias("profit_cents"))
    daily_new = daily_fact(attach_sales_week(aggregate_daily(fresh), calendar))
    daily_part = period_value(h1)
    daily_keep = daily0.where((F.col(PERIOD_COLUMN) == daily_part) & (F.col("sold_date_sk") < h1))
    daily_out = (daily_keep.select(*DAILY_SALES_COLUMNS).unionByName(daily_new)
                           .withColumn(PERIOD_COLUMN, period_of("sold_date_sk")))
    daily_staged, daily_folder = store.stage(daily_out, "daily_refresh", partition_by=[PERIOD_COLUMN])
    # The marks are the largest keys stored, so the mark's partition is the
    # only stored one that a refresh rewrites.
    touched_daily = {daily_part} if h1 else set()
    if not weekly:
        store.publish_partitions(PERIOD_COLUMN, {DAILY_TABLE: (daily_staged, daily_folder, touched_daily)})
        return

    # Weekly: weeks from the weekly mark on, over the refreshed daily rows
    # (stored rows below the daily mark, staged rows from it on).
    frozen = daily0.where((F.col("sold_date_sk") >= w1) & (F.col("sold_date_sk") < h1)
                          & (F.col(PERIOD_COLUMN) >= period_value(w1)))
    daily_from_mark = frozen.select(*DAILY_SALES_COLUMNS).unionByName(
        daily_staged.where(F.col("sold_date_sk") >= h1).select(*DAILY_SALES_COLUMNS))
    sales = daily_sales(daily_from_mark)
    # Weeks from the weekly mark on hold only days from the mark on (weeks
    # start on Sunday), so older stock counts are not read.
    weekly_new = weekly_sales_inventory(sales, calendar, inventory.where(F.col("inv_date_sk") >= F.lit(w1)))
    weekly_part = period_value(w1)
    weekly_keep = weekly0.where((F.col(PERIOD_COLUMN) == weekly_part) & (F.col("sold_wk_sk") < w1))
    weekly_out = (weekly_keep.select(*WEEKLY_SALES_INVENTORY_COLUMNS).unionByName(weekly_new)
                             .withColumn(PERIOD_COLUMN, period_of("sold_wk_sk")))
    weekly_staged, weekly_folder = store.stage(weekly_out, "weekly_refresh", partition_by=[PERIOD_COLUMN])

    store.publish_partitions(PERIOD_COLUMN, {
        DAILY_TABLE: (daily_staged, daily_folder, touched_daily),
        WEEKLY_TABLE: (weekly_staged, weekly_folder, {weekly_part} if w1 else set())})


def _first_load(ctx: JobContext, lines: DataFrame, first_step_key: int,
                calendar: DataFrame, inventory: DataFrame) -> None:
    """The replayed refresh into empty facts: no stored rows to carry over or
    protect, so both facts are written straight to their tables."""
    schedule = rf.arrival_schedule(lines, first_step_key, 0)
    fresh = rf.refreshed_lines(lines, schedule, 0).select(
        "warehouse_sk", "item_sk", "sold_date_sk", F.col("qty").alias("quantity"),
        F.col("amt").alias("amt_cents"), F.col("profit").alias("profit_cents"))
    daily = daily_fact(attach_sales_week(aggregate_daily(fresh), calendar))
    ctx.store.replace_table_as(daily.withColumn(PERIOD_COLUMN, period_of("sold_date_sk")), DAILY_TABLE,
                               partition_by=[PERIOD_COLUMN])
    stored = ctx.store.read(DAILY_TABLE, DAILY_STORED_DDL)
    sales = daily_sales(stored)
    weekly = weekly_sales_inventory(sales, calendar, inventory)
    ctx.store.replace_table_as(weekly.withColumn(PERIOD_COLUMN, period_of("sold_wk_sk")), WEEKLY_TABLE,
                               partition_by=[PERIOD_COLUMN])


def rebuild_facts_since(ctx: JobContext, lines: DataFrame, marks: DataFrame, first_day: int,
                        calendar: DataFrame, inventory: DataFrame) -> None:
    """Rewrite both facts from the storage period of ``first_day`` on, as the
    day-by-day refresh of everything landed so far leaves them.

    ``lines`` are the landed lines of those periods, and ``marks`` the daily
    mark of every arrival day so far (``marks_per_arrival``). No stored row is
    read, so a run that was cut off while it wrote is mended by running again.
    """
    store = ctx.store
    start = period_start(period_value(first_day))
    fresh = rf.refreshed_lines(lines, marks, start).select(
        "warehouse_sk", "item_sk", "sold_date_sk", F.col("qty").alias("quantity"),
        F.col("amt").alias("amt_cents"), F.col("profit").alias("profit_cents"))
    daily = daily_fact(attach_sales_week(aggregate_daily(fresh), calendar))
    daily, daily_folder = store.stage(daily.withColumn(PERIOD_COLUMN, period_of("sold_date_sk")), "daily_refresh",
                                      partition_by=[PERIOD_COLUMN])
    sales = daily_sales(daily)
    # Periods hold whole weeks, so no earlier stock count belongs to these weeks.
    weekly = weekly_sales_inventory(sales, calendar, inventory.where(F.col("inv_date_sk") >= F.lit(start)))
    weekly, weekly_folder = store.stage(weekly.withColumn(PERIOD_COLUMN, period_of("sold_wk_sk")), "weekly_refresh",
                                        partition_by=[PERIOD_COLUMN])
    replaced = {
        table: {p for p in store.partition_values(store.read(table, ddl), PERIOD_COLUMN) if p >= period_value(first_day)}
        for table, ddl in ((DAILY_TABLE, DAILY_STORED_DDL), (WEEKLY_TABLE, WEEKLY_STORED_DDL))}
    store.publish_partitions(PERIOD_COLUMN, {
        DAILY_TABLE: (daily, daily_folder, replaced[DAILY_TABLE]),
        WEEKLY_TABLE: (weekly, weekly_folder, replaced[WEEKLY_TABLE])})


def arrival_keys(lines: DataFrame) -> list[int]:
    """Distinct arrival days, ascending (bounded by the calendar)."""
    return [r[0] for r in lines.select("arrival_key").distinct().orderBy("arrival_key").collect()]


def replay_by_arrival(ctx: JobContext) -> None:
    """Replay the refresh once per arrival day from empty facts.

    All arrival days but the last are applied in one pass; the last one is
    then applied as an ordinary incremental refresh of the stored tables.
    """
    raw = ctx.raw
    lines = landed_lines(raw.catalog_sales, raw.web_sales)
    keys = arrival_keys(lines)
    if not keys:
        return
    if len(keys) > 1:
        refresh_facts(ctx, lines.where(F.col("arrival_key") < keys[-1]), keys[0], raw.date_dim, raw.inventory)
    refresh_facts(ctx, lines, keys[-1] if len(keys) > 1 else keys[0], raw.date_dim, raw.inventory)


def restate_daily_since(ctx: JobContext, first_day: int) -> DataFrame:
    """Replace the stored daily fact from ``first_day`` on with a full
    recomputation over all lines; earlier partitions are not opened."""
    raw = ctx.raw
    ctx.store.finish_publication()
    daily0 = ctx.store.read(DAILY_TABLE, DAILY_STORED_DDL)
    lines = counted_lines(sales_lines(raw.catalog_sales, raw.web_sales)).where(
        F.col("sold_date_sk") >= F.lit(first_day))
    fresh = daily_fact(attach_sales_week(aggregate_daily(lines), raw.date_dim))
    part = period_value(first_day)
    keep = daily0.where((F.col(PERIOD_COLUMN) == part) & (F.col("sold_date_sk") < first_day))
    out = keep.select(*DAILY_SALES_COLUMNS).unionByName(fresh).withColumn(PERIOD_COLUMN, period_of("sold_date_sk"))
    staged, folder = ctx.store.stage(out, "daily_restate", partition_by=[PERIOD_COLUMN])
    touched = {p for p in ctx.store.partition_values(daily0, PERIOD_COLUMN) if p >= part} if ctx.store.exists(DAILY_TABLE) else set()
    ctx.store.publish_partitions(PERIOD_COLUMN, {DAILY_TABLE: (staged, folder, touched)})
    return ctx.store.read(DAILY_TABLE).select(*DAILY_SALES_COLUMNS)


# -- query entry points ---------------------------------------------------------

def refresh_daily_sales_by_arrival(spark: SparkSession, raw_folder: str) -> DataFrame:
    """The daily fact as the day-by-day incremental refresh leaves it."""
    ctx = JobContext.open(spark, raw_folder, "daily-by-arrival")
    replay_by_arrival(ctx)
    return ctx.store.read(DAILY_TABLE, DAILY_STORED_DDL).select(*DAILY_SALES_COLUMNS)


def refresh_weekly_sales_inventory_by_arrival(spark: SparkSession, raw_folder: str) -> DataFrame:
    """The weekly fact as the day-by-day incremental refresh leaves it."""
    ctx = JobContext.open(spark, raw_folder, "weekly-by-arrival")
    replay_by_arrival(ctx)
    return ctx.store.read(WEEKLY_TABLE, WEEKLY_STORED_DDL).select(*WEEKLY_SALES_INVENTORY_COLUMNS)


def restate_daily_sales_since(spark: SparkSession, raw_folder: str) -> DataFrame:
    """The incrementally built daily fact, restated from 2023-01-01 on."""
    ctx = JobContext.open(spark, raw_folder, "daily-restate")
    replay_by_arrival(ctx)
    return restate_daily_since(ctx, RESTATE_FROM_DAY)


def late_rows_missed_by_refresh(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Lines the incremental refresh never counts, per channel, sold and arrival day."""
    raw = JobContext.open(spark, raw_folder, "late-missed").raw
    lines = landed_lines(raw.catalog_sales, raw.web_sales)
    first = lines.agg(F.min("arrival_key")).first()[0]
    if first is None:
        first = 0
    schedule = rf.arrival_schedule(lines, first, 0)
    missed = rf.missed_lines(lines, schedule)
    return missed.groupBy("channel", "sold_date_sk", "arrival_date").agg(
        F.count(F.lit(1)).alias("missed_lines"), F.sum("qty").cast("bigint").alias("missed_qty"))


# -- changes of the weekly fact ------------------------------------------------------------

WEEKS, UPTO = "weeks", "upto_key"
WEEK_INCREMENTS = "intermediate.week_increments"
WEEKLY_CHANGES = "analytics.weekly_fact_changes"
WEEKLY_CURRENT = "analytics.weekly_sales_inventory_current"
_INCREMENT_DDL = ("warehouse_sk bigint, item_sk bigint, sold_yr_num bigint, sold_wk_num bigint, sold_date_sk bigint, "
                  f"arrival_date date, qty bigint, amt bigint, profit bigint, {UPTO} bigint, {WEEKS} bigint")


def apply_arrivals(ctx: JobContext, after: int | None, upto: int) -> DataFrame:
    """Bring the weekly fact up to the arrival day ``upto`` and return the changes since the day ``after``.

    Only lines that landed in between are read. They are summed, late and repeated ones included, and added to what is
    stored for their weeks; of the fact, only these weeks are read and written again. A run that is
    repeated writes the same increments, changes and weeks.
    """
    raw, store, calendar = ctx.raw, ctx.store, ctx.raw.date_dim
    day = utc_day_key("loaded_at")
    new = day <= upto if after is None else (day <= upto) & (day > after)
    weeks = calendar.select(F.col("d_date_sk").alias("sold_date_sk"), F.col("yr_num").alias("sold_yr_num"),
                            F.col("wk_num").alias("sold_wk_num"), week_block("yr_num", "wk_num").alias(WEEKS))
    lines = counted_lines(sales_lines(raw.catalog_sales.where(new), raw.web_sales.where(new)))
    increments = (lines.join(weeks, "sold_date_sk").withColumn("arrival_date", utc_date("loaded_at"))
                  .groupBy(*WEEK_KEYS, WEEKS, "sold_date_sk", "arrival_date")
                  .agg(F.sum("quantity").alias("qty"), F.sum("amt_cents").alias("amt"), F.sum("profit_cents").alias("profit")))
    store.write_partition(increments, WEEK_INCREMENTS, UPTO, upto, partition_by=[WEEKS])
    held = store.read(WEEK_INCREMENTS, _INCREMENT_DDL).where(F.col(UPTO) <= upto)
    touched = [row[WEEKS] for row in held.where(F.col(UPTO) == upto).select(WEEKS).distinct().collect()]
    held = held.where(F.col(WEEKS).isin(touched))

    changes = weekly_changes(held, calendar, weekly_stock(raw.inventory, calendar))
    first = F.lit(True) if after is None else day_key("arrival_date") > after
    store.write_partition(changes.where(first), WEEKLY_CHANGES, UPTO, upto)
    current = weekly_sales_inventory(held.drop("sold_yr_num", "sold_wk_num"), calendar, raw.inventory).withColumn(WEEKS, week_block("sold_yr_num", "sold_wk_num"))
    store.overwrite_partitions(current, WEEKLY_CURRENT, WEEKS, touched)
    return store.read(WEEKLY_CHANGES, StructType([*changes.schema.fields, StructField(UPTO, LongType())])).drop(UPTO)


def weekly_fact_changes_by_arrival(spark: SparkSession, raw_folder: str) -> DataFrame:
    """The weekly fact's changes per arrival day: all days but the last in one run, then the last."""
    ctx = JobContext.open(spark, raw_folder, "weekly-changes")
    days = ctx.raw.catalog_sales.select("loaded_at").union(ctx.raw.web_sales.select("loaded_at")).select(utc_day_key("loaded_at").alias("day"))
    last = days.agg(F.max("day")).first()[0] or 0
    before = days.where(F.col("day") < last).agg(F.max("day")).first()[0]
    if before is not None:
        apply_arrivals(ctx, None, before)
    return apply_arrivals(ctx, before, last)
