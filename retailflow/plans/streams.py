"""Streaming jobs over the raw tables as they land: each run processes what
has arrived, then stops; a rerun resumes from its checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailflow.plans import customers as cust_jobs
from retailflow.plans.context import JobContext
from retailflow.plans.facts import COUNTED_LINES_SQL, WEEKLY_TABLE
from retailflow.schemas import WEEKLY_SALES_INVENTORY_COLUMNS
from retailflow.streaming import jobs
from retailflow.streaming.sources import table_stream


def _sales_streams(spark: SparkSession, raw_folder: str) -> tuple[DataFrame, DataFrame]:
    return (table_stream(spark, raw_folder, "catalog_sales"), table_stream(spark, raw_folder, "web_sales"))


def stream_inventory_file_load(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Land inventory CSV files as they arrive; each accepted file once."""
    ctx = JobContext.open(spark, raw_folder, "stream-inventory-files")
    jobs.land_inventory_files(ctx, table_stream(spark, raw_folder, "inventory_feed"))
    return jobs.landed_inventory(ctx)


def stream_sales_quarantine(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Validate sales rows as they land; returns the clean sink."""
    ctx = JobContext.open(spark, raw_folder, "stream-sales-quarantine")
    jobs.quarantine_sales(ctx, *_sales_streams(spark, raw_folder))
    return ctx.store.read(jobs.SALES_CLEAN).drop(jobs.BATCH)


def stream_customer_refresh(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Apply customer extracts as they land; returns the snapshot."""
    ctx = JobContext.open(spark, raw_folder, "stream-customers")
    jobs.refresh_customers(ctx, table_stream(spark, raw_folder, "customer_extract"))
    return ctx.store.read(cust_jobs.SNAPSHOT_TABLE["literal"]).select(*cust_jobs.SNAPSHOT_COLUMNS)


def stream_sales_fact_refresh(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Refresh the daily and weekly facts as sales land; returns the weekly fact."""
    ctx = JobContext.open(spark, raw_folder, "stream-sales-facts")
    jobs.refresh_sales_facts(ctx, *_sales_streams(spark, raw_folder), ctx.raw.date_dim, ctx.raw.inventory)
    return ctx.store.read(WEEKLY_TABLE).select(*WEEKLY_SALES_INVENTORY_COLUMNS)




def stream_low_stock_alerts(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Alert on each warehouse, item and week as soon as its landed sales outrun its stock."""
    ctx = JobContext.open(spark, raw_folder, "stream-low-stock")
    jobs.watch_low_stock(ctx, *_sales_streams(spark, raw_folder), ctx.raw.date_dim, ctx.raw.inventory)
    return jobs.low_stock_alerts(ctx, ctx.raw.date_dim, ctx.raw.inventory)


_LANDED_LINES_SQL = (COUNTED_LINES_SQL.replace("cs_net_profit AS net_profit", "loaded_at").replace("ws_net_profit", "loaded_at"))

LOW_STOCK_ALERTS_SQL = f"""
WITH sold AS (
    SELECT warehouse_sk, item_sk, yr_num, wk_num, loaded_at, SUM(quantity) AS qty
    FROM ({_LANDED_LINES_SQL}) JOIN date_dim ON sold_date_sk = d_date_sk GROUP BY ALL
),
running AS (
    SELECT *, SUM(qty) OVER (PARTITION BY warehouse_sk, item_sk, yr_num, wk_num ORDER BY loaded_at) AS so_far FROM sold
),
stock AS (
    SELECT inv_warehouse_sk, inv_item_sk, yr_num, wk_num, SUM(inv_quantity_on_hand) AS on_hand
    FROM inventory JOIN date_dim ON inv_date_sk = d_date_sk GROUP BY ALL
)
SELECT r.warehouse_sk, r.item_sk, r.yr_num AS sold_yr_num, r.wk_num AS sold_wk_num,
       CAST(COALESCE(on_hand, 0) AS BIGINT) AS inv_qty_wk, loaded_at AS alerted_at, CAST(so_far AS BIGINT) AS qty_at_alert
FROM running r LEFT JOIN stock s
  ON s.inv_warehouse_sk = r.warehouse_sk AND s.inv_item_sk = r.item_sk AND s.yr_num = r.yr_num AND s.wk_num = r.wk_num
WHERE so_far > 0 AND so_far > 7 * COALESCE(on_hand, 0)
QUALIFY ROW_NUMBER() OVER (PARTITION BY r.warehouse_sk, r.item_sk, r.yr_num, r.wk_num ORDER BY loaded_at) = 1
"""
