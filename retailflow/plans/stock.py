"""Stock reconciled with sales between counts, and weekly transfers between warehouses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailflow.operators import stock
from retailflow.operators.sales import counted_lines, sales_lines
from retailflow.plans.context import JobContext
from retailflow.plans.facts import COUNTED_LINES_SQL, line_sales
from retailflow.sources.raw import RawTables


def stock_movements_between_counts(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Stock received (above 0) or lost (below 0) between neighbouring counts of a warehouse and item."""
    raw = RawTables(spark, raw_folder)
    return stock.stock_movements(raw.inventory, counted_lines(sales_lines(raw.catalog_sales, raw.web_sales)))


def stock_transfer_plan(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Weekly transfers from warehouses that can spare an item to those that are low on it."""
    ctx = JobContext.open(spark, raw_folder, "stock-transfers")
    return stock.transfers(stock.stock_positions(line_sales(ctx), ctx.raw.date_dim, ctx.raw.inventory))


# -- reference SQL (DuckDB dialect) ----------------------------------------------

STOCK_MOVEMENTS_SQL = f"""
WITH counts AS (
    SELECT inv_warehouse_sk AS warehouse_sk, inv_item_sk AS item_sk, inv_date_sk AS day, MAX(inv_quantity_on_hand) AS on_hand
    FROM inventory WHERE inv_warehouse_sk IS NOT NULL AND inv_quantity_on_hand IS NOT NULL GROUP BY ALL
),
paired AS (
    SELECT *, LAG(day) OVER pair AS previous_day, LAG(on_hand) OVER pair AS previous_on_hand
    FROM counts WINDOW pair AS (PARTITION BY warehouse_sk, item_sk ORDER BY day)
),
sold AS (
    SELECT p.warehouse_sk, p.item_sk, p.day, SUM(l.quantity) AS quantity
    FROM paired p JOIN ({COUNTED_LINES_SQL}) l
      ON l.warehouse_sk = p.warehouse_sk AND l.item_sk = p.item_sk AND l.sold_date_sk > p.previous_day AND l.sold_date_sk <= p.day
    GROUP BY ALL
)
SELECT warehouse_sk, item_sk, day AS count_date_sk, previous_day AS previous_date_sk, on_hand, previous_on_hand,
       CAST(COALESCE(quantity, 0) AS BIGINT) AS sold_qty,
       CAST(on_hand - previous_on_hand + COALESCE(quantity, 0) AS BIGINT) AS net_received
FROM paired LEFT JOIN sold USING (warehouse_sk, item_sk, day) WHERE previous_day IS NOT NULL
"""

STOCK_TRANSFERS_SQL = f"""
WITH sales AS (
    SELECT l.warehouse_sk, l.item_sk, d.yr_num, d.wk_num, SUM(l.quantity) AS qty
    FROM ({COUNTED_LINES_SQL}) l JOIN date_dim d ON l.sold_date_sk = d.d_date_sk WHERE l.warehouse_sk IS NOT NULL GROUP BY ALL
),
counts AS (
    SELECT i.inv_warehouse_sk AS warehouse_sk, i.inv_item_sk AS item_sk, d.yr_num, d.wk_num, COALESCE(i.inv_quantity_on_hand, 0) AS stock
    FROM inventory i JOIN date_dim d ON i.inv_date_sk = d.d_date_sk WHERE i.inv_warehouse_sk IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY i.inv_warehouse_sk, i.inv_item_sk, d.yr_num, d.wk_num
                               ORDER BY i.inv_date_sk DESC, COALESCE(i.inv_quantity_on_hand, 0) DESC) = 1
),
positions AS (
    SELECT s.d_date_sk AS sold_wk_sk, item_sk, warehouse_sk,
           COALESCE(stock, 0) - CASE WHEN qty > 0 THEN (qty + 6) // 7 ELSE 0 END AS spare
    FROM sales FULL JOIN counts USING (warehouse_sk, item_sk, yr_num, wk_num)
    JOIN date_dim s ON s.yr_num = COALESCE(sales.yr_num, counts.yr_num) AND s.wk_num = COALESCE(sales.wk_num, counts.wk_num)
                   AND s.day_of_wk_num = 0
),
spans AS (
    SELECT *, SUM(ABS(spare)) OVER (PARTITION BY sold_wk_sk, item_sk, spare > 0 ORDER BY warehouse_sk) AS upto
    FROM positions WHERE spare <> 0
)
SELECT g.sold_wk_sk, g.item_sk, g.warehouse_sk AS from_warehouse_sk, t.warehouse_sk AS to_warehouse_sk,
       CAST(LEAST(g.upto, t.upto) - GREATEST(g.upto - g.spare, t.upto + t.spare) AS BIGINT) AS quantity
FROM spans g JOIN spans t ON g.sold_wk_sk = t.sold_wk_sk AND g.item_sk = t.item_sk AND g.spare > 0 AND t.spare < 0
 AND LEAST(g.upto, t.upto) > GREATEST(g.upto - g.spare, t.upto + t.spare)
"""
