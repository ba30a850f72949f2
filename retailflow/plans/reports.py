"""Report jobs: sales hygiene, stock position and the weekly fact's findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators import reports as rep
from retailflow.operators.attribution import sales_by_version
from retailflow.operators.demand import WEEK_DAYS, forecast_demand
from retailflow.operators.sales import build_daily_sales as daily_rows
from retailflow.operators.sales import conformed_sales_lines as conform_lines
from retailflow.operators.sales import counted_lines, is_counted, sales_lines
from retailflow.operators.weekly import week_starts, weekly_sales_groups, weekly_sales_inventory
from retailflow.plans.context import JobContext
from retailflow.plans.facts import COUNTED_LINES_SQL, WEEKLY_SALES_INVENTORY_SQL, line_sales
from retailflow.sources.raw import RAW_COLUMNS, RawTables


def _ctx(spark: SparkSession, raw_folder: str, label: str) -> JobContext:
    return JobContext.open(spark, raw_folder, label)


def _weekly(ctx: JobContext, helpers: bool = False) -> DataFrame:
    raw = ctx.raw
    return weekly_sales_inventory(line_sales(ctx), raw.date_dim, raw.inventory, keep_helpers=helpers)


def _counted_catalog(raw: RawTables) -> DataFrame:
    return raw.catalog_sales.where(is_counted("cs_quantity", "cs_sales_price", "cs_sold_date_sk"))


def invalid_sales_lines(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Sales rows that the facts drop, with the reason."""
    raw = RawTables(spark, raw_folder)
    return rep.invalid_sales_lines(sales_lines(raw.catalog_sales, raw.web_sales))


def duplicate_sales_deliveries(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Sales rows delivered more than once (equal but for ``loaded_at``)."""
    raw = RawTables(spark, raw_folder)
    return (rep.duplicate_deliveries(raw.catalog_sales, "catalog", "cs_order_number", "cs_item_sk")
               .unionByName(rep.duplicate_deliveries(raw.web_sales, "web", "ws_order_number", "ws_item_sk")))


def late_arrival_profile(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Rows landed, late rows and the largest lag per channel and arrival day."""
    raw = RawTables(spark, raw_folder)
    return rep.late_arrival_profile(sales_lines(raw.catalog_sales, raw.web_sales))


def weekly_inventory_position(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Stock counts per warehouse, item and calendar week."""
    raw = RawTables(spark, raw_folder)
    return rep.weekly_inventory_position(raw.inventory, raw.date_dim)


def low_stock_items_by_week(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Items low on stock, by warehouse and week, with names."""
    ctx = _ctx(spark, raw_folder, "low-stock")
    return rep.low_stock_items(_weekly(ctx), ctx.raw.warehouse, ctx.raw.item, ctx.raw.date_dim)


def warehouse_weekly_stock_summary(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Items sold, items low on stock and totals per warehouse and week."""
    return rep.warehouse_week_summary(_weekly(_ctx(spark, raw_folder, "warehouse-summary")))


def top_items_by_weekly_quantity(spark: SparkSession, raw_folder: str) -> DataFrame:
    """The ten best-selling items of each week."""
    return rep.top_items_by_week(_weekly(_ctx(spark, raw_folder, "top-items")), 10)


def chronic_low_stock_runs(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Longest run of consecutive low-stock weeks per warehouse and item."""
    return rep.longest_low_stock_runs(_weekly(_ctx(spark, raw_folder, "low-stock-runs")))


def weekly_sales_by_channel(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Weekly quantity and amount per channel, warehouse and item."""
    raw = RawTables(spark, raw_folder)
    return rep.weekly_sales_by_channel(counted_lines(sales_lines(raw.catalog_sales, raw.web_sales)), raw.date_dim)


def weekly_rows_without_inventory(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Weekly fact rows that matched no stock count."""
    return rep.rows_without_inventory(_weekly(_ctx(spark, raw_folder, "no-stock"), helpers=True))


def stock_without_sales(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Stock counted in a week with no weekly sales row."""
    ctx = _ctx(spark, raw_folder, "idle-stock")
    position = rep.weekly_inventory_position(ctx.raw.inventory, ctx.raw.date_dim)
    return rep.stock_without_sales(position, _weekly(ctx))


def weekly_fact_reconciliation(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Weekly rows whose quantity differs from the sum of their daily rows."""
    ctx = _ctx(spark, raw_folder, "reconcile")
    raw = ctx.raw
    daily = daily_rows(raw.catalog_sales, raw.web_sales, raw.date_dim)
    return rep.reconcile_weekly_with_daily(_weekly(ctx, helpers=True), daily)


def sales_by_income_band(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Catalog sales per income band of the billed household."""
    raw = RawTables(spark, raw_folder)
    return rep.sales_by_income_band(_counted_catalog(raw), raw.household_demographics, raw.income_band)


def sales_by_customer_state(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Catalog sales per cleaned billing state."""
    raw = RawTables(spark, raw_folder)
    return rep.sales_by_customer_state(_counted_catalog(raw), raw.customer_address)


# -- reference SQL (DuckDB dialect) over the raw tables as views ------------

_ALL_LINES_SQL = """
    SELECT 'catalog' AS channel, cs_order_number AS order_number, cs_item_sk AS item_sk,
           cs_sold_date_sk AS sold_date_sk, cs_quantity AS quantity, cs_sales_price AS price,
           loaded_at
    FROM catalog_sales
    UNION ALL
    SELECT 'web', ws_order_number, ws_item_sk, ws_sold_date_sk, ws_quantity, ws_sales_price, loaded_at
    FROM web_sales
"""

INVALID_SALES_LINES_SQL = f"""
SELECT channel, order_number, item_sk, loaded_at,
       CASE WHEN quantity IS NULL THEN 'null_quantity'
            WHEN price IS NULL THEN 'null_price'
            ELSE 'bad_sold_date' END AS reason
FROM ({_ALL_LINES_SQL})
WHERE quantity IS NULL OR price IS NULL OR sold_date_sk IS NULL OR sold_date_sk < 0
"""

def _duplicates_sql(table: str, channel: str, prefix: str) -> str:
    keys = ", ".join(c for c in RAW_COLUMNS[table] if c != "loaded_at")
    return (f"SELECT '{channel}' AS channel, {prefix}_order_number AS order_number, "
            f"{prefix}_item_sk AS item_sk, COUNT(*) AS copies, COUNT(DISTINCT loaded_at) AS loads "
            f"FROM {table} GROUP BY {keys} HAVING COUNT(*) > 1")


DUPLICATE_SALES_DELIVERIES_SQL = (_duplicates_sql("catalog_sales", "catalog", "cs") + "\nUNION ALL\n"
                                  + _duplicates_sql("web_sales", "web", "ws"))

LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT channel, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS arrival_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE (CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) - DATE '1970-01-01')
                              + 2440588 - sold_date_sk > 1) AS late_rows,
       MAX((CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) - DATE '1970-01-01') + 2440588 - sold_date_sk)
           AS max_lag_days
FROM ({_ALL_LINES_SQL}) GROUP BY 1, 2
"""

WEEKLY_INVENTORY_POSITION_SQL = """
SELECT i.inv_warehouse_sk, i.inv_item_sk, d.yr_num, d.wk_num, COUNT(*) AS count_rows,
       COUNT(DISTINCT i.inv_date_sk) AS count_days,
       CAST(SUM(COALESCE(i.inv_quantity_on_hand, 0)) AS BIGINT) AS on_hand,
       COUNT(*) FILTER (WHERE i.inv_quantity_on_hand IS NULL) AS null_quantities,
       MAX(i.inv_date_sk) AS last_count_date_sk
FROM inventory i JOIN date_dim d ON i.inv_date_sk = d.d_date_sk
GROUP BY 1, 2, 3, 4
"""

LOW_STOCK_ITEMS_BY_WEEK_SQL = f"""
WITH w AS ({WEEKLY_SALES_INVENTORY_SQL})
SELECT w.warehouse_sk, h.w_warehouse_name, w.item_sk, i.i_product_name, w.sold_wk_sk,
       d.cal_dt AS week_start, w.sum_qty_wk, w.inv_qty_wk, w.wks_sply
FROM w LEFT JOIN warehouse h ON h.w_warehouse_sk = w.warehouse_sk
LEFT JOIN item i ON i.i_item_sk = w.item_sk
LEFT JOIN date_dim d ON d.d_date_sk = w.sold_wk_sk
WHERE w.low_stock_flg_wk
"""

WAREHOUSE_WEEKLY_STOCK_SUMMARY_SQL = f"""
WITH w AS ({WEEKLY_SALES_INVENTORY_SQL})
SELECT warehouse_sk, sold_wk_sk, COUNT(*) AS item_rows,
       COUNT(*) FILTER (WHERE low_stock_flg_wk) AS low_stock_rows,
       CAST(COUNT(*) FILTER (WHERE low_stock_flg_wk) AS DOUBLE) / COUNT(*) AS low_stock_share,
       CAST(SUM(sum_qty_wk) AS BIGINT) AS total_qty, CAST(SUM(inv_qty_wk) AS BIGINT) AS total_inv
FROM w GROUP BY 1, 2
"""

TOP_ITEMS_BY_WEEKLY_QUANTITY_SQL = f"""
WITH w AS ({WEEKLY_SALES_INVENTORY_SQL}),
q AS (SELECT sold_wk_sk, item_sk, CAST(SUM(sum_qty_wk) AS BIGINT) AS week_qty FROM w GROUP BY 1, 2)
SELECT sold_wk_sk, item_rank, item_sk, week_qty FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY sold_wk_sk ORDER BY week_qty DESC, item_sk) AS item_rank FROM q)
WHERE item_rank <= 10
"""

CHRONIC_LOW_STOCK_RUNS_SQL = f"""
WITH w AS ({WEEKLY_SALES_INVENTORY_SQL}),
f AS (
    SELECT warehouse_sk, item_sk, sold_wk_sk,
           sold_wk_sk // 7 - ROW_NUMBER() OVER (PARTITION BY warehouse_sk, item_sk ORDER BY sold_wk_sk) AS g
    FROM w WHERE low_stock_flg_wk
),
r AS (
    SELECT warehouse_sk, item_sk, COUNT(*) AS run_weeks, MIN(sold_wk_sk) AS run_start_wk_sk,
           MAX(sold_wk_sk) AS run_end_wk_sk
    FROM f GROUP BY warehouse_sk, item_sk, g
)
SELECT warehouse_sk, item_sk, run_weeks, run_start_wk_sk, run_end_wk_sk FROM r
QUALIFY ROW_NUMBER() OVER (PARTITION BY warehouse_sk, item_sk ORDER BY run_weeks DESC, run_start_wk_sk) = 1
"""

WEEKLY_SALES_BY_CHANNEL_SQL = f"""
SELECT l.channel, l.warehouse_sk, l.item_sk, d.yr_num AS sold_yr_num, d.wk_num AS sold_wk_num,
       CAST(SUM(l.quantity) AS BIGINT) AS quantity, CAST(SUM(l.sales_amt) AS DOUBLE) AS sales_amt,
       COUNT(*) AS lines
FROM ({COUNTED_LINES_SQL}) l JOIN date_dim d ON l.sold_date_sk = d.d_date_sk
GROUP BY 1, 2, 3, 4, 5
"""

WEEKLY_ROWS_WITHOUT_INVENTORY_SQL = f"""
WITH w AS ({WEEKLY_SALES_INVENTORY_SQL})
SELECT w.warehouse_sk, w.item_sk, w.sold_wk_sk, w.sum_qty_wk FROM w
WHERE NOT EXISTS (
    SELECT 1 FROM inventory i JOIN date_dim d ON i.inv_date_sk = d.d_date_sk
    WHERE i.inv_warehouse_sk = w.warehouse_sk AND i.inv_item_sk = w.item_sk
      AND d.yr_num = w.sold_yr_num AND d.wk_num = w.sold_wk_num)
"""

STOCK_WITHOUT_SALES_SQL = f"""
WITH w AS ({WEEKLY_SALES_INVENTORY_SQL}), p AS ({WEEKLY_INVENTORY_POSITION_SQL})
SELECT p.inv_warehouse_sk AS warehouse_sk, p.inv_item_sk AS item_sk, p.yr_num, p.wk_num, p.on_hand
FROM p WHERE p.inv_warehouse_sk IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM w WHERE w.warehouse_sk = p.inv_warehouse_sk AND w.item_sk = p.inv_item_sk
      AND w.sold_yr_num = p.yr_num AND w.sold_wk_num = p.wk_num)
"""

WEEKLY_FACT_RECONCILIATION_SQL = f"""
WITH w AS ({WEEKLY_SALES_INVENTORY_SQL}),
l AS ({COUNTED_LINES_SQL}),
d AS (
    SELECT l.warehouse_sk, l.item_sk, c.yr_num, c.wk_num, CAST(SUM(l.quantity) AS BIGINT) AS daily_qty_sum
    FROM l JOIN date_dim c ON l.sold_date_sk = c.d_date_sk GROUP BY 1, 2, 3, 4
),
k AS (
    SELECT i.inv_warehouse_sk, i.inv_item_sk, c.yr_num, c.wk_num, COUNT(*) AS n
    FROM inventory i JOIN date_dim c ON i.inv_date_sk = c.d_date_sk GROUP BY 1, 2, 3, 4
)
SELECT w.warehouse_sk, w.item_sk, w.sold_wk_sk, w.sum_qty_wk, d.daily_qty_sum,
       COALESCE(k.n, 0) AS inventory_rows
FROM w
LEFT JOIN d ON d.warehouse_sk IS NOT DISTINCT FROM w.warehouse_sk AND d.item_sk = w.item_sk
       AND d.yr_num = w.sold_yr_num AND d.wk_num = w.sold_wk_num
LEFT JOIN k ON k.inv_warehouse_sk = w.warehouse_sk AND k.inv_item_sk = w.item_sk
       AND k.yr_num = w.sold_yr_num AND k.wk_num = w.sold_wk_num
WHERE w.sum_qty_wk IS DISTINCT FROM d.daily_qty_sum
"""

_COUNTED_CATALOG_SQL = """
    SELECT * FROM catalog_sales
    WHERE cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL AND cs_sold_date_sk >= 0
"""

SALES_BY_INCOME_BAND_SQL = f"""
SELECT b.ib_lower_bound, b.ib_upper_bound, COUNT(*) AS lines,
       CAST(SUM(s.cs_quantity) AS BIGINT) AS quantity,
       CAST(SUM(s.cs_sales_price * s.cs_quantity) AS DOUBLE) AS sales_amt
FROM ({_COUNTED_CATALOG_SQL}) s
LEFT JOIN household_demographics h ON s.cs_bill_hdemo_sk = h.hd_demo_sk
LEFT JOIN income_band b ON h.hd_income_band_sk = b.ib_income_band_sk
GROUP BY 1, 2
"""

SALES_BY_CUSTOMER_STATE_SQL = f"""
SELECT NULLIF(UPPER(REGEXP_REPLACE(a.ca_state, '^\\s+|\\s+$', '', 'g')), '') AS state,
       COUNT(*) AS lines, CAST(SUM(s.cs_quantity) AS BIGINT) AS quantity,
       CAST(SUM(s.cs_sales_price * s.cs_quantity) AS DOUBLE) AS sales_amt
FROM ({_COUNTED_CATALOG_SQL}) s
LEFT JOIN customer_address a ON s.cs_bill_addr_sk = a.ca_address_sk
GROUP BY 1
"""


def predict_low_stock_next_week(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Pairs predicted to be flagged low on stock in the week after the latest."""
    from retailflow.operators import forecast
    ctx = _ctx(spark, raw_folder, "low-stock-forecast")
    weekly, _ = ctx.store.stage(_weekly(ctx), "weekly")
    latest = weekly.agg(F.max("sold_wk_sk")).first()[0]
    if latest is None:
        return forecast.score_schema(spark)
    features, _ = ctx.store.stage(forecast.weekly_features(weekly, latest), "low_stock_features")
    return forecast.predict_next_week(features, latest)


def inventory_count_gaps(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Weeks with no stock count between a pair's first and last count."""
    raw = RawTables(spark, raw_folder)
    return rep.inventory_count_gaps(raw.inventory, raw.date_dim)


def sales_outside_assortment(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Counted sales from a warehouse that never counts the item, per week."""
    raw = RawTables(spark, raw_folder)
    return rep.sales_outside_assortment(conform_lines(raw.catalog_sales, raw.web_sales), raw.inventory,
                                        raw.date_dim)


def sales_by_customer_version(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Sales of both channels per customer version valid on the day of sale."""
    raw = RawTables(spark, raw_folder)
    lines = counted_lines(sales_lines(raw.catalog_sales, raw.web_sales)).withColumnRenamed("bill_customer_sk", "customer_sk")
    history = raw.read("stored_customer_snapshot").withColumnRenamed("c_customer_sk", "customer_sk")
    return sales_by_version(lines.select("customer_sk", "sold_date_sk", "quantity", "amt_cents"),
                            history.select("customer_sk", "start_date", "end_date"), raw.date_dim)


#: Past weeks that are forecast too, to show the accuracy.
PROOF_WEEKS = 8


def forecast_weekly_demand(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Next week's quantity per warehouse and item, and what the last weeks' forecasts would have been."""
    ctx = _ctx(spark, raw_folder, "demand-forecast")
    groups = weekly_sales_groups(line_sales(ctx), ctx.raw.date_dim).where("warehouse_sk is not null")
    weekly, _ = ctx.store.stage(groups.join(week_starts(ctx.raw.date_dim), ["sold_yr_num", "sold_wk_num"]).select(
        "warehouse_sk", "item_sk", F.col("sold_wk_sk").alias("week_start_sk"), "qty"), "weekly-demand")
    last = weekly.agg(F.max("week_start_sk")).first()[0] or 0
    return forecast_demand(weekly, [last + WEEK_DAYS * n for n in range(1 - PROOF_WEEKS, 2)])


SALES_BY_CUSTOMER_VERSION_SQL = """
WITH lines AS (
    SELECT cs_bill_customer_sk AS customer_sk, cs_sold_date_sk AS sold_date_sk, cs_quantity AS quantity,
           cs_sales_price * cs_quantity AS amt
    FROM catalog_sales WHERE cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL AND cs_sold_date_sk >= 0
    UNION ALL
    SELECT ws_bill_customer_sk, ws_sold_date_sk, ws_quantity, ws_sales_price * ws_quantity
    FROM web_sales WHERE ws_quantity IS NOT NULL AND ws_sales_price IS NOT NULL AND ws_sold_date_sk >= 0
),
dated AS (
    SELECT ROW_NUMBER() OVER () AS n, lines.*, cal_dt FROM lines LEFT JOIN date_dim ON sold_date_sk = d_date_sk
),
attributed AS (
    SELECT n, ANY_VALUE(l.customer_sk) AS customer_sk, ANY_VALUE(quantity) AS quantity, ANY_VALUE(amt) AS amt,
           MAX(v.start_date) AS start_date
    FROM dated l LEFT JOIN stored_customer_snapshot v
      ON v.c_customer_sk = l.customer_sk AND v.start_date <= l.cal_dt AND (v.end_date IS NULL OR v.end_date > l.cal_dt)
    GROUP BY n
)
SELECT customer_sk, start_date, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS quantity, CAST(SUM(amt) AS DOUBLE) AS sales_amt
FROM attributed GROUP BY customer_sk, start_date
"""

INVENTORY_COUNT_GAPS_SQL = """
WITH counted AS (
    SELECT DISTINCT i.inv_warehouse_sk AS warehouse_sk, i.inv_item_sk AS item_sk, s.d_date_sk AS wk_sk
    FROM inventory i JOIN date_dim d ON i.inv_date_sk = d.d_date_sk
    JOIN date_dim s ON s.yr_num = d.yr_num AND s.wk_num = d.wk_num AND s.day_of_wk_num = 0
    WHERE i.inv_warehouse_sk IS NOT NULL
),
paired AS (
    SELECT *, LEAD(wk_sk) OVER (PARTITION BY warehouse_sk, item_sk ORDER BY wk_sk) AS next_wk_sk FROM counted
)
SELECT warehouse_sk, item_sk, UNNEST(range(wk_sk + 7, next_wk_sk, 7)) AS missing_wk_sk,
       wk_sk AS prev_count_wk_sk, next_wk_sk AS next_count_wk_sk
FROM paired WHERE next_wk_sk - wk_sk > 7
"""

SALES_OUTSIDE_ASSORTMENT_SQL = f"""
SELECT l.channel, l.warehouse_sk, d.yr_num AS sold_yr_num, d.wk_num AS sold_wk_num,
       COUNT(*) AS lines, CAST(SUM(l.quantity) AS BIGINT) AS quantity
FROM ({COUNTED_LINES_SQL}) l JOIN date_dim d ON l.sold_date_sk = d.d_date_sk
WHERE l.warehouse_sk IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM inventory i WHERE i.inv_warehouse_sk = l.warehouse_sk AND i.inv_item_sk = l.item_sk)
GROUP BY 1, 2, 3, 4
"""
