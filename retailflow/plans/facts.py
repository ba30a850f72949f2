"""Full builds of the daily sales fact and the weekly sales and inventory fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.measures import double_to_cents
from retailflow.operators.incremental import PERIOD_COLUMN, period_of
from retailflow.operators.sales import conformed_sales_lines as conform_lines
from retailflow.operators.sales import build_daily_sales as daily_sales_rows
from retailflow.operators.sales import counted_lines, sales_lines
from retailflow.operators.weekly import WEEK_KEYS, join_sales_stock, week_starts, weekly_measures, weekly_sales_groups, weekly_stock
from retailflow.operators.weekly import weekly_sales_inventory as weekly_rows
from retailflow.plans.context import JobContext
from retailflow.schemas import DAILY_SALES_COLUMNS, WEEKLY_SALES_INVENTORY_COLUMNS

DAILY_TABLE = "intermediate.daily_aggregated_sales"
WEEKLY_TABLE = "analytics.weekly_sales_inventory"
# Buckets of the stored sides of the weekly join.
WEEK_BUCKETS = 64


def line_sales(ctx: JobContext) -> DataFrame:
    """Counted sales lines of both channels, as inputs to the weekly sums."""
    lines = counted_lines(sales_lines(ctx.raw.catalog_sales, ctx.raw.web_sales))
    return lines.select("warehouse_sk", "item_sk", "sold_date_sk",
                        lines["quantity"].alias("qty"),
                        lines["amt_cents"].alias("amt"),
                        lines["profit_cents"].alias("profit"))


def write_daily(ctx: JobContext, daily: DataFrame) -> DataFrame:
    """Store the daily fact, partitioned by period of its sold date."""
    ctx.store.replace_table_as(daily.withColumn(PERIOD_COLUMN, period_of("sold_date_sk")),
                               DAILY_TABLE, partition_by=[PERIOD_COLUMN])
    return ctx.store.read(DAILY_TABLE).select(*DAILY_SALES_COLUMNS)


def write_weekly(ctx: JobContext, weekly: DataFrame) -> DataFrame:
    """Store the weekly fact, partitioned by period of its week key."""
    ctx.store.replace_table_as(weekly.withColumn(PERIOD_COLUMN, period_of("sold_wk_sk")),
                               WEEKLY_TABLE, partition_by=[PERIOD_COLUMN])
    return ctx.store.read(WEEKLY_TABLE).select(*WEEKLY_SALES_INVENTORY_COLUMNS)


def build_daily_sales_table(ctx: JobContext) -> DataFrame:
    """First full load of ``intermediate.daily_aggregated_sales``."""
    raw = ctx.raw
    return write_daily(ctx, daily_sales_rows(raw.catalog_sales, raw.web_sales, raw.date_dim))


def build_weekly_table(ctx: JobContext, snapshots: str = "all") -> DataFrame:
    """First full load of ``analytics.weekly_sales_inventory``.

    The weekly sums are taken straight from the counted lines: they equal the
    sums of the daily rows, and skipping the daily grouping saves a shuffle.
    """
    raw = ctx.raw
    return write_weekly(ctx, weekly_rows(line_sales(ctx), raw.date_dim, raw.inventory, snapshots))


def daily_sales(daily: DataFrame) -> DataFrame:
    """Rows of the daily fact, in exact cents, as inputs to the weekly sums."""
    return daily.select("warehouse_sk", "item_sk", "sold_date_sk", F.col("daily_qty").alias("qty"),
                        double_to_cents("daily_sales_amt").alias("amt"),
                        double_to_cents("daily_net_profit").alias("profit"))


def build_both_facts(ctx: JobContext) -> None:
    """First full load of the daily fact, then of the weekly fact from it."""
    daily = build_daily_sales_table(ctx)
    write_weekly(ctx, weekly_rows(daily_sales(daily), ctx.raw.date_dim, ctx.raw.inventory))


def store_weekly_sides(ctx: JobContext, buckets: int = WEEK_BUCKETS) -> tuple[DataFrame, DataFrame]:
    """Weekly sales sums and weekly stock as bucketed tables, which any number of later runs join without a shuffle.

    The week belongs to the key, so a popular item's weeks spread over the buckets.
    """
    calendar = ctx.raw.date_dim
    return (ctx.store.store_bucketed(weekly_sales_groups(line_sales(ctx), calendar), "intermediate.weekly_sales", WEEK_KEYS, buckets),
            ctx.store.store_bucketed(weekly_stock(ctx.raw.inventory, calendar), "intermediate.weekly_stock", WEEK_KEYS, buckets))


# -- query entry points: (spark, folder of raw tables) -> DataFrame ----------

def conformed_sales_lines(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Both channels in one shape, only the lines the facts count."""
    ctx = JobContext.open(spark, raw_folder, "conformed-lines")
    return conform_lines(ctx.raw.catalog_sales, ctx.raw.web_sales)


def build_daily_sales(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Full load of the daily sales fact; returns the stored table."""
    return build_daily_sales_table(JobContext.open(spark, raw_folder, "daily-sales"))


def build_weekly_sales_inventory(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Full load of the weekly sales and inventory fact; returns the stored table."""
    return build_weekly_table(JobContext.open(spark, raw_folder, "weekly-fact"))


def weekly_sales_inventory_latest_snapshot(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Weekly fact that uses only the latest stock count of each week."""
    ctx = JobContext.open(spark, raw_folder, "weekly-latest")
    raw = ctx.raw
    return weekly_rows(line_sales(ctx), raw.date_dim, raw.inventory, snapshots="latest")


def weekly_fact_from_bucketed_tables(spark: SparkSession, raw_folder: str) -> DataFrame:
    """The weekly fact from stored sales sums and stock that lie in matching buckets."""
    ctx = JobContext.open(spark, raw_folder, "weekly-buckets")
    joined = join_sales_stock(*store_weekly_sides(ctx))
    return weekly_measures(joined, week_starts(ctx.raw.date_dim)).select(*WEEKLY_SALES_INVENTORY_COLUMNS)


# -- reference SQL (DuckDB dialect) over the raw tables as views ------------
# Each states what its query returns in plain relational terms; the tests
# compare the Spark jobs with them.

COUNTED_LINES_SQL = """
    SELECT 'catalog' AS channel, cs_warehouse_sk AS warehouse_sk, cs_item_sk AS item_sk,
           cs_sold_date_sk AS sold_date_sk, cs_quantity AS quantity,
           CAST(cs_sales_price * cs_quantity AS DECIMAL(28,2)) AS sales_amt,
           cs_net_profit AS net_profit
    FROM catalog_sales
    WHERE cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL AND cs_sold_date_sk >= 0
    UNION ALL
    SELECT 'web', ws_warehouse_sk, ws_item_sk, ws_sold_date_sk, ws_quantity,
           CAST(ws_sales_price * ws_quantity AS DECIMAL(28,2)), ws_net_profit
    FROM web_sales
    WHERE ws_quantity IS NOT NULL AND ws_sales_price IS NOT NULL AND ws_sold_date_sk >= 0
"""

CONFORMED_SALES_LINES_SQL = COUNTED_LINES_SQL

DAILY_SALES_SQL = f"""
WITH lines AS ({COUNTED_LINES_SQL}),
daily AS (
    SELECT warehouse_sk, item_sk, sold_date_sk, SUM(quantity) AS qty,
           SUM(sales_amt) AS amt, SUM(net_profit) AS profit
    FROM lines GROUP BY warehouse_sk, item_sk, sold_date_sk
)
SELECT d.warehouse_sk, d.item_sk, d.sold_date_sk, c.wk_num AS sold_wk_num, c.yr_num AS sold_yr_num,
       CAST(d.qty AS BIGINT) AS daily_qty, CAST(d.amt AS DOUBLE) AS daily_sales_amt,
       CAST(d.profit AS DOUBLE) AS daily_net_profit
FROM daily d LEFT JOIN date_dim c ON d.sold_date_sk = c.d_date_sk
"""

# Half-up rounding to six decimals in integer arithmetic: a / b for b > 0.
_RATIO_SQL = ("CAST(SIGN({a}) * ((2 * ABS({a}) * 1000000 + {b}) // (2 * {b})) AS DECIMAL(38,0))"
              " * CAST(0.000001 AS DECIMAL(38,6))")

# The weekly fact as the plain join of the weekly sales groups with every
# matching stock count (fan-out included), then grouped again.
WEEKLY_SALES_INVENTORY_SQL = f"""
WITH lines AS ({COUNTED_LINES_SQL}),
daily AS (
    SELECT warehouse_sk, item_sk, sold_date_sk, SUM(quantity) AS qty,
           SUM(sales_amt) AS amt, SUM(net_profit) AS profit
    FROM lines GROUP BY warehouse_sk, item_sk, sold_date_sk
),
wk AS (
    SELECT d.warehouse_sk, d.item_sk, c.yr_num, c.wk_num,
           SUM(d.qty) AS qty, SUM(d.amt) AS amt, SUM(d.profit) AS profit
    FROM daily d JOIN date_dim c ON d.sold_date_sk = c.d_date_sk
    GROUP BY d.warehouse_sk, d.item_sk, c.yr_num, c.wk_num
),
anchored AS (
    SELECT wk.*, s.d_date_sk AS sold_wk_sk
    FROM wk JOIN date_dim s ON s.yr_num = wk.yr_num AND s.wk_num = wk.wk_num AND s.day_of_wk_num = 0
),
inv AS (
    SELECT i.*, c.wk_num AS inv_wk_num, c.yr_num AS inv_yr_num
    FROM inventory i JOIN date_dim c ON i.inv_date_sk = c.d_date_sk
),
joined AS (
    SELECT a.warehouse_sk, a.item_sk, a.sold_wk_sk, a.wk_num, a.yr_num,
           SUM(a.qty) AS q, SUM(a.amt) AS amt, SUM(a.profit) AS profit,
           SUM(COALESCE(inv.inv_quantity_on_hand, 0)) AS oh
    FROM anchored a LEFT JOIN inv
      ON inv.inv_wk_num = a.wk_num AND inv.inv_yr_num = a.yr_num
     AND inv.inv_item_sk = a.item_sk AND inv.inv_warehouse_sk = a.warehouse_sk
    GROUP BY a.warehouse_sk, a.item_sk, a.sold_wk_sk, a.wk_num, a.yr_num
    HAVING SUM(a.qty) > 0
)
SELECT warehouse_sk, item_sk, sold_wk_sk, wk_num AS sold_wk_num, yr_num AS sold_yr_num,
       CAST(q AS BIGINT) AS sum_qty_wk, CAST(amt AS DOUBLE) AS sum_amt_wk,
       CAST(profit AS DOUBLE) AS sum_profit_wk,
       {_RATIO_SQL.format(a="q", b="7")} AS avg_qty_dy,
       CAST(oh AS BIGINT) AS inv_qty_wk,
       {_RATIO_SQL.format(a="oh", b="q")} AS wks_sply,
       q > 7 * oh AS low_stock_flg_wk
FROM joined
"""
