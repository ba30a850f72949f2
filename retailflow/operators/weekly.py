"""The weekly sales and inventory fact: weeks of supply and a low-stock flag.

Plan, per (warehouse, item, year, week):

1. sales sums, from daily rows or directly from sales lines (sums are
   associative, so both give the same result and the lines save one shuffle);
2. stock per week from the inventory counts, pre-aggregated to the same key,
   so the join is one-to-one and a hot item cannot fan out inside a task;
3. a left join of 1 and 2 on the four keys (both sides are already hash
   partitioned on them, so the join adds no exchange);
4. the Sunday key of the week from the calendar;
5. the measures, after dropping weeks whose quantity is not positive.

With ``k`` stock counts in a week the sales sums are multiplied by ``k``
(``snapshots="all"``), as a plain join of the two facts would do; with
``snapshots="latest"`` only the latest count is used and sums stay as sold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.measures import (
    avg_daily_quantity,
    cents_to_double,
    low_stock_flag,
    weeks_of_supply,
    zero_if_null,
)
from retailflow.schemas import WEEKLY_SALES_INVENTORY_COLUMNS

WEEK_KEYS = ["warehouse_sk", "item_sk", "sold_yr_num", "sold_wk_num"]
# Weeks that tables kept by week store together.
WEEKS_TOGETHER = 4


def week_block(year: str, week: str) -> Column:
    """Storage partition of a calendar week, which it never shares out: a few weeks of one year."""
    return F.floor((F.col(year) * 100 + F.col(week)) / WEEKS_TOGETHER).cast("bigint")


def weekly_sales_groups(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales sums per warehouse, item and calendar week.

    ``sales`` has ``warehouse_sk, item_sk, sold_date_sk, qty, amt, profit``
    with money in whole cents, at the grain of a day or finer. Rows whose
    date is not in the calendar drop out. ``first_sold_date_sk`` is the
    group's earliest sale, which incremental refreshes compare with their mark.
    """
    cal = calendar.select("d_date_sk", F.col("wk_num").alias("sold_wk_num"),
                          F.col("yr_num").alias("sold_yr_num"))
    dated = sales.join(cal, sales["sold_date_sk"] == cal["d_date_sk"], "inner")
    return dated.groupBy(*WEEK_KEYS).agg(
        F.min("sold_date_sk").alias("first_sold_date_sk"),
        F.sum("qty").alias("qty"),
        F.sum("amt").alias("amt"),
        F.sum("profit").alias("profit"),
    )


def weekly_stock(inventory: DataFrame, calendar: DataFrame, snapshots: str = "all") -> DataFrame:
    """Stock counts per warehouse, item and calendar week.

    ``stock_rows`` is the number of counts in the week (repeats included) and
    ``on_hand`` their total with NULL as 0 (``snapshots="all"``), or the
    largest quantity on the latest count date (``snapshots="latest"``).
    Counts without a warehouse or with an unknown date can match no sales
    week and are left out here.
    """
    cal = calendar.select("d_date_sk", F.col("wk_num").alias("sold_wk_num"),
                          F.col("yr_num").alias("sold_yr_num"))
    counts = (inventory.where(F.col("inv_warehouse_sk").isNotNull() & F.col("inv_item_sk").isNotNull())
                       .join(cal, F.col("inv_date_sk") == cal["d_date_sk"], "inner")
                       .select(F.col("inv_warehouse_sk").alias("warehouse_sk"),
                               F.col("inv_item_sk").alias("item_sk"),
                               "sold_yr_num", "sold_wk_num", "inv_date_sk",
                               F.col("inv_quantity_on_hand").alias("on_hand")))
    if snapshots == "all":
        return counts.groupBy(*WEEK_KEYS).agg(
            F.count(F.lit(1)).alias("stock_rows"),
            F.sum(zero_if_null("on_hand")).alias("on_hand"),
        )
    if snapshots == "latest":
        latest = F.max(F.struct(F.col("inv_date_sk"), zero_if_null("on_hand").alias("q")))
        return (counts.groupBy(*WEEK_KEYS)
                      .agg(F.count(F.lit(1)).alias("stock_rows"), latest.alias("latest"))
                      .select(*WEEK_KEYS, "stock_rows", F.col("latest.q").alias("on_hand")))
    raise ValueError(f"snapshots must be 'all' or 'latest', got {snapshots!r}")


def week_starts(calendar: DataFrame) -> DataFrame:
    """The Sunday key of every calendar week (day 0 starts the week)."""
    return calendar.where(F.col("day_of_wk_num") == 0).select(
        F.col("yr_num").alias("sold_yr_num"), F.col("wk_num").alias("sold_wk_num"),
        F.col("d_date_sk").alias("sold_wk_sk"))


def join_sales_stock(groups: DataFrame, stock: DataFrame) -> DataFrame:
    """Left join of weekly sales to weekly stock on warehouse, item and week.

    A NULL warehouse matches nothing and keeps zero stock. The stock grows with the
    inventory, so it is merged where it lies and never broadcast through the driver.
    """
    return groups.join(stock.hint("merge"), WEEK_KEYS, "left")


def weekly_measures(joined: DataFrame, week_start: DataFrame, snapshots: str = "all",
                    helper: str = "first_sold_date_sk") -> DataFrame:
    """Anchor each week to its Sunday, apply the stock multiplicity, and
    compute the twelve stored columns; weeks with no positive quantity go.
    The column ``helper`` is carried along."""
    mult = (F.greatest(F.coalesce(F.col("stock_rows"), F.lit(0)), F.lit(1))
            if snapshots == "all" else F.lit(1))
    # Two ints make a compact broadcast; two bigints take a page of tens of MB for a few weeks.
    year, week = (F.col(c).cast("int") for c in ("sold_yr_num", "sold_wk_num"))
    starts = week_start.select(year.alias("start_yr"), week.alias("start_wk"), "sold_wk_sk")
    anchored = joined.join(starts, (year == F.col("start_yr")) & (week == F.col("start_wk")), "inner")
    measured = anchored.select(
        "warehouse_sk", "item_sk", "sold_wk_sk", "sold_wk_num", "sold_yr_num",
        helper,
        (F.col("qty") * mult).alias("sum_qty_wk"),
        (F.col("amt") * mult).alias("amt_exact"),
        (F.col("profit") * mult).alias("profit_exact"),
        zero_if_null("on_hand").cast("bigint").alias("inv_qty_wk"),
        F.coalesce(F.col("stock_rows"), F.lit(0)).alias("stock_rows"),
    ).where(F.col("sum_qty_wk") > 0)
    return measured.select(
        "warehouse_sk", "item_sk", "sold_wk_sk", "sold_wk_num", "sold_yr_num", "sum_qty_wk",
        cents_to_double("amt_exact").alias("sum_amt_wk"),
        cents_to_double("profit_exact").alias("sum_profit_wk"),
        avg_daily_quantity("sum_qty_wk").alias("avg_qty_dy"),
        "inv_qty_wk",
        weeks_of_supply("inv_qty_wk", "sum_qty_wk").alias("wks_sply"),
        low_stock_flag("sum_qty_wk", "inv_qty_wk").alias("low_stock_flg_wk"),
        helper, "stock_rows",
    )


def weekly_sales_inventory(sales: DataFrame, calendar: DataFrame, inventory: DataFrame,
                           snapshots: str = "all", keep_helpers: bool = False) -> DataFrame:
    """The weekly fact from sales rows (daily rows or lines), inventory and calendar.

    With ``keep_helpers`` the result also has ``first_sold_date_sk`` and
    ``stock_rows`` (the number of stock counts matched).
    """
    groups = weekly_sales_groups(sales, calendar)
    stock = weekly_stock(inventory, calendar, snapshots)
    out = weekly_measures(join_sales_stock(groups, stock), week_starts(calendar), snapshots)
    if keep_helpers:
        return out
    return out.select(*WEEKLY_SALES_INVENTORY_COLUMNS)


def running_quantities(sold: DataFrame) -> DataFrame:
    """The quantity of each warehouse, item and week that had landed by each time at which lines landed.

    ``sold`` has the week keys, ``loaded_at`` and ``qty``, with any number of rows per time.
    """
    by_time = sold.groupBy(*WEEK_KEYS, "loaded_at").agg(F.sum("qty").alias("qty"))
    so_far = Window.partitionBy(*WEEK_KEYS).orderBy("loaded_at")
    return by_time.select(*WEEK_KEYS, "loaded_at", F.sum("qty").over(so_far).alias("running_qty"))


def first_shortages(running: DataFrame, stock: DataFrame) -> DataFrame:
    """The first time at which a week's running quantity means low stock, for each group that gets there."""
    joined = join_sales_stock(running, stock).withColumn("inv_qty_wk", zero_if_null("on_hand").cast("bigint"))
    return (joined.where(low_stock_flag("running_qty", "inv_qty_wk")).groupBy(*WEEK_KEYS, "inv_qty_wk")
            .agg(F.min("loaded_at").alias("alerted_at"), F.min_by("running_qty", "loaded_at").alias("qty_at_alert")))


def weekly_changes(increments: DataFrame, calendar: DataFrame, stock: DataFrame) -> DataFrame:
    """What each arrival day inserts into, updates in or deletes from the weekly fact.

    ``increments`` has the week keys, ``arrival_date`` and what that day's lines add to ``qty``, ``amt`` and ``profit``
    (in cents); returns subtract. Late lines change the fact from their arrival on. Running sums give the fact's row
    after each day on which its group got lines, and each row is compared with the one before.
    """
    by_day = increments.groupBy(*WEEK_KEYS, "arrival_date").agg(*(F.sum(c).alias(c) for c in ("qty", "amt", "profit")))
    so_far = Window.partitionBy(*WEEK_KEYS).orderBy("arrival_date")
    sums = by_day.select(*WEEK_KEYS, "arrival_date", *(F.sum(c).over(so_far).alias(c) for c in ("qty", "amt", "profit")))
    rows = weekly_measures(join_sales_stock(sums, stock), week_starts(calendar), helper="arrival_date")
    fact = F.struct(*WEEKLY_SALES_INVENTORY_COLUMNS)
    states = rows.select(*WEEK_KEYS, "arrival_date", fact.alias("now")).unionByName(
        sums.where("qty <= 0").select(*WEEK_KEYS, "arrival_date"), allowMissingColumns=True)
    compared = states.withColumn("before", F.lag("now").over(so_far)).where(~F.col("now").eqNullSafe(F.col("before")))
    change = F.when(F.col("before").isNull(), "insert").when(F.col("now").isNull(), "delete").otherwise("update")
    key = ["warehouse_sk", "item_sk", "sold_wk_sk"]
    return compared.select(
        "arrival_date", *(F.coalesce(F.col("now")[c], F.col("before")[c]).alias(c) for c in key), change.alias("change"),
        *(F.col("now")[c].alias(c) for c in WEEKLY_SALES_INVENTORY_COLUMNS if c not in key))
