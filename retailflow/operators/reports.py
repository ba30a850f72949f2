"""Reports on the sales lines, the stock counts and the weekly fact.

Each report aggregates before it joins a lookup table, so lookups see one row
per key value, and a hot item or a NULL key cannot pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.measures import amount_cents, cents_to_double, utc_date, utc_day_key, zero_if_null
from retailflow.operators.lookups import left_lookup
from retailflow.operators.sales import drop_reason, is_counted


# -- sales line hygiene -------------------------------------------------------

def invalid_sales_lines(lines: DataFrame) -> DataFrame:
    """Rows the sales facts drop, with the first rule each one breaks."""
    return (lines.where(~is_counted())
                 .select("channel", "order_number", "item_sk", "loaded_at",
                         drop_reason().alias("reason")))


def duplicate_deliveries(table: DataFrame, channel: str, order_col: str, item_col: str) -> DataFrame:
    """Groups of rows equal in every column but ``loaded_at`` (NULL equals NULL)
    with more than one row: copies and distinct load times.

    Rows of one order and item are told apart by 128 bits of hashes over the other
    columns, so whole rows are never shuffled, however many of them repeat."""
    rest = [c for c in table.columns if c not in ("loaded_at", order_col, item_col)]
    # The hashes skip NULLs, so the second one also takes where they are.
    slim = table.select(F.col(order_col).alias("order_number"), F.col(item_col).alias("item_sk"), F.xxhash64(*rest).alias("values"),
                        F.xxhash64(*[F.col(c).isNull() for c in rest], *reversed(rest)).alias("places"), "loaded_at")
    grouped = slim.groupBy("order_number", "item_sk", "values", "places").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("loaded_at").alias("loads"))
    return grouped.where(F.col("copies") > 1).select(F.lit(channel).alias("channel"), "order_number", "item_sk", "copies", "loads")


def late_arrival_profile(lines: DataFrame) -> DataFrame:
    """Per channel and UTC arrival day: rows, late rows (over a day) and the largest lag."""
    lag = utc_day_key("loaded_at") - F.col("sold_date_sk")
    return (lines.select("channel", utc_date("loaded_at").alias("arrival_date"), lag.alias("lag"))
                 .groupBy("channel", "arrival_date")
                 .agg(F.count(F.lit(1)).alias("rows"),
                      F.count_if(F.col("lag") > 1).alias("late_rows"),
                      F.max("lag").alias("max_lag_days")))


# -- stock --------------------------------------------------------------------

def weekly_inventory_position(inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Stock counts per warehouse, item and calendar week (unknown dates drop)."""
    cal = calendar.select("d_date_sk", "yr_num", "wk_num")
    dated = inventory.join(cal, inventory["inv_date_sk"] == cal["d_date_sk"], "inner")
    return dated.groupBy("inv_warehouse_sk", "inv_item_sk", "yr_num", "wk_num").agg(
        F.count(F.lit(1)).alias("count_rows"),
        F.count_distinct("inv_date_sk").alias("count_days"),
        F.sum(zero_if_null("inv_quantity_on_hand")).cast("bigint").alias("on_hand"),
        F.count_if(F.col("inv_quantity_on_hand").isNull()).alias("null_quantities"),
        F.max("inv_date_sk").alias("last_count_date_sk"))


def stock_without_sales(position: DataFrame, weekly: DataFrame) -> DataFrame:
    """Stock positions (known warehouse) with no weekly fact row for the same
    warehouse, item, year and week."""
    sold = weekly.select("warehouse_sk", "item_sk", F.col("sold_yr_num").alias("yr_num"),
                         F.col("sold_wk_num").alias("wk_num"))
    pos = position.where(F.col("inv_warehouse_sk").isNotNull()).select(
        F.col("inv_warehouse_sk").alias("warehouse_sk"), F.col("inv_item_sk").alias("item_sk"),
        "yr_num", "wk_num", "on_hand")
    return pos.join(sold, ["warehouse_sk", "item_sk", "yr_num", "wk_num"], "left_anti")


# -- the weekly fact ------------------------------------------------------------

def low_stock_items(weekly: DataFrame, warehouses: DataFrame, items: DataFrame,
                    calendar: DataFrame) -> DataFrame:
    """Flagged weekly rows with warehouse name, product name and week start date."""
    flagged = weekly.where(F.col("low_stock_flg_wk"))
    wh = warehouses.select("w_warehouse_sk", "w_warehouse_name")
    it = items.select(F.col("i_item_sk").alias("item_sk"), "i_product_name")
    cal = calendar.select(F.col("d_date_sk").alias("sold_wk_sk"), F.col("cal_dt").alias("week_start"))
    # Rows without a warehouse have no stock and are all flagged.
    named = left_lookup(flagged, wh, "warehouse_sk", "w_warehouse_sk", ["item_sk", "sold_wk_sk"])
    return (named.join(it, "item_sk", "left")
                   .join(cal, "sold_wk_sk", "left")
                   .select("warehouse_sk", "w_warehouse_name", "item_sk", "i_product_name",
                           "sold_wk_sk", "week_start", "sum_qty_wk", "inv_qty_wk", "wks_sply"))


def warehouse_week_summary(weekly: DataFrame) -> DataFrame:
    """Per warehouse and week: items sold, items low on stock, their share, totals."""
    return (weekly.groupBy("warehouse_sk", "sold_wk_sk")
                  .agg(F.count(F.lit(1)).alias("item_rows"),
                       F.count_if(F.col("low_stock_flg_wk")).alias("low_stock_rows"),
                       F.sum("sum_qty_wk").cast("bigint").alias("total_qty"),
                       F.sum("inv_qty_wk").cast("bigint").alias("total_inv"))
                  .select("warehouse_sk", "sold_wk_sk", "item_rows", "low_stock_rows",
                          (F.col("low_stock_rows") / F.col("item_rows")).cast("double").alias("low_stock_share"),
                          "total_qty", "total_inv"))


def top_items_by_week(weekly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items with the largest quantity of each week over all warehouses.

    The per-week ranking window is limited to ``k`` rows per week, which Spark
    applies before the shuffle as well as after it.
    """
    per_item = weekly.groupBy("sold_wk_sk", "item_sk").agg(
        F.sum("sum_qty_wk").cast("bigint").alias("week_qty"))
    rank = F.row_number().over(Window.partitionBy("sold_wk_sk")
                               .orderBy(F.col("week_qty").desc(), F.col("item_sk").asc()))
    return (per_item.withColumn("item_rank", rank).where(F.col("item_rank") <= k)
                    .select("sold_wk_sk", F.col("item_rank").cast("bigint").alias("item_rank"),
                            "item_sk", "week_qty"))


def longest_low_stock_runs(weekly: DataFrame) -> DataFrame:
    """Longest run of consecutive flagged weeks per warehouse and item.

    Gaps and islands: among flagged rows, week index minus row number is
    constant within a run of consecutive weeks; a missing or unflagged week
    changes it. Ties go to the earliest run.
    """
    pair = ["warehouse_sk", "item_sk"]
    flagged = weekly.where(F.col("low_stock_flg_wk")).select(*pair, "sold_wk_sk")
    seq = F.row_number().over(Window.partitionBy(*pair).orderBy("sold_wk_sk"))
    islands = flagged.withColumn("island", F.floor(F.col("sold_wk_sk") / 7) - seq)
    runs = islands.groupBy(*pair, "island").agg(
        F.count(F.lit(1)).alias("run_weeks"),
        F.min("sold_wk_sk").alias("run_start_wk_sk"),
        F.max("sold_wk_sk").alias("run_end_wk_sk"))
    best = F.row_number().over(Window.partitionBy(*pair).orderBy(
        F.col("run_weeks").desc(), F.col("run_start_wk_sk").asc()))
    return (runs.withColumn("best", best).where(F.col("best") == 1)
                .select(*pair, F.col("run_weeks").cast("bigint").alias("run_weeks"),
                        "run_start_wk_sk", "run_end_wk_sk"))


def weekly_sales_by_channel(conformed: DataFrame, calendar: DataFrame) -> DataFrame:
    """Weekly quantity, amount and lines per channel, warehouse and item."""
    cal = calendar.select("d_date_sk", F.col("yr_num").alias("sold_yr_num"),
                          F.col("wk_num").alias("sold_wk_num"))
    dated = conformed.join(cal, conformed["sold_date_sk"] == cal["d_date_sk"], "inner")
    return dated.groupBy("channel", "warehouse_sk", "item_sk", "sold_yr_num", "sold_wk_num").agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        cents_to_double(F.sum("amt_cents")).alias("sales_amt"),
        F.count(F.lit(1)).alias("lines"))


def rows_without_inventory(weekly_with_helpers: DataFrame) -> DataFrame:
    """Weekly rows that matched no stock count (zero stock by default)."""
    return (weekly_with_helpers.where(F.col("stock_rows") == 0)
                               .select("warehouse_sk", "item_sk", "sold_wk_sk", "sum_qty_wk"))


def reconcile_weekly_with_daily(weekly_with_helpers: DataFrame, daily: DataFrame) -> DataFrame:
    """Weekly rows whose quantity differs from the sum of their daily rows.

    Daily rows are summed per warehouse, item and week first, then joined to
    the weekly rows with a NULL-safe warehouse match.
    """
    d = (daily.where(F.col("sold_wk_num").isNotNull())
              .groupBy("warehouse_sk", "item_sk", "sold_yr_num", "sold_wk_num")
              .agg(F.sum("daily_qty").cast("bigint").alias("daily_qty_sum")))
    w = weekly_with_helpers
    cond = (w["warehouse_sk"].eqNullSafe(d["warehouse_sk"]) & (w["item_sk"] == d["item_sk"])
            & (w["sold_yr_num"] == d["sold_yr_num"]) & (w["sold_wk_num"] == d["sold_wk_num"]))
    joined = w.join(d, cond, "left")
    return (joined.where(~F.coalesce(w["sum_qty_wk"] == d["daily_qty_sum"], F.lit(False)))
                  .select(w["warehouse_sk"], w["item_sk"], w["sold_wk_sk"], w["sum_qty_wk"],
                          d["daily_qty_sum"], w["stock_rows"].cast("bigint").alias("inventory_rows")))


# -- sales by customer attributes ---------------------------------------------------

def _sales_measures(prefix: str = "") -> list[Column]:
    return [F.sum(f"{prefix}lines").cast("bigint").alias("lines"),
            F.sum(f"{prefix}quantity").cast("bigint").alias("quantity"),
            cents_to_double(F.sum(f"{prefix}amt")).alias("sales_amt")]


def _per_key(counted_catalog: DataFrame, key: str) -> DataFrame:
    """Counted catalog lines summed per value of one key (partial aggregation)."""
    return counted_catalog.groupBy(key).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("cs_quantity").alias("quantity"),
        F.sum(amount_cents("cs_sales_price", "cs_quantity")).alias("amt"))


def sales_by_income_band(counted_catalog: DataFrame, households: DataFrame, bands: DataFrame) -> DataFrame:
    """Catalog sales per income band of the billed household; unknown band is NULL."""
    per_household = _per_key(counted_catalog, "cs_bill_hdemo_sk")
    hh = households.select("hd_demo_sk", "hd_income_band_sk")
    ib = bands.select("ib_income_band_sk", "ib_lower_bound", "ib_upper_bound")
    joined = (per_household.join(hh, per_household["cs_bill_hdemo_sk"] == hh["hd_demo_sk"], "left")
                           .join(ib, F.col("hd_income_band_sk") == ib["ib_income_band_sk"], "left"))
    return joined.groupBy("ib_lower_bound", "ib_upper_bound").agg(*_sales_measures())


def clean_state(state: str | Column) -> Column:
    """State code without surrounding white space, upper case; blank is NULL."""
    s = F.upper(F.regexp_replace(F.col(state) if isinstance(state, str) else state,
                                 r"^\s+|\s+$", ""))
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def sales_by_customer_state(counted_catalog: DataFrame, addresses: DataFrame) -> DataFrame:
    """Catalog sales per cleaned billing state; unknown state is NULL."""
    per_address = _per_key(counted_catalog, "cs_bill_addr_sk")
    ca = addresses.select("ca_address_sk", clean_state("ca_state").alias("state"))
    joined = per_address.join(ca, per_address["cs_bill_addr_sk"] == ca["ca_address_sk"], "left")
    return joined.groupBy("state").agg(*_sales_measures())


# -- stock feed coverage ----------------------------------------------------------

def inventory_count_gaps(inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Calendar weeks with no stock count between a pair's first and last count.

    Counted weeks are reduced to one row per (warehouse, item, week); a
    window per pair pairs each counted week with the next one, and only the
    missing weeks in between are generated. Output rows are exactly the
    gaps, so nothing grows with the square of a pair's history.
    """
    cal = calendar.select("d_date_sk", "yr_num", "wk_num")
    starts = calendar.where(F.col("day_of_wk_num") == 0).select("yr_num", "wk_num",
                                                                F.col("d_date_sk").alias("wk_sk"))
    counted = (inventory.where(F.col("inv_warehouse_sk").isNotNull())
                        .join(cal, inventory["inv_date_sk"] == cal["d_date_sk"], "inner")
                        .join(starts, ["yr_num", "wk_num"], "inner")
                        .select(F.col("inv_warehouse_sk").alias("warehouse_sk"),
                                F.col("inv_item_sk").alias("item_sk"), "wk_sk")
                        .distinct())
    order = Window.partitionBy("warehouse_sk", "item_sk").orderBy("wk_sk")
    paired = counted.withColumn("next_wk_sk", F.lead("wk_sk").over(order))
    gaps = paired.where(F.col("next_wk_sk") - F.col("wk_sk") > 7)
    return gaps.select("warehouse_sk", "item_sk",
                       F.explode(F.sequence(F.col("wk_sk") + 7, F.col("next_wk_sk") - 7, F.lit(7).cast("bigint")))
                        .alias("missing_wk_sk"),
                       F.col("wk_sk").alias("prev_count_wk_sk"), F.col("next_wk_sk").alias("next_count_wk_sk"))


def sales_outside_assortment(lines: DataFrame, inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Counted lines whose warehouse never counts their item, per channel,
    warehouse and calendar week.

    Lines are first summed per (channel, warehouse, item, day), so a hot item
    reaches the anti join as one row per warehouse and day, not per line.
    """
    daily = (lines.where(F.col("warehouse_sk").isNotNull())
                  .groupBy("channel", "warehouse_sk", "item_sk", "sold_date_sk")
                  .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity")))
    carried = (inventory.where(F.col("inv_warehouse_sk").isNotNull())
                        .select(F.col("inv_warehouse_sk").alias("warehouse_sk"),
                                F.col("inv_item_sk").alias("item_sk")).distinct())
    outside = daily.join(carried, ["warehouse_sk", "item_sk"], "left_anti")
    cal = calendar.select("d_date_sk", F.col("yr_num").alias("sold_yr_num"), F.col("wk_num").alias("sold_wk_num"))
    dated = outside.join(cal, outside["sold_date_sk"] == cal["d_date_sk"], "inner")
    return dated.groupBy("channel", "warehouse_sk", "sold_yr_num", "sold_wk_num").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum("quantity").cast("bigint").alias("quantity"))
