"""Sales lines of both channels and the daily sales fact.

The two channel tables are projected onto one shape, filtered once, and
aggregated per warehouse, item and day. Money is summed exactly, in whole
cents, and becomes a double only in the stored fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.functions.measures import amount_cents, cents, cents_to_double, sales_amount

# Column prefix of each sales channel table.
CHANNEL_PREFIX = {"catalog": "cs", "web": "ws"}

# Grain of the daily fact.
DAILY_KEYS = ["warehouse_sk", "item_sk", "sold_date_sk"]


def conform_channel(df: DataFrame, channel: str) -> DataFrame:
    """Project one channel table onto the shared sales-line shape."""
    p = CHANNEL_PREFIX[channel]
    return df.select(
        F.lit(channel).alias("channel"),
        F.col(f"{p}_warehouse_sk").alias("warehouse_sk"),
        F.col(f"{p}_item_sk").alias("item_sk"),
        F.col(f"{p}_sold_date_sk").alias("sold_date_sk"),
        F.col(f"{p}_quantity").alias("quantity"),
        F.col(f"{p}_sales_price").alias("sales_price"),
        F.col(f"{p}_net_profit").alias("net_profit"),
        F.col(f"{p}_order_number").alias("order_number"),
        F.col(f"{p}_bill_customer_sk").alias("bill_customer_sk"),
        F.col("loaded_at"),
    )


def sales_lines(catalog_sales: DataFrame, web_sales: DataFrame) -> DataFrame:
    """``UNION ALL`` of both channels in the shared shape; repeats are kept."""
    return conform_channel(catalog_sales, "catalog").unionByName(conform_channel(web_sales, "web"))


def is_counted(quantity: str = "quantity", price: str = "sales_price",
               sold_date: str = "sold_date_sk") -> Column:
    """Whether a sales line counts in the sales facts.

    Quantity, price and sold date must be present and the sold date must not
    be negative. Zero and negative quantities (returns) count.
    """
    return (F.col(quantity).isNotNull() & F.col(price).isNotNull()
            & F.col(sold_date).isNotNull() & (F.col(sold_date) >= 0))


def drop_reason() -> Column:
    """Why a sales line does not count: the first rule that it breaks."""
    return (F.when(F.col("quantity").isNull(), F.lit("null_quantity"))
             .when(F.col("sales_price").isNull(), F.lit("null_price"))
             .when(F.col("sold_date_sk").isNull() | (F.col("sold_date_sk") < 0), F.lit("bad_sold_date")))


def counted_lines(lines: DataFrame) -> DataFrame:
    """The lines the facts count, with the exact sales amount (decimal) and
    the amount and profit in whole cents (for sums)."""
    return (lines.where(is_counted())
                 .withColumn("sales_amt", sales_amount("sales_price", "quantity"))
                 .withColumn("amt_cents", amount_cents("sales_price", "quantity"))
                 .withColumn("profit_cents", cents("net_profit")))


def conformed_sales_lines(catalog_sales: DataFrame, web_sales: DataFrame) -> DataFrame:
    """Counted lines of both channels: channel, keys, quantity, amount, profit."""
    return counted_lines(sales_lines(catalog_sales, web_sales)).select(
        "channel", "warehouse_sk", "item_sk", "sold_date_sk", "quantity", "sales_amt", "net_profit")


def aggregate_daily(lines: DataFrame) -> DataFrame:
    """Exact sums per warehouse, item and day; NULL keys form their own groups.

    Money stays in whole cents (``amt``, ``profit``) so that later sums stay
    exact. Partial aggregation runs before the shuffle, so a hot item sends
    at most one row per map task and day.
    """
    return lines.groupBy(*DAILY_KEYS).agg(
        F.sum("quantity").alias("qty"),
        F.sum("amt_cents").alias("amt"),
        F.sum("profit_cents").alias("profit"),
    )


def attach_sales_week(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the week and year of the sold date; an unknown date keeps NULLs.

    The calendar has one row per day, so the join neither drops nor repeats
    rows; its size is bounded by the calendar's span, and the planner
    broadcasts it by its measured size.
    """
    cal = calendar.select(
        F.col("d_date_sk"), F.col("wk_num").alias("sold_wk_num"), F.col("yr_num").alias("sold_yr_num"))
    return daily.join(cal, daily["sold_date_sk"] == cal["d_date_sk"], "left").drop("d_date_sk")


def daily_fact(daily_with_week: DataFrame) -> DataFrame:
    """The eight stored columns of the daily fact."""
    return daily_with_week.select(
        "warehouse_sk", "item_sk", "sold_date_sk", "sold_wk_num", "sold_yr_num",
        F.col("qty").alias("daily_qty"),
        cents_to_double("amt").alias("daily_sales_amt"),
        cents_to_double("profit").alias("daily_net_profit"),
    )


def build_daily_sales(catalog_sales: DataFrame, web_sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """The daily sales fact from all counted lines of both channels."""
    lines = counted_lines(sales_lines(catalog_sales, web_sales))
    return daily_fact(attach_sales_week(aggregate_daily(lines), calendar))
