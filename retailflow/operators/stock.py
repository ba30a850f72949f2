"""Stock between counts, and stock that one warehouse could send to another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.measures import zero_if_null
from retailflow.operators.weekly import WEEK_KEYS, week_starts, weekly_sales_groups, weekly_stock

PAIR = ["warehouse_sk", "item_sk"]
# The weekly fact spreads a week's sales over so many days before it compares them with the stock.
DAYS_A_WEEK = 7


def stock_movements(inventory: DataFrame, lines: DataFrame) -> DataFrame:
    """What each stock count gained or lost against the count before it, sales taken into account.

    ``lines`` has ``warehouse_sk, item_sk, sold_date_sk, quantity``. A count holds its day's sales already. Counts and
    sales days of a pair lie on one line in day order, where the quantity sold so far is a running sum; a
    pair has at most one row of each kind a day. Sales before a pair's first count, or after its last, belong to no row.
    """
    counts = (inventory.where("inv_warehouse_sk IS NOT NULL AND inv_quantity_on_hand IS NOT NULL")
              .groupBy(F.col("inv_warehouse_sk").alias("warehouse_sk"), F.col("inv_item_sk").alias("item_sk"),
                       F.col("inv_date_sk").alias("day")).agg(F.max("inv_quantity_on_hand").alias("on_hand")))
    sold = (lines.where("warehouse_sk IS NOT NULL").groupBy(*PAIR, F.col("sold_date_sk").alias("day"))
            .agg(F.sum("quantity").alias("quantity")))
    in_order = Window.partitionBy(*PAIR).orderBy("day")
    counted = (counts.unionByName(sold, allowMissingColumns=True)
               .withColumn("so_far", F.coalesce(F.sum("quantity").over(in_order), F.lit(0)))  # the day's own sales included
               .where("on_hand IS NOT NULL"))
    since = counted.select(
        *PAIR, F.col("day").alias("count_date_sk"), F.lag("day").over(in_order).alias("previous_date_sk"),
        "on_hand", F.lag("on_hand").over(in_order).alias("previous_on_hand"),
        (F.col("so_far") - F.lag("so_far").over(in_order)).alias("sold_qty"))
    return (since.where("previous_date_sk IS NOT NULL")
            .withColumn("net_received", F.col("on_hand") - F.col("previous_on_hand") + F.col("sold_qty")))


def stock_positions(lines: DataFrame, calendar: DataFrame, inventory: DataFrame) -> DataFrame:
    """``spare`` per week, item and warehouse: stock beyond the least that isn't low, negative where it is short.

    ``lines`` as for the weekly fact; the stock is the week's latest count.
    """
    sales = weekly_sales_groups(lines.where("warehouse_sk IS NOT NULL"), calendar).select(*WEEK_KEYS, "qty")
    both = sales.join(weekly_stock(inventory, calendar, "latest"), WEEK_KEYS, "full")
    need = F.greatest(F.ceil(F.coalesce("qty", F.lit(0)) / DAYS_A_WEEK), F.lit(0))
    return (both.join(week_starts(calendar), ["sold_yr_num", "sold_wk_num"])
            .select("sold_wk_sk", "item_sk", "warehouse_sk", (zero_if_null("on_hand") - need).alias("spare")))


def transfers(positions: DataFrame) -> DataFrame:
    """Transfers per week and item that cover what is short from what is spare, as far as it goes.

    Spare units and short units are each numbered through, by warehouse. Where a warehouse's
    numbers end on either side, a transfer ends; the unit's number tells who sends and who receives it.
    No warehouse is paired with all others, and there are fewer transfers than warehouses that take part.
    """
    group = Window.partitionBy("sold_wk_sk", "item_sk")
    sends = F.col("spare") > 0
    through = lambda side: F.sum(F.when(side, F.abs("spare"))).over(group.orderBy("warehouse_sk"))
    ends = positions.where("spare != 0").select(
        "sold_wk_sk", "item_sk", "warehouse_sk", "spare", F.when(sends, through(sends)).otherwise(through(~sends)).alias("upto"))
    backwards = group.orderBy(F.desc("upto"))
    nearest = lambda side: F.last(F.when(side, F.col("warehouse_sk")), ignorenulls=True).over(backwards)
    return (ends.select("sold_wk_sk", "item_sk", nearest(sends).alias("from_warehouse_sk"),
                        nearest(~sends).alias("to_warehouse_sk"),
                        (F.col("upto") - F.lead("upto", 1, 0).over(backwards)).cast("bigint").alias("quantity"))
            .where("quantity > 0 AND from_warehouse_sk IS NOT NULL AND to_warehouse_sk IS NOT NULL"))
