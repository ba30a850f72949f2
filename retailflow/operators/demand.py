"""Weekly demand forecasts per warehouse and item, by exponential smoothing.

A pair's level is a mean of its past weeks in which older weeks count less. A pair with
little history is pulled towards the level of its item over all warehouses. Every sum
for a target week only takes weeks before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIR = ["warehouse_sk", "item_sk"]
WEEK_DAYS = 7
#: What a week counts, compared with the week after it.
KEEP = 0.9
#: How many full weeks of history the item's level is worth.
PULL = 2.0


def forecast_demand(weekly: DataFrame, targets: Sequence[int], keep: float = KEEP, pull: float = PULL) -> DataFrame:
    """(warehouse_sk, item_sk, week_start_sk, actual_qty, forecast_qty) for each target week
    and each pair that has a row in an earlier week.

    ``weekly`` has one row per pair and week with sales: the pair, ``week_start_sk`` and ``qty``. Weeks are named by
    the key of their first day. A week without a row is a week without demand.
    """
    age = lambda target, week: ((F.lit(target) - week) / WEEK_DAYS).cast("double")
    before = F.col("week_start_sk")

    def of_target(target: int) -> Column:
        earlier = before < target
        return F.struct(
            F.lit(target).cast("bigint").alias("week_start_sk"),
            F.sum(F.when(before == target, F.col("qty"))).alias("actual_qty"),
            F.sum(F.when(earlier, F.col("qty") * F.pow(F.lit(keep), age(target, before) - 1))).alias("weighted"),
            # The weights of all weeks since the first one, with or without sales.
            ((1 - F.pow(F.lit(keep), age(target, F.min(F.when(earlier, before))))) / (1 - keep)).alias("weight"))

    pairs = (weekly.groupBy(*PAIR).agg(F.array(*map(of_target, targets)).alias("weeks"))
             .select(*PAIR, F.inline("weeks")).where("weight is not null"))
    items = pairs.groupBy("item_sk", "week_start_sk").agg((F.sum("weighted") / F.sum("weight")).alias("item_level"))
    level = (F.col("weighted") + pull * F.col("item_level")) / (F.col("weight") + pull)
    return pairs.join(items, ["item_sk", "week_start_sk"]).select(
        *PAIR, "week_start_sk", F.when(F.col("week_start_sk") < max(targets), F.coalesce("actual_qty", F.lit(0))).alias("actual_qty"),
        level.alias("forecast_qty"))
