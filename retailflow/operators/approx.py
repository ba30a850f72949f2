"""Approximate aggregates: sketches that merge across partitions, so each
map task sends one small sketch per group instead of its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation for distinct counts (1%, so the
# error stays well inside 5%).
DISTINCT_RSD = 0.01
# Percentile sketch accuracy: rank error at most 1/accuracy of the rows.
PERCENTILE_ACCURACY = 10_000
# Registers of a stored distinct-count summary (2 to this power, about 0.8% standard error),
# and the parts that ranges of weeks are dealt into.
SKETCH_LOG2_SIZE, RANGE_PARTS = 14, 16


def distinct_customers_by_week(sales: DataFrame, customer_col: str, channel: str,
                               calendar: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL billed customers per calendar week."""
    cal = calendar.select("d_date_sk", F.col("yr_num").alias("sold_yr_num"),
                          F.col("wk_num").alias("sold_wk_num"))
    dated = sales.join(cal, sales["sold_date_sk"] == cal["d_date_sk"], "inner")
    return (dated.groupBy("sold_yr_num", "sold_wk_num")
                 .agg(F.approx_count_distinct(customer_col, DISTINCT_RSD).cast("double").alias("approx_customers"))
                 .select(F.lit(channel).alias("channel"), "sold_yr_num", "sold_wk_num", "approx_customers"))


def weeks_of_supply_quantiles(weekly: DataFrame) -> DataFrame:
    """Median and 90th percentile of weeks of supply per warehouse."""
    q = F.percentile_approx(F.col("wks_sply").cast("double"), [0.5, 0.9], PERCENTILE_ACCURACY)
    return (weekly.groupBy("warehouse_sk").agg(q.alias("q"))
                  .select("warehouse_sk", F.col("q")[0].alias("p50_wks_sply"),
                          F.col("q")[1].alias("p90_wks_sply")))


def heavy_items(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Items with at least ``share`` of all lines, with their line counts.

    Lines are counted per item with partial aggregation (a hot item costs
    one row per map task); the total is one global count. The counts are
    exact, which is within any error bound.
    """
    total = lines.count()
    per_item = lines.groupBy("item_sk").agg(F.count(F.lit(1)).cast("double").alias("approx_lines"))
    return (per_item.where(F.col("approx_lines") >= F.lit(share * total))
                    .select("item_sk", "approx_lines",
                            (F.col("approx_lines") / F.lit(float(total))).alias("share")))


def weekly_customer_sketches(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """One mergeable summary of the ``customer`` values per week with sales, named by the week's first day key."""
    week = Window.partitionBy("yr_num", "wk_num")
    days = calendar.select(F.col("d_date_sk").alias("sold_date_sk"), F.min("d_date_sk").over(week).cast("bigint").alias("wk_sk"))
    return (sales.where(F.col("customer").isNotNull()).join(days, "sold_date_sk")
            .groupBy("wk_sk").agg(F.hll_sketch_agg("customer", F.lit(SKETCH_LOG2_SIZE)).alias("customers")))


def customers_by_week_range(sketches: DataFrame) -> DataFrame:
    """Estimated distinct customers from each week through each later one.

    ``sketches`` are stored weekly summaries. First weeks are dealt into a fixed number
    of parts; a part gets every summary once and adds them up week by week.
    """
    weeks = [row.wk_sk for row in sketches.select("wk_sk").collect()]  # bounded by the calendar
    if not weeks:
        return sketches.select(F.col("wk_sk").alias("first_wk_sk"), F.col("wk_sk").alias("last_wk_sk"),
                               F.lit(0.0).alias("approx_customers"))
    parts = sketches.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(RANGE_PARTS - 1)))).repartition("part")
    first = F.filter(F.lit(weeks).cast("array<bigint>"), lambda week: (week <= F.col("wk_sk")) & (F.pmod(F.floor(week / 7), F.lit(RANGE_PARTS)) == F.col("part")))
    so_far = Window.partitionBy("part", "first_wk_sk").orderBy("wk_sk").rowsBetween(Window.unboundedPreceding, 0)
    return (parts.withColumn("first_wk_sk", F.explode(first))
            .select("first_wk_sk", F.col("wk_sk").alias("last_wk_sk"),
                    F.hll_sketch_estimate(F.hll_union_agg("customers").over(so_far)).cast("double").alias("approx_customers")))
