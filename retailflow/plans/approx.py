"""Approximate reports: distinct buyers per week, weeks-of-supply quantiles
and the items that carry the most sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators import approx
from retailflow.operators.sales import conformed_sales_lines
from retailflow.operators.weekly import weekly_sales_inventory
from retailflow.plans.context import JobContext
from retailflow.plans.facts import line_sales
from retailflow.sources.raw import RawTables

CUSTOMER_SKETCHES = "analytics.weekly_customer_sketches"


def _billed_customers(raw: RawTables) -> tuple[DataFrame, DataFrame]:
    """Sold day and billed customer of every catalog and every web line."""
    return (raw.catalog_sales.select(F.col("cs_sold_date_sk").alias("sold_date_sk"), F.col("cs_bill_customer_sk").alias("customer")),
            raw.web_sales.select(F.col("ws_sold_date_sk").alias("sold_date_sk"), F.col("ws_bill_customer_sk").alias("customer")))


def approx_distinct_customers_by_week(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Estimated distinct billed customers per channel and week."""
    raw = RawTables(spark, raw_folder)
    cat, web = _billed_customers(raw)
    return (approx.distinct_customers_by_week(cat, "customer", "catalog", raw.date_dim)
                  .unionByName(approx.distinct_customers_by_week(web, "customer", "web", raw.date_dim)))


def approx_weeks_of_supply_quantiles(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Median and 90th percentile of weeks of supply per warehouse."""
    ctx = JobContext.open(spark, raw_folder, "supply-quantiles")
    weekly = weekly_sales_inventory(line_sales(ctx), ctx.raw.date_dim, ctx.raw.inventory)
    return approx.weeks_of_supply_quantiles(weekly)


def approx_heavy_item_sales(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Items with at least one percent of all counted sales lines."""
    raw = RawTables(spark, raw_folder)
    return approx.heavy_items(conformed_sales_lines(raw.catalog_sales, raw.web_sales), 0.01)


def approx_customers_by_week_range(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Estimated distinct customers of any run of weeks, from one stored summary per week."""
    ctx = JobContext.open(spark, raw_folder, "customers-by-range")
    cat, web = _billed_customers(ctx.raw)
    sketches = approx.weekly_customer_sketches(cat.unionByName(web), ctx.raw.date_dim)
    return approx.customers_by_week_range(ctx.store.replace_table_as(sketches, CUSTOMER_SKETCHES))
