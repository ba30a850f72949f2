"""Data-quality jobs: the four assertions on the built tables and the
calendar contract that the weekly fact relies on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from retailflow.operators import quality as q
from retailflow.plans import customers as cust_jobs
from retailflow.plans.context import JobContext
from retailflow.plans.facts import WEEKLY_SALES_INVENTORY_SQL, WEEKLY_TABLE, build_both_facts, build_weekly_table
from retailflow.sources.raw import RawTables

WEEKLY_KEY = ["warehouse_sk", "item_sk", "sold_wk_sk"]


def customer_dim_key_not_null(dim: DataFrame) -> DataFrame:
    return q.check_not_null(dim, "c_customer_sk", "customer_dim_key_not_null")


def weekly_key_unique(weekly: DataFrame) -> DataFrame:
    return q.check_unique(weekly, WEEKLY_KEY, "weekly_key_unique")


def weekly_item_in_item(weekly: DataFrame, items: DataFrame) -> DataFrame:
    return q.check_relationship(weekly, "item_sk", items, "i_item_sk", "weekly_item_in_item")


def customer_cdemo_in_demographics(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    return q.check_relationship(customers, "c_current_cdemo_sk", demographics, "cd_demo_sk",
                                "customer_cdemo_in_demographics", null_passes=True)


def run_quality_checks(ctx: JobContext) -> DataFrame:
    """Build both facts and the customer dimension, then check them."""
    build_both_facts(ctx)
    cust_jobs.replay_extracts(ctx, "literal", rebuild_dimension=True)
    return stored_table_checks(ctx)


def stored_table_checks(ctx: JobContext) -> DataFrame:
    """The four assertions on the tables as they are stored."""
    raw, store = ctx.raw, ctx.store
    checks = [
        customer_dim_key_not_null(store.read(cust_jobs.DIMENSION_TABLE)),
        weekly_key_unique(store.read(WEEKLY_TABLE)),
        weekly_item_in_item(store.read(WEEKLY_TABLE), raw.item),
        customer_cdemo_in_demographics(raw.current_customers(), raw.customer_demographics),
    ]
    return reduce(DataFrame.unionByName, checks)


# -- query entry points ---------------------------------------------------------

def check_customer_dim_key_not_null(spark: SparkSession, raw_folder: str) -> DataFrame:
    """The customer dimension has no NULL customer key."""
    ctx = JobContext.open(spark, raw_folder, "check-dim-key")
    cust_jobs.replay_extracts(ctx, "literal", rebuild_dimension=True)
    return customer_dim_key_not_null(ctx.store.read(cust_jobs.DIMENSION_TABLE))


def check_weekly_fact_unique(spark: SparkSession, raw_folder: str) -> DataFrame:
    """The weekly fact is unique on warehouse, item and week key."""
    ctx = JobContext.open(spark, raw_folder, "check-weekly-unique")
    return weekly_key_unique(build_weekly_table(ctx))


def check_weekly_item_exists(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Every item of the weekly fact exists in the item table."""
    ctx = JobContext.open(spark, raw_folder, "check-weekly-item")
    return weekly_item_in_item(build_weekly_table(ctx), ctx.raw.item)


def check_customer_cdemo_exists(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Every non-NULL demographics id of a current customer exists."""
    raw = RawTables(spark, raw_folder)
    return customer_cdemo_in_demographics(raw.current_customers(), raw.customer_demographics)


def data_quality_checks(spark: SparkSession, raw_folder: str) -> DataFrame:
    """The four assertions, after the facts and the dimension are built."""
    return run_quality_checks(JobContext.open(spark, raw_folder, "quality-checks"))


def check_calendar_contract(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Every calendar week is one run of days starting on its only Sunday."""
    return q.check_calendar_weeks(RawTables(spark, raw_folder).date_dim)


# -- reference SQL (DuckDB dialect) ----------------------------------------------

CHECK_CUSTOMER_CDEMO_EXISTS_SQL = """
SELECT 'customer_cdemo_in_demographics' AS check_name, COUNT(*) AS violations, COUNT(*) = 0 AS passed
FROM customer_extract c
WHERE c.extract_date = (SELECT MAX(extract_date) FROM customer_extract)
  AND c.c_current_cdemo_sk IS NOT NULL
  AND c.c_current_cdemo_sk NOT IN (SELECT cd_demo_sk FROM customer_demographics WHERE cd_demo_sk IS NOT NULL)
"""

CHECK_CALENDAR_CONTRACT_SQL = """
WITH w AS (
    SELECT yr_num, wk_num, COUNT(*) AS days, COUNT(DISTINCT cal_dt) AS dates,
           MAX(cal_dt) - MIN(cal_dt) AS span,
           COUNT(*) FILTER (WHERE day_of_wk_num = 0) AS sundays,
           ARG_MIN(day_of_wk_num, cal_dt) AS first_day
    FROM date_dim GROUP BY 1, 2
)
SELECT 'calendar_weeks' AS check_name,
       COUNT(*) FILTER (WHERE NOT (days = dates AND span + 1 = days AND sundays = 1 AND first_day = 0))
           AS violations,
       COUNT(*) FILTER (WHERE NOT (days = dates AND span + 1 = days AND sundays = 1 AND first_day = 0)) = 0
           AS passed
FROM w
"""

CHECK_WEEKLY_FACT_UNIQUE_SQL = f"""
WITH w AS ({WEEKLY_SALES_INVENTORY_SQL}),
d AS (SELECT 1 FROM w GROUP BY warehouse_sk, item_sk, sold_wk_sk HAVING COUNT(*) > 1)
SELECT 'weekly_key_unique' AS check_name, COUNT(*) AS violations, COUNT(*) = 0 AS passed FROM d
"""

CHECK_WEEKLY_ITEM_EXISTS_SQL = f"""
WITH w AS ({WEEKLY_SALES_INVENTORY_SQL}),
v AS (SELECT 1 FROM w WHERE item_sk IS NULL
      OR item_sk NOT IN (SELECT i_item_sk FROM item WHERE i_item_sk IS NOT NULL))
SELECT 'weekly_item_in_item' AS check_name, COUNT(*) AS violations, COUNT(*) = 0 AS passed FROM v
"""
