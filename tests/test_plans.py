"""Physical plans: filters reach the scans, columns are pruned, no Cartesian
product, nested-loop join or Python UDF, and stored facts prune partitions."""

from __future__ import annotations

import contextlib
import io

import pytest
from oracle import assert_same
from retailflow.plans import approx, facts, incremental, profiling, quality, reports
from retailflow.plans.context import JobContext
from retailflow.plans.facts import DAILY_TABLE, line_sales
from retailflow.operators.weekly import join_sales_stock, weekly_sales_inventory


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


LAZY_QUERIES = [
    facts.conformed_sales_lines, facts.weekly_sales_inventory_latest_snapshot,
    profiling.fact_date_coverage, profiling.latest_daily_volume, profiling.relationship_coverage,
    profiling.probe_relationship_sample, profiling.item_cadence, profiling.null_counts,
    profiling.orphan_sales_keys, reports.invalid_sales_lines, reports.duplicate_sales_deliveries,
    reports.late_arrival_profile, reports.weekly_inventory_position, reports.low_stock_items_by_week,
    reports.warehouse_weekly_stock_summary, reports.top_items_by_weekly_quantity,
    reports.chronic_low_stock_runs, reports.weekly_sales_by_channel, reports.weekly_rows_without_inventory,
    reports.stock_without_sales, reports.weekly_fact_reconciliation, reports.sales_by_income_band,
    reports.sales_by_customer_state, reports.inventory_count_gaps, reports.sales_outside_assortment,
    quality.check_customer_cdemo_exists, quality.check_calendar_contract,
    approx.approx_distinct_customers_by_week, approx.approx_weeks_of_supply_quantiles,
    incremental.late_rows_missed_by_refresh,
]


@pytest.mark.parametrize("job", LAZY_QUERIES, ids=[j.__name__ for j in LAZY_QUERIES])
def test_no_pairs_and_no_python(spark, small, job):
    text = plan_text(job(spark, small))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, bad


def test_flagship_scans_are_pushed_and_pruned(spark, small):
    ctx = JobContext.open(spark, small, "plan")
    text = plan_text(weekly_sales_inventory(line_sales(ctx), ctx.raw.date_dim, ctx.raw.inventory))
    assert "PushedFilters: [IsNotNull(cs_quantity), IsNotNull(cs_sales_price), IsNotNull(cs_sold_date_sk)" in text
    assert ("ReadSchema: struct<cs_sold_date_sk:bigint,cs_warehouse_sk:bigint,cs_item_sk:bigint,"
            "cs_quantity:bigint,cs_sales_price:decimal(7,2),cs_net_profit:decimal(7,2)>") in text
    assert "IsNotNull(inv_warehouse_sk)" in text


def test_weekly_fact_broadcasts_only_the_calendar(spark):
    calendar = spark.range(14).selectExpr("id AS d_date_sk", "id % 7 AS day_of_wk_num", "id DIV 7 + 1 AS wk_num", "2023L AS yr_num")
    sales = spark.range(1, 101).selectExpr("id % 3 AS warehouse_sk", "id % 10 AS item_sk", "id % 14 AS sold_date_sk",
                                           "id AS qty", "id AS amt", "id AS profit")
    counts = spark.range(60).selectExpr("id % 14 AS inv_date_sk", "id % 10 AS inv_item_sk", "id % 3 AS inv_warehouse_sk",
                                        "id AS inv_quantity_on_hand")
    fact = weekly_sales_inventory(sales, calendar, counts)
    assert {(r["sold_wk_num"], r["sold_wk_sk"]) for r in fact.collect()} == {(1, 0), (2, 7)}
    # The plan as it ran, after joins were chosen by the measured sizes.
    ran = plan_text(fact).split("+- == Initial Plan ==")[0]
    assert (ran.count("SortMergeJoin"), ran.count("BroadcastHashJoin")) == (1, 3), ran


def test_bucketed_weekly_sides_join_without_shuffle(spark, medium):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with sides too large to broadcast
    try:
        joined = join_sales_stock(*facts.store_weekly_sides(JobContext.open(spark, medium, "test-buckets"), buckets=8))
        text = plan_text(joined)
        assert "SortMergeJoin" in text and "Exchange" not in text
        assert "Exchange" not in plan_text(joined.groupBy("warehouse_sk", "item_sk", "sold_yr_num", "sold_wk_num").count())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert_same(facts.weekly_fact_from_bucketed_tables(spark, medium), facts.WEEKLY_SALES_INVENTORY_SQL, medium)
