"""Report jobs against their reference SQL."""

from __future__ import annotations

import pytest
from oracle import assert_same

from retailflow.plans import reports as R

CASES = [
    (R.invalid_sales_lines, R.INVALID_SALES_LINES_SQL),
    (R.duplicate_sales_deliveries, R.DUPLICATE_SALES_DELIVERIES_SQL),
    (R.late_arrival_profile, R.LATE_ARRIVAL_PROFILE_SQL),
    (R.weekly_inventory_position, R.WEEKLY_INVENTORY_POSITION_SQL),
    (R.low_stock_items_by_week, R.LOW_STOCK_ITEMS_BY_WEEK_SQL),
    (R.warehouse_weekly_stock_summary, R.WAREHOUSE_WEEKLY_STOCK_SUMMARY_SQL),
    (R.top_items_by_weekly_quantity, R.TOP_ITEMS_BY_WEEKLY_QUANTITY_SQL),
    (R.chronic_low_stock_runs, R.CHRONIC_LOW_STOCK_RUNS_SQL),
    (R.weekly_sales_by_channel, R.WEEKLY_SALES_BY_CHANNEL_SQL),
    (R.weekly_rows_without_inventory, R.WEEKLY_ROWS_WITHOUT_INVENTORY_SQL),
    (R.stock_without_sales, R.STOCK_WITHOUT_SALES_SQL),
    (R.weekly_fact_reconciliation, R.WEEKLY_FACT_RECONCILIATION_SQL),
    (R.sales_by_income_band, R.SALES_BY_INCOME_BAND_SQL),
    (R.sales_by_customer_state, R.SALES_BY_CUSTOMER_STATE_SQL),
    (R.inventory_count_gaps, R.INVENTORY_COUNT_GAPS_SQL),
    (R.sales_outside_assortment, R.SALES_OUTSIDE_ASSORTMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, medium, job, sql):
    assert_same(job(spark, medium), sql, medium)


def test_repeated_deliveries_are_found_without_joining_whole_rows(spark, small, capsys):
    R.duplicate_sales_deliveries(spark, small).explain()
    assert "Join" not in capsys.readouterr().out
