"""Worked cases of the sales facts on a small made-up history.

Day ``dN`` is key ``D + N``; ``d0`` is Sunday 1995-01-01 and starts week 1,
``d7`` starts week 2.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from rawdata import CALENDAR_DDL, INVENTORY_DDL, SALES_DDL, calendar_rows, sales_rows, write_raw

from retailflow.operators import quality
from retailflow.operators.weekly import weekly_sales_inventory
from retailflow.plans import incremental as I
from retailflow.plans.context import JobContext
from retailflow.operators.sales import build_daily_sales
from retailflow.plans.facts import DAILY_TABLE, WEEKLY_TABLE, line_sales

D = 2449719
LOADED = dt.datetime(1995, 1, 10, 8)
LATE = dt.datetime(1995, 1, 11, 8)

# (channel, warehouse, item, day, quantity, price, profit); the comments say
# what each made-up line shows.
LINES = [
    ("catalog", 1, 1, D + 1, 10, "2.00", "5.00"),    # first sale is not on Sunday
    ("web", 1, 1, D + 1, 10, "2.00", "5.00"),        # an identical row is kept
    ("catalog", 1, 1, D + 3, 1, "4.00", None),       # NULL profit is kept
    ("catalog", 1, 1, D + 3, None, "4.00", "9.00"),  # dropped: no quantity
    ("web", 1, 1, D + 3, 3, None, "9.00"),           # dropped: no price
    ("web", 1, 1, None, 3, "1.00", "9.00"),          # dropped: no date
    ("catalog", None, 1, D + 2, 7, "1.00", "1.00"),  # NULL warehouse is a group
    ("catalog", 1, 2, D + 2, 5, "1.00", "1.00"),     # cancelled by the next row
    ("web", 1, 2, D + 4, -5, "1.00", "-1.00"),       # the week nets to zero
    ("catalog", 1, 1, D + 8, 15, "1.00", "2.00"),    # partial week
]
STOCK = [(D + 5, 1, 1, 3), (D + 5, 2, 1, 9), (D + 5, 3, 1, 9), (D + 12, 1, 1, 2)]


def _raw(spark, folder, lines=LINES, stock=STOCK, skip_days=frozenset(), late=()):
    write_raw(spark, folder, "catalog_sales",
              sales_rows(lines, "catalog", LOADED) + sales_rows(late, "catalog", LATE), SALES_DDL.format(p="cs"))
    write_raw(spark, folder, "web_sales", sales_rows(lines, "web", LOADED), SALES_DDL.format(p="ws"))
    write_raw(spark, folder, "date_dim", calendar_rows(D, dt.date(1995, 1, 1), 21, set(skip_days)), CALENDAR_DDL)
    write_raw(spark, folder, "inventory", stock, INVENTORY_DDL)
    return folder


def _weekly(spark, folder, snapshots="all"):
    ctx = JobContext.open(spark, folder, "worked")
    rows = weekly_sales_inventory(line_sales(ctx), ctx.raw.date_dim, ctx.raw.inventory, snapshots).collect()
    return {(r.warehouse_sk, r.item_sk, r.sold_wk_sk): r for r in rows}


def test_daily_rows(spark, tmp_path):
    raw = JobContext.open(spark, _raw(spark, str(tmp_path)), "worked").raw
    got = {(r.warehouse_sk, r.item_sk, r.sold_date_sk): (r.daily_qty, r.daily_sales_amt, r.daily_net_profit)
           for r in build_daily_sales(raw.catalog_sales, raw.web_sales, raw.date_dim).collect()}
    assert got == {(1, 1, D + 1): (20, 40.0, 10.0), (1, 1, D + 3): (1, 4.0, None),
                   (None, 1, D + 2): (7, 7.0, 1.0), (1, 2, D + 2): (5, 5.0, 1.0),
                   (1, 2, D + 4): (-5, -5.0, -1.0), (1, 1, D + 8): (15, 15.0, 2.0)}


def _measures(r):
    return (r.sum_qty_wk, r.sum_amt_wk, r.sum_profit_wk, r.avg_qty_dy, r.inv_qty_wk, r.wks_sply,
            r.low_stock_flg_wk)


def test_weekly_rows(spark, tmp_path):
    got = {k: _measures(r) for k, r in _weekly(spark, _raw(spark, str(tmp_path))).items()}
    assert got == {
        (1, 1, D): (21, 44.0, 10.0, Decimal("3.000000"), 3, Decimal("0.142857"), False),
        (None, 1, D): (7, 7.0, 1.0, Decimal("1.000000"), 0, Decimal("0.000000"), True),
        (1, 1, D + 7): (15, 15.0, 2.0, Decimal("2.142857"), 2, Decimal("0.133333"), True),
    }


@pytest.mark.parametrize("snapshots,want", [
    ("all", (42, 88.0, 20.0, 8, Decimal("0.190476"))),
    ("latest", (21, 44.0, 10.0, 5, Decimal("0.238095"))),
])
def test_several_counts_in_a_week(spark, tmp_path, snapshots, want):
    folder = _raw(spark, str(tmp_path), stock=STOCK + [(D + 6, 1, 1, 5)])
    r = _weekly(spark, folder, snapshots)[(1, 1, D)]
    assert (r.sum_qty_wk, r.sum_amt_wk, r.sum_profit_wk, r.inv_qty_wk, r.wks_sply) == want


def test_broken_calendar_loses_the_week_and_fails_the_check(spark, tmp_path):
    folder = _raw(spark, str(tmp_path), skip_days={D})
    assert set(_weekly(spark, folder)) == {(1, 1, D + 7)}
    raw = JobContext.open(spark, folder, "worked").raw
    assert quality.check_calendar_weeks(raw.date_dim).first()["passed"] is False


def _refresh_with_late_rows(spark, tmp_path, late):
    store = str(tmp_path / "store")
    base = JobContext.open(spark, _raw(spark, str(tmp_path / "base")), "worked", store_root=store)
    I.replay_by_arrival(base)
    full = JobContext.open(spark, _raw(spark, str(tmp_path / "full"), late=late), "worked", store_root=store)
    lines = I.landed_lines(full.raw.catalog_sales, full.raw.web_sales)
    I.refresh_facts(full, lines, I.arrival_keys(lines)[-1], full.raw.date_dim, full.raw.inventory)
    daily = {(r.warehouse_sk, r.item_sk, r.sold_date_sk): r.daily_qty for r in full.store.read(DAILY_TABLE).collect()}
    weekly = {(r.warehouse_sk, r.item_sk, r.sold_wk_sk): r.sum_qty_wk for r in full.store.read(WEEKLY_TABLE).collect()}
    return daily, weekly


def test_late_rows_reload_only_the_last_day_on(spark, tmp_path):
    late = [("catalog", 1, 1, D + 1, 100, "1.00", "1.00"), ("catalog", 1, 1, D + 8, 1, "1.00", "1.00"),
            ("catalog", 1, 1, D + 9, 2, "1.00", "1.00")]
    daily, weekly = _refresh_with_late_rows(spark, tmp_path, late)
    assert daily[(1, 1, D + 1)] == 20
    assert daily[(1, 1, D + 8)] == 16 and daily[(1, 1, D + 9)] == 2
    assert weekly[(1, 1, D + 7)] == 18 and weekly[(1, 1, D)] == 21


def test_emptied_week_is_removed(spark, tmp_path):
    late = [("catalog", 1, 1, D + 9, -15, "1.00", "1.00")]
    daily, weekly = _refresh_with_late_rows(spark, tmp_path, late)
    assert daily[(1, 1, D + 9)] == -15
    assert (1, 1, D + 7) not in weekly and (1, 1, D) in weekly
