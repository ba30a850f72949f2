"""Approximate reports against exact answers within their error bounds."""

from __future__ import annotations

import math

from oracle import duck

from retailflow.plans import approx as A
from retailflow.plans.facts import COUNTED_LINES_SQL, WEEKLY_SALES_INVENTORY_SQL


def test_distinct_customers_within_five_percent(spark, medium):
    got = {(r[0], r[1], r[2]): r[3] for r in A.approx_distinct_customers_by_week(spark, medium).collect()}
    exact = duck(medium).sql("""
        SELECT 'catalog', d.yr_num, d.wk_num, COUNT(DISTINCT cs_bill_customer_sk)
        FROM catalog_sales s JOIN date_dim d ON s.cs_sold_date_sk = d.d_date_sk GROUP BY 1, 2, 3
        UNION ALL
        SELECT 'web', d.yr_num, d.wk_num, COUNT(DISTINCT ws_bill_customer_sk)
        FROM web_sales s JOIN date_dim d ON s.ws_sold_date_sk = d.d_date_sk GROUP BY 1, 2, 3""").fetchall()
    assert len(got) == len(exact)
    for ch, y, w, n in exact:
        assert abs(got[(ch, y, w)] - n) <= 0.05 * n, (ch, y, w, got[(ch, y, w)], n)


def test_quantiles_within_rank_tolerance(spark, medium):
    got = {r[0]: (r[1], r[2]) for r in A.approx_weeks_of_supply_quantiles(spark, medium).collect()}
    values = {}
    for wh, v in duck(medium).sql(f"SELECT warehouse_sk, CAST(wks_sply AS DOUBLE) FROM ({WEEKLY_SALES_INVENTORY_SQL})").fetchall():
        values.setdefault(wh, []).append(v)
    assert set(got) == set(values)

    def exact(vals, q):
        vals = sorted(vals)
        k = max(1, math.ceil(q * len(vals)))
        return vals[k - 1]

    for wh, vals in values.items():
        for q, est in zip((0.5, 0.9), got[wh]):
            lo, hi = exact(vals, max(q - 0.01, 0)), exact(vals, min(q + 0.01, 1))
            assert lo <= est <= hi, (wh, q, est, lo, hi)


def test_heavy_items(spark, medium):
    got = {r[0]: r[1] for r in A.approx_heavy_item_sales(spark, medium).collect()}
    rows = duck(medium).sql(f"SELECT item_sk, COUNT(*) FROM ({COUNTED_LINES_SQL}) GROUP BY 1").fetchall()
    n = sum(c for _, c in rows)
    for item, c in rows:
        if c >= 0.01 * n:
            assert item in got
        if c < 0.005 * n:
            assert item not in got
    for item, est in got.items():
        assert abs(est - dict(rows)[item]) <= 0.001 * n


def test_customers_of_every_week_range(spark, small):
    exact = duck(small).sql("""
        WITH sold AS (SELECT cs_sold_date_sk AS day, cs_bill_customer_sk AS customer FROM catalog_sales
                      UNION ALL SELECT ws_sold_date_sk, ws_bill_customer_sk FROM web_sales),
             weeks AS (SELECT d_date_sk, MIN(d_date_sk) OVER (PARTITION BY yr_num, wk_num) AS wk FROM date_dim),
             buyers AS (SELECT DISTINCT wk, customer FROM sold JOIN weeks ON day = d_date_sk WHERE customer IS NOT NULL),
             named AS (SELECT DISTINCT wk FROM buyers)
        SELECT a.wk, b.wk, COUNT(DISTINCT customer) FROM named a JOIN named b ON a.wk <= b.wk
        JOIN buyers ON buyers.wk BETWEEN a.wk AND b.wk GROUP BY 1, 2""").fetchall()
    found = {(row.first_wk_sk, row.last_wk_sk): row.approx_customers for row in A.approx_customers_by_week_range(spark, small).collect()}
    assert len(found) == len(exact) > 100
    assert all(abs(found[first, last] - count) <= 0.05 * count for first, last, count in exact)
