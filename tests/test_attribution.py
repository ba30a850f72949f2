"""Sales per customer version against a line-by-line model, and against an interval join in SQL."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from oracle import assert_same

from retailflow.operators.attribution import sales_by_version
from retailflow.plans import reports

DAY = dt.date(2023, 1, 1)


def test_overlapping_and_repeated_versions(spark):
    """Made-up histories with overlaps, gaps, empty ranges, repeated starts and no open version."""
    rng = random.Random(5)
    day = lambda: DAY + dt.timedelta(days=rng.randrange(40))
    history = [(customer, day(), rng.choice([None, day(), day(), day()])) for customer in range(1, 40) for _ in range(rng.randrange(8))]
    history += [(41, DAY, DAY + dt.timedelta(days=20)), (41, DAY, None), (41, DAY, DAY)]
    lines = [(rng.choice([None, *range(60)]), rng.choice([None, *range(45)]), rng.randrange(-2, 9), rng.randrange(900)) for _ in range(3000)]
    lines += [(41, at % 30, 1, 100) for at in range(4000)]
    calendar = [(at, DAY + dt.timedelta(days=at)) for at in range(40)]

    expected = defaultdict(lambda: [0, 0, 0])
    for customer, at, quantity, cents in lines:
        sold = dict(calendar).get(at)
        valid = [start for owner, start, end in history
                 if owner == customer and sold and start <= sold and (end is None or end > sold)]
        sums = expected[customer, max(valid, default=None)]
        for i, value in enumerate((1, quantity, cents)):
            sums[i] += value
    found = sales_by_version(spark.createDataFrame(lines, "customer_sk bigint, sold_date_sk bigint, quantity bigint, amt_cents bigint"),
                             spark.createDataFrame(history, "customer_sk bigint, start_date date, end_date date"),
                             spark.createDataFrame(calendar, "d_date_sk bigint, cal_dt date")).collect()
    assert len(found) == len(expected)
    assert {tuple(r[:2]): [r.lines, r.quantity, round(r.sales_amt * 100)] for r in found} == expected


def test_against_interval_join(spark, medium):
    assert_same(reports.sales_by_customer_version(spark, medium), reports.SALES_BY_CUSTOMER_VERSION_SQL, medium)
