"""Data-quality checks: clean data, planted faults and empty inputs."""

from __future__ import annotations

import datetime as dt

from oracle import assert_same

from retailflow.operators import quality as q
from retailflow.plans import quality as Q


def _one(df):
    r = df.collect()
    assert len(r) == 1
    return r[0]["violations"], r[0]["passed"]


def test_planted_faults(spark):
    # Made-up keys with one planted fault per check.
    keys = spark.createDataFrame([(1,), (None,)], "c_customer_sk bigint")
    assert _one(Q.customer_dim_key_not_null(keys)) == (1, False)
    weekly = spark.createDataFrame([(None, 1, 2449719)] * 3, "warehouse_sk bigint, item_sk bigint, sold_wk_sk bigint")
    assert _one(Q.weekly_key_unique(weekly)) == (1, False)
    child = spark.createDataFrame([(1,), (9,), (None,)], "item_sk bigint")
    parent = spark.createDataFrame([(1,)], "i_item_sk bigint")
    assert _one(Q.weekly_item_in_item(child, parent)) == (2, False)
    cust = spark.createDataFrame([(1,), (9,), (None,)], "c_current_cdemo_sk bigint")
    demo = spark.createDataFrame([(1,)], "cd_demo_sk bigint")
    assert _one(Q.customer_cdemo_in_demographics(cust, demo)) == (1, False)


def test_parent_keys_are_not_broadcast(spark, capsys):
    check = Q.weekly_item_in_item(spark.range(20).toDF("item_sk"), spark.range(5).toDF("i_item_sk"))
    assert _one(check) == (15, False)
    check.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_empty_inputs_pass(spark):
    assert _one(Q.customer_dim_key_not_null(spark.createDataFrame([], "c_customer_sk bigint"))) == (0, True)
    empty_weekly = spark.createDataFrame([], "warehouse_sk bigint, item_sk bigint, sold_wk_sk bigint")
    assert _one(Q.weekly_key_unique(empty_weekly)) == (0, True)
    assert _one(Q.weekly_item_in_item(empty_weekly, spark.createDataFrame([], "i_item_sk bigint"))) == (0, True)
    assert _one(q.check_calendar_weeks(spark.createDataFrame(
        [], "d_date_sk bigint, cal_dt date, day_of_wk_num bigint, wk_num bigint, yr_num bigint"))) == (0, True)


def test_calendar_check_finds_broken_weeks(spark):
    start = dt.date(2023, 1, 1)  # a Sunday
    days = [(i, start + dt.timedelta(days=i), i % 7, i // 7 + 1, 2023) for i in range(14)]
    ddl = "d_date_sk bigint, cal_dt date, day_of_wk_num bigint, wk_num bigint, yr_num bigint"
    assert _one(q.check_calendar_weeks(spark.createDataFrame(days, ddl))) == (0, True)
    no_sunday = [d for d in days if d[0] != 7]
    assert _one(q.check_calendar_weeks(spark.createDataFrame(no_sunday, ddl))) == (1, False)
    shifted = [(i, d, (w + 1) % 7, wk, y) for i, d, w, wk, y in days]
    assert _one(q.check_calendar_weeks(spark.createDataFrame(shifted, ddl)))[0] == 2


def test_checks_on_the_data(spark, medium):
    assert_same(Q.check_customer_cdemo_exists(spark, medium), Q.CHECK_CUSTOMER_CDEMO_EXISTS_SQL, medium)
    assert_same(Q.check_calendar_contract(spark, medium), Q.CHECK_CALENDAR_CONTRACT_SQL, medium)
    got = {r["check_name"]: (r["violations"], r["passed"]) for r in Q.data_quality_checks(spark, medium).collect()}
    assert set(got) == {"customer_dim_key_not_null", "weekly_key_unique", "weekly_item_in_item",
                        "customer_cdemo_in_demographics"}
    assert got["customer_dim_key_not_null"] == (0, True)
    assert got["weekly_key_unique"] == (0, True)


def test_weekly_checks_match_sql(spark, medium):
    assert_same(Q.check_weekly_fact_unique(spark, medium), Q.CHECK_WEEKLY_FACT_UNIQUE_SQL, medium)
    assert_same(Q.check_weekly_item_exists(spark, medium), Q.CHECK_WEEKLY_ITEM_EXISTS_SQL, medium)
