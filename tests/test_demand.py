"""Demand forecasts beat last week's value, and take nothing from the weeks they forecast."""

from __future__ import annotations

from pyspark.sql import functions as F

from retailflow.operators.demand import PAIR, WEEK_DAYS, forecast_demand
from retailflow.plans import reports


def test_accuracy_on_last_weeks(spark, medium):
    found = reports.forecast_weekly_demand(spark, medium).toPandas()
    assert found["week_start_sk"].nunique() == reports.PROOF_WEEKS + 1 and found["forecast_qty"].notna().all()
    last = found["week_start_sk"].max()
    assert (found["actual_qty"].isna() == (found["week_start_sk"] == last)).all()
    before = found[[*PAIR, "week_start_sk", "actual_qty"]].copy()
    before["week_start_sk"] += WEEK_DAYS
    both = found[found["week_start_sk"] < last].merge(before, on=[*PAIR, "week_start_sk"], suffixes=("", "_before"))
    error = lambda guess: ((both["actual_qty"] - both[guess]) ** 2).mean()
    assert len(both) > 1000 and error("forecast_qty") <= 0.8 * error("actual_qty_before")


def test_later_weeks_have_no_influence(spark):
    """Made-up demand: what is sold from a target week on changes no forecast for it."""
    rows = [(w, i, 7 * week, (w * 31 + i * 17 + week * 5) % 23 - 2) for w in (1, 2) for i in range(6) for week in range(1, 13)
            if (w + i + week) % 3 and not (i == 5 and week < 11)]
    weekly = spark.createDataFrame(rows, "warehouse_sk bigint, item_sk bigint, week_start_sk bigint, qty bigint")
    targets = [77, 84, 91]
    forecasts = lambda frame, week: {(r.warehouse_sk, r.item_sk): r.forecast_qty
                                     for r in forecast_demand(frame, targets).where(F.col("week_start_sk") == week).collect()}
    for week in targets:
        changed = weekly.withColumn("qty", F.when(F.col("week_start_sk") >= week, 1_000_000).otherwise(F.col("qty")))
        assert forecasts(weekly, week) == forecasts(changed, week) == forecasts(weekly.where(F.col("week_start_sk") < week), week)
    assert (1, 5) not in forecasts(weekly, 77) and forecast_demand(weekly.limit(0), targets).count() == 0
