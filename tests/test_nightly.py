"""The nightly run: every night's tables against a literal model, and stops between nights."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from test_incremental import _lines_frame, model_steps

from retailflow.plans import customers, nightly
from retailflow.plans.context import JobContext

TABLES = ("date_dim", "inventory", "item", "customer_address", "customer_demographics", "household_demographics",
          "income_band", "catalog_sales", "web_sales")


def _folder(spark, small, path, extracts, **changed) -> str:
    """Raw tables with the extracts that meet a condition, and changed tables in place of the full ones."""
    path.mkdir()
    changed["customer_extract"] = spark.read.parquet(f"{small}/customer_extract.parquet").where(extracts)
    for name, table in changed.items():
        table.write.parquet(f"{path}/{name}.parquet")
    for name in set(TABLES) - set(changed):
        os.symlink(f"{small}/{name}.parquet", path / f"{name}.parquet")
    return str(path)


def _rows(log) -> dict:
    return {(r["run_date"], r["table_name"]): (r["row_count"], r["open_versions"], r["quantity"]) for r in log.collect()}


def test_every_night_matches_the_model_and_a_stop_changes_nothing(spark, small, tmp_path):
    extracts = F.col("extract_date") >= "2023-10-12"
    folder = _folder(spark, small, tmp_path / "all", extracts)
    whole = _rows(nightly.nightly_warehouse_refresh(spark, folder))
    nights = sorted({night for night, _ in whole})

    lines = _lines_frame(spark, small)
    table = lambda name: spark.read.parquet(f"{small}/{name}.parquet").toPandas()
    key = lambda day: day.toordinal() + 1721425
    steps = [*map(key, nights[:-1]), lines["arrival_key"].max()]
    assert dt.date(2021, 1, 3).toordinal() + 1721425 == 2459218
    for night, (daily, weekly) in zip(nights, model_steps(lines, table("date_dim"), table("inventory"), steps)):
        assert whole[night, "daily_aggregated_sales"] == (len(daily), None, daily["qty"].sum()), night
        assert whole[night, "weekly_sales_inventory"] == (len(weekly), None, weekly["sum_qty_wk"].sum()), night
    history = customers.scd2_customer_snapshot(spark, folder)
    assert whole[nights[-1], "customer_snapshot"] == (history.count(), history.where("end_date IS NULL").count(), None)
    assert whole[nights[-1], "customer_dim"] == whole[nights[-1], "customer_snapshot"]

    # The tables as they were on an earlier night, then all of them, on one store.
    stop = F.lit(nights[-2])
    early = _folder(spark, small, tmp_path / "early", extracts & (F.col("extract_date") <= stop), **{
        name: spark.read.parquet(f"{small}/{name}.parquet").where(F.to_date("loaded_at") <= stop)
        for name in ("catalog_sales", "web_sales")})
    store = str(tmp_path / "store")
    nightly.run_open_nights(JobContext.open(spark, early, "test", store))
    assert _rows(nightly.run_open_nights(JobContext.open(spark, folder, "test", store))) == whole


def test_a_broken_calendar_keeps_the_weekly_fact(spark, small, tmp_path):
    broken = spark.read.parquet(f"{small}/date_dim.parquet").withColumn("day_of_wk_num", F.lit(1).cast("bigint"))
    folder = _folder(spark, small, tmp_path / "raw", F.col("extract_date") == "2023-10-14", date_dim=broken)
    log = _rows(nightly.run_open_nights(JobContext.open(spark, folder, "test", str(tmp_path / "store"))))
    assert all(found == (0, None, 0) for (_, name), found in log.items() if name == "weekly_sales_inventory")
    assert any(found[0] for (_, name), found in log.items() if name == "daily_aggregated_sales")
