"""Incremental refresh: the set-based replay against a literal day-by-day model."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from retailflow.plans import incremental as I
from retailflow.plans.context import JobContext
from retailflow.plans.facts import DAILY_TABLE, WEEKLY_TABLE
from retailflow.schemas import DAILY_SALES_COLUMNS, WEEKLY_SALES_INVENTORY_COLUMNS
from retailflow.sources.store import TableStore

KEYS = ["warehouse_sk", "item_sk"]


def _lines_frame(spark, folder):
    from retailflow.sources.raw import RawTables
    raw = RawTables(spark, folder)
    df = I.landed_lines(raw.catalog_sales, raw.web_sales)
    pdf = df.select("warehouse_sk", "item_sk", "sold_date_sk", "qty", "amt", "profit",
                    "arrival_key", "counted").toPandas()
    return pdf


def _weekly_rows(daily, cal, starts, inv, mark):
    known = daily[daily["sold_wk_num"].notna()]
    if known.empty:
        return pd.DataFrame(columns=["sold_wk_sk"])
    g = known.groupby(KEYS + ["sold_yr_num", "sold_wk_num"], dropna=False).agg(
        first=("sold_date_sk", "min"), qty=("qty", "sum"), amt=("amt", "sum"),
        profit=("profit", lambda s: s.sum(min_count=1))).reset_index()
    g = g[g["first"] >= mark]
    g = g.merge(starts, on=["sold_yr_num", "sold_wk_num"], how="inner")
    g = g.merge(inv, on=KEYS + ["sold_yr_num", "sold_wk_num"], how="left")
    g["k"] = g["k"].fillna(0)
    g["on_hand"] = g["on_hand"].fillna(0)
    mult = np.maximum(g["k"], 1)
    g["sum_qty_wk"] = g["qty"] * mult
    g["sum_amt_wk"] = g["amt"] * mult
    g["sum_profit_wk"] = g["profit"] * mult
    g["inv_qty_wk"] = g["on_hand"]
    return g[g["sum_qty_wk"] > 0]


def model_steps(lines: pd.DataFrame, calendar: pd.DataFrame, inventory: pd.DataFrame, steps):
    """Literal model: both facts after the daily and weekly refresh of each step, which sees
    the lines landed up to its day."""
    cal = calendar.rename(columns={"d_date_sk": "sold_date_sk", "wk_num": "sold_wk_num", "yr_num": "sold_yr_num"})
    starts = cal[cal["day_of_wk_num"] == 0][["sold_yr_num", "sold_wk_num", "sold_date_sk"]].rename(
        columns={"sold_date_sk": "sold_wk_sk"})
    inv = inventory[inventory["inv_warehouse_sk"].notna()].merge(
        calendar.rename(columns={"d_date_sk": "inv_date_sk"}), on="inv_date_sk", how="inner")
    inv = inv.assign(q=inv["inv_quantity_on_hand"].fillna(0)).groupby(
        ["inv_warehouse_sk", "inv_item_sk", "yr_num", "wk_num"]).agg(k=("q", "size"), on_hand=("q", "sum")).reset_index()
    inv = inv.rename(columns={"inv_warehouse_sk": "warehouse_sk", "inv_item_sk": "item_sk",
                              "yr_num": "sold_yr_num", "wk_num": "sold_wk_num"})
    counted = lines[lines["counted"]]
    daily = pd.DataFrame(columns=KEYS + ["sold_date_sk", "qty", "amt", "profit", "sold_wk_num", "sold_yr_num"])
    weekly = pd.DataFrame(columns=["sold_wk_sk"])
    for b in steps:
        visible = counted[counted["arrival_key"] <= b]
        h = daily["sold_date_sk"].max() if len(daily) else 0
        daily = daily[daily["sold_date_sk"] != h]
        new = visible[visible["sold_date_sk"] >= h].groupby(KEYS + ["sold_date_sk"], dropna=False).agg(
            qty=("qty", "sum"), amt=("amt", "sum"),
            profit=("profit", lambda s: s.sum(min_count=1))).reset_index()
        new = new.merge(cal[["sold_date_sk", "sold_wk_num", "sold_yr_num"]], on="sold_date_sk", how="left")
        daily = pd.concat([daily, new], ignore_index=True) if len(daily) else new
        w = weekly["sold_wk_sk"].max() if len(weekly) else 0
        weekly = weekly[weekly["sold_wk_sk"] != w]
        fresh = _weekly_rows(daily, cal, starts, inv, w)
        weekly = pd.concat([weekly, fresh], ignore_index=True) if len(weekly) else fresh
        yield daily, weekly


def model_replay(lines: pd.DataFrame, calendar: pd.DataFrame, inventory: pd.DataFrame):
    """The facts after one step per arrival day."""
    *_, last = model_steps(lines, calendar, inventory, sorted(lines["arrival_key"].unique()))
    return last


def _sorted(rows):
    return sorted(rows, key=repr)


def _norm(v):
    if v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NA:
        return None
    return int(v) if isinstance(v, (int, np.integer, float, np.floating)) and float(v).is_integer() else float(v)


@pytest.fixture(scope="module")
def replayed(spark, small):
    ctx = JobContext.open(spark, small, "test-replay")
    I.replay_by_arrival(ctx)
    daily = ctx.store.read(DAILY_TABLE).select(*DAILY_SALES_COLUMNS).toPandas()
    weekly = ctx.store.read(WEEKLY_TABLE).select(*WEEKLY_SALES_INVENTORY_COLUMNS).toPandas()
    return ctx, daily, weekly


@pytest.fixture(scope="module")
def model(spark, small):
    lines = _lines_frame(spark, small)
    cal = spark.read.parquet(f"{small}/date_dim.parquet").toPandas()
    inv = spark.read.parquet(f"{small}/inventory.parquet").toPandas()
    return model_replay(lines, cal, inv)


def test_daily_replay_matches_model(replayed, model):
    _, got, _ = replayed
    want, _ = model
    g = _sorted((_norm(r.warehouse_sk), r.item_sk, r.sold_date_sk, r.daily_qty, round(r.daily_sales_amt * 100),
                 None if pd.isna(r.daily_net_profit) else round(r.daily_net_profit * 100)) for r in got.itertuples())
    w = _sorted((_norm(r.warehouse_sk), int(r.item_sk), int(r.sold_date_sk), int(r.qty), int(r.amt), _norm(r.profit))
                for r in want.itertuples())
    assert g == w


def test_weekly_replay_matches_model(replayed, model):
    _, _, got = replayed
    _, want = model
    g = _sorted((_norm(r.warehouse_sk), r.item_sk, r.sold_wk_sk, r.sum_qty_wk, round(r.sum_amt_wk * 100),
                 r.inv_qty_wk, bool(r.low_stock_flg_wk)) for r in got.itertuples())
    w = _sorted((_norm(r.warehouse_sk), int(r.item_sk), int(r.sold_wk_sk), int(r.sum_qty_wk), int(r.sum_amt_wk),
                int(r.inv_qty_wk), bool(r.sum_qty_wk > 7 * r.inv_qty_wk)) for r in want.itertuples())
    assert g == w


def test_refresh_is_idempotent_on_unchanged_input(spark, replayed):
    ctx, daily, weekly = replayed
    raw = ctx.raw
    lines = I.landed_lines(raw.catalog_sales, raw.web_sales)
    last = I.arrival_keys(lines)[-1]
    I.refresh_facts(ctx, lines, last, raw.date_dim, raw.inventory)
    again_daily = ctx.store.read(DAILY_TABLE).select(*DAILY_SALES_COLUMNS).toPandas()
    again_weekly = ctx.store.read(WEEKLY_TABLE).select(*WEEKLY_SALES_INVENTORY_COLUMNS).toPandas()
    assert _sorted(map(str, again_daily.itertuples(index=False))) == _sorted(map(str, daily.itertuples(index=False)))
    assert _sorted(map(str, again_weekly.itertuples(index=False))) == _sorted(map(str, weekly.itertuples(index=False)))


# A made-up two-week history: a sale, then a return landing later that
# empties the latest week, so the weekly mark falls back a week.
D0 = 2459218  # Sunday 2021-01-03


def _write_raw(spark, folder, table, rows, ddl):
    """Write a raw table with all its columns; absent ones are NULL."""
    from pyspark.sql import functions as F

    from retailflow.sources.raw import RAW_COLUMNS
    df = spark.createDataFrame(rows, ddl)
    full = df.select(*[df[c] if c in df.columns else F.lit(None).cast("bigint").alias(c)
                       for c in RAW_COLUMNS[table]])
    full.write.parquet(f"{folder}/{table}.parquet")


def test_emptied_latest_week_falls_back(spark, tmp_path):
    folder = str(tmp_path)
    sales_ddl = ("{p}_sold_date_sk bigint, {p}_item_sk bigint, {p}_warehouse_sk bigint, {p}_quantity bigint, "
                 "{p}_sales_price decimal(7,2), {p}_net_profit decimal(7,2), {p}_order_number bigint, "
                 "loaded_at timestamp")
    one, half = Decimal("1.00"), Decimal("0.50")
    start = dt.datetime(2021, 1, 1)
    # (sold day, quantity, landing day offset from 2021-01-01)
    rows = [(D0 + 1, 5, 3), (D0 + 8, 4, 10), (D0 + 9, -4, 12), (D0 + 2, 1, 13)]
    _write_raw(spark, folder, "catalog_sales",
               [(s, 1, 1, q, one, half, 7, start + dt.timedelta(days=d)) for s, q, d in rows],
               sales_ddl.format(p="cs"))
    _write_raw(spark, folder, "web_sales", [], sales_ddl.format(p="ws"))
    days = [(D0 + i, dt.date(2021, 1, 3) + dt.timedelta(days=i), i % 7, i // 7 + 1, 2021) for i in range(21)]
    _write_raw(spark, folder, "date_dim", days,
               "d_date_sk bigint, cal_dt date, day_of_wk_num bigint, wk_num bigint, yr_num bigint")
    _write_raw(spark, folder, "inventory", [(D0 + 5, 1, 1, 2)],
               "inv_date_sk bigint, inv_item_sk bigint, inv_warehouse_sk bigint, inv_quantity_on_hand bigint")
    ctx = JobContext.open(spark, folder, "test-fallback")
    I.replay_by_arrival(ctx)
    weekly = {(r["sold_wk_sk"], r["sum_qty_wk"]) for r in ctx.store.read(WEEKLY_TABLE).collect()}
    # Week 2 nets to zero and is removed, and the weekly mark falls back to
    # week 1; the late line of week 1 was never counted in the daily fact.
    assert weekly == {(D0, 5)}
    daily = {(r["sold_date_sk"], r["daily_qty"]) for r in ctx.store.read(DAILY_TABLE).collect()}
    assert daily == {(D0 + 1, 5), (D0 + 8, 4), (D0 + 9, -4)}
    model_daily, model_weekly = model_replay(
        _lines_frame(spark, folder), spark.read.parquet(f"{folder}/date_dim.parquet").toPandas(),
        spark.read.parquet(f"{folder}/inventory.parquet").toPandas())
    assert {(int(r.sold_wk_sk), int(r.sum_qty_wk)) for r in model_weekly.itertuples()} == weekly


def test_missed_lines_complete_the_replay(spark, small, replayed):
    _, daily, _ = replayed
    missed = I.late_rows_missed_by_refresh(spark, small).toPandas()
    from retailflow.plans import facts
    full = facts.build_daily_sales(spark, small).toPandas()
    assert int(daily["daily_qty"].sum()) + int(missed["missed_qty"].sum()) == int(full["daily_qty"].sum())
    assert (missed["missed_lines"] > 0).all()


def test_restate_replaces_only_later_days(spark, small, replayed):
    _, daily, _ = replayed
    restated = I.restate_daily_sales_since(spark, small).toPandas()
    from retailflow.plans import facts
    full = facts.build_daily_sales(spark, small).toPandas()
    cut = I.RESTATE_FROM_DAY
    def part(df, later):
        sel = df[(df["sold_date_sk"] >= cut) == later]
        return _sorted(tuple(_norm(v) for v in r) for r in sel.itertuples(index=False))
    assert part(restated, False) == part(daily, False)
    assert part(restated, True) == part(full, True)


def _reland_in_order(spark, small, folder):
    """Copies of the sales tables whose lines land the day after their sale
    (lines without a sold day land first), so no line lands after a line
    with a later sold day."""
    from pyspark.sql import functions as F
    for table, p in (("catalog_sales", "cs"), ("web_sales", "ws")):
        df = spark.read.parquet(f"{small}/{table}.parquet")
        day = F.col(f"{p}_sold_date_sk")
        landed = F.when(day.isNull(), F.lit(0)).otherwise(day - 2440588 + 1)
        moved = df.withColumn("loaded_at", F.timestamp_seconds(landed * 86400))
        moved.write.parquet(f"{folder}/{table}.parquet")
    for table in ("date_dim", "inventory"):
        spark.read.parquet(f"{small}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")


def test_in_order_arrivals_equal_the_full_build(spark, small, tmp_path):
    from retailflow.plans import facts
    folder = str(tmp_path)
    _reland_in_order(spark, small, folder)
    replayed = I.refresh_daily_sales_by_arrival(spark, folder)
    full = facts.build_daily_sales(spark, folder)
    assert _sorted(map(tuple, replayed.collect())) == _sorted(map(tuple, full.collect()))
    weekly_replayed = I.refresh_weekly_sales_inventory_by_arrival(spark, folder)
    weekly_full = facts.build_weekly_sales_inventory(spark, folder)
    assert _sorted(map(tuple, weekly_replayed.collect())) == _sorted(map(tuple, weekly_full.collect()))


def test_moving_lines_between_channels_changes_nothing(spark, small, tmp_path):
    from pyspark.sql import functions as F

    from retailflow.operators.sales import build_daily_sales
    from retailflow.sources.raw import RAW_COLUMNS
    cs = spark.read.parquet(f"{small}/catalog_sales.parquet")
    ws = spark.read.parquet(f"{small}/web_sales.parquet")
    cal = spark.read.parquet(f"{small}/date_dim.parquet")
    # Move the catalog lines with an even order number to the web table.
    moving = cs.where(F.col("cs_order_number") % 2 == 0)
    def web_column(c):
        if c == "loaded_at":
            return F.col(c)
        if "cs" + c[2:] in moving.columns:
            return F.col("cs" + c[2:]).alias(c)
        return F.lit(None).cast("bigint").alias(c)  # web-only keys (page, site)
    as_web = moving.select(*[web_column(c) for c in RAW_COLUMNS["web_sales"]])
    before = build_daily_sales(cs, ws, cal).collect()
    after = build_daily_sales(cs.where(F.col("cs_order_number") % 2 != 0), ws.unionByName(as_web), cal).collect()
    assert _sorted(map(tuple, before)) == _sorted(map(tuple, after))


def test_refresh_cut_off_while_it_writes_is_mended_by_the_next(spark, small, tmp_path, monkeypatch):
    """The stop comes after the mark's period has gone and before its new rows are there."""
    def facts(root):
        store = JobContext.open(spark, small, "stop", root).store
        return [_sorted(store.read(table, ddl).collect()) for table, ddl in
                ((DAILY_TABLE, I.DAILY_STORED_DDL), (WEEKLY_TABLE, I.WEEKLY_STORED_DDL))]

    roots, publish = [str(tmp_path / "whole"), str(tmp_path / "stopped")], TableStore._overwrite
    for root in roots:
        ctx = JobContext.open(spark, small, "stop", root)
        lines = I.landed_lines(ctx.raw.catalog_sales, ctx.raw.web_sales)
        keys = I.arrival_keys(lines)
        I.refresh_facts(ctx, lines.where(F.col("arrival_key") < keys[-1]), keys[0], ctx.raw.date_dim, ctx.raw.inventory)

        def lose_the_period(self, df, path, column, touched, present):
            publish(self, df.limit(0), path, column, touched, set())
            raise RuntimeError("made up for the test")

        if root == roots[1]:
            monkeypatch.setattr(TableStore, "_overwrite", lose_the_period)
            with pytest.raises(RuntimeError):
                I.refresh_facts(ctx, lines, keys[-1], ctx.raw.date_dim, ctx.raw.inventory)
            monkeypatch.setattr(TableStore, "_overwrite", publish)
            ctx = JobContext.open(spark, small, "stop", root)
        I.refresh_facts(ctx, lines, keys[-1], ctx.raw.date_dim, ctx.raw.inventory)
    assert facts(roots[0]) == facts(roots[1])
