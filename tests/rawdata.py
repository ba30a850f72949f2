"""Helpers that write small made-up raw tables for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from retailflow.sources.raw import RAW_COLUMNS

SALES_DDL = ("{p}_sold_date_sk bigint, {p}_item_sk bigint, {p}_warehouse_sk bigint, {p}_quantity bigint, "
             "{p}_sales_price decimal(7,2), {p}_net_profit decimal(7,2), {p}_order_number bigint, "
             "loaded_at timestamp")
CALENDAR_DDL = "d_date_sk bigint, cal_dt date, day_of_wk_num bigint, wk_num bigint, yr_num bigint"
INVENTORY_DDL = "inv_date_sk bigint, inv_item_sk bigint, inv_warehouse_sk bigint, inv_quantity_on_hand bigint"


def write_raw(spark, folder: str, table: str, rows: list, ddl: str) -> None:
    """Write a raw table with all its columns; the columns not given are NULL."""
    df = spark.createDataFrame(rows, ddl)
    full = df.select(*[df[c] if c in df.columns else F.lit(None).cast("bigint").alias(c)
                       for c in RAW_COLUMNS[table]])
    full.write.mode("overwrite").parquet(f"{folder}/{table}.parquet")


def money(v):
    return None if v is None else Decimal(v)


def calendar_rows(first_key: int, first_day: dt.date, days: int, skip: set[int] = frozenset()) -> list:
    """A Sunday-started calendar: ``first_day`` must be a Sunday."""
    return [(first_key + i, first_day + dt.timedelta(days=i), i % 7, i // 7 + 1, first_day.year)
            for i in range(days) if first_key + i not in skip]


def sales_rows(lines, channel: str, loaded: dt.datetime) -> list:
    """``lines`` are (channel, warehouse, item, day key, quantity, price, profit)."""
    return [(day, item, wh, qty, money(price), money(profit), n, loaded)
            for n, (ch, wh, item, day, qty, price, profit) in enumerate(lines) if ch == channel]
