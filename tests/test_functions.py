"""Column expressions: exact money, half-up ratios, the flag, time-zone-free dates."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from retailflow.functions import measures as m


def test_cents_and_ratios(spark):
    df = spark.createDataFrame([(Decimal("19.99"), 3, 41, 640, 7)],
                               "price decimal(7,2), qty bigint, a bigint, b bigint, q bigint")
    r = df.select(m.amount_cents("price", "qty").alias("c"),
                  m.cents_to_double(m.amount_cents("price", "qty")).alias("d"),
                  m.weeks_of_supply("a", "b").alias("w"),
                  m.avg_daily_quantity("q").alias("avg")).first()
    assert r.c == 5997 and r.d == 59.97
    assert r.w == Decimal("0.064063")  # 0.0640625 rounds half up
    assert r.avg == Decimal("1.000000")


def test_double_round_trip_of_cents(spark):
    values = [1, -1, 5997, 10**12 + 7, -(10**10) - 3]
    df = spark.createDataFrame([(v,) for v in values], "c bigint")
    back = [r[0] for r in df.select(m.double_to_cents(m.cents_to_double("c"))).collect()]
    assert back == values


def test_low_stock_flag_is_never_null(spark):
    df = spark.createDataFrame([(8, 1), (7, 1), (0, 0), (None, 1), (5, None)], "q bigint, s bigint")
    assert [r[0] for r in df.select(m.low_stock_flag("q", "s")).collect()] == [True, False, False, False, False]


def test_dates_do_not_depend_on_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(dt.datetime(2023, 10, 10, 3, 0, tzinfo=dt.timezone.utc),)], "t timestamp")
        r = df.select(m.utc_date("t").alias("d"), m.utc_day_key("t").alias("k"),
                      m.run_date(dt.date(2023, 10, 9)).alias("r"),
                      m.wall_clock(dt.datetime(2023, 10, 12)).alias("w")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert r.d == dt.date(2023, 10, 10)
    assert r.k == 2440588 + (dt.date(2023, 10, 10) - dt.date(1970, 1, 1)).days
    assert r.r == dt.datetime(2023, 10, 9) and r.w == dt.datetime(2023, 10, 12)


def test_day_key(spark):
    r = spark.range(1).select(m.day_key(F.lit(dt.date(2021, 1, 1))).alias("k")).first()
    assert r.k == 2459216
