"""Column expressions for the sales and stock measures.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day keys count days: key 2440588 is 1970-01-01 (a Julian day number).
EPOCH_DAY_KEY = 2440588
# Weeks start on Sunday; 1970-01-04 was a Sunday, so Sunday keys are
# congruent to this value modulo 7.
SUNDAY_KEY_REMAINDER = (EPOCH_DAY_KEY + 3) % 7
# Scale of the two ratio columns of the weekly fact.
RATIO_TYPE = "decimal(38,6)"
# Money has two decimals. Sums run on whole cents as 64-bit integers (exact,
# and cheaper than wide decimals), and become doubles only in stored facts.
CENTS_PER_UNIT = 100


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sales_amount(price: str | Column, quantity: str | Column) -> Column:
    """Price times quantity, exact (decimal); NULL when either side is NULL."""
    return col(price) * col(quantity)


def zero_if_null(c: str | Column) -> Column:
    """``COALESCE(c, 0)``."""
    return F.coalesce(col(c), F.lit(0))


def avg_daily_quantity(weekly_qty: str | Column) -> Column:
    """Weekly quantity over seven days, rounded half up to six decimals.

    The divisor is always seven, also for a partial week.
    """
    return (col(weekly_qty).cast("decimal(38,0)") / F.lit(7)).cast(RATIO_TYPE)


def weeks_of_supply(stock: str | Column, weekly_qty: str | Column) -> Column:
    """Stock over weekly quantity, rounded half up to six decimals.

    Callers drop non-positive weeks first; the division is not guarded.
    """
    return (col(stock).cast("decimal(38,0)") / col(weekly_qty).cast("decimal(38,0)")).cast(RATIO_TYPE)


def low_stock_flag(weekly_qty: str | Column, stock: str | Column) -> Column:
    """True when the stock covers less than one day of average sales.

    ``avg > 0 and avg > stock`` with ``avg = qty / 7`` is, in exact integer
    arithmetic, ``qty > 0 and qty > 7 * stock``. Never NULL.
    """
    q = col(weekly_qty)
    s = col(stock)
    return F.coalesce((q > 0) & (q > F.lit(7) * s), F.lit(False))


def day_key(date_col: str | Column) -> Column:
    """Day key of a date: days since 1970-01-01 plus 2440588."""
    return (F.unix_date(col(date_col)) + F.lit(EPOCH_DAY_KEY)).cast("bigint")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_day_key(ts: str | Column) -> Column:
    """Day key of the UTC date of a timestamp."""
    return (F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)) + F.lit(EPOCH_DAY_KEY)).cast("bigint")


def utc_day_start(key: int) -> Column:
    """The instant at which the UTC day of a day key starts."""
    return F.timestamp_seconds(F.lit((key - EPOCH_DAY_KEY) * 86_400))


def run_date(as_of: dt.date | dt.datetime | None = None) -> Column:
    """The run's date as a midnight ``timestamp_ntz``: the given day or today.

    Built from a date, so no time zone takes part."""
    if as_of is None:
        return F.current_date().cast("timestamp_ntz")
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    return F.lit(as_of.isoformat()).cast("date").cast("timestamp_ntz")


def wall_clock(instant: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal with exactly this wall-clock time."""
    return F.lit(instant.isoformat(sep=" ")).cast("timestamp_ntz")


def is_zero(count: str | Column) -> Column:
    """A check passes when it found nothing."""
    return col(count) == F.lit(0)


def cents(amount: str | Column) -> Column:
    """Whole cents of a two-decimal amount, exactly."""
    return (col(amount) * F.lit(CENTS_PER_UNIT)).cast("bigint")


def amount_cents(price: str | Column, quantity: str | Column) -> Column:
    """Price times quantity in whole cents; NULL when either side is NULL."""
    return cents(price) * col(quantity)


def cents_to_double(c: str | Column) -> Column:
    """The double that the fact tables store for a sum of cents (the nearest
    double to the exact amount, as a decimal-to-double cast gives)."""
    return col(c).cast("double") / F.lit(float(CENTS_PER_UNIT))


def double_to_cents(c: str | Column) -> Column:
    """Recover the exact cents of a stored money double before summing again."""
    return F.round(col(c) * F.lit(float(CENTS_PER_UNIT))).cast("bigint")
