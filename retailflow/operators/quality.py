"""Data-quality assertions. Each returns one row: (check_name, violations, passed).

Checks count violations with aggregates; relationship checks count rows per
child key first, so the anti join against the parent sees one row per key.
An empty input passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.functions.measures import is_zero


def check_row(name: str, violations: Column) -> list[Column]:
    v = F.coalesce(violations, F.lit(0)).cast("bigint")
    return [F.lit(name).alias("check_name"), v.alias("violations"), is_zero(v).alias("passed")]


def check_not_null(df: DataFrame, column: str, name: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.agg(F.count_if(F.col(column).isNull()).alias("v")).select(*check_row(name, F.col("v")))


def check_unique(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Key groups with more than one row; NULL keys group together."""
    dupes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return dupes.agg(F.count(F.lit(1)).alias("v")).select(*check_row(name, F.col("v")))


def check_relationship(child: DataFrame, fk: str, parent: DataFrame, pk: str, name: str,
                       null_passes: bool = False) -> DataFrame:
    """Child rows whose key is in no parent row.

    A NULL key fails, unless ``null_passes`` (an optional relationship). Both sides are
    dealt out by key anyway, so the parent's keys, which may grow, are merged and never
    broadcast through the driver.
    """
    if null_passes:
        child = child.where(F.col(fk).isNotNull())
    per_key = child.groupBy(F.col(fk).alias("__k")).agg(F.count(F.lit(1)).alias("n"))
    parents = parent.select(F.col(pk).alias("__k")).distinct().hint("merge")
    missing = per_key.join(parents, "__k", "left_anti")
    return missing.agg(F.sum("n").alias("v")).select(*check_row(name, F.col("v")))


def check_calendar_weeks(calendar: DataFrame, name: str = "calendar_weeks") -> DataFrame:
    """Calendar weeks that are not one run of days starting on their only Sunday.

    Per (year, week): no repeated dates, consecutive dates (span equals the
    day count), exactly one day 0, and day 0 on the earliest date.
    """
    weeks = calendar.groupBy("yr_num", "wk_num").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_distinct("cal_dt").alias("dates"),
        F.datediff(F.max("cal_dt"), F.min("cal_dt")).alias("span"),
        F.count_if(F.col("day_of_wk_num") == 0).alias("sundays"),
        F.min_by("day_of_wk_num", "cal_dt").alias("first_day"))
    bad = ~((F.col("days") == F.col("dates")) & (F.col("span") + 1 == F.col("days"))
            & (F.col("sundays") == 1) & (F.col("first_day") == 0))
    return weeks.agg(F.count_if(bad).alias("v")).select(*check_row(name, F.col("v")))
