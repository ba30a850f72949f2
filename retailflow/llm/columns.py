"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.session import new_run_root

#: A word is a run of characters other than ASCII white space.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for NULL."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), lambda w: w != "")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is."""
    return F.translate(text, _UPPER, _UPPER.lower())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once per row, however often the
    body, or a lambda within it, uses it."""
    return F.transform(F.array(value), body)[0]


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write a result to the shared folder and read it back: it is computed
    once, and a lost executor cannot take it along."""
    spark: SparkSession = frame.sparkSession
    path = new_run_root(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def running_sum(rows: DataFrame, group: str, value: Column, order: Sequence[str], name: str) -> DataFrame:
    """Sum ``value`` over the earlier rows of the group, as column ``name``.

    ``range`` numbers the group's ranges in order and is dropped. Rows are summed
    within a range, ranges over their totals, so a large group needs no large task.
    """
    totals = rows.groupBy(group, "range").agg(F.sum(value).alias("in_range"))
    earlier = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(group, "range", F.coalesce(F.sum("in_range").over(earlier), F.lit(0)).alias("range_start"))
    within = Window.partitionBy(group, "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(starts, [group, "range"])
            .withColumn(name, F.col("range_start") + F.coalesce(F.sum(value).over(within), F.lit(0))).drop("range_start", "range"))
