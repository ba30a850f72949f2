"""Attribute sales to the customer version that was valid on the day of sale.

An as-of join without pairs of lines and versions. Lines are summed per customer and
day; the history is flattened into points at which another version starts to apply; and
both are merged in one pass per customer, ordered by day. A customer has at most one
summed row and two such points for each day, however many lines it bought.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.measures import cents_to_double


def version_changes(history: DataFrame) -> DataFrame:
    """(customer_sk, day, version): from ``day`` on the customer's version is the one that
    started on ``version.start_date``, or none if that is NULL.

    ``history`` has customer_sk, start_date and end_date. Ranges may overlap: the latest start among the
    ranges that hold a day wins, so an earlier version can apply again when a later one ends.
    """
    never = F.lit("9999-12-31").cast("date")
    versions = history.groupBy("customer_sk", "start_date").agg(F.max(F.coalesce("end_date", never)).alias("end_date"))
    of_customer = versions.groupBy("customer_sk").agg(F.collect_list(F.struct("start_date", "end_date")).alias("versions"))
    days = F.array_distinct(F.flatten(F.transform("versions", lambda v: F.array(v["start_date"], v["end_date"]))))
    valid = lambda day: F.filter("versions", lambda v: (v["start_date"] <= day) & (v["end_date"] > day))
    return of_customer.select("customer_sk", F.inline(F.transform(days, lambda day: F.struct(
        day.alias("day"), F.struct(F.array_max(F.transform(valid(day), lambda v: v["start_date"])).alias("start_date")).alias("version")))))


def sales_by_version(lines: DataFrame, history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Lines, quantity and amount per customer version.

    ``lines`` has customer_sk, sold_date_sk, quantity and amt_cents. Lines without a valid version, on a
    day that the calendar lacks or of an unknown customer have a NULL start_date.
    """
    sums = [F.sum(c).alias(c) for c in ("lines", "quantity", "amt_cents")]
    days = calendar.select(F.col("d_date_sk").alias("sold_date_sk"), F.col("cal_dt").alias("day"))
    sold = (lines.withColumn("lines", F.lit(1)).groupBy("customer_sk", "sold_date_sk").agg(*sums)
            .join(days, "sold_date_sk", "left").drop("sold_date_sk"))
    merged = sold.unionByName(version_changes(history), allowMissingColumns=True)
    # On the same day a change comes before the sales; a NULL day comes before all changes.
    so_far = (Window.partitionBy("customer_sk").orderBy("day", F.col("version").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = merged.withColumn("start_date", F.last("version", ignorenulls=True).over(so_far)["start_date"])
    return (found.where("lines is not null").groupBy("customer_sk", "start_date").agg(*sums)
            .select("customer_sk", "start_date", "lines", "quantity", cents_to_double("amt_cents").alias("sales_amt")))
