"""The customer dimension and the analyses of the customer history."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.measures import wall_clock
from retailflow.operators.lookups import left_lookup
from retailflow.operators.scd2 import KEY, VALUE_COLUMNS
from retailflow.schemas import (
    ADDRESS_COLUMNS,
    CUSTOMER_COLUMNS,
    DEMOGRAPHIC_COLUMNS,
    HOUSEHOLD_COLUMNS,
    INCOME_BAND_COLUMNS,
)

DIMENSION_COLUMNS = (CUSTOMER_COLUMNS + ADDRESS_COLUMNS + DEMOGRAPHIC_COLUMNS + HOUSEHOLD_COLUMNS
                     + INCOME_BAND_COLUMNS + ["start_date", "end_date"])


def denormalize_customer(snapshot: DataFrame, addresses: DataFrame, demographics: DataFrame,
                         households: DataFrame, bands: DataFrame) -> DataFrame:
    """Every customer version widened with today's lookup rows (45 columns).

    Four left joins on the version's current ids; the income band is reached
    through the household. A NULL or unknown id gives NULL lookup columns.
    Lookups that grow with the customers are joined by a shuffle: small as files, they
    would pass through the driver many times larger, at every rebuild. NULL ids are
    spread instead of sharing one partition. The widest lookup comes last.
    """
    ca = addresses.select("ca_address_sk", *ADDRESS_COLUMNS).hint("merge")
    cd = demographics.select("cd_demo_sk", *DEMOGRAPHIC_COLUMNS).hint("merge")
    hd = households.select("hd_demo_sk", *HOUSEHOLD_COLUMNS).hint("merge")
    ib = bands.select("ib_income_band_sk", *INCOME_BAND_COLUMNS)
    wide = left_lookup(snapshot, hd, "c_current_hdemo_sk", "hd_demo_sk", [KEY, "start_date"])
    wide = left_lookup(wide, ib, "hd_income_band_sk", "ib_income_band_sk", [KEY, "start_date"])
    wide = left_lookup(wide, cd, "c_current_cdemo_sk", "cd_demo_sk", [KEY, "start_date"])
    wide = left_lookup(wide, ca, "c_current_addr_sk", "ca_address_sk", [KEY, "start_date"])
    return wide.select(*DIMENSION_COLUMNS)


def current_versions(dim: DataFrame) -> DataFrame:
    """Open versions: rows with no end date."""
    return dim.where(F.col("end_date").isNull())


def version_counts(snapshot: DataFrame) -> DataFrame:
    """Versions per customer: all, open and closed."""
    return snapshot.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("end_date").isNull()).alias("open_versions"),
        F.count_if(F.col("end_date").isNotNull()).alias("closed_versions"))


def history_anomalies(snapshot: DataFrame) -> DataFrame:
    """Customers whose history breaks type-2 rules, one row per anomaly.

    Overlaps are found without pairing rows: ordered by start, a non-empty
    range overlaps an earlier one exactly when it starts before the latest
    end seen so far (a NULL end counts as unbounded). The window runs per
    customer, over that customer's versions only.
    """
    far = wall_clock(dt.datetime(9999, 12, 31))
    ranges = (snapshot.select(KEY, "start_date", F.coalesce("end_date", far).alias("stop"))
                      .where(F.col("start_date") < F.col("stop")))
    before = (Window.partitionBy(KEY).orderBy("start_date", "stop")
                    .rowsBetween(Window.unboundedPreceding, -1))
    overlaps = (ranges.withColumn("prev_stop", F.max("stop").over(before))
                      .where(F.col("start_date") < F.col("prev_stop"))
                      .select(KEY).distinct().withColumn("overlap", F.lit(True)))
    counts = version_counts(snapshot).join(overlaps, KEY, "left")
    tagged = counts.select(KEY, F.col("versions"), F.explode(F.array(
        F.when(F.col("open_versions") == 0, F.lit("no_open_version")),
        F.when(F.col("open_versions") > 1, F.lit("several_open_versions")),
        F.when(F.col("overlap"), F.lit("overlapping_versions")))).alias("anomaly"))
    return tagged.where(F.col("anomaly").isNotNull()).select(KEY, "anomaly", "versions")


def versions_as_of(snapshot: DataFrame, instant: dt.datetime) -> DataFrame:
    """The version of each customer valid at ``instant``."""
    t = wall_clock(instant)
    valid = (F.col("start_date") <= t) & (F.col("end_date").isNull() | (F.col("end_date") > t))
    return snapshot.where(valid).select(KEY, "c_email_address", "c_current_addr_sk",
                                        "start_date", "end_date")


def customers_by_income_band(dim: DataFrame) -> DataFrame:
    """Open versions per income band; unknown bands form the NULL group."""
    return (current_versions(dim).groupBy("ib_lower_bound", "ib_upper_bound")
                                 .agg(F.count(F.lit(1)).alias("customers")))


def changes_between_extracts(extracts: DataFrame) -> DataFrame:
    """New, gone and changed customers between each extract and the one before.

    Each extract is reduced to one row per key (clashing keys are dropped
    from both sides of the comparison). Each extract date is paired with the
    previous one through a small table of dates, and the two extracts are
    full-outer joined on (later date, key).
    """
    dated = extracts.select(*CUSTOMER_COLUMNS, "extract_date")
    row = F.struct(*[F.col(c) for c in VALUE_COLUMNS])
    per_key = dated.groupBy("extract_date", KEY).agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    rows = per_key.select("extract_date", KEY, F.col("lo").alias("v"),
                          F.col("lo").eqNullSafe(F.col("hi")).alias("clean"))
    dates = dated.select("extract_date").distinct()
    pairs = (dates.select("extract_date",
                          F.lag("extract_date").over(Window.orderBy("extract_date")).alias("prev_date"))
                  .where(F.col("prev_date").isNotNull()))
    # One row per extract date, so customers are not shuffled on a handful of dates.
    pairs = F.broadcast(pairs)
    later = (rows.join(pairs.select("extract_date"), "extract_date")
                 .select("extract_date", KEY, F.col("v").alias("new"), F.col("clean").alias("new_clean")))
    earlier = (rows.withColumnRenamed("extract_date", "prev_date")
                   .join(pairs, "prev_date")
                   .select("extract_date", KEY, F.col("v").alias("old"), F.col("clean").alias("old_clean")))
    joined = later.join(earlier, ["extract_date", KEY], "full_outer")
    usable = F.coalesce(F.col("new_clean"), F.lit(True)) & F.coalesce(F.col("old_clean"), F.lit(True))
    changed = F.array_sort(F.filter(F.array(*[
        F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in VALUE_COLUMNS]),
        lambda x: x.isNotNull()))
    kind = (F.when(F.col("old").isNull(), F.lit("new"))
             .when(F.col("new").isNull(), F.lit("gone"))
             .otherwise(F.lit("changed")))
    empty = F.array().cast("array<string>")
    out = joined.where(usable).select(
        "extract_date", KEY, kind.alias("change_kind"),
        F.when(F.col("old").isNotNull() & F.col("new").isNotNull(), changed).otherwise(empty)
         .alias("changed_columns"))
    return out.where((F.col("change_kind") != "changed") | (F.size("changed_columns") > 0))
