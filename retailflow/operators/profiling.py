"""Profiling of the raw tables: date ranges, volumes, key coverage, NULLs.

Every profile aggregates before it joins, so the joins see one row per key
value instead of one row per fact row, and a hot key costs one row per map
task after partial aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def calendar_head(calendar: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` earliest calendar days with their keys (a top-k, not a sample)."""
    return calendar.select("cal_dt", "d_date_sk").orderBy("cal_dt").limit(n)


def date_coverage(facts: dict[str, tuple[DataFrame, str]], calendar: DataFrame) -> DataFrame:
    """First and last date key of each fact, with their calendar dates.

    ``facts`` maps a label to (table, date key column). Each table is scanned
    once for one min/max aggregate; the calendar lookups join three rows.
    """
    spans = [df.agg(F.min(key).cast("bigint").alias("min_date_sk"),
                    F.max(key).cast("bigint").alias("max_date_sk"))
               .select(F.lit(label).alias("fact"), "min_date_sk", "max_date_sk")
             for label, (df, key) in facts.items()]
    span = reduce(DataFrame.unionByName, spans)
    lo = calendar.select(F.col("d_date_sk").alias("lo_sk"), F.col("cal_dt").alias("min_cal_dt"))
    hi = calendar.select(F.col("d_date_sk").alias("hi_sk"), F.col("cal_dt").alias("max_cal_dt"))
    return (span.join(lo, span["min_date_sk"] == lo["lo_sk"], "left")
                .join(hi, span["max_date_sk"] == hi["hi_sk"], "left")
                .select("fact", "min_date_sk", "max_date_sk", "min_cal_dt", "max_cal_dt"))


def rows_per_key(df: DataFrame, key: str, label_col: str, label: str) -> DataFrame:
    """Row count per value of ``key`` (NULL a value of its own), labelled."""
    return (df.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(label).alias(label_col), "key", "rows"))


def latest_daily_volume(channels: dict[str, tuple[DataFrame, str]], calendar: DataFrame,
                        n: int = 10) -> DataFrame:
    """Rows per calendar date for each channel's ``n`` latest dates.

    Rows are counted per date key first (partial aggregation), joined to the
    calendar, and ranked per channel over at most one row per calendar day.
    """
    counts = reduce(DataFrame.unionByName,
                    [rows_per_key(df, key, "channel", label) for label, (df, key) in channels.items()])
    dated = counts.join(calendar.select("d_date_sk", "cal_dt"),
                        counts["key"] == calendar["d_date_sk"], "inner")
    rank = F.row_number().over(Window.partitionBy("channel").orderBy(F.col("cal_dt").desc()))
    return (dated.withColumn("rank", rank).where(F.col("rank") <= n)
                 .select("channel", "cal_dt", "d_date_sk", F.col("rows").alias("row_count")))


def key_counts(df: DataFrame, links: dict[str, str]) -> DataFrame:
    """``(link, key, rows)`` for several key columns of one table in one pass.

    The key columns are unpivoted and counted per value, so a table is read
    once however many of its columns are profiled.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(link).alias("link"), F.col(column).cast("bigint").alias("key"))
        for link, column in links.items()])).alias("k")).select("k.link", "k.key")
    return stacked.groupBy("link", "key").agg(F.count(F.lit(1)).alias("rows"))


def dimension_key_table(dimension_keys: dict[str, DataFrame]) -> DataFrame:
    """``(dim, key)``: the distinct non-NULL keys of each dimension, labelled."""
    return reduce(DataFrame.unionByName, [
        d.select(F.lit(dim).alias("dim"), F.col(d.columns[0]).cast("bigint").alias("key"))
        for dim, d in dimension_keys.items()]).where(F.col("key").isNotNull()).distinct()


def _with_dimension(key_rows: DataFrame, link_dimension: dict[str, str]) -> DataFrame:
    lookup = F.create_map(*[F.lit(x) for pair in link_dimension.items() for x in pair])
    return key_rows.withColumn("dim", lookup[F.col("link")])


def relationship_coverage(key_rows: DataFrame, link_dimension: dict[str, str],
                          dimension_keys: dict[str, DataFrame]) -> DataFrame:
    """Per link: all rows, NULL keys, keys found in the dimension, keys not found.

    ``key_rows`` is ``(link, key, rows)``; ``link_dimension`` names each
    link's dimension and ``dimension_keys`` gives each dimension's keys
    (repeats allowed: they do not multiply counts).
    """
    dims = dimension_key_table(dimension_keys).withColumn("found", F.lit(True))
    joined = _with_dimension(key_rows, link_dimension).join(dims, ["dim", "key"], "left")
    return joined.groupBy("link").agg(
        F.sum("rows").cast("bigint").alias("fact_rows"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("rows"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce(F.sum(F.when(F.col("found"), F.col("rows"))), F.lit(0)).cast("bigint").alias("matched_rows"),
        F.coalesce(F.sum(F.when(F.col("key").isNotNull() & F.col("found").isNull(), F.col("rows"))),
                   F.lit(0)).cast("bigint").alias("unmatched_rows"),
    )


def probe_relationship_sample(links: dict[str, tuple[DataFrame, DataFrame]], n: int = 5) -> DataFrame:
    """Up to ``n`` fact rows per link whose key exists in the dimension.

    ``links`` maps a link to two one-column tables, the fact's and the dimension's
    keys. Each link is a semi join under a limit, so tasks stop at ``n`` matches.
    """
    key = lambda table: table.select(F.col(table.columns[0]).cast("bigint").alias("key_value"))
    return reduce(DataFrame.unionByName, [
        key(fact).join(key(dimension), "key_value", "left_semi").limit(n).select(F.lit(link).alias("link"), "key_value")
        for link, (fact, dimension) in links.items()])


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """NULLs per column and rows per table, one aggregate pass per table."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")] + [
            F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
        wide = df.agg(*aggs)
        long = wide.select(F.col("__rows").alias("row_count"), F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_count"))
            for c in df.columns])).alias("c"))
        parts.append(long.select(F.lit(name).alias("table_name"), "c.column_name", "c.null_count",
                                 F.col("row_count").cast("bigint").alias("row_count")))
    return reduce(DataFrame.unionByName, parts)


def item_cadence(item_sk: int, inventory: DataFrame, channels: dict[str, tuple[DataFrame, str, str]],
                 items: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct (date, week) on which one item was counted or sold, per source.

    ``channels`` maps a source label to (table, item column, date column).
    Sales count only when the item exists in the item table.
    """
    cal = calendar.select("d_date_sk", "cal_dt", "wk_num")
    parts = [inventory.where(F.col("inv_item_sk") == item_sk)
                      .select(F.lit("inventory").alias("source"), F.col("inv_date_sk").alias("day"))]
    known = items.where(F.col("i_item_sk") == item_sk).select("i_item_sk").distinct()
    for label, (df, item_col, date_col) in channels.items():
        sold = (df.where(F.col(item_col) == item_sk)
                  .join(known, F.col(item_col) == known["i_item_sk"], "left_semi")
                  .select(F.lit(label).alias("source"), F.col(date_col).alias("day")))
        parts.append(sold)
    days = reduce(DataFrame.unionByName, parts).distinct()
    return days.join(cal, days["day"] == cal["d_date_sk"], "inner").select("source", "cal_dt", "wk_num").distinct()


def orphan_keys(channels: dict[str, tuple[DataFrame, dict[str, str]]],
                dimension_keys: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL keys of the sales tables that have no row in their dimension.

    ``channels`` maps a label to (table, {key kind: column});
    ``dimension_keys`` maps a key kind to a one-column DataFrame of keys.
    """
    counted = []
    for label, (df, columns) in channels.items():
        kc = key_counts(df, columns).where(F.col("key").isNotNull())
        counted.append(kc.select(F.lit(label).alias("channel"), F.col("link").alias("key_kind"),
                                 "key", "rows"))
    keys = reduce(DataFrame.unionByName, counted)
    dims = reduce(DataFrame.unionByName, [
        d.select(F.lit(kind).alias("key_kind"), F.col(d.columns[0]).cast("bigint").alias("key"))
        for kind, d in dimension_keys.items()]).distinct()
    return (keys.join(dims, ["key_kind", "key"], "left_anti")
                .select("channel", "key_kind", F.col("key").alias("key_value"),
                        F.col("rows").cast("bigint").alias("rows")))
