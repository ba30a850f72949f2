"""Incremental refresh of the daily and weekly facts, replayed over arrival days.

The daily refresh, run once per arrival day ``b``, reads the daily fact's
high-water mark ``h`` (its largest sold day, 0 when empty), removes day ``h``
and appends the days from ``h`` on, recomputed from the lines landed by
``b``. The weekly refresh then does the same per week from the daily table.

Running those steps one arrival day at a time is a long chain of small jobs.
The same result follows from two facts about the steps, so a whole run of
arrival days is computed in one set-based pass:

* The daily mark before arrival day ``a`` is ``M(a)``: the largest counted
  sold day among lines that landed before ``a`` (or the stored mark). A line
  sold on day ``d`` that lands on day ``a`` is counted exactly when
  ``d >= M(a)``; otherwise its day was closed before it landed and no later
  step reopens it. Each day's rows come from the last step that rewrote it.
* A week's daily rows never change after the last weekly step that
  rewrote that week: a later weekly mark above the week means the daily
  mark has passed the week's last day. So every week from the stored weekly
  mark on ends up as the weekly computation over the final daily rows,
  including a week that a refresh emptied (it has no positive row and
  disappears) and the weeks a falling-back mark recomputes (they come out as
  stored). This relies on Sunday-started calendar weeks, which the calendar
  check verifies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def arrival_schedule(lines: DataFrame, first_step_key: int, stored_mark: int) -> DataFrame:
    """One row per arrival day: ``arrival_key``, ``step`` and ``mark``.

    ``lines`` are all landed sales lines with ``arrival_key`` (day key of the
    landing date), ``sold_date_sk`` and ``counted``. Arrival days from
    ``first_step_key`` on are the steps of this run, numbered from 1; earlier
    days are step 0 (already applied). ``mark`` is the daily high-water mark
    in force when the day's step runs. The table has one row per arrival day,
    so the ordered window over it is small whatever the data volume.
    """
    per_day = arrival_maxima(lines)
    in_run = F.col("arrival_key") >= F.lit(first_step_key)
    steps = Window.orderBy("arrival_key")
    return (marks_per_arrival(per_day, stored_mark)
            .withColumn("step", F.when(in_run, F.sum(F.when(in_run, 1).otherwise(0)).over(steps))
                                  .otherwise(F.lit(0)).cast("int"))
            .select("arrival_key", "step", "mark"))


def arrival_maxima(lines: DataFrame) -> DataFrame:
    """The largest counted sold day (``day_max``) per arrival day."""
    return lines.groupBy("arrival_key").agg(
        F.max(F.when(F.col("counted"), F.col("sold_date_sk"))).alias("day_max"))


def marks_per_arrival(maxima: DataFrame, stored_mark: int = 0) -> DataFrame:
    """``arrival_key`` and the daily ``mark`` in force when that day's refresh runs.

    ``maxima`` has one row per arrival day, whatever the data volume."""
    earlier = Window.orderBy("arrival_key").rowsBetween(Window.unboundedPreceding, -1)
    return maxima.select("arrival_key", F.greatest(
        F.lit(stored_mark).cast("bigint"),
        F.coalesce(F.max("day_max").over(earlier), F.lit(0)).cast("bigint")).alias("mark"))


def refreshed_lines(lines: DataFrame, schedule: DataFrame, stored_mark: int) -> DataFrame:
    """Counted lines that the replayed refresh counts on days from the stored
    mark on.

    The schedule has one row per arrival day of the run and is broadcast.
    Lines that landed before the run are on days up to the stored mark, so
    only those on the mark's own day reach this filter, and they count.
    """
    counted = lines.where(F.col("counted") & (F.col("sold_date_sk") >= F.lit(stored_mark)))
    joined = counted.join(F.broadcast(schedule), "arrival_key", "left")
    mark = F.coalesce(F.col("mark"), F.lit(stored_mark))
    return joined.where(F.col("sold_date_sk") >= mark).drop("mark", "step", "counted", "loaded_at")


def missed_lines(lines: DataFrame, schedule: DataFrame) -> DataFrame:
    """Counted lines whose day was already closed when they landed."""
    joined = lines.where(F.col("counted")).join(F.broadcast(schedule), "arrival_key")
    return joined.where(F.col("sold_date_sk") < F.col("mark")).drop("mark", "counted")
