"""Triggered streaming jobs: each run processes whatever has landed and stops.

Progress lives in a checkpoint under the store's root. Every sink is written
idempotently per micro-batch (the batch id is a partition that a replay
overwrites), so a batch replayed after a failure changes nothing, and a
restart resumes after the last committed batch.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from retailflow.operators.incremental import PERIOD_COLUMN, period_of, period_value
from retailflow.operators.refresh import arrival_maxima, marks_per_arrival
from retailflow.operators.sales import CHANNEL_PREFIX, conform_channel, counted_lines, drop_reason, is_counted
from retailflow.operators.weekly import WEEK_KEYS, first_shortages, running_quantities, week_block, weekly_stock
from retailflow.plans import customers as cust_jobs
from retailflow.plans.context import JobContext
from retailflow.plans.incremental import line_arrivals, rebuild_facts_since
from retailflow.sources import inventory_files as inv

BATCH = "batch_id"
INVENTORY_LANDED = "raw.inventory_landed"
INVENTORY_QUARANTINE = "raw.inventory_quarantine"
SALES_CLEAN = "raw.sales_clean"
SALES_QUARANTINE = "raw.sales_quarantine"
SALES_LANDED = "raw.sales_lines_landed"
SALES_ARRIVALS = "raw.sales_arrivals"
WEEK_QUANTITIES = "intermediate.week_quantities"
WEEK_ARRIVALS = "intermediate.week_arrivals"
LOW_STOCK_ALERTS = "analytics.low_stock_alerts"
EXTRACTS_LANDED = "raw.customer_extracts_landed"
EXTRACT_DIGESTS = "raw.customer_extract_digests"


def _by_batch(ctx: JobContext, df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows as the partition of its batch id; a
    replay of the batch replaces that partition."""
    ctx.store.write_partition(df, table, BATCH, batch_id)


def _run(stream: DataFrame, handler, checkpoint: str) -> StreamingQuery:
    query = (stream.writeStream.foreachBatch(handler)
                   .option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def checkpoint_path(ctx: JobContext, job: str) -> str:
    return f"{ctx.store.root}/_checkpoints/{job}"


# -- inventory files ------------------------------------------------------------

def inventory_file_batch(ctx: JobContext):
    """The per-batch handler: land the rows of valid files, quarantine the rest."""
    def handle(files: DataFrame, batch_id: int) -> None:
        _by_batch(ctx, inv.parse_inventory(files), INVENTORY_LANDED, batch_id)
        _by_batch(ctx, inv.rejected_files(files), INVENTORY_QUARANTINE, batch_id)
    return handle


def land_inventory_files(ctx: JobContext, files: DataFrame) -> StreamingQuery:
    """Land inventory CSV files from a stream of ``(file_path, modified_at, content)``."""
    return _run(files, inventory_file_batch(ctx), checkpoint_path(ctx, "inventory_files"))


def landed_inventory(ctx: JobContext) -> DataFrame:
    return ctx.store.read(INVENTORY_LANDED).drop(BATCH)


# -- sales quarantine -------------------------------------------------------------

def sales_quarantine_batch(ctx: JobContext):
    """The per-batch handler: counted lines to the clean sink, the others to
    the quarantine with their reason."""
    def handle(lines: DataFrame, batch_id: int) -> None:
        clean = counted_lines(lines).select("channel", "warehouse_sk", "item_sk", "sold_date_sk",
                                            "quantity", "sales_amt", "net_profit")
        dropped = lines.where(~is_counted()).select("channel", "order_number", "item_sk", "loaded_at",
                                                   drop_reason().alias("reason"))
        _by_batch(ctx, clean, SALES_CLEAN, batch_id)
        _by_batch(ctx, dropped, SALES_QUARANTINE, batch_id)
    return handle


def quarantine_sales(ctx: JobContext, catalog: DataFrame, web: DataFrame) -> StreamingQuery:
    """Validate both sales streams as they land."""
    lines = conform_channel(catalog, "catalog").unionByName(conform_channel(web, "web"))
    return _run(lines, sales_quarantine_batch(ctx), checkpoint_path(ctx, "sales_quarantine"))


# -- sales facts ----------------------------------------------------------------------

def sales_fact_batch(ctx: JobContext, calendar: DataFrame, inventory: DataFrame):
    """The per-batch handler: land the batch's lines, then bring the daily and
    weekly facts to what one refresh per whole arrival day would leave.

    A day's lines may come in several batches, late or repeated. The largest
    counted sold day of each arrival day is kept in a small table, so the
    refresh restarts from the mark that held before the batch's earliest
    arrival day and rewrites the periods from there on. A replayed batch
    lands the same lines again under its own batch id and changes nothing.
    """
    def handle(lines: DataFrame, batch_id: int) -> None:
        store = ctx.store
        # Landed lines are also partitioned by sold period, so the refresh
        # opens only the folders of the periods that it rewrites.
        lines = lines.withColumn(PERIOD_COLUMN, period_of("sold_date_sk"))
        store.write_partition(lines, SALES_LANDED, BATCH, batch_id, partition_by=[PERIOD_COLUMN])
        landed = store.read(SALES_LANDED, StructType([*lines.schema.fields, StructField(BATCH, LongType())]))
        new = line_arrivals(landed.where(F.col(BATCH) == batch_id))
        _by_batch(ctx, arrival_maxima(new), SALES_ARRIVALS, batch_id)
        arrivals = store.read(SALES_ARRIVALS, f"arrival_key bigint, day_max bigint, {BATCH} bigint")
        first = arrivals.where(F.col(BATCH) == batch_id).agg(F.min("arrival_key")).first()[0]
        if first is None:
            return
        marks = marks_per_arrival(arrivals.groupBy("arrival_key").agg(F.max("day_max").alias("day_max")))
        mark = marks.where(F.col("arrival_key") == first).first()["mark"]
        open_lines = landed.where(F.col(PERIOD_COLUMN) >= period_value(mark))
        rebuild_facts_since(ctx, line_arrivals(open_lines), marks, mark, calendar, inventory)
    return handle


def refresh_sales_facts(ctx: JobContext, catalog: DataFrame, web: DataFrame,
                        calendar: DataFrame, inventory: DataFrame) -> StreamingQuery:
    """Refresh the facts from both sales streams, however their files split the days."""
    lines = conform_channel(catalog, "catalog").unionByName(conform_channel(web, "web"))
    return _run(lines, sales_fact_batch(ctx, calendar, inventory), checkpoint_path(ctx, "sales_facts"))


def landed_sales_lines(ctx: JobContext) -> DataFrame:
    return ctx.store.read(SALES_LANDED).drop(BATCH, PERIOD_COLUMN)


# -- low-stock alerts ----------------------------------------------------------------

WEEKS = "weeks"
ALERT_DDL = ("warehouse_sk bigint, item_sk bigint, sold_yr_num bigint, sold_wk_num bigint, inv_qty_wk bigint, "
             f"alerted_at timestamp, qty_at_alert bigint, {BATCH} bigint")
_QUANTITY_DDL = ("warehouse_sk bigint, item_sk bigint, sold_yr_num bigint, sold_wk_num bigint, loaded_at timestamp, "
                 f"qty bigint, {BATCH} bigint, {WEEKS} bigint")
_ARRIVAL_DDL = f"channel string, {WEEKS} bigint, loaded_at timestamp, {BATCH} bigint"


def _complete_until(arrivals: DataFrame) -> dt.datetime | None:
    """The time before which all lines have landed: each channel has gone on to it or beyond."""
    latest = {row["channel"]: row["latest"] for row in arrivals.groupBy("channel").agg(F.max("loaded_at").alias("latest")).collect()}
    return min(latest.values()) if latest.keys() == CHANNEL_PREFIX.keys() else None


def _due_alerts(ctx: JobContext, stock: DataFrame, batch_id: int | None = None) -> DataFrame:
    """Alerts that earlier batches have not raised: those that ``batch_id`` completes,
    or without one also those that the latest landing times may still change.

    Running quantities start from what landed for a week, so only weeks with new or incomplete landing times are read.
    """
    earlier = F.col(BATCH) < batch_id if batch_id is not None else F.lit(True)
    known = F.col(BATCH) <= batch_id if batch_id is not None else F.lit(True)
    arrivals = ctx.store.read(WEEK_ARRIVALS, _ARRIVAL_DDL).where(known)
    settled = _complete_until(arrivals.where(earlier))
    new = F.lit(True) if settled is None else F.col("loaded_at") >= F.lit(settled)
    if batch_id is not None:
        new = new | (F.col(BATCH) == batch_id)
    weeks = [row[WEEKS] for row in arrivals.where(new).select(WEEKS).distinct().collect()]
    sold = ctx.store.read(WEEK_QUANTITIES, _QUANTITY_DDL).where(known & F.col(WEEKS).isin(weeks))
    running = running_quantities(sold)
    if batch_id is not None:
        until = _complete_until(arrivals)
        running = running.where(F.lit(False) if until is None else F.col("loaded_at") < F.lit(until))
    raised = ctx.store.read(LOW_STOCK_ALERTS, ALERT_DDL).where(earlier).select(*WEEK_KEYS)
    due = first_shortages(running, stock)
    return due.join(raised, [due[key].eqNullSafe(raised[key]) for key in WEEK_KEYS], "left_anti")


def low_stock_batch(ctx: JobContext, calendar: DataFrame, inventory: DataFrame):
    """The per-batch handler: add the batch's quantities to their weeks, then raise each new alert once.

    Lines of one landing time may be split over batches, and one channel may be ahead of the other, so an
    alert is only raised once both channels have gone beyond its time. Weeks keep their
    quantities by batch and landing time; a replayed batch writes the same rows again.
    """
    weeks = calendar.select(F.col("d_date_sk").alias("sold_date_sk"), F.col("yr_num").alias("sold_yr_num"),
                            F.col("wk_num").alias("sold_wk_num"), week_block("yr_num", "wk_num").alias(WEEKS))
    stock = weekly_stock(inventory, calendar)

    def handle(lines: DataFrame, batch_id: int) -> None:
        dated = lines.where(is_counted()).join(weeks, "sold_date_sk")
        sums = dated.groupBy("channel", *WEEK_KEYS, WEEKS, "loaded_at").agg(F.sum("quantity").alias("qty"))
        sums, _ = ctx.store.stage(sums, "week-quantities")
        ctx.store.write_partition(sums.drop("channel"), WEEK_QUANTITIES, BATCH, batch_id, partition_by=[WEEKS])
        _by_batch(ctx, sums.groupBy("channel", WEEKS).agg(F.max("loaded_at").alias("loaded_at")), WEEK_ARRIVALS, batch_id)
        _by_batch(ctx, _due_alerts(ctx, stock, batch_id), LOW_STOCK_ALERTS, batch_id)
    return handle


def watch_low_stock(ctx: JobContext, catalog: DataFrame, web: DataFrame,
                    calendar: DataFrame, inventory: DataFrame) -> StreamingQuery:
    """Raise low-stock alerts as sales land; each channel's lines come in the order of ``loaded_at``."""
    lines = conform_channel(catalog, "catalog").unionByName(conform_channel(web, "web"))
    return _run(lines, low_stock_batch(ctx, calendar, inventory), checkpoint_path(ctx, "low_stock_alerts"))


def low_stock_alerts(ctx: JobContext, calendar: DataFrame, inventory: DataFrame) -> DataFrame:
    """The alerts raised so far, and those that hold if nothing more lands for the latest landing times."""
    raised = ctx.store.read(LOW_STOCK_ALERTS, ALERT_DDL).drop(BATCH)
    return raised.unionByName(_due_alerts(ctx, weekly_stock(inventory, calendar)))


# -- customers -------------------------------------------------------------------------

def step_folder(ctx: JobContext, mode: str, day: dt.date, inputs: str) -> str:
    """Where the snapshot after one extract date is staged. ``inputs`` identifies
    the rows of this and all earlier dates, so a changed date gets a new folder."""
    return f"{ctx.store.root}/_steps/{cust_jobs.SNAPSHOT_TABLE[mode]}/{day.isoformat()}-{inputs}"


def _committed(ctx: JobContext, folder: str) -> bool:
    """Whether a staged step was written completely (its commit marker exists)."""
    try:
        ctx.spark.read.text(f"{folder}/_SUCCESS").count()
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False  # no marker: the step was never staged or did not finish


def _extract_digests(ctx: JobContext, landed: DataFrame, days: list[dt.date]) -> list[tuple[dt.date, str]]:
    """Each landed extract date with a digest of its distinct rows, ascending.
    Only the dates in ``days`` are read; the others keep their stored digest."""
    values = [c for c in landed.columns if c not in (BATCH, "extract_date")]
    for day in days:
        rows = landed.where(F.col("extract_date") == F.lit(day)).select(*values).distinct()
        # The hash skips NULLs, so it also takes where they are.
        row_hash = F.xxhash64(*values, *[F.col(c).isNull() for c in values])
        digest = rows.agg(F.concat_ws("-", F.count(F.lit(1)), F.bit_xor(row_hash)).alias("digest"))
        ctx.store.write_partition(digest, EXTRACT_DIGESTS, "extract_date", day)
    digests = ctx.store.read(EXTRACT_DIGESTS, "digest string, extract_date date")
    return [(r["extract_date"], r["digest"]) for r in digests.orderBy("extract_date").collect()]


def customer_batch(ctx: JobContext, mode: str = "literal"):
    """The per-batch handler: apply the landed extract dates in order.

    A date's rows may come in several batches, late or repeated. Each date's
    merged snapshot is staged under a name that identifies all extract rows
    up to it: dates whose rows are unchanged are reused, and the steps from
    the earliest changed date on are merged again.
    """
    table = cust_jobs.SNAPSHOT_TABLE[mode]
    snapshot_schema = cust_jobs.SNAPSHOT_SCHEMA

    def publish(folder: str) -> None:
        ctx.store.replace_table_as(ctx.spark.read.schema(snapshot_schema).parquet(folder), table)
        cust_jobs.rebuild_customer_dimension(ctx, mode)

    def handle(extracts: DataFrame, batch_id: int) -> None:
        # The history that the store held before the first batch, if any.
        folder = f"{ctx.store.root}/_steps/{table}/start"
        if not _committed(ctx, folder):
            ctx.store.read(table, snapshot_schema).write.mode("overwrite").parquet(folder)
        ctx.store.write_partition(extracts, EXTRACTS_LANDED, BATCH, batch_id, partition_by=["extract_date"])
        landed = ctx.store.read(EXTRACTS_LANDED, StructType([*extracts.schema.fields, StructField(BATCH, LongType())]))
        days = cust_jobs.extract_dates(landed.where(F.col(BATCH) == batch_id))
        inputs, published = "", None
        for day, digest in _extract_digests(ctx, landed, days):
            inputs = hashlib.sha256(f"{inputs} {day} {digest}".encode()).hexdigest()[:16]
            before, folder = folder, step_folder(ctx, mode, day, inputs)
            if not _committed(ctx, folder):
                merged, clashes = cust_jobs.merge_extract(
                    ctx.spark.read.schema(snapshot_schema).parquet(before),
                    landed.where(F.col("extract_date") == F.lit(day)), day, mode)
                ctx.store.write_partition(clashes.drop("extract_date"), f"{table}_rejects", "extract_date", day)
                merged.write.mode("overwrite").parquet(folder)
                publish(folder)
                published = folder
        if published != folder:  # an earlier run may have stopped between staging and publishing
            publish(folder)
    return handle


def refresh_customers(ctx: JobContext, extracts: DataFrame, mode: str = "literal") -> StreamingQuery:
    """Apply customer extracts as they land, in date order however their files split the dates."""
    return _run(extracts, customer_batch(ctx, mode), checkpoint_path(ctx, f"customers_{mode}"))
