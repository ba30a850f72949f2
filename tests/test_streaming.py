"""Streaming jobs: results equal the batch jobs after a stop, a restart and a
replayed batch."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from retailflow.functions.measures import utc_day_key
from retailflow.plans import customers as C
from retailflow.plans import facts
from retailflow.plans import incremental as I
from retailflow.plans.context import JobContext
from retailflow.sources import inventory_files as inv
from retailflow.streaming import jobs
from retailflow.streaming.sources import csv_file_stream, table_stream


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _land_parquet(spark, df, folder, name):
    """Write one Parquet file into a landing folder, types as in Spark."""
    pq.write_table(df.toArrow(), os.path.join(folder, name))


def _split_by_arrival(spark, small):
    cs = spark.read.parquet(f"{small}/catalog_sales.parquet")
    ws = spark.read.parquet(f"{small}/web_sales.parquet")
    keys = sorted(r[0] for r in cs.select(utc_day_key("loaded_at")).union(ws.select(utc_day_key("loaded_at")))
                  .distinct().collect())
    cut = keys[len(keys) // 2]
    return cs, ws, cut


def test_inventory_file_stream_restart_and_replay(spark, small, tmp_path):
    feed = spark.read.parquet(f"{small}/inventory_feed.parquet").collect()
    landing = tmp_path / "landing"
    landing.mkdir()
    ctx = JobContext.open(spark, small, "test-stream-inv")
    for i, row in enumerate(feed):
        (landing / f"file{i}.csv").write_text(row["content"])
        if i == 1:
            jobs.land_inventory_files(ctx, csv_file_stream(spark, str(landing), max_files=1))
    jobs.land_inventory_files(ctx, csv_file_stream(spark, str(landing), max_files=1))
    all_files = spark.createDataFrame([(r["file_path"], r["modified_at"], r["content"]) for r in feed],
                                      "file_path string, modified_at timestamp, content string")
    want = _multiset(inv.parse_inventory(all_files))
    assert _multiset(jobs.landed_inventory(ctx)) == want
    # Replaying the first batch (the first file) changes nothing.
    batch0 = ctx.store.read(jobs.INVENTORY_LANDED).where(F.col(jobs.BATCH) == 0).count()
    jobs.inventory_file_batch(ctx)(spark.createDataFrame(
        [(str(landing / "file0.csv"), feed[0]["modified_at"], feed[0]["content"])],
        "file_path string, modified_at timestamp, content string"), 0)
    assert ctx.store.read(jobs.INVENTORY_LANDED).where(F.col(jobs.BATCH) == 0).count() == batch0
    assert _multiset(jobs.landed_inventory(ctx)) == want


def test_sales_streams_restart(spark, small, tmp_path):
    cs, ws, cut = _split_by_arrival(spark, small)
    landing = str(tmp_path)
    arrival = utc_day_key("loaded_at")
    _land_parquet(spark, cs.where(arrival < cut), landing, "catalog_sales-1.parquet")
    _land_parquet(spark, ws.where(arrival < cut), landing, "web_sales-1.parquet")
    quarantine_ctx = JobContext.open(spark, small, "test-stream-quarantine")
    facts_ctx = JobContext.open(spark, small, "test-stream-facts")
    raw = facts_ctx.raw

    def run():
        cat, web = table_stream(spark, landing, "catalog_sales"), table_stream(spark, landing, "web_sales")
        jobs.quarantine_sales(quarantine_ctx, cat, web)
        cat, web = table_stream(spark, landing, "catalog_sales"), table_stream(spark, landing, "web_sales")
        jobs.refresh_sales_facts(facts_ctx, cat, web, raw.date_dim, raw.inventory)

    run()
    _land_parquet(spark, cs.where(arrival >= cut), landing, "catalog_sales-2.parquet")
    _land_parquet(spark, ws.where(arrival >= cut), landing, "web_sales-2.parquet")
    run()

    from retailflow.plans import reports
    clean = quarantine_ctx.store.read(jobs.SALES_CLEAN).drop(jobs.BATCH)
    assert _multiset(clean) == _multiset(facts.conformed_sales_lines(spark, small))
    dropped = quarantine_ctx.store.read(jobs.SALES_QUARANTINE).drop(jobs.BATCH)
    assert _multiset(dropped) == _multiset(reports.invalid_sales_lines(spark, small))

    replay_ctx = JobContext.open(spark, small, "test-stream-replay")
    I.replay_by_arrival(replay_ctx)
    tables = ((facts.DAILY_TABLE, facts.DAILY_SALES_COLUMNS),
              (facts.WEEKLY_TABLE, facts.WEEKLY_SALES_INVENTORY_COLUMNS))
    for table, cols in tables:
        assert _multiset(facts_ctx.store.read(table).select(*cols)) == \
            _multiset(replay_ctx.store.read(table).select(*cols))

    # Replaying the first batch after the second changes neither fact.
    from retailflow.operators.sales import conform_channel
    first_batch = conform_channel(spark.read.parquet(f"{landing}/catalog_sales-1.parquet"), "catalog").unionByName(
        conform_channel(spark.read.parquet(f"{landing}/web_sales-1.parquet"), "web"))
    before = {t: _multiset(facts_ctx.store.read(t).select(*c)) for t, c in tables}
    jobs.sales_fact_batch(facts_ctx, raw.date_dim, raw.inventory)(first_batch, 0)
    for table, cols in tables:
        assert _multiset(facts_ctx.store.read(table).select(*cols)) == before[table]


def test_customer_stream_restart_and_replay(spark, small, tmp_path):
    extracts = spark.read.parquet(f"{small}/customer_extract.parquet")
    dates = sorted(r[0] for r in extracts.select("extract_date").distinct().collect())
    landing = str(tmp_path)
    ctx = JobContext.open(spark, small, "test-stream-customers")
    _land_parquet(spark, extracts.where(F.col("extract_date") < dates[3]), landing, "customer_extract-1.parquet")
    jobs.refresh_customers(ctx, table_stream(spark, landing, "customer_extract"))
    _land_parquet(spark, extracts.where(F.col("extract_date") >= dates[3]), landing, "customer_extract-2.parquet")
    jobs.refresh_customers(ctx, table_stream(spark, landing, "customer_extract"))
    table = C.SNAPSHOT_TABLE["literal"]
    got = _multiset(ctx.store.read(table).select(*C.SNAPSHOT_COLUMNS))
    assert got == _multiset(C.scd2_customer_snapshot(spark, small))
    # A replayed batch reuses the staged steps: nothing is added or restamped.
    jobs.customer_batch(ctx)(extracts.where(F.col("extract_date") >= dates[3]), 1)
    assert _multiset(ctx.store.read(table).select(*C.SNAPSHOT_COLUMNS)) == got
    assert ctx.store.read(C.DIMENSION_TABLE).count() == len(got)


def test_table_of_part_files_is_streamed(spark, tmp_path):
    from retailflow.streaming.sources import table_stream

    spark.range(10).repartition(3).write.parquet(f"{tmp_path}/numbers.parquet")
    query = (table_stream(spark, str(tmp_path), "numbers").writeStream.format("memory").queryName("numbers_seen")
             .option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("numbers_seen").count() == 10


def test_sales_days_split_over_batches_out_of_order(spark, small):
    from retailflow.operators.sales import conform_channel

    cs, ws, cut = _split_by_arrival(spark, small)
    arrival = utc_day_key("loaded_at")
    catalog, web = conform_channel(cs, "catalog"), conform_channel(ws, "web")
    ctx = JobContext.open(spark, small, "test-stream-split-days")
    handle = jobs.sales_fact_batch(ctx, ctx.raw.date_dim, ctx.raw.inventory)
    batches = [web.where(arrival >= cut), catalog.where(arrival < cut), catalog.where(arrival >= cut),
               web.where(arrival < cut)]
    for batch_id, lines in enumerate(batches):
        handle(lines, batch_id)
    replay = JobContext.open(spark, small, "test-stream-split-days-replay")
    I.replay_by_arrival(replay)
    for table, cols in ((facts.DAILY_TABLE, facts.DAILY_SALES_COLUMNS),
                        (facts.WEEKLY_TABLE, facts.WEEKLY_SALES_INVENTORY_COLUMNS)):
        assert _multiset(ctx.store.read(table).select(*cols)) == _multiset(replay.store.read(table).select(*cols))


def test_customer_dates_split_out_of_order_and_delivered_again(spark, small):
    extracts = spark.read.parquet(f"{small}/customer_extract.parquet")
    dates = C.extract_dates(extracts)
    day, key = F.col("extract_date"), F.col("c_customer_sk")
    ctx = JobContext.open(spark, small, "test-stream-split-extracts")
    handle = jobs.customer_batch(ctx)
    handle(extracts.where((day == dates[1]) & (key % 2 == 0)), 0)
    handle(extracts.where(day.isin(dates[0], dates[2])), 1)
    handle(extracts.where((day > dates[2]) | ((day == dates[1]) & (key % 2 == 1))), 2)
    want = _multiset(C.scd2_customer_snapshot(spark, small))
    table = C.SNAPSHOT_TABLE["literal"]
    assert _multiset(ctx.store.read(table).select(*C.SNAPSHOT_COLUMNS)) == want
    handle(extracts.where(day == dates[0]), 3)
    assert _multiset(ctx.store.read(table).select(*C.SNAPSHOT_COLUMNS)) == want


def test_low_stock_alerts_with_other_batches_a_stop_and_a_replay(spark, small, tmp_path):
    """Files cut within landing times, read one at a time, with a stop in between: the alerts of one big batch."""
    from oracle import assert_same

    from retailflow.operators.sales import conform_channel
    from retailflow.plans import streams

    assert_same(streams.stream_low_stock_alerts(spark, small), streams.LOW_STOCK_ALERTS_SQL, small)
    landing, ctx = str(tmp_path), JobContext.open(spark, small, "test-stream-alerts")
    calendar, inventory = ctx.raw.date_dim, ctx.raw.inventory
    parts = {"catalog_sales": 4, "web_sales": 3}
    for part in range(4):
        for table, count in parts.items():
            if part < count:
                lines = spark.read.parquet(f"{small}/{table}.parquet").orderBy("loaded_at")
                size = -(-lines.count() // count)
                _land_parquet(spark, lines.offset(part * size).limit(size), landing, f"{table}-{part}.parquet")
        if part in (1, 3):
            streamed = (table_stream(spark, landing, table, max_files=1) for table in parts)
            jobs.watch_low_stock(ctx, *streamed, calendar, inventory)
    alerts = jobs.low_stock_alerts(ctx, calendar, inventory)
    assert_same(alerts, streams.LOW_STOCK_ALERTS_SQL, small)
    raised = ctx.store.read(jobs.LOW_STOCK_ALERTS)
    before, batches = _multiset(raised), {row[0] for row in raised.select(jobs.BATCH).distinct().collect()}
    assert len(batches) > 1
    last = max(batches)
    replayed = [conform_channel(spark.read.parquet(f"{landing}/{table}-{last}.parquet"), table.split("_")[0])
                for table, count in parts.items() if last < count]
    jobs.low_stock_batch(ctx, calendar, inventory)(replayed[0] if len(replayed) == 1 else replayed[0].unionByName(replayed[1]), last)
    assert _multiset(ctx.store.read(jobs.LOW_STOCK_ALERTS)) == before
