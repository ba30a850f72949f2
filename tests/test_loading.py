"""Inventory CSV loading: parsing rules, whole-file rejection, round trips."""

from __future__ import annotations

import datetime as dt
import os

from retailflow.plans import loading as L
from retailflow.plans.context import JobContext
from retailflow.sources import inventory_files as inv

FEED_DDL = "file_path string, modified_at timestamp, content string"
T = dt.datetime(2024, 1, 1)


def _feed(spark, files):
    return spark.createDataFrame([(p, T, c) for p, c in files], FEED_DDL)


def test_line_rules(spark):
    # Made-up files: a clean one, a header, a fifth field, a non-numeric
    # quantity, and one without a final line break.
    files = _feed(spark, [
        ("good.csv", "2449724,1,1,\n2449724,2,1,5\r\n"),
        ("header.csv", "inv_date_sk,inv_item_sk,inv_warehouse_sk,inv_quantity_on_hand\n1,2,3,4\n"),
        ("five.csv", "1,2,3,4\n1,2,3,4,5\n"),
        ("text.csv", "1,2,3,4\n1,2,3,n/a\n"),
        ("nobreak.csv", "7,8,9,-1"),
    ])
    rows = sorted(tuple(r) for r in inv.parse_inventory(files).collect())
    assert rows == sorted([(2449724, 1, 1, None), (2449724, 2, 1, 5), (7, 8, 9, -1)])
    rejected = {r[0]: (r[1], r[2]) for r in inv.rejected_files(files).collect()}
    assert rejected == {"header.csv": (1, "not_integer"), "five.csv": (2, "field_count"),
                        "text.csv": (2, "not_integer")}
    listed = {r[0]: (r[1], r[3]) for r in inv.list_files(files).collect()}
    assert listed["good.csv"] == (len("2449724,1,1,\n2449724,2,1,5\r\n"), 2)
    assert listed["nobreak.csv"][1] == 1


def test_reload_replaces_rows_and_is_repeatable(spark, small):
    ctx = JobContext.open(spark, small, "test-load")
    files = _feed(spark, [("a.csv", "1,1,1,3\n1,1,1,3\n"), ("b.csv", "2,2,2,\n")])
    first = sorted(tuple(r) for r in L.load_inventory(ctx, files).collect())
    second = sorted(tuple(r) for r in L.load_inventory(ctx, files).collect())
    assert first == second == [(1, 1, 1, 3), (1, 1, 1, 3), (2, 2, 2, None)]
    smaller = _feed(spark, [("c.csv", "5,5,5,5\n")])
    assert [tuple(r) for r in L.load_inventory(ctx, smaller).collect()] == [(5, 5, 5, 5)]


def test_folder_round_trip(spark, small, tmp_path):
    lines = ["2449724,1,1,", "2449724,2,1,7", "2449725,3,2,0"]
    (tmp_path / "week1.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "bad.csv").write_text("a,b,c,d\n")
    ctx = JobContext.open(spark, small, "test-folder")
    table = L.load_inventory_from_folder(ctx, str(tmp_path))
    assert sorted(tuple(r) for r in table.collect()) == [(2449724, 1, 1, None), (2449724, 2, 1, 7), (2449725, 3, 2, 0)]
    rejected = [os.path.basename(r[0]) for r in ctx.store.read(L.REJECTED_FILES_TABLE).collect()]
    assert rejected == ["bad.csv"]


def test_feed_on_the_data(spark, medium):
    feed = spark.read.parquet(f"{medium}/inventory_feed.parquet")
    rows = L.load_inventory_csv(spark, medium).count()
    total_lines = sum(r[0] for r in inv.list_files(feed).select("line_count").collect())
    bad = {r[0] for r in L.rejected_inventory_files(spark, medium).collect()}
    good_lines = sum(r[1] for r in inv.list_files(feed).select("file_path", "line_count").collect() if r[0] not in bad)
    assert rows == good_lines <= total_lines


def test_loading_matches_sql(spark, medium):
    from oracle import assert_same
    assert_same(L.list_landing_files(spark, medium), L.LIST_LANDING_FILES_SQL, medium)
    assert_same(L.rejected_inventory_files(spark, medium), L.REJECTED_INVENTORY_FILES_SQL, medium)
    assert_same(L.load_inventory_csv(spark, medium), L.LOAD_INVENTORY_CSV_SQL, medium)


def test_strict_reader(spark, tmp_path):
    import pytest
    good = tmp_path / "good"
    good.mkdir()
    (good / "a.csv").write_text("2449724,1,1,\n2449724,2,1,7\n")
    rows = sorted(tuple(r) for r in inv.read_inventory_csv(spark, str(good)).collect())
    assert rows == [(2449724, 1, 1, None), (2449724, 2, 1, 7)]
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "b.csv").write_text("2449724,1,1,x\n")
    with pytest.raises(Exception):
        inv.read_inventory_csv(spark, str(bad)).collect()


def test_catalog_registration_and_comments(spark, small):
    ctx = JobContext.open(spark, small, "test-catalog")
    files = _feed(spark, [("a.csv", "1,1,1,3\n")])
    L.load_inventory(ctx, files)
    ctx.store.register_table(L.INVENTORY_TABLE)
    ctx.store.comment_on(L.INVENTORY_TABLE, "Weekly stock counts, reloaded from CSV")
    ctx.store.comment_on(L.INVENTORY_TABLE, "Count date's day key", column="inv_date_sk")
    assert spark.table(L.INVENTORY_TABLE).count() == 1
    described = {r[0]: r[2] for r in spark.sql(f"DESCRIBE TABLE {L.INVENTORY_TABLE}").collect()}
    assert described["inv_date_sk"] == "Count date's day key"


def test_line_ends_and_long_numbers(spark):
    # Made-up files, each with one line at the edge of the rules.
    files = _feed(spark, [
        ("long.csv", "2449724,1234567890123456789,1,5\n"),
        ("padded.csv", "0000000000000000002449724,1,1,5\n"),
        ("too_long.csv", "2449724,1,1,9999999999999999999\n"),
        ("bare_cr.csv", "2449724,1,1,5\r"),
        ("two_cr.csv", "2449724,1,1,5\r\r\n"),
        ("next_line.csv", "2449724,1,1,5\u0085\n"),
    ])
    assert {r.file_path for r in inv.rejected_files(files).collect()} == {
        "too_long.csv", "bare_cr.csv", "two_cr.csv", "next_line.csv"}
    assert sorted(r[1] for r in inv.parse_inventory(files).collect()) == [1, 1234567890123456789]


def test_large_files_are_shared_between_tasks(spark, small, tmp_path):
    """The same rows and rejections as with one task per file. The files are made up, one bad line each at most edges."""
    row = "2449724,17,3,5\n"
    files = {"good": row * 4000, "crlf": row.replace("\n", "\r\n") * 3000, "late": row * 3500 + "1,2,3\n" + row * 500 + "x\n",
             "middle": row * 1700 + "1,2,3,n/a\n" + row * 1700, "unended": row * 2000 + "1,2,3,4", "bare_cr": row * 2000 + "1,2,3,4\r",
             "mark": "\ufeff" + row * 2000, "mark_unended": "\ufeff" + row * 3 + "1,2,3,4\r", "empty": "", "blank": "\n", "one_cr": "\r",
             "blank_end": row + "\n", "header": "inv_date_sk,a,b,c\n" + row, "two_cr": "1,2,3,4\r\r\n", "short": "1,2,3,\n"}
    for name, content in files.items():
        (tmp_path / f"{name}.csv").write_bytes(content.encode())
    whole = inv.landing_files(spark, str(tmp_path))
    name = lambda found: {os.path.basename(r[0]): (r[1], r[2]) for r in found.collect()}
    expected = name(inv.rejected_files(whole))
    assert expected["late.csv"] == (3501, "field_count") and expected["bare_cr.csv"] == (2001, "not_integer")

    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        lines = inv.landed_lines(spark, str(tmp_path))
        assert lines.where("file_path LIKE '%/good.csv'").select("part").distinct().count() > 4
        assert name(inv.rejected_among(lines)) == expected
        ctx = JobContext.open(spark, small, "test-shared-files")
        table = L.load_inventory_from_folder(ctx, str(tmp_path))
        assert table.groupBy(*table.columns).count().exceptAll(
            inv.parse_inventory(whole).groupBy(*table.columns).count()).count() == 0
        assert table.count() == 4000 + 3000 + 2001 + 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
