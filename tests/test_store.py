"""Stored tables: absent, empty and damaged ones are told apart."""

from __future__ import annotations

import glob

import pytest

from retailflow.session import new_run_root
from retailflow.sources.store import TableStore


def test_absent_table_reads_as_empty(spark):
    store = TableStore(spark, new_run_root(spark, "store"))
    assert not store.exists("raw.t")
    assert store.read("raw.t", "id bigint").count() == 0


def test_damaged_table_is_an_error(spark):
    root = new_run_root(spark, "store")
    TableStore(spark, root).replace_table_as(spark.range(5).coalesce(1), "raw.t")
    for path in glob.glob(root.removeprefix("file:") + "/raw/t*/*.parquet"):
        with open(path, "wb") as file:
            file.write(b"made up for the test: not a Parquet file")
    with pytest.raises(Exception):
        TableStore(spark, root).read("raw.t", "id bigint").count()
    with pytest.raises(Exception):
        TableStore(spark, root).exists("raw.t")


def test_empty_partitioned_table_keeps_its_schema(spark):
    store = TableStore(spark, new_run_root(spark, "store"))
    empty = spark.createDataFrame([], "id bigint, period bigint")
    assert store.replace_table_as(empty, "raw.t", partition_by=["period"]).count() == 0
    assert set(store.read("raw.t").columns) == {"id", "period"}


def test_create_and_truncate(spark):
    store = TableStore(spark, new_run_root(spark, "store"))
    store.create_table("raw.t", "id bigint")
    store.append_rows(spark.range(3), "raw.t", ["id"])
    store.create_table("raw.t", "id bigint")
    assert store.read("raw.t").count() == 3
    store.truncate_table("raw.t")
    assert store.read("raw.t").count() == 0


def test_partitions_get_few_files_whatever_the_number_of_tasks(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = spark.range(0, 4000, 1, 40).selectExpr("id", "id % 10 AS period")
    table = store.replace_table_as(rows, "raw.numbers", partition_by=["period"])
    assert table.count() == 4000
    assert len(table.inputFiles()) <= 20


def test_a_write_that_fails_leaves_the_earlier_rows(spark):
    root = new_run_root(spark, "store")
    store = TableStore(spark, root)
    store.replace_table_as(spark.range(5), "raw.t", upto="monday")
    failing = spark.range(9).selectExpr("IF(id = 8, raise_error('made up for the test'), id) AS id")
    with pytest.raises(Exception):
        store.replace_table_as(failing, "raw.t", upto="tuesday")
    for reader in (store, TableStore(spark, root)):
        assert reader.read("raw.t").count() == 5
        assert reader.upto("raw.t") == "monday"


def test_a_table_can_be_rebuilt_from_its_own_rows(spark):
    root = new_run_root(spark, "store")
    store = TableStore(spark, root)
    store.replace_table_as(spark.range(5), "raw.t")
    store.replace_table_as(store.read("raw.t").where("id > 2"), "raw.t")
    assert TableStore(spark, root).read("raw.t").count() == 2


def test_a_replacement_cut_off_between_tables_is_finished(spark, monkeypatch):
    root = new_run_root(spark, "store")
    store = TableStore(spark, root)
    for name in ("raw.one", "raw.two"):
        store.replace_table_as(spark.range(6).selectExpr("id", "id % 3 AS period"), name, partition_by=["period"])
    changes = {name: (*store.stage(spark.range(10, 12).selectExpr("id", "1L AS period"), "new", ["period"]), {1, 2})
               for name in ("raw.one", "raw.two")}
    overwrite, targets = TableStore._overwrite, []

    def stop_at_the_second(self, df, path, *rest):
        targets.append(path)
        if len(targets) == 2:
            raise RuntimeError("made up for the test")
        overwrite(self, df, path, *rest)

    monkeypatch.setattr(TableStore, "_overwrite", stop_at_the_second)
    with pytest.raises(RuntimeError):
        store.publish_partitions("period", changes)
    monkeypatch.setattr(TableStore, "_overwrite", overwrite)
    ids = lambda name: sorted(row.id for row in TableStore(spark, root).read(name).collect())
    assert ids("raw.one") == [0, 3, 10, 11] and ids("raw.two") == [0, 1, 2, 3, 4, 5]
    again = TableStore(spark, root)
    again.finish_publication()
    assert ids("raw.one") == ids("raw.two") == [0, 3, 10, 11]
    # A finished replacement is never repeated over later rows.
    again.append_rows(spark.range(20, 21).selectExpr("id", "1L AS period"), "raw.two", ["id", "period"], ["period"])
    again.finish_publication()
    assert ids("raw.two") == [0, 3, 10, 11, 20]


def test_replaced_namespace_keeps_stored_rows(spark):
    store = TableStore(spark, new_run_root(spark, "store"))
    store.replace_table_as(spark.range(3), "emptied.numbers")
    store.register_table("emptied.numbers")
    store.create_namespace("emptied")
    assert spark.catalog.tableExists("emptied.numbers")
    store.create_namespace("emptied", replace=True)
    assert not spark.catalog.tableExists("emptied.numbers") and spark.catalog.databaseExists("emptied")
    assert store.read("emptied.numbers").count() == 3
