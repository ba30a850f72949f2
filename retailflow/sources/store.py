"""Parquet tables under one root folder, addressed as ``namespace.table``.

The retail model keeps three layers: ``raw`` (landed data), ``intermediate``
(the daily fact and the customer history) and ``analytics`` (the weekly fact
and the customer dimension). Plain Parquet has no row-level ``DELETE`` or
``MERGE``, so every change is expressed as a write:

* full replacement writes a new version of the table to a folder of its own and
  then appends one row to the table's version log. Until that row is there, readers
  see the earlier version, so a run that is cut off loses nothing, and a table can
  be rebuilt from its own earlier rows;
* period-wise replacement uses dynamic partition overwrite, which rewrites
  only the partitions that the new rows touch and leaves all others as they
  are on disk. Its rows are staged first and the staged folders are logged, so
  that ``finish_publication`` completes a replacement that was cut off.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The three layers of the retail model.
NAMESPACES = ("raw", "intermediate", "analytics")
# One row per replacement: its number, the new folder, and what the rows cover.
VERSION_DDL = "number bigint, folder string, upto string"
# One row when staged rows start to replace partitions, and one when all of them have.
PUBLICATION_DDL = ("id string, done boolean, changes array<struct<staged: string, schema: string, target: string, "
                   "partition_col: string, touched: array<bigint>>>")


class TableStore:
    """Named Parquet tables below ``root`` (a folder every executor can reach).

    Open a store for each run: it remembers the versions that it has written. Earlier
    versions stay on disk until the folder's retention policy removes them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Schemas of the tables this store has written: an empty table has no file to tell it.
        self._schemas: dict[str, StructType] = {}
        self._versions: dict[str, Row] = {}

    # -- naming -----------------------------------------------------------
    def path(self, name: str) -> str:
        """The folder of the table's current version."""
        namespace, _, table = name.partition(".")
        if not table:
            raise ValueError(f"expected namespace.table, got {name!r}")
        version = self._version(name)
        return f"{self.root}/{namespace}/{version['folder'] if version else table}"

    def upto(self, name: str) -> str | None:
        """What the table's last replacement said that its rows cover."""
        version = self._version(name)
        return version["upto"] if version else None

    def _version(self, name: str) -> Row | None:
        """The last committed replacement; None for a table that was never replaced."""
        if name in self._versions:
            return self._versions[name]
        try:
            log = self.spark.read.schema(VERSION_DDL).parquet(f"{self.root}/_versions/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return log.orderBy(F.desc("number")).first()

    def exists(self, name: str) -> bool:
        """Whether the table's folder exists. A table that exists but can't be read
        is an error, never an absent table: a merge would overwrite its rows."""
        if name in self._schemas:
            return True
        try:
            self.spark.read.parquet(self.path(name)).schema
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND" and self._version(name) is None:
                return False
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # the folder holds no rows yet
                raise
        return True

    # -- reads ------------------------------------------------------------
    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table; an absent table reads as empty when a schema is given."""
        schema = schema if schema is not None else self._schemas.get(name)
        if self.exists(name):
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            return reader.parquet(self.path(name))
        if schema is None:
            raise FileNotFoundError(self.path(name))
        return self.spark.createDataFrame([], schema)

    # -- DDL --------------------------------------------------------------
    def create_table(self, name: str, schema: StructType | str, replace: bool = False,
                     partition_by: Iterable[str] = ()) -> None:
        """Create an empty typed table (replace an existing one if asked)."""
        if self.exists(name) and not replace:
            return
        empty = self.spark.createDataFrame([], schema)
        self._replace(empty, name, partition_by)

    def truncate_table(self, name: str) -> None:
        """Remove every row and keep the schema."""
        current = self.read(name)
        self._replace(self.spark.createDataFrame([], current.schema), name)

    # -- writes -----------------------------------------------------------
    def stage(self, df: DataFrame, label: str, partition_by: Iterable[str] = ()) -> tuple[DataFrame, str]:
        """Materialize ``df`` in the staging area and read it back.

        Cuts the lineage, so that the result may overwrite partitions that it
        was read from, and keeps a copy that survives a failed write of them.
        Returns the staged DataFrame and its folder.
        """
        folder = f"{self.root}/_staging/{label}-{uuid.uuid4().hex[:12]}"
        self._writer(df, "overwrite", partition_by).parquet(folder)
        # The known schema also reads back an empty result (no data files).
        return self.spark.read.schema(df.schema).parquet(folder), folder

    @staticmethod
    def partition_values(df: DataFrame, column: str) -> set[int]:
        """Integer values of a partition column present in a file-based
        DataFrame, from its file listing (no Spark job)."""
        values = set()
        marker = f"/{column}="
        for path in df.inputFiles():
            at = path.find(marker)
            if at >= 0:
                text = path[at + len(marker):].split("/", 1)[0]
                if text.lstrip("-").isdigit():  # the NULL partition has a placeholder name
                    values.add(int(text))
        return values

    def replace_table_as(self, df: DataFrame, name: str, partition_by: Iterable[str] = (),
                         upto: str | None = None) -> DataFrame:
        """Replace schema and rows with those of ``df``, which may read the table
        itself; returns the table. ``upto`` is committed with the rows."""
        self._replace(df, name, partition_by, upto)
        return self.read(name)

    def reload_table(self, df: DataFrame, name: str, schema: StructType | str) -> DataFrame:
        """Replace all rows and keep the table's schema; columns bind by position.

        An input that fails to parse leaves the earlier rows in place.
        """
        if len(df.columns) != len(schema.fields):
            raise ValueError(f"{name}: expected {len(schema.fields)} columns, got {len(df.columns)}")
        typed = df.select(*[F.col(src).cast(field.dataType).alias(field.name)
                            for src, field in zip(df.columns, schema.fields)])
        return self.replace_table_as(typed, name)

    def append_rows(self, df: DataFrame, name: str, columns: Iterable[str],
                    partition_by: Iterable[str] = ()) -> None:
        """``INSERT INTO name (columns) SELECT ...``: binds by the column list."""
        self._writer(df.select(*columns), "append", partition_by).parquet(self.path(name))

    def write_partition(self, df: DataFrame, name: str, partition_col: str, value,
                        partition_by: Iterable[str] = ()) -> None:
        """Replace one partition with the rows of ``df`` (none leaves it empty),
        optionally partitioned further inside it."""
        self._writer(df, "overwrite", partition_by).parquet(f"{self.path(name)}/{partition_col}={value}")

    def overwrite_partitions(self, df: DataFrame, name: str, partition_col: str,
                             touched: Iterable, present: set | None = None) -> None:
        """Replace exactly the partitions in ``touched`` with the rows of ``df``.

        Partitions that receive rows are rewritten by dynamic partition
        overwrite; a touched partition that receives none is overwritten with
        an empty file, so removed periods do not linger. Untouched partitions
        are never opened.
        """
        self._overwrite(df, self.path(name), partition_col, touched, present)
        self._schemas[name] = df.schema

    def publish_partitions(self, partition_col: str, changes: dict[str, tuple[DataFrame, str, set[int]]]) -> None:
        """Replace partitions of several tables with staged rows, as one step.

        ``changes`` gives each table its staged rows and their folder (from ``stage``)
        and the partitions they replace. If the run ends in between, the tables are
        mixed until ``finish_publication`` runs.
        """
        self.finish_publication()
        entry = (uuid.uuid4().hex, False, [
            (folder, staged.schema.json(), self.path(name), partition_col, sorted(touched))
            for name, (staged, folder, touched) in changes.items()])
        self._log_publication(entry)
        self._publish(entry)
        self._schemas.update({name: staged.schema for name, (staged, _, _) in changes.items()})

    def finish_publication(self) -> None:
        """Complete a replacement of partitions that was cut off. Call it before reading
        tables that ``publish_partitions`` writes, if the rows read decide what is written."""
        try:
            log = self.spark.read.schema(PUBLICATION_DDL).parquet(f"{self.root}/_publications")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return
        # Each publication finishes the one before, so one at most is open. It has a single row.
        entries = log.groupBy("id").agg(F.bool_or("done").alias("done"), F.first("changes").alias("changes"))
        for entry in entries.where(~F.col("done")).collect():
            self._publish(entry)

    def _publish(self, entry: tuple) -> None:
        for staged, schema, target, partition_col, touched in entry[2]:
            rows = self.spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(staged)
            self._overwrite(rows, target, partition_col, touched, self.partition_values(rows, partition_col))
        self._log_publication((entry[0], True, []))

    def _log_publication(self, entry: tuple) -> None:
        (self.spark.createDataFrame([entry], PUBLICATION_DDL).coalesce(1)
             .write.mode("append").parquet(f"{self.root}/_publications"))

    def _overwrite(self, df: DataFrame, path: str, partition_col: str, touched: Iterable, present: set | None) -> None:
        touched = sorted(set(touched))
        if present is None and touched:
            present = {r[0] for r in df.select(partition_col).distinct().collect()}
        (df.write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy(partition_col)
           .parquet(path))
        data_schema = StructType([f for f in df.schema.fields if f.name != partition_col])
        for value in touched:
            if value not in present:
                (self.spark.createDataFrame([], data_schema)
                     .write.mode("overwrite")
                     .parquet(f"{path}/{partition_col}={value}"))

    # -- session catalog ------------------------------------------------------
    def create_namespace(self, namespace: str, replace: bool = False) -> None:
        """Create the catalog database for a namespace, located under the root.

        ``replace`` empties an existing one: its entries go, the stored rows behind
        them stay. A table whose rows the catalog itself keeps is an error.
        """
        if replace and self.spark.catalog.databaseExists(namespace):
            tables = [table for table in self.spark.catalog.listTables(namespace) if not table.isTemporary]
            kept = [table.name for table in tables if table.tableType == "MANAGED"]
            if kept:
                raise ValueError(f"{namespace} holds tables whose rows would be lost: {', '.join(kept)}")
            for table in tables:
                self.spark.sql(f"DROP {'VIEW' if table.tableType == 'VIEW' else 'TABLE'} `{namespace}`.`{table.name}`")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{self.root}/{namespace}'")

    def register_table(self, name: str) -> None:
        """Make a stored table queryable by name in Spark SQL.

        The catalog entry is an external table over the table's folder, so
        dropping the entry never removes data; partitions are recovered from
        the folder layout. Register again after a replacement. The catalog is per session: one store per session
        should register its tables.
        """
        namespace, _, table = name.partition(".")
        self.create_namespace(namespace)
        self.spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{table}`")
        self.spark.sql(f"CREATE TABLE `{namespace}`.`{table}` USING parquet LOCATION '{self.path(name)}'")
        if self._partitioned(name):
            self.spark.sql(f"ALTER TABLE `{namespace}`.`{table}` RECOVER PARTITIONS")

    def store_bucketed(self, df: DataFrame, name: str, keys: Iterable[str], buckets: int) -> DataFrame:
        """Store rows dealt into buckets by a hash of ``keys``, as a new catalog table, and return it.

        Tables with the same keys and number of buckets join on them, and group by them, without a
        shuffle. Choose the number so that a task can hold a bucket. Each call makes a table of its own, named after ``name``.
        """
        namespace, _, table = name.partition(".")
        self.create_namespace(namespace)
        entry, keys = f"{table}_{uuid.uuid4().hex[:12]}", list(keys)
        (df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
           .option("path", f"{self.root}/{namespace}/{entry}").saveAsTable(f"`{namespace}`.`{entry}`"))
        return self.spark.table(f"`{namespace}`.`{entry}`")

    def comment_on(self, name: str, text: str, column: str | None = None) -> None:
        """Describe a registered table, or one of its columns."""
        namespace, _, table = name.partition(".")
        quoted = text.replace("\\", "\\\\").replace("'", "\\'")
        if column is None:
            self.spark.sql(f"COMMENT ON TABLE `{namespace}`.`{table}` IS '{quoted}'")
        else:
            self.spark.sql(f"ALTER TABLE `{namespace}`.`{table}` ALTER COLUMN `{column}` COMMENT '{quoted}'")

    def _partitioned(self, name: str) -> bool:
        return any("=" in path.rsplit("/", 2)[-2] for path in self.read(name).inputFiles())

    def _replace(self, df: DataFrame, name: str, partition_by: Iterable[str] = (), upto: str | None = None) -> None:
        namespace, _, table = name.partition(".")
        before = self._version(name)
        version = Row(number=before["number"] + 1 if before else 0, folder=f"{table}-{uuid.uuid4().hex[:12]}", upto=upto)
        self._writer(df, "errorifexists", partition_by).parquet(f"{self.root}/{namespace}/{version['folder']}")
        entry = self.spark.range(0, 1, 1, 1).select(
            F.lit(version["number"]).cast("bigint").alias("number"), F.lit(version["folder"]).alias("folder"),
            F.lit(upto).cast("string").alias("upto"))
        entry.write.mode("append").parquet(f"{self.root}/_versions/{name}")
        self._versions[name] = version
        self._schemas[name] = df.schema

    @staticmethod
    def _writer(df: DataFrame, mode: str, partition_by: Iterable[str]) -> DataFrameWriter:
        """A writer that leaves few, well-sized files per partition: rows of one
        partition value meet in one task, and adaptive execution splits large ones."""
        parts = list(partition_by)
        if not parts:
            return df.write.mode(mode)
        return df.hint("rebalance", *[F.col(c) for c in parts]).write.mode(mode).partitionBy(*parts)
