"""Loading jobs: the full reload of the raw inventory table from the CSV
files in the landing folder, and the listings around it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailflow.plans.context import JobContext
from retailflow.schemas import INVENTORY_DDL
from retailflow.sources import inventory_files as inv
from retailflow.sources.raw import RawTables

INVENTORY_TABLE = "raw.inventory"
REJECTED_FILES_TABLE = "raw.inventory_rejected_files"


def load_inventory(ctx: JobContext, files: DataFrame) -> DataFrame:
    """Replace the rows of ``raw.inventory`` with those of the valid files.

    Every line is validated; a file with a bad line contributes nothing and
    is listed in ``raw.inventory_rejected_files``. The parsed rows are staged
    before the table is touched, so a failure leaves the earlier rows in
    place, and loading the same files twice gives the same table.
    """
    return _reload(ctx, inv.parse_inventory(files), inv.rejected_files(files))


def _reload(ctx: JobContext, rows: DataFrame, rejected: DataFrame) -> DataFrame:
    store = ctx.store
    schema = store.read(INVENTORY_TABLE).schema if store.exists(INVENTORY_TABLE) else _inventory_schema(ctx)
    table = store.reload_table(rows, INVENTORY_TABLE, schema)
    store.replace_table_as(rejected, REJECTED_FILES_TABLE)
    return table


def _inventory_schema(ctx: JobContext):
    """The fixed schema of the raw inventory table."""
    return ctx.spark.createDataFrame([], INVENTORY_DDL).schema


def load_inventory_from_folder(ctx: JobContext, folder: str) -> DataFrame:
    """``load_inventory`` over the CSV files of a landing folder, large ones read by several tasks."""
    lines = inv.landed_lines(ctx.spark, folder)
    rejected, _ = ctx.store.stage(inv.rejected_among(lines), "rejected-files")
    return _reload(ctx, inv.parse_lines(lines.join(rejected, "file_path", "left_anti")), rejected)


# -- query entry points ---------------------------------------------------------

def load_inventory_csv(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Full reload of the inventory table from the landed CSV files."""
    ctx = JobContext.open(spark, raw_folder, "inventory-load")
    return load_inventory(ctx, ctx.raw.inventory_feed)


def rejected_inventory_files(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Landed CSV files that the reload rejects, with the first bad line."""
    return inv.rejected_files(RawTables(spark, raw_folder).inventory_feed)


def list_landing_files(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Landed CSV files with size, modification time and line count."""
    return inv.list_files(RawTables(spark, raw_folder).inventory_feed)


# -- reference SQL (DuckDB dialect) ----------------------------------------------

_FEED_LINES_SQL = r"""
WITH parts AS (
    SELECT file_path, modified_at, content, string_split(replace(content, chr(13) || chr(10), chr(10)), chr(10)) AS p FROM inventory_feed
),
files AS (
    SELECT file_path, modified_at, content,
           CASE WHEN p[len(p)] = '' THEN p[1:len(p) - 1] ELSE p END AS lines FROM parts
),
numbered AS (
    SELECT file_path, unnest(lines) AS line,
           generate_subscripts(lines, 1) AS n
    FROM files
),
checked AS (
    SELECT *, regexp_full_match(line, '-?[0-9]+,-?[0-9]+,-?[0-9]+,(-?[0-9]+)?')
              AND len(list_filter(string_split(line, ','), lambda f: f <> '' AND TRY_CAST(f AS BIGINT) IS NULL)) = 0 AS ok
    FROM numbered
)
"""

LIST_LANDING_FILES_SQL = r"""
SELECT file_path, CAST(octet_length(encode(content)) AS BIGINT) AS size_bytes, modified_at,
       CAST(len(string_split(content, chr(10))) - CASE WHEN content = '' OR content LIKE '%' || chr(10)
            THEN 1 ELSE 0 END AS BIGINT) AS line_count
FROM inventory_feed
"""

REJECTED_INVENTORY_FILES_SQL = _FEED_LINES_SQL + """
SELECT file_path, CAST(MIN(n) AS BIGINT) AS first_bad_line,
       CASE WHEN len(string_split(arg_min(line, n), ',')) <> 4 THEN 'field_count' ELSE 'not_integer' END AS reason
FROM checked WHERE NOT ok GROUP BY file_path
"""

LOAD_INVENTORY_CSV_SQL = _FEED_LINES_SQL + """
SELECT CAST(string_split(line, ',')[1] AS BIGINT) AS inv_date_sk,
       CAST(string_split(line, ',')[2] AS BIGINT) AS inv_item_sk,
       CAST(string_split(line, ',')[3] AS BIGINT) AS inv_warehouse_sk,
       CAST(NULLIF(string_split(line, ',')[4], '') AS BIGINT) AS inv_quantity_on_hand
FROM checked WHERE file_path NOT IN (SELECT file_path FROM checked WHERE NOT ok)
"""
