"""Profiling jobs over the raw retail tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators import profiling as prof
from retailflow.sources.raw import RAW_COLUMNS, RAW_TABLES, RawTables

# Fact-to-dimension links profiled for coverage: link name -> (table, key column, dimension).
FACT_LINKS = {
    "catalog_sales.cs_sold_date_sk": ("catalog_sales", "cs_sold_date_sk", "date_dim"),
    "catalog_sales.cs_ship_date_sk": ("catalog_sales", "cs_ship_date_sk", "date_dim"),
    "catalog_sales.cs_bill_customer_sk": ("catalog_sales", "cs_bill_customer_sk", "customer"),
    "catalog_sales.cs_ship_customer_sk": ("catalog_sales", "cs_ship_customer_sk", "customer"),
    "catalog_sales.cs_bill_cdemo_sk": ("catalog_sales", "cs_bill_cdemo_sk", "customer_demographics"),
    "catalog_sales.cs_ship_cdemo_sk": ("catalog_sales", "cs_ship_cdemo_sk", "customer_demographics"),
    "catalog_sales.cs_bill_hdemo_sk": ("catalog_sales", "cs_bill_hdemo_sk", "household_demographics"),
    "catalog_sales.cs_ship_hdemo_sk": ("catalog_sales", "cs_ship_hdemo_sk", "household_demographics"),
    "catalog_sales.cs_bill_addr_sk": ("catalog_sales", "cs_bill_addr_sk", "customer_address"),
    "catalog_sales.cs_warehouse_sk": ("catalog_sales", "cs_warehouse_sk", "warehouse"),
    "catalog_sales.cs_item_sk": ("catalog_sales", "cs_item_sk", "item"),
    "web_sales.ws_sold_date_sk": ("web_sales", "ws_sold_date_sk", "date_dim"),
    "web_sales.ws_bill_customer_sk": ("web_sales", "ws_bill_customer_sk", "customer"),
    "web_sales.ws_warehouse_sk": ("web_sales", "ws_warehouse_sk", "warehouse"),
    "web_sales.ws_item_sk": ("web_sales", "ws_item_sk", "item"),
    "inventory.inv_date_sk": ("inventory", "inv_date_sk", "date_dim"),
    "inventory.inv_item_sk": ("inventory", "inv_item_sk", "item"),
    "inventory.inv_warehouse_sk": ("inventory", "inv_warehouse_sk", "warehouse"),
}

# Key column of each dimension; "customer" is the latest customer extract.
DIMENSION_KEYS = {
    "date_dim": "d_date_sk",
    "customer": "c_customer_sk",
    "customer_demographics": "cd_demo_sk",
    "household_demographics": "hd_demo_sk",
    "customer_address": "ca_address_sk",
    "warehouse": "w_warehouse_sk",
    "item": "i_item_sk",
}

# The item whose counting and selling cadence is profiled.
CADENCE_ITEM = 11


def _dimension_frames(raw: RawTables) -> dict[str, DataFrame]:
    out = {}
    for dim, key in DIMENSION_KEYS.items():
        table = raw.current_customers() if dim == "customer" else raw.read(dim)
        out[dim] = table.select(key)
    return out


def _link_key_rows(raw: RawTables) -> DataFrame:
    parts = []
    for table in ("catalog_sales", "web_sales", "inventory"):
        links = {link: column for link, (t, column, _) in FACT_LINKS.items() if t == table}
        parts.append(prof.key_counts(raw.read(table), links))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def calendar_head(spark: SparkSession, raw_folder: str) -> DataFrame:
    """The first 100 calendar days with their keys."""
    return prof.calendar_head(RawTables(spark, raw_folder).date_dim)


def fact_date_coverage(spark: SparkSession, raw_folder: str) -> DataFrame:
    """First and last date of catalog sales, web sales and inventory."""
    raw = RawTables(spark, raw_folder)
    return prof.date_coverage({
        "catalog_sales": (raw.catalog_sales, "cs_sold_date_sk"),
        "web_sales": (raw.web_sales, "ws_sold_date_sk"),
        "inventory": (raw.inventory, "inv_date_sk"),
    }, raw.date_dim)


def latest_daily_volume(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Rows per date for each channel's ten latest dates."""
    raw = RawTables(spark, raw_folder)
    return prof.latest_daily_volume({
        "catalog": (raw.catalog_sales, "cs_sold_date_sk"),
        "web": (raw.web_sales, "ws_sold_date_sk"),
    }, raw.date_dim, 10)


def relationship_coverage(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Matched, NULL and dangling rows of every fact-to-dimension link."""
    raw = RawTables(spark, raw_folder)
    link_dim = {link: dim for link, (_, _, dim) in FACT_LINKS.items()}
    return prof.relationship_coverage(_link_key_rows(raw), link_dim, _dimension_frames(raw))


def probe_relationship_sample(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Up to five matching key values per fact-to-dimension link."""
    raw = RawTables(spark, raw_folder)
    dimensions = _dimension_frames(raw)
    return prof.probe_relationship_sample({
        link: (raw.read(table).select(column), dimensions[dim]) for link, (table, column, dim) in FACT_LINKS.items()})


def inventory_snapshot_multiplicity(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Inventory rows per count date and item."""
    inv = RawTables(spark, raw_folder).inventory
    return inv.groupBy("inv_date_sk", "inv_item_sk").agg(F.count(F.lit(1)).alias("row_count"))


def item_cadence(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Dates and weeks on which item 11 was counted or sold, per source."""
    raw = RawTables(spark, raw_folder)
    return prof.item_cadence(CADENCE_ITEM, raw.inventory, {
        "catalog": (raw.catalog_sales, "cs_item_sk", "cs_sold_date_sk"),
        "web": (raw.web_sales, "ws_item_sk", "ws_sold_date_sk"),
    }, raw.item, raw.date_dim)


def distinct_items(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Distinct items with their product names, ordered by key."""
    item = RawTables(spark, raw_folder).item
    return item.select("i_item_sk", "i_product_name").distinct().orderBy("i_item_sk", "i_product_name")


def distinct_customers(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Distinct current customers with their first and last names."""
    cur = RawTables(spark, raw_folder).current_customers()
    return (cur.select("c_customer_sk", "c_first_name", "c_last_name").distinct()
               .orderBy("c_customer_sk", "c_first_name", "c_last_name"))


def entity_counts(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Exact distinct counts of items and current customers."""
    raw = RawTables(spark, raw_folder)
    items = raw.item.agg(F.count_distinct("i_item_sk").alias("distinct_count"))
    customers = raw.current_customers().agg(F.count_distinct("c_customer_sk").alias("distinct_count"))
    return (items.select(F.lit("item").alias("entity"), "distinct_count")
                 .unionByName(customers.select(F.lit("customer").alias("entity"), "distinct_count")))


def null_counts(spark: SparkSession, raw_folder: str) -> DataFrame:
    """NULLs in every column of every raw table."""
    raw = RawTables(spark, raw_folder)
    return prof.null_counts({name: raw.read(name) for name in RAW_TABLES})


def customers_without_first_sale(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Current customer rows with no first-sale date."""
    cur = RawTables(spark, raw_folder).current_customers()
    return cur.agg(F.count_if(F.col("c_first_sales_date_sk").isNull()).alias("customers"))


def sales_rows_by_date(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Rows per channel and sold-date key (NULL a key of its own)."""
    raw = RawTables(spark, raw_folder)
    parts = [prof.rows_per_key(raw.catalog_sales, "cs_sold_date_sk", "channel", "catalog"),
             prof.rows_per_key(raw.web_sales, "ws_sold_date_sk", "channel", "web")]
    return parts[0].unionByName(parts[1]).select(
        "channel", F.col("key").alias("sold_date_sk"), F.col("rows").cast("bigint").alias("rows"))


def orphan_sales_keys(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Sales item, warehouse and date keys missing from their dimension."""
    raw = RawTables(spark, raw_folder)
    return prof.orphan_keys({
        "catalog": (raw.catalog_sales, {"item": "cs_item_sk", "warehouse": "cs_warehouse_sk",
                                        "sold_date": "cs_sold_date_sk"}),
        "web": (raw.web_sales, {"item": "ws_item_sk", "warehouse": "ws_warehouse_sk",
                                "sold_date": "ws_sold_date_sk"}),
    }, {"item": raw.item.select("i_item_sk"), "warehouse": raw.warehouse.select("w_warehouse_sk"),
        "sold_date": raw.date_dim.select("d_date_sk")})


# -- reference SQL (DuckDB dialect) over the raw tables as views ------------

CURRENT_CUSTOMERS_SQL = (
    "(SELECT * FROM customer_extract "
    "WHERE extract_date = (SELECT MAX(extract_date) FROM customer_extract))"
)

CALENDAR_HEAD_SQL = "SELECT cal_dt, d_date_sk FROM date_dim ORDER BY cal_dt LIMIT 100"

FACT_DATE_COVERAGE_SQL = """
WITH s AS (
    SELECT 'catalog_sales' AS fact, MIN(cs_sold_date_sk) AS lo, MAX(cs_sold_date_sk) AS hi FROM catalog_sales
    UNION ALL SELECT 'web_sales', MIN(ws_sold_date_sk), MAX(ws_sold_date_sk) FROM web_sales
    UNION ALL SELECT 'inventory', MIN(inv_date_sk), MAX(inv_date_sk) FROM inventory
)
SELECT fact, lo AS min_date_sk, hi AS max_date_sk,
       (SELECT cal_dt FROM date_dim WHERE d_date_sk = lo) AS min_cal_dt,
       (SELECT cal_dt FROM date_dim WHERE d_date_sk = hi) AS max_cal_dt
FROM s
"""

LATEST_DAILY_VOLUME_SQL = """
WITH c AS (
    SELECT 'catalog' AS channel, d.cal_dt, d.d_date_sk, COUNT(*) AS row_count
    FROM catalog_sales s JOIN date_dim d ON s.cs_sold_date_sk = d.d_date_sk GROUP BY ALL
    UNION ALL
    SELECT 'web', d.cal_dt, d.d_date_sk, COUNT(*)
    FROM web_sales s JOIN date_dim d ON s.ws_sold_date_sk = d.d_date_sk GROUP BY ALL
)
SELECT channel, cal_dt, d_date_sk, row_count FROM c
QUALIFY ROW_NUMBER() OVER (PARTITION BY channel ORDER BY cal_dt DESC) <= 10
"""


def _coverage_sql() -> str:
    dims = {dim: (CURRENT_CUSTOMERS_SQL if dim == "customer" else dim, key)
            for dim, key in DIMENSION_KEYS.items()}
    parts = []
    for link, (table, column, dim) in FACT_LINKS.items():
        dim_table, key = dims[dim]
        parts.append(
            f"SELECT '{link}' AS link, COUNT(*) AS fact_rows, "
            f"COUNT(*) FILTER (WHERE {column} IS NULL) AS null_keys, "
            f"COUNT(*) FILTER (WHERE {column} IN (SELECT {key} FROM {dim_table})) AS matched_rows, "
            f"COUNT(*) FILTER (WHERE {column} IS NOT NULL AND {column} NOT IN "
            f"(SELECT {key} FROM {dim_table} WHERE {key} IS NOT NULL)) AS unmatched_rows "
            f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


RELATIONSHIP_COVERAGE_SQL = _coverage_sql()

INVENTORY_SNAPSHOT_MULTIPLICITY_SQL = """
SELECT inv_date_sk, inv_item_sk, COUNT(*) AS row_count FROM inventory GROUP BY inv_date_sk, inv_item_sk
"""

ITEM_CADENCE_SQL = f"""
SELECT DISTINCT 'inventory' AS source, d.cal_dt, d.wk_num
FROM inventory i JOIN date_dim d ON i.inv_date_sk = d.d_date_sk WHERE i.inv_item_sk = {CADENCE_ITEM}
UNION
SELECT DISTINCT 'catalog', d.cal_dt, d.wk_num
FROM catalog_sales s JOIN item t ON s.cs_item_sk = t.i_item_sk
JOIN date_dim d ON s.cs_sold_date_sk = d.d_date_sk WHERE s.cs_item_sk = {CADENCE_ITEM}
UNION
SELECT DISTINCT 'web', d.cal_dt, d.wk_num
FROM web_sales s JOIN item t ON s.ws_item_sk = t.i_item_sk
JOIN date_dim d ON s.ws_sold_date_sk = d.d_date_sk WHERE s.ws_item_sk = {CADENCE_ITEM}
"""

DISTINCT_ITEMS_SQL = "SELECT DISTINCT i_item_sk, i_product_name FROM item"

DISTINCT_CUSTOMERS_SQL = f"SELECT DISTINCT c_customer_sk, c_first_name, c_last_name FROM {CURRENT_CUSTOMERS_SQL}"

ENTITY_COUNTS_SQL = f"""
SELECT 'item' AS entity, COUNT(DISTINCT i_item_sk) AS distinct_count FROM item
UNION ALL
SELECT 'customer', COUNT(DISTINCT c_customer_sk) FROM {CURRENT_CUSTOMERS_SQL}
"""

CUSTOMERS_WITHOUT_FIRST_SALE_SQL = (
    f"SELECT COUNT(*) FILTER (WHERE c_first_sales_date_sk IS NULL) AS customers FROM {CURRENT_CUSTOMERS_SQL}"
)

SALES_ROWS_BY_DATE_SQL = """
SELECT 'catalog' AS channel, cs_sold_date_sk AS sold_date_sk, COUNT(*) AS rows FROM catalog_sales GROUP BY 2
UNION ALL
SELECT 'web', ws_sold_date_sk, COUNT(*) FROM web_sales GROUP BY 2
"""


def _orphan_sql() -> str:
    parts = []
    for channel, p in (("catalog", "cs"), ("web", "ws")):
        for kind, column, dim, key in (("item", f"{p}_item_sk", "item", "i_item_sk"),
                                       ("warehouse", f"{p}_warehouse_sk", "warehouse", "w_warehouse_sk"),
                                       ("sold_date", f"{p}_sold_date_sk", "date_dim", "d_date_sk")):
            table = "catalog_sales" if channel == "catalog" else "web_sales"
            parts.append(
                f"SELECT '{channel}' AS channel, '{kind}' AS key_kind, {column} AS key_value, "
                f"COUNT(*) AS rows FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN "
                f"(SELECT {key} FROM {dim} WHERE {key} IS NOT NULL) GROUP BY {column}")
    return "\nUNION ALL\n".join(parts)


ORPHAN_SALES_KEYS_SQL = _orphan_sql()


def _null_counts_sql(columns_by_table: dict[str, list[str]]) -> str:
    parts = []
    for table, columns in columns_by_table.items():
        for c in columns:
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                         f"COUNT(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, COUNT(*) AS row_count "
                         f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


NULL_COUNTS_SQL = _null_counts_sql(RAW_COLUMNS)
