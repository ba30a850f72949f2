"""Customer history jobs: the type-2 snapshot, the customer dimension, and
the analyses and checks built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators import customers as cust
from retailflow.operators.scd2 import REPLAYS, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA, STEPS, mend_history, unique_source_rows
from retailflow.plans.context import JobContext
from retailflow.schemas import CUSTOMER_COLUMNS
from retailflow.sources.raw import RawTables

SNAPSHOT_TABLE = {"literal": "intermediate.customer_snapshot",
                  "corrected": "intermediate.customer_snapshot_corrected"}
DIMENSION_TABLE = "analytics.customer_dim"
# The instant of the point-in-time customer view.
AS_OF_INSTANT = dt.datetime(2023, 10, 12, 0, 0, 0)


def extract_dates(extracts: DataFrame) -> list[dt.date]:
    """The distinct extract dates, ascending (one small aggregate)."""
    return [r[0] for r in extracts.select("extract_date").distinct().orderBy("extract_date").collect()]


def merge_extract(snapshot: DataFrame, extract: DataFrame, as_of: dt.date,
                  mode: str = "literal") -> tuple[DataFrame, DataFrame]:
    """One merge step: the new snapshot and the keys that clashed in the extract."""
    source, clashes = unique_source_rows(extract)
    merged = STEPS[mode](snapshot, source, as_of).select(*SNAPSHOT_COLUMNS)
    return merged, clashes.select(F.lit(as_of).alias("extract_date"), "c_customer_sk")


def refresh_customer_history(ctx: JobContext, extract: DataFrame, as_of: dt.date,
                             mode: str = "literal", rebuild_dimension: bool = True) -> DataFrame:
    """The daily job: merge one extract into the stored snapshot, then rebuild
    the customer dimension from it.

    The new snapshot is a new version of the table, committed together with the
    extract's date. Keys that clash within the extract are appended to
    ``<snapshot>_rejects``.
    """
    table = SNAPSHOT_TABLE[mode]
    merged, clashes = merge_extract(ctx.store.read(table, SNAPSHOT_SCHEMA), extract, as_of, mode)
    ctx.store.replace_table_as(merged, table, upto=as_of.isoformat())
    ctx.store.append_rows(clashes, f"{table}_rejects", ["extract_date", "c_customer_sk"])
    if rebuild_dimension:
        rebuild_customer_dimension(ctx, mode)
    return ctx.store.read(table)


def rebuild_customer_dimension(ctx: JobContext, mode: str = "literal") -> DataFrame:
    """Replace ``analytics.customer_dim`` (rows and schema) from the snapshot."""
    raw = ctx.raw
    dim = cust.denormalize_customer(ctx.store.read(SNAPSHOT_TABLE[mode]), raw.customer_address,
                                    raw.customer_demographics, raw.household_demographics,
                                    raw.income_band)
    return ctx.store.replace_table_as(dim, DIMENSION_TABLE)


def replay_extracts(ctx: JobContext, mode: str = "literal", rebuild_dimension: bool = False) -> DataFrame:
    """Rebuild the snapshot from every extract, as one merge per date from an
    empty snapshot would leave it, and list the keys that clashed.

    All dates are merged in one pass per customer, so the cost grows with the
    extracts' rows and not with dates times history.
    """
    table = SNAPSHOT_TABLE[mode]
    dated = ctx.raw.customer_extract.where(F.col("extract_date").isNotNull())
    source, clashes = unique_source_rows(dated, "extract_date")
    ctx.store.replace_table_as(REPLAYS[mode](source).select(*SNAPSHOT_COLUMNS), table)
    ctx.store.replace_table_as(clashes, f"{table}_rejects")
    if rebuild_dimension:
        rebuild_customer_dimension(ctx, mode)
    return ctx.store.read(table, SNAPSHOT_SCHEMA)


def _snapshot(spark: SparkSession, raw_folder: str, mode: str, label: str) -> DataFrame:
    return replay_extracts(JobContext.open(spark, raw_folder, label), mode)


def _dimension(spark: SparkSession, raw_folder: str, label: str) -> DataFrame:
    ctx = JobContext.open(spark, raw_folder, label)
    replay_extracts(ctx, "literal", rebuild_dimension=True)
    return ctx.store.read(DIMENSION_TABLE).select(*cust.DIMENSION_COLUMNS)


def _take_over_history(ctx: JobContext) -> DataFrame:
    """Store the history that was kept so far, with midnight timestamps for its dates."""
    history = ctx.raw.read("stored_customer_snapshot").select(
        *CUSTOMER_COLUMNS, *[F.col(c).cast("timestamp_ntz").alias(c) for c in ("start_date", "end_date")])
    return ctx.store.replace_table_as(history, SNAPSHOT_TABLE["literal"])


# -- query entry points ---------------------------------------------------------

def scd2_customer_snapshot(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Type-2 customer history with the literal comparison rules."""
    return _snapshot(spark, raw_folder, "literal", "scd2")


def scd2_customer_snapshot_corrected(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Type-2 customer history, NULL-safe and against open versions only."""
    return _snapshot(spark, raw_folder, "corrected", "scd2-corrected")


def build_customer_dimension(spark: SparkSession, raw_folder: str) -> DataFrame:
    """The 45-column customer dimension over the whole history."""
    return _dimension(spark, raw_folder, "customer-dim")


def customer_dimension_step(spark: SparkSession, raw_folder: str) -> DataFrame:
    """One nightly step: merge the latest extract into the stored history and
    rebuild the dimension; returns the history."""
    ctx = JobContext.open(spark, raw_folder, "customer-step")
    stored = _take_over_history(ctx)
    extracts = ctx.raw.customer_extract
    tonight = extracts.agg(F.max("extract_date")).first()[0]
    if tonight is None:
        rebuild_customer_dimension(ctx)
        return stored
    return refresh_customer_history(ctx, extracts.where(F.col("extract_date") == F.lit(tonight)), tonight)


def repair_customer_history(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Mend the stored history and replace it; customers left as they were are listed in ``<snapshot>_unmended``."""
    ctx = JobContext.open(spark, raw_folder, "history-repair")
    table = SNAPSHOT_TABLE["literal"]
    mended, _ = ctx.store.stage(mend_history(_take_over_history(ctx)), "mended-history")
    ctx.store.replace_table_as(mended.where("as_stored").select("c_customer_sk").distinct(), f"{table}_unmended")
    return ctx.store.replace_table_as(mended.select(*SNAPSHOT_COLUMNS), table)


def current_customer_versions(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Open versions of the customer dimension."""
    return cust.current_versions(_dimension(spark, raw_folder, "current-customers"))


def customer_version_counts(spark: SparkSession, raw_folder: str) -> DataFrame:
    """All, open and closed versions per customer."""
    return cust.version_counts(_snapshot(spark, raw_folder, "literal", "version-counts"))


def scd2_history_anomalies(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Customers with no open version, several open versions or overlaps."""
    return cust.history_anomalies(_snapshot(spark, raw_folder, "literal", "history-anomalies"))


def customers_as_of(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Each customer's version valid at 2023-10-12 00:00 (corrected history)."""
    return cust.versions_as_of(_snapshot(spark, raw_folder, "corrected", "as-of"), AS_OF_INSTANT)


def customers_by_income_band(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Open customer versions per income band."""
    return cust.customers_by_income_band(_dimension(spark, raw_folder, "income-band"))


def customer_changes_between_extracts(spark: SparkSession, raw_folder: str) -> DataFrame:
    """New, gone and changed customers between consecutive extracts."""
    return cust.changes_between_extracts(RawTables(spark, raw_folder).customer_extract)


# -- reference SQL (DuckDB dialect) ----------------------------------------------

CUSTOMER_CHANGES_SQL = """
WITH r AS (
    SELECT extract_date, c_customer_sk,
           COUNT(DISTINCT (c_customer_id, c_current_cdemo_sk, c_current_hdemo_sk, c_current_addr_sk,
                c_first_shipto_date_sk, c_first_sales_date_sk, c_salutation, c_first_name, c_last_name,
                c_preferred_cust_flag, c_birth_day, c_birth_month, c_birth_year, c_birth_country,
                c_login, c_email_address, c_last_review_date_sk)) AS variants,
           ANY_VALUE(customer_extract) AS v
    FROM customer_extract GROUP BY 1, 2
),
d AS (SELECT extract_date, LAG(extract_date) OVER (ORDER BY extract_date) AS prev_date
      FROM (SELECT DISTINCT extract_date FROM customer_extract)),
p AS (SELECT * FROM d WHERE prev_date IS NOT NULL),
n AS (SELECT r.* FROM r JOIN p USING (extract_date)),
o AS (SELECT p.extract_date, r.c_customer_sk, r.variants, r.v FROM r JOIN p ON r.extract_date = p.prev_date),
j AS (
    SELECT COALESCE(n.extract_date, o.extract_date) AS extract_date,
           COALESCE(n.c_customer_sk, o.c_customer_sk) AS c_customer_sk,
           n.variants AS nv, o.variants AS ov, n.v AS new, o.v AS old
    FROM n FULL OUTER JOIN o ON n.extract_date = o.extract_date AND n.c_customer_sk = o.c_customer_sk
),
c AS (
    SELECT extract_date, c_customer_sk,
           CASE WHEN old IS NULL THEN 'new' WHEN new IS NULL THEN 'gone' ELSE 'changed' END AS change_kind,
           CASE WHEN old IS NULL OR new IS NULL THEN []::VARCHAR[] ELSE list_sort(list_filter([
               CASE WHEN new.c_salutation IS DISTINCT FROM old.c_salutation THEN 'c_salutation' END,
               CASE WHEN new.c_preferred_cust_flag IS DISTINCT FROM old.c_preferred_cust_flag THEN 'c_preferred_cust_flag' END,
               CASE WHEN new.c_first_sales_date_sk IS DISTINCT FROM old.c_first_sales_date_sk THEN 'c_first_sales_date_sk' END,
               CASE WHEN new.c_login IS DISTINCT FROM old.c_login THEN 'c_login' END,
               CASE WHEN new.c_current_cdemo_sk IS DISTINCT FROM old.c_current_cdemo_sk THEN 'c_current_cdemo_sk' END,
               CASE WHEN new.c_first_name IS DISTINCT FROM old.c_first_name THEN 'c_first_name' END,
               CASE WHEN new.c_current_hdemo_sk IS DISTINCT FROM old.c_current_hdemo_sk THEN 'c_current_hdemo_sk' END,
               CASE WHEN new.c_current_addr_sk IS DISTINCT FROM old.c_current_addr_sk THEN 'c_current_addr_sk' END,
               CASE WHEN new.c_last_name IS DISTINCT FROM old.c_last_name THEN 'c_last_name' END,
               CASE WHEN new.c_customer_id IS DISTINCT FROM old.c_customer_id THEN 'c_customer_id' END,
               CASE WHEN new.c_last_review_date_sk IS DISTINCT FROM old.c_last_review_date_sk THEN 'c_last_review_date_sk' END,
               CASE WHEN new.c_birth_month IS DISTINCT FROM old.c_birth_month THEN 'c_birth_month' END,
               CASE WHEN new.c_birth_country IS DISTINCT FROM old.c_birth_country THEN 'c_birth_country' END,
               CASE WHEN new.c_birth_year IS DISTINCT FROM old.c_birth_year THEN 'c_birth_year' END,
               CASE WHEN new.c_birth_day IS DISTINCT FROM old.c_birth_day THEN 'c_birth_day' END,
               CASE WHEN new.c_email_address IS DISTINCT FROM old.c_email_address THEN 'c_email_address' END,
               CASE WHEN new.c_first_shipto_date_sk IS DISTINCT FROM old.c_first_shipto_date_sk THEN 'c_first_shipto_date_sk' END
           ], lambda x: x IS NOT NULL)) END AS changed_columns
    FROM j WHERE COALESCE(nv, 1) = 1 AND COALESCE(ov, 1) = 1
)
SELECT * FROM c WHERE change_kind <> 'changed' OR len(changed_columns) > 0
"""

CUSTOMER_DIMENSION_STEP_SQL = """
WITH tonight AS (
    SELECT * FROM customer_extract WHERE extract_date = (SELECT MAX(extract_date) FROM customer_extract)
),
source AS (
    SELECT * FROM (SELECT DISTINCT * FROM tonight)
    QUALIFY COUNT(*) OVER (PARTITION BY c_customer_sk) = 1
),
compared AS (
    SELECT t.*, s.extract_date AS as_of,
           t.c_salutation = s.c_salutation AND t.c_preferred_cust_flag = s.c_preferred_cust_flag
           AND t.c_login = s.c_login AND t.c_first_name = s.c_first_name
           AND t.c_current_addr_sk = s.c_current_addr_sk AND t.c_last_name = s.c_last_name
           AND t.c_customer_id = s.c_customer_id AND t.c_birth_country = s.c_birth_country
           AND t.c_email_address = s.c_email_address AS strict_equal,
           COALESCE(t.c_first_sales_date_sk, 0) = COALESCE(s.c_first_sales_date_sk, 0)
           AND COALESCE(t.c_current_cdemo_sk, 0) = COALESCE(s.c_current_cdemo_sk, 0)
           AND COALESCE(t.c_current_hdemo_sk, 0) = COALESCE(s.c_current_hdemo_sk, 0)
           AND COALESCE(t.c_last_review_date_sk, 0) = COALESCE(s.c_last_review_date_sk, 0)
           AND COALESCE(t.c_birth_month, 0) = COALESCE(s.c_birth_month, 0)
           AND COALESCE(t.c_birth_year, 0) = COALESCE(s.c_birth_year, 0)
           AND COALESCE(t.c_birth_day, 0) = COALESCE(s.c_birth_day, 0)
           AND COALESCE(t.c_first_shipto_date_sk, 0) = COALESCE(s.c_first_shipto_date_sk, 0) AS filled_equal
    FROM stored_customer_snapshot t LEFT JOIN source s USING (c_customer_sk)
)
-- With a NULL among the strict columns rows are never equal, and differ only if another column does.
SELECT c_salutation, c_preferred_cust_flag, c_first_sales_date_sk, c_customer_sk, c_login, c_current_cdemo_sk,
       c_first_name, c_current_hdemo_sk, c_current_addr_sk, c_last_name, c_customer_id, c_last_review_date_sk,
       c_birth_month, c_birth_country, c_birth_year, c_birth_day, c_email_address, c_first_shipto_date_sk,
       CAST(start_date AS TIMESTAMP) AS start_date,
       CAST(CASE WHEN as_of IS NOT NULL AND (strict_equal IS FALSE OR NOT filled_equal) THEN as_of
                 ELSE end_date END AS TIMESTAMP) AS end_date
FROM compared
UNION ALL
SELECT c_salutation, c_preferred_cust_flag, c_first_sales_date_sk, c_customer_sk, c_login, c_current_cdemo_sk,
       c_first_name, c_current_hdemo_sk, c_current_addr_sk, c_last_name, c_customer_id, c_last_review_date_sk,
       c_birth_month, c_birth_country, c_birth_year, c_birth_day, c_email_address, c_first_shipto_date_sk,
       CAST(extract_date AS TIMESTAMP), NULL
FROM source s
WHERE NOT EXISTS (SELECT 1 FROM compared t
                  WHERE t.c_customer_sk = s.c_customer_sk AND t.strict_equal AND t.filled_equal)
"""

REPAIR_CUSTOMER_HISTORY_SQL = """
WITH stored AS (
    SELECT *, ROW(c_salutation, c_preferred_cust_flag, c_first_sales_date_sk, c_login, c_current_cdemo_sk, c_first_name,
                  c_current_hdemo_sk, c_current_addr_sk, c_last_name, c_customer_id, c_last_review_date_sk, c_birth_month,
                  c_birth_country, c_birth_year, c_birth_day, c_email_address, c_first_shipto_date_sk) AS v
    FROM stored_customer_snapshot
),
clashing AS (
    SELECT DISTINCT c_customer_sk FROM (SELECT c_customer_sk FROM stored GROUP BY c_customer_sk, start_date HAVING COUNT(DISTINCT v) > 1)
),
orderly AS (SELECT * FROM stored ANTI JOIN clashing USING (c_customer_sk)),
marked AS (
    SELECT *, LAG(v) OVER w IS DISTINCT FROM v OR ROW_NUMBER() OVER w = 1 AS starts
    FROM orderly WINDOW w AS (PARTITION BY c_customer_sk ORDER BY start_date)
),
-- Equal rows of one start may come in any order; only the first of them can start a version.
numbered AS (
    SELECT *, SUM(CAST(starts AS INT)) OVER (PARTITION BY c_customer_sk ORDER BY start_date) AS version FROM marked
),
versions AS (
    SELECT c_customer_sk, version, ANY_VALUE(numbered) AS r, MIN(start_date) AS first_day,
           CASE WHEN COUNT(*) = COUNT(end_date) THEN MAX(end_date) END AS last_day
    FROM numbered GROUP BY c_customer_sk, version
),
mended AS (
    SELECT r, first_day, COALESCE(LEAD(first_day) OVER (PARTITION BY c_customer_sk ORDER BY version), last_day) AS until FROM versions
)
SELECT r.c_salutation, r.c_preferred_cust_flag, r.c_first_sales_date_sk, r.c_customer_sk, r.c_login, r.c_current_cdemo_sk,
       r.c_first_name, r.c_current_hdemo_sk, r.c_current_addr_sk, r.c_last_name, r.c_customer_id, r.c_last_review_date_sk,
       r.c_birth_month, r.c_birth_country, r.c_birth_year, r.c_birth_day, r.c_email_address, r.c_first_shipto_date_sk,
       CAST(first_day AS TIMESTAMP) AS start_date, CAST(until AS TIMESTAMP) AS end_date
FROM mended
UNION ALL
SELECT c_salutation, c_preferred_cust_flag, c_first_sales_date_sk, c_customer_sk, c_login, c_current_cdemo_sk,
       c_first_name, c_current_hdemo_sk, c_current_addr_sk, c_last_name, c_customer_id, c_last_review_date_sk,
       c_birth_month, c_birth_country, c_birth_year, c_birth_day, c_email_address, c_first_shipto_date_sk,
       CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP)
FROM stored SEMI JOIN clashing USING (c_customer_sk)
"""
