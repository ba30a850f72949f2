"""Type-2 slowly changing customer history.

A snapshot row is one version of a customer, valid from ``start_date`` until
``end_date`` (NULL: still open). Each daily extract is merged into the
snapshot in one step. Two step rules exist:

``literal``
    The warehouse-style merge the history was first kept with. Nine *strict*
    columns compare with plain ``=`` (NULL never equals anything); the eight
    *zero-filled* columns treat NULL as 0. A source row equal to no stored
    version is inserted as open; every stored version (closed ones too) that
    differs from its source row gets ``end_date = as_of``. A NULL in a strict
    column therefore adds a version on every run, and A -> B -> A leaves no
    open version.

``corrected``
    NULL-safe comparison of all 17 columns, against open versions only: at
    most one open version per customer, no overlapping ranges, closed rows
    never change.

Both are expressed as one window per customer key over the stored versions
and the extract's row side by side, so a step costs one shuffle and one
sort of the snapshot, whatever its size; no key pairs versions with versions.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.measures import run_date
from retailflow.schemas import CUSTOMER_COLUMNS, CUSTOMER_SNAPSHOT_DDL

KEY = "c_customer_sk"
# Columns compared with plain equality in the literal rule (NULL never matches).
STRICT_COLUMNS = [
    "c_salutation", "c_preferred_cust_flag", "c_login", "c_first_name", "c_current_addr_sk",
    "c_last_name", "c_customer_id", "c_birth_country", "c_email_address",
]
# Columns compared with NULL read as 0 in the literal rule.
ZERO_FILLED_COLUMNS = [
    "c_first_sales_date_sk", "c_current_cdemo_sk", "c_current_hdemo_sk", "c_last_review_date_sk",
    "c_birth_month", "c_birth_year", "c_birth_day", "c_first_shipto_date_sk",
]
VALUE_COLUMNS = [c for c in CUSTOMER_COLUMNS if c != KEY]
SNAPSHOT_SCHEMA = CUSTOMER_SNAPSHOT_DDL
SNAPSHOT_COLUMNS = CUSTOMER_COLUMNS + ["start_date", "end_date"]


def unique_source_rows(extract: DataFrame, *by: str) -> tuple[DataFrame, DataFrame]:
    """Split one extract into usable rows and clashing keys.

    Exact repeats count once. A key with two different rows is left out (and
    returned as a clash): a merge cannot tell which row is right. The
    smallest and largest row per key are compared; they are equal exactly
    when all of the key's rows are equal. This is one aggregation with O(1)
    state per key, so a key repeated many times costs no memory. With ``by``
    (``"extract_date"``) many extracts are split at once, each on its own.
    """
    row = F.struct(*[F.col(c) for c in VALUE_COLUMNS])
    per_key = extract.groupBy(*by, KEY).agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    same = F.col("lo").eqNullSafe(F.col("hi"))
    clean = per_key.where(same).select(*by, KEY, "lo.*").select(*by, *CUSTOMER_COLUMNS)
    clashes = per_key.where(~same).select(*by, KEY)
    return clean, clashes


def rows_differ_literal(t: "_Side", s: "_Side") -> Column:
    """The literal rule's difference: some strict column non-NULL on both sides
    and unequal, or some zero-filled column unequal after NULL as 0."""
    parts = [F.coalesce(t[c] != s[c], F.lit(False)) for c in STRICT_COLUMNS]
    parts += [F.coalesce(t[c], F.lit(0)) != F.coalesce(s[c], F.lit(0)) for c in ZERO_FILLED_COLUMNS]
    return reduce(lambda a, b: a | b, parts)


def rows_differ_null_safe(t: "_Side", s: "_Side") -> Column:
    """Some of the 17 value columns differ, NULL equal only to NULL."""
    return reduce(lambda a, b: a | b, [~t[c].eqNullSafe(s[c]) for c in VALUE_COLUMNS])


def _versioned(df: DataFrame, start: Column, end: Column) -> DataFrame:
    return df.select(*CUSTOMER_COLUMNS, start.cast("timestamp_ntz").alias("start_date"),
                     end.cast("timestamp_ntz").alias("end_date"))


def step_literal(snapshot: DataFrame, source: DataFrame, as_of: dt.date) -> DataFrame:
    """One literal merge of a unique-keyed extract into the snapshot.

    The snapshot and the extract meet in one window per customer key, so a
    step shuffles and sorts the snapshot once, whatever its size: every
    stored version sees its key's source row and is closed when it differs
    from it, and the source row is inserted when no stored version of its
    key equals it. A key's window holds its versions and at most one source
    row.
    """
    stamp = run_date(as_of)
    both = _side_by_side(snapshot, source)
    per_key = Window.partitionBy(KEY)
    src_row = F.struct(*[F.col(c) for c in VALUE_COLUMNS])
    paired = both.withColumn("s", F.max(F.when(F.col("is_source"), src_row)).over(per_key))
    row, other = _Side(""), _Side("s.")
    equal = reduce(lambda a, b: a & b, [F.coalesce(row[c] == other[c], F.lit(False)) for c in STRICT_COLUMNS]
                   + [F.coalesce(row[c], F.lit(0)) == F.coalesce(other[c], F.lit(0)) for c in ZERO_FILLED_COLUMNS])
    flagged = paired.withColumn(
        "matched", F.max(F.when(~F.col("is_source") & equal, F.lit(True))).over(per_key))
    # Each input row gives at most one output row: a stored version (closed
    # when it differs from the source) or an inserted source row.
    is_source = F.col("is_source")
    kept = flagged.where(~is_source | F.col("matched").isNull())
    return kept.select(
        *CUSTOMER_COLUMNS,
        F.when(is_source, stamp).otherwise(F.col("start_date")).cast("timestamp_ntz").alias("start_date"),
        F.when(is_source, F.lit(None))
         .when(F.col("s").isNotNull() & rows_differ_literal(row, other), stamp)
         .otherwise(F.col("end_date")).cast("timestamp_ntz").alias("end_date"))


def step_corrected(snapshot: DataFrame, source: DataFrame, as_of: dt.date) -> DataFrame:
    """One corrected merge: NULL-safe, against open versions only.

    Like the literal step, one window per customer key: the key's open
    version is closed and the source row inserted when they differ (or the
    source row is inserted when there is no open version); closed versions
    pass through unchanged.
    """
    stamp = run_date(as_of)
    per_key = Window.partitionBy(KEY)
    values = F.struct(*[F.col(c) for c in VALUE_COLUMNS])
    is_source = F.col("is_source")
    is_open = ~is_source & F.col("end_date").isNull()
    paired = (_side_by_side(snapshot, source)
              .withColumn("s", F.max(F.when(is_source, values)).over(per_key))
              .withColumn("o", F.max(F.when(is_open, values)).over(per_key)))
    row, src, opened = _Side(""), _Side("s."), _Side("o.")
    open_differs = F.col("s").isNotNull() & rows_differ_null_safe(row, src)
    insert = F.col("o").isNull() | rows_differ_null_safe(opened, src)
    kept = paired.where(~is_source | insert)
    return kept.select(
        *CUSTOMER_COLUMNS,
        F.when(is_source, stamp).otherwise(F.col("start_date")).cast("timestamp_ntz").alias("start_date"),
        F.when(is_source, F.lit(None))
         .when(is_open & open_differs, stamp)
         .otherwise(F.col("end_date")).cast("timestamp_ntz").alias("end_date"))


def replay_literal(source: DataFrame) -> DataFrame:
    """All literal merges of ``source`` (usable rows with their ``extract_date``)
    from an empty snapshot, in one pass.

    A source row equals a stored version exactly when an earlier row of its key
    had the same values, so the first of equal rows starts a version, and a row
    with a NULL in a strict column always does. A version ends on the last later
    date whose row differs from it. A key's window holds its distinct rows, at
    most one per extract.
    """
    same_values = [*STRICT_COLUMNS, *[F.coalesce(F.col(c), F.lit(0)) for c in ZERO_FILLED_COLUMNS]]
    equals_nothing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in STRICT_COLUMNS])
    distinct = source.groupBy(*CUSTOMER_COLUMNS).agg(F.collect_set("extract_date").alias("days"))
    rows = distinct.select(
        "*", F.min(F.array_min("days")).over(Window.partitionBy(KEY, *same_values)).alias("first_day"),
        F.collect_list(F.struct(*VALUE_COLUMNS, F.array_max("days").alias("last_day")))
         .over(Window.partitionBy(KEY)).alias("key_rows"))
    # Of rows that are equal but for NULL against 0, the one seen first starts the version.
    starts = F.when(equals_nothing, F.col("days")).otherwise(
        F.filter("days", lambda day: day == F.col("first_day")))
    later = F.array_max(F.transform(
        F.filter("key_rows", lambda other: rows_differ_literal(_Side(""), other)), lambda other: other["last_day"]))
    versions = rows.select(*CUSTOMER_COLUMNS, later.alias("ended"), F.explode(starts).alias("started"))
    return _versioned(versions, F.col("started"), F.when(F.col("ended") > F.col("started"), F.col("ended")))


def replay_corrected(source: DataFrame) -> DataFrame:
    """All corrected merges of ``source`` from an empty snapshot, in one pass: a row
    that differs from its key's previous one starts a version and ends the last."""
    in_order = Window.partitionBy(KEY).orderBy("extract_date")
    values = F.struct(*VALUE_COLUMNS)
    changes = (source.withColumn("previous", F.lag(values).over(in_order))
                     .where(F.col("previous").isNull() | rows_differ_null_safe(_Side(""), _Side("previous."))))
    versions = changes.withColumn("ended", F.lead("extract_date").over(in_order))
    return _versioned(versions, F.col("extract_date"), F.col("ended"))


def mend_history(history: DataFrame) -> DataFrame:
    """One unbroken line of versions per customer, from a history with repeats, gaps or overlaps.

    In order of their start, neighbouring rows with the same values become one version, which ends where the next one
    starts. The last version is open if any of its rows is. A customer with different rows of one
    start can't be put in order: its rows stay as stored, marked ``as_stored``.
    """
    in_order = Window.partitionBy(KEY).orderBy("start_date")
    same_start = in_order.rangeBetween(Window.currentRow, Window.currentRow)
    rows = history.select(KEY, "start_date", "end_date", F.struct(*VALUE_COLUMNS).alias("row"))
    marked = (rows.withColumn("clash", F.min("row").over(same_start) != F.max("row").over(same_start))
              .withColumn("as_stored", F.max("clash").over(Window.partitionBy(KEY)))
              .withColumn("starts", F.col("as_stored") | ~F.col("row").eqNullSafe(F.lag("row").over(in_order)))
              .withColumn("version", F.count_if("starts").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    versions = marked.groupBy(KEY, "as_stored", "version").agg(
        F.first("row").alias("row"), F.min("start_date").alias("start_date"),
        F.when(~F.bool_or(F.col("end_date").isNull()), F.max("end_date")).alias("last_end"))
    following = F.lead("start_date").over(Window.partitionBy(KEY).orderBy("version"))
    end = F.when(F.col("as_stored"), F.col("last_end")).otherwise(F.coalesce(following, "last_end"))
    return versions.select(KEY, "row.*", "start_date", end.alias("end_date"), "as_stored").select(*SNAPSHOT_COLUMNS, "as_stored")


def _side_by_side(snapshot: DataFrame, source: DataFrame) -> DataFrame:
    """Stored versions and source rows in one frame, told apart by ``is_source``."""
    return (snapshot.select(*SNAPSHOT_COLUMNS, F.lit(False).alias("is_source"))
                    .unionByName(source.select(*CUSTOMER_COLUMNS,
                                               F.lit(None).cast("timestamp_ntz").alias("start_date"),
                                               F.lit(None).cast("timestamp_ntz").alias("end_date"),
                                               F.lit(True).alias("is_source"))))


class _Side:
    """Column access with a prefix (``"s."`` for a struct), so a stored row
    and a source row compare with the same rule functions."""

    def __init__(self, prefix: str):
        self.prefix = prefix

    def __getitem__(self, name: str) -> Column:
        return F.col(f"{self.prefix}{name}")


STEPS = {"literal": step_literal, "corrected": step_corrected}
REPLAYS = {"literal": replay_literal, "corrected": replay_corrected}


def empty_snapshot(spark) -> DataFrame:
    return spark.createDataFrame([], SNAPSHOT_SCHEMA)
