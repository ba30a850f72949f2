"""Customer history: the Spark merge against a row-by-row model of the rules,
worked histories in both modes, and the dimension and analyses."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from oracle import assert_same, rows

from retailflow.operators import customers as cust
from retailflow.operators.scd2 import (
    KEY,
    SNAPSHOT_COLUMNS,
    STRICT_COLUMNS,
    VALUE_COLUMNS,
    ZERO_FILLED_COLUMNS,
    empty_snapshot,
    step_corrected,
    step_literal,
    unique_source_rows,
)
from retailflow.plans import customers as C
from retailflow.schemas import CUSTOMER_COLUMNS, CUSTOMER_TYPES
from retailflow.sources.raw import RawTables

CUSTOMER_DDL = ", ".join(f"{c} {t}" for c, t in CUSTOMER_TYPES.items())


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NA else v


def model_history(extract: pd.DataFrame, mode: str) -> list[dict]:
    """Row-by-row model of the merge rules, applied extract by extract."""
    snapshot: list[dict] = []
    for day in sorted(extract["extract_date"].unique()):
        part = extract[extract["extract_date"] == day]
        by_key: dict = {}
        for rec in part[CUSTOMER_COLUMNS].to_dict("records"):
            rec = {k: _none(v) for k, v in rec.items()}
            by_key.setdefault(rec[KEY], set()).add(tuple(rec[c] for c in CUSTOMER_COLUMNS))
        source = {k: dict(zip(CUSTOMER_COLUMNS, next(iter(v)))) for k, v in by_key.items() if len(v) == 1}
        as_of = dt.datetime(day.year, day.month, day.day)
        if mode == "literal":
            def equal(t, s):
                return (t[KEY] == s[KEY]
                        and all(t[c] is not None and s[c] is not None and t[c] == s[c] for c in STRICT_COLUMNS)
                        and all((t[c] or 0) == (s[c] or 0) for c in ZERO_FILLED_COLUMNS))

            def differs(t, s):
                return (any(t[c] is not None and s[c] is not None and t[c] != s[c] for c in STRICT_COLUMNS)
                        or any((t[c] or 0) != (s[c] or 0) for c in ZERO_FILLED_COLUMNS))
            earlier = list(snapshot)
            inserts = [dict(s, start_date=as_of, end_date=None) for s in source.values()
                       if not any(equal(t, s) for t in earlier if t[KEY] == s[KEY])]
            for t in earlier:
                s = source.get(t[KEY])
                if s is not None and differs(t, s):
                    t["end_date"] = as_of
            snapshot.extend(inserts)
        else:
            open_rows = {t[KEY]: t for t in snapshot if t["end_date"] is None}
            for k, s in source.items():
                t = open_rows.get(k)
                if t is not None and all(t[c] == s[c] for c in VALUE_COLUMNS):
                    continue
                if t is not None:
                    t["end_date"] = as_of
                snapshot.append(dict(s, start_date=as_of, end_date=None))
    return snapshot


@pytest.fixture(scope="module")
def extract(spark, medium):
    return spark.read.parquet(f"{medium}/customer_extract.parquet").toPandas()


@pytest.mark.parametrize("mode", ["literal", "corrected"])
def test_history_matches_row_model(spark, medium, extract, mode):
    job = C.scd2_customer_snapshot if mode == "literal" else C.scd2_customer_snapshot_corrected
    got = rows(tuple(r) for r in job(spark, medium).select(*SNAPSHOT_COLUMNS).collect())
    want = rows(tuple(r[c] for c in SNAPSHOT_COLUMNS) for r in model_history(extract, mode))
    assert got == want


def test_corrected_history_laws(spark, medium):
    snap = C.scd2_customer_snapshot_corrected(spark, medium)
    assert cust.history_anomalies(snap).count() == 0


# Worked histories, made up for the test: one strict column (e-mail) or one
# zero-filled column (birth day) over three runs; "absent" means the customer
# is not in that extract.
T1, T2, T3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
HISTORIES = {
    1: ("strict", ["A", "A", "A"]),
    2: ("strict", ["A", "B", "B"]),
    3: ("strict", ["A", "B", "A"]),
    4: ("strict", [None, None, None]),
    5: ("strict", [None, "B", "B"]),
    6: ("zero", [None, 0, 0]),
    7: ("strict", ["A", "absent", "absent"]),
    8: ("strict", ["absent", "A", "A"]),
}
EXPECTED = {
    "literal": {
        1: [("A", T1, None)], 2: [("A", T1, T3), ("B", T2, None)], 3: [("A", T1, T2), ("B", T2, T3)],
        4: [(None, T1, None), (None, T2, None), (None, T3, None)], 5: [(None, T1, None), ("B", T2, None)],
        6: [(None, T1, None)], 7: [("A", T1, None)], 8: [("A", T2, None)],
    },
    "corrected": {
        1: [("A", T1, None)], 2: [("A", T1, T2), ("B", T2, None)],
        3: [("A", T1, T2), ("B", T2, T3), ("A", T3, None)], 4: [(None, T1, None)],
        5: [(None, T1, T2), ("B", T2, None)], 6: [(None, T1, T2), (0, T2, None)],
        7: [("A", T1, None)], 8: [("A", T2, None)],
    },
}


def _extract_row(key: int, kind: str, value):
    """A made-up customer row; only the compared column varies."""
    row = {c: None for c in CUSTOMER_COLUMNS}
    row.update({KEY: key, "c_customer_id": f"id{key}", "c_first_name": "Ann", "c_last_name": "Lee",
                "c_salutation": "Ms", "c_preferred_cust_flag": "Y", "c_login": "x",
                "c_current_addr_sk": 1, "c_birth_country": "X", "c_email_address": "e"})
    if kind == "strict":
        row["c_email_address"] = value
    else:
        row["c_birth_day"] = value
    return row


@pytest.mark.parametrize("mode", ["literal", "corrected"])
def test_worked_histories(spark, mode):
    step = step_literal if mode == "literal" else step_corrected
    snap = empty_snapshot(spark)
    for i, day in enumerate([T1, T2, T3]):
        rows_ = [_extract_row(k, kind, vals[i]) for k, (kind, vals) in HISTORIES.items()
                 if vals[i] != "absent"]
        src = spark.createDataFrame(rows_, CUSTOMER_DDL)
        source, _ = unique_source_rows(src)
        # Small inputs: materialize each step so the next one starts from plain rows.
        snap = spark.createDataFrame(step(snap, source, day).collect(), snap.schema)
    for key, (kind, _) in HISTORIES.items():
        col = "c_email_address" if kind == "strict" else "c_birth_day"
        got = sorted(((r[col], r["start_date"].date(), r["end_date"].date() if r["end_date"] else None)
                      for r in snap.where(f"{KEY} = {key}").collect()), key=str)
        want = sorted(((v, s, e) for v, s, e in EXPECTED[mode][key]), key=str)
        assert got == want, (mode, key, got, want)


def test_clashing_keys_left_out(spark):
    base = _extract_row(1, "strict", "A")
    other = dict(base, c_email_address="B")
    again = _extract_row(2, "strict", "C")
    src = spark.createDataFrame([base, other, again, again], CUSTOMER_DDL)
    clean, clashes = unique_source_rows(src)
    assert [r[KEY] for r in clean.collect()] == [2]
    assert [r[KEY] for r in clashes.collect()] == [1]


def test_customer_changes_match_sql(spark, medium):
    assert_same(C.customer_changes_between_extracts(spark, medium), C.CUSTOMER_CHANGES_SQL, medium)


def test_nightly_step_on_the_stored_history_matches_sql(spark, medium):
    assert assert_same(C.customer_dimension_step(spark, medium), C.CUSTOMER_DIMENSION_STEP_SQL, medium)


def test_dimension_has_45_columns_and_one_row_per_version(spark, medium):
    dim = C.build_customer_dimension(spark, medium)
    assert len(dim.columns) == 45
    snap = C.scd2_customer_snapshot(spark, medium)
    assert dim.count() == snap.count()


def test_daily_job_one_extract_at_a_time_equals_the_replay(spark, small):
    from pyspark.sql import functions as F

    from retailflow.plans.context import JobContext
    ctx = JobContext.open(spark, small, "test-daily-customers")
    extracts = ctx.raw.customer_extract
    for day in C.extract_dates(extracts):
        C.refresh_customer_history(ctx, extracts.where(F.col("extract_date") == F.lit(day)), day)
        # The dimension is rebuilt after every step, one row per version.
        assert ctx.store.read(C.DIMENSION_TABLE).count() == ctx.store.read(C.SNAPSHOT_TABLE["literal"]).count()
    got = rows(tuple(r) for r in ctx.store.read(C.SNAPSHOT_TABLE["literal"]).select(*SNAPSHOT_COLUMNS).collect())
    want = rows(tuple(r) for r in C.scd2_customer_snapshot(spark, small).collect())
    assert got == want


def test_dimension_equals_plain_left_joins(spark, medium):
    from retailflow.operators.customers import DIMENSION_COLUMNS, denormalize_customer
    snap = C.scd2_customer_snapshot(spark, medium)
    ca, cd, hd, ib = (spark.read.parquet(f"{medium}/{t}.parquet") for t in
                      ("customer_address", "customer_demographics", "household_demographics", "income_band"))
    plain = (snap.join(ca, snap.c_current_addr_sk == ca.ca_address_sk, "left")
                 .join(cd, snap.c_current_cdemo_sk == cd.cd_demo_sk, "left")
                 .join(hd, snap.c_current_hdemo_sk == hd.hd_demo_sk, "left")
                 .join(ib, hd.hd_income_band_sk == ib.ib_income_band_sk, "left")).select(*DIMENSION_COLUMNS)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # force shuffle joins
        got = rows(tuple(r) for r in denormalize_customer(snap, ca, cd, hd, ib).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == rows(tuple(r) for r in plain.collect())


def test_growing_lookups_are_not_broadcast(spark, small, capsys):
    raw = RawTables(spark, small)
    cust.denormalize_customer(empty_snapshot(spark), raw.customer_address, raw.customer_demographics, raw.household_demographics, raw.income_band).explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == 3 and plan.count("BroadcastHashJoin") <= 1
