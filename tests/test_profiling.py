"""Profiling jobs against their reference SQL."""

from __future__ import annotations

import pytest
from oracle import assert_same, duck

from retailflow.plans import profiling as P

CASES = [
    (P.calendar_head, P.CALENDAR_HEAD_SQL),
    (P.fact_date_coverage, P.FACT_DATE_COVERAGE_SQL),
    (P.latest_daily_volume, P.LATEST_DAILY_VOLUME_SQL),
    (P.relationship_coverage, P.RELATIONSHIP_COVERAGE_SQL),
    (P.inventory_snapshot_multiplicity, P.INVENTORY_SNAPSHOT_MULTIPLICITY_SQL),
    (P.item_cadence, P.ITEM_CADENCE_SQL),
    (P.distinct_items, P.DISTINCT_ITEMS_SQL),
    (P.distinct_customers, P.DISTINCT_CUSTOMERS_SQL),
    (P.entity_counts, P.ENTITY_COUNTS_SQL),
    (P.null_counts, P.NULL_COUNTS_SQL),
    (P.customers_without_first_sale, P.CUSTOMERS_WITHOUT_FIRST_SALE_SQL),
    (P.sales_rows_by_date, P.SALES_ROWS_BY_DATE_SQL),
    (P.orphan_sales_keys, P.ORPHAN_SALES_KEYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile_matches_sql(spark, medium, job, sql):
    assert_same(job(spark, medium), sql, medium)


def test_probe_sample_keys_exist_and_count(spark, medium):
    got = P.probe_relationship_sample(spark, medium).collect()
    con = duck(medium)
    coverage = {r[0]: r[3] for r in con.sql(P.RELATIONSHIP_COVERAGE_SQL).fetchall()}
    per_link = {}
    for link, key in got:
        per_link.setdefault(link, []).append(key)
    for link, matched in coverage.items():
        assert len(per_link.get(link, [])) == min(5, matched), link
    for link, keys in per_link.items():
        table, column, dim = P.FACT_LINKS[link]
        dim_table = P.CURRENT_CUSTOMERS_SQL if dim == "customer" else dim
        key = P.DIMENSION_KEYS[dim]
        for k in keys:
            assert con.sql(f"SELECT COUNT(*) FROM {table} WHERE {column} = {k}").fetchall()[0][0] > 0
            assert con.sql(f"SELECT COUNT(*) FROM {dim_table} WHERE {key} = {k}").fetchall()[0][0] > 0
