"""The sales facts against their reference SQL."""

from __future__ import annotations

from oracle import assert_same

from retailflow.plans import facts


def test_conformed_lines_match_sql(spark, medium):
    df = facts.conformed_sales_lines(spark, medium)
    assert_same(df, facts.CONFORMED_SALES_LINES_SQL, medium)


def test_daily_fact_matches_sql(spark, medium):
    df = facts.build_daily_sales(spark, medium)
    assert_same(df, facts.DAILY_SALES_SQL, medium)


def test_weekly_fact_matches_sql(spark, medium):
    df = facts.build_weekly_sales_inventory(spark, medium)
    assert assert_same(df, facts.WEEKLY_SALES_INVENTORY_SQL, medium) > 0


def test_weekly_fact_on_small_data(spark, small):
    df = facts.build_weekly_sales_inventory(spark, small)
    assert_same(df, facts.WEEKLY_SALES_INVENTORY_SQL, small)


def test_stored_tables_keep_their_declared_schemas(spark, small):
    from retailflow.operators.customers import DIMENSION_COLUMNS
    from retailflow.plans import customers
    from retailflow.schemas import CUSTOMER_SNAPSHOT_DDL, DAILY_SALES_DDL, WEEKLY_SALES_INVENTORY_DDL

    def ddl(df):
        return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields).replace(" long", " bigint")

    assert ddl(facts.build_daily_sales(spark, small)) == DAILY_SALES_DDL
    assert ddl(facts.build_weekly_sales_inventory(spark, small)) == WEEKLY_SALES_INVENTORY_DDL
    assert ddl(customers.scd2_customer_snapshot(spark, small)) == CUSTOMER_SNAPSHOT_DDL
    assert customers.build_customer_dimension(spark, small).columns == DIMENSION_COLUMNS
