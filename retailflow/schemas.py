"""Schemas of the tables the jobs write, as Spark DDL strings and StructTypes."""

from __future__ import annotations

# The 18 customer columns in the order the customer history stores them.
CUSTOMER_COLUMNS = [
    "c_salutation", "c_preferred_cust_flag", "c_first_sales_date_sk", "c_customer_sk",
    "c_login", "c_current_cdemo_sk", "c_first_name", "c_current_hdemo_sk",
    "c_current_addr_sk", "c_last_name", "c_customer_id", "c_last_review_date_sk",
    "c_birth_month", "c_birth_country", "c_birth_year", "c_birth_day",
    "c_email_address", "c_first_shipto_date_sk",
]

CUSTOMER_TYPES = {
    "c_salutation": "string", "c_preferred_cust_flag": "string",
    "c_first_sales_date_sk": "bigint", "c_customer_sk": "bigint", "c_login": "string",
    "c_current_cdemo_sk": "bigint", "c_first_name": "string", "c_current_hdemo_sk": "bigint",
    "c_current_addr_sk": "bigint", "c_last_name": "string", "c_customer_id": "string",
    "c_last_review_date_sk": "bigint", "c_birth_month": "bigint", "c_birth_country": "string",
    "c_birth_year": "bigint", "c_birth_day": "bigint", "c_email_address": "string",
    "c_first_shipto_date_sk": "bigint",
}

# Columns the dimension takes from each lookup table, in dimension order.
ADDRESS_COLUMNS = [
    "ca_street_name", "ca_suite_number", "ca_state", "ca_location_type", "ca_country",
    "ca_address_id", "ca_county", "ca_street_number", "ca_zip", "ca_city", "ca_gmt_offset",
]
DEMOGRAPHIC_COLUMNS = [
    "cd_dep_employed_count", "cd_dep_count", "cd_credit_rating", "cd_education_status",
    "cd_purchase_estimate", "cd_marital_status", "cd_dep_college_count", "cd_gender",
]
HOUSEHOLD_COLUMNS = ["hd_buy_potential", "hd_dep_count", "hd_vehicle_count", "hd_income_band_sk"]
INCOME_BAND_COLUMNS = ["ib_lower_bound", "ib_upper_bound"]

DAILY_SALES_DDL = (
    "warehouse_sk bigint, item_sk bigint, sold_date_sk bigint, sold_wk_num bigint, "
    "sold_yr_num bigint, daily_qty bigint, daily_sales_amt double, daily_net_profit double"
)
DAILY_SALES_COLUMNS = [c.split()[0] for c in DAILY_SALES_DDL.split(", ")]

WEEKLY_SALES_INVENTORY_DDL = (
    "warehouse_sk bigint, item_sk bigint, sold_wk_sk bigint, sold_wk_num bigint, "
    "sold_yr_num bigint, sum_qty_wk bigint, sum_amt_wk double, sum_profit_wk double, "
    "avg_qty_dy decimal(38,6), inv_qty_wk bigint, wks_sply decimal(38,6), "
    "low_stock_flg_wk boolean"
)
WEEKLY_SALES_INVENTORY_COLUMNS = [c.split()[0] for c in WEEKLY_SALES_INVENTORY_DDL.split(", ")]

CUSTOMER_SNAPSHOT_DDL = ", ".join(
    [f"{c} {CUSTOMER_TYPES[c]}" for c in CUSTOMER_COLUMNS]
    + ["start_date timestamp_ntz", "end_date timestamp_ntz"]
)

INVENTORY_DDL = (
    "inv_date_sk bigint, inv_item_sk bigint, inv_warehouse_sk bigint, "
    "inv_quantity_on_hand bigint"
)

CONFORMED_SALES_DDL = (
    "channel string, warehouse_sk bigint, item_sk bigint, sold_date_sk bigint, "
    "quantity bigint, sales_amt decimal(28,2), net_profit decimal(7,2)"
)

CHECK_RESULT_DDL = "check_name string, violations bigint, passed boolean"
