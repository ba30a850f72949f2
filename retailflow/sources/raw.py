"""Raw retail tables as the replication tool lands them: one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of each raw table of the retail model, in stored order.
RAW_COLUMNS = {
    "catalog_sales": [
        "cs_sold_date_sk", "cs_sold_time_sk", "cs_ship_date_sk", "cs_bill_customer_sk",
        "cs_bill_cdemo_sk", "cs_bill_hdemo_sk", "cs_bill_addr_sk", "cs_ship_customer_sk",
        "cs_ship_cdemo_sk", "cs_ship_hdemo_sk", "cs_call_center_sk", "cs_catalog_page_sk",
        "cs_ship_mode_sk", "cs_warehouse_sk", "cs_item_sk", "cs_promo_sk", "cs_order_number",
        "cs_quantity", "cs_sales_price", "cs_net_profit", "loaded_at"],
    "web_sales": [
        "ws_sold_date_sk", "ws_sold_time_sk", "ws_ship_date_sk", "ws_bill_customer_sk",
        "ws_web_page_sk", "ws_web_site_sk", "ws_warehouse_sk", "ws_item_sk", "ws_promo_sk",
        "ws_order_number", "ws_quantity", "ws_sales_price", "ws_net_profit", "loaded_at"],
    "inventory": ["inv_date_sk", "inv_item_sk", "inv_warehouse_sk", "inv_quantity_on_hand"],
    "inventory_feed": ["file_path", "modified_at", "content"],
    "customer_extract": [
        "c_customer_sk", "c_customer_id", "c_current_cdemo_sk", "c_current_hdemo_sk",
        "c_current_addr_sk", "c_first_shipto_date_sk", "c_first_sales_date_sk", "c_salutation",
        "c_first_name", "c_last_name", "c_preferred_cust_flag", "c_birth_day", "c_birth_month",
        "c_birth_year", "c_birth_country", "c_login", "c_email_address", "c_last_review_date_sk",
        "extract_date"],
    "customer_address": [
        "ca_address_sk", "ca_address_id", "ca_street_number", "ca_street_name", "ca_street_type",
        "ca_suite_number", "ca_city", "ca_county", "ca_state", "ca_zip", "ca_country",
        "ca_gmt_offset", "ca_location_type"],
    "customer_demographics": [
        "cd_demo_sk", "cd_gender", "cd_marital_status", "cd_education_status",
        "cd_purchase_estimate", "cd_credit_rating", "cd_dep_count", "cd_dep_employed_count",
        "cd_dep_college_count"],
    "household_demographics": [
        "hd_demo_sk", "hd_income_band_sk", "hd_buy_potential", "hd_dep_count", "hd_vehicle_count"],
    "income_band": ["ib_income_band_sk", "ib_lower_bound", "ib_upper_bound"],
    "warehouse": [
        "w_warehouse_sk", "w_warehouse_id", "w_warehouse_name", "w_warehouse_sq_ft", "w_city",
        "w_county", "w_state", "w_country", "w_gmt_offset"],
    "item": [
        "i_item_sk", "i_item_id", "i_rec_start_date", "i_rec_end_date", "i_product_name",
        "i_category", "i_class", "i_brand", "i_current_price", "i_manager_id"],
    "date_dim": ["d_date_sk", "cal_dt", "day_of_wk_num", "wk_num", "yr_num"],
}
RAW_TABLES = tuple(RAW_COLUMNS)


class RawTables:
    """Reads ``<folder>/<name>.parquet`` for each raw table.

    Reads are lazy; Catalyst prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self.read(name)
        raise AttributeError(name)

    def current_customers(self) -> DataFrame:
        """Rows of the latest customer extract, repeats included.

        The latest date is found with one aggregate over the extract date
        column alone; the filter then prunes the scan to that extract.
        """
        extracts = self.read("customer_extract")
        latest = extracts.agg(F.max("extract_date")).first()[0]
        return extracts.where(F.col("extract_date") == F.lit(latest))
