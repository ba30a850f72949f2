"""Retail sales and stock analytics on Spark.

Builds a daily sales fact over the catalog and web channels, a weekly sales
and inventory fact with weeks of supply and a low-stock flag, a type-2
customer history with its customer dimension, and the profiling, data-quality
and loading jobs around them. Everything is DataFrame and Spark SQL work over
Parquet tables.
"""

__version__ = "0.1.0"
