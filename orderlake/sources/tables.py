"""Readers for the Parquet tables a run starts from.

``data_dir`` holds one Parquet file or folder per table: the parsed feed tables
(``shop_orders``, ``order_items``, ``products``), the landing listing (``feed_files``),
the carried-over state (``pending_orders``) and the served stores
(``prior_order_kpis``, ``prior_category_kpis``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.contracts import FEED_TABLES, LINEAGE_COLUMNS, ORDER_COLUMNS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shop_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_orders")


def order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_items")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_files")


def pending_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pending_orders").select(*ORDER_COLUMNS)


def prior_order_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prior_order_kpis")


def prior_category_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prior_category_kpis")


def feed_rows(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Parsed rows of one feed (``products``, ``orders`` or ``order_items``)."""
    return read_table(spark, data_dir, FEED_TABLES[feed])


def lineage(df: DataFrame) -> list[str]:
    return [c for c in LINEAGE_COLUMNS if c in df.columns]
