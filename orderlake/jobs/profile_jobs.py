"""Data-quality jobs on the landed feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import profiles
from orderlake.sources import tables

FEED_KEYS = {"orders": "order_id", "order_items": "id", "products": "id"}


def _feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "products": tables.products(spark, data_dir),
        "orders": tables.shop_orders(spark, data_dir),
        "order_items": tables.order_items(spark, data_dir),
    }


def orphan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    known = tables.shop_orders(spark, data_dir).select("order_id").unionByName(
        tables.pending_orders(spark, data_dir).select("order_id"))
    return profiles.orphan_items(tables.order_items(spark, data_dir), known)


def unknown_product_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.unknown_product_items(tables.order_items(spark, data_dir), tables.products(spark, data_dir))


def order_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.order_version_conflicts(tables.shop_orders(spark, data_dir))


def late_item_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.late_item_arrivals(tables.order_items(spark, data_dir), tables.shop_orders(spark, data_dir))


def item_count_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.item_count_mismatch(tables.shop_orders(spark, data_dir), tables.order_items(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.null_profile(_feeds(spark, data_dir))


def status_values(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = _feeds(spark, data_dir)
    return profiles.status_values({"orders": feeds["orders"], "order_items": feeds["order_items"]})


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.duplicate_row_report(_feeds(spark, data_dir), FEED_KEYS)
