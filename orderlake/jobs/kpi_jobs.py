"""KPI jobs over the whole input treated as one run.

Each job takes a session and the folder holding the input tables, and returns a
DataFrame; nothing is collected to the driver. Upserts write to ``store_dir``, or to a fresh
folder in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import dimension, joins, kpis, orders, serving
from orderlake.session import new_work_dir
from orderlake.sources import tables
from orderlake.sources.state import VersionedTable

LOOKUP_FROM = "2025-03-01"
LOOKUP_TO = "2025-03-31"
CATEGORY_LOOKUP = ("Knitwear", "2025-02-01", "2025-04-30")


def all_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed order rows plus the carried-over pending orders (repeats kept)."""
    return orders.orders_union(tables.shop_orders(spark, data_dir), tables.pending_orders(spark, data_dir))


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimension.dimension_upsert(tables.products(spark, data_dir))


def order_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily order KPIs over all items, landed orders and pending orders."""
    items = tables.order_items(spark, data_dir)
    return kpis.order_kpis(items, all_orders(spark, data_dir), n=items.count())


def category_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily category KPIs over all items against the current product dimension."""
    items = tables.order_items(spark, data_dir)
    return kpis.category_kpis(joins.items_products_join(items, product_dimension(spark, data_dir)), n=items.count())


def items_orders_join(spark: SparkSession, data_dir: str) -> DataFrame:
    distinct_orders = orders.orders_dedup(tables.shop_orders(spark, data_dir))
    return joins.items_orders_join(tables.order_items(spark, data_dir), distinct_orders)


def items_products_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.items_products_join(tables.order_items(spark, data_dir), product_dimension(spark, data_dir))


def orders_without_items(spark: SparkSession, data_dir: str) -> DataFrame:
    candidates = orders.orders_dedup(all_orders(spark, data_dir))
    return orders.orders_without_items(candidates, tables.order_items(spark, data_dir))


def orders_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_orders(spark, data_dir)


def orders_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.orders_dedup(all_orders(spark, data_dir))


def dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_dimension(spark, data_dir)


def serving_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.order_serving_projection(order_kpis(spark, data_dir))


def serving_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.order_rejects(order_kpis(spark, data_dir))


def category_serving_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.category_serving_projection(category_kpis(spark, data_dir))


def category_serving_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.category_rejects(category_kpis(spark, data_dir))


def _next_version(spark: SparkSession, prior: DataFrame, path: str, upsert) -> DataFrame:
    """Merge into the newest version of the store at ``path``, or into ``prior`` if it has none."""
    store = VersionedTable(spark, path)
    last = store.latest()
    return store.put(upsert(prior if last is None else store.read(last)), 0 if last is None else last + 1)


def order_kpi_upsert(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge this input's order KPIs into the served store, written as a new version."""
    return _next_version(spark, tables.prior_order_kpis(spark, data_dir), store_dir or new_work_dir(spark, "order-store"),
                         lambda store: serving.order_kpi_upsert(store, order_kpis(spark, data_dir)))


def category_kpi_upsert(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge this input's category KPIs into the served store, written as a new version."""
    return _next_version(spark, tables.prior_category_kpis(spark, data_dir),
                         store_dir or new_work_dir(spark, "category-store"),
                         lambda store: serving.category_kpi_upsert(store, category_kpis(spark, data_dir)))


def _stored(spark: SparkSession, store_dir: str | None, upsert) -> DataFrame:
    store = VersionedTable(spark, store_dir) if store_dir else None
    last = store.latest() if store else None
    return upsert() if last is None else store.read(last)


def order_kpi_lookup(spark: SparkSession, data_dir: str, date_from: str = LOOKUP_FROM, date_to: str = LOOKUP_TO,
                     store_dir: str | None = None) -> DataFrame:
    """Served order KPIs of a date range, read from the store's newest version. A store without
    one is written first."""
    store = _stored(spark, store_dir, lambda: order_kpi_upsert(spark, data_dir, store_dir))
    return serving.order_kpi_lookup(store, date_from, date_to)


def category_kpi_lookup(spark: SparkSession, data_dir: str, category: str = CATEGORY_LOOKUP[0],
                        date_from: str = CATEGORY_LOOKUP[1], date_to: str = CATEGORY_LOOKUP[2],
                        store_dir: str | None = None) -> DataFrame:
    """Served KPIs of one category over a date range, read like :func:`order_kpi_lookup`."""
    store = _stored(spark, store_dir, lambda: category_kpi_upsert(spark, data_dir, store_dir))
    return serving.category_kpi_lookup(store, category, date_from, date_to)


def prior_overlap_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.prior_overlap_changes(tables.prior_order_kpis(spark, data_dir), order_kpis(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.revenue_reconciliation(order_kpis(spark, data_dir), category_kpis(spark, data_dir))


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.approx_order_kpis(tables.order_items(spark, data_dir), all_orders(spark, data_dir))


def approx_category_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = joins.items_products_join(tables.order_items(spark, data_dir), product_dimension(spark, data_dir))
    return kpis.approx_category_kpis(joined)
