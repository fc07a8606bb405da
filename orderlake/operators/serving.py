"""Serving the KPIs: the served projection, rows that cannot be served, keyed upserts
into the served stores and lookups against them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.contracts import (
    CATEGORY_KPI_KEY, CATEGORY_KPI_MEASURES, ORDER_KPI_KEY, ORDER_KPI_MEASURES,
)


def _all_not_null(cols: Sequence[str]) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def servable(kpis: DataFrame, key: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Rows whose key and measures are all present."""
    return kpis.where(_all_not_null([*key, *measures]))


def rejects(kpis: DataFrame, key: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Rows that cannot be served, with ``reason`` = ``null_key`` or ``null_measure``.

    Together with :func:`servable` this accounts for every row exactly once.
    """
    key_ok = _all_not_null(key)
    reason = F.when(~key_ok, F.lit("null_key")).otherwise(F.lit("null_measure"))
    return kpis.where(~_all_not_null([*key, *measures])).withColumn("reason", reason)


def order_servable(kpis: DataFrame) -> DataFrame:
    return servable(kpis, ORDER_KPI_KEY, ORDER_KPI_MEASURES)


def order_rejects(kpis: DataFrame) -> DataFrame:
    return rejects(kpis, ORDER_KPI_KEY, ORDER_KPI_MEASURES)


def category_servable(kpis: DataFrame) -> DataFrame:
    return servable(kpis, CATEGORY_KPI_KEY, CATEGORY_KPI_MEASURES)


def category_rejects(kpis: DataFrame) -> DataFrame:
    return rejects(kpis, CATEGORY_KPI_KEY, CATEGORY_KPI_MEASURES)


def order_serving_projection(kpis: DataFrame) -> DataFrame:
    """Served form of order KPIs: ``yyyy-MM-dd`` text dates, bigint counts, decimal(28,2) money."""
    return order_servable(kpis).select(
        F.date_format("order_date", "yyyy-MM-dd").alias("order_date"),
        F.col("total_orders").cast("bigint"),
        F.col("total_items_sold").cast("bigint"),
        F.col("return_rate").cast("decimal(28,2)"),
        F.col("unique_customers").cast("bigint"),
        F.col("total_revenue").cast("decimal(28,2)"),
    )


def category_serving_projection(kpis: DataFrame) -> DataFrame:
    """Served form of category KPIs: exact category text and ``yyyy-MM-dd`` text dates."""
    return category_servable(kpis).select(
        "category",
        F.date_format("order_date", "yyyy-MM-dd").alias("order_date"),
        F.col("daily_revenue").cast("decimal(28,2)"),
        F.col("avg_order_value").cast("decimal(28,2)"),
        F.col("avg_return_rate").cast("decimal(28,2)"),
    )


def keyed_upsert(store: DataFrame, new_rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Replace whole store rows by key with ``new_rows``; keys not in ``new_rows`` survive.

    Empty ``new_rows`` leaves the store as it was, and applying the same upsert twice
    gives the same table. Keys compare exactly (a null-safe match is not needed, since
    served keys are never null).
    """
    cols = store.columns
    kept = store.join(new_rows.select(*key).distinct(), list(key), "left_anti")
    return kept.select(*cols).unionByName(new_rows.select(*cols))


def order_kpi_upsert(store: DataFrame, kpis: DataFrame) -> DataFrame:
    return keyed_upsert(store, order_servable(kpis), ORDER_KPI_KEY)


def category_kpi_upsert(store: DataFrame, kpis: DataFrame) -> DataFrame:
    return keyed_upsert(store, category_servable(kpis), CATEGORY_KPI_KEY)


def order_kpi_lookup(store: DataFrame, date_from: str, date_to: str) -> DataFrame:
    """Served order KPI rows with ``date_from <= order_date <= date_to``; missing dates stay absent."""
    return store.where(F.col("order_date").between(F.lit(date_from).cast("date"), F.lit(date_to).cast("date")))


def category_kpi_lookup(store: DataFrame, category: str, date_from: str, date_to: str) -> DataFrame:
    """Served rows of one category (exact text) over an inclusive date range."""
    return store.where(
        (F.col("category") == F.lit(category))
        & F.col("order_date").between(F.lit(date_from).cast("date"), F.lit(date_to).cast("date"))
    )


def prior_overlap_changes(store: DataFrame, kpis: DataFrame) -> DataFrame:
    """How newly computed rows change already served rows on overlapping dates."""
    old = store.select(
        "order_date",
        F.col("total_orders").alias("old_total_orders"),
        F.col("total_revenue").alias("old_total_revenue"),
    )
    new = order_servable(kpis).select(
        "order_date",
        F.col("total_orders").alias("new_total_orders"),
        F.col("total_revenue").alias("new_total_revenue"),
    )
    return old.join(new, "order_date").select(
        "order_date", "old_total_orders", "new_total_orders", "old_total_revenue", "new_total_revenue",
        (F.col("new_total_revenue") - F.col("old_total_revenue")).cast("decimal(29,2)").alias("revenue_change"),
    )


def revenue_reconciliation(order_kpi_rows: DataFrame, category_kpi_rows: DataFrame) -> DataFrame:
    """Order-level revenue against the sum of category revenues, per non-null date.

    A difference exposes items dated apart from their order, items without an order
    and rounding, since rounded category figures are added as they are.
    """
    orders = order_kpi_rows.where(F.col("order_date").isNotNull()).select(
        "order_date", F.col("total_revenue").alias("order_revenue")
    )
    cats = (
        category_kpi_rows.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(F.sum("daily_revenue").cast("decimal(38,2)").alias("category_revenue"))
    )
    return orders.join(cats, "order_date", "full").select(
        "order_date",
        "order_revenue",
        "category_revenue",
        (F.col("category_revenue") - F.col("order_revenue")).cast("decimal(38,2)").alias("difference"),
    )
