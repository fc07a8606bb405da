"""Daily order and category KPIs with the served formulas.

Order KPIs group the joined (item, order) rows by the **order's** creation date;
category KPIs group (item, product) rows by category and the **item's** own date. The
formulas deliberately keep three quirks of the served figures:

* ``total_items_sold`` adds the order's ``num_of_item`` once per item row, so an order
  with three item rows and ``num_of_item = 3`` adds 9;
* return rates divide returned *item rows* by distinct orders and can exceed 100;
* an order that landed in two versions doubles its items' rows.

Every function takes optional ``keys`` (for example a run id) that are added to the
join and grouping keys, so the same definition serves one batch, many runs at once, or
the whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.contracts import ORDER_COLUMNS
from orderlake.functions.measures import (
    calendar_date, is_returned, percent_of, ratio_money, round_money,
)

ROWS_PER_TASK = 250_000
"""Rows of a large input that one task groups by order."""


def in_small_parts(rows: DataFrame, n: int, keys: Sequence[str]) -> DataFrame:
    """``rows``, some ``n`` of them, dealt out by ``keys`` for an aggregation that keeps nearly every row.

    A task that aggregates what it scans, or a fixed share of the input, holds more groups the larger
    the input is. Here the number of tasks grows instead. A small input stays as it is.
    """
    if n <= ROWS_PER_TASK:
        return rows
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(least, -(-n // ROWS_PER_TASK)), *keys)


def _order_level_rows(items: DataFrame, orders: DataFrame, keys: Sequence[str], n: int = 0) -> DataFrame:
    """One row per (keys, item order_id, matching distinct order row).

    Items are first reduced to one row per (keys, order_id) with their row count and
    revenue; this map-side pre-aggregation shrinks the join input to about one row per
    order, and a hot order id collapses before the shuffle. Repeated order rows are
    removed after the join, inside the join's order_id partitions, so the distinct step
    needs no shuffle of its own. Sums over the pre-aggregated rows equal sums over the
    item rows, nulls included (a sum of only nulls stays null).
    """
    keys = list(keys)
    per_order = items.groupBy(*keys, "order_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("sale_price").alias("_revenue")
    )
    order_cols = orders.select(*keys, *ORDER_COLUMNS)
    return in_small_parts(per_order, n, [*keys, "order_id"]).join(order_cols, [*keys, "order_id"], "left").dropDuplicates([*keys, *ORDER_COLUMNS])


def order_kpis(items: DataFrame, orders: DataFrame, keys: Sequence[str] = (), n: int = 0) -> DataFrame:
    """Daily order KPIs by the order's creation date.

    ``orders`` may contain repeated rows; each distinct row counts once. Items with no
    matching order (or a null order id) fall in the null-date group, whose
    ``total_items_sold`` is null and ``unique_customers`` 0. With the number of items, ``n``, the
    memory of a task doesn't grow with it.
    """
    keys = list(keys)
    rows = _order_level_rows(items, orders, keys, n)
    g = rows.groupBy(*keys, calendar_date(F.col("created_at")).alias("order_date")).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum(F.col("_rows") * F.col("num_of_item")).alias("total_items_sold"),
        F.sum(F.when(is_returned(F.col("status")), F.col("_rows")).otherwise(F.lit(0))).alias("_returned"),
        F.count_distinct("user_id").alias("unique_customers"),
        F.sum("_revenue").alias("_revenue"),
    )
    return g.select(
        *keys,
        "order_date",
        "total_orders",
        F.col("total_items_sold").cast("bigint").alias("total_items_sold"),
        percent_of(F.col("_returned"), F.col("total_orders")).alias("return_rate"),
        "unique_customers",
        round_money(F.col("_revenue")).alias("total_revenue"),
    )


def category_kpis(items_with_category: DataFrame, keys: Sequence[str] = (), n: int = 0) -> DataFrame:
    """Daily category KPIs from items joined to their category.

    Groups by exact category text (null is a group) and the item's own date. The
    average order value divides the *rounded* revenue by distinct orders, then rounds
    again. With the number of items, ``n``, the memory of a task doesn't grow with it.
    """
    keys = [*keys, "category", "order_date"]
    dated = items_with_category.withColumn("order_date", calendar_date(F.col("created_at")))
    g = in_small_parts(dated, n, [*keys, "order_id"]).groupBy(*keys).agg(
        F.count_distinct("order_id").alias("_orders"),
        F.sum("sale_price").alias("_revenue"),
        F.count_if(is_returned(F.col("status"))).alias("_returned"),
    )
    daily = round_money(F.col("_revenue"))
    return g.select(
        *keys,
        daily.alias("daily_revenue"),
        ratio_money(daily, F.col("_orders")).alias("avg_order_value"),
        percent_of(F.col("_returned"), F.col("_orders")).alias("avg_return_rate"),
    )


def _estimate(col: str) -> F.Column:
    """Estimated distinct values. Small groups are counted exactly, large ones within a few
    percent; the constant in front makes empty texts count."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("k"), F.col(col)), F.lit(12)))


def approx_order_kpis(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Estimated distinct orders and customers per order date (HyperLogLog sketches).

    Same groups as ``order_kpis``. The standard error is below 2%.
    """
    rows = _order_level_rows(items, orders, [])
    return rows.groupBy(calendar_date(F.col("created_at")).alias("order_date")).agg(
        F.coalesce(_estimate("order_id"), F.lit(0)).alias("approx_orders"),
        F.coalesce(_estimate("user_id"), F.lit(0)).alias("approx_customers"),
    )


def approx_category_kpis(items_with_category: DataFrame) -> DataFrame:
    """Exact daily revenue with estimated distinct orders and average order value."""
    g = items_with_category.groupBy(
        "category", calendar_date(F.col("created_at")).alias("order_date")
    ).agg(
        F.sum("sale_price").alias("_revenue"),
        F.coalesce(_estimate("order_id"), F.lit(0)).alias("approx_orders"),
    )
    daily = round_money(F.col("_revenue"))
    value = F.when(F.col("approx_orders") > 0, daily.cast("double") / F.col("approx_orders"))
    return g.select(
        "category", "order_date", daily.alias("daily_revenue"),
        "approx_orders", value.alias("approx_order_value"),
    )
