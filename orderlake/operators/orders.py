"""Order-level operators: appending carried-over orders, removing repeated rows, and
finding the orders that still wait for their items."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlake.contracts import ORDER_COLUMNS
from orderlake.operators.joins import without_match


def order_rows(df: DataFrame) -> DataFrame:
    """Restrict an orders table to the eight order columns, in contract order."""
    return df.select(*ORDER_COLUMNS)


def orders_union(new_orders: DataFrame, pending: DataFrame) -> DataFrame:
    """New order rows followed by the carried-over pending orders.

    Columns are matched by name, never by position, so a table with reordered columns
    cannot move values between columns. Nothing is removed.
    """
    return order_rows(new_orders).unionByName(order_rows(pending))


def orders_dedup(orders: DataFrame) -> DataFrame:
    """One row per distinct order row over the eight order columns.

    Nulls compare equal and text is compared exactly, so two versions of one order
    (say a later ``returned`` status) both remain. Spark pre-aggregates map-side before
    the shuffle, so exact repeats are dropped early.
    """
    return order_rows(orders).dropDuplicates()


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order rows whose ``order_id`` equals that of no item row.

    A left anti join: rows with a null ``order_id`` are kept since a null matches
    nothing, and all versions of an order leave or stay together. The item side is
    reduced to its distinct order ids before the shuffle.
    """
    item_orders = items.select("order_id").where("order_id IS NOT NULL").distinct()
    return without_match(orders, item_orders, "order_id").select(*ORDER_COLUMNS)
