"""Orders and items as analysts query them: each once, in its newest version.

Feeds bring rows again, unchanged or in a new version. A version is a distinct row over the
feed's own columns, and as old as the first run that brought it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.contracts import ITEM_COLUMNS, ORDER_COLUMNS
from orderlake.functions.measures import percent_of, round_money
from orderlake.operators import joins

STAGES = {"ship": ("created_at", "shipped_at"), "deliver": ("shipped_at", "delivered_at"),
          "return": ("delivered_at", "returned_at")}
"""Stages of an order's life, and the times between which each lies."""

_LATEST = ["returned_at", "delivered_at", "shipped_at"]


def clean_status(status: Column) -> Column:
    """A status without surrounding Unicode white space, its letters A-Z in lower case."""
    bare = F.regexp_replace(status, r"(?U)^\s+|\s+\z", "")
    return F.translate(bare, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def newest_version(rows: DataFrame, columns: list[str], key: str) -> DataFrame:
    """One row per ``key``: the version that came last.

    Of versions that came together, the one furthest in its life counts: with the latest
    return, delivery and shipping, then with the greatest other values. ``rows`` needs a
    ``batch_id``. Repeated rows are combined before each shuffle.
    """
    versions = rows.groupBy(*columns).agg(F.min("batch_id").alias("age"))
    order = ["age", *_LATEST, *[c for c in columns if c != key and c not in _LATEST]]
    newest = versions.groupBy(key).agg(F.max(F.struct(*order)).alias("row"))
    return newest.select(*[F.col(key) if c == key else F.col(f"row.{c}").alias(c) for c in columns])


def newest_items(items: DataFrame) -> DataFrame:
    return newest_version(items, ITEM_COLUMNS, "id")


def curated_orders(orders: DataFrame, pending: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The orders with their ``items``, and the items whose order is unknown.

    ``pending`` holds orders older than all runs. An order without items has an empty list.
    """
    old = pending.select(*ORDER_COLUMNS, F.lit(-1).cast("bigint").alias("batch_id"))
    newest = newest_version(orders.select(*ORDER_COLUMNS, "batch_id").unionByName(old), ORDER_COLUMNS, "order_id") \
        .withColumn("status", clean_status(F.col("status")))
    own = newest_items(items).withColumn("status", clean_status(F.col("status")))
    entry = F.struct("id", "product_id", "status", "created_at", "sale_price")
    lists = own.groupBy("order_id").agg(F.array_sort(F.collect_list(entry)).alias("items"))
    none = F.array().cast(lists.schema["items"].dataType)
    return (newest.join(lists, "order_id", "left").select(*ORDER_COLUMNS, F.coalesce("items", none).alias("items")),
            joins.without_match(own, newest.select("order_id"), "order_id").select(*ITEM_COLUMNS))


def fulfilment_times(curated: DataFrame) -> DataFrame:
    """How long the stages of orders take, per month of their creation: exact median and 95th percentile.

    Orders are first counted per duration, so the percentiles are read from one row per second
    that occurs and not from one row per order.
    """
    month = F.to_date(F.date_trunc("month", "created_at"))
    stages = F.array(*[F.struct(F.lit(name).alias("stage"), F.col(a).alias("a"), F.col(b).alias("b"))
                       for name, (a, b) in STAGES.items()])
    spans = curated.select(month.alias("month"), F.inline(stages)).where("a is not null and b is not null")
    seconds = F.when(F.col("b") >= F.col("a"), F.timestamp_diff("SECOND", "a", "b"))
    counts = spans.groupBy("month", "stage", seconds.alias("seconds")).agg(F.count("*").alias("n"))
    group = Window.partitionBy("month", "stage")
    ordered = group.orderBy("seconds").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sound = F.when(F.col("seconds").isNotNull(), F.col("n"))
    ranked = counts.withColumn("upto", F.sum(sound).over(ordered)).withColumn("of", F.sum(sound).over(group))

    def percentile(p: int) -> Column:
        return F.min(F.when(F.col("upto") * 100 >= F.col("of") * p, F.col("seconds")))

    return ranked.groupBy("month", "stage").agg(
        F.sum("n").alias("orders"), F.coalesce(F.sum(F.when(F.col("seconds").isNull(), F.col("n"))), F.lit(0)).alias("disordered"),
        percentile(50).alias("median_seconds"), percentile(95).alias("p95_seconds"))


def daily_figures(curated: DataFrame) -> DataFrame:
    """Per date of creation, figures of the orders that have items, in which each order and item counts once."""
    revenue = F.aggregate("items", F.lit(None).cast("decimal(28,6)"), lambda total, x: F.when(
        x["sale_price"].isNull(), total).otherwise((F.coalesce(total, F.lit(0)) + x["sale_price"]).cast("decimal(28,6)")))
    daily = curated.where((F.size("items") > 0) & F.col("created_at").isNotNull()) \
        .groupBy(F.to_date("created_at").alias("order_date")).agg(
            F.count("*").alias("orders"), F.sum(F.size("items")).alias("items"),
            F.count_if(F.coalesce(F.col("status") == "returned", F.lit(False))).alias("returned"),
            F.sum(revenue).alias("revenue"))
    return daily.select("order_date", "orders", "items", percent_of(F.col("returned"), F.col("orders")).alias("return_rate"),
                        round_money(F.col("revenue")).alias("revenue"))


def category_profit(items: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue, cost and profit per category, with the product version in force at each sale.

    ``products`` holds all landed product rows. A product gets one row with a list of its
    versions, at most one per run, so items meet it in one join whatever its share of them. An
    item sold before its product's first version, or at an unknown time, takes the first one.
    """
    version = F.max(F.struct("file_name", "line_no", "cost", "category")).alias("v")
    per_run = products.where("id is not null").groupBy(F.col("id").alias("product_id"), "batch_id").agg(version)
    since = F.timestamp_seconds("batch_id").cast("timestamp_ntz").alias("since")
    dimension = per_run.groupBy("product_id").agg(
        F.array_sort(F.collect_list(F.struct(since, "v.cost", "v.category"))).alias("versions"))
    sold = joins.with_product(newest_items(items), dimension)
    earlier = F.filter("versions", lambda v: v["since"] <= F.col("created_at"))
    sold = sold.select("created_at", "sale_price", F.coalesce(F.try_element_at(earlier, F.lit(-1)),
                                                              F.try_element_at("versions", F.lit(1))).alias("v"))
    priced = F.col("sale_price").isNotNull() & F.col("v").isNotNull()
    sums = sold.groupBy(F.col("v.category").alias("category"), F.to_date(F.date_trunc("month", "created_at")).alias("month")) \
        .agg(F.count("*").alias("items"), F.count_if(priced).alias("priced_items"),
             F.sum(F.when(priced, F.col("sale_price"))).alias("revenue"), F.sum(F.when(priced, F.col("v.cost"))).alias("cost"))
    return sums.withColumn("profit", (F.col("revenue") - F.col("cost")).cast("decimal(28,6)"))
