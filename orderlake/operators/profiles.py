"""Data-quality reports on the landed feeds: orphans, unknown products, order versions,
late items, item-count mismatches, missing values, status spellings and repeats.

Each is one or two aggregations; wide distinct counts are pre-reduced with
``distinct``/``groupBy`` so that hot keys collapse on the executors before a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.contracts import LINEAGE_COLUMNS, NULL_TOKENS, ORDER_COLUMNS, RETURNED_STATUS
from orderlake.functions.measures import is_returned
from orderlake.operators.joins import without_match


def orphan_items(items: DataFrame, order_rows: DataFrame) -> DataFrame:
    """Item rows whose order id is null or matches no order row (repeats each appear)."""
    known = order_rows.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return without_match(items, known, "order_id").select(
        "id", "order_id", "sale_price", "batch_id", "file_name", "line_no"
    )


def unknown_product_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Item rows and unrounded revenue per product id that matches no landed product."""
    known = products.select(F.col("id").alias("product_id")).where(F.col("product_id").isNotNull()).distinct()
    # one row per product before the join, so a product with very many items is no burden there
    return (
        items.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("items"), F.sum("sale_price").cast("decimal(28,6)").alias("revenue"))
        .join(known, "product_id", "left_anti")
    )


def order_version_conflicts(shop_orders: DataFrame) -> DataFrame:
    """Orders that landed in two or more distinct versions."""
    versions = shop_orders.where(F.col("order_id").isNotNull()).groupBy(*ORDER_COLUMNS).agg(
        F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch")
    )
    return (
        versions.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.array_sort(F.collect_set("status")).alias("statuses"),
            F.min("first_batch").alias("first_batch"),
            F.max("last_batch").alias("last_batch"),
        )
        .where(F.col("versions") >= 2)
    )


def late_item_arrivals(items: DataFrame, shop_orders: DataFrame, run_seconds: int = 86400) -> DataFrame:
    """Distribution of how many runs after (or before) its order each item landed."""
    first = (
        shop_orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min("batch_id").alias("order_batch"))
    )
    lagged = items.join(first, "order_id").select(
        "order_id", ((F.col("batch_id") - F.col("order_batch")) / F.lit(run_seconds)).cast("bigint").alias("lag_runs")
    )
    return lagged.groupBy("lag_runs").agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("order_id").alias("orders")
    )


def item_count_mismatch(shop_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Declared item counts that are null or differ from the order's distinct item ids."""
    pairs = shop_orders.where(F.col("order_id").isNotNull()).select("order_id", "num_of_item").distinct()
    counts = (
        items.where(F.col("order_id").isNotNull() & F.col("id").isNotNull())
        .select("order_id", "id")
        .distinct()
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("item_ids"))
    )
    j = pairs.join(counts, "order_id", "left").withColumn(
        "item_ids", F.coalesce("item_ids", F.lit(0).cast("bigint"))
    )
    return j.where(F.col("num_of_item").isNull() | (F.col("num_of_item") != F.col("item_ids"))).select(
        "order_id", "num_of_item", "item_ids"
    )


def null_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed and column: rows, true nulls, and text values equal to a missing-value token."""
    out = None
    for feed, df in feeds.items():
        cols = [f for f in df.schema.fields if f.name not in LINEAGE_COLUMNS]
        aggs = [F.count(F.lit(1)).alias("rows")]
        for f in cols:
            aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n__{f.name}"))
            if f.dataType.typeName() == "string":
                aggs.append(F.count_if(F.col(f.name).isin(*NULL_TOKENS)).alias(f"t__{f.name}"))
        wide = df.agg(*aggs)
        entries = [
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"n__{f.name}").alias("nulls"),
                (F.col(f"t__{f.name}") if f.dataType.typeName() == "string" else F.lit(0).cast("bigint")).alias("tokens"),
            )
            for f in cols
        ]
        long = wide.select(F.lit(feed).alias("feed"), "rows", F.explode(F.array(*entries)).alias("e")).select(
            "feed", F.col("e.column_name").alias("column_name"), "rows",
            F.col("e.nulls").alias("nulls"), F.col("e.tokens").alias("tokens"),
        )
        out = long if out is None else out.unionByName(long)
    return out


def status_values(feeds: dict[str, DataFrame], returned: str = RETURNED_STATUS) -> DataFrame:
    """Raw status spellings per feed with their row counts and whether they count as returns."""
    out = None
    for feed, df in feeds.items():
        g = df.groupBy("status").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(feed).alias("feed"), "status", "rows",
            is_returned(F.col("status"), returned).alias("counted_as_return"),
        )
        out = g if out is None else out.unionByName(g)
    return out


def duplicate_row_report(feeds: dict[str, DataFrame], key_columns: dict[str, str]) -> DataFrame:
    """Per feed: rows, rows distinct within files, distinct contents, distinct keys."""
    out = None
    for feed, df in feeds.items():
        in_file = [c for c in df.columns if c != "line_no"]
        content = [c for c in df.columns if c not in LINEAGE_COLUMNS]
        key = key_columns[feed]
        row = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(feed).alias("feed"),
            "rows",
            df.select(*in_file).distinct().agg(F.count(F.lit(1))).scalar().alias("distinct_in_file"),
            df.select(*content).distinct().agg(F.count(F.lit(1))).scalar().alias("distinct_content"),
            df.where(F.col(key).isNotNull()).select(key).distinct().agg(F.count(F.lit(1))).scalar().alias("distinct_keys"),
        )
        out = row if out is None else out.unionByName(row)
    return out
