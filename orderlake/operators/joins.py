"""The two item joins behind the KPIs.

Both are left outer equi-joins, so items whose order or product is unknown (or whose key
is null) are kept with null attributes. No join hint is given: adaptive execution
broadcasts a side only after measuring it at run time. One product can have a large share
of all items. So up to ``FEW_PRODUCTS`` products are broadcast, which leaves the items where they
are. With more, its items are spread over ``PRODUCT_PARTS`` keys, and each product is repeated
for every one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRODUCT_PARTS = 16
FEW_PRODUCTS = 200_000
LISTED_FILES = 500_000
"""Most rows of a file listing that are sent to every executor, some 75 MB."""


def without_match(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """The rows whose key is null or not in ``known``. Rows with a null key skip the join, in
    which they would all meet in one task."""
    return rows.where(F.col(key).isNotNull()).join(known, key, "left_anti") \
        .unionByName(rows.where(F.col(key).isNull()).select(key, *[c for c in rows.columns if c != key]))


def join_listing(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Feed rows with the columns of their file.

    The listing is broadcast after its size was checked, so the feeds, whose rows may mostly
    lie in a few files, aren't shuffled by file. A larger listing is joined by shuffling.
    """
    few = files.limit(LISTED_FILES + 1).count() <= LISTED_FILES
    return rows.join(F.broadcast(files) if few else files, "file_name")


def items_orders_join(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each item row with its order's customer, status, creation time and item count.

    ``orders`` should already be distinct order rows; an order with two versions
    doubles its items' rows, as the per-batch KPIs expect.
    """
    order_cols = orders.select("order_id", "user_id", "status", "created_at", "num_of_item")
    return items.select("order_id", "sale_price").join(order_cols, "order_id", "left")


def with_product(items: DataFrame, dimension: DataFrame) -> DataFrame:
    """Each item row with the columns of its product, null when unknown.

    ``dimension`` holds one row per ``product_id``, so the row count equals that of items.
    """
    if dimension.limit(FEW_PRODUCTS + 1).count() <= FEW_PRODUCTS:
        return items.join(F.broadcast(dimension), "product_id", "left")
    parts = F.sequence(F.lit(0), F.lit(PRODUCT_PARTS - 1))
    return (
        items.withColumn("part", F.pmod(F.xxhash64("id", "order_id"), F.lit(PRODUCT_PARTS)).cast("int"))
        .join(dimension.withColumn("part", F.explode(parts)), ["product_id", "part"], "left")
        .drop("part")
    )


def items_products_join(items: DataFrame, dimension: DataFrame) -> DataFrame:
    """Each item row with the category of its product (null when unknown).

    ``dimension`` holds one row per product id, so the row count equals that of items.
    """
    columns = ["id", "order_id", "product_id", "status", "created_at", "sale_price"]
    categories = dimension.select(F.col("id").alias("product_id"), "category")
    return with_product(items.select(*columns), categories).select(*columns, "category")
