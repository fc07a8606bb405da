"""Feed contracts: column names, types and the rules every landed file is checked against.

The three feeds land as headered CSV files under ``landing/<feed>/<day>/``. A file may
reorder its columns or carry extra ones; values are always bound to columns by header
name. Everything downstream (validation, scans, KPIs) reads these definitions so that
a rule change is made in one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

FEEDS = ("products", "orders", "order_items")
"""Feed folders in the order reports list them."""

FEED_TABLES = {"products": "products", "orders": "shop_orders", "order_items": "order_items"}
"""Parquet table holding the parsed rows of each feed."""

ORDER_COLUMNS = [
    "order_id", "user_id", "status", "created_at", "returned_at",
    "shipped_at", "delivered_at", "num_of_item",
]
ITEM_COLUMNS = [
    "id", "order_id", "user_id", "product_id", "status", "created_at",
    "returned_at", "shipped_at", "delivered_at", "sale_price",
]
PRODUCT_COLUMNS = ["id", "category", "name", "department", "brand", "retail_price", "cost"]

LINEAGE_COLUMNS = ["batch_id", "file_name", "line_no"]
"""Columns that tie a parsed row to the run and file it landed in."""

REQUIRED_COLUMNS = {
    "products": PRODUCT_COLUMNS,
    "orders": ORDER_COLUMNS,
    "order_items": ITEM_COLUMNS,
}
"""Columns each feed's header must name (extra columns are allowed)."""

NON_NULL_COLUMNS = {
    "products": ["id", "cost"],
    "orders": ["order_id", "user_id"],
    "order_items": ["id", "order_id", "user_id"],
}
"""Columns that must hold a value on every row of a file."""

# Text values that pandas' CSV reader (2.3 defaults) treats as missing; the validator
# counts them as nulls in non-null columns. Compared exactly: case and spaces matter.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

RETURNED_STATUS = "returned"
"""The one status value the KPIs count as a return (exact text)."""

_TS = T.TimestampNTZType()
_PRICE = T.DecimalType(18, 6)

COLUMN_TYPES = {
    "orders": {
        "order_id": T.StringType(), "user_id": T.StringType(), "status": T.StringType(),
        "created_at": _TS, "returned_at": _TS, "shipped_at": _TS, "delivered_at": _TS,
        "num_of_item": T.IntegerType(),
    },
    "order_items": {
        "id": T.StringType(), "order_id": T.StringType(), "user_id": T.StringType(),
        "product_id": T.StringType(), "status": T.StringType(), "created_at": _TS,
        "returned_at": _TS, "shipped_at": _TS, "delivered_at": _TS, "sale_price": _PRICE,
    },
    "products": {
        "id": T.StringType(), "category": T.StringType(), "name": T.StringType(),
        "department": T.StringType(), "brand": T.StringType(),
        "retail_price": _PRICE, "cost": _PRICE,
    },
}


def feed_schema(feed: str) -> T.StructType:
    """Contract schema of a feed, in contract column order, all columns nullable."""
    types = COLUMN_TYPES[feed]
    return T.StructType([T.StructField(c, types[c], True) for c in REQUIRED_COLUMNS[feed]])


ORDER_SCHEMA = feed_schema("orders")

ORDER_KPI_SCHEMA = T.StructType([
    T.StructField("order_date", T.DateType()),
    T.StructField("total_orders", T.LongType()),
    T.StructField("total_items_sold", T.LongType()),
    T.StructField("return_rate", T.DecimalType(28, 2)),
    T.StructField("unique_customers", T.LongType()),
    T.StructField("total_revenue", T.DecimalType(28, 2)),
])
ORDER_KPI_KEY = ["order_date"]
ORDER_KPI_MEASURES = ["total_orders", "total_items_sold", "return_rate", "unique_customers", "total_revenue"]

CATEGORY_KPI_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("daily_revenue", T.DecimalType(28, 2)),
    T.StructField("avg_order_value", T.DecimalType(28, 2)),
    T.StructField("avg_return_rate", T.DecimalType(28, 2)),
])
CATEGORY_KPI_KEY = ["category", "order_date"]
CATEGORY_KPI_MEASURES = ["daily_revenue", "avg_order_value", "avg_return_rate"]

SUMMARY_TYPE = T.StructType([
    T.StructField("file_type", T.StringType()),
    T.StructField("total_files", T.LongType()),
    T.StructField("number_validated", T.LongType()),
    T.StructField("files_failed_to_validate", T.ArrayType(T.StringType())),
    T.StructField("validation_success", T.BooleanType()),
])
REPORT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("validated_status", T.BooleanType()),
    T.StructField("summary", T.ArrayType(SUMMARY_TYPE)),
])
