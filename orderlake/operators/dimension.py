"""The product dimension: one current row per product id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.contracts import PRODUCT_COLUMNS

_ATTRS = [c for c in PRODUCT_COLUMNS if c != "id"]


def version_order(batch_col: str = "batch_id") -> F.Column:
    """Landing order of a row: later run first, then greater file name, then later line."""
    return F.struct(F.col(batch_col), F.col("file_name"), F.col("line_no"))


def dimension_upsert(products: DataFrame) -> DataFrame:
    """Latest landed version of each product id.

    Among rows with the same non-null id, the row with the greatest
    (batch_id, file_name, line_no) wins and replaces every attribute, nulls included.
    ``max_by`` aggregates partially on each executor before the shuffle, so a product
    with many versions never gathers its rows in one place.
    """
    latest = (
        products.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by(F.struct(*_ATTRS), version_order()).alias("v"))
    )
    return latest.select("id", *[F.col(f"v.{c}").alias(c) for c in _ATTRS])


def dimension_merge(staged: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Replace staged products by the latest version among ``new_rows`` with the same id."""
    newest = dimension_upsert(new_rows)
    kept = staged.join(newest.select("id"), "id", "left_anti")
    return kept.select(*PRODUCT_COLUMNS).unionByName(newest.select(*PRODUCT_COLUMNS))
