"""Stored daily figures that can be combined into any period, with exact distinct counts.

Numbers of distinct orders and customers can't be added up over days. So every id gets a
lasting number in a dictionary, and each day keeps bitmaps of the numbers it has seen: the
bitmaps of several days, or of several updates of one day, combine into exact counts.

The state grows by updates. An item row and an order row meet in the update that brings the
later one of the two, so each joined row is counted in exactly one update, and old days are
never computed again. An update is a new folder, and counts once it is listed in ``commits``:
what an interrupted update leaves is ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.contracts import ORDER_COLUMNS
from orderlake.functions.measures import is_returned, percent_of, round_money
from orderlake.sources.state import read_or_empty

_COMMIT = "name string, upto bigint, next_number bigint"
_ID = "kind string, id string, number bigint"


class DailyState:
    """The state in the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _commits(self) -> list:
        """One row per update."""
        return read_or_empty(self.spark, f"{self.root}/commits", _COMMIT).orderBy("upto").collect()

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.root}/{c.name}/{table}" for c in self._commits()])

    def update(self, items: DataFrame, orders: DataFrame, pending: DataFrame, upto: int) -> None:
        """Add what the runs after the last update and up to ``upto`` brought.

        ``items`` and ``orders`` are all consumed rows with their ``run``; ``pending`` are orders
        older than all runs.
        """
        commits = self._commits()
        after, base = (commits[-1].upto, commits[-1].next_number) if commits else (-1, 0)
        if upto <= after:
            return
        folder = f"update-{uuid.uuid4().hex}"
        path = f"{self.root}/{folder}"
        _new_rows(items, orders, pending, after, upto).write.parquet(f"{path}/joined")
        rows = self.spark.read.parquet(f"{path}/joined")
        rows.groupBy("order_date").agg(
            F.sum("n").alias("n"), F.sum(F.col("n") * F.col("num_of_item")).alias("items_sold"),
            F.sum(F.when(is_returned(F.col("status")), F.col("n")).otherwise(0)).alias("returned"),
            F.sum("revenue").alias("revenue")).write.parquet(f"{path}/sums")

        kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).alias("id"))
                          for k, c in (("order", "order_id"), ("customer", "user_id"))])
        seen = rows.select("order_date", F.inline(kinds)).where("id is not null").distinct()
        new = seen.groupBy("kind", "id").agg(F.min("order_date").alias("first"))
        if commits:
            new = new.join(self._read("ids"), ["kind", "id"], "left_anti")
        # ids first seen on one day get neighbouring numbers, which keeps bitmaps few and full
        new.repartitionByRange("kind", "first", "id").sortWithinPartitions("kind", "first", "id") \
            .select("kind", "id", (F.monotonically_increasing_id() + base).alias("number")).write.parquet(f"{path}/ids")
        ids = self.spark.read.parquet(f"{path}/ids")
        top = ids.agg(F.max("number")).first()[0]
        known = self._read("ids").unionByName(ids) if commits else ids
        seen.join(known, ["kind", "id"]).groupBy("order_date", "kind", F.bitmap_bucket_number("number").alias("bucket")) \
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")).write.parquet(f"{path}/seen")
        self.spark.createDataFrame([(folder, upto, base if top is None else top + 1)], _COMMIT) \
            .coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def figures(self, periods: dict[str, str]) -> DataFrame:
        """Order KPIs per period, from the stored state alone.

        ``periods`` gives for each kind of period the unit to which :func:`date_trunc` cuts a date.
        """
        starts = F.array(*[F.struct(F.lit(name).alias("period"), F.to_date(F.date_trunc(unit, "order_date")).alias("period_start"))
                           for name, unit in periods.items()])
        key = ["period", "period_start"]
        sums = self._read("sums").select("*", F.inline(starts)).groupBy(*key).agg(
            *[F.sum(c).alias(c) for c in ("items_sold", "returned", "revenue")])
        merged = self._read("seen").select("*", F.inline(starts)).groupBy(*key, "kind", "bucket") \
            .agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("n"))
        counts = merged.groupBy(*key).agg(*[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).alias(k)
                                            for k in ("order", "customer")])
        return sums.join(counts, key).select(
            *key, F.col("order").alias("total_orders"), F.col("items_sold").cast("bigint").alias("total_items_sold"),
            percent_of(F.col("returned"), F.col("order")).alias("return_rate"),
            F.col("customer").alias("unique_customers"), round_money(F.col("revenue")).alias("total_revenue"))


def _new_rows(items: DataFrame, orders: DataFrame, pending: DataFrame, after: int, upto: int) -> DataFrame:
    """Items joined to distinct order rows, where the later of the two came after ``after``.

    Items of one order and run are one row with their number ``n`` and revenue.
    """
    per_run = items.where(F.col("run") <= upto).groupBy("order_id", "run").agg(
        F.count("*").alias("n"), F.sum("sale_price").alias("revenue"))
    old = pending.select(*ORDER_COLUMNS, F.lit(-1).cast("bigint").alias("run"))
    versions = orders.where(F.col("run") <= upto).select(*ORDER_COLUMNS, "run").unionByName(old) \
        .where("created_at is not null").groupBy(*ORDER_COLUMNS).agg(F.min("run").alias("first"))
    return per_run.join(versions, "order_id").where(F.greatest("run", "first") > after) \
        .select("order_id", "user_id", "status", "num_of_item", F.to_date("created_at").alias("order_date"), "n", "revenue")
