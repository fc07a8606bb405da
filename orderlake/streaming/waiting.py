"""Which orders wait for their items, followed while landed runs stream in.

Each micro-batch starts from the orders that waited after the one before it. It needs the newly
consumed rows and these orders only, never the history: the state grows with the orders that
wait, not with those that ever did.

A *stay* is the time from the run after which an order row began to wait to the run that brought
its first item. Per order row, the runs of a micro-batch that sent it are compared with the runs
that had items of its order. Both lists hold a run once, so repeated rows and orders with very many
items are combined before the shuffle and stay short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.contracts import ORDER_COLUMNS
from orderlake.plans import incremental as inc
from orderlake.sources import state as state_io
from orderlake.sources import tables
from orderlake.sources.state import VersionedTable
from orderlake.streaming import feeds


def stays(waiting: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Continue the stays of ``waiting`` (order columns and ``entered_by``) with later runs' rows, tagged ``run``.

    Returns the order columns, ``entered_by`` and ``left_by``; the latter is null while the order waits.
    """
    began = waiting.select(*ORDER_COLUMNS, "entered_by", F.lit(inc.BEFORE_FIRST_RUN).cast("bigint").alias("run"))
    sent = began.unionByName(orders.select(*ORDER_COLUMNS, "run"), allowMissingColumns=True) \
        .groupBy(*ORDER_COLUMNS).agg(F.max("entered_by").alias("since"), F.sort_array(F.collect_set("run")).alias("sent"))
    served = items.where("order_id is not null").groupBy("order_id").agg(F.sort_array(F.collect_set("run")).alias("served"))
    # rows without an order id wait for ever; in the join they would all meet in one task
    rows = sent.where("order_id is not null").join(served, "order_id", "left") \
        .unionByName(sent.where("order_id is null"), allowMissingColumns=True)

    def ended(run):
        return F.get(F.filter("served", lambda r: r >= run), F.lit(0))

    ends = F.transform("sent", lambda run: F.struct(run.alias("run"), ended(run).alias("left_by")))

    def begins(stay, i):
        """The order didn't leave in the run that sent it, and wasn't waiting already."""
        waits = stay["left_by"].isNull() | (stay["left_by"] > stay["run"])
        return waits & ((i == 0) | ~F.get("ends", i - 1)["left_by"].eqNullSafe(stay["left_by"]))

    found = rows.withColumn("ends", ends).select(*ORDER_COLUMNS, "since", F.explode(F.filter("ends", begins)).alias("stay"))
    entered = F.when(F.col("stay.run") == inc.BEFORE_FIRST_RUN, F.col("since")).otherwise(F.col("stay.run"))
    return found.select(*ORDER_COLUMNS, entered.alias("entered_by"), F.col("stay.left_by").alias("left_by"))


def waiting_stream(spark: SparkSession, data_dir: str, out_dir: str, listing_dir: str | None = None) -> DataFrame:
    """All stays of all order rows, after every run that has landed.

    ``out_dir`` keeps the orders that waited after each micro-batch as a version of ``waiting``, and the
    stays that ended in it in ``ended``. A stopped stream goes on from there. ``listing_dir`` is as in
    :func:`feeds.cumulative_order_stream`.
    """
    state = VersionedTable(spark, f"{out_dir}/waiting")
    start = tables.pending_orders(spark, data_dir).withColumn("entered_by", F.lit(None).cast("bigint")).distinct()

    def sink(batch: DataFrame, batch_id: int) -> None:
        log = feeds.BatchLog(spark, out_dir, batch_id)
        waiting = state.read(batch_id - 1) if batch_id else start
        found = feeds.consume(spark, data_dir, batch.dropDuplicates(["file_name"]), log)
        if found:
            now = stays(waiting, found.new["orders"], found.new["order_items"]).checkpoint()
            log.write(now.where("left_by is not null"), "ended")
            log.write(found.files, "ledger")
            waiting = now.where("left_by is null").drop("left_by")
        state.put(waiting, batch_id)

    feeds.run_available(feeds.arriving_listing(spark, data_dir, listing_dir), f"{out_dir}/_checkpoint", sink)
    last = state.latest()
    still = (start if last is None else state.read(last)).withColumn("left_by", F.lit(None).cast("bigint"))
    return state_io.read_or_empty(spark, f"{out_dir}/ended", still.schema).select(*still.columns).unionByName(still)
