"""Jobs for analysts: orders and items counted once, and KPIs of longer periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.jobs.run_jobs import ConsumedInput, consumed_input, cumulative_order_kpis
from orderlake.operators import curated, serving
from orderlake.plans.daily_state import DailyState
from orderlake.session import apply_job_conf, new_work_dir
from orderlake.sources import tables

PERIODS = {"week": "week", "month": "month", "quarter": "quarter"}


def _write_curated(ci: ConsumedInput, out: str) -> DataFrame:
    orders, unknown = curated.curated_orders(ci.orders, ci.pending, ci.items)
    orders.write.parquet(f"{out}/orders")
    unknown.write.parquet(f"{out}/items_of_unknown_orders")
    return ci.orders.sparkSession.read.parquet(f"{out}/orders")


def curated_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The table ``orders`` of the output folder: each consumed order once, in its newest version, with its items.

    Items whose order is unknown are written to ``items_of_unknown_orders`` beside it.
    """
    apply_job_conf(spark)
    return _write_curated(consumed_input(spark, data_dir), out_dir or new_work_dir(spark, "curated"))


def fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long orders take to ship, arrive and come back, per month."""
    return curated.fulfilment_times(curated_orders(spark, data_dir))


def order_kpi_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served daily order KPIs beside figures that count each order and item once."""
    apply_job_conf(spark)
    ci = consumed_input(spark, data_dir)
    served = serving.order_kpi_upsert(tables.prior_order_kpis(spark, data_dir), cumulative_order_kpis(ci)).select(
        "order_date", F.col("total_orders").alias("served_orders"), F.col("total_items_sold").alias("served_items"),
        F.col("return_rate").alias("served_return_rate"), F.col("total_revenue").alias("served_revenue"))
    once = curated.daily_figures(_write_curated(ci, new_work_dir(spark, "curated")))
    return served.join(once, "order_date", "full").select(
        "order_date", *[c for name in ("orders", "items", "return_rate", "revenue") for c in (f"served_{name}", name)])


def category_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, cost and profit per category, with the cost in force when each item was sold."""
    apply_job_conf(spark)
    ci = consumed_input(spark, data_dir)
    return curated.category_profit(ci.items, ci.products)


def period_kpis(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Order KPIs per week, month and quarter with exact customer counts, from a stored daily state.

    With a ``state_dir`` of an earlier call, only what later runs brought is added to the state.
    """
    apply_job_conf(spark)
    ci = consumed_input(spark, data_dir)
    state = DailyState(spark, state_dir or new_work_dir(spark, "daily-state"))
    last = ci.states.where("passed").agg(F.max("batch_id")).first()[0]
    state.update(ci.items, ci.orders, ci.pending, 0 if last is None else last)
    return state.figures(PERIODS)
