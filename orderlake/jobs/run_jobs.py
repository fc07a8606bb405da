"""Jobs over the sequence of scheduled runs: carry-forward, per-batch and cumulative
KPI stores, affected dates, state versions and product staging."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.contracts import CATEGORY_KPI_KEY, ORDER_COLUMNS, ORDER_KPI_KEY, PRODUCT_COLUMNS
from orderlake.jobs import validation_jobs
from orderlake.operators import dimension, joins, kpis, orders, serving
from orderlake.plans import incremental as inc
from orderlake.plans import run_log
from orderlake.plans import runs as runplan
from orderlake.session import apply_job_conf, checkpoint_root, new_work_dir
from orderlake.sources import state as state_io
from orderlake.sources import tables


STORE_AS_OF = 1744164000
"""The run of 2025-04-09 02:00 UTC, up to which the store's history is read by default."""


@dataclass
class ConsumedInput:
    """What the passed runs consumed, each row tagged with its consuming ``run``."""

    runs: DataFrame
    verdicts: DataFrame
    states: DataFrame
    files: DataFrame
    orders: DataFrame
    items: DataFrame
    products: DataFrame
    pending: DataFrame


def consumed_input(spark: SparkSession, data_dir: str) -> ConsumedInput:
    r = validation_jobs.runs(spark, data_dir)
    v = validation_jobs.verdicts(spark, data_dir)
    st = runplan.run_states(r, v)
    # One row per consumed file: materialised once so the three feed joins below do not
    # each re-derive verdicts and the run chain.
    checkpoint_root(spark)
    files = runplan.consumed_files(v, st).select("file_name", "feed", "batch_id", "consumed_by", "rows").checkpoint()
    return ConsumedInput(
        runs=r, verdicts=v, states=st, files=files,
        orders=inc.consumed_rows(tables.shop_orders(spark, data_dir), files),
        items=inc.consumed_rows(tables.order_items(spark, data_dir), files),
        products=inc.consumed_rows(tables.products(spark, data_dir), files),
        pending=tables.pending_orders(spark, data_dir),
    )


def _exits(ci: ConsumedInput) -> DataFrame:
    return inc.exits(inc.arrivals(ci.orders, ci.pending), inc.item_runs(ci.items))


def pending_orders_after(ci: ConsumedInput) -> DataFrame:
    """The orders that wait for an item after the last passed run."""
    return inc.final_state(_exits(ci))


def _pending_log(ci: ConsumedInput, out: str) -> DataFrame:
    """Write when each order row waited for an item; see :func:`run_log.pending_as_of`."""
    return run_log.write_log(_exits(ci), f"{out}/pending_log")


def _served(out: str, name: str, per_run: DataFrame, servable, rejects) -> DataFrame:
    """Write the KPI rows that each run served, and those set aside; returns the served ones."""
    per_run = per_run.checkpoint()
    run_log.write_log(rejects(per_run), f"{out}/{name}_rejects")
    return run_log.write_log(servable(per_run), f"{out}/{name}_changes")


def _order_changes(ci: ConsumedInput, out: str) -> DataFrame:
    per_run = inc.per_run_order_kpis(ci.items, _pending_log(ci, out))
    return _served(out, "order_kpi", per_run, serving.order_servable, serving.order_rejects)


def pending_carry_forward(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pending-order state after the last passed run (per-batch carry-forward).

    ``pending_log`` in the output folder answers for every run.
    """
    apply_job_conf(spark)
    out = out_dir or new_work_dir(spark, "pending")
    return run_log.pending_as_of(_pending_log(consumed_input(spark, data_dir), out))


def incremental_kpis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-batch mode: the order KPI store after replaying every passed run.

    The output folder keeps, for each run, the rows it served and those it set aside, and the
    pending orders.
    """
    apply_job_conf(spark)
    changes = _order_changes(consumed_input(spark, data_dir), out_dir or new_work_dir(spark, "order-kpis"))
    return run_log.store_as_of(tables.prior_order_kpis(spark, data_dir), changes, ORDER_KPI_KEY)


def store_history(spark: SparkSession, data_dir: str, as_of: int = STORE_AS_OF, out_dir: str | None = None) -> DataFrame:
    """The served order KPIs right after the last run that passed up to ``as_of``.

    ``committed_run`` names that run; it is null, and the store the prior one, if none had passed.
    """
    apply_job_conf(spark)
    ci = consumed_input(spark, data_dir)
    changes = _order_changes(ci, out_dir or new_work_dir(spark, "order-kpis"))
    run = ci.states.where(F.col("passed") & (F.col("batch_id") <= as_of)).agg(F.max("batch_id")).first()[0]
    store = run_log.store_as_of(tables.prior_order_kpis(spark, data_dir), changes, ORDER_KPI_KEY, -1 if run is None else run)
    return store.select(F.lit(run).cast("bigint").alias("committed_run"), *store.columns)


def incremental_category_kpis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-batch mode: the category KPI store after replaying every passed run.

    The output folder keeps, for each run, the rows it served and those it set aside, and the
    product rows it staged.
    """
    apply_job_conf(spark)
    out = out_dir or new_work_dir(spark, "category-kpis")
    ci = consumed_input(spark, data_dir)
    products = run_log.write_log(ci.products, f"{out}/products")
    changes = _served(out, "category_kpi", inc.per_run_category_kpis(ci.items, products),
                      serving.category_servable, serving.category_rejects)
    return run_log.store_as_of(tables.prior_category_kpis(spark, data_dir), changes, CATEGORY_KPI_KEY)


def cumulative_order_kpis(ci: ConsumedInput) -> DataFrame:
    candidates = orders.orders_union(ci.orders, ci.pending)
    return kpis.order_kpis(ci.items, candidates, n=ci.items.count())


def cumulative_category_rows(ci: ConsumedInput) -> DataFrame:
    dim = dimension.dimension_upsert(ci.products)
    return kpis.category_kpis(joins.items_products_join(ci.items, dim), n=ci.items.count())


def cumulative_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative mode: order KPIs from all consumed data merged into the prior store."""
    ci = consumed_input(spark, data_dir)
    return serving.order_kpi_upsert(tables.prior_order_kpis(spark, data_dir), cumulative_order_kpis(ci))


def cumulative_category_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    ci = consumed_input(spark, data_dir)
    return serving.category_kpi_upsert(tables.prior_category_kpis(spark, data_dir), cumulative_category_rows(ci))


def affected_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    ci = consumed_input(spark, data_dir)
    return inc.affected_dates(ci.orders, ci.items, ci.pending)


def dimension_bootstrap(spark: SparkSession, data_dir: str, stage_dir: str | None = None) -> DataFrame:
    """Stage the products consumed by the first passed run that consumes products.

    Written with save mode ``ignore``: an existing staged table is left untouched.
    Returns the staged table as read back.
    """
    ci = consumed_input(spark, data_dir)
    stage = stage_dir or f"{new_work_dir(spark, 'products-stage')}/products"
    first = ci.files.where(F.col("feed") == "products").select(F.min("consumed_by")).scalar()
    rows = ci.products.where(F.col("run") == first).select(*PRODUCT_COLUMNS)
    state_io.stage_once(rows, stage)
    return spark.read.parquet(stage)


def state_overwrite(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Compute the next pending state from the current version and write it as a new one.

    The current version (the carried-over pending orders) is written as version 0; the
    new state is computed by reading it back and written as version 1, so the version
    it was computed from is never overwritten.
    """
    root = state_dir or f"{new_work_dir(spark, 'pending-state')}/pending_orders"
    store = state_io.VersionedTable(spark, root)
    if store.latest() is None:
        store.write(tables.pending_orders(spark, data_dir), 0)
    current_version = store.latest()
    current = store.read(current_version)
    candidates = orders.orders_dedup(orders.orders_union(tables.shop_orders(spark, data_dir), current))
    new_state = orders.orders_without_items(candidates, tables.order_items(spark, data_dir))
    store.write(new_state, current_version + 1)
    return store.read(current_version + 1)


def scan_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending-order state at its location, or an empty typed table if none was written."""
    return state_io.read_or_empty(spark, f"{data_dir.rstrip('/')}/pending_orders.parquet").select(*ORDER_COLUMNS)
