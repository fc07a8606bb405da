"""Replaying passed runs without a loop over runs.

Per-batch mode processes each passed run on its own: the run's orders plus the pending
state form the candidates, the run's items are joined to them, and orders that got no
item stay pending. Read literally that is a sequential loop, but it has a closed form:

* every distinct order row *arrives* at the run that consumes its file (carried-over
  orders arrive before the first run);
* it *exits* at the first passed run, at or after its arrival, that consumes an item
  with its order id (an as-of lookup per order id);
* at a run r the candidates that matter for the KPIs are exactly the rows whose exit
  is r, and the final state is the rows with no exit.

So one join keyed on (run, order_id) computes every run's KPIs at once, and one window
per order id (over pre-aggregated, distinct (order id, run) rows, so a hot order id holds
at most one row per run) finds the exits. The product dimension as of each run is found
the same way, keyed on (product id, run).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.contracts import CATEGORY_KPI_KEY, ORDER_COLUMNS, ORDER_KPI_KEY, PRODUCT_COLUMNS
from orderlake.operators import dimension, joins, kpis, serving

BEFORE_FIRST_RUN = -1
"""Run id standing for 'before any run' (run ids are epoch seconds)."""


def consumed_rows(rows: DataFrame, consumed: DataFrame) -> DataFrame:
    """Feed rows of consumed files, tagged ``run`` = the consuming run."""
    files = consumed.select("file_name", F.col("consumed_by").alias("run"))
    return joins.join_listing(rows, files)


def arrivals(consumed_orders: DataFrame, state: DataFrame, state_run: int = BEFORE_FIRST_RUN) -> DataFrame:
    """Distinct (order row, arrival run) pairs: consumed orders plus the starting state."""
    start = state.select(*ORDER_COLUMNS, F.lit(state_run).cast("bigint").alias("arrival"))
    new = consumed_orders.select(*ORDER_COLUMNS, F.col("run").alias("arrival"))
    return new.unionByName(start).distinct()


def item_runs(consumed_items: DataFrame) -> DataFrame:
    """Distinct (order_id, run) pairs of consumed items with a non-null order id."""
    return consumed_items.where(F.col("order_id").isNotNull()).select("order_id", "run").distinct()


def exits(arr: DataFrame, runs_with_items: DataFrame) -> DataFrame:
    """Each arrival with ``exit``: the first run at or after it that has an item of its order."""
    a = arr.select(*ORDER_COLUMNS, F.col("arrival").alias("t"), F.lit(0).alias("tag"))
    r = runs_with_items.select("order_id", F.col("run").alias("t"), F.lit(1).alias("tag"))
    u = a.unionByName(r, allowMissingColumns=True)
    w = (
        Window.partitionBy("order_id")
        .orderBy(F.col("t").desc(), F.col("tag").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        u.withColumn("exit", F.min(F.when(F.col("tag") == 1, F.col("t"))).over(w))
        .where(F.col("tag") == 0)
        .select(*ORDER_COLUMNS, F.col("t").alias("arrival"), "exit")
    )


def candidates_at_exit(ex: DataFrame) -> DataFrame:
    """Order rows that are candidates at the run where their items arrive (``run`` = exit)."""
    return ex.where(F.col("exit").isNotNull()).select(*ORDER_COLUMNS, F.col("exit").alias("run")).distinct()


def final_state(ex: DataFrame) -> DataFrame:
    """Order rows still waiting for an item after the last run."""
    return ex.where(F.col("exit").isNull()).select(*ORDER_COLUMNS).distinct()


def state_sizes(ex: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows in the pending state after each run (``batch_id``, ``pending_orders``).

    An order row is pending from its first arrival until its exit; the size after run
    r is a running sum of +1 at arrivals and -1 at exits over the per-run table.
    """
    spans = ex.groupBy(*ORDER_COLUMNS, "exit").agg(F.min("arrival").alias("start"))
    events = spans.select(F.col("start").alias("batch_id"), F.lit(1).alias("d")).unionByName(
        spans.where(F.col("exit").isNotNull()).select(F.col("exit").alias("batch_id"), F.lit(-1).alias("d"))
    )
    per_run = events.groupBy("batch_id").agg(F.sum("d").alias("d"))
    all_runs = runs.select("batch_id", F.lit(0).cast("bigint").alias("d")).unionByName(per_run).groupBy("batch_id").agg(
        F.sum("d").alias("d")
    )
    upto = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sized = all_runs.withColumn("pending_orders", F.sum("d").over(upto).cast("bigint"))
    return sized.join(runs.select("batch_id"), "batch_id").select("batch_id", "pending_orders")


def per_run_order_kpis(consumed_items: DataFrame, ex: DataFrame) -> DataFrame:
    """Each passed run's own order KPIs (column ``run``), candidates as of that run."""
    return kpis.order_kpis(consumed_items, candidates_at_exit(ex), keys=["run"], n=consumed_items.count())


def latest_per_key(changes: DataFrame, key: list[str], run_col: str = "run") -> DataFrame:
    """For each key, the row written by the latest run (columns without ``run_col``)."""
    cols = [c for c in changes.columns if c != run_col]
    g = changes.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col(run_col)).alias("r"))
    return g.select(*[F.col(f"r.{c}").alias(c) for c in cols])


def replay_order_store(prior: DataFrame, per_run: DataFrame) -> DataFrame:
    """Store after all runs: each date's figures come from the last run that served it."""
    served = serving.order_servable(per_run)
    return serving.keyed_upsert(prior, latest_per_key(served, ORDER_KPI_KEY), ORDER_KPI_KEY)


def dimension_as_of(consumed_products: DataFrame, item_keys: DataFrame) -> DataFrame:
    """Category of each (product_id, run) pair as of that run.

    ``consumed_products`` has product rows with ``run``; a run's rows replace earlier
    versions by id (latest batch, file and line within the run). ``item_keys`` has
    distinct (product_id, run) pairs.
    """
    attrs = [c for c in PRODUCT_COLUMNS if c != "id"]
    versions = (
        consumed_products.where(F.col("id").isNotNull())
        .groupBy("id", "run")
        .agg(F.max_by(F.struct(*attrs), dimension.version_order()).alias("v"))
        .select(F.col("id").alias("product_id"), F.col("run").alias("t"), F.lit(0).alias("tag"),
                F.struct(F.col("v.category").alias("category")).alias("cat"))
    )
    keys = item_keys.select("product_id", F.col("run").alias("t"), F.lit(1).alias("tag"))
    u = versions.unionByName(keys, allowMissingColumns=True)
    w = (
        Window.partitionBy("product_id")
        .orderBy(F.col("t"), F.col("tag"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        u.withColumn("asof", F.last(F.col("cat"), ignorenulls=True).over(w))
        .where(F.col("tag") == 1)
        .select("product_id", F.col("t").alias("run"), F.col("asof.category").alias("category"))
    )


def per_run_category_kpis(consumed_items: DataFrame, consumed_products: DataFrame) -> DataFrame:
    """Each passed run's own category KPIs against the dimension as of that run."""
    keys = consumed_items.where(F.col("product_id").isNotNull()).select("product_id", "run").distinct()
    cats = dimension_as_of(consumed_products, keys)
    joined = consumed_items.select("run", "order_id", "product_id", "status", "created_at", "sale_price").join(
        cats, ["product_id", "run"], "left"
    )
    return kpis.category_kpis(joined, keys=["run"], n=consumed_items.count())


def replay_category_store(prior: DataFrame, per_run: DataFrame) -> DataFrame:
    served = serving.category_servable(per_run)
    return serving.keyed_upsert(prior, latest_per_key(served, CATEGORY_KPI_KEY), CATEGORY_KPI_KEY)


def affected_dates(consumed_orders: DataFrame, consumed_items: DataFrame, state: DataFrame) -> DataFrame:
    """Per passed run, the dates cumulative mode recomputes.

    Dates of the run's new orders, of its new items, and of order rows (consumed by
    this or an earlier run, or carried over) that its items refer to.
    """
    a = consumed_orders.select(F.col("run").alias("batch_id"), F.to_date("created_at").alias("order_date"))
    b = consumed_items.select(F.col("run").alias("batch_id"), F.to_date("created_at").alias("order_date"))
    known = consumed_orders.select("order_id", "created_at", F.col("run").alias("first")).unionByName(
        state.select("order_id", "created_at", F.lit(BEFORE_FIRST_RUN).cast("bigint").alias("first"))
    )
    order_dates = (
        known.where(F.col("order_id").isNotNull())
        .groupBy("order_id", F.to_date("created_at").alias("order_date"))
        .agg(F.min("first").alias("first"))
    )
    c = (
        item_runs(consumed_items)
        .join(order_dates, "order_id")
        .where(F.col("first") <= F.col("run"))
        .select(F.col("run").alias("batch_id"), "order_date")
    )
    return a.unionByName(b).unionByName(c).where(F.col("order_date").isNotNull()).distinct()
