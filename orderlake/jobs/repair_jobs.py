"""Tracing and repairing served KPIs: which run wrote a figure, where a waiting order came from,
and recomputing figures from archived or set-aside rows."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.contracts import CATEGORY_KPI_KEY, COLUMN_TYPES, FEEDS, NON_NULL_COLUMNS, ORDER_COLUMNS, ORDER_KPI_KEY
from orderlake.functions.measures import is_missing
from orderlake.jobs import run_jobs
from orderlake.operators import dimension, joins, kpis, orders, serving
from orderlake.plans import run_log, scheduled
from orderlake.session import apply_job_conf, new_work_dir
from orderlake.sources import tables
from orderlake.sources.state import VersionedTable

BACKFILL = (datetime.date(2025, 1, 1), datetime.date(2025, 3, 31))
"""The dates that are recomputed by default, both included."""


def _revisions(changes: DataFrame, prior: DataFrame, store: str, key: list[str], revenue: str) -> DataFrame:
    columns = [*key, F.col(revenue).cast("decimal(28,2)").alias("revenue")]
    rows = changes.select(F.col("run").alias("batch_id"), *columns) \
        .unionByName(prior.select(F.lit(-1).cast("bigint").alias("batch_id"), *columns))
    before = F.lag("revenue").over(Window.partitionBy(*key).orderBy("batch_id"))
    category = F.col("category") if "category" in key else F.lit(None).cast("string")
    return rows.withColumn("previous_revenue", before).where("batch_id >= 0").select(
        F.lit(store).alias("store"), category.alias("category"), "order_date", "batch_id", "revenue", "previous_revenue")


def kpi_revisions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every time a run wrote a served KPI row, with the revenue before and after.

    It shows the days whose figures later data replaced. Rows that were set aside don't appear.
    """
    out = scheduled.Layout((out_dir or new_work_dir(spark, "revisions")).rstrip("/"))
    scheduled.run_scheduled(spark, data_dir, out.root)
    order_changes = scheduled.committed_changes(spark, out, "order_kpi_changes", ORDER_KPI_KEY)
    category_changes = scheduled.committed_changes(spark, out, "category_kpi_changes", CATEGORY_KPI_KEY)
    return _revisions(order_changes, tables.prior_order_kpis(spark, data_dir), "order", ORDER_KPI_KEY, "total_revenue") \
        .unionByName(_revisions(category_changes, tables.prior_category_kpis(spark, data_dir), "category",
                                CATEGORY_KPI_KEY, "daily_revenue"))


def pending_order_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order that still waits for its items, with the landed files that brought it.

    ``first_batch`` is the earliest run of these files. Orders carried over from before the feeds
    have no files. Rows are matched by grouping, in which nulls equal each other.
    """
    apply_job_conf(spark)
    ci = run_jobs.consumed_input(spark, data_dir)
    waiting = run_jobs.pending_orders_after(ci).select(*ORDER_COLUMNS, F.lit(True).alias("waits"))
    landed = joins.join_listing(tables.shop_orders(spark, data_dir).select(*ORDER_COLUMNS, "file_name"),
                                ci.files.where("feed = 'orders'").select("file_name", "batch_id"))
    return landed.unionByName(waiting, allowMissingColumns=True).groupBy(*ORDER_COLUMNS).agg(
        F.array_sort(F.collect_set("file_name")).alias("files"), F.min("batch_id").alias("first_batch"),
        F.max("waits").alias("waits")).where("waits").drop("waits")


def archive_backfill(spark: SparkSession, data_dir: str, dates: tuple = BACKFILL, out_dir: str | None = None) -> DataFrame:
    """Recompute the served KPIs of a date range from all rows in the archive; returns the order store.

    Runs serve what they alone know of a date, so a late run can replace a day's figures by a small
    part. Both stores get a new version, in which the other dates stay as they were. The version
    before it stays readable, and the next scheduled run goes on from the new one.
    """
    out = scheduled.Layout((out_dir or new_work_dir(spark, "backfill")).rstrip("/"))
    scheduled.run_scheduled(spark, data_dir, out.root)
    last = scheduled.committed_runs(spark, out).agg(F.max("batch_id")).first()[0]
    rows = {f: run_log.read_by_run(spark, f"{out.archive}/{f}", tables.feed_rows(spark, data_dir, f).schema) for f in FEEDS}
    within = F.to_date("created_at").between(*dates)
    candidates = orders.orders_union(rows["orders"], tables.pending_orders(spark, data_dir)).where(within)
    dim, n = dimension.dimension_upsert(rows["products"]), rows["order_items"].count()
    fresh = {
        "order_store": serving.order_kpi_upsert(
            tables.prior_order_kpis(spark, data_dir), kpis.order_kpis(rows["order_items"], candidates, n=n)),
        "category_store": serving.category_kpi_upsert(
            tables.prior_category_kpis(spark, data_dir),
            kpis.category_kpis(joins.items_products_join(rows["order_items"].where(within), dim), n=n))}
    inside = F.col("order_date").between(*dates)
    current = scheduled.served_version(spark, out, last)
    for name, recomputed in fresh.items():
        store = VersionedTable(spark, f"{out.root}/{name}")
        served = store.read(current)
        store.put(served.where(~inside).unionByName(recomputed.where(inside).select(*served.columns)), current + 1)
    scheduled.commit_backfill(spark, out, last, current + 1)
    return scheduled.latest_version(spark, "order_store", out.root)


def quarantine_release(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Served order KPIs with the sound rows of quarantined files; returns the order store.

    A file that has all its columns gives up its rows without missing values; the others stay in
    ``quarantine/<feed>`` with a reason. ``file_ledger`` lists the files released, and
    ``category_store`` has the category KPIs.
    """
    apply_job_conf(spark)
    out = (out_dir or new_work_dir(spark, "release")).rstrip("/")
    ci = run_jobs.consumed_input(spark, data_dir)
    failing = ci.verdicts.where(~F.col("passed")) \
        .select("file_name", "feed", "rows", (F.size("missing_cols") > 0).alias("lacks_columns")).checkpoint()
    consumed = {"products": ci.products, "orders": ci.orders, "order_items": ci.items}
    for feed in FEEDS:
        rows = joins.join_listing(tables.feed_rows(spark, data_dir, feed),
                                  failing.where(F.col("feed") == feed).select("file_name", "lacks_columns"))
        missing = F.lit(False)
        for c in NON_NULL_COLUMNS[feed]:
            missing = missing | is_missing(F.col(c), text=COLUMN_TYPES[feed][c].typeName() == "string")
        reason = F.when(F.col("lacks_columns"), "missing_columns").when(missing, "null_values")
        judged = rows.withColumn("reason", reason).drop("lacks_columns")
        judged.where("reason is not null").write.mode("overwrite").parquet(f"{out}/quarantine/{feed}")
        released = judged.where("reason is null").drop("reason")
        consumed[feed] = consumed[feed].unionByName(released, allowMissingColumns=True)
    ci.products, ci.orders, ci.items = consumed["products"], consumed["orders"], consumed["order_items"]
    order_store = serving.order_kpi_upsert(tables.prior_order_kpis(spark, data_dir), run_jobs.cumulative_order_kpis(ci))
    order_store = VersionedTable(spark, f"{out}/order_store").put(order_store, 0)
    VersionedTable(spark, f"{out}/category_store").put(serving.category_kpi_upsert(
        tables.prior_category_kpis(spark, data_dir), run_jobs.cumulative_category_rows(ci)), 0)
    failing.where("not lacks_columns").drop("lacks_columns").write.mode("overwrite").parquet(f"{out}/file_ledger")
    return order_store
