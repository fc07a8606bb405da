"""Tracing and repairing served KPIs, against the stores that the replay jobs return."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderlake.contracts import ORDER_COLUMNS
from orderlake.jobs import repair_jobs, run_jobs, validation_jobs
from orderlake.sources import tables
from orderlake.sources.state import VersionedTable
from tests.helpers import TABLES, spark_bag


@pytest.fixture(params=["small_dir", "odd_dir"])
def data(request):
    return request.getfixturevalue(request.param)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_last_revision_of_each_key_is_the_served_figure(spark, data):
    rows = repair_jobs.kpi_revisions(spark, data).collect()
    last, before = {}, {}
    for r in sorted(rows, key=lambda r: r.batch_id):
        key = (r.store, r.category, r.order_date)
        if key in last:
            assert r.previous_revenue == last[key]
        else:
            before[key] = r.previous_revenue
        last[key] = r.revenue
    served = {("order", None, r.order_date): r.total_revenue for r in run_jobs.incremental_kpis(spark, data).collect()}
    served |= {("category", r.category, r.order_date): r.daily_revenue
               for r in run_jobs.incremental_category_kpis(spark, data).collect()}
    assert last and all(served[k] == v for k, v in last.items())
    prior = {("order", None, r.order_date): r.total_revenue for r in tables.prior_order_kpis(spark, data).collect()}
    assert all(v == prior.get(k) for k, v in before.items() if k[0] == "order")


def test_waiting_orders_are_traced_to_their_files(spark, data):
    got = repair_jobs.pending_order_origin(spark, data)
    assert spark_bag(got.select(*ORDER_COLUMNS)) == spark_bag(run_jobs.pending_carry_forward(spark, data))
    consumed = {r.file_name: r.batch_id for r in run_jobs.consumed_input(spark, data).files.collect()}
    landed = {}
    for r in tables.shop_orders(spark, data).collect():
        if r.file_name in consumed:
            landed.setdefault(tuple(r[c] for c in ORDER_COLUMNS), set()).add(r.file_name)
    for r in got.collect():
        files = sorted(landed.get(tuple(r[c] for c in ORDER_COLUMNS), ()))
        assert (r.files, r.first_batch) == (files, min((consumed[f] for f in files), default=None))


def test_backfill_replaces_only_its_dates(spark, data, tmp_path):
    got = _rows(repair_jobs.archive_backfill(spark, data, out_dir=str(tmp_path)))
    inside = F.col("order_date").between(*repair_jobs.BACKFILL)
    assert got == _rows(run_jobs.cumulative_kpis(spark, data).where(inside)
                        .unionByName(run_jobs.incremental_kpis(spark, data).where(~inside)))
    store = VersionedTable(spark, f"{tmp_path}/category_store")
    assert _rows(store.read(store.latest())) == _rows(
        run_jobs.cumulative_category_kpis(spark, data).where(inside)
        .unionByName(run_jobs.incremental_category_kpis(spark, data).where(~inside)))
    orders = VersionedTable(spark, f"{tmp_path}/order_store")
    assert _rows(orders.read(orders.versions()[-2])) == _rows(run_jobs.incremental_kpis(spark, data))
    assert _rows(repair_jobs.archive_backfill(spark, data, out_dir=str(tmp_path))) == got


def until(spark, data, folder, last):
    """A folder like ``data`` in which only the runs up to ``last`` have landed."""
    for name in TABLES:
        Path(folder, f"{name}.parquet").symlink_to(f"{data}/{name}.parquet")
    Path(folder, "feed_files.parquet").unlink()
    tables.feed_files(spark, data).where(F.col("batch_id") <= last).write.parquet(f"{folder}/feed_files.parquet")
    return str(folder)


def test_rows_are_released_or_stay_quarantined(spark, data, tmp_path):
    store = repair_jobs.quarantine_release(spark, data, str(tmp_path))
    kept = sum(spark.read.parquet(f"{tmp_path}/quarantine/{f}").count() for f in ("orders", "order_items", "products"))
    failed = validation_jobs.verdicts(spark, data).where("not passed")
    assert 0 < kept < failed.agg(F.sum("rows")).first()[0]
    assert spark.read.parquet(f"{tmp_path}/file_ledger").count() == failed.where(F.size("missing_cols") == 0).count()
    before = {r.order_date: r for r in run_jobs.cumulative_kpis(spark, data).collect()}
    after = {r.order_date: r for r in store.collect()}
    assert set(before) <= set(after) and before != after
