"""When orders wait for their items: single cases, and the stream with restarts against a run-by-run replay."""

import datetime

import pandas as pd
import pytest
from pyspark.sql.types import LongType, StructField, StructType

from orderlake.contracts import ORDER_COLUMNS, ORDER_SCHEMA
from orderlake.jobs import run_jobs, stream_jobs
from orderlake.sources import tables
from orderlake.streaming import waiting
from tests.helpers import bag, spark_bag
from tests.test_replay import records
from tests.test_streams import deliver


def order_table(spark, rows, last):
    """Made-up orders that differ in their id and in the column ``last`` only."""
    made = [(o, "u", "shipped", datetime.datetime(2025, 1, 1), None, None, None, 1, run) for o, run in rows]
    return spark.createDataFrame(made, StructType([*ORDER_SCHEMA, StructField(last, LongType())]))


def test_stays_of_single_orders(spark):
    start = order_table(spark, [("carried", None), ("older", 5), (None, 6)], "entered_by")
    orders = order_table(spark, [
        ("carried", 10), ("older", 30), ("at once", 10), ("later", 10), ("later", 10), ("later", 20), ("again", 10),
        ("again", 30), ("never", 20), (None, 10), ("items first", 20)], "run")
    items = spark.createDataFrame([
        ("carried", 20), ("older", 20), ("at once", 10), ("later", 30), ("later", 40), ("again", 20), ("again", 20),
        (None, 10), ("items first", 10)], "order_id string, run long")
    got = sorted(((r.order_id, r.entered_by, r.left_by) for r in waiting.stays(start, orders, items).collect()), key=str)
    assert got == sorted([
        ("carried", None, 20), ("older", 5, 20), ("older", 30, None), ("later", 10, 30), ("again", 10, 20),
        ("again", 30, None), ("never", 20, None), (None, 6, None), ("items first", 20, None)], key=str)


def replayed_stays(spark, data_dir):
    """The literal rule: keep the waiting rows of each run, and note when a row appears and disappears."""
    files = run_jobs.consumed_input(spark, data_dir).files.toPandas()[["file_name", "consumed_by"]]
    orders = pd.read_parquet(f"{data_dir}/shop_orders.parquet").merge(files, on="file_name")
    items = pd.read_parquet(f"{data_dir}/order_items.parquet").merge(files, on="file_name")
    start = pd.read_parquet(f"{data_dir}/pending_orders.parquet")
    state = {tuple(r[c] for c in ORDER_COLUMNS): None for r in records(start[ORDER_COLUMNS])}
    out = []
    for run in sorted(files.consumed_by.unique()):
        sent = {tuple(r[c] for c in ORDER_COLUMNS) for r in records(orders[orders.consumed_by == run][ORDER_COLUMNS])}
        served = set(items[items.consumed_by == run].order_id.dropna())
        out += [(*row, entered, run) for row, entered in state.items() if row[0] in served]
        state = {row: state.get(row, run) for row in state.keys() | sent if row[0] not in served}
    return out + [(*row, entered, None) for row, entered in state.items()]


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_stream_with_a_restart_equals_a_replay(spark, data, tmp_path, request):
    data = request.getfixturevalue(data)
    listing = tables.feed_files(spark, data)
    runs = sorted(r.batch_id for r in listing.select("batch_id").distinct().collect())
    a, b = runs[len(runs) // 3], runs[len(runs) // 2]
    arriving, out = str(tmp_path / "arriving"), str(tmp_path / "out")
    deliver(listing, arriving, 0, a)
    deliver(listing, arriving, a + 1, b)
    early = stream_jobs.pending_order_stays(spark, data, arriving, out)
    assert early.count() > 0
    deliver(listing, arriving, b + 1, runs[-1])
    got = stream_jobs.pending_order_stays(spark, data, arriving, out)

    columns, found = spark_bag(got)
    assert columns == [*ORDER_COLUMNS, "entered_by", "left_by"]
    assert found == bag(pd.DataFrame(replayed_stays(spark, data), columns=columns, dtype=object))
    still = got.where("left_by is null").select(*ORDER_COLUMNS)
    assert spark_bag(still) == spark_bag(run_jobs.pending_carry_forward(spark, data))
