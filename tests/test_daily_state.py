"""The stored daily state gives the same figures however it was updated."""

import datetime

from orderlake.contracts import ORDER_COLUMNS
from orderlake.jobs.analysis_jobs import PERIODS
from orderlake.plans.daily_state import DailyState

ORDERS = ", ".join(f"{c} {'int' if c == 'num_of_item' else 'timestamp_ntz' if c.endswith('_at') else 'string'}"
                   for c in ORDER_COLUMNS)


def order(key, user, day, status="complete", n=1):
    return key, user, status, datetime.datetime(2025, 1, day, 12), None, None, None, n


def test_updates_add_up(spark, tmp_path):
    pending = spark.createDataFrame([order("a", "u", 1)], ORDERS)
    orders = spark.createDataFrame([
        (*order("b", "u", 2, n=2), 10), (*order("c", "v", 6), 20), (*order("b", "u", 2, "returned", 2), 30),
        (*order("d", None, 31, n=None), 30), (*order("c", "v", 6), 30)], ORDERS + ", run long")
    # b's first item comes before its second version, c's before c itself; x has no order
    items = spark.createDataFrame([("a", 10, 1), ("b", 10, 2), ("c", 10, 4), ("b", 20, 8), ("d", 30, None), ("x", 30, 9)],
                                  "order_id string, run long, sale_price int")
    items = items.withColumn("sale_price", items.sale_price.cast("decimal(18,6)"))

    def after(name, *steps):
        state = DailyState(spark, str(tmp_path / name))
        for upto in steps:
            state.update(items, orders, pending, upto)
        return {(r.period, r.period_start.isoformat()): tuple(r)[2:] for r in state.figures(PERIODS).collect()}

    once = after("once", 30)
    # b has two items and two versions: 4 joined rows, 2 of them returned
    assert once["month", "2025-01-01"] == (4, 1 + 4 * 2 + 1, 50, 2, 25)
    assert once["week", "2024-12-30"] == (2, 9, 100, 1, 21)
    assert once["week", "2025-01-06"] == (1, 1, 0, 1, 4)
    assert once["week", "2025-01-27"] == (1, None, 0, 0, None)
    assert after("steps", 10, 20, 20, 30) == once
    assert after("part", 10)["month", "2025-01-01"] == (2, 3, 0, 1, 3)

    # what an interrupted update left behind doesn't count
    spark.range(3).write.parquet(str(tmp_path / "steps" / "update-stopped" / "sums"))
    assert after("steps", 30) == once
