"""The two-batch worked example: per-batch and cumulative KPIs, pending state, categories."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.contracts import feed_schema
from orderlake.operators import dimension, joins, kpis, orders, serving
from orderlake.plans import incremental as inc

ORDERS = [  # batch, order_id, user_id, status, created_at, num_of_item
    (1, "o1", "u1", "returned", "2024-03-01 09:00:00", 2),
    (1, "o2", "u1", "complete", "2024-03-01 10:00:00", 1),
    (1, "o2", "u1", "complete", "2024-03-01 10:00:00", 1),
    (1, "o3", "u2", "Returned", "2024-03-02 08:00:00", 1),
    (1, "o4", "u3", "shipped", "2024-03-02 12:00:00", 1),
    (2, "o9", "u9", "complete", "2024-03-02 14:00:00", 1),
]
ITEMS = [  # batch, id, order_id, product_id, status, created_at, sale_price
    (1, "i1", "o1", "p1", "returned", "2024-03-01 09:05:00", "10.00"),
    (1, "i2", "o1", "p1", "returned", "2024-03-01 09:05:00", "20.00"),
    (1, "i3", "o2", "p1", "complete", "2024-03-01 10:05:00", "5.01"),
    (1, "i4", "o3", "p2", "Returned", "2024-03-03 00:10:00", "7.50"),
    (1, "i5", "o9", "p9", "complete", "2024-03-02 15:00:00", "4.00"),
    (2, "i6", "o4", "p2", "shipped", "2024-03-02 12:05:00", "12.00"),
    (2, "i7", "o2", "p2", "complete", "2024-03-01 10:06:00", "3.00"),
]


def ts(s):
    return datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def feeds(spark):
    o_rows = [(oid, uid, st, ts(c), None, None, None, n) for _, oid, uid, st, c, n in ORDERS]
    o = spark.createDataFrame(
        [r + (b,) for r, (b, *_rest) in zip(o_rows, ORDERS)],
        feed_schema("orders").add("run", T.LongType()),
    )
    i_rows = [(iid, oid, "u", pid, st, ts(c), None, None, None, D(p), b)
              for b, iid, oid, pid, st, c, p in ITEMS]
    i = spark.createDataFrame(i_rows, feed_schema("order_items").add("run", T.LongType()))
    p = spark.createDataFrame(
        [("p1", "Shoes", None, None, None, None, D("1"), 1, "f", 1),
         ("p2", "Hats", None, None, None, None, D("1"), 1, "f", 2)],
        feed_schema("products").add("run", T.LongType()).add("file_name", T.StringType()).add("line_no", T.IntegerType()),
    ).withColumnRenamed("run", "batch_id")
    empty = spark.createDataFrame([], feed_schema("orders"))
    return o, i, p, empty


def rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple(str(x) for x in t))


KPI_COLS = ["order_date", "total_orders", "total_items_sold", "return_rate", "unique_customers", "total_revenue"]


def test_per_batch_order_kpis_and_state(feeds):
    o, i, _, empty = feeds
    ex = inc.exits(inc.arrivals(o, empty), inc.item_runs(i))
    per_run = inc.per_run_order_kpis(i, ex)
    got = rows(per_run, ["run", *KPI_COLS])
    assert got == sorted([
        (1, date(2024, 3, 1), 2, 5, D("100.00"), 1, D("35.01")),
        (1, date(2024, 3, 2), 1, 1, D("0.00"), 1, D("7.50")),
        (1, None, 1, None, D("0.00"), 0, D("4.00")),
        (2, date(2024, 3, 2), 1, 1, D("0.00"), 1, D("12.00")),
        (2, None, 1, None, D("0.00"), 0, D("3.00")),
    ], key=lambda t: tuple(str(x) for x in t))
    assert [r.order_id for r in inc.final_state(ex).collect()] == ["o9"]
    store = inc.replay_order_store(per_run.limit(0).drop("run"), per_run)
    got_store = rows(store, KPI_COLS)
    assert (date(2024, 3, 2), 1, 1, D("0.00"), 1, D("12.00")) in got_store
    assert len(got_store) == 2


def test_cumulative_order_kpis(feeds):
    o, i, _, empty = feeds
    k = kpis.order_kpis(i, orders.orders_union(o, empty))
    got = rows(serving.order_servable(k), KPI_COLS)
    assert got == [
        (date(2024, 3, 1), 2, 6, D("100.00"), 1, D("38.01")),
        (date(2024, 3, 2), 3, 3, D("0.00"), 3, D("23.50")),
    ]


def test_category_kpis_batch_one(feeds):
    _, i, p, _ = feeds
    dim = dimension.dimension_upsert(p)
    k = kpis.category_kpis(joins.items_products_join(i.where("run = 1"), dim))
    got = rows(k, ["category", "order_date", "daily_revenue", "avg_order_value", "avg_return_rate"])
    assert got == sorted([
        ("Shoes", date(2024, 3, 1), D("35.01"), D("17.51"), D("100.00")),
        ("Hats", date(2024, 3, 3), D("7.50"), D("7.50"), D("0.00")),
        (None, date(2024, 3, 2), D("4.00"), D("4.00"), D("0.00")),
    ], key=lambda t: tuple(str(x) for x in t))


def test_serving_split_accounts_for_every_row(feeds):
    o, i, _, empty = feeds
    k = kpis.order_kpis(i.where("run = 1"), orders.orders_union(o.where("run = 1"), empty))
    ok, bad = serving.order_servable(k), serving.order_rejects(k)
    assert ok.count() + bad.count() == k.count()
    assert [r.reason for r in bad.collect()] == ["null_key"]


def test_upsert_is_idempotent_and_keeps_other_keys(spark, feeds):
    o, i, _, empty = feeds
    k = kpis.order_kpis(i, orders.orders_union(o, empty))
    prior = serving.order_servable(k).withColumn("order_date", F.date_add("order_date", 1))
    once = serving.order_kpi_upsert(prior, k)
    twice = serving.order_kpi_upsert(once, k)
    assert rows(once, KPI_COLS) == rows(twice, KPI_COLS)
    assert (date(2024, 3, 3)) in [r.order_date for r in once.collect()]
    assert rows(serving.order_kpi_upsert(prior, k.limit(0)), KPI_COLS) == rows(prior, KPI_COLS)
