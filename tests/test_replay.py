"""Per-batch replay computed set-wise equals a plain sequential replay, run by run.

The sequential version below is the literal rule: for each passed run in order,
candidates = distinct(run's orders + state); KPIs from the run's items joined to the
candidates; store rows replaced by key; next state = candidates without an item in
the run; the product dimension takes the run's rows by id.
"""

from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from orderlake.contracts import ORDER_COLUMNS
from orderlake.jobs import run_jobs
from tests.helpers import bag, spark_bag

CENT = Decimal("0.01")


def q(x):
    return None if x is None else x.quantize(CENT, rounding=ROUND_HALF_UP)


def rate(count, n):
    return None if n == 0 else q(Decimal(count * 100) / Decimal(n))


def nn(v):
    return None if v is None or v is pd.NaT or (not isinstance(v, str) and pd.isna(v)) else v


def day(ts):
    ts = nn(ts)
    return None if ts is None else ts.date()


def order_kpis(items, cands):
    by_id = {}
    for c in cands:
        if c["order_id"] is not None:
            by_id.setdefault(c["order_id"], []).append(c)
    groups = {}
    for it in items:
        matches = by_id.get(it["order_id"], []) if it["order_id"] is not None else []
        for o in matches or [None]:
            d = day(o["created_at"]) if o else None
            g = groups.setdefault(d, {"orders": set(), "sold": None, "back": 0, "users": set(), "rev": None})
            if it["order_id"] is not None:
                g["orders"].add(it["order_id"])
            if o and o["num_of_item"] is not None:
                g["sold"] = (g["sold"] or 0) + int(o["num_of_item"])
            if o and o["status"] == "returned":
                g["back"] += 1
            if o and o["user_id"] is not None:
                g["users"].add(o["user_id"])
            if it["sale_price"] is not None:
                g["rev"] = (g["rev"] or Decimal(0)) + it["sale_price"]
    return {d: (len(g["orders"]), g["sold"], rate(g["back"], len(g["orders"])), len(g["users"]), q(g["rev"]))
            for d, g in groups.items()}


def category_kpis(items, dim):
    groups = {}
    for it in items:
        cat = dim.get(it["product_id"]) if it["product_id"] is not None else None
        g = groups.setdefault((cat, day(it["created_at"])), {"orders": set(), "back": 0, "rev": None})
        if it["order_id"] is not None:
            g["orders"].add(it["order_id"])
        if it["status"] == "returned":
            g["back"] += 1
        if it["sale_price"] is not None:
            g["rev"] = (g["rev"] or Decimal(0)) + it["sale_price"]
    out = {}
    for k, g in groups.items():
        n, daily = len(g["orders"]), q(g["rev"])
        aov = None if n == 0 or daily is None else q(daily / Decimal(n))
        out[k] = (daily, aov, rate(g["back"], n))
    return out


def records(df):
    return [{k: nn(v) for k, v in r.items()} for r in df.astype(object).to_dict("records")]


def sequential_replay(spark, data_dir):
    files = run_jobs.consumed_input(spark, data_dir).files.toPandas()[["file_name", "consumed_by"]]

    def read(t):
        return pd.read_parquet(f"{data_dir}/{t}.parquet")

    so = read("shop_orders").merge(files, on="file_name")
    oi = read("order_items").merge(files, on="file_name")
    pr = read("products").merge(files, on="file_name").sort_values(["batch_id", "file_name", "line_no"])
    state = {tuple(r[c] for c in ORDER_COLUMNS) for r in records(read("pending_orders")[ORDER_COLUMNS])}
    store = {r["order_date"]: tuple(r[c] for c in ["total_orders", "total_items_sold", "return_rate",
                                                   "unique_customers", "total_revenue"])
             for r in records(read("prior_order_kpis"))}
    cstore = {(r["category"], r["order_date"]): (r["daily_revenue"], r["avg_order_value"], r["avg_return_rate"])
              for r in records(read("prior_category_kpis"))}
    dim = {}
    for run in sorted(files.consumed_by.unique()):
        o_r = {tuple(r[c] for c in ORDER_COLUMNS) for r in records(so[so.consumed_by == run][ORDER_COLUMNS])}
        i_r = records(oi[oi.consumed_by == run])
        cands = [dict(zip(ORDER_COLUMNS, t)) for t in o_r | state]
        for d, m in order_kpis(i_r, cands).items():
            if d is not None and all(x is not None for x in m):
                store[d] = m
        item_orders = {it["order_id"] for it in i_r if it["order_id"] is not None}
        state = {tuple(c[k] for k in ORDER_COLUMNS) for c in cands if c["order_id"] not in item_orders}
        for p in records(pr[pr.consumed_by == run]):
            if p["id"] is not None:
                dim[p["id"]] = p["category"]
        for k, m in category_kpis(i_r, dim).items():
            if None not in k and all(x is not None for x in m):
                cstore[k] = m
    return state, store, cstore


@pytest.mark.parametrize("which", ["small", "odd"])
def test_replay_matches_sequential(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    state, store, cstore = sequential_replay(spark, data_dir)

    cols, got_state = spark_bag(run_jobs.pending_carry_forward(spark, data_dir))
    assert cols == ORDER_COLUMNS
    assert got_state == bag(pd.DataFrame(sorted(state, key=str), columns=ORDER_COLUMNS))

    cols, got_store = spark_bag(run_jobs.incremental_kpis(spark, data_dir))
    exp = pd.DataFrame([(d, *m) for d, m in store.items()], columns=cols)
    assert got_store == bag(exp, {"order_date"})

    cols, got_cat = spark_bag(run_jobs.incremental_category_kpis(spark, data_dir))
    exp = pd.DataFrame([(*k, *m) for k, m in cstore.items()], columns=cols)
    assert got_cat == bag(exp, {"order_date"})
