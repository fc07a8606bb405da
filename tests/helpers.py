"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import decimal
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

SQL_DIR = Path(__file__).resolve().parents[1] / "orderlake" / "jobs" / "sql"
TABLES = ["shop_orders", "order_items", "products", "feed_files", "pending_orders",
          "prior_order_kpis", "prior_category_kpis"]


def canon(v, is_date=False):
    if v is None or v is pd.NaT:
        return None
    if hasattr(v, "asDict"):
        return tuple(sorted((k, canon(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(canon(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, (decimal.Decimal, float, np.floating)):
        return round(float(v), 6)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime) and is_date:
        return v.date()
    return v


def bag(pdf: pd.DataFrame, date_cols=()) -> Counter:
    cols = list(pdf.columns)
    return Counter(
        tuple(canon(v, c in date_cols) for c, v in zip(cols, row))
        for row in pdf.astype(object).itertuples(index=False)
    )


def spark_bag(df) -> tuple[list[str], Counter]:
    dates = {f.name for f in df.schema.fields if f.dataType.typeName() == "date"}
    pdf = df.toPandas()
    return list(pdf.columns), bag(pdf, dates)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def duck_bag(con, sql: str, cols: list[str], date_cols) -> Counter:
    pdf = con.sql(sql).df()
    assert list(pdf.columns) == cols, (list(pdf.columns), cols)
    return bag(pdf, date_cols)
