"""KPI streams whose listing arrives in several parts, with restarts, against the batch jobs."""

import pytest
from pyspark.sql import functions as F

from orderlake.jobs import run_jobs, stream_jobs
from orderlake.sources import tables
from orderlake.streaming import feeds


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def deliver(listing, folder, first, last):
    listing.where(F.col("batch_id").between(first, last)).coalesce(1).write.mode("append").parquet(f"{folder}/feed_files.parquet")


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_streams_recompute_affected_dates_only(spark, data, tmp_path, request):
    data = request.getfixturevalue(data)
    listing = tables.feed_files(spark, data)
    runs = sorted(r.batch_id for r in listing.select("batch_id").distinct().collect())
    a, b = runs[len(runs) // 3], runs[len(runs) // 2]
    arriving, orders_out, categories_out = (str(tmp_path / n) for n in ("arriving", "orders", "categories"))

    deliver(listing, arriving, 0, a)
    deliver(listing, arriving, a + 1, b)
    early = rows(stream_jobs.kpi_stream_affected_dates(spark, data, arriving, orders_out))
    feeds.cumulative_category_stream(spark, data, categories_out, arriving)
    figures = rows(spark.read.parquet(f"{orders_out}/figures"))

    # the stream starts again when the rest has landed
    deliver(listing, arriving, b + 1, runs[-1])
    late = rows(stream_jobs.kpi_stream_affected_dates(spark, data, arriving, orders_out))
    assert [r for r in late if r[0] < 2] == early
    assert [r for r in rows(spark.read.parquet(f"{orders_out}/figures")) if r[-1] < 2] == figures
    assert sorted(((run, day) for _, run, day in late), key=str) == rows(run_jobs.affected_dates(spark, data).select("batch_id", "order_date"))
    for batch, run, _ in late:
        assert batch == (0 if run <= a else 1 if run <= b else 2)
    store = feeds.cumulative_order_stream(spark, data, orders_out, arriving)
    assert rows(store) == rows(run_jobs.cumulative_kpis(spark, data))
    assert rows(feeds.cumulative_category_stream(spark, data, categories_out, arriving)) == \
        rows(run_jobs.cumulative_category_kpis(spark, data))
