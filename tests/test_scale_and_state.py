"""Joins that don't gather a hot or null key, estimates within their bound, and versions that
survive an interrupted write. The rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from orderlake.jobs import kpi_jobs
from orderlake.operators import dimension, joins, kpis, profiles
from orderlake.sources import tables
from orderlake.sources.state import VersionedTable
from orderlake.streaming import feeds


def test_unfinished_version_is_written_again(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "store"))
    (tmp_path / "store" / "v=0" / "_temporary").mkdir(parents=True)
    assert table.latest() is None
    table.write(spark.range(3).toDF("n"), 0)
    assert table.versions() == [0] and table.read(0).count() == 3
    with pytest.raises(ValueError):
        table.write(spark.range(1).toDF("n"), 0)


def test_items_of_one_product_are_spread(spark, monkeypatch):
    monkeypatch.setattr(joins, "FEW_PRODUCTS", 1)
    items = spark.range(1000).select(
        F.col("id").cast("string").alias("id"), F.col("id").cast("string").alias("order_id"), F.lit("p").alias("product_id"),
        F.lit("s").alias("status"), F.lit(None).cast("timestamp").alias("created_at"), F.lit(1).alias("sale_price"))
    dimension = spark.createDataFrame([("p", "Swim"), ("q", "Denim")], "id string, category string")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = joins.items_products_join(items, dimension)
        sizes = joined.groupBy(F.spark_partition_id()).count().collect()
        assert len(sizes) > 3 and sum(r["count"] for r in sizes) == 1000
        assert joined.where("category = 'Swim'").count() == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_few_products_are_broadcast_once_each(spark):
    items = spark.createDataFrame([("1", "a", "p"), ("2", "a", None), ("3", "b", "x")], "id string, order_id string, product_id string")
    joined = joins.with_product(items, spark.createDataFrame([("p", "Swim")], "product_id string, category string"))
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Generate" not in plan
    assert {(r.id, r.category) for r in joined.collect()} == {("1", "Swim"), ("2", None), ("3", None)}


def test_large_inputs_are_grouped_in_more_tasks(spark, monkeypatch, small_dir):
    jobs = (kpi_jobs.order_kpis, kpi_jobs.category_kpis)
    before = [sorted(map(str, job(spark, small_dir).collect())) for job in jobs]
    monkeypatch.setattr(kpis, "ROWS_PER_TASK", 100)
    n = -(-tables.order_items(spark, small_dir).count() // 100)
    assert n > int(spark.conf.get("spark.sql.shuffle.partitions"))
    for job, rows in zip(jobs, before):
        k = job(spark, small_dir)
        assert f", {n})" in k._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(str, k.collect())) == rows


def test_listing_join_is_the_same_with_and_without_broadcast(spark, monkeypatch):
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (3, "c")], "n int, file_name string")
    files = spark.createDataFrame([("a", 7), ("b", 8)], "file_name string, run int")
    few = joins.join_listing(rows, files)
    assert "Broadcast" in few._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(joins, "LISTED_FILES", 1)
    assert sorted(few.collect()) == sorted(joins.join_listing(rows, files).collect())


def test_null_order_ids_stay_orphans(spark):
    items = spark.createDataFrame([("i", None), ("j", "o"), ("k", "x")], "id string, order_id string") \
        .withColumns({"sale_price": F.lit(1), "batch_id": F.lit(1), "file_name": F.lit("f"), "line_no": F.lit(1)})
    orders = spark.createDataFrame([("o",), (None,)], "order_id string")
    assert sorted(r.id for r in profiles.orphan_items(items, orders).collect()) == ["i", "k"]


@pytest.mark.parametrize("data", ["mid_dir", "odd_dir"])
def test_estimated_category_orders_are_within_a_tenth(spark, request, data):
    folder = request.getfixturevalue(data)
    items = tables.order_items(spark, folder)
    exact = joins.items_products_join(items, dimension.dimension_upsert(tables.products(spark, folder)))
    exact = exact.groupBy("category", F.to_date("created_at").alias("order_date")).agg(F.countDistinct("order_id").alias("n"))
    both = kpi_jobs.approx_category_orders(spark, folder).alias("e").join(
        exact.alias("x"), F.col("e.category").eqNullSafe(F.col("x.category"))
        & F.col("e.order_date").eqNullSafe(F.col("x.order_date")))
    assert both.count() == exact.count()
    assert both.where(F.abs(F.col("approx_orders") - F.col("n")) > 0.1 * F.col("n")).count() == 0


def test_stream_reads_a_folder_given_as_uri(spark, tmp_path):
    spark.range(5).repartition(2).write.parquet(str(tmp_path / "numbers.parquet"))
    seen = []
    feeds.run_available(feeds.read_stream(spark, f"file://{tmp_path}", "numbers"), str(tmp_path / "progress"),
                        lambda batch, _: seen.append(batch.count()))
    assert sum(seen) == 5
