"""What the jobs write beside the rows they return, read back from their output folders."""

import pytest
from pyspark.sql import functions as F

from orderlake.contracts import FEEDS
from orderlake.jobs import kpi_jobs, validation_jobs
from orderlake.sources import tables
from orderlake.sources.state import VersionedTable


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_upsert_writes_versions_that_lookups_read(spark, small_dir, tmp_path):
    folder = str(tmp_path / "store")
    once = rows(kpi_jobs.order_kpi_upsert(spark, small_dir, folder))
    assert rows(kpi_jobs.order_kpi_upsert(spark, small_dir, folder)) == once
    assert VersionedTable(spark, folder).versions() == [0, 1]
    march = kpi_jobs.order_kpi_lookup(spark, small_dir, store_dir=folder)
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual" in march._jdf.queryExecution().toString()
    assert rows(march) == [r for r in once if "2025-03-01" <= str(r[0]) <= "2025-03-31"]


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_quarantined_and_clean_rows_are_all_listed_rows(spark, request, data, tmp_path):
    folder = request.getfixturevalue(data)
    failing = validation_jobs.quarantine_split(spark, folder, str(tmp_path))
    listed = validation_jobs.listing(spark, folder).select("feed", "file_name")
    for feed in FEEDS:
        bad, good = (spark.read.parquet(str(tmp_path / kind / feed)) for kind in ("quarantine", "clean"))
        of_feed = listed.where(F.col("feed") == feed)
        assert bad.count() == (failing.where(F.col("feed") == feed).agg(F.sum("rows")).first()[0] or 0)
        assert bad.count() + good.count() == tables.feed_rows(spark, folder, feed).join(of_feed, "file_name").count()


def test_reports_are_stored_by_run(spark, small_dir, tmp_path):
    reports = rows(validation_jobs.validation_run(spark, small_dir, str(tmp_path)))
    assert rows(validation_jobs.validation_run(spark, small_dir, str(tmp_path))) == reports
    assert len(list((tmp_path / "reports").glob("run_id=*"))) == len(reports)
