"""Streaming jobs; each writes under a fresh folder below the shared checkpoint root
unless ``out_dir`` is given, and returns the final result read back from its sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.session import apply_job_conf, new_work_dir
from orderlake.streaming import feeds, waiting


def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    apply_job_conf(spark)
    return (out_dir or new_work_dir(spark, name)).rstrip("/")


def landing_arrivals_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return feeds.landing_arrivals(spark, data_dir, _out(spark, "arrivals", out_dir))


def streaming_daily_revenue(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return feeds.daily_revenue(spark, data_dir, _out(spark, "daily-revenue", out_dir))


def validation_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return feeds.file_verdicts(spark, data_dir, _out(spark, "validation-stream", out_dir))


def kpi_stream_available_now(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return feeds.cumulative_order_stream(spark, data_dir, _out(spark, "kpi-stream", out_dir))


def category_kpis_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return feeds.cumulative_category_stream(spark, data_dir, _out(spark, "category-stream", out_dir))


def kpi_stream_affected_dates(spark: SparkSession, data_dir: str, listing_dir: str | None = None,
                              out_dir: str | None = None) -> DataFrame:
    """The dates that the order KPI stream recomputed: one row per passed run and date, with the micro-batch that did it."""
    out = _out(spark, "kpi-stream", out_dir)
    feeds.cumulative_order_stream(spark, data_dir, out, listing_dir)
    return feeds.recomputed_dates(spark, out)


def pending_order_stays(spark: SparkSession, data_dir: str, listing_dir: str | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """When each order row waited for its items: the run after which it began, and the run that ended it."""
    return waiting.waiting_stream(spark, data_dir, _out(spark, "waiting-stream", out_dir), listing_dir)
