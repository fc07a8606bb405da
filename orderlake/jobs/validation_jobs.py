"""Validation jobs: listing, per-file checks, verdicts, per-run reports and gating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.contracts import FEEDS
from orderlake.operators import joins
from orderlake.operators import validation as val
from orderlake.plans import runs as runplan
from orderlake.plans.scheduled import read_reports, write_reports
from orderlake.session import apply_job_conf, checkpoint_root, new_work_dir
from orderlake.sources import tables

SAMPLE_ROWS = 500
"""Rows per file that the sampling validation mode checks; used only by that mode."""


def feed_row_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {feed: tables.feed_rows(spark, data_dir, feed) for feed in FEEDS}


def listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.listed_files(tables.feed_files(spark, data_dir))


def verdicts(spark: SparkSession, data_dir: str, max_line: int | None = None) -> DataFrame:
    flags = val.file_row_flags(feed_row_tables(spark, data_dir), max_line)
    return val.verdicts(listing(spark, data_dir), flags)


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.runs_of(tables.feed_files(spark, data_dir))


def run_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return runplan.run_states(runs(spark, data_dir), verdicts(spark, data_dir))


def consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    v = verdicts(spark, data_dir)
    return runplan.consumption(v, runplan.run_states(runs(spark, data_dir), v))


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.file_manifest(tables.feed_files(spark, data_dir))


def header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    flags = val.file_row_flags(feed_row_tables(spark, data_dir))
    return val.header_layouts(listing(spark, data_dir), flags)


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.required_columns(listing(spark, data_dir))


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    flags = val.file_row_flags(feed_row_tables(spark, data_dir))
    return val.not_null_check(listing(spark, data_dir), flags)


def file_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.file_verdict(verdicts(spark, data_dir))


def head_per_file(spark: SparkSession, data_dir: str, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Parity check: null rules on each file's first ``sample_rows`` data lines only."""
    return val.file_verdict(verdicts(spark, data_dir, max_line=sample_rows))


def feed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.feed_summary(runs(spark, data_dir), verdicts(spark, data_dir))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.validation_report(feed_summary(spark, data_dir))


def feed_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    return runplan.feed_presence(runs(spark, data_dir), verdicts(spark, data_dir))


def _set_aside(spark: SparkSession, data_dir: str, v: DataFrame, out: str) -> None:
    """Write the rows of failing files to ``quarantine/<feed>``."""
    for feed, rows in feed_row_tables(spark, data_dir).items():
        failing = v.where(~F.col("passed") & (F.col("feed") == feed)).select("file_name")
        joins.join_listing(rows, failing).write.mode("overwrite").parquet(f"{out}/quarantine/{feed}")


def quarantine_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Failing files with their row counts and reason.

    Their rows are written to ``quarantine/<feed>`` in the output folder, those of passing files
    to ``clean/<feed>``.
    """
    apply_job_conf(spark)
    out = out_dir or new_work_dir(spark, "quarantine")
    v = verdicts(spark, data_dir).checkpoint()
    _set_aside(spark, data_dir, v, out)
    for feed, rows in feed_row_tables(spark, data_dir).items():
        passing = v.where(F.col("passed") & (F.col("feed") == feed)).select("file_name")
        joins.join_listing(rows, passing).write.mode("overwrite").parquet(f"{out}/clean/{feed}")
    return val.quarantine_split(v)


def late_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.late_landed_files(listing(spark, data_dir))


def _reports(spark: SparkSession, data_dir: str, v: DataFrame) -> DataFrame:
    r = runs(spark, data_dir)
    return val.nest_report(runplan.run_summary(r, v, runplan.run_states(r, v)))


def validation_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run reports as the scheduled validation produces them, with ``batch_id`` kept."""
    return _reports(spark, data_dir, verdicts(spark, data_dir))


def validation_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One report per run, including files waiting from failed runs.

    Reports are stored by run in the output folder's ``reports``, where a rerun replaces its own,
    and the rows of failing files in ``quarantine/<feed>``.
    """
    apply_job_conf(spark)
    out = out_dir or new_work_dir(spark, "validation")
    v = verdicts(spark, data_dir).checkpoint()
    _set_aside(spark, data_dir, v, out)
    write_reports(_reports(spark, data_dir, v), f"{out}/reports")
    return read_reports(spark, f"{out}/reports")


def gated_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item rows of passing files consumed by passed runs, tagged with the consuming run."""
    files = consumption(spark, data_dir).where(F.col("consumed_by").isNotNull()).select("file_name", "consumed_by")
    items = tables.order_items(spark, data_dir)
    checkpoint_root(spark)
    return joins.join_listing(items, files.checkpoint()).select(
        "id", "order_id", "product_id", "sale_price", "file_name", "line_no", "consumed_by"
    )


def unconsumed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    c = consumption(spark, data_dir).where(F.col("consumed_by").isNull())
    reason = F.when(F.col("passed"), F.lit("waiting")).otherwise(F.lit("quarantined"))
    return c.select("file_name", "feed", "batch_id", reason.alias("reason"))


def archive_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumed files with their consuming run and row count."""
    return consumption(spark, data_dir).where(F.col("consumed_by").isNotNull()).select(
        "file_name", "feed", "batch_id", "consumed_by", "rows"
    )
