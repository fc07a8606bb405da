"""The scheduled job, the one-shot transform, and the report store.

These jobs write their outputs under a fresh folder below the session's shared
checkpoint root (``spark.checkpoint.dir``) unless an output folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.jobs import validation_jobs
from orderlake.plans import scheduled
from orderlake.plans.transform import Start, transform
from orderlake.session import apply_job_conf, checkpoint_root, new_work_dir


def scheduled_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  runs_per_commit: int | None = None) -> DataFrame:
    """Run every daily batch in order and return the run ledger (one row per run)."""
    out = out_dir or new_work_dir(spark, "scheduled")
    return scheduled.run_scheduled(spark, data_dir, out, runs_per_commit=runs_per_commit)


def archive_consumed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every daily batch and return the ledger of consumed files: consuming run and row count.

    The rows lie in the job's archive by feed and consuming run. A file's ledger entry is
    written after the KPI stores hold its rows, so each file counts exactly once.
    """
    out = scheduled.Layout((out_dir or new_work_dir(spark, "archive")).rstrip("/"))
    scheduled.run_scheduled(spark, data_dir, out.root)
    return scheduled.read_file_ledger(spark, out)


def report_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                rewrite_first: int = 10) -> DataFrame:
    """Store every run's report, store again the first ``rewrite_first`` runs and every
    failed run (as a rerun of validation would), and read the store back."""
    path = f"{out_dir or new_work_dir(spark, 'reports')}/reports"
    apply_job_conf(spark)
    checkpoint_root(spark)
    reports = validation_jobs.validation_run_reports(spark, data_dir).checkpoint()
    scheduled.write_reports(reports, path)
    first = reports.select("batch_id").orderBy("batch_id").limit(rewrite_first)
    again = reports.join(first, "batch_id", "left_semi").unionByName(reports.where(~F.col("validated_status")))
    scheduled.write_reports(again.dropDuplicates(["batch_id"]), path)
    return scheduled.read_reports(spark, path)


def report_scan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each stored report's verdict and the number of files it lists as failed."""
    path = f"{out_dir or new_work_dir(spark, 'reports')}/reports"
    apply_job_conf(spark)
    scheduled.write_reports(validation_jobs.validation_run_reports(spark, data_dir), path)
    stored = scheduled.read_reports(spark, path)
    failed = F.aggregate("summary", F.lit(0).cast("bigint"),
                         lambda acc, s: acc + F.size(s["files_failed_to_validate"]).cast("bigint"))
    return stored.select("event_id", "validated_status", failed.alias("failed_files"))


def transform_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One transform over everything that passes validation, as a single run.

    Updates the product table, both KPI stores and the pending orders, keeps rejected KPI rows
    with a reason, archives the consumed rows and writes the ledger last. Called again with the
    same ``out_dir``, it continues from there and consumes new files only. Returns the order store.
    """
    apply_job_conf(spark)
    passing = validation_jobs.verdicts(spark, data_dir).where("passed")
    return transform(spark, (out_dir or new_work_dir(spark, "transform")).rstrip("/"), passing,
                     validation_jobs.feed_row_tables(spark, data_dir), Start.of(spark, data_dir))
