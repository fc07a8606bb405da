"""File validation over all landed files at once.

A landed file passes when its header names every required column of its feed, no
non-null column holds a null (or a missing-value token) on any of its rows, and no
line has more fields than the header. Verdicts depend only on the file itself.

Every check is one aggregation over all files rather than a loop over files: row
checks are ``groupBy(feed, file_name)`` with partial aggregation (so a file holding a
third of all rows is reduced on every executor before the shuffle), and header checks
are array expressions on the listing, which has one row per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.contracts import (
    COLUMN_TYPES, FEEDS, NON_NULL_COLUMNS, REQUIRED_COLUMNS,
)
from orderlake.functions.measures import base_name, is_missing


def empty_strings() -> F.Column:
    return F.array().cast("array<string>")


def _per_feed(mapping: dict[str, list[str]]) -> F.Column:
    """A literal string array chosen by the ``feed`` column."""
    expr = None
    for feed, names in mapping.items():
        arr = F.array(*[F.lit(n) for n in names])
        expr = F.when(F.col("feed") == feed, arr) if expr is None else expr.when(F.col("feed") == feed, arr)
    return expr.otherwise(empty_strings())


def required_array() -> F.Column:
    return _per_feed(REQUIRED_COLUMNS)


def listed_files(feed_files: DataFrame) -> DataFrame:
    """The run listing: ``.csv`` objects (case-sensitive suffix) under the three feed folders.

    Zero-byte files are listed (and later fail); markers, manifests, ``.CSV`` files and
    other folders are not. Keeps ``header`` and ``bad_lines`` for the checks.
    """
    return feed_files.where(F.col("feed").isin(*FEEDS) & F.col("file_name").endswith(".csv")).select(
        "file_name", "feed", "batch_id", "bytes", "modified_at",
        base_name(F.col("file_name")).alias("base_name"), "header", "bad_lines",
    )


def file_manifest(feed_files: DataFrame) -> DataFrame:
    return listed_files(feed_files).select("file_name", "feed", "batch_id", "bytes", "modified_at", "base_name")


def missing_columns() -> F.Column:
    """Required columns absent from the header, sorted; a null header misses them all."""
    return F.array_sort(F.array_except(required_array(), F.coalesce(F.col("header"), empty_strings())))


def required_columns(listing: DataFrame) -> DataFrame:
    return listing.select("file_name", "feed", missing_columns().alias("missing_cols"))


def file_row_flags(feed_rows: dict[str, DataFrame], max_line: int | None = None) -> DataFrame:
    """Per (feed, file_name): row count and the non-null columns holding a missing value.

    ``feed_rows`` maps each feed to its parsed rows (with ``file_name`` and ``line_no``).
    With ``max_line`` only the first ``max_line`` data lines of each file are checked.
    """
    parts = []
    for feed in FEEDS:
        rows = feed_rows[feed]
        if max_line is not None:
            rows = rows.where(F.col("line_no") <= max_line)
        types = COLUMN_TYPES[feed]
        flags = [
            F.when(F.bool_or(is_missing(F.col(c), text=types[c].typeName() == "string")), F.lit(c))
            for c in NON_NULL_COLUMNS[feed]
        ]
        parts.append(
            rows.groupBy("file_name").agg(
                F.count(F.lit(1)).alias("rows"),
                F.array_compact(F.array(*flags)).alias("null_cols"),
            ).withColumn("feed", F.lit(feed))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_violations(listing: DataFrame, flags: DataFrame) -> DataFrame:
    """Per listed file: non-null columns named in its header that hold a missing value."""
    joined = listing.join(flags.select("feed", "file_name", "rows", "null_cols"), ["feed", "file_name"], "left")
    in_header = F.filter(
        F.coalesce(F.col("null_cols"), empty_strings()),
        lambda c: F.coalesce(F.array_contains(F.col("header"), c), F.lit(False)),
    )
    return joined.withColumn("null_violations", F.array_sort(in_header)).withColumn(
        "rows", F.coalesce(F.col("rows"), F.lit(0).cast("bigint"))
    ).drop("null_cols")


def not_null_check(listing: DataFrame, flags: DataFrame) -> DataFrame:
    return null_violations(listing, flags).select("file_name", "feed", "null_violations")


def verdicts(listing: DataFrame, flags: DataFrame) -> DataFrame:
    """One row per listed file with its checks and ``status``.

    Columns: feed, file_name, batch_id, bytes, modified_at, base_name, header,
    bad_lines, rows, missing_cols, null_violations, status, passed.
    """
    v = null_violations(listing, flags).withColumn("missing_cols", missing_columns())
    failed = (F.size("missing_cols") > 0) | (F.size("null_violations") > 0) | (F.col("bad_lines") > 0)
    return v.withColumn("status", F.when(failed, F.lit("failed")).otherwise(F.lit("passed"))).withColumn(
        "passed", ~failed
    )


def file_verdict(v: DataFrame) -> DataFrame:
    return v.select("feed", F.col("file_name").alias("file"), "status", "missing_cols", "null_violations")


def runs_of(feed_files: DataFrame) -> DataFrame:
    """Every run: the distinct ``batch_id`` values of the landing listing."""
    return feed_files.select("batch_id").distinct()


def feed_rank() -> F.Column:
    expr = None
    for i, feed in enumerate(FEEDS):
        expr = F.when(F.col("file_type") == feed, F.lit(i)) if expr is None else expr.when(F.col("file_type") == feed, F.lit(i))
    return expr


def runs_by_feed(runs: DataFrame) -> DataFrame:
    """One row per (run, feed) for the three feeds, so that feeds without files appear."""
    return runs.select("batch_id", F.explode(F.array(*[F.lit(f) for f in FEEDS])).alias("file_type"))


def feed_summary(runs: DataFrame, v: DataFrame) -> DataFrame:
    """Per run and feed: files, passing files, sorted failing names and success.

    Each file counts in its own run only; a feed without files gets zeros and false.
    """
    per = v.groupBy("batch_id", F.col("feed").alias("file_type")).agg(
        F.count(F.lit(1)).alias("total_files"),
        F.count_if("passed").alias("number_validated"),
        F.array_sort(F.collect_list(F.when(~F.col("passed"), F.col("file_name")))).alias("files_failed_to_validate"),
    )
    out = runs_by_feed(runs).join(per, ["batch_id", "file_type"], "left")
    return out.select(
        "batch_id",
        "file_type",
        F.coalesce("total_files", F.lit(0).cast("bigint")).alias("total_files"),
        F.coalesce("number_validated", F.lit(0).cast("bigint")).alias("number_validated"),
        F.coalesce("files_failed_to_validate", empty_strings()).alias("files_failed_to_validate"),
        (F.coalesce("number_validated", F.lit(0)) > 0).alias("validation_success"),
    )


def nest_report(summary: DataFrame) -> DataFrame:
    """One report row per run: the three feed summaries in feed order and their AND.

    ``summary`` has batch_id, file_type, total_files, number_validated,
    files_failed_to_validate and validation_success.
    """
    entry = F.struct(
        feed_rank().alias("rank"), "file_type", "total_files", "number_validated",
        "files_failed_to_validate", "validation_success",
    )
    g = summary.groupBy("batch_id").agg(
        F.array_sort(F.collect_list(entry)).alias("_entries"),
        F.bool_and("validation_success").alias("validated_status"),
    )
    nested = F.transform(
        "_entries",
        lambda e: F.struct(
            e["file_type"].alias("file_type"), e["total_files"].alias("total_files"),
            e["number_validated"].alias("number_validated"),
            e["files_failed_to_validate"].alias("files_failed_to_validate"),
            e["validation_success"].alias("validation_success"),
        ),
    )
    return g.select(
        F.col("batch_id").cast("string").alias("event_id"),
        F.coalesce("validated_status", F.lit(False)).alias("validated_status"),
        nested.alias("summary"),
        "batch_id",
    )


def validation_report(summary: DataFrame) -> DataFrame:
    return nest_report(summary).drop("batch_id")


def header_layouts(listing: DataFrame, flags: DataFrame) -> DataFrame:
    """Distinct header layouts per feed with their files, rows, missing and extra names."""
    with_rows = listing.where(F.col("header").isNotNull()).join(
        flags.select("feed", "file_name", "rows"), ["feed", "file_name"], "left"
    )
    g = with_rows.groupBy("feed", "header").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )
    required = required_array()
    return g.select(
        "feed", "header", "files", "rows",
        F.array_sort(F.array_except(required, F.col("header"))).alias("missing"),
        F.filter("header", lambda h: ~F.array_contains(required, h)).alias("extra"),
    )


def quarantine_split(v: DataFrame) -> DataFrame:
    """Failing files with their row counts and the first reason that fails them."""
    reason = (
        F.when(F.size("missing_cols") > 0, F.lit("missing_columns"))
        .when(F.size("null_violations") > 0, F.lit("null_values"))
        .otherwise(F.lit("parse_error"))
    )
    return v.where(~F.col("passed")).select("file_name", "feed", "batch_id", "rows", reason.alias("reason"))


def run_start() -> F.Column:
    """Start of a run as a UTC wall-clock time: its ``batch_id`` read as epoch seconds."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, batch_id)")


def late_landed_files(listing: DataFrame) -> DataFrame:
    """Listed files whose landing time is after their run started, with whole seconds late."""
    start = run_start()
    return listing.where(F.col("modified_at") > start).select(
        "file_name", "feed", "batch_id", "modified_at",
        F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, batch_id), modified_at)")
        .cast("bigint").alias("seconds_late"),
    )
