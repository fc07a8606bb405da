"""Which scheduled runs pass validation, and which run consumes each passing file.

A run sees its own listed files plus the passing files of earlier failed runs that no
run has consumed yet; failing files are quarantined in their own run. For each feed the
run needs at least one passing file it sees; products may instead fall back to the
staged product table when the run sees no products file at all and an earlier passed
run has staged one. A passed run consumes every passing file it sees, so a passing
file is consumed by the first passed run at or after its own run.

Whether a run passes depends on the runs before it (through waiting files), so the
verdicts form a chain. The chain restarts at every *full* run, one whose own files
include a passing file of all three feeds: such a run passes whatever came before. The
runs are therefore cut into segments that each start at a full run, and each segment
is walked independently with a JVM-side ``aggregate`` over its few runs. All other
per-run figures come from window functions over the per-run table.

The per-run table has one row per scheduled run (one per day), so its size is set by
the schedule, not by data volume; its windows run in a single partition on purpose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.contracts import FEEDS
from orderlake.operators.validation import empty_strings, runs_by_feed

_SHORT = {"products": "p", "orders": "o", "order_items": "i"}

_WALK = """
aggregate(
  runs,
  named_struct('staged', false, 'wo', false, 'wi', false, 'wp', false, 'passed', CAST(array() AS array<bigint>)),
  (acc, x) -> CASE
    WHEN (acc.wo OR x.pass_o > 0) AND (acc.wi OR x.pass_i > 0)
         AND ((acc.wp OR x.pass_p > 0) OR (x.files_p = 0 AND acc.staged))
      THEN named_struct('staged', true, 'wo', false, 'wi', false, 'wp', false,
                        'passed', concat(acc.passed, array(x.batch_id)))
    ELSE named_struct('staged', acc.staged, 'wo', acc.wo OR x.pass_o > 0, 'wi', acc.wi OR x.pass_i > 0,
                      'wp', acc.wp OR x.pass_p > 0, 'passed', acc.passed)
  END,
  acc -> acc.passed)
"""


def own_counts(runs: DataFrame, v: DataFrame) -> DataFrame:
    """Per run: own passing files per feed (``pass_p``, ``pass_o``, ``pass_i``) and own files
    of any status (``files_p``, ``files_o``, ``files_i``)."""
    aggs = []
    for feed in FEEDS:
        s = _SHORT[feed]
        aggs.append(F.count_if(F.col("passed") & (F.col("feed") == feed)).alias(f"pass_{s}"))
        aggs.append(F.count_if(F.col("feed") == feed).alias(f"files_{s}"))
    own = v.groupBy("batch_id").agg(*aggs)
    cols = [f"{k}_{_SHORT[f]}" for f in FEEDS for k in ("pass", "files")]
    return runs.join(own, "batch_id", "left").fillna(0, subset=cols)


def passed_runs(counts: DataFrame) -> DataFrame:
    """The runs that pass, as one column ``batch_id``."""
    full = (F.col("pass_o") > 0) & (F.col("pass_i") > 0) & (F.col("pass_p") > 0)
    ordered = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    segments = counts.withColumn("segment", F.sum(full.cast("int")).over(ordered))
    walked = segments.groupBy("segment").agg(
        F.array_sort(F.collect_list(F.struct("batch_id", "pass_o", "pass_i", "pass_p", "files_p"))).alias("runs")
    )
    return walked.select(F.explode(F.expr(_WALK)).alias("batch_id"))


def run_states(runs: DataFrame, v: DataFrame) -> DataFrame:
    """One row per run with its verdict and the figures later steps need.

    Columns: batch_id, passed, prev_pass (last passed run before it), next_pass (first
    passed run at or after it, which consumes its passing files), staged (a product
    table exists before the run), the own counts of :func:`own_counts`, and
    ``wait_p``/``wait_o``/``wait_i``: passing files of earlier runs still waiting.
    """
    counts = own_counts(runs, v)
    passed = passed_runs(counts).withColumn("passed", F.lit(True))
    t = counts.join(passed, "batch_id", "left").withColumn("passed", F.coalesce("passed", F.lit(False)))
    before = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.orderBy("batch_id").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    t = t.withColumn("prev_pass", F.max(F.when(F.col("passed"), F.col("batch_id"))).over(before))
    t = t.withColumn("next_pass", F.min(F.when(F.col("passed"), F.col("batch_id"))).over(after))
    t = t.withColumn("staged", F.col("prev_pass").isNotNull())
    for feed in FEEDS:
        s = _SHORT[feed]
        t = t.withColumn(f"_cum_{s}", F.sum(f"pass_{s}").over(upto))
    for feed in FEEDS:
        s = _SHORT[feed]
        at_prev = F.last(F.when(F.col("passed"), F.col(f"_cum_{s}")), ignorenulls=True).over(before)
        t = t.withColumn(
            f"wait_{s}", F.col(f"_cum_{s}") - F.col(f"pass_{s}") - F.coalesce(at_prev, F.lit(0))
        )
    return t.drop(*[f"_cum_{_SHORT[f]}" for f in FEEDS])


def consumption(v: DataFrame, states: DataFrame) -> DataFrame:
    """Every listed file with ``consumed_by``: the passed run that consumes it, or null
    (failing files, and passing files no later run picked up)."""
    nxt = states.select("batch_id", "next_pass")
    return v.join(nxt, "batch_id", "left").withColumn(
        "consumed_by", F.when(F.col("passed"), F.col("next_pass"))
    ).drop("next_pass")


def consumed_files(v: DataFrame, states: DataFrame) -> DataFrame:
    return consumption(v, states).where(F.col("consumed_by").isNotNull())


def run_summary(runs: DataFrame, v: DataFrame, states: DataFrame) -> DataFrame:
    """Per run and feed, what the run saw: own files plus waiting passing files.

    Failing names are the run's own failing files (a failing file is quarantined and
    never seen again). Products succeed without a file seen when a table is staged.
    """
    failed = v.where(~F.col("passed")).groupBy("batch_id", F.col("feed").alias("file_type")).agg(
        F.array_sort(F.collect_list("file_name")).alias("files_failed_to_validate")
    )
    st = states.select("batch_id", "staged", *[f"{k}_{_SHORT[f]}" for f in FEEDS for k in ("pass", "files", "wait")])
    per = runs_by_feed(runs).join(st, "batch_id").join(failed, ["batch_id", "file_type"], "left")

    def pick(kind: str) -> F.Column:
        expr = None
        for feed in FEEDS:
            c = F.col(f"{kind}_{_SHORT[feed]}")
            expr = F.when(F.col("file_type") == feed, c) if expr is None else expr.when(F.col("file_type") == feed, c)
        return expr

    total = (pick("files") + pick("wait")).cast("bigint")
    validated = (pick("pass") + pick("wait")).cast("bigint")
    success = (validated > 0) | ((F.col("file_type") == "products") & (total == 0) & F.col("staged"))
    return per.select(
        "batch_id", "file_type",
        total.alias("total_files"),
        validated.alias("number_validated"),
        F.coalesce("files_failed_to_validate", empty_strings()).alias("files_failed_to_validate"),
        success.alias("validation_success"),
    )


def feed_presence(runs: DataFrame, v: DataFrame) -> DataFrame:
    """Per run and feed: own listed files, whether the feed is present, and from where.

    Products with no own file count as present when a products file of an earlier run
    passes (a staged table exists).
    """
    per = v.groupBy("batch_id", F.col("feed").alias("feed")).agg(F.count(F.lit(1)).alias("files"))
    first_products = v.where(F.col("passed") & (F.col("feed") == "products")).select(
        F.min("batch_id").alias("first_pass")
    )
    rows = runs_by_feed(runs).withColumnRenamed("file_type", "feed").join(per, ["batch_id", "feed"], "left")
    files = F.coalesce("files", F.lit(0).cast("bigint"))
    table = (F.col("feed") == "products") & (files == 0) & F.coalesce(
        F.col("batch_id") > first_products.scalar(), F.lit(False)
    )
    return rows.select(
        "batch_id", "feed", files.alias("files"),
        ((files > 0) | table).alias("present"),
        F.when(files > 0, F.lit("files")).when(table, F.lit("table")).alias("source"),
    )
