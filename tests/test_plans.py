"""Headline plans stay on the JVM and never pair rows without a key."""

import pytest

from orderlake.jobs import kpi_jobs, profile_jobs, run_jobs, validation_jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
JOBS = [kpi_jobs.order_kpis, kpi_jobs.category_kpis, validation_jobs.validation_run,
        validation_jobs.file_verdict, run_jobs.incremental_kpis, run_jobs.incremental_category_kpis,
        run_jobs.cumulative_kpis, profile_jobs.duplicate_row_report]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_python_or_cartesian_nodes(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in FORBIDDEN if node in plan]
