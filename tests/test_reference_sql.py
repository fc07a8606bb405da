"""Each query that has DuckDB reference SQL returns exactly the rows of that SQL."""

import pytest

from orderlake.jobs import analysis_jobs, kpi_jobs, profile_jobs, run_jobs, validation_jobs
from tests.helpers import SQL_DIR, duck, duck_bag, spark_bag

MODULES = [kpi_jobs, validation_jobs, run_jobs, profile_jobs, analysis_jobs]
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, small_dir, odd_dir, which, name):
    data_dir = small_dir if which == "small" else odd_dir
    df = job(name)(spark, data_dir)
    cols, got = spark_bag(df)
    dates = {f.name for f in df.schema.fields if f.dataType.typeName() == "date"}
    expected = duck_bag(duck(data_dir), (SQL_DIR / f"{name}.sql").read_text(), cols, dates)
    assert got == expected
