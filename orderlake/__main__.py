"""Runs the scheduled job once over folders of landed CSV files.

    python -m orderlake LANDING OUTPUT [--start TABLES] [--master MASTER] [--keep]

Submit this file with ``spark-submit`` to run it on a cluster. Schedule it daily; each call takes
the files that have landed since.
"""

from __future__ import annotations

import argparse

from orderlake.jobs.landing_jobs import landed_run
from orderlake.plans.transform import Start
from orderlake.session import build_session


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="orderlake", description="Validate landed files and update the KPI stores.")
    parser.add_argument("landing", help="folder in which the files land")
    parser.add_argument("output", help="folder of the job's stores, reports, archive and quarantine")
    parser.add_argument("--start", help="folder with the KPIs served and the orders pending before the first run")
    parser.add_argument("--master", default="local[*]", help="Spark master; spark-submit's own takes precedence")
    parser.add_argument("--shuffle-partitions", type=int, default=8)
    parser.add_argument("--keep", action="store_true", help="leave judged files in the landing folder")
    given = parser.parse_args(arguments)
    spark = build_session(given.master, given.shuffle_partitions)
    start = Start.of(spark, given.start) if given.start else Start.empty(spark)
    landed_run(spark, given.landing, given.output, start, clear=not given.keep)


if __name__ == "__main__":
    main()
