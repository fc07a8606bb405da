"""Cutting lineage: intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlake.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the folder named by ``spark.checkpoint.dir``.

    Lost executors don't lose it, and Spark removes it when nothing refers to it any more.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions, by which jobs size their work units."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
