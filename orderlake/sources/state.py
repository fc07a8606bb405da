"""State and staged tables: reads that tolerate a missing table, write-once staging,
and versioned tables whose readers never see a half-written version."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from orderlake.contracts import ORDER_SCHEMA


def read_or_empty(spark: SparkSession, path: str, schema=ORDER_SCHEMA) -> DataFrame:
    """Rows at ``path``, or zero rows with ``schema`` when nothing exists there yet.

    Only a missing location yields the empty table; any other failure is raised.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def stage_once(rows: DataFrame, path: str) -> None:
    """Write ``rows`` to ``path`` only if no table exists there (save mode ``ignore``)."""
    rows.write.mode("ignore").parquet(path)


class VersionedTable:
    """A Parquet table kept as numbered versions ``<root>/v=<n>``.

    A version is written once to its own folder and never rewritten in place, so a job
    may compute the next version from the current one. Readers pick a version
    explicitly; ``latest`` lists the committed version folders. If a write was interrupted,
    what it left is ignored, and the version is written again to ``v=<n>.1``, ``v=<n>.2`` ...
    The newest complete folder of a version counts.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _folders(self) -> dict[str, bool]:
        """All version folders, and whether each is complete."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            return {}
        out = {}
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("v="):
                out[name] = fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
        return out

    def versions(self) -> list[int]:
        return sorted({int(name[2:].split(".")[0]) for name, done in self._folders().items() if done})

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def write(self, df: DataFrame, version: int, again: bool = False) -> None:
        """Write a version. ``again`` permits one that is complete already, which a job needs that
        stopped before it committed what it wrote."""
        tried = [name for name in self._folders() if name[2:].split(".")[0] == str(version)]
        if version in self.versions() and not again:
            raise ValueError(f"version {version} of {self.root} exists already")
        folder = f"v={version}.{len(tried)}" if tried else f"v={version}"
        df.write.mode("errorifexists").parquet(f"{self.root}/{folder}")

    def read(self, version: int) -> DataFrame:
        done = [name for name, whole in self._folders().items() if whole and name[2:].split(".")[0] == str(version)]
        if not done:
            raise ValueError(f"{self.root} has no version {version}")
        newest = max(done, key=lambda name: int(name.partition(".")[2] or 0))
        return self.spark.read.parquet(f"{self.root}/{newest}")

    def put(self, df: DataFrame, version: int) -> DataFrame:
        """Write an uncommitted version and return it as read back."""
        self.write(df, version, again=True)
        return self.read(version)
