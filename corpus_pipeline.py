"""A corpus made ready for training, in five stages.

Low-quality documents go first, then exact copies, near copies, and documents that hold
benchmark items; what is left is cut into vocabulary pieces. Every stage reads what the one
before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm import decontaminate, exact_dedup, near_dedup, pieces, quality
from orderlake.llm.corpus_jobs import documents, vocabulary
from orderlake.session import new_work_dir
from orderlake.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return _without(docs, quality.quality_scores(docs, read_table(spark, sf_dir, "labels")).where("predicted = 0"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _without(docs, exact_dedup.exact_duplicates(docs).where("not kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _without(docs, near_dedup.near_duplicates(docs, 80).where("not kept"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.decontaminated(docs, read_table(spark, sf_dir, "benchmark"))


def in_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The vocabulary pieces of each document: doc_id and ids."""
    return pieces.encode(docs, vocabulary("piece_bpe_32k.model")).select("doc_id", "ids")


STAGES = [
    ("quality", good_quality),
    ("exact_duplicates", without_copies),
    ("near_duplicates", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("pieces", in_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents of a folder."""
    docs, folder = documents(spark, sf_dir), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
