"""The corpus operators applied to the tables of a folder.

Each job takes the session and the folder that holds ``documents`` and, where needed,
``labels`` and ``benchmark`` as Parquet, reads them whole, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (decontaminate, exact_dedup, line_dedup, near_dedup, passages, pieces, quality, secret_scan,
                           sharding, token_files, token_links, toxicity)
from orderlake.session import new_work_dir
from orderlake.sources.tables import read_table

END_ID = 2


def vocabulary(name: str) -> str:
    """A file in the folder of vocabulary files, which the variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def line_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that repeat an earlier one."""
    return line_dedup.without_repeated_lines(documents(spark, data_dir))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled segmentation of all documents: ids, their number, and whether they decode to the text."""
    model = vocabulary("piece_bpe_32k.model")
    both = pieces.decode(pieces.encode(documents(spark, data_dir), model), model)
    return both.select("doc_id", "ids", F.size("ids").alias("n_ids"),
                       (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("lossless"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and which one stays."""
    return near_dedup.near_duplicates(documents(spark, data_dir), 85)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents hold, and where."""
    return decontaminate.leaked_items(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def sharded(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, equal texts together."""
    return sharding.shard_documents(documents(spark, data_dir), 16)


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that documents share with earlier ones."""
    return passages.shared_passages(documents(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document, and which one stays."""
    return exact_dedup.exact_duplicates(documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learnt from the labelled ones."""
    return quality.quality_scores(documents(spark, data_dir), read_table(spark, data_dir, "labels"))


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents written to files, and the index read back from them."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, data_dir), path, vocabulary("byte_bpe_50k.json"), END_ID)
    return token_files.read_token_index(spark, path)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents, by way of a new ledger."""
    return secret_scan.scan(documents(spark, data_dir), f"{new_work_dir(spark, 'secret-ledger')}/findings")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, learnt from confirmed toxic texts and unlabelled ones."""
    return toxicity.toxicity_scores(documents(spark, data_dir), read_table(spark, data_dir, "labels"))


def token_link_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary match those of a piece vocabulary, for every document."""
    return token_links.link_statistics(documents(spark, data_dir), vocabulary("byte_bpe_50k.json"),
                                       vocabulary("piece_bpe_32k.model"))
