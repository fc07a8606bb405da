"""Exact duplicates by exchanging Golomb-coded fingerprints instead of texts.

Texts are equal when they are identical after lower-casing A-Z.

1. Each partition computes a 64-bit fingerprint for every text and sends each distinct one
   once: sorted, cut by owner (an equal share of the fingerprint range), and coded as
   Golomb-Rice differences of a few bytes each.
2. An owner merges what it gets and answers every sender with a bitmap of the fingerprints
   that occur elsewhere too. However often a text occurs, an owner sees it once a sender.
3. Only the suspects' texts are shuffled. Grouping them by their bytes verifies each match
   and gives every group its keeper.
"""

from __future__ import annotations

import hashlib
import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm import text as tx
from orderlake.llm.store import partitions, saved

BLOCK_ROWS = 1_000_000
"""Documents whose fingerprints a sender codes together."""


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Ascending distinct unsigned numbers as (remainder bits, unary quotients, remainders)."""
    gaps = np.diff(values, prepend=np.uint64(0))
    width = max(int(np.log2(max(float(gaps.mean(dtype=np.float64)) * 0.69, 1.0))), 0)
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(values), bool)
    unary[np.cumsum(quotients + 1) - 1] = True
    rest = (gaps[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    return width, np.packbits(unary).tobytes(), np.packbits(rest.astype(bool).ravel()).tobytes()


def golomb_decode(count: int, width: int, unary: bytes, rest: bytes) -> np.ndarray:
    """The numbers that ``golomb_encode`` coded."""
    stops = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))[:count]
    quotients = np.diff(stops, prepend=-1) - 1
    bits = np.unpackbits(np.frombuffer(rest, np.uint8))[:count * width].reshape(count, width).astype(np.uint64)
    low = (bits << np.arange(width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum((quotients.astype(np.uint64) << np.uint64(width)) + low, dtype=np.uint64)


def _digests(batches):
    for batch in batches:
        for part in tx.slices(batch.column("text")):
            shas = [hashlib.sha256(part.text(r).lower()).digest() for r in range(part.rows)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(part.first, part.rows), pa.array(shas, pa.binary())], ["doc_id", "sha"])


def _fingerprints(shas: pa.Array) -> np.ndarray:
    data = b"".join(x[:8] for x in shas.to_pylist())
    return np.frombuffer(data, ">u8").astype(np.uint64)


def _sender(owners: int):
    """Code a partition's fingerprints: one row per block and owner."""
    share = np.uint64(min((1 << 64) // owners + 1, (1 << 64) - 1))

    def code(prints, ids, shas):
        order = np.argsort(prints, kind="stable")
        prints = prints[order]
        value, first, times = np.unique(prints, return_index=True, return_counts=True)
        owner = np.minimum(value // share, np.uint64(owners - 1)).astype(np.int64)
        cut = np.flatnonzero(np.diff(owner, prepend=-1))
        block = uuid.uuid4().hex
        for a, b in zip(cut, [*cut[1:], len(value)]):
            width, unary, rest = golomb_encode(value[a:b] - np.uint64(owner[a]) * share)
            rows = order[first[a]:first[b - 1] + times[b - 1]]
            yield {"block": block, "owner": int(owner[a]), "n": int(b - a), "width": width, "unary": unary,
                   "rest": rest, "times": times[a:b].tolist(), "ids": ids[rows].tolist(), "shas": shas.take(rows)}

    def send(batches):
        held, n = [], 0

        def flush():
            table = pa.Table.from_batches(held).combine_chunks()
            shas = table.column("sha").combine_chunks()
            rows = list(code(_fingerprints(shas), table.column("doc_id").to_numpy(), shas))
            for at in range(0, len(rows), 64):
                yield pa.RecordBatch.from_pylist(
                    [{**r, "shas": r["shas"].to_pylist()} for r in rows[at:at + 64]], schema=_BLOCK)

        for batch in _digests(batches):
            held.append(batch)
            n += batch.num_rows
            if n >= BLOCK_ROWS:
                yield from flush()
                held, n = [], 0
        if n:
            yield from flush()

    return send


_BLOCK = pa.schema([("block", pa.string()), ("owner", pa.int32()), ("n", pa.int32()), ("width", pa.int32()),
                    ("unary", pa.binary()), ("rest", pa.binary()), ("times", pa.list_(pa.int32())),
                    ("ids", pa.list_(pa.int64())), ("shas", pa.list_(pa.binary()))])
_BLOCK_DDL = ("block string, owner int, n int, width int, unary binary, rest binary, times array<int>, "
              "ids array<long>, shas array<binary>")


def _owner(sent: pd.DataFrame) -> pd.DataFrame:
    """For each block, a bitmap of the fingerprints that another block sent as well."""
    own = [golomb_decode(*row) for row in zip(sent["n"], sent["width"], sent["unary"], sent["rest"])]
    value, times = np.unique(np.concatenate(own), return_counts=True)
    twice = value[times > 1]
    return pd.DataFrame({"block": sent["block"], "owner": sent["owner"],
                         "seen": [np.packbits(np.isin(x, twice)).tobytes() for x in own]})


def _marked(batches):
    """Each document with its digest, and whether its fingerprint occurs more than once."""
    for batch in batches:
        for row in batch.to_pylist():
            times = np.array(row["times"])
            seen = np.unpackbits(np.frombuffer(row["seen"], np.uint8))[:row["n"]].astype(bool)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["ids"], pa.int64()), pa.array(row["shas"], pa.binary()),
                 pa.array(np.repeat(seen | (times > 1), times))], ["doc_id", "sha", "suspect"])


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Of equal texts the row with the largest doc_id stays. A null text counts as empty.
    ``text_sha256`` is the digest of the lower-cased text. Other columns are ignored.
    """
    docs = documents.select("doc_id", "text")
    blocks = saved(docs.mapInArrow(_sender(partitions(documents)), _BLOCK_DDL))
    answers = blocks.select("block", "owner", "n", "width", "unary", "rest").groupBy("owner") \
        .applyInPandas(_owner, "block string, owner int, seen binary")
    marked = saved(blocks.select("block", "owner", "n", "times", "ids", "shas").join(answers, ["block", "owner"])
                   .mapInArrow(_marked, "doc_id long, sha binary, suspect boolean"))
    suspects = docs.join(marked.where("suspect").select("doc_id", "sha"), "doc_id")
    small, large = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    same = F.translate(F.coalesce("text", F.lit("")), large, small)
    groups = saved(suspects.groupBy("sha", same.alias("same"))
                   .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).drop("same"))
    return marked.join(groups, "sha", "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))
