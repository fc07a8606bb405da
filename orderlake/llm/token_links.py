"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Both tokenizers cut the same bytes, a space and the text. Wherever a token of A and one of B end
at the same byte there is a cut; the tokens between two cuts are a group, and each A token of a group is
linked with each of its B tokens.

The texts of a slice are merged in lockstep. Each keeps a pointer to its current token of A and
one of B, and one numpy step moves the pointers of all texts at once: the token that ends first gives way to its
successor, and where both end together the group is emitted. Finished texts leave the state.
Long texts are divided at cuts beforehand, so that they don't go on alone when all others are done.

How many documents link a pair of token ids is counted over the whole corpus. Slices report each distinct pair once,
with its number of documents, and get the totals back, so what is shuffled grows with the distinct pairs
of a slice instead of with its links.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from orderlake.llm import text as tx
from orderlake.session import new_work_dir

SLICE_BYTES = 4 << 20
LANE = 64
"""Tokens after which a text is divided at the next chance."""
SMALL = 256
"""Links up to which a group is written out at once with all others of its size and less."""

ROW_GROUP = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}
"""A slice is one row of many megabytes. Parquet looks at the size of what it holds back only after 100 rows unless told to."""

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How byte-level vocabularies of this kind cut a text before they merge bytes."""


@dataclass
class Vocabulary:
    """``encode`` gives the ids of texts; token ``i`` stands for ``data[start[i]:start[i] + size[i]]``."""

    encode: object
    data: np.ndarray
    start: np.ndarray
    size: np.ndarray

    @classmethod
    def of(cls, encode, tokens: list[bytes]) -> Vocabulary:
        size = np.array([len(t) for t in tokens], np.int64)
        return cls(encode, np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(size) - size, size)


@cache
def byte_level(path: str) -> Vocabulary:
    """A byte-level BPE from a file of the tokenizers library, whose ids are the order of its merges.

    It is run by tiktoken, which gives the same ids in a third of the time. Special tokens are plain text.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["id"] for t in spec["added_tokens"]}
    # printable bytes stand for themselves, the others for the characters from 256 on
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain}
    byte |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if i not in special}
    coder = tiktoken.Encoding("aligned", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(spec["model"]["vocab"].values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return Vocabulary.of(lambda texts: [coder.encode_ordinary(" " + t) for t in texts], tokens)


@cache
def pieces(path: str) -> Vocabulary:
    """A SentencePiece model, which puts the space before the text itself."""
    model = SentencePieceProcessor(model_file=path)
    tokens = [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i)
              else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]
    return Vocabulary.of(lambda texts: model.encode(texts, num_threads=1), tokens)


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    first = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int64)
    return np.fromiter((i for x in ids for i in x), np.int64, first[-1]), first


def _gives_back(vocabulary: Vocabulary, ids: np.ndarray, first: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Whether the tokens of each row are together its text."""
    size = vocabulary.size[ids]
    ends = np.concatenate([[0], np.cumsum(size)])
    spelt = vocabulary.data[np.repeat(vocabulary.start[ids] - ends[:-1], size) + np.arange(ends[-1])].tobytes()
    return np.array([spelt[a:b] == t for a, b, t in zip(ends[first[:-1]].tolist(), ends[first[1:]].tolist(), texts)], bool)


@dataclass
class Alignment:
    """The tokens of the rows of a slice and their groups.

    Row ``r`` owns the ids ``a[a_first[r]:a_first[r + 1]]``, likewise of ``b``, and the groups ``first[r]`` to
    ``first[r + 1]``. Group ``g`` ends before ``a_end[g]`` and ``b_end[g]``, where the next one begins.
    """

    a: np.ndarray
    b: np.ndarray
    a_first: np.ndarray
    b_first: np.ndarray
    a_end: np.ndarray
    b_end: np.ndarray
    first: np.ndarray


def merge(a_ends: np.ndarray, b_ends: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places after the last A and B token of each group, in order.

    ``a_ends`` and ``b_ends`` are the bytes at which tokens end, in ascending order over all texts; ``stops``
    those at which texts end. All stops are in both.
    """
    tries = a_ends[LANE - 1::LANE]
    at = np.searchsorted(b_ends, tries)
    stops = np.union1d(stops, tries[b_ends[np.minimum(at, len(b_ends) - 1)] == tries])
    a_stop, b_stop = np.searchsorted(a_ends, stops), np.searchsorted(b_ends, stops)
    a, b = np.concatenate([[0], a_stop[:-1] + 1]), np.concatenate([[0], b_stop[:-1] + 1])
    a_cuts, b_cuts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(a):
        x, y = a_ends[a], b_ends[b]
        cut = x == y
        a_cuts.append(a[cut] + 1)
        b_cuts.append(b[cut] + 1)
        going = ~cut | (a < a_stop)
        a, b = a + (x <= y), b + (y <= x)
        if not going.all():
            a, b, a_stop = a[going], b[going], a_stop[going]
    return np.sort(np.concatenate(a_cuts)), np.sort(np.concatenate(b_cuts))


def align(part: tx.Slice, a: Vocabulary, b: Vocabulary) -> Alignment:
    """Align the texts of a slice. Empty texts, and those that a tokenizer doesn't give back, have no tokens."""
    texts = [part.text(row) for row in range(part.rows)]
    shown = [t.decode() for t in texts]
    spaced = [b" " + t for t in texts]
    (x, x_first), (y, y_first) = _flat(a.encode(shown)), _flat(b.encode(shown))
    sound = (np.diff(part.offsets) > 0) & _gives_back(a, x, x_first, spaced) & _gives_back(b, y, y_first, spaced)
    x, y = x[np.repeat(sound, np.diff(x_first))], y[np.repeat(sound, np.diff(y_first))]
    x_first = np.concatenate([[0], np.cumsum(np.diff(x_first) * sound)])
    y_first = np.concatenate([[0], np.cumsum(np.diff(y_first) * sound)])
    if not len(x):
        return Alignment(x, y, x_first, y_first, x, y, x_first)
    ends = np.cumsum(a.size[x])
    x_end, y_end = merge(ends, np.cumsum(b.size[y]), ends[x_first[1:][sound] - 1])
    return Alignment(x, y, x_first, y_first, x_end, y_end, np.searchsorted(x_end, x_first, "right"))


def alignments(documents: DataFrame, a: str, b: str) -> DataFrame:
    """The aligned tokens of every document: doc_id, a_ids, b_ids, a_cuts and b_cuts.

    ``a`` is a file of a byte-level tokenizer, ``b`` a SentencePiece model. Group ``g`` of a text holds the tokens from
    ``a_cuts[g - 1]`` (0 for the first) to before ``a_cuts[g]``, likewise for b. Null and empty texts
    have empty lists, and so has a text that contains characters that a tokenizer changes.
    """
    def run(batches):
        for batch in batches:
            for part in tx.slices(batch.column("text"), SLICE_BYTES):
                r = align(part, byte_level(a), pieces(b))
                each = np.diff(r.first)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(part.first, part.rows),
                    tx.lists(r.a.astype(np.int32), r.a_first), tx.lists(r.b.astype(np.int32), r.b_first),
                    tx.lists((r.a_end - np.repeat(r.a_first[:-1], each)).astype(np.int32), r.first),
                    tx.lists((r.b_end - np.repeat(r.b_first[:-1], each)).astype(np.int32), r.first)],
                    ["doc_id", "a_ids", "b_ids", "a_cuts", "b_cuts"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, a_ids array<int>, b_ids array<int>, a_cuts array<int>, b_cuts array<int>")


def _links(r: Alignment, b_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, pair, times) for each distinct pair of ids linked in a row; ``pair`` is a * b_size + b."""
    a_from, b_from = (np.concatenate([[0], end[:-1]]).astype(np.int64) for end in (r.a_end, r.b_end))
    rows, width = len(r.first) - 1, r.b_end - b_from
    count = (r.a_end - a_from) * width
    row = np.repeat(np.arange(rows), np.diff(r.first))
    small = np.flatnonzero(count <= SMALL)
    n = count[small]
    place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    wide = np.repeat(width[small], n)
    pair = r.a[np.repeat(a_from[small], n) + place // wide] * b_size + r.b[np.repeat(b_from[small], n) + place % wide]
    found = [np.repeat(row[small], n)], [pair], [np.ones(len(pair), np.int64)]
    for g in np.flatnonzero(count > SMALL):
        x, x_times = np.unique(r.a[a_from[g]:r.a_end[g]], return_counts=True)
        y, y_times = np.unique(r.b[b_from[g]:r.b_end[g]], return_counts=True)
        for all_of, new in zip(found, (np.full(len(x) * len(y), row[g]), np.add.outer(x * b_size, y).ravel(),
                                       np.multiply.outer(x_times, y_times).ravel())):
            all_of.append(new)
    row, pair, times = map(np.concatenate, found)
    order = np.lexsort((pair, row))
    row, pair, times = row[order], pair[order], times[order]
    new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (pair[1:] != pair[:-1])])[:len(row)])
    return row[new], pair[new], np.add.reduceat(times, new) if len(new) else times


@cache
def _numbers(size: int, mark: str) -> np.ndarray:
    return np.array([f"{i}{mark}" for i in range(size)], object)


def _written(r: Alignment, a_size: int, b_size: int) -> list[str]:
    """The groups of each row as text: ids joined by commas, A and B by a bar, groups by semicolons."""
    out = np.empty(len(r.a) + len(r.b), object)
    groups = np.arange(len(r.a_end))
    for ids, end, other, size, mark in ((r.a, r.a_end, np.concatenate([[0], r.b_end[:-1]])[:len(groups)], a_size, "|"),
                                        (r.b, r.b_end, r.a_end, b_size, ";")):
        group = np.repeat(groups, np.diff(end, prepend=0))
        at = np.arange(len(ids)) + other[group].astype(np.int64)
        out[at] = _numbers(size, ",")[ids]
        out[at[end - 1]] = _numbers(size, mark)[ids[end - 1]]
    out, first = out.tolist(), (r.a_first + r.b_first).tolist()
    return ["".join(out[i:j])[:-1] for i, j in zip(first[:-1], first[1:])]


_SLICE = ("slice long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
          "groups_sha256 array<string>, first array<int>, places array<int>, times array<int>, "
          "pairs array<long>, holders array<int>")


def _measured(a: str, b: str):
    def run(batches):
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in tx.slices(batch.column("text"), SLICE_BYTES):
                x, y = byte_level(a), pieces(b)
                r = align(part, x, y)
                row, pair, times = _links(r, len(y.size))
                pairs, places, holders = np.unique(pair, return_inverse=True, return_counts=True)
                total = np.concatenate([[0], np.cumsum(times)])
                first = np.searchsorted(row, np.arange(part.rows + 1))
                groups = _written(r, len(x.size), len(y.size))
                columns = [
                    batch.column("doc_id").slice(part.first, part.rows), np.diff(r.a_first), np.diff(r.b_first),
                    np.diff(r.first), total[first[1:]] - total[first[:-1]],
                    [sha256(g.encode()).hexdigest() if g else "" for g in groups],
                    first.astype(np.int32), places.astype(np.int32), times.astype(np.int32),
                    pairs, holders.astype(np.int32)]
                columns = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), *(pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns)],
                    [f.split(" ")[0] for f in _SLICE.split(", ")])
                number += 1
    return run


def _summed(rows: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of a slice with the sums over their links, given the corpus-wide counts of its pairs."""
    row = {c: rows.column(c).combine_chunks().flatten() for c in rows.column_names if c != "slice"}
    pair = counts.column("pair").to_numpy()
    order = np.argsort(pair)
    first, places, times = (row[c].to_numpy() for c in ("first", "places", "times"))

    def total(of_pair: str) -> np.ndarray:
        values = counts.column(of_pair).to_numpy(zero_copy_only=False)[order].astype(np.int64)
        summed = np.concatenate([[0], np.cumsum(values[places] * times)])
        return summed[first[1:]] - summed[first[:-1]]

    return pa.table({c: row[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
                    | {"n_best": pa.array(total("best")), "count_sum": pa.array(total("n")),
                       "groups_sha256": row["groups_sha256"]})


def link_statistics(documents: DataFrame, a: str, b: str) -> DataFrame:
    """One row per document on how its tokens of two vocabularies match.

    n_a, n_b, n_groups and n_links count its tokens, groups and links. A pair of ids counts as often as documents of
    the corpus link it: ``count_sum`` adds these counts over all links, and ``n_best`` counts the links whose pair no other pair of
    the same A id exceeds. ``groups_sha256`` is the hash of the groups written as ``a1,a2|b1;a3|b2``. Documents without
    tokens (see ``alignments``) have zeros and an empty text. Repeated rows count as documents of their own.
    """
    spark, path = documents.sparkSession, new_work_dir(documents.sparkSession, "token-links")
    documents.select("doc_id", "text").mapInArrow(_measured(a, b), _SLICE) \
        .write.options(compression="zstd", **ROW_GROUP).parquet(path)
    counts = spark.read.parquet(path).select(F.inline(F.arrays_zip("pairs", "holders"))).toDF("pair", "n") \
        .groupBy("pair").agg(F.sum("n").alias("n"))
    b_size = len(pieces(b).size)
    # one row per id of vocabulary a
    best = counts.groupBy(F.expr(f"pair div {b_size}").alias("a")).agg(F.max("n").alias("most"))
    rated = counts.join(F.broadcast(best), F.expr(f"pair div {b_size}") == F.col("a")) \
        .select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    answers = spark.read.parquet(path).select("slice", F.explode("pairs").alias("pair")).join(rated, "pair")
    return spark.read.parquet(path).drop("pairs", "holders").groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(
        _summed, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                 "groups_sha256 string")
