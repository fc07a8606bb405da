"""A quality classifier: gradient-boosted trees over statistics of a text.

Every text is reduced to a few numbers that say how it is written, not what about: lengths,
shares of character classes, and repetition. Trees are grown on histograms of these
numbers from at most ``TRAINING_ROWS`` labelled rows. The grown trees are full and equally
deep, so they are kept as plain arrays, through which numpy walks for all rows and all trees
at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm import text as tx
from orderlake.llm.store import saved

STATISTICS = ["log_bytes", "log_words", "word_bytes", "upper", "digit", "mark", "other", "line_words",
              "distinct", "repeated", "short", "marked_end", "upper_start", "marks_each"]
"""Columns computed for each text, in order."""

TRAINING_ROWS = 50_000
"""Bound of the labelled rows a model is fitted on; beyond it, rows are chosen by a hash of doc_id."""
TREES, DEPTH, BINS, RATE, LEAST_LEAF, SHRINK = 80, 4, 64, 0.15, 10, 1.0

_UPPER, _DIGIT, _MARK, _OTHER = (np.zeros(256, bool) for _ in range(4))
_UPPER[65:91] = True
_DIGIT[48:58] = True
_MARK[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_OTHER[128:] = True


def _sums(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return (total[first[1:]] - total[first[:-1]]).astype(float)


def statistics(part: tx.Slice) -> np.ndarray:
    """A row of STATISTICS for each text of a slice; an empty text has zeros."""
    w = tx.words(part)
    hashed = tx.hashes(part, w)
    size, count = np.diff(part.offsets).astype(float), np.diff(w.first).astype(float)
    n, m = np.maximum(size, 1), np.maximum(count, 1)
    data = part.data
    same = np.zeros(len(hashed), bool)
    same[1:] = hashed[1:] == hashed[:-1]
    distinct = np.array([len(np.unique(hashed[a:b])) for a, b in zip(w.first[:-1], w.first[1:])])
    marks = np.concatenate([[0], np.cumsum(_MARK[data], dtype=np.int64)])
    inner = marks[w.end] - marks[w.start]
    long = w.end - w.start
    return np.column_stack([
        np.log1p(size), np.log1p(count), _sums(data > 32, part.offsets) / m,
        _sums(_UPPER[data], part.offsets) / n, _sums(_DIGIT[data], part.offsets) / n,
        _sums(_MARK[data], part.offsets) / n, _sums(_OTHER[data], part.offsets) / n,
        np.log1p(count / (1 + _sums(data == 10, part.offsets))), distinct / m, _sums(same, w.first) / m,
        _sums(long == 1, w.first) / m, _sums(_MARK[data[w.end - 1]], w.first) / m,
        _sums(_UPPER[data[w.start]], w.first) / m, _sums(inner >= 2, w.first) / m])


def _measure(batches):
    for batch in batches:
        for part in tx.slices(batch.column("text")):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(part.first, part.rows), *map(pa.array, statistics(part).T)],
                ["doc_id", *STATISTICS])


@dataclass
class Trees:
    """``column`` and ``limit`` by tree and inner node, ``value`` by tree and leaf; the
    children of node i are 2i+1 and 2i+2, and a row goes right when it is above the limit."""

    base: float
    column: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        trees = np.arange(len(self.column))
        node = np.zeros((len(rows), len(trees)), np.int64)
        each = np.arange(len(rows))[:, None]
        for _ in range(DEPTH):
            node = 2 * node + 1 + (rows[each, self.column[trees, node]] > self.limit[trees, node])
        total = self.base + self.value[trees, node - (2 ** DEPTH - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, label: np.ndarray) -> Trees:
    """Boost TREES trees with the logistic loss; without both labels, the score is their share."""
    share = np.clip(label.mean() if len(label) else 0.5, 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    inner, leaves = 2 ** DEPTH - 1, 2 ** DEPTH
    column = np.zeros((TREES, inner), np.int64)
    limit = np.full((TREES, inner), np.inf)
    value = np.zeros((TREES, leaves))
    if len(np.unique(label)) < 2:
        return Trees(base, column, limit, value)
    cuts = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) for x in rows.T]
    binned = np.column_stack([np.searchsorted(c, x) for c, x in zip(cuts, rows.T)])
    total = np.full(len(rows), base)
    for t in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, bend = label - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        for level in range(DEPTH):
            here, at = 2 ** level, 2 ** level - 1
            best = np.full(here, 1e-6)
            choice = np.full((here, 2), -1)
            for k in range(rows.shape[1]):
                key = (node - at) * BINS + binned[:, k]
                g, h, n = (np.cumsum(np.bincount(key, x, here * BINS).reshape(here, BINS), axis=1)
                           for x in (slope, bend, None))
                fit_of = lambda a, b: a * a / (b + SHRINK)
                gain = fit_of(g, h) + fit_of(g[:, -1:] - g, h[:, -1:] - h) - fit_of(g[:, -1:], h[:, -1:])
                gain[(n < LEAST_LEAF) | (n[:, -1:] - n < LEAST_LEAF)] = 0
                gain[:, len(cuts[k]):] = 0
                top = gain.argmax(axis=1)
                better = gain[np.arange(here), top] > best
                best[better] = gain[np.arange(here), top][better]
                choice[better] = np.column_stack([np.full(here, k), top])[better]
            for i, (k, b) in enumerate(choice):
                if k >= 0:
                    column[t, at + i], limit[t, at + i] = k, cuts[k][b]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), column[t, node]] > limit[t, node])
        leaf = node - inner
        value[t] = RATE * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, bend, leaves) + SHRINK)
        total += value[t, leaf]
    return Trees(base, column, limit, value)


def held_out(doc_id="doc_id"):
    """A fifth of all documents, chosen by their doc_id, whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows with a null are left out of the
    fit, and so are held-out documents. ``score`` is the probability of label 1, also for
    null and empty texts, which count as the same; ``predicted`` is 1 from 0.3 on. Only the
    text decides: other columns of the documents are ignored.
    """
    measured = saved(documents.select("doc_id", "text").mapInArrow(
        _measure, "doc_id long, " + ", ".join(f"{c} double" for c in STATISTICS)))
    known = labels.where("quality is not null").where(~held_out()).select("doc_id", "quality")
    sample = measured.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS).toPandas()
    trees = fit(sample[STATISTICS].to_numpy(float), sample["quality"].to_numpy(float))

    def score(batches):
        for batch in batches:
            rows = np.column_stack([batch.column(c).to_numpy() for c in STATISTICS])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(trees.score(rows))], ["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
