"""A toxicity classifier learnt from confirmed toxic texts and unlabelled ones.

Reviewers confirm toxic texts, but nobody confirms that all others are clean. So the
classifier never sees a negative example. It learns from confirmed texts and a sample of all
texts, by the non-negative risk estimator for positive and unlabelled data: what the sample
costs as "clean" is lowered by the share that its hidden toxic texts must cost, and never falls
below zero, which keeps the model from learning the sample by heart.

A text is described by the *marks* of its words: their first 3 to 12 bytes, and the whole
word if it is no longer. Beginnings serve as stems, in any language. Spark counts the marks of the
sample, and the ``MARKS`` that tell confirmed texts from the rest best are kept. How often a text has
each of them, up to ``MOST`` times, is the input of a logistic model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm import text as tx

CONFIRMED_ROWS, UNLABELLED_ROWS = 6_000, 12_000
"""Bounds of the texts a model is fitted on; beyond them, rows are chosen by a hash of doc_id."""
MARKS, MOST = 1024, 4
"""Marks that a model weighs, and the times that each counts at most."""
SHORTEST, LONGEST = 3, 12
"""Bytes of the shortest and longest beginning of a word that is a mark."""
BUCKETS = 1 << 22
STEPS, RATE, SHRINK = 200, 0.05, 1e-3

_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_CODES = tx.stream(256, 21)
_CODES[65:91] = _CODES[97:123]
_PLACES = tx.stream(LONGEST, 22) | np.uint64(1)


def marks(part: tx.Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, mark) of every word beginning in a slice, with repeats, and the words of each row."""
    solid = np.zeros(len(part.data) + 2, bool)
    solid[1:-1] = _LETTER[part.data]
    edge = np.zeros(len(part.data) + 1, bool)
    edge[part.offsets] = True
    start = np.flatnonzero(solid[1:-1] & (~solid[:-2] | edge[:-1]))
    end = np.flatnonzero(solid[1:-1] & (~solid[2:] | edge[1:])) + 1
    row = np.searchsorted(part.offsets, start, "right") - 1
    rows, found = [], []
    total, size, at = np.zeros(len(start), np.uint64), end - start, row
    for k in range(LONGEST):
        long = size > k
        start, size, at, total = start[long], size[long], at[long], total[long]
        total = total + _CODES[part.data[start + k]] * _PLACES[k]
        whole = size == k + 1
        rows.append(at[whole])
        found.append(tx.mix(total[whole]))
        if k + 1 >= SHORTEST:
            rows.append(at)
            found.append(tx.mix(total + np.uint64(k + 1)))
    return np.concatenate(rows), (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int64), \
        np.bincount(row, minlength=part.rows)


def _counted(row: np.ndarray, mark: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each (row, mark) once, in order, and how often it occurs, up to MOST."""
    both, times = np.unique(row * BUCKETS + mark, return_counts=True)
    return both // BUCKETS, both % BUCKETS, np.minimum(times, MOST)


def _places(chosen: np.ndarray) -> np.ndarray:
    """The place of each mark in ``chosen``, -1 for all others."""
    places = np.full(BUCKETS, -1, np.int16)
    places[chosen] = np.arange(len(chosen))
    return places


def _inputs(part: tx.Slice, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, place, times) of the marks that have a place, and the words of each row."""
    row, mark, words = marks(part)
    known = places[mark] >= 0
    row, mark, times = _counted(row[known], mark[known])
    return row, places[mark], times, words


@dataclass
class Model:
    """A weight for each of ``marks``, then one for the text's length and one for every text."""

    marks: np.ndarray
    weight: np.ndarray

    def score(self, part: tx.Slice) -> np.ndarray:
        """The probability that each text of a slice is toxic."""
        row, place, times, words = _inputs(part, _places(self.marks))
        total = np.bincount(row, self.weight[place] * times, part.rows)
        return _sigmoid(total + np.log1p(words) * self.weight[-2] + self.weight[-1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(confirmed: np.ndarray, unlabelled: np.ndarray, prior: float) -> np.ndarray:
    """Weights that minimise the non-negative risk of a logistic model.

    Rows are texts, columns inputs; ``prior`` is the share of toxic texts among all. The risk is
    ``prior * cost(confirmed as toxic) + max(0, cost(unlabelled as clean) - prior * cost(confirmed as clean))``.
    Where the bracket is negative, the step goes the other way, to undo what was learnt by heart.
    """
    weight = np.zeros(confirmed.shape[1], np.float32)
    weight[-1] = np.log(prior / (1 - prior))
    speed, power = np.zeros_like(weight), np.zeros_like(weight)
    for step in range(1, STEPS + 1):
        p, u = _sigmoid(confirmed @ weight), _sigmoid(unlabelled @ weight)
        rest = prior * np.log(1 - p + 1e-7).mean() - np.log(1 - u + 1e-7).mean()
        clean = u @ unlabelled / len(u) - prior * (p @ confirmed) / len(p)
        slope = prior * ((p - 1) @ confirmed) / len(p) + clean if rest >= 0 else -clean
        slope[:-1] += SHRINK * weight[:-1]
        speed += 0.1 * (slope - speed)
        power += 0.001 * (slope ** 2 - power)
        weight -= np.float32(RATE) * (speed / (1 - 0.9 ** step)) / (np.sqrt(power / (1 - 0.999 ** step)) + 1e-8)
    return weight


def held_out(doc_id="doc_id"):
    """A quarter of all documents, chosen by their doc_id, which no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def _some(rows: DataFrame, count: int, wanted: int) -> DataFrame:
    """About ``wanted`` of ``count`` rows, chosen by a hash of doc_id; all if there are no more."""
    return rows if count <= wanted else \
        rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < wanted * (1 << 40) // count)


def _count_marks(batches):
    """How many confirmed and how many unlabelled texts have each mark; one row per mark and task."""
    seen = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for part in tx.slices(batch.column("text")):
            confirmed = batch.column("confirmed").slice(part.first, part.rows).to_numpy(zero_copy_only=False)
            row, mark, _ = _counted(*marks(part)[:2])
            for kind in (0, 1):
                seen[kind] += np.bincount(mark[confirmed[row] == kind], minlength=BUCKETS)
    mark = np.flatnonzero(seen.any(axis=0))
    for at in range(0, len(mark), 1 << 16):
        some = mark[at:at + (1 << 16)]
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[1, some]), pa.array(seen[0, some])],
                                         ["mark", "confirmed", "unlabelled"])


def telling_marks(sample: DataFrame, confirmed: int, unlabelled: int) -> np.ndarray:
    """The marks whose number in confirmed texts exceeds the expected one by the most standard deviations."""
    counts = sample.mapInArrow(_count_marks, "mark long, confirmed long, unlabelled long") \
        .groupBy("mark").agg(F.sum("confirmed").alias("n"), F.sum("unlabelled").alias("m")).where("n >= 3")
    expected = confirmed * (F.col("m") + 0.5) / (unlabelled + 1)
    best = counts.orderBy(((F.col("n") - expected) / F.sqrt(expected + 1)).desc(), "mark").limit(MARKS)
    return np.array([r.mark for r in best.select("mark").collect()], np.int64)


def _sampled_inputs(chosen: np.ndarray):
    def describe(batches):
        places = _places(chosen)
        for batch in batches:
            for part in tx.slices(batch.column("text")):
                row, place, times, words = _inputs(part, places)
                first = np.searchsorted(row, np.arange(part.rows + 1))
                yield pa.RecordBatch.from_arrays([
                    batch.column("confirmed").slice(part.first, part.rows), pa.array(words),
                    tx.lists(place.astype(np.int32), first), tx.lists(times.astype(np.int32), first)],
                    ["confirmed", "words", "places", "times"])
    return describe


def learn(documents: DataFrame, labels: DataFrame, prior: float | None = None) -> Model:
    """A model from the documents that ``labels`` confirms as toxic and a sample of all documents.

    ``prior``, the share of toxic documents, is taken from the labels unless it is given. Held-out documents are
    not learnt from. Without a confirmed document, every text scores ``prior``, or 0 without any label.
    """
    known = labels.where("toxic is not null").where(~held_out()).select("doc_id", "toxic")
    n, toxic = known.agg(F.count("*"), F.coalesce(F.sum(F.expr("int(toxic = 1)")), F.lit(0))).first()
    prior = float(np.clip((toxic / n if n else 0) if prior is None else prior, 1e-6, 0.9))
    docs = documents.select("doc_id", "text").where(~held_out())
    sure = _some(known.where("toxic = 1").select("doc_id"), toxic, CONFIRMED_ROWS)
    # the list of confirmed ids is bounded by CONFIRMED_ROWS
    sample = docs.join(F.broadcast(sure), "doc_id", "left_semi").withColumn("confirmed", F.lit(True)) \
        .unionByName(_some(docs, docs.count(), UNLABELLED_ROWS).withColumn("confirmed", F.lit(False)))
    sizes = {r.confirmed: r.n for r in sample.groupBy("confirmed").agg(F.count("*").alias("n")).collect()}
    nothing = Model(np.zeros(0, np.int64), np.array([0, np.log(prior / (1 - prior))]))
    if len(sizes) < 2:
        return nothing
    chosen = telling_marks(sample, sizes[True], sizes[False])
    # at most CONFIRMED_ROWS + UNLABELLED_ROWS rows of at most MARKS numbers
    rows = sample.mapInArrow(_sampled_inputs(chosen), "confirmed boolean, words long, places array<int>, "
                                                      "times array<int>").toArrow().combine_chunks()
    inputs = np.zeros((rows.num_rows, len(chosen) + 2), np.float32)
    places, times = (rows.column(c).combine_chunks() for c in ("places", "times"))
    inputs[np.repeat(np.arange(len(inputs)), np.diff(places.offsets)), places.flatten()] = times.flatten()
    inputs[:, -2] = np.log1p(rows.column("words").to_numpy())
    inputs[:, -1] = 1
    confirmed = rows.column("confirmed").to_numpy()
    return Model(chosen, fit(inputs[confirmed], inputs[~confirmed], prior))


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted.

    ``labels`` has doc_id and toxic (1 for confirmed toxic texts); its other rows only serve to estimate the
    share of toxic texts. ``score`` is the probability that the text is toxic, also for null and empty texts,
    which count as the same; ``predicted`` is 1 from 0.3 on. Only the text decides: other columns are ignored.
    Repeated rows keep a row each.
    """
    model = learn(documents, labels)

    def score(batches):
        for batch in batches:
            for part in tx.slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(part.first, part.rows), pa.array(model.score(part))],
                    ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
