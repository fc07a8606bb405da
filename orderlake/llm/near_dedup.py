"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

1. Each text becomes the set of its distinct five-word shingles. Documents with equal sets
   are one class from here on, so thousands of copies cost as much as one.
2. A class has a signature of ``COORDINATES`` minima. Each (coordinate, value) is an element
   under which the class can be posted. Two classes count as colliding when at least
   ``least_matches`` coordinates agree, so they must meet among the ``COORDINATES - least_matches + 1``
   rarest elements of either: only that prefix is posted. Elements that one class alone
   has come first in this order and are skipped, which removes most classes altogether.
3. Below each element all classes are compared with a pivot, the class whose elements are the
   most common ones: in a family of edited copies that is the one closest to the original, with which
   nearly all others link. Linked classes need no comparison with each other, as they are connected already. Only pairs that are
   still in different components are compared afterwards, inside the join, where sizes,
   parity maps and signatures rule out nearly all that aren't similar. So the pairs within
   a large group are never written out.
4. Links that pass the collision count are confirmed on the full shingle sets.

The number of matches follows from the similarity asked for: a pair that just has it is missed
with a probability of at most ``MISSED``. There is no other loss, and no cap on groups or partners.
"""

from __future__ import annotations

from functools import reduce
from math import comb
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm import text as tx
from orderlake.llm.components import components
from orderlake.llm.store import saved

WIDTH = 5
COORDINATES = 32
MISSED = 1e-6
PARITY_LONGS = 16
"""Size of the parity map of a set, in which every shingle flips one bit: two sets differ in
at least as many shingles as their maps differ in bits."""

_FACTORS = tx.stream(COORDINATES, 11) | np.uint64(1)
_SHIFTS = tx.stream(COORDINATES, 12)


def _sets(batch: pa.RecordBatch):
    """For each slice: its first row, flat distinct shingles in order, and row offsets."""
    for part in tx.slices(batch.column("text")):
        w = tx.words(part)
        flat, first = tx.shingles(tx.hashes(part, w), w.first, WIDTH)
        own = [np.unique(flat[a:b]) for a, b in zip(first[:-1], first[1:])]
        yield part, np.concatenate(own), np.concatenate([[0], np.cumsum([len(x) for x in own])])


def _sketch(batches):
    for batch in batches:
        for part, flat, first in _sets(batch):
            size = np.diff(first)
            some = size > 0
            at = first[:-1][some]
            low = np.zeros((part.rows, COORDINATES), np.uint64)
            one, two = np.zeros(part.rows, np.uint64), np.zeros(part.rows, np.uint64)
            if len(at):
                for k in range(COORDINATES):
                    low[some, k] = np.minimum.reduceat((flat ^ _SHIFTS[k]) * _FACTORS[k], at)
                one[some] = np.add.reduceat(tx.mix(flat), at)
                two[some] = np.add.reduceat(tx.mix(flat ^ _SHIFTS[0]), at)
            low = tx.mix(low ^ _SHIFTS)
            bits = 64 * PARITY_LONGS
            flips = np.repeat(np.arange(part.rows), size) * bits + (tx.mix(flat) % np.uint64(bits)).astype(np.int64)
            odd = np.packbits((np.bincount(flips, minlength=part.rows * bits) & 1).astype(bool)).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(part.first, part.rows), pa.array(size),
                pa.array(tx.signed(one)), pa.array(tx.signed(two)),
                tx.lists(tx.signed(low).ravel(), np.arange(part.rows + 1) * COORDINATES),
                tx.lists(odd, np.arange(part.rows + 1) * PARITY_LONGS),
            ], ["doc_id", "n_shingles", "one", "two", "signature", "parity"])


def _full(batches):
    for batch in batches:
        for part, flat, first in _sets(batch):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(part.first, part.rows), tx.lists(tx.signed(flat), first)],
                ["doc_id", "shingles"])


def least_matches(percent: int) -> int:
    """The most coordinates that can be asked to agree, so that similar pairs fail with at most MISSED."""
    p, fewer = percent / 100, 0.0
    for n in range(COORDINATES):
        fewer += comb(COORDINATES, n) * p ** n * (1 - p) ** (COORDINATES - n)
        if fewer > MISSED:
            return n
    return COORDINATES


def _similar(a, b, both, percent: int):
    """Whether sets of sizes a and b that share ``both`` elements are similar enough."""
    return 100 * both >= percent * (a + b - both)


def _collide(x: str, y: str, percent: int):
    """Sizes and parity maps that allow the similarity, and enough agreeing coordinates."""
    same = reduce(add, [(F.col(f"{x}.signature")[k] == F.col(f"{y}.signature")[k]).cast("int")
                        for k in range(COORDINATES)])
    n, m = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    differ = reduce(add, [F.bit_count(F.col(f"{x}.parity")[k].bitwiseXOR(F.col(f"{y}.parity")[k]))
                          for k in range(PARITY_LONGS)])
    most = (100 - percent) * (n + m)
    return (_similar(n, m, F.least(n, m), percent) & ((100 + percent) * differ <= most)
            & (same >= least_matches(percent)))


def _confirmed(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    full = docs.join(ids, "doc_id", "left_semi").mapInArrow(_full, "doc_id long, shingles array<long>")
    both = (pairs.join(full.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(full.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(_similar(F.size("x"), F.size("y"), shared, percent)).select("a", "b")


def near_duplicates(documents: DataFrame, percent: int) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest doc_id that can be reached over links of a similarity
    of ``percent`` or more; ``kept`` marks that document. Texts that are null or have no words have
    no shingles and link with nothing. Other columns of the input are ignored.
    """
    docs = documents.select("doc_id", "text")
    sketch = saved(docs.mapInArrow(
        _sketch, "doc_id long, n_shingles long, one long, two long, signature array<long>, parity array<long>"))
    same = ["n_shingles", "one", "two"]
    classes = saved(sketch.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("rep")))
    reps = sketch.join(classes.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi") \
        .select(F.col("doc_id").alias("rep"), "n_shingles", "signature", "parity")

    posted = reps.select("rep", F.explode("signature").alias("element"))
    common = posted.groupBy("element").agg(F.count("*").alias("n")).where("n > 1")
    shared = posted.join(common, "element")
    own = Window.partitionBy("rep")
    skipped = COORDINATES - F.count("*").over(own)
    prefix = shared.withColumn("place", skipped + F.row_number().over(own.orderBy("n", "element"))) \
        .withColumn("company", F.sum("n").over(own)) \
        .where(F.col("place") <= COORDINATES - least_matches(percent) + 1).select("rep", "element", "company")
    prefix = saved(prefix)

    # sketches are wide, so they are joined only where classes are compared
    known = saved(reps.join(prefix.select("rep").distinct(), "rep", "left_semi"))
    pivots = saved(prefix.groupBy("element").agg(F.min(F.struct(-F.col("company"), "rep")).alias("p"), F.count("*").alias("n"))
                   .where("n > 1").select("element", F.col("p.rep").alias("pivot")))
    pairs = saved(prefix.join(pivots, "element").where("rep <> pivot")
                  .select(F.least("rep", "pivot").alias("a"), F.greatest("rep", "pivot").alias("b")).distinct())
    near = pairs.join(known.alias("x"), F.col("a") == F.col("x.rep")) \
        .join(known.alias("y"), F.col("b") == F.col("y.rep")).where(_collide("x", "y", percent)).select("a", "b")
    links = saved(_confirmed(docs, saved(near), percent))

    found = components(links)
    member = saved(prefix.join(found.withColumnRenamed("node", "rep"), "rep", "left")
                   .select("element", "rep", F.coalesce("component", "rep").alias("component")))
    main = pivots.join(member.select("element", F.col("rep").alias("pivot"), F.col("component").alias("main")),
                       ["element", "pivot"])
    member = saved(member.join(main, "element").where("rep <> pivot"))
    rest = member.where("component <> main")
    member = member.join(rest.select("element").distinct(), "element", "left_semi").join(known, "rep")
    rest = rest.join(known, "rep")
    apart = (F.col("x.element") == F.col("y.element")) & (F.col("x.component") != F.col("y.component")) \
        & ((F.col("y.component") == F.col("y.main")) | (F.col("x.rep") < F.col("y.rep"))) & _collide("x", "y", percent)
    late = rest.alias("x").join(member.alias("y"), apart) \
        .select(F.least("x.rep", "y.rep").alias("a"), F.greatest("x.rep", "y.rep").alias("b")).distinct()
    late = saved(late.join(pairs, ["a", "b"], "left_anti"))
    if not late.isEmpty():
        found = components(links.unionByName(_confirmed(docs, late, percent)))

    named = classes.join(found.withColumnRenamed("node", "rep"), "rep", "left") \
        .select(*same, F.coalesce("component", "rep").alias("component_id"))
    out = sketch.drop("signature", "parity").join(saved(named), same, "left") \
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
