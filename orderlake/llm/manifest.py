"""A Merkle manifest of a data set: proofs that its documents are still what they were.

Each row is a leaf, the SHA-256 of its fields. The leaves of a group (a language) form a tree in
ascending doc_id order: every two consecutive nodes become the hash of both, the last one of
an odd number the hash of itself, until one is left, the group's subroot. Subroots in the order of their
groups form the top tree, whose last node is the root. Whoever trusts the root can check any document.

``write_manifest`` stores two tables in a folder: ``leaves``, and ``nodes`` with the inner nodes of all trees.
``verify`` holds documents against them. A proof needs the sibling of every node between a leaf and the
root. Leaves that lie together share most of these, so they are proved in blocks: a block works out
which nodes its leaves miss together that can't be derived from the leaves themselves, fetches them in one join, derives
the nodes between, and reads every single proof from them.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.store import partitions, saved

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LEVELS = 14
"""Levels of a tree that one task builds at once, from at most 2^LEVELS nodes."""
BLOCK = 14
"""A block proves at most 2^BLOCK leaves."""
TOP = "top"

_NODE = "tree string, level int, place long, digest string, leaves long"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(fields=FIELDS) -> Column:
    """The hash of a row: each field's length in bytes, a colon and its value, or a dash for null."""
    values = [F.col(f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values)), 256)


def _height(leaves) -> Column:
    """Levels above the leaves of a tree."""
    return F.when(F.col(leaves) > 1, F.length(F.bin(F.col(leaves) - 1))).otherwise(0)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Adds to each row its place in its tree, the tree's number of leaves, and a block of neighbouring rows.

    Rows are sorted by ranges, so a tree of any size spreads over many tasks; only one count per tree and range is
    needed to number them.
    """
    dealt = saved(rows.repartitionByRange(partitions(rows), "tree", *order).sortWithinPartitions("tree", *order)) \
        .withColumn("range", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id())
    tree = Window.partitionBy("tree")
    runs = dealt.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count("*").alias("n")).select(
        "tree", "range", F.sum("n").over(tree).alias("leaves"),
        (F.sum("n").over(tree.orderBy("range")) - F.col("n") - F.col("first")).alias("shift"))
    return dealt.join(runs, ["tree", "range"]).select(
        *rows.columns, (F.col("row") + F.col("shift")).alias("place"), "leaves",
        F.shiftright("row", BLOCK).alias("block"))


def _build(base: int):
    """Inner nodes of the next LEVELS levels above consecutive nodes of level ``base``."""
    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        tree, leaves, first = (table.column(c)[0].as_py() for c in ("tree", "leaves", "place"))
        nodes, width = table.column("digest").to_pylist(), -(-leaves // (1 << base))
        levels, places, digests = [], [], []
        for level in range(base + 1, base + LEVELS + 1):
            if width == 1:
                break
            nodes = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
            first, width = first // 2, (width + 1) // 2
            levels += [level] * len(nodes)
            places += range(first, first + len(nodes))
            digests += nodes
        return pa.table({"tree": pa.array([tree] * len(levels), pa.string()), "level": pa.array(levels, pa.int32()),
                         "place": pa.array(places, pa.int64()), "digest": pa.array(digests, pa.string()),
                         "leaves": pa.array([leaves] * len(levels), pa.int64())})
    return build


def inner_nodes(leaves: DataFrame) -> DataFrame:
    """The nodes above the leaves (tree, place, digest, leaves) of all trees."""
    below, base, built = leaves, 0, None
    while built is None or not below.isEmpty():
        made = saved(below.select("tree", "place", "digest", "leaves").where("leaves > 1")
                     .groupBy("tree", F.shiftright("place", LEVELS).alias("_part"))
                     .applyInArrow(_build(base), _NODE))
        built = made if built is None else built.unionByName(made)
        base += LEVELS
        below = made.where((F.col("level") == base) & (_height("leaves") > base))
    return built


def write_manifest(documents: DataFrame, path: str, fields=FIELDS, group: str = "lang") -> None:
    """Write the manifest of ``documents`` to the new folder ``path``.

    Rows with a null ``group`` form a tree of their own, the first one. Rows that share a doc_id are a leaf each, in the
    order of their hashes. An empty table has an empty manifest, without a root.
    """
    # a tree's name sorts like its group, null first, and can't be that of the top tree
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = saved(numbered(documents.select("doc_id", name.alias("tree"), leaf(fields).alias("digest")),
                            "doc_id", "digest"))
    nodes = inner_nodes(leaves)
    subroots = leaves.where("leaves = 1").select("tree", "digest").unionByName(
        nodes.where(F.col("level") == _height("leaves")).select("tree", "digest"))
    top = saved(numbered(subroots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("member"), "digest"), "member"))
    trees = top.select(F.col("member").alias("tree"), F.col("place").alias("tree_place"), F.col("leaves").alias("trees"))
    leaves.join(trees, "tree").write.parquet(f"{path}/leaves")
    nodes.unionByName(inner_nodes(top)).unionByName(
        top.select("tree", F.lit(0).alias("level"), "place", "digest", "leaves")).write.parquet(f"{path}/nodes")


def missing(places: np.ndarray, leaves: int) -> list[tuple[int, np.ndarray]]:
    """By level, the fewest nodes from which, with the leaves at ``places``, all their proofs follow."""
    wanted, known, level = [], np.unique(places), 0
    while leaves > 1:
        sibling = known ^ 1
        wanted.append((level, sibling[(sibling < leaves) & ~np.isin(sibling, known)]))
        known, leaves, level = np.unique(known >> 1), (leaves + 1) // 2, level + 1
    return wanted


def _by_tree(table: pa.Table):
    """(tree, its rows) of a block."""
    table = table.sort_by([("tree", "ascending"), ("place", "ascending")])
    names = table.column("tree").to_pylist()
    cuts = [i for i, name in enumerate(names) if not i or name != names[i - 1]] + [len(names)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield names[a], table.slice(a, b - a)


def _requests(table: pa.Table) -> pa.Table:
    """The nodes that a block of leaves misses, and the root to compare with."""
    block, trees = table.column("block")[0].as_py(), table.column("trees")[0].as_py()
    wanted, members = [], []
    for tree, rows in _by_tree(table):
        members.append(rows.column("tree_place")[0].as_py())
        wanted += [(tree, level, p) for level, places in
                   missing(rows.column("place").to_numpy(), rows.column("leaves")[0].as_py()) for p in places.tolist()]
    wanted += [(TOP, level, p) for level, places in missing(np.array(members), trees) for p in places.tolist()]
    wanted.append((TOP, (trees - 1).bit_length(), 0))
    tree, level, place = zip(*wanted)
    return pa.table({"block": pa.array([block] * len(wanted), pa.int64()), "tree": pa.array(tree, pa.string()),
                     "level": pa.array(level, pa.int32()), "place": pa.array(place, pa.int64())})


def _derived(known: dict[int, str], fetched: dict[tuple, str], tree: str, leaves: int) -> list[dict[int, str]]:
    """All nodes between the known leaves of a tree and its last node, by level and place."""
    levels = []
    for level in range((leaves - 1).bit_length()):
        known = known | {p ^ 1: fetched[tree, level, p ^ 1] for p in known if (tree, level, p ^ 1) in fetched}
        levels.append(known)
        known = {p: digest(known[2 * p] + known.get(2 * p + 1, "")) for p in {p >> 1 for p in known}}
    return [*levels, known]


def _fold(node: str, place: int, levels: list[dict[int, str]]) -> str:
    """The last node of a tree that follows from one node and its siblings."""
    for known in levels[:-1]:
        sibling = known.get(place ^ 1, "")
        node = digest(sibling + node if place & 1 else node + sibling)
        place >>= 1
    return node


def _siblings(place: int, levels: list[dict[int, str]]) -> str:
    return "".join(known.get((place >> level) ^ 1, "") for level, known in enumerate(levels[:-1]))


def _prove(table: pa.Table, nodes: pa.Table) -> pa.Table:
    fetched = {(n["tree"], n["level"], n["place"]): n["digest"] for n in nodes.to_pylist()}
    trees = table.column("trees")[0].as_py()
    root = fetched[TOP, (trees - 1).bit_length(), 0]
    parts = []
    for tree, rows in _by_tree(table):
        places, leaves = rows.column("place").to_pylist(), rows.column("digest").to_pylist()
        levels = _derived(dict(zip(places, leaves)), fetched, tree, rows.column("leaves")[0].as_py())
        parts.append((rows, places, levels, rows.column("tree_place")[0].as_py()))
    top = _derived({member: levels[-1][0] for _, _, levels, member in parts}, fetched, TOP, trees)
    out = []
    for rows, places, levels, member in parts:
        above = _siblings(member, top)
        folded = [None if shown is None else _fold(_fold(shown, p, levels), member, top)
                  for shown, p in zip(rows.column("shown").to_pylist(), places)]
        out.append(pa.table({
            "doc_id": rows.column("doc_id"), "leaf": rows.column("digest"),
            "subroot": pa.array([levels[-1][0]] * len(places), pa.string()),
            "root": pa.array([root] * len(places), pa.string()),
            "proof_sha256": pa.array([digest(_siblings(p, levels) + above) for p in places], pa.string()),
            "folded_root": pa.array(folded, pa.string()),
            "verified": pa.array([f == root for f in folded], pa.bool_())}))
    return pa.concat_tables(out)


def verify(documents: DataFrame, path: str, fields=FIELDS) -> DataFrame:
    """Hold ``documents`` against the manifest in ``path``: one row per leaf of the manifest.

    ``leaf``, ``subroot``, ``root`` and ``proof_sha256`` (the hash of all siblings on the way to the root) come from
    the manifest. ``folded_root`` is the root that follows from the document as it is now, and ``verified`` says whether it
    is the manifest's. A document that is gone has no ``folded_root``; one that the manifest doesn't know has
    nothing but its doc_id; neither is verified. Rows that share a doc_id are matched in the order of their hashes.
    """
    spark = documents.sparkSession
    same = Window.partitionBy("doc_id").orderBy("digest")
    stored = spark.read.parquet(f"{path}/leaves").withColumn("copy", F.row_number().over(same))
    now = documents.select(F.col("doc_id"), leaf(fields).alias("digest")) \
        .select(F.col("doc_id").alias("now_id"), F.row_number().over(same).alias("now_copy"), F.col("digest").alias("shown"))
    both = saved(stored.join(now, F.col("doc_id").eqNullSafe(F.col("now_id")) & (F.col("copy") == F.col("now_copy")),
                             "full_outer"))
    known = both.where("block is not null").drop("now_id", "now_copy", "copy")
    requests = known.drop("shown", "digest").groupBy("block") \
        .applyInArrow(_requests, "block long, tree string, level int, place long")
    nodes = spark.read.parquet(f"{path}/nodes").unionByName(known.select(
        "tree", F.lit(0).alias("level"), "place", "digest", "leaves"))
    fetched = requests.join(nodes, ["tree", "level", "place"]).select("block", "tree", "level", "place", "digest")
    proved = known.groupBy("block").cogroup(fetched.groupBy("block")).applyInArrow(
        _prove, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
                "verified boolean")
    new = both.where("block is null").select(
        F.col("now_id").alias("doc_id"), *(F.lit(None).cast("string").alias(c) for c in
                                           ("leaf", "subroot", "root", "proof_sha256", "folded_root")),
        F.lit(False).alias("verified"))
    return proved.unionByName(new)
