"""The Merkle manifest against trees built plainly in Python, on made-up rows."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import manifest

FIELDS = ("doc_id", "seed", "text")


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return h("".join("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in FIELDS))


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([h("".join(levels[-1][i:i + 2])) for i in range(0, len(levels[-1]), 2)])
    return levels


def expected(rows):
    """doc_id, leaf, subroot, root and proof of each row, in trees by the column ``seed``."""
    groups = {}
    for r in rows:
        groups.setdefault(r.seed, []).append((r.doc_id, leaf(r)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([d for _, d in sorted(groups[g])]) for g in names]
    top = tree([t[-1][0] for t in trees])
    out = []
    for k, (g, t) in enumerate(zip(names, trees)):
        for i, (doc_id, own) in enumerate(sorted(groups[g])):
            siblings = [level[p ^ 1] for levels, start in ((t, i), (top, k)) for n, level in enumerate(levels[:-1])
                        for p in [start >> n] if p ^ 1 < len(level)]
            out.append((doc_id, own, t[-1][0], top[-1][0], h("".join(siblings))))
    return sorted(out)


@pytest.fixture
def many(documents):
    """Made-up rows in groups of 1 to 40, a null group among them, some with the same doc_id."""
    seed = F.when(F.col("id") == 0, F.lit("single")).when(F.col("id") < 6, None).otherwise(
        F.concat(F.lit("é"), (F.col("id") % 2).cast("string")))
    more = documents.sparkSession.range(85).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id").cast("string")).alias("text"), seed.alias("seed"))
    return documents.select("doc_id", "text", "seed").unionByName(more)


@pytest.mark.parametrize("levels, block", [(14, 14), (2, 3)])
def test_leaves_roots_and_proofs(many, tmp_path, monkeypatch, levels, block):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", block)
    manifest.write_manifest(many, f"{tmp_path}/m", FIELDS, "seed")
    got = manifest.verify(many, f"{tmp_path}/m", FIELDS).collect()
    assert sorted(tuple(r)[:5] for r in got) == expected(many.collect())
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_changed_lost_and_new_documents_are_found(many, tmp_path):
    manifest.write_manifest(many.where("doc_id >= 20"), f"{tmp_path}/m", FIELDS, "seed")
    now = many.where("doc_id <> 30").where("doc_id > 20") \
        .withColumn("text", F.when(F.col("doc_id") == 40, "changed").otherwise(F.col("text"))) \
        .unionByName(many.where("doc_id = 7"))
    got = {r.doc_id: r for r in manifest.verify(now, f"{tmp_path}/m", FIELDS).collect()}
    assert {i for i, r in got.items() if not r.verified} == {7, 20, 30, 40}
    assert got[7].leaf is None and got[30].folded_root is None and got[40].folded_root not in (None, got[40].root)


def test_fewest_missing_nodes():
    """Of 20 leaves, 3, 4 and 17 are known: neighbours share what they miss, and nothing derivable is fetched."""
    wanted = {(level, p) for level, some in manifest.missing(np.array([3, 4, 17]), 20) for p in some.tolist()}
    assert wanted == {(0, 2), (0, 5), (0, 16), (1, 0), (1, 3), (1, 9), (3, 1)}


def test_no_documents(nothing, tmp_path):
    manifest.write_manifest(nothing, f"{tmp_path}/m", FIELDS, "seed")
    assert manifest.verify(nothing, f"{tmp_path}/m", FIELDS).count() == 0
