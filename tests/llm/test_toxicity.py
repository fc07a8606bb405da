"""The toxicity classifier on made-up texts: held-out accuracy, and odd rows."""

import zlib

import numpy as np
import pytest

from orderlake.llm import toxicity
from tests.llm.conftest import words

MARKED = ["vileness", "vilest", "grubbier", "grubby"]
"""Made-up stand-ins for abusive words."""


@pytest.fixture(scope="module")
def labelled(spark):
    """1,200 texts, a fifth of them with three marked words; only half have a label."""
    rows = []
    for i in range(1200):
        text = words(60, i).split()
        if i % 5 == 0:
            text[5:50:15] = [MARKED[(i // 5 + k) % 4] for k in range(3)]
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic, 1) for i, _, toxic in rows if i % 2], "doc_id long, toxic int, text int")
    return docs, labels, {i: toxic for i, _, toxic in rows}


def test_held_out_texts_are_told_apart(labelled):
    docs, labels, toxic = labelled
    got = toxicity.toxicity_scores(docs, labels).collect()
    assert {r.doc_id for r in got if r.held_out} == {i for i in toxic if zlib.crc32(str(i).encode()) % 4 == 2}
    unseen = [r for r in got if r.held_out]
    assert np.mean([r.predicted == toxic[r.doc_id] for r in unseen]) > 0.97
    assert all(r.predicted == (r.score >= 0.3) for r in got)


def test_labels_of_held_out_documents_change_nothing(labelled):
    docs, labels, _ = labelled
    seen = toxicity.learn(docs, labels.where(~toxicity.held_out()))
    both = toxicity.learn(docs, labels)
    assert (seen.marks == both.marks).all() and np.allclose(seen.weight, both.weight, atol=1e-4)


def test_odd_rows(documents, rows, nothing, labelled):
    labels = labelled[1]
    got = {r.doc_id: r.score for r in toxicity.toxicity_scores(documents, labels).collect()}
    assert got.keys() == {i for i, _ in rows} and all(0 <= s <= 1 for s in got.values())
    empty = {got[i] for i, t in rows if not (t or "").strip()}
    assert len(empty) == 1
    assert toxicity.toxicity_scores(nothing, labels).count() == 0
    assert toxicity.toxicity_scores(documents, labels.where("false")).where("score > 0.01").count() == 0
    assert toxicity.toxicity_scores(documents, labels.selectExpr("doc_id", "null as toxic")).count() == len(rows)


def test_risk_is_corrected_for_hidden_positives():
    """A third of the unlabelled rows are positive; they still score as positive."""
    chance = np.random.default_rng(1)
    make = lambda positive: np.column_stack([chance.random(len(positive)) < np.where(positive, 0.9, 0.1),
                                             np.zeros(len(positive)), np.ones(len(positive))]).astype(np.float32)
    hidden = np.arange(3000) % 3 == 0
    weight = toxicity.fit(make(np.ones(500, bool)), make(hidden), 1 / 3)
    assert weight[0] + weight[2] > 0.5 and weight[2] < -0.5
