import os
from pathlib import Path

import pytest

# Python workers import the library too
os.environ["PYTHONPATH"] = os.pathsep.join(
    x for x in (str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH")) if x)


def words(n: int, seed: int) -> str:
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i) % 99991}" for i in range(n))


@pytest.fixture(scope="session")
def rows():
    """Made-up texts: copies, near copies, shared passages, a very long text, empty and null ones."""
    base = words(120, 1)
    near = base.replace(base.split()[60], "changed", 1)
    passage = words(70, 2)
    texts = [base, base, base.upper().replace("W", "w"), near, words(80, 3) + " " + passage, passage + "\n" + words(30, 4),
             "", None, " \n\t", "one two", "One  two", words(20_000, 5), "é “ü” 日本語 ▁ \U0001f600 x", "line of five words here\n" * 3]
    return [(i, t) for i, t in enumerate(texts)] + [(i + 100, t) for i, t in enumerate(texts[:4])]


@pytest.fixture(scope="session")
def documents(spark, rows):
    """The texts with columns whose names the operators use themselves."""
    data = [(i, t, "x", 1, None) for i, t in rows]
    return spark.createDataFrame(data, "doc_id long, text string, seed string, n int, shard int")


@pytest.fixture(scope="session")
def nothing(documents):
    return documents.where("false")
