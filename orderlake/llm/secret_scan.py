"""Secrets in every version of every document, each text scanned once per set of rules.

A text is a blob, named by the SHA-256 of its bytes. The ledger, a Parquet table, holds the
findings of each (blob, rule version) that was ever scanned. A run scans only the pairs that
the ledger lacks, appends them, and joins the findings back to every document that has the
blob. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


RULES = {
    "assign": (r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
"""Kind of secret: its pattern, the group that holds the secret, and the least length of that."""

ADDED_RULES = {
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    "web_token": (r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
}
"""Kinds that are reported in ``spans`` only."""

RULE_VERSION = "1"
"""To be changed with the rules, so that all blobs are scanned again."""

_POSSIBLE = {
    "assign": lambda t: F.lower(t).rlike("passw|secret|token|api_?key"),
    "access": lambda t: t.contains("AKIA"),
    "hex": lambda t: t.rlike("[0-9a-f]{16}"),
    "private_key": lambda t: t.contains("PRIVATE KEY-----"),
    "web_token": lambda t: t.contains("eyJ"),
}
"""Quick tests that no text with a finding fails."""

_SPAN = "array<struct<start:int,rank:int,kind:string,end:int>>"


CHUNK = 128
"""Matches that are listed together, so that a long list isn't copied for each new match."""


def _with(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def spans(text: Column, kind: str, rank: int) -> Column:
    """The matches of one rule, leftmost and not overlapping, as structs of code point places.

    The text between matches and the matches themselves alternate, so their lengths add up to
    each match's place.
    """
    pattern, group, least = {**RULES, **ADDED_RULES}[kind]
    matches = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length).alias("secret"))

    def start(at, kept):
        return F.struct(at.alias("at"), F.array().cast(kept).alias("found"))

    def step(state, x):
        begin = state["at"] + x["gap"]
        end = begin + F.coalesce(x["size"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(x["secret"] >= least, F.concat(state["found"], F.array(span)))
                        .otherwise(state["found"]).alias("found"))

    def chunk_step(state, chunk):
        return _with(F.aggregate(chunk, start(state["at"], _SPAN), step), lambda made: F.struct(
            made["at"].alias("at"), F.concat(state["found"], F.array(made["found"])).alias("found")))

    def walk(m):
        chunks = F.transform(F.sequence(F.lit(1), F.size(m), F.lit(CHUNK)), lambda i: F.slice(m, i, F.lit(CHUNK)))
        return F.aggregate(chunks, start(F.lit(0), f"array<{_SPAN}>"), chunk_step, lambda s: F.flatten(s["found"]))

    return F.when(_POSSIBLE[kind](text), _with(matches, walk)).otherwise(F.array().cast(_SPAN))


def _joined(found: Column) -> Column:
    """The spans as ``kind:start:end``, by start and then by the order of the rules."""
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _ledger(spark, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def scan(documents: DataFrame, ledger_path: str) -> DataFrame:
    """One row per document: doc_id, n_assign, n_access, n_hex, base_sha256 and spans.

    The folder ``ledger_path`` is made by the first run and extended by later ones.
    ``spans`` lists all findings as ``kind:start:end`` in code points; ``base_sha256`` is
    the digest of that list without the added kinds. A null text counts as empty and has no
    findings. A doc_id may have several rows, such as versions: each gets its own findings.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    docs = documents.select("doc_id", F.sha2(text, 256).alias("blob"), text.alias("text"))
    blobs = docs.select("blob", "text").dropDuplicates(["blob"])
    before = _ledger(spark, ledger_path)
    if before is not None:
        blobs = blobs.join(before.where(F.col("rules") == RULE_VERSION).select("blob"), "blob", "left_anti")
    kinds = [*RULES, *ADDED_RULES]
    found = blobs.select("blob", *[spans(F.col("text"), k, i).alias(k) for i, k in enumerate(kinds)])
    base = reduce(lambda a, b: F.concat(a, b), [F.col(k) for k in RULES])
    every = reduce(lambda a, b: F.concat(a, b), [F.col(k) for k in kinds])
    found.select("blob", F.lit(RULE_VERSION).alias("rules"),
                 *[F.size(k).cast("long").alias(f"n_{k}") for k in RULES],
                 F.sha2(_joined(base), 256).alias("base_sha256"), _joined(every).alias("spans")) \
        .write.mode("append").parquet(ledger_path)
    known = spark.read.parquet(ledger_path).where(F.col("rules") == RULE_VERSION).drop("rules")
    return docs.select("doc_id", "blob").join(known, "blob").drop("blob")
