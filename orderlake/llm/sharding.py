"""Shards of equal size that keep linked documents together: balanced label propagation.

Documents start in pseudo-random shards. In each round, the members of a group look where most
of their group is, and move there as far as the quota of that shard allows; a group that is
larger than a shard goes on to the next one. Unlinked documents have no wish of their own:
they fill the shards up afterwards until row counts differ by one at most. Members of groups that
are still beyond a shard's quota then are placed with them, group by group.

Places in a shard are numbered in buckets of doc_ids whose sizes are added up first, so no
task ever holds a whole shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.store import partitions, saved

ROUNDS = 12
"""Most rounds; they end earlier when no document moves."""


def numbered(rows: DataFrame, key: str, order: list[str], name: str, buckets: int) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... within each ``key``, bucket by bucket.

    ``order`` decides within a bucket, and its first column hashed decides the bucket.
    """
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(order[0]), F.lit(buckets)))
    sizes = rows.groupBy(key, "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(key, "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy(key, "bucket").orderBy(*order))
    return rows.withColumn("place", place).join(F.broadcast(sizes) if buckets <= 10_000 else sizes, [key, "bucket"]) \
        .withColumn(name, F.col("before") + F.col("place") - 1).drop("bucket", "place", "before")


def _count(rows: DataFrame, shards: int) -> list[int]:
    """Rows per shard: ``shards`` numbers."""
    found = {r.shard: r["count"] for r in rows.groupBy("shard").count().collect()}
    return [found.get(s, 0) for s in range(shards)]


def _by_shard(values: list[int]):
    return F.array(*map(F.lit, values))[F.col("shard")]


def balanced_shards(nodes: DataFrame, shards: int = 16) -> DataFrame:
    """Put each node (node, team) in a shard; returns node, shard and slot.

    Nodes with the same ``team`` are linked; a null team or a team of one has no links. Row
    counts of shards differ by one at most, and slots count from 0 in each shard.
    """
    buckets = min(10_000, 8 * partitions(nodes))
    nodes = saved(nodes.select("node", "team"))
    teams = nodes.where("team is not null").groupBy("team").count().where("count > 1").select("team")
    linked = saved(nodes.join(teams, "team").withColumn("shard", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int")))
    total = nodes.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]

    for _ in range(ROUNDS):
        room = [q - n for q, n in zip(quota, _count(linked, shards))]
        votes = linked.groupBy("team", "shard").agg(F.count("*").alias("n"))
        # a full shard can keep its members but attract no more
        open_ = votes.withColumn("room", _by_shard(room)).where("room > 0")
        if not linked.isEmpty() and max(room) > 0:
            free = F.lit(max(range(shards), key=lambda s: room[s])).cast("int")
            most = votes.groupBy("team").agg(F.max(F.struct("n", F.xxhash64("team", "shard").alias("o"), "shard")).alias("top"))
            best = open_.groupBy("team").agg(F.max(F.struct("n", F.xxhash64("team", "shard").alias("o"), "shard")).alias("next"))
            wish = most.join(best, "team", "left").select(
                "team", F.col("top.shard").alias("home"), F.coalesce("next.shard", free).alias("goal"))
        else:
            break
        full = [s for s in range(shards) if room[s] <= 0]
        wish = saved(wish)
        movers = linked.join(wish, "team").where(F.col("shard") != F.col("home")).where(F.col("shard") != F.col("goal"))
        if full:  # those who have gathered in a full shard stay there
            movers = movers.where(~F.col("shard").isin(full) | (F.col("home") == F.col("goal")))
        ranked = numbered(movers.select("node", "team", "goal"), "goal", ["team", "node"], "rank", buckets)
        moves = saved(ranked.where(F.col("rank") < F.array(*map(F.lit, room))[F.col("goal")])
                      .select("node", F.col("goal").alias("new")))
        if moves.isEmpty():
            break
        linked = saved(linked.join(moves, "node", "left").select("node", "team", F.coalesce("new", "shard").alias("shard")))

    taken = _count(linked, shards)
    if any(n > q for n, q in zip(taken, quota)):
        linked = saved(numbered(linked, "shard", ["team", "node"], "rank", buckets)
                       .where(F.col("rank") < _by_shard(quota)).select("node", "team", "shard"))
        taken = [min(n, q) for n, q in zip(taken, quota)]
    ends, at = [], 0
    for s in range(shards):
        at += quota[s] - taken[s]
        ends.append(at)
    single = nodes.join(linked.select("node"), "node", "left_anti") \
        .select("node", F.lit(0).alias("all"), F.coalesce(F.col("team").cast("string"), F.col("node").cast("string")).alias("group"))
    single = numbered(single, "all", ["group", "node"], "rank", buckets)
    shard = F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end <= F.col("rank")))
    placed = saved(linked.select("node", "shard").unionByName(single.select("node", shard.cast("int").alias("shard"))))
    return numbered(placed, "shard", ["node"], "slot", buckets)


def shard_documents(documents: DataFrame, shards: int = 16) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot and grown_shard.

    Documents with equal texts are linked; null counts as empty. The law is ``rows``: row
    counts of shards differ by one at most, so ``grown_shard`` is always null. ``size`` is the
    text's bytes in UTF-8 plus 1.
    """
    text = F.coalesce("text", F.lit(""))
    docs = saved(documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                  F.crc32(text).alias("text_crc32"), F.md5(text).alias("team")))
    placed = balanced_shards(docs.select(F.col("doc_id").alias("node"), "team"), shards)
    return docs.join(placed.withColumnRenamed("node", "doc_id"), "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
