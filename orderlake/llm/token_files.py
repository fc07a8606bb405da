"""Token ids in files that give quick access to single documents.

A data set is a folder of shards in Parquet, written by Spark and so readable from any
store that Spark reads. Shards follow each other in ascending doc_id order. A row is a
block of documents:

* ``first_id`` and ``last_id``: the block's range, by which Parquet skips other blocks;
* ``ids``, ``counts`` and ``offsets``: each document's doc_id, number of token ids, and the
  place of its frame in ``frames``; ``offsets`` has one number more, the end;
* ``frames``: one zstandard frame per document, so one document is read by
  decompressing its own few bytes;
* ``dictionary``: hash of the shared dictionary, which makes short frames small;
* ``shard`` and ``before``: the shard's number, and its ids before this block.

``dictionary`` beside the shards holds the dictionary itself and the width of an id.
"""

from __future__ import annotations

import hashlib
import json
import struct
import unicodedata
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm import text as tx
from orderlake.llm.store import partitions

DICTIONARY_DOCS = 2000
"""Documents that the dictionary is trained on, chosen by a hash of their doc_id."""
DICTIONARY_BYTES = 64 * 1024
DICTIONARY_TEXT = 20_000
"""Bytes of serialized ids that one training document gives at most."""
BLOCK_DOCS = 1024
BLOCK_BYTES = 4 << 20
CACHED_WORDS = 1_200_000
"""Distinct words whose ids a Python worker remembers, about 150 MB; then it starts anew."""

# white space outside ASCII's six characters; pattern libraries don't agree about it, nor about
# characters that are new in Unicode
_ODD_SPACE = regex.compile("[\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200b\u2028\u2029\u202f\u205f\u3000]")
# the words of byte-level vocabularies; no token spans two of them
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones for themselves."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def _disputed(word: str) -> bool:
    return bool(_ODD_SPACE.search(word)) or not word.isascii() and any(unicodedata.category(c) == "Cn" for c in word)


class WordEncoder:
    """Byte-level BPE that encodes each distinct word once.

    Words repeat far more often than they are new, and a new one goes straight to the
    library's model. That is several times faster than encoding whole texts, with the same
    ids. The library encodes a text whole if it holds a special token's string or characters
    that might be cut differently, or if the vocabulary doesn't cut words in the usual way.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        parts = json.loads(self.tokenizer.to_str())
        cut = parts["pre_tokenizer"] or {}
        self.usual = (cut.get("type"), cut.get("use_regex"), cut.get("add_prefix_space")) == ("ByteLevel", True, False) \
            and parts["normalizer"] is None and parts["truncation"] is None
        self.known: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        ids = [t.id for t in self.model.tokenize(word.encode().decode("latin-1").translate(self.letters))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        if not self.usual or any(s in text for s in self.special):
            return self._whole(text)
        found = _WORDS.findall(text)
        new = set(found).difference(self.known)
        if any(map(_disputed, new)):  # such words are never kept, so they are noticed each time
            return self._whole(text)
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known, new = {}, set(found)
        for word in new:
            self.known[word] = self._word(word)
        return b"".join(map(self.known.__getitem__, found))


@cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python process, which later tasks go on using."""
    return WordEncoder(path)


def train_dictionary(documents: DataFrame, tokenizer: str, end_id: int) -> bytes:
    """A zstandard dictionary from the ids of DICTIONARY_DOCS documents; empty if they are too few."""
    rows = documents.orderBy(F.xxhash64("doc_id")).select("doc_id").limit(DICTIONARY_DOCS)
    texts = documents.join(F.broadcast(rows), "doc_id", "left_semi") \
        .select(F.substring(F.coalesce("text", F.lit("")), 1, DICTIONARY_TEXT).alias("text")).toLocalIterator()
    encoder = word_encoder(tokenizer)
    samples = [_narrow(encoder.encode(r.text) + end_id.to_bytes(4, "little"))[:DICTIONARY_TEXT] for r in texts]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _narrow(ids: bytes) -> bytes:
    """32-bit ids in 16 bits each where all fit; the frame's first byte tells which."""
    values = np.frombuffer(ids, "<u4")
    return b"\2" + values.astype("<u2").tobytes() if values.max(initial=0) < 1 << 16 else b"\4" + ids


def _widen(data: bytes) -> bytes:
    return np.frombuffer(data, "<u2", offset=1).astype("<u4").tobytes() if data[0] == 2 else data[1:]


_BLOCK = pa.schema([("first_id", pa.int64()), ("last_id", pa.int64()), ("ids", pa.list_(pa.int64())),
                    ("counts", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("frames", pa.binary()),
                    ("dictionary", pa.string()), ("shard", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64())])
_BLOCK_DDL = ("first_id long, last_id long, ids array<long>, counts array<long>, offsets array<long>, "
              "frames binary, dictionary string, shard int, before long, n_ids long")


def _writer(tokenizer: str, end_id: int, dictionary: bytes):
    name, end = hashlib.sha256(dictionary).hexdigest(), end_id.to_bytes(4, "little")

    def write(batches):
        shard, before = TaskContext.get().partitionId(), 0
        encoder = word_encoder(tokenizer)
        packer = zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        ids, counts, frames, size = [], [], [], 0

        def block():
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in frames])]).tolist()
            return pa.RecordBatch.from_pylist([{
                "first_id": ids[0], "last_id": ids[-1], "ids": ids, "counts": counts, "offsets": offsets,
                "frames": b"".join(frames), "dictionary": name, "shard": shard, "before": before,
                "n_ids": sum(counts)}], schema=_BLOCK)

        for batch in batches:
            for part in tx.slices(batch.column("text")):
                keys = batch.column("doc_id").slice(part.first, part.rows).to_pylist()
                for row, key in enumerate(keys):
                    made = encoder.encode(part.text(row).decode()) + end
                    ids.append(key)
                    counts.append(len(made) // 4)
                    frames.append(packer.compress(_narrow(made)))
                    size += len(frames[-1])
                    if len(ids) >= BLOCK_DOCS or size >= BLOCK_BYTES:
                        yield block()
                        before += sum(counts)
                        ids, counts, frames, size = [], [], [], 0
        if ids:
            yield block()

    return write


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text, append ``end_id``, and write the folder ``path`` described above.

    ``tokenizer`` is a file of the tokenizers library that every executor can read. A null
    text counts as empty, so it is stored as its end id alone. Repeated doc_ids keep a row each.
    """
    docs = documents.select("doc_id", "text")
    dictionary = train_dictionary(docs, tokenizer, end_id)
    spark = documents.sparkSession
    docs.repartitionByRange(partitions(documents), "doc_id").sortWithinPartitions("doc_id") \
        .mapInArrow(_writer(tokenizer, end_id, dictionary), _BLOCK_DDL) \
        .write.option("compression", "none").parquet(f"{path}/shards")
    spark.createDataFrame([(hashlib.sha256(dictionary).hexdigest(), bytearray(dictionary))], "hash string, data binary") \
        .write.parquet(f"{path}/dictionary")


def _dictionary(spark: SparkSession, path: str) -> tuple[str, bytes]:
    row = spark.read.parquet(f"{path}/dictionary").first()
    return row.hash, bytes(row.data)


def unpack(dictionary: bytes):
    """A function from a frame to its ids as little-endian 32-bit numbers."""
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    return lambda frame: _widen(reader.decompress(frame))


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[int] | None:
    """The token ids of one document: reads the block that holds it and unpacks one frame."""
    name, dictionary = _dictionary(spark, path)
    at = F.array_position("ids", F.lit(doc_id)).cast("int")
    row = spark.read.parquet(f"{path}/shards").where(F.col("first_id") <= doc_id).where(F.col("last_id") >= doc_id) \
        .where(at > 0).select("dictionary", F.expr("offsets[int(array_position(ids, %d)) - 1]" % doc_id).alias("a"),
                              F.expr("offsets[int(array_position(ids, %d))]" % doc_id).alias("b"), "frames") \
        .select("dictionary", F.expr("substring(frames, int(a) + 1, int(b - a))").alias("frame")).first()
    if row is None:
        return None
    if row.dictionary != name:
        raise ValueError("the shards were written with another dictionary")
    return np.frombuffer(unpack(dictionary)(bytes(row.frame)), "<u4").tolist()


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document, from the files: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` covers its ids as
    little-endian unsigned 32-bit numbers.
    """
    _, dictionary = _dictionary(spark, path)
    shards = spark.read.parquet(f"{path}/shards")
    # one number per shard, however many documents there are
    sizes = {r.shard: r.n for r in shards.groupBy("shard").agg(F.sum("n_ids").alias("n")).collect()}
    start, total = {}, 0
    for shard in sorted(sizes):
        start[shard], total = total, total + sizes[shard]

    def read(batches):
        ids_of = unpack(dictionary)
        for batch in batches:
            for row in batch.to_pylist():
                counts, off, data = np.array(row["counts"]), row["offsets"], row["frames"]
                at = start[row["shard"]] + row["before"] + np.cumsum(counts) - counts
                crc = [zlib.crc32(ids_of(data[a:b])) for a, b in zip(off[:-1], off[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], pa.int64()), pa.array(at), pa.array(counts), pa.array(crc, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return shards.select("shard", "before", "ids", "counts", "offsets", "frames") \
        .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
