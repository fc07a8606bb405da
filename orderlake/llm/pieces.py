"""Reproducibly sampled SentencePiece segmentations, and their lossless decoding.

A text can be cut into vocabulary pieces in many ways. The lattice of all ways is weighed by
the pieces' probabilities, which fall with their rank in the vocabulary. Sums over all paths
are filtered forward through the lattice; then a path is sampled backward, piece by piece, by
random numbers that depend on the row's key alone. The same row thus always gets the same
segmentation, wherever and however often it is encoded.

No piece has a space after another character, so the lattice falls apart at the start of
each run of spaces. Each distinct part is filtered once for all its occurrences, and all occurrences
are sampled at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm import text as tx

LONG_PART = 48
"""Longer parts without a space are cut where no piece lies across, which keeps the lattice small."""
RESCALED = 16
"""Bytes after which the sums of a long part are scaled again, so that they stay in range."""
SHARPNESS = 1.5
"""Exponent of the pieces' probabilities: the higher, the fewer and longer the pieces."""

_SPACE = 32
_CODES = tx.stream(256, 21)
_SHORT = np.uint64(48)
_NEXT_PART = tx.stream(1, 23) | np.uint64(1)
_PER_BYTE = 1e4
"""Every path of a part has the same number of bytes, so a factor for each byte changes no choice."""


class Pieces:
    """The vocabulary as arrays. Bytes that no piece covers have pieces of their own."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.bytes = [b""] * size
        plain = []
        for i in range(size):
            if model.is_byte(i):
                self.bytes[i] = bytes([int(model.id_to_piece(i)[3:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.bytes[i] = model.id_to_piece(i).replace("▁", " ").encode()
                plain.append(i)
        single = {self.bytes[i]: i for i in range(size) if model.is_byte(i)}
        self.byte_id = np.array([single[bytes([b])] for b in range(256)], np.int32)
        rank = {i: n for n, i in enumerate(plain)}
        self.tables = []
        self.longest = max(len(self.bytes[i]) for i in plain)
        self.factors = tx.stream(self.longest, 22) | np.uint64(1)
        for n in range(1, self.longest + 1):
            own = [i for i in plain if len(self.bytes[i]) == n and b" " not in self.bytes[i].lstrip(b" ")]
            data = np.frombuffer(b"".join(self.bytes[i] for i in own), np.uint8).reshape(len(own), n)
            keys = (_CODES[data] * self.factors[:n][::-1]).sum(axis=1, dtype=np.uint64)
            order = np.argsort(keys)
            near = np.zeros(1 << 16, bool)
            near[keys >> _SHORT] = True
            weight = np.array([(1 / (rank[i] + 3)) ** SHARPNESS for i in own]) * _PER_BYTE ** n
            self.tables.append((keys[order], np.array(own, np.int32)[order], weight[order], near))
        self.sizes = np.array([len(x) for x in self.bytes])
        self.places = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(self.bytes), np.uint8)

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Whether each byte starts a new part: no piece holds it and the byte before it."""
        codes, key = _CODES[data], np.zeros(len(data), np.uint64)
        inside = np.zeros(len(data) + 1, np.int64)
        for n, (keys, _, _, near) in enumerate(self.tables[:len(data)], 1):
            key = key[min(n - 1, 1):] + codes[:len(data) - n + 1] * self.factors[n - 1]  # by the piece's last byte
            some = np.flatnonzero(near[key >> _SHORT])
            if n > 1 and len(some):
                some = some[keys[np.minimum(np.searchsorted(keys, key[some]), len(keys) - 1)] == key[some]]
                inside[some + 1] += 1
                inside[some + n] -= 1
        return np.cumsum(inside)[:-1] == 0

    def lattice(self, data: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each byte of distinct parts and each length of a piece that ends with it: the
        probability of that length or a smaller one, and the piece's id.

        The parts come longest first, and ``data`` has the first bytes of all parts, then the
        second bytes and so on. So each step works on whole runs of memory.
        """
        n = np.searchsorted(-size, -np.arange(1, size[0] + 1), "right")
        first = np.concatenate([[0], np.cumsum(n)])
        chance = np.empty((len(data), self.longest), np.float32)
        ids = np.full((len(data), self.longest), -1, np.int32)
        ids[:, 0] = self.byte_id[data]
        codes, before = _CODES[data], [np.ones(n[0])]
        for depth, count in enumerate(n):
            here = slice(first[depth], first[depth] + count)
            key, total = np.zeros(count, np.uint64), np.zeros(count)
            up_to = np.empty((self.longest, count))
            for length in range(1, self.longest + 1):
                if length <= depth + 1:
                    back = first[depth - length + 1]
                    key += codes[back:back + count] * self.factors[length - 1]
                    earlier = before[depth - length + 1]
                    if length == 1:
                        total += earlier[:count] * (1e-9 * _PER_BYTE)
                    keys, own, gain, near = self.tables[length - 1]
                    some = np.flatnonzero(near[key >> _SHORT])
                    if len(some):
                        at = np.minimum(np.searchsorted(keys, key[some]), len(keys) - 1)
                        hit = keys[at] == key[some]
                        some, at = some[hit], at[hit]
                        ids[here.start + some, length - 1] = own[at]
                        if length == 1:
                            total[some] = 0
                        total[some] += gain[at] * earlier[some]
                up_to[length - 1] = total
            chance[here] = (up_to / total).T
            before.append(total)
            if depth >= LONG_PART - 1 and depth % RESCALED == RESCALED - 1:
                scale = 1 / total
                for back in range(max(0, len(before) - self.longest), len(before)):
                    before[back] = before[back][:count] * scale
        return chance, ids

    def encode(self, part: tx.Slice, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sampled piece ids of all rows, and the rows' offsets. A space is put before every
        text that isn't empty, as the library does."""
        full = np.diff(part.offsets) > 0
        data = np.insert(part.data, part.offsets[:-1][full], _SPACE)
        off = part.offsets + np.concatenate([[0], np.cumsum(full)])
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(part.rows + 1, np.int64)
        begins = np.zeros(len(data) + 1, bool)
        begins[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        begins[off] = True
        start = np.flatnonzero(begins[:-1])
        size = np.diff(start, append=len(data))
        long = size > LONG_PART
        if long.any():
            start = np.union1d(start, np.concatenate(
                [a + np.flatnonzero(self.cuts(data[a:a + n])) for a, n in zip(start[long], size[long])]))
            size = np.diff(start, append=len(data))
        places, luck_of_step = tx.stream(size.max(), 24) | np.uint64(1), tx.stream(size.max(), 25)
        left = np.arange(len(data)) - np.repeat(start, size)
        name = tx.mix(np.add.reduceat(_CODES[data] * places[left], start) + size.astype(np.uint64))
        _, first, same = np.unique(name, return_index=True, return_inverse=True)
        order = np.argsort(-size[first], kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        first, place = first[order], place[same]
        deep = np.searchsorted(-size[first], -np.arange(1, size.max() + 1), "right")
        level = np.concatenate([[0], np.cumsum(deep)])
        flat = np.concatenate([start[first[:n]] + depth for depth, n in enumerate(deep)])
        chance, ids = self.lattice(data[flat], size[first])

        row = np.searchsorted(off, start, "right") - 1
        seed = tx.mix(keys[row] + (np.arange(len(start)) - np.searchsorted(start, off)[row]).astype(np.uint64) * _NEXT_PART)
        todo, rest = np.arange(len(start)), size.copy()
        parts, steps, made = [], [], []
        step = 0
        while len(todo):
            luck = (tx.mix(seed[todo] ^ luck_of_step[step]) >> np.uint64(40)).astype(np.float32) / (1 << 24)
            here = level[rest[todo] - 1] + place[todo]
            length = np.minimum((chance[here] <= luck[:, None]).sum(axis=1), self.longest - 1)
            piece = ids[here, length]
            lost = piece < 0  # rounding at the upper end
            length[lost], piece[lost] = 0, ids[here[lost], 0]
            parts.append(todo)
            steps.append(np.full(len(todo), step))
            made.append(piece)
            rest[todo] -= length + 1
            todo = todo[rest[todo] > 0]
            step += 1
        parts, steps = np.concatenate(parts), np.concatenate(steps)
        count = np.bincount(parts, minlength=len(start))
        last = np.cumsum(count)
        out = np.empty(len(parts), np.int32)
        out[last[parts] - 1 - steps] = np.concatenate(made)
        return out, np.concatenate([[0], last])[np.searchsorted(start, off)]

    def decode(self, ids: np.ndarray, first: np.ndarray) -> pa.Array:
        """The texts of rows of ids, without the space before them."""
        size = self.sizes[ids]
        ends = np.cumsum(size)
        data = self.data[np.repeat(self.places[ids] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
        off = np.concatenate([[0], ends])[first]
        full = np.diff(off) > 0
        data = np.delete(data, off[:-1][full])
        off = off - np.concatenate([[0], np.cumsum(full)])
        return pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(off.astype(np.int64)), pa.py_buffer(data))


def encode(documents: DataFrame, model: str, seed: int = 0) -> DataFrame:
    """doc_id, text and ids: a sampled segmentation of each text.

    ``model`` is a SentencePiece file with byte pieces that every executor can read. A null or
    empty text has no ids. Rows with the same doc_id, text and ``seed`` get the same ids.
    """
    def run(batches):
        pieces = Pieces(model)
        for batch in batches:
            for part in tx.slices(batch.column("text")):
                keys = batch.column("doc_id").slice(part.first, part.rows)
                salt = tx.mix(keys.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
                              + np.uint64(seed))
                ids, first = pieces.encode(part, salt)
                yield pa.RecordBatch.from_arrays(
                    [keys, batch.column("text").slice(part.first, part.rows), tx.lists(ids, first)], ["doc_id", "text", "ids"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, text string, ids array<int>")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """The rows of ``encoded`` with a column ``decoded``, the text that ``ids`` stands for."""
    def run(batches):
        pieces = Pieces(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                ids = rows.column("ids")
                size = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
                first = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
                texts = pieces.decode(ids.flatten().to_numpy(), first).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns, texts], [*rows.schema.names, "decoded"])

    return encoded.mapInArrow(run, encoded.withColumn("decoded", F.lit("")).schema)
