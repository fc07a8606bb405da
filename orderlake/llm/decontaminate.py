"""Benchmark items that leaked into documents, found by fingerprints of item-sized windows.

1. Every item has a window size, the largest of ``SIZES`` that leaves room for a document
   window at each fourth word. The 64-bit SimHash of a window adds up its words' hash
   bits. A whole item in a document thus always holds one window that an item window equals.
2. Fingerprints are searched by multi-index hashing: if two differ in at most ``RADIUS`` bits,
   one of their four 16-bit blocks differs in one bit at most. All block values one bit
   around each item's are listed, so no fingerprint within the radius is missed.
3. For each hit, the item is laid over the document's words there, and the weighted Jaccard
   similarity of their five-word shingles decides. A shingle weighs less the more items have it.
4. Items of fewer than ``LEAST_WORDS`` words are too short for windows. They are found by the
   hash of their whole word sequence, which is compared at every word of a document.

In scripts without spaces between words, such as Chinese, Japanese and Thai, each character
counts as a word here; reported places still count the runs between spaces.

Items are taken in blocks of ``ITEMS`` a pass, so their tables have a bounded size.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm import text as tx

STEP = 4
SIZES = np.array([4, 8, 12, 16, 20, 28, 40, 56, 80, 112, 160, 224, 320, 448, 640])
LEAST_WORDS = 7
RADIUS = 7
WIDTH = 5
SIMILARITY = 0.8
ITEMS = 2000
CHUNK = 1 << 12
"""Windows whose sums are made at once: few enough to stay in the processor's cache."""

_BLOCKS = np.arange(4)


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1).view(np.uint16)


def _signs(hashed: np.ndarray) -> np.ndarray:
    """The 64 bits of each word hash as -1 or 1."""
    return (np.unpackbits(hashed.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int8) * 2 - 1)


def _words(part: tx.Slice) -> tuple[tx.Words, np.ndarray, np.ndarray]:
    """The words of a slice, with characters of unspaced scripts as words of their own; for each,
    the run between spaces that it is in; and the first of these runs of each row."""
    w, data = tx.words(part), part.data
    at = np.flatnonzero(data >= 0xE0)
    a, b = data[at], data[np.minimum(at + 1, len(data) - 1)]
    at = at[((a >= 0xE3) & (a <= 0xE9)) | ((a == 0xE2) & (b >= 0xBA))  # Chinese and Japanese
            | ((a == 0xEF) & (((b >= 0xA4) & (b <= 0xAB)) | ((b >= 0xBC) & (b <= 0xBE))))
            | ((a == 0xF0) & (b >= 0xA0) & (b <= 0xB3))
            | ((a == 0xE0) & (b >= 0xB8))  # Thai, Lao and Tibetan
            | ((a == 0xE1) & ((b <= 0x82) | (b == 0x9E) | (b == 0x9F)))]  # Burmese and Khmer
    if not len(at):
        return w, np.arange(len(w.start)), w.first
    after = at + np.where(data[at] == 0xF0, 4, 3)
    start = np.union1d(w.start, np.concatenate([at, after[~np.isin(after, w.end)]]))
    run = np.searchsorted(w.start, start, "right") - 1
    end = np.minimum(np.append(start[1:], len(data)), w.end[run])
    return tx.Words(start, end, np.searchsorted(start, part.offsets)), run, w.first


class Items:
    """Hash tables of a block of items, built once on the driver and sent to every task."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids, self.words, windows, short = [], [], {}, []
        for item, text in items:
            part = next(tx.slices(pa.array([text])))
            hashed = tx.hashes(part, _words(part)[0])
            n = len(hashed)
            if n < LEAST_WORDS:
                if n:
                    short.append((item, hashed))
                continue
            size = int(SIZES[SIZES <= n - STEP + 1].max())
            total = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(_signs(hashed), axis=0, dtype=np.int32)])
            # the first and last windows at each of four places, so that an edit at either end spares some
            places = sorted({*range(STEP), *range(n - size - STEP + 1, n - size + 1)})
            prints = _fingerprints(np.array([total[p + size] - total[p] for p in places]))
            for place, fp in zip(places, prints):
                windows.setdefault(size, []).append((fp, len(self.ids), place))
            self.ids.append(item)
            self.words.append(hashed)
        self.shingles = [set(self._shingles(w)) for w in self.words]
        had = Counter(s for own in self.shingles for s in own)
        self.most = float(np.log1p(len(self.ids)))
        self.weight = {s: float(np.log1p(len(self.ids) / n)) for s, n in had.items()}
        self.tables = {size: self._table(found) for size, found in windows.items()}
        self.short: dict[int, dict[int, list[int]]] = {}
        for item, hashed in short:
            n = len(hashed)
            key = int(tx.shingles(hashed, np.array([0, n]), n)[0][0])
            self.short.setdefault(n, {}).setdefault(key, []).append(len(self.ids))
            self.ids.append(item)

    @staticmethod
    def _shingles(hashed: np.ndarray) -> list[int]:
        return tx.shingles(hashed, np.array([0, len(hashed)]), WIDTH)[0].tolist()

    @staticmethod
    def _table(found):
        """For each 16-bit block: where the windows with a value start in a list of windows."""
        prints = np.array([f[0] for f in found])
        around = np.concatenate([[0], 1 << np.arange(16)]).astype(np.uint16)
        blocks = []
        for b in _BLOCKS:
            value = (prints[:, b, None] ^ around).ravel()
            order = np.argsort(value, kind="stable")
            first = np.searchsorted(value[order], np.arange((1 << 16) + 1))
            blocks.append((first, order // len(around), np.diff(first) > 0))
        return prints, np.array([f[1] for f in found]), np.array([f[2] for f in found]), blocks

    def similarity(self, item: int, hashed: np.ndarray) -> float:
        own, other = self.shingles[item], set(self._shingles(hashed))
        weigh = lambda s: sum(self.weight.get(x, self.most) for x in s)
        return weigh(own & other) / weigh(own | other)

    def hits(self, sums: np.ndarray, whole: np.ndarray, size: int):
        """(window, item, place in the item) for all fingerprints within the radius.

        ``whole`` marks the windows that lie in one document.
        """
        prints, item, place, blocks = self.tables[size]
        mine = _fingerprints(sums)
        for b, (first, listed, filled) in enumerate(blocks):
            value = mine[:, b]
            some = np.flatnonzero(filled[value] & whole)
            value = value[some].astype(np.int64)
            begin = first[value]
            n = first[value + 1] - begin
            window = np.repeat(some, n)
            other = listed[np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())]
            apart = np.bitwise_count(mine.view(np.uint64)[window, 0] ^ prints.view(np.uint64)[other, 0])
            near = apart <= RADIUS
            yield from zip(window[near].tolist(), item[other[near]].tolist(), place[other[near]].tolist())


def _search(items: Items):
    def find(part: tx.Slice):
        w, run, first_run = _words(part)
        hashed = tx.hashes(part, w)
        count = np.diff(w.first) // STEP
        begin = np.concatenate([[0], np.cumsum(count)])
        row = np.repeat(np.arange(part.rows), count)
        start = w.first[row] + STEP * (np.arange(begin[-1]) - begin[row])
        best: dict[tuple[int, int], tuple] = {}
        seen = set()
        last = begin[row + 1]
        for low in range(0, len(start), CHUNK):
            high = min(len(start), low + CHUNK)
            ahead = min(len(start), high + int(max(items.tables, default=0)) // STEP)
            signs = sum(_signs(hashed[start[low:ahead] + k]) for k in range(STEP))
            # sums may wrap around, their differences over a window don't
            total = np.zeros((ahead - low + 1, 64), np.int16)
            np.cumsum(signs, axis=0, dtype=np.int16, out=total[1:])
            for size in items.tables:
                g = size // STEP
                n = min(high - low, ahead - low - g + 1)
                if n <= 0:
                    continue
                whole = np.arange(low + g, low + g + n) <= last[low:low + n]
                for window, item, place in items.hits(total[g:g + n] - total[:n], whole, size):
                    k = low + window
                    r, a = int(row[k]), int(start[k]) - place
                    if (item, a) in seen:
                        continue
                    seen.add((item, a))
                    a, b = max(a, int(w.first[r])), min(a + len(items.words[item]), int(w.first[r + 1]))
                    same = items.similarity(item, hashed[a:b])
                    if same >= SIMILARITY and same > best.get((r, item), (0,))[0]:
                        best[r, item] = (same, a, b)
        for n, known in items.short.items():
            flat, first = tx.shingles(hashed, w.first, n)
            for k in np.flatnonzero(np.isin(flat, np.array(list(known), np.uint64))).tolist():
                r = int(np.searchsorted(first, k, "right")) - 1
                a = int(w.first[r] + k - first[r])
                for item in known[int(flat[k])]:
                    best.setdefault((r, item), (1.0, a, a + n))
        return {(r, item): (same, int(run[a] - first_run[r]), int(run[b - 1] + 1 - first_run[r]))
                for (r, item), (same, a, b) in best.items()}

    def run(batches):
        for batch in batches:
            for part in tx.slices(batch.column("text")):
                found = find(part)
                if found:
                    keys = batch.column("doc_id").slice(part.first, part.rows).to_pylist()
                    yield pa.RecordBatch.from_pylist([
                        {"doc_id": keys[r], "item_id": items.ids[i], "first_word": a, "end_word": b, "similarity": s}
                        for (r, i), (s, a, b) in found.items()], schema=_FOUND)

    return run


_FOUND = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("first_word", pa.int64()),
                    ("end_word", pa.int64()), ("similarity", pa.float64())])


def leaked_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item it holds: doc_id, item_id, first_word, end_word
    and similarity, at the item's most similar place. Clean documents have no row.

    ``benchmark`` has item_id and text. Items of fewer than seven words count where a document has
    them word for word. Null texts and items without words are never reported. Other columns are
    ignored.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    passes = max(1, -(-items.count() // ITEMS))
    found = []
    for n in range(passes):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n).collect()
        found.append(documents.select("doc_id", "text").mapInArrow(
            _search(Items([(r.item_id, r.text) for r in block])),
            "doc_id long, item_id long, first_word long, end_word long, similarity double"))
    return reduce(DataFrame.unionByName, found)


def decontaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    return documents.join(leaked_items(documents, benchmark).select("doc_id").distinct(), "doc_id", "left_anti") \
        .select(*documents.columns)
