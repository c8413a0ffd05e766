"""Find passages of benchmark items in documents: a prefix-filtered set join.

A document is contaminated where it holds ``window`` consecutive words of an
item. All words of a window must occur, so one of them is a sufficient filter
prefix: the rarest over all documents. Where a document has that word, the
window can only start a known number of words earlier; starts outside the
document are dropped (length and position bounds), and the others are compared
word by word.

Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z
lower-cased. An item with fewer words than a window is one window.

Edge cases: null and empty texts have no words and no hits; items without
words match nothing; repeated items are reported by each of their ids; an
empty benchmark leaves all documents clean; an empty table gives no rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from tarmac.llm.words import ALPHANUMERIC, chunks

FOUND = [
    StructField("n_words", LongType()),
    StructField("n_hit", LongType()),
    StructField("hit_words", BinaryType()),
    StructField("item_ids", ArrayType(StringType())),
]


class WindowIndex:
    """Distinct windows of some items, ordered by their rarest word."""

    def __init__(self, items: list[tuple[str, np.ndarray]], length: int, frequency: dict[int, int]):
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, words in items:
            for at in range(max(1, len(words) - length + 1) if len(words) else 0):
                owners[tuple(words[at : at + length].tolist())].add(item)
        rows = []
        for words, names in owners.items():
            shift = min(range(len(words)), key=lambda i: (frequency.get(words[i], 0), words[i], i))
            rows.append((words[shift], shift, words, sorted(names)))
        rows.sort(key=lambda r: (r[0], r[1], r[2]))
        self.rarest = np.array([r[0] for r in rows], np.uint64)
        self.shift = np.array([r[1] for r in rows], np.int64)
        self.length = np.array([len(r[2]) for r in rows], np.int64)
        self.words = np.zeros((len(rows), length), np.uint64)
        for i, r in enumerate(rows):
            self.words[i, : len(r[2])] = r[2]
        self.items = [r[3] for r in rows]

    def occurrences(self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First words and numbers of the windows that occur; a word's text spans starts..ends."""
        low, high = (np.searchsorted(self.rarest, hashes, side=s) for s in ("left", "right"))
        at = np.flatnonzero(high > low)
        times = (high - low)[at]
        place = np.repeat(at, times)
        window = np.arange(len(place)) - np.repeat(np.cumsum(times) - times, times) + low[place]
        first = place - self.shift[window]
        fits = (first >= starts[place]) & (first + self.length[window] <= ends[place])
        first, window = first[fits], window[fits]
        for i in range(self.words.shape[1]):
            inside = i < self.length[window]
            same = ~inside | (hashes[np.minimum(first + i, len(hashes) - 1)] == self.words[window, i])
            first, window = first[same], window[same]
        return first, window


def _item_words(rows: list) -> list[tuple[str, np.ndarray]]:
    found = []
    for c in chunks(pa.array([r.text for r in rows], pa.large_string())):
        words = c.split(ALPHANUMERIC)
        for i, h in enumerate(np.split(words.hashes(), words.bounds[1:-1])):
            found.append((rows[c.first + i].item_id, h))
    return found


def word_frequency(docs: DataFrame, words: np.ndarray) -> dict[int, int]:
    """How often each of ``words`` (sorted hashes) occurs over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for batch in batches:
            for c in chunks(batch["text"]):
                h = c.split(ALPHANUMERIC).hashes()
                at = np.minimum(np.searchsorted(words, h), len(words) - 1)
                total += np.bincount(at[words[at] == h], minlength=len(words))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["word", "n"])

    if not len(words):
        return {}
    rows = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {int(words[r.word]): r.n for r in rows}


def _mark(docs: DataFrame, index: WindowIndex) -> DataFrame:
    """``docs`` with the columns of ``FOUND``, added to those of an earlier block."""
    shared = docs.sparkSession.sparkContext.broadcast(index)
    names = [f.name for f in FOUND]
    own = [f for f in docs.schema.fields if f.name not in names]
    again = "hit_words" in docs.columns
    schema = StructType([*own, *FOUND])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            n_words, n_hit, bits, items = [], [], [], []
            for c in chunks(batch["text"]):
                words = c.split(ALPHANUMERIC)
                bounds, owner = words.bounds, words.owners()
                first, window = index.occurrences(words.hashes(), bounds[:-1][owner], bounds[1:][owner])
                edges = np.zeros(len(owner) + 1, np.int64)
                np.add.at(edges, first, 1)
                np.add.at(edges, first + index.length[window], -1)
                hit = np.cumsum(edges[:-1]) > 0
                found: dict[int, set[str]] = defaultdict(set)
                for text, w in set(zip(owner[first].tolist(), window.tolist())):
                    found[text].update(index.items[w])
                for i in range(c.size):
                    marks, names_here = hit[bounds[i] : bounds[i + 1]], found.get(i, set())
                    if again and (old := batch["hit_words"][c.first + i].as_py()):
                        marks = marks | np.unpackbits(np.frombuffer(old, np.uint8), count=len(marks)).astype(bool)
                        names_here = names_here | set(batch["item_ids"][c.first + i].as_py())
                    n_words.append(len(marks))
                    n_hit.append(int(marks.sum()))
                    bits.append(np.packbits(marks).tobytes() if n_hit[-1] else b"")
                    items.append(sorted(names_here))
            yield pa.RecordBatch.from_arrays(
                [*(batch[f.name] for f in own), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(bits, pa.binary()),
                 pa.array(items, pa.list_(pa.string()))], names=schema.names)

    return docs.mapInArrow(run, schema)


def mark_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 8 << 20) -> DataFrame:
    """``docs`` with n_words, n_hit (words inside any window found), hit_words (one bit per word) and item_ids.

    The windows of at most about ``block_bytes`` of item text are sent to all
    tasks at once; a larger benchmark is handled in several such blocks, each
    against all documents.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // block_bytes))
    found = docs.drop(*(f.name for f in FOUND))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().collect()
        index = _build_index(docs, rows, window)
        found = _mark(found, index)
    return found


def _build_index(docs: DataFrame, rows: list, window: int) -> WindowIndex:
    words = _item_words(rows)
    vocabulary = np.unique(np.concatenate([*(h for _, h in words), np.zeros(0, np.uint64)]))
    return WindowIndex(words, window, word_frequency(docs, vocabulary))
