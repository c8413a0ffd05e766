"""Pack tokenized documents into fixed-length sequences: concatenate and cut.

All documents form one long run of token ids, cut every ``length`` ids. Each
document's place in the run comes from two passes of prefix sums: tasks sum
the tokens before each document within their partition while tokenizing, and
the totals of the partitions, one row each, give every partition its start.
Nothing is sorted or shuffled but those totals, and only the last sequence
needs padding.

The result has a row per piece, the part of one document within one sequence.

Edge cases: a null or empty text is a document with only the end id; repeated
rows are packed once each; an empty table gives no pieces.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm.words import NOT_SPACE, Chunk, Words, chunks
from tarmac.storage import write_table

#: Distinct words whose ids a worker remembers.
REMEMBERED_WORDS = 2_000_000
#: Words tokenized at once.
NEW_WORDS = 500
#: Pieces cut before their rows are handed on.
ROWS = 200

_LETTER = np.array([97 <= b <= 122 for b in range(256)])
_DIGIT = np.array([48 <= b <= 57 for b in range(256)])
_MARK = np.array([b < 128 and chr(b) in ".,!?%*$&#:;|" for b in range(256)])


def token_words(chunk: Chunk) -> Words:
    """Runs without white space, cut where letters meet marks and around digits.

    Tokenizers never join across these places. Letters are those of ASCII and
    of Latin-1 in UTF-8; other characters are left alone.
    """
    data = chunk.data
    starts = np.zeros(len(data), bool)
    if len(data):
        before, here = data[:-1], data[1:]
        letter = _LETTER[data]
        letter[1:] |= (before == 0xC3) & (here >= 0x80) & (here != 0x97) & (here != 0xB7)
        plain = (data < 0x80)[1:] & (letter[:-1] | (before < 0x80))
        starts[1:] = letter[:-1] & _MARK[here] | _MARK[before] & _LETTER[here] | plain & (_DIGIT[before] | _DIGIT[here])
    return chunk.split(NOT_SPACE, starts)


class WordTokenizer:
    """Token ids of texts for tokenizers that lower-case text, drop white space and mark word ends.

    Such texts can be encoded word by word. Each distinct word of a chunk is
    looked up once by its hash, in arrays that grow with new words.
    """

    def __init__(self, definition: str, dtype: np.dtype):
        self.tokenizer, self.dtype = Tokenizer.from_str(definition), dtype
        suffix = json.loads(definition)["model"].get("end_of_word_suffix") or ""
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        # Known words by hash: where their ids start among all ids, and how many they are.
        self.hashes, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, self.dtype)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each has."""
        ids = self._ids(" ".join(words))
        ends = np.flatnonzero(self.ends[ids])
        if len(ends) == len(words) and all(map(str.isalpha, words)):
            return ids, np.diff(ends, prepend=-1)
        # A word with several ends has to be encoded by itself.
        found = list(map(self._ids, words))
        return np.concatenate(found), np.array(list(map(len, found)))

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Add words, given in the order of their hashes."""
        order = np.argsort([not w.isalpha() for w in words], kind="stable")
        found = [self._encode_words([words[i] for i in order[at : at + NEW_WORDS]]) for at in range(0, len(order), NEW_WORDS)]
        sizes, starts = np.zeros((2, len(words)), np.int64)
        sizes[order] = np.concatenate([n for _, n in found])
        starts[order] = len(self.ids) + np.cumsum(sizes[order]) - sizes[order]
        place = np.searchsorted(self.hashes, hashes)
        self.hashes, self.starts, self.sizes = (
            np.insert(old, place, new) for old, new in ((self.hashes, hashes), (self.starts, starts), (self.sizes, sizes))
        )
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in found)])

    def encode(self, chunk: Chunk, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a chunk, ``end_id`` after each, and how many each text has."""
        words = token_words(chunk)
        distinct, first, word = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED_WORDS:
            self._forget()
        at = np.searchsorted(self.hashes, distinct)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == distinct[known]
        new = np.flatnonzero(~known)
        if len(new):
            data, spans = chunk.data.tobytes(), zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())
            self._learn(distinct[new], [data[a:b].decode() for a, b in spans])
            at = np.searchsorted(self.hashes, distinct)
        row = at[word]
        sizes, owner = self.sizes[row], words.owners()
        counts = np.bincount(owner, sizes, chunk.size).astype(np.int64) + 1
        place = np.arange(int(sizes.sum()))
        ids = np.full(int(counts.sum()), end_id, self.dtype)
        # Each text's ids stand behind one end id for every text before it.
        ids[place + np.repeat(owner, sizes)] = self.ids[place + np.repeat(self.starts[row] - np.cumsum(sizes) + sizes, sizes)]
        return self._with_special_tokens(chunk, ids, counts, end_id)

    def _with_special_tokens(self, chunk: Chunk, ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Special tokens are told apart by case, so texts that may hold one are encoded as they are."""
        raw = chunk.raw
        may = np.flatnonzero((raw[:-1] == ord("<")) & (raw[1:] == ord("|")))
        if not len(may):
            return ids, counts
        parts = np.split(ids, np.cumsum(counts)[:-1])
        for text in np.unique(np.searchsorted(chunk.bounds, may, side="right") - 1).tolist():
            own = raw[chunk.bounds[text] : chunk.bounds[text + 1]].tobytes().decode()
            parts[text] = np.append(self._ids(own), self.dtype.type(end_id))
        return np.concatenate(parts), np.array([len(p) for p in parts], np.int64)


@lru_cache(maxsize=1)
def _tokenizer(definition: str, dtype: str) -> WordTokenizer:
    """One tokenizer per worker process, so that later tasks find the words of earlier ones."""
    return WordTokenizer(definition, np.dtype(dtype))


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """(doc_id, part, before, tokens, ids) with ids as little-endian unsigned integers.

    ``part`` is the partition and ``before`` the tokens ahead of the document
    in it. The table is written, so that both stay as they are if a task is
    run again later.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    dtype = np.dtype("<u2" if Tokenizer.from_str(definition).get_vocab_size() <= 1 << 16 else "<u4")
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, before = _tokenizer(shared.value, dtype.str), TaskContext.get().partitionId(), 0
        for batch in batches:
            for c in chunks(batch["text"]):
                ids, sizes = tokenizer.encode(c, end_id)
                ends = np.cumsum(sizes)
                offsets = np.append(0, ends * dtype.itemsize)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(c.first, c.size), pa.array(np.full(c.size, part, np.int32)), pa.array(before + ends - sizes), pa.array(sizes),
                     pa.Array.from_buffers(pa.large_binary(), c.size, [None, pa.py_buffer(offsets), pa.py_buffer(ids)]).cast(pa.binary())],
                    names=["doc_id", "part", "before", "tokens", "ids"],
                )
                before += int(ends[-1])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, part int, before long, tokens long, ids binary")
    return write_table(found, "tokens")


def pack(docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Pieces of documents: (doc_id, start, length, sequence_id, offset, doc_tokens, continues, ids).

    ``start`` counts the document's ids before the piece, ``offset`` the
    sequence's; ``continues`` marks pieces whose document goes on in the next
    sequence; ``ids`` are little-endian unsigned 32-bit integers.
    """
    tokens = tokenize(docs, tokenizer_file, end_id)
    totals = tokens.groupBy("part").agg(F.sum("tokens").alias("total"))
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per input partition: small enough to order in one task and to broadcast.
    starts = totals.select("part", F.coalesce(F.sum("total").over(ahead), F.lit(0)).alias("part_start"))
    placed = tokens.join(F.broadcast(starts), "part").select(
        "doc_id", "tokens", (F.col("part_start") + F.col("before")).alias("place"), "ids"
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, size = (batch[c].to_numpy() for c in ("place", "tokens"))
            first, last = place // length, (place + size - 1) // length
            pieces = last - first + 1
            row = np.repeat(np.arange(len(size)), pieces)
            sequence = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces) + first[row]
            start = np.maximum(sequence * length - place[row], 0)
            stop = np.minimum((sequence + 1) * length - place[row], size[row])
            offset = place[row] + start - sequence * length
            for at in range(0, len(row), ROWS):
                part = slice(at, at + ROWS)
                ids = []
                for r, a, b in zip(row[part].tolist(), start[part].tolist(), stop[part].tolist()):
                    data = batch["ids"][r].as_buffer()
                    width = data.size // int(size[r])
                    ids.append(np.frombuffer(data, f"<u{width}")[a:b].astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(row[part])), pa.array(start[part]), pa.array((stop - start)[part]), pa.array(sequence[part]),
                     pa.array(offset[part]), pa.array(size[row][part]), pa.array((stop < size[row])[part]), pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "length", "sequence_id", "offset", "doc_tokens", "continues", "ids"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return placed.mapInArrow(
        cut, f"doc_id {kind}, start long, length long, sequence_id long, offset long, doc_tokens long, continues boolean, ids binary"
    )
