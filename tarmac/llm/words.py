"""Words of many texts at once, as NumPy arrays over Arrow string buffers.

A batch of texts is one contiguous UTF-8 buffer with offsets. Splitting and
hashing run over the whole buffer, so the cost per text is a few array
operations per batch rather than a Python loop per word. Texts are handled
whole; a batch is cut into chunks of whole texts to bound memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once (a longer single text is a chunk of its own).
CHUNK_BYTES = 1 << 20

# A polynomial hash modulo 2**64: one random weight per byte value and
# an odd base, whose inverse makes the hash of a word independent of its place.
_BASE = 0x9E3779B97F4A7C1B
_WEIGHTS = np.random.default_rng(20240229).integers(1, 2**64 - 1, 256, dtype=np.uint64)


def _byte_set(keep) -> np.ndarray:
    return np.array([keep(b) for b in range(256)])


#: Bytes of words that end at white space (space, tab, line feed to carriage return).
NOT_SPACE = _byte_set(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Bytes of words made of ASCII letters and digits and everything beyond ASCII.
ALPHANUMERIC = _byte_set(lambda b: b >= 0x80 or chr(b).isalnum())
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers 0..n of the base and of its inverse, kept for later chunks."""
    if len(_powers[0]) <= n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(n + 1, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class Chunk:
    """Some whole texts of a batch: ``first`` is the row of its first text.

    data     their bytes, ASCII letters lower-cased
    raw      their bytes as they are
    bounds   where each text starts in data, and the end
    """

    def __init__(self, first: int, raw: np.ndarray, bounds: np.ndarray):
        self.first, self.raw, self.bounds = first, raw, bounds
        self.data = _LOWER[raw]

    @property
    def size(self) -> int:
        return len(self.bounds) - 1

    def split(self, word_bytes: np.ndarray = NOT_SPACE, starts: np.ndarray | None = None) -> "Words":
        return Words(self, word_bytes, starts)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """For each text, how many of its bytes are flagged."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


class Words:
    """The words of a chunk: start and end bytes, and the words' range per text.

    ``starts`` flags bytes at which a word starts even if the byte before belongs to one.
    """

    def __init__(self, chunk: Chunk, word_bytes: np.ndarray, starts: np.ndarray | None = None):
        self.chunk = chunk
        self._sums: np.ndarray | None = None
        inside = word_bytes[chunk.data]
        cut = np.zeros(len(inside) + 1, bool)
        cut[chunk.bounds] = True
        if starts is not None:
            cut[:-1] |= starts
        before = np.concatenate([[False], inside[:-1]]) if len(inside) else inside
        after = np.concatenate([inside[1:], [False]]) if len(inside) else inside
        self.starts = np.flatnonzero(inside & (~before | cut[:-1]))
        self.ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
        self.bounds = np.searchsorted(self.starts, chunk.bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first bytes, the same in every process."""
        data = self.chunk.data
        power, inverse = _power_tables(len(data))
        if self._sums is None:
            self._sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(_WEIGHTS[data] * power[: len(data)], dtype=np.uint64, out=self._sums[1:])
        ends = self.ends if prefix is None else np.minimum(self.ends, self.starts + prefix)
        lengths = (ends - self.starts).astype(np.uint64)
        return mix((self._sums[ends] - self._sums[self.starts]) * inverse[self.starts] + lengths)

    def owners(self) -> np.ndarray:
        """The text (counted in the chunk) of each word."""
        return np.repeat(np.arange(self.chunk.size), self.counts)


def hash_words(words: list[str]) -> np.ndarray:
    """The hashes that ``Words.hashes`` gives these words."""
    return np.concatenate([c.split().hashes() for c in chunks(pa.array(words, pa.large_string()))] or [np.zeros(0, np.uint64)])


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut an Arrow string array into chunks of whole texts; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
        to = min(max(to, at + 1), len(texts))
        yield Chunk(at, raw[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to
