"""Join documents whose word n-gram sets have a high Jaccard similarity.

The exact join runs in three steps.

1. Where two sets could meet. Sets of similar size are cut into the same
   number of segments by token hash. Similar sets differ in so few tokens that
   at least one segment must be equal, so sets are routed by the content of
   their segments. Sets that meet nowhere, or in fewer segments
   than similar sets share, have no partner.
2. Signature trees. Sets that met and whose token histograms are close enough,
   directly or through others, form a family.
   A tree of OR-combined bitmaps and size ranges per family finds the similar
   pairs, which are compared token by token. A large family is cut into blocks,
   and every pair of blocks gets a tree of its own.
3. The links, at most one fewer than the sets of a family or pair of blocks,
   are joined to components.

Documents with equal sets are one set throughout, so copies cost nothing.

Edge cases: null texts and texts without words have no n-grams and are linked
with nothing; a text with fewer than ``n`` words is one n-gram; an empty table
gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.graph import connected_components
from tarmac.llm.signature_tree import link_sets
from tarmac.llm.words import Chunk, chunks, mix
from tarmac.operators.joins import join_small
from tarmac.storage import write_table

#: Tokens of a family, or of a block of a large one, that a task holds at once.
BLOCK_TOKENS = 2_000_000
#: Classes of a set's token histogram.
HISTOGRAM = 256
#: Largest group of sets with one segment whose pairs are all looked at.
ALL_PAIRS = 128


def ngram_sets(chunk: Chunk, n: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its word n-grams."""
    words = chunk.split()
    h, bounds = words.hashes(), words.bounds
    rolled = np.zeros(len(h), np.uint64)
    for i in range(n):
        part = np.zeros(len(h), np.uint64)
        part[: len(h) - i] = h[i:]
        rolled = mix(rolled * np.uint64(31) + part)
    found = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= n:
            found.append(np.unique(rolled[a : b - n + 1]))
        elif b > a:
            whole = np.zeros(1, np.uint64)
            for i in range(a, b):
                whole = mix(whole * np.uint64(37) + h[i])
            found.append(whole + np.uint64(b - a))
        else:
            found.append(np.zeros(0, np.uint64))
    return found


def set_key(tokens: np.ndarray) -> int:
    """A hash of a set."""
    return int(mix(np.add.reduce(mix(tokens ^ np.uint64(0x51ED27)), keepdims=True) + np.uint64(len(tokens)))[0].view(np.int64))


class Segments:
    """Segment contents of a set, such that similar sets have one in common.

    A set of ``size`` tokens differs from one at least as large in at most
    ``size * (100 - percent) / percent`` tokens. With ``spare + 1`` more segments
    than that, at least ``spare + 1`` are equal. If all of these are empty, each
    of the sets has as many empty segments as its own size leaves equal; only
    then do empty segments count. They are the same in all sets, so where they
    count too often, unrelated sets meet.
    """

    def __init__(self, percent: int):
        self.percent, self.starts = percent, [1]

    def _classes(self, size: int) -> Iterator[tuple[int, int]]:
        """Number and end of the size classes that can hold this set as the smaller or larger of a pair."""
        while self.starts[-1] <= size:
            self.starts.append(max(self.starts[-1] + 1, self.starts[-1] * 3 // 2))
        smallest = -(-size * self.percent // 100)
        for k in range(len(self.starts) - 1):
            if self.starts[k] <= size and self.starts[k + 1] > smallest:
                yield k, self.starts[k + 1] - 1

    def _cuts(self, tokens: np.ndarray) -> Iterator[tuple[int, int, int, np.ndarray, np.ndarray]]:
        """Per size class its number, its segments, how many of these similar sets share, and each token's hash and segment."""
        for number, largest in self._classes(len(tokens)):
            differ = largest * (100 - self.percent) // self.percent
            if not differ:
                continue  # only equal sets are similar here
            spare = max(1, differ // 8)
            count = differ + 1 + spare
            spread = mix(tokens + np.uint64(number))
            equal = count - min(differ, len(tokens) * (100 - self.percent) // self.percent)
            yield number, count, equal, spread, (spread % np.uint64(count)).astype(np.int64)

    def shared(self, tokens: np.ndarray) -> int:
        """How many segments with tokens a similar set has in common with this one, at least."""
        return max(1, min((equal - np.count_nonzero(np.bincount(at, minlength=count) == 0) for _, count, equal, _, at in self._cuts(tokens)), default=1))

    def keys(self, tokens: np.ndarray) -> np.ndarray:
        found = [np.zeros(0, np.uint64)]
        for number, count, equal, spread, at in self._cuts(tokens):
            sums, sizes = np.zeros(count, np.uint64), np.zeros(count, np.int64)
            np.add.at(sums, at, spread)
            np.add.at(sizes, at, 1)
            keys = mix(sums + np.arange(count, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(number << 40))
            full = sizes > 0
            found.append(keys if np.count_nonzero(~full) >= equal else keys[full])
        return np.concatenate(found)


def token_histogram(tokens: np.ndarray) -> bytes:
    """How many tokens fall into each of ``HISTOGRAM`` classes, up to 255."""
    return np.minimum(np.bincount((tokens >> np.uint64(40)).astype(np.int64) % HISTOGRAM, minlength=HISTOGRAM), 255).astype(np.uint8).tobytes()


def _possible_links(starts: np.ndarray, end: int, sizes: np.ndarray, shapes: np.ndarray, percent: int) -> np.ndarray:
    """Row pairs that chain together all sets of a group that may be similar.

    The histograms of two sets differ by at most the number of tokens that
    only one of them has, which similar sets keep within a share of their
    union.
    """
    found = []
    counts = np.diff(np.concatenate([starts, [end]]))
    for size in np.unique(counts).tolist():
        first = starts[counts == size]
        i, j = np.triu_indices(size, 1)
        for block in range(0, len(first), max(1, 20_000 // max(len(i), 1))):
            some = first[block : block + max(1, 20_000 // max(len(i), 1))]
            a, b = (some[:, None] + i).ravel(), (some[:, None] + j).ravel()
            differ = np.abs(shapes[a].astype(np.int16) - shapes[b]).sum(axis=1, dtype=np.int64)
            # With d tokens in only one of them, the union is (|a| + |b| + d) / 2.
            fits = 200 * differ <= (100 - percent) * (sizes[a] + sizes[b] + differ)
            found.append(np.column_stack([a[fits], b[fits]]))
    return np.concatenate(found) if found else np.zeros((0, 2), np.int64)


def _families(docs: DataFrame, sets: DataFrame, n: int, percent: int) -> DataFrame:
    """(node, component) of the sets that may be similar to another set they meet in enough segments.

    All pairs of a small segment are looked at and counted. A large one holds
    something common; it only joins sets with so many large segments that
    they could meet a similar set in these alone.
    """

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments, seen = Segments(percent), set()
        for batch in batches:
            for c in chunks(batch["text"]):
                keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
                for tokens in ngram_sets(c, n):
                    if not len(tokens) or (own := set_key(tokens)) in seen:
                        continue
                    seen.add(own)
                    keys.append(segments.keys(tokens))
                    owners.append(np.full(len(keys[-1]), own, np.int64))
                if len(seen) > 1_000_000:
                    seen = set()
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(owners))], names=["segment", "set_id"])

    routed = docs.select("text").mapInArrow(route, "segment long, set_id long")
    # Rows with another one ALL_PAIRS places before them tell the large segments, which no task has to hold.
    near = f"lag(set_id) OVER w AS before, lead(set_id) OVER w AS after, lag(set_id, {ALL_PAIRS}) OVER w AS far_before"
    routed.createOrReplaceTempView(view := f"routed_{uuid4().hex}")
    met = docs.sparkSession.sql(f"SELECT segment, set_id, {near} FROM {view} WINDOW w AS (PARTITION BY segment ORDER BY set_id)")
    docs.sparkSession.catalog.dropTempView(view)
    met = write_table(met.where("before != set_id OR after != set_id").drop("after"), "segments")
    large = met.where("far_before IS NOT NULL").select("segment").distinct()
    common = write_table(met.select("segment", "set_id").join(large, "segment", "left_semi").distinct(), "large-segments")
    counts = common.groupBy("set_id").agg(F.count("segment").alias("large"))
    sets = sets.join(counts, "set_id", "left").withColumn("small", (F.col("shared") - F.coalesce("large", F.lit(0))).cast("int"))
    beside = F.lag("set_id").over(Window.partitionBy("segment").orderBy("set_id"))
    chained = common.join(sets.where("small <= 0").select("set_id"), "set_id").select(beside.alias("a"), F.col("set_id").alias("b")).where("a IS NOT NULL")
    met = met.select("segment", "set_id").join(large, "segment", "left_anti")

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links among the sets of each segment, at most ``ALL_PAIRS``, that their token histograms allow."""
        rest = None
        for batch in chain(batches, [None]):
            rows = pa.Table.from_batches([b for b in (rest, batch) if b is not None]) if rest is not None or batch is not None else None
            if rows is None or not rows.num_rows:
                continue
            rows = rows.combine_chunks()
            segment = rows["segment"].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
            # The last segment may go on in the next batch.
            end = len(segment) if batch is None else int(starts[-1])
            rest = rows.slice(end).to_batches()[0] if end < len(segment) else None
            ids, sizes = rows["set_id"].to_numpy()[:end], rows["tokens"].to_numpy()[:end]
            shapes = np.frombuffer(b"".join(rows["histogram"].slice(0, end).to_pylist()), np.uint8).reshape(end, HISTOGRAM)
            a, b = _possible_links(starts[starts < end], end, sizes, shapes, percent).T
            small = rows["small"].to_numpy()[:end]
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b]), pa.array(np.maximum(small[a], small[b]))], names=["a", "b", "small"])

    shaped = met.join(sets.select("set_id", "tokens", "histogram", "small"), "set_id").select("segment", "set_id", "tokens", "histogram", "small")
    compared = shaped.repartition("segment").sortWithinPartitions("segment", "set_id").mapInArrow(possible, "a long, b long, small int")
    often = compared.groupBy("a", "b").agg(F.count("small").alias("met"), F.max("small").alias("small")).where("met >= small")
    return connected_components(often.select("a", "b").union(chained))


def _links(members: DataFrame, n: int, percent: int) -> DataFrame:
    """(a, b) of linked sets; members: (text, set_id, family, tokens), a row per set."""
    sizes = members.groupBy("family").agg(F.ceil(F.sum("tokens") / BLOCK_TOKENS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("set_id", F.lit("block")), F.col("blocks")).cast("int")
    own = members.join(sizes, "family").withColumn("block", block)
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, "block").alias("i"), F.greatest(k, "block").alias("j")))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for c in chunks(batch["text"]):
                rows = batch.slice(c.first, c.size)
                sets = pa.array([s.tobytes() for s in ngram_sets(c, n)], pa.binary())
                yield pa.RecordBatch.from_arrays([rows["family"], rows["set_id"], rows["block"], rows["blocks"], sets], names=["family", "set_id", "block", "blocks", "tokens"])

    def link(group: pa.Table) -> pa.Table:
        ids, block = group["set_id"].to_numpy(), group["block"].to_numpy()
        sets = [np.frombuffer(t.as_buffer(), np.uint64) for t in group["tokens"]]
        across = len(np.unique(block)) > 1
        found = np.array(link_sets(sets, percent, (block != block[0]).astype(int) if across else None), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    return (
        own.select("text", "family", "set_id", "block", "blocks").mapInArrow(tokens, "family long, set_id long, block int, blocks int, tokens binary")
        .withColumn("pair", F.explode(pairs)).groupBy("family", "pair.i", "pair.j").applyInArrow(link, "a long, b long")
    )


def jaccard_components(docs: DataFrame, n: int = 4, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text).

    Documents link when their n-gram sets share at least ``percent`` hundredths
    of their union; a component's id is its smallest doc_id.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = Segments(percent)
        for batch in batches:
            for c in chunks(batch["text"]):
                sets = ngram_sets(c, n)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(c.first, c.size), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                     pa.array([token_histogram(s) for s in sets], pa.binary()), pa.array([segments.shared(s) for s in sets], pa.int32())],
                    names=["doc_id", "n_shingles", "set_id", "histogram", "shared"])

    measured = write_table(docs.mapInArrow(measure, f"doc_id {kind}, n_shingles long, set_id long, histogram binary, shared int"), "ngram-sets")
    sets = measured.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("tokens"), F.first("histogram").alias("histogram"), F.max("shared").alias("shared"))
    families = _families(docs, sets, n, percent).select(F.col("node").alias("set_id"), F.col("component").alias("family"))
    members = write_table(sets.drop("histogram", "shared").join(families, "set_id"), "families")
    components = connected_components(_links(join_small(docs, members, "doc_id", max_rows=4_000_000), n, percent))
    linked = sets.join(components.withColumnRenamed("node", "set_id"), "set_id", "left").select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    first = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = linked.join(first, "component").select("set_id", "component_id")
    return measured.where("set_id IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")).unionByName(
        measured.join(found, "set_id").select("doc_id", "n_shingles", "component_id")
    )
