"""Rank documents for text queries by the terms they share.

A task turns its documents into blocks: a table of terms by documents. For
each query, the documents of a block fall into groups with the same mask, one
bit for each of the query's terms that a document holds. A mask's best possible
score follows from the largest share each of its terms has in the block.
Masks are scored from the best possible one down, until none left can enter
the query's list of best documents; such a list goes from block to block and
is all that a task hands on.

Terms are runs of ASCII letters, digits and characters beyond ASCII, with A-Z
lower-cased. A term weighs more the fewer documents hold it, counts less with
every repeat, and less in long documents:

    weight  floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    share   10**9 * tf div (1000 * tf + 12 * m), m = 75 + 25 * n * N div L

with N documents that have terms, L terms in them, n terms in the document, tf
of them this term, and df documents holding it.

Edge cases: null and empty texts have no terms and are never found; a query
without terms finds nothing; equal scores go by ascending ``doc_id``, null
last; a repeated document is ranked once a row, a repeated query (same id and
text) once; queries that share an id but not the text get a ranking each;
empty tables give no rows. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.words import ALPHANUMERIC, Chunk, chunks

#: Cells of a block's table of terms by documents.
CELLS = 1 << 23
#: Documents of a block.
BLOCK_DOCS = 4096
#: Keys of the two totals beside the terms' document counts.
WITH_TERMS, ALL_TERMS = -1, -2
NO_ID = np.iinfo(np.int64).max


def postings(chunk: Chunk, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each text, and (text, term, occurrences) for each term of the vocabulary in it."""
    words = chunk.split(ALPHANUMERIC)
    hashes = words.hashes()
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    hit = vocabulary[at] == hashes
    pairs, times = np.unique(words.owners()[hit] * len(vocabulary) + at[hit], return_counts=True)
    return words.counts, pairs // len(vocabulary), pairs % len(vocabulary), times


def count_documents(docs: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """Documents holding each term (by its place in the vocabulary), and the two totals."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, with_terms, all_terms = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            for c in chunks(batch["text"]):
                sizes, _, terms, _ = postings(c, vocabulary)
                held += np.bincount(terms, minlength=len(vocabulary))
                with_terms += int((sizes > 0).sum())
                all_terms += int(sizes.sum())
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(seen, [WITH_TERMS, ALL_TERMS])), pa.array(np.append(held[seen], [with_terms, all_terms]))], names=["term", "n"]
        )

    rows = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    return {WITH_TERMS: 0, ALL_TERMS: 0} | {r.term: r.n for r in rows}


class Queries:
    """The terms of some queries, and what is needed to score documents for them."""

    def __init__(self, texts: pa.Array):
        self.hashes = [h for c in chunks(texts) for w in [c.split(ALPHANUMERIC)] for h in np.split(w.hashes(), w.bounds[1:-1])]
        self.vocabulary = np.unique(np.concatenate([*self.hashes, np.zeros(0, np.uint64)]))

    def weigh(self, counts: dict[int, int]) -> None:
        """Set each query's terms and their weights, times their repeats in the query."""
        self.documents, self.all_terms = counts[WITH_TERMS], counts[ALL_TERMS]
        weights = np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(self.vocabulary))], np.int64)
        self.terms = []
        for h in self.hashes:
            terms, repeats = np.unique(np.searchsorted(self.vocabulary, h), return_counts=True)
            self.terms.append((terms, weights[terms] * repeats))

    def shares(self, sizes: np.ndarray, times: np.ndarray) -> np.ndarray:
        """What an occurrence count is worth in a document with so many terms."""
        length = 75 + (25 * sizes * self.documents) // self.all_terms
        return (10**9 * times) // (1000 * times + 12 * length)


def masks(present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First document of each distinct mask, and each document's mask; ``present`` has a row per term."""
    bits = np.packbits(present, axis=0)
    bits = np.ascontiguousarray(np.pad(bits, ((0, -len(bits) % 8), (0, 0))).T).view(np.uint64)
    _, first, group = np.unique(bits[:, 0] if bits.shape[1] == 1 else bits, axis=0, return_index=True, return_inverse=True)
    return first, group.ravel()


class Best:
    """The best documents found so far for each query."""

    def __init__(self, queries: Queries, limit: int):
        self.queries, self.limit = queries, limit
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.terms]

    def search(self, ids: np.ndarray, shares: np.ndarray) -> None:
        """Rank a block's documents, given each term's share (rows) in each of them (columns)."""
        most = shares.max(axis=1)
        for q, (terms, weights) in enumerate(self.queries.terms):
            if not most[terms].any():
                continue
            own = shares[terms]
            first, group = masks(own > 0)
            possible = (weights * most[terms]) @ (own[:, first] > 0)
            order = np.argsort(-possible, kind="stable")
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            place = place[group]
            members = np.argsort(place, kind="stable")
            ends = np.cumsum(np.bincount(place, minlength=len(order)))
            done, taken, step = 0, 0, self.limit
            while taken < len(order) and possible[order[taken]] >= max(self._least(q), 1):
                taken = min(taken + step, len(order))
                some = members[done : ends[taken - 1]]
                self._add(q, weights @ own[:, some], ids[some])
                done, step = ends[taken - 1], 2 * step

    def _least(self, q: int) -> int:
        """The score below which a document can't enter the query's full list."""
        scores = self.found[q][0]
        return int(scores[-1]) if len(scores) == self.limit else 0

    def _add(self, q: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= max(self._least(q), 1)
        scores, ids = np.append(self.found[q][0], scores[good]), np.append(self.found[q][1], ids[good])
        best = np.lexsort((ids, -scores))[: self.limit]
        self.found[q] = scores[best], ids[best]


def _best_of_task(batches: Iterator[pa.RecordBatch], queries: Queries, limit: int) -> Best:
    best, terms = Best(queries, limit), len(queries.vocabulary)
    block = max(1, min(BLOCK_DOCS, CELLS // terms))
    shares, ids = np.zeros((terms, block), np.int32), np.zeros(block, np.int64)
    filled = 0
    for batch in batches:
        names = batch["doc_id"].fill_null(NO_ID).to_numpy()
        for c in chunks(batch["text"]):
            sizes, text, term, times = postings(c, queries.vocabulary)
            share = queries.shares(sizes[text], times)
            for at in range(0, c.size, block):
                size = min(block, c.size - at)
                if filled + size > block:
                    best.search(ids[:filled], shares[:, :filled])
                    shares[:], filled = 0, 0
                here = slice(*np.searchsorted(text, [at, at + size]))
                shares[term[here], filled + text[here] - at] = share[here]
                ids[filled : filled + size] = names[c.first + at : c.first + at + size]
                filled += size
    best.search(ids[:filled], shares[:, :filled]) if filled else None
    return best


def rank_documents(docs: DataFrame, queries: DataFrame, limit: int = 20, block_bytes: int = 1 << 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``limit`` best documents (integer doc_id, text) for each query (item_id, text).

    Queries with at most about ``block_bytes`` of text are searched at once;
    more of them take several passes over the documents.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    kind = queries.schema["item_id"].dataType.simpleString()
    asked = queries.select("item_id", "text").where("text IS NOT NULL")
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks, found = max(1, -(-size // block_bytes)), None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().toArrow()
        part = _rank_block(docs, rows, kind, block, limit)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("block", "query").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit).select("item_id", "rank", "doc_id", "score")


def _rank_block(docs: DataFrame, rows: pa.Table, kind: str, block: int, limit: int) -> DataFrame:
    names = rows["item_id"].combine_chunks()
    queries = Queries(rows["text"])
    if len(queries.vocabulary):
        queries.weigh(count_documents(docs, queries.vocabulary))
    shared = docs.sparkSession.sparkContext.broadcast((queries, names))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, names = shared.value
        if not len(queries.vocabulary):
            return
        for q, (scores, ids) in enumerate(_best_of_task(batches, queries, limit).found):
            if len(ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), block)), pa.array(np.full(len(ids), q)), names.take(pa.array(np.full(len(ids), q))),
                     pa.array(ids, mask=ids == NO_ID), pa.array(scores)],
                    names=["block", "query", "item_id", "doc_id", "score"],
                )

    return docs.mapInArrow(run, f"block long, query long, item_id {kind}, doc_id long, score long")
