"""Score texts with a probabilistic suffix tree trained on the corpus.

The symbols are the bytes of a text's words, a space between words and a line
feed at the end, so the tree gives every sequence of words a probability,
unseen words included. A context of up to ``depth`` symbols is a state of the
tree if it is frequent enough and if what follows it differs from what follows
its longest proper suffix: a likelihood-ratio test on the divergence of the two
distributions. A symbol's probability comes from the longest suffix of its
history that is a state; a discount on every count is shared out by the shorter ones.

The tree grows with the corpus and stays a table. The distinct sequences of
``depth + 1`` symbols (grams) are joined to it once for their probabilities.

Beside it stands a baseline: a smoothed unigram model of whole words over the
exact counts of all training words. Frequent words and grams are looked up in
memory; all others are joined.

Edge cases: null and empty texts consist of the end alone; repeated rows are
scored one by one; an empty table gives no rows; without training texts all
symbols are equally likely.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import NOT_SPACE, Words, chunks
from tarmac.storage import write_table

SPACE, END = 0x20, 0x0A
#: Kinds of rows: a text, or a word or gram of it to be looked up.
TEXT, WORD, GRAM = range(3)


def _grams(words: Words, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Each symbol with the ``depth`` before it, packed into 64 bits, and the symbols of each text.

    The oldest symbol has the highest bits. Ends stand before the start of a text.
    """
    chunk = words.chunk
    later = np.ones(len(words.starts), bool)
    later[words.bounds[:-1][words.counts > 0]] = False
    data, keep = chunk.data.copy(), NOT_SPACE[chunk.data]
    gaps = words.starts[later] - 1
    data[gaps], keep[gaps] = SPACE, True
    sizes = chunk.per_text(keep)
    # One run of symbols: before each text ``depth`` ends, after it one.
    before, inside, after = np.arange(3, dtype=np.uint8)
    lengths = np.column_stack([np.full_like(sizes, depth), sizes, np.ones_like(sizes)])
    role = np.repeat(np.tile([before, inside, after], chunk.size), lengths.ravel())
    packed = np.full(len(role), END, np.uint64)
    packed[role == inside] = data[keep]
    for known in (1, 2, 4):
        packed[known:] |= packed[:-known] << np.uint64(8 * known)
    packed &= np.uint64((1 << 8 * (depth + 1)) - 1)
    return packed[role != before], sizes + 1


class GramLogs:
    """Log probabilities of some grams, sorted, with a memory of those met last."""

    #: Slots of that memory.
    SLOTS = 1 << 22

    def __init__(self, grams: np.ndarray, logs: np.ndarray):
        self.grams, self.logs = grams, logs
        self.met = np.full(self.SLOTS, 2**64 - 1, np.uint64)
        self.found = np.zeros(self.SLOTS, np.float32)

    def __reduce__(self):
        return GramLogs, (self.grams, self.logs)

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """Log probability of each gram's last symbol after the others; NaN for grams not held."""
        slot = ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)).astype(np.int64)
        found, new = self.found[slot], self.met[slot] != grams
        if new.any():
            fresh, back = np.unique(grams[new], return_inverse=True)
            at = np.minimum(np.searchsorted(self.grams, fresh), max(len(self.grams) - 1, 0))
            logs = np.where(self.grams[at] == fresh, self.logs[at], np.float32(np.nan)) if len(self.grams) else np.full(len(fresh), np.nan, np.float32)
            found[new] = logs[back]
            own = ((fresh * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)).astype(np.int64)
            # Of grams that share a slot the last one stays, with its own value.
            self.met[own] = fresh
            winners = self.met[own] == fresh
            self.found[own[winners]] = logs[winners]
        return found


def _count_grams(docs: DataFrame, training: Column, depth: int) -> DataFrame:
    """(gram, n, learned): occurrences of each gram in all texts and in those to learn from."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["training"].to_numpy(zero_copy_only=False).astype(np.uint64)
            for c in chunks(batch["text"]):
                grams, symbols = _grams(c.split(), depth)
                marked, n = np.unique((grams << np.uint64(1)) | np.repeat(own[c.first : c.first + c.size], symbols), return_counts=True)
                learned = np.where(marked & np.uint64(1), n, 0)
                yield pa.RecordBatch.from_arrays([pa.array((marked >> np.uint64(1)).view(np.int64)), pa.array(n), pa.array(learned)], names=["gram", "n", "learned"])

    counted = docs.select("text", F.coalesce(training, F.lit(False)).alias("training")).mapInArrow(count, "gram long, n long, learned long")
    return write_table(counted.groupBy("gram").agg(F.sum("n").alias("n"), F.sum("learned").alias("learned")), "suffix-grams")


def _context(d: int) -> Column:
    """The last d symbols before a gram's last one, with a leading 1."""
    return F.shiftright("gram", 8).bitwiseAND((1 << 8 * d) - 1).bitwiseOR(1 << 8 * d)


def _steps(grams: DataFrame, depth: int) -> DataFrame:
    """(context, d, next, n): how often each context of up to ``depth`` symbols is followed by each symbol.

    Shorter contexts are counted from the counts of those one symbol longer,
    of which there are ever fewer.
    """
    counts, levels = grams.where("learned > 0").select("gram", F.col("learned").alias("n")), []
    for d in range(depth, -1, -1):
        if d < depth:
            shorter = F.col("gram").bitwiseAND((1 << 8 * (d + 1)) - 1).alias("gram")
            counts = write_table(counts.groupBy(shorter).agg(F.sum("n").alias("n")), "suffix-counts")
        levels.append(counts.select(_context(d).alias("context"), F.lit(d).alias("d"), F.col("gram").bitwiseAND(255).alias("next"), "n"))
    return reduce(DataFrame.union, levels)


def grow_tree(grams: DataFrame, depth: int, least_count: int, least_gain: float) -> DataFrame:
    """The states of the tree as a written table: (context, d, total, counts by next symbol).

    States are followed by at least ``least_count`` symbols, whatever the size
    of the corpus, and gain at least ``least_gain`` nats over their suffix.
    Suffixes of states are states.
    """
    steps = _steps(grams, depth)
    totals = steps.groupBy("context").agg(F.sum("n").alias("total")).where(F.col("total") >= least_count)
    steps = write_table(steps.join(totals, "context"), "suffix-steps")
    suffix = F.expr("CASE WHEN d > 0 THEN (context & (shiftleft(1L, 8 * (d - 1)) - 1)) | shiftleft(1L, 8 * (d - 1)) END")
    parents = steps.select(F.col("context").alias("suffix"), "next", F.col("n").alias("suffix_n"), F.col("total").alias("suffix_total"))
    gain = F.sum(F.col("n") * F.log((F.col("n") / F.col("total")) / (F.col("suffix_n") / F.col("suffix_total"))))
    kept = (
        steps.withColumn("suffix", suffix).join(parents, ["suffix", "next"])
        .groupBy("context", "d").agg(gain.alias("gain")).where(F.col("gain") >= least_gain)
    )
    states = kept.select(F.explode(F.expr(
        "transform(sequence(0, d), k -> (context & (shiftleft(1L, 8 * k) - 1)) | shiftleft(1L, 8 * k))"
    )).alias("context")).union(steps.where("d = 0").select("context")).distinct()
    counts = F.map_from_entries(F.collect_list(F.struct("next", "n")))
    return write_table(steps.join(states, "context", "left_semi").groupBy("context", "d", "total").agg(counts.alias("counts")), "suffix-tree")


def gram_logs(grams: DataFrame, tree: DataFrame, depth: int, discount: float) -> DataFrame:
    """(gram, n, log): each distinct gram joined to the states among its contexts, the shortest first.

    The few states of up to two symbols, which many grams share, are broadcast.
    """
    found = grams.select("gram", "n", F.lit(1 / 256).alias("p"))
    own = F.greatest(F.coalesce(F.col("counts")[F.col("gram").bitwiseAND(255)], F.lit(0)) - discount, F.lit(0.0))
    # What the discount takes from each of a context's next symbols goes to the shorter context.
    p = (own + discount * F.size("counts") * F.col("p")) / F.col("total")
    for d in range(depth + 1):
        states = tree.where(F.col("d") == d).select("context", "total", "counts")
        found = found.withColumn("context", _context(d)).join(F.broadcast(states) if d <= 2 else states, "context", "left")
        found = found.select("gram", "n", F.when(F.col("total").isNull(), F.col("p")).otherwise(p).alias("p"))
    return write_table(found.select("gram", "n", F.log10("p").cast("float").alias("log")), "gram-logs")


def _most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The rows with the largest ``n``, at most ``limit``; rows with about the same ``n`` stay together."""
    size = F.floor(F.log2("n") * 64)
    cut = None
    for r in sorted(counts.groupBy(size.alias("size")).count().collect(), key=lambda r: -r.size):
        limit -= r["count"]
        if limit < 0:
            break
        cut = r.size
    return counts.where(F.lit(False) if cut is None else size >= cut)


def _word_rows(words: Words, hashes: np.ndarray) -> pa.RecordBatch:
    found, n = np.unique(hashes, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["word", "n"])


def score_texts(
    docs: DataFrame, training: Column, depth: int = 6, least_count: int = 20, least_gain: float = 5.0,
    discount: float = 0.7, frequent_words: int = 500_000, frequent_grams: int = 4_000_000,
) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score), log10 probabilities of whole texts.

    ``training``, a condition on ``doc_id``, picks the texts to learn from.
    Tokens are words and one end per text. ``base_score`` sums
    ``log10((c + 1) / (N + V + 1))``. At most ``frequent_words`` counts and the
    probabilities of ``frequent_grams`` grams are held in memory; they only
    save the join, not change the result.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    learned = docs.where(training)
    grams = _count_grams(docs, training, depth)
    logs = gram_logs(grams, grow_tree(grams, depth, least_count, least_gain), depth, discount)
    held = _most_frequent(logs, frequent_grams).select("gram", "log").toArrow()
    order = np.argsort(held["gram"].to_numpy())
    likely = spark.sparkContext.broadcast(GramLogs(held["gram"].to_numpy()[order].view(np.uint64), held["log"].to_numpy()[order]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for c in chunks(batch["text"]):
                words = c.split()
                yield _word_rows(words, words.hashes())

    counts = write_table(learned.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    ends = learned.count()
    all_words = counts.agg(F.count("*").alias("kinds"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    tokens, kinds = ends + all_words.n, all_words.kinds + (ends > 0)
    head = _most_frequent(counts, frequent_words).toArrow()
    words, n = head["word"].to_numpy().view(np.uint64), head["n"].to_numpy()
    order = np.argsort(words)
    frequent = spark.sparkContext.broadcast((words[order], np.log10(n[order] + 1.0)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words, logs = frequent.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for c in chunks(batch["text"]):
                split = c.split()
                owner, h = split.owners(), split.hashes()
                grams, symbols = _grams(split, depth)
                symbol_logs = likely.value.log10(grams)
                unknown = np.flatnonzero(np.isnan(symbol_logs))
                symbol_logs[unknown] = 0
                likelihood = np.add.reduceat(symbol_logs, np.cumsum(symbols) - symbols, dtype=float)
                at = np.minimum(np.searchsorted(known_words, h), max(len(known_words) - 1, 0))
                hit = known_words[at] == h if len(known_words) else np.zeros(len(h), bool)
                sums = np.bincount(owner[hit], logs[at[hit]], c.size)
                known = np.bincount(owner[hit], minlength=c.size)
                # A row per text, then one per remaining word and gram to be looked up by a join.
                rare = np.concatenate([h[~hit], grams[unknown]])
                text = np.concatenate([np.arange(c.size), owner[~hit], np.searchsorted(np.cumsum(symbols), unknown, side="right")])
                pad = np.zeros(len(rare))
                yield pa.RecordBatch.from_arrays([
                    pa.array(row + text), batch["doc_id"].take(pa.array(c.first + text)),
                    pa.array(np.concatenate([row + np.arange(c.size), rare.view(np.int64)])),
                    pa.array(np.repeat(np.array([TEXT, WORD, GRAM], np.int32), [c.size, len(rare) - len(unknown), len(unknown)])),
                    pa.array(np.concatenate([split.counts + 1, pad.astype(np.int64)])),
                    pa.array(np.concatenate([known, pad.astype(np.int64)])),
                    pa.array(np.concatenate([sums, pad])), pa.array(np.concatenate([likelihood, pad])),
                ], names=["row", "doc_id", "key", "kind", "tokens", "known", "logs", "score"])
                row += c.size

    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = docs.mapInArrow(score, f"row long, doc_id {kind}, key long, kind int, tokens long, known long, logs double, score double")
    values = counts.select(F.col("word").alias("key"), F.lit(WORD).alias("kind"), F.log10(F.col("n") + 1.0).alias("value")).union(
        logs.select("gram", F.lit(GRAM), F.col("log").cast("double"))
    )
    end_known = 1 if ends else 0
    found = lambda kind: F.when(F.col("kind") == kind, F.col("value"))
    total = F.sum("logs") + F.coalesce(F.sum(found(WORD)), F.lit(0.0)) + float(np.log10(ends + 1))
    return (
        parts.join(values, ["key", "kind"], "left").groupBy("row", "doc_id").agg(
            F.sum("tokens").alias("n_tokens"),
            (F.sum("known") + F.count(found(WORD)) + end_known).alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            (total - F.sum("tokens") * float(np.log10(tokens + kinds + 1))).alias("base_score"),
            (F.sum("score") + F.coalesce(F.sum(found(GRAM)), F.lit(0.0))).alias("score"),
        ).drop("row")
    )
