"""Document fingerprints: the smallest hashes of a text's word shingles.

A sketch is a sorted array of the ``k`` smallest distinct shingle hashes. The
sketch of a union is the ``k`` smallest of both sketches, so parts of a
document, or of a corpus, can be sketched apart and merged. Two sketches
estimate how much two texts resemble each other, how much of one the other
contains, and how many distinct shingles a text has; below ``k`` shingles all
three are exact.

Everything here is a column expression of Spark's own functions.

Edge cases: null texts count as empty; a text without words has an empty
sketch, which resembles another empty one fully and anything else not at all;
a text with fewer words than a shingle is one shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.ranking import with_rank

#: Hashes per sketch and words per shingle.
SIZE, WORDS = 128, 5
_HASHES = 1 << 32


def sketch(text: Column, k: int = SIZE, n: int = WORDS) -> Column:
    """The ``k`` smallest distinct 32-bit hashes of the text's ``n``-word shingles."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        rolled = F.transform(F.sequence(F.lit(0), F.size(h) - n), lambda i: F.shiftrightunsigned(F.xxhash64(*(F.get(h, i + j) for j in range(n))), 32))
        return F.when(F.size(h) >= n, rolled).when(F.size(h) > 0, F.array(F.shiftrightunsigned(F.xxhash64(h), 32))).otherwise(F.array().cast("array<bigint>"))

    # A lambda's argument is computed once, however often it is used.
    found = F.transform(F.array(hashes), shingles)[0]
    return F.slice(F.sort_array(F.array_distinct(found)), 1, k)


def merge(a: Column, b: Column, k: int = SIZE) -> Column:
    """The sketch of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SIZE) -> Column:
    """Estimated Jaccard similarity of the shingle sets (0 to 1)."""
    both = merge(a, b, k)
    common = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(common / F.size(both))


def distinct_shingles(a: Column, k: int = SIZE) -> Column:
    """Estimated number of distinct shingles."""
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) * F.lit(float(_HASHES)) / (F.element_at(a, -1) + 1))


def containment(a: Column, b: Column, k: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has (0 to 1)."""
    common = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """The sketch as a string: its hashes in order, separated by spaces."""
    return F.array_join(a.cast("array<string>"), " ")


def compare_with_edits(docs: DataFrame, k: int = SIZE, n: int = WORDS) -> DataFrame:
    """How fingerprints react to an edit that replaces the last third of each text.

    The replacement is the start of the next document in descending order of
    doc_id (after the last comes the first). Returns (doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next).
    ``doc_id`` is a key; of rows that repeat one, every pair of copies meets.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranked = with_rank(docs.select("doc_id", F.char_length("text").cast("long").alias("n_chars")), F.desc("doc_id"))
    total = ranked.count()
    before = ranked.select(F.expr(f"(rank + 1) % {max(total, 1)}").alias("rank"), F.col("doc_id").alias("edited_id"), F.floor(F.col("n_chars") / 3).cast("int").alias("third"))
    heads = docs.join(ranked.select("doc_id", "rank").join(before, "rank"), "doc_id").select(
        F.col("edited_id").alias("doc_id"), "third", F.substring("text", F.lit(1), F.col("third")).alias("head"), sketch(F.col("text"), k, n).alias("next_sketch")
    )
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - F.col("third")), F.col("head"))
    both = docs.join(heads, "doc_id").select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2(edited.cast("binary"), 256).alias("edited_sha256"),
        F.transform(F.array(F.struct(sketch(F.col("text"), k, n).alias("own"), sketch(edited, k, n).alias("edited"), "next_sketch")), lambda s: F.struct(
            as_text(s["own"]).alias("fingerprint"), as_text(s["edited"]).alias("edited_fingerprint"),
            resemblance(s["own"], s["edited"], k).alias("near_edited"), resemblance(s["own"], s["next_sketch"], k).alias("near_next"),
        ))[0].alias("found"),
    )
    return both.select("doc_id", "n_chars", "edited_sha256", "found.*")
