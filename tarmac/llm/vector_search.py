"""Approximate nearest neighbours with learned partitions.

A bounded sample of the vectors is linked into a graph of nearest neighbours,
and the graph is cut into parts of about equal size with few links between
them. A multinomial logistic regression learns which part a vector belongs to.
It sorts all vectors into partitions and names, for each query, the partitions
most likely to hold its neighbours; every vector in those is compared exactly.

How many partitions a query visits is measured, not guessed: some queries are
compared with all vectors, and the fewest partitions that hold the wanted share
of their true neighbours are visited.

Equal vectors are searched once and share their answer, and each keeps its
``limit + 1`` smallest ids, more of which can't be among the nearest. Partitions
and their queries are split into blocks of bounded size, so neither a common
vector nor a dense region lands in one task.

Edge cases: vectors take no part that are null, zero, of another length than
most, without an id, or have null or infinite components or NaN; equal products
go by ascending id; repeated rows count once; with fewer vectors than asked
for, all are returned; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.storage import write_table

#: Sampled vectors in a part of the graph.
PART_SIZE = 128
#: Most vectors and most queries in a task's block, and queries multiplied at once.
ROWS, QUERIES, AT_ONCE = 16_384, 16_384, 256
#: Queries compared with all vectors to choose the number of partitions visited.
MEASURED = 256


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def neighbour_graph(spark: SparkSession, vectors: np.ndarray, degree: int) -> np.ndarray:
    """The ``degree`` nearest other vectors of each, found by tasks that hold all of them."""
    shared, degree = spark.sparkContext.broadcast(vectors.astype(np.float32)), min(degree, len(vectors) - 1)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, AT_ONCE):
                rows = batch["id"][at : at + AT_ONCE].to_numpy()
                products = shared.value[rows] @ shared.value.T
                products[np.arange(len(rows)), rows] = -np.inf
                near = np.argpartition(-products, degree - 1, axis=1)[:, :degree]
                yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(list(near), pa.list_(pa.int64()))], names=["id", "near"])

    tasks = -(-len(vectors) // (4 * AT_ONCE))
    found = spark.range(0, len(vectors), 1, tasks).mapInArrow(find, "id long, near array<long>").toArrow().sort_by("id")
    return found["near"].combine_chunks().flatten().to_numpy().reshape(-1, degree)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 10, slack: float = 1.1) -> np.ndarray:
    """A part for each vector, none larger than ``slack`` times the average, with few links cut.

    Halving along the longest axis gives a balanced start. Then vectors move to
    the part most of their neighbours are in, those that gain most first.
    """
    part, groups = np.zeros(len(vectors), int), [(np.arange(len(vectors)), 0, parts)]
    while groups:
        members, first, count = groups.pop()
        part[members] = first
        if count > 1:
            own = vectors[members] - vectors[members].mean(axis=0)
            along = own @ np.linalg.eigh(own.T @ own)[1][:, -1]
            order, left = members[np.argsort(along, kind="stable")], count // 2
            cut = len(members) * left // count
            groups += [(order[:cut], first, left), (order[cut:], first + left, count - left)]
    room = int(np.ceil(slack * len(vectors) / parts)) - np.bincount(part, minlength=parts)
    a, b = np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()
    for _ in range(rounds):
        links = np.zeros((len(vectors), parts), np.int32)
        np.add.at(links, (a, part[b]), 1)
        np.add.at(links, (b, part[a]), 1)
        best = links.argmax(axis=1)
        gain = links.max(axis=1) - links[np.arange(len(part)), part]
        moved = 0
        for i in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())].tolist():
            if room[best[i]] > 0:
                room[best[i]], room[part[i]], part[i], moved = room[best[i]] - 1, room[part[i]] + 1, best[i], moved + 1
        if not moved:
            break
    return part


class Router:
    """Names the partitions most likely to hold a vector's neighbours."""

    def __init__(self, weights: np.ndarray, offsets: np.ndarray):
        self.weights, self.offsets = weights, offsets

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """All partitions for each vector, the likeliest first."""
        return np.argsort(-(vectors @ self.weights.T + self.offsets), axis=1, kind="stable")


def learn_router(spark: SparkSession, sample: np.ndarray, degree: int = 10) -> Router:
    """Cut the sample's neighbour graph into parts and learn to tell them apart."""
    parts = max(1, len(sample) // PART_SIZE)
    if parts == 1:
        return Router(np.zeros((1, sample.shape[1])), np.zeros(1))
    part = balanced_parts(sample, neighbour_graph(spark, sample, degree), parts)
    rows = spark.createDataFrame(pa.table({"vector": pa.array(list(sample)), "part": pa.array(part.astype(float))}))
    rows = rows.select(array_to_vector("vector").alias("features"), "part")
    model = LogisticRegression(labelCol="part", family="multinomial", maxIter=60, regParam=1e-4).fit(rows)
    return Router(model.coefficientMatrix.toArray(), model.interceptVector.toArray())


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the vectors that can be compared."""
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & F.forall("embedding", sound) & F.exists("embedding", lambda x: x != 0))
    length = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("embedding") == (length.length if length else 0))


def best_pairs(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, product) of the ``limit`` nearest vectors of each query, equal ones by smaller id."""
    found, limit = [], min(limit, len(vectors))
    for at in range(0, len(queries) if limit else 0, AT_ONCE):
        some = queries[at : at + AT_ONCE]
        products = some @ vectors.T
        # Rounding depends on a vector's place in a product of matrices, so near ties are computed again one by one.
        least = np.partition(products, -limit, axis=1)[:, -limit]
        query, vector = np.nonzero(products >= (least - 1e-12 * (1 + np.abs(least)))[:, None])
        exact = (some[query] * vectors[vector]).sum(axis=1)
        order = np.lexsort((ids[vector], -exact, query))
        query, vector, exact = query[order], vector[order], exact[order]
        kept = np.arange(len(query)) - np.searchsorted(query, query) < limit
        found.append((query[kept] + at, vector[kept], exact[kept]))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))


def partitions_to_visit(asked: DataFrame, index: DataFrame, router: Router, limit: int, recall: float) -> int:
    """The fewest partitions that hold the share ``recall`` of the true neighbours of some queries."""
    some = matrix(asked.orderBy(F.xxhash64("embedding")).limit(MEASURED).select("embedding").toArrow()["embedding"])
    shared = asked.sparkSession.sparkContext.broadcast(some)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query, row, product = best_pairs(shared.value, matrix(batch["embedding"]), batch["least_id"].to_numpy(), limit + 1)
            yield pa.RecordBatch.from_arrays([pa.array(query), batch["part"].take(pa.array(row)), pa.array(product)], names=["query", "part", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"))
    near = index.select("embedding", "part", F.col("ids")[0].alias("least_id")).mapInArrow(compare, "query long, part int, score double")
    # The nearest of all is the query itself.
    near = near.withColumn("place", F.row_number().over(order)).where(F.col("place").between(2, limit + 1)).select("query", "part").toArrow()
    places = np.argsort(router.order(some), axis=1)[near["query"].to_numpy(), near["part"].to_numpy()]
    return int(np.sort(places)[int(np.ceil(recall * len(places))) - 1]) + 1 if len(places) else 1


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, limit: int = 20, recall: float = 0.97, sample_limit: int = 10_000,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest vectors (integer vec_id, embedding) found for each that meets ``is_query``.

    Near is a large inner product. At most ``sample_limit`` vectors train the
    partitions; all are indexed.
    """
    spark, usable = vectors.sparkSession, usable_vectors(vectors)
    smallest = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = write_table(
        usable.withColumn("place", smallest).where(F.col("place") <= limit + 1).groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")), "vectors"
    )
    sample = matrix(distinct.orderBy(F.xxhash64("embedding")).limit(sample_limit).select("embedding").toArrow()["embedding"])
    router = learn_router(spark, sample)
    shared = spark.sparkContext.broadcast(router)

    def route(visits: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    parts = shared.value.order(matrix(batch["embedding"]))[:, :visits].astype(np.int32)
                    yield batch.append_column("parts", pa.array(list(parts), pa.list_(pa.int32())))

        return run

    kind = distinct.schema["embedding"].dataType.simpleString()
    index = write_table(
        distinct.mapInArrow(route(1), f"embedding {kind}, ids {distinct.schema['ids'].dataType.simpleString()}, parts array<int>")
        .select("embedding", "ids", F.col("parts")[0].alias("part")), "vector-index"
    )
    queries = usable.where(is_query).distinct()
    asked = write_table(queries.select("embedding").distinct().withColumn("query", F.monotonically_increasing_id()), "vector-queries")
    visits = partitions_to_visit(asked, index, router, limit, recall)
    routed = asked.mapInArrow(route(visits), f"embedding {kind}, query long, parts array<int>").select("query", "embedding", F.explode("parts").alias("part"))
    near = _compare(routed, index, limit + 1)
    # An answer has one neighbour more than asked for: the query may be among them.
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    answers = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= limit + 1).groupBy("query").agg(
        F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near")
    )
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, limit)
    return (
        queries.withColumnRenamed("vec_id", "query_id").join(asked.join(answers, "query"), "embedding")
        .select("query_id", F.posexplode(others).alias("at", "n"))
        .select("query_id", (F.col("at") + 1).alias("rank"), "n.vec_id", "n.score")
    )


def _compare(routed: DataFrame, index: DataFrame, limit: int) -> DataFrame:
    """(query, vec_id, score): the nearest vectors of each query in each block of its partitions."""
    blocks = lambda rows, size, name: rows.groupBy("part").agg(F.ceil(F.count("*") / size).cast("int").alias(name))
    # One row per partition, of which there are at most as many as the sample allows.
    sizes = F.broadcast(write_table(blocks(index, ROWS, "row_blocks").join(blocks(routed, QUERIES, "query_blocks"), "part"), "vector-blocks"))
    every, own = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1)), lambda n: F.pmod(F.xxhash64("embedding"), F.col(n)).cast("int")
    keys = ["part", "row_block", "query_block"]
    left = routed.join(sizes, "part").withColumn("query_block", own("query_blocks")).withColumn("row_block", every("row_blocks")).select(*keys, "query", "embedding")
    right = index.join(sizes, "part").withColumn("row_block", own("row_blocks")).withColumn("query_block", every("query_blocks")).select(*keys, "ids", "embedding")

    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        ids = rows["ids"].combine_chunks()
        first = np.array([i[0] for i in ids.to_pylist()], np.int64)
        query, row, product = best_pairs(matrix(queries["embedding"]), matrix(rows["embedding"]), first, limit)
        copies = ids.take(pa.array(row))
        times = copies.value_lengths().to_numpy()
        return pa.table({
            "query": queries["query"].take(pa.array(np.repeat(query, times))), "vec_id": copies.flatten().cast(pa.int64()), "score": np.repeat(product, times),
        })

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, "query long, vec_id long, score double")
