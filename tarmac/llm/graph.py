"""Connected components of a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.storage import write_table


def _jump(parents: DataFrame) -> DataFrame:
    """Replace each parent by its own parent, if it has one."""
    above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
    return parents.join(above, "parent", "left").select("node", F.coalesce("above", "parent").alias("parent"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (a, b); a component is its smallest node.

    Every round hangs each node below its smallest neighbour, follows these
    hooks upwards, and contracts the links, so the number of rounds grows with
    the logarithm of the longest path. Rounds are written to the shared folder,
    which keeps the plan short and survives lost executors.
    """
    links = write_table(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    nodes = None
    while not links.isEmpty():
        # Smallest neighbours only: a local minimum has no parent.
        parents = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))
        for _ in range(2):
            parents = _jump(parents)
        parents = write_table(parents, "parents")
        own = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().select("node", F.col("node").alias("component"))
        top = parents.select(F.col("node").alias("component"), "parent")
        nodes = write_table(
            (own if nodes is None else nodes).join(top, "component", "left").select("node", F.coalesce("parent", "component").alias("component")),
            "components",
        )
        for end in ("a", "b"):
            links = links.join(parents.withColumnRenamed("node", end), end, "left").withColumn(end, F.coalesce("parent", end)).drop("parent")
        links = write_table(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    return nodes if nodes is not None else links.select(F.col("a").alias("node"), F.col("b").alias("component"))
