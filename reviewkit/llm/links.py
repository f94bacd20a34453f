"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewkit.session import written


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected ``edges`` (a, b): (node, component).

    ``component`` is the smallest node reachable.  Each round links every node
    and its smaller neighbours to the smallest of them, then skips a level of
    parents; the rounds end when every node is linked to a root alone.  A round
    shuffles the remaining edges, never more than there were.
    """
    edges = (edges.where("a is not null and b is not null and a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    edges = written(edges, "edges")
    while True:
        parents = edges.groupBy("a").agg(F.min("b").alias("parent"), F.count("*").alias("n"))
        parents = written(parents, "parents")
        above = parents.select(F.col("a").alias("parent"), F.col("parent").alias("root"))
        left = parents.join(above, "parent", "left").agg(
            F.coalesce(F.sum((F.col("root").isNotNull() | (F.col("n") > 1)).cast("long")), F.lit(0))).first()[0]
        if left == 0:
            return parents.select(F.col("a").alias("node"), F.col("parent").alias("component"))
        # The smaller neighbours of a node meet at the smallest of them ...
        met = (edges.join(parents.where("n > 1").select("a", "parent"), "a")
               .where("b <> parent").select(F.col("b").alias("a"), F.col("parent").alias("b")))
        linked = parents.select("a", F.col("parent").alias("b")).unionByName(met)
        # ... and every link moves up to the parent of its upper end.
        upper = parents.select(F.col("a").alias("b"), F.col("parent").alias("root"))
        edges = written(linked.join(upper, "b", "left")
                        .select("a", F.coalesce("root", "b").alias("b")).where("a <> b").distinct(), "edges")
