"""Merkle manifest of a dataset: a digest for every row, every group and the whole.

The rows of a group are the leaves of its tree, in the order of their ids.  At
every level, runs of ``FANOUT`` nodes are hashed to one node of the next, until
one is left.  The roots of the groups are the leaves of a last tree, whose root
stands for the dataset.  The siblings of a row on the way to the root are its
proof: whoever holds the root can check one row without the others.

Nodes are numbered from one distributed sort.  At each level, lag and lead at
fixed offsets give a node its siblings in the run, and the first node of a run
hashes them to the parent.  A level has a sixteenth of the rows of the one below,
so the loop over levels is short, and no task holds a group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewkit.operators.common import global_rank
from reviewkit.session import written

FANOUT = 16
PROOF = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined parts, in lower-case hex."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                    for t in texts])


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, level: digest(level["left"], node, level["right"]))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings of a proof, level by level."""
    return digest(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""))


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, size, place, digest, ...) with ``run`` and the digests to the ``left`` and ``right`` in it."""
    slot = F.col("place") % FANOUT
    length = F.least(F.lit(FANOUT), F.col("size") - F.col("run") * FANOUT)
    run = Window.partitionBy("tree", "run").orderBy("place")
    left = [F.when(slot >= k, F.lag("digest", k).over(run)).otherwise("") for k in range(FANOUT - 1, 0, -1)]
    right = [F.when(slot + k < length, F.lead("digest", k).over(run)).otherwise("") for k in range(1, FANOUT)]
    return (nodes.withColumn("run", F.floor(F.col("place") / FANOUT))
            .withColumn("left", F.concat(*left)).withColumn("right", F.concat(*right)))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels of the trees whose lowest is ``leaves`` (tree, size, place, digest); a tree ends where its size is 1."""
    levels = [leaves]
    while True:
        parents = written(_with_siblings(levels[-1].where("size > 1")).where(F.col("place") % FANOUT == 0).select(
            "tree", F.ceil(F.col("size") / FANOUT).alias("size"), F.col("run").alias("place"),
            digest(F.col("digest"), F.col("right")).alias("digest")), "manifest-level")
        if parents.isEmpty():
            return levels
        levels.append(parents)


def _tops(levels: list[DataFrame]) -> DataFrame:
    """(tree, digest, level) of the last node of every tree."""
    return reduce(DataFrame.unionByName, [
        nodes.where("size = 1").select("tree", "digest", F.lit(k).alias("level")) for k, nodes in enumerate(levels)])


def _proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest of ``levels`` with ``proof`` and ``top``; ``above`` (tree, level, proof, top) has those of each last node."""
    nodes = None
    for k in range(len(levels) - 1, -1, -1):
        over = above.where(F.col("level") == k).select(
            "tree", F.lit(0).cast("long").alias("run"), F.col("proof").alias("rest"), "top")
        if nodes is not None:
            over = over.unionByName(nodes.select("tree", F.col("place").alias("run"), F.col("proof").alias("rest"), "top"))
        own = F.when(F.col("size") > 1, F.array(F.struct("left", "right"))).otherwise(F.array().cast(PROOF))
        nodes = (_with_siblings(levels[k]).join(over, ["tree", "run"])
                 .withColumn("proof", F.concat(own, "rest")).drop("run", "left", "right", "rest"))
        if k:
            nodes = written(nodes, "manifest-proofs")
    return nodes


def manifest(docs: DataFrame, columns: Sequence[str], id_col: str = "doc_id", group_col: str = "source",
             keep: Sequence[str] = ()) -> DataFrame:
    """(id, leaf, subroot, root, proof, *keep) for every row of ``docs``.

    ``leaf`` is the digest of ``columns``, ``subroot`` that of the row's group,
    ``root`` that of all groups in the order of their names, and ``proof`` the
    siblings on the way, for ``fold``.  The columns ``keep`` are handed on.
    Null ids come first in their group, as does the group without a name, and
    rows with one id are ordered by their digests; equal rows are separate
    leaves.  No rows give no manifest.  Other columns are ignored.
    """
    leaves = written(docs.select(F.col(group_col).alias("group"), F.col(id_col).alias("id"),
                                 row_digest(*[F.col(c) for c in columns]).alias("digest"),
                                 F.struct(F.lit(0), *keep).alias("kept")), "manifest-leaves")
    ranked = global_rank(leaves, [F.asc_nulls_first("group"), F.asc_nulls_first("id"), F.asc("digest")])
    groups = ranked.groupBy(F.col("group").alias("name")).agg(F.min("rank").alias("first"), F.count("*").alias("size"))
    groups = written(global_rank(groups, [F.asc("first")], "tree"), "manifest-groups")
    leaves = written(ranked.join(groups, F.col("group").eqNullSafe(F.col("name"))).select(
        "tree", "size", (F.col("rank") - F.col("first")).alias("place"), "digest", "id", "kept"), "manifest-level")

    levels = _levels(leaves)
    subroots = written(_tops(levels), "manifest-subroots")
    top = _levels(subroots.select(F.lit(0).cast("long").alias("tree"), F.lit(subroots.count()).alias("size"),
                                  (F.col("tree") - 1).alias("place"), "digest", F.col("tree").alias("group"), F.col("level").alias("ends")))
    ends = _tops(top).select("tree", "level", F.array().cast(PROOF).alias("proof"), F.col("digest").alias("top"))
    above = _proofs(top, ends).select(F.col("group").alias("tree"), F.col("ends").alias("level"), "proof",
                                      F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top"))
    return _proofs(levels, written(above, "manifest-proofs")).select(
        F.col("id").alias(id_col), F.col("digest").alias("leaf"), "top.subroot", "top.root", "proof",
        *[F.col("kept").getField(c).alias(c) for c in keep])
