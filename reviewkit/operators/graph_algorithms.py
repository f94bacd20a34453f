"""Iterative algorithms on the friendship graph, written as DataFrame rounds.

Every round is a handful of joins and grouped aggregates over edge and
vertex tables, so each round is a normal distributed Spark job.  Rounds
that feed later rounds are materialised in the shared checkpoint folder
(``reviewkit.session.cut_lineage``) so plans stay short and a lost executor
recomputes one round, not the whole history.  Convergence tests are small
aggregates returned to the driver (a count or a maximum), never the data.

Skew: hub users are handled by partial aggregation before each shuffle and
by adaptive execution's skew-join splitting in the joins.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewkit.operators.blocks import among, spread, steps
from reviewkit.operators.common import global_rank, top_k
from reviewkit.operators.graph import out_degrees, undirected_edges
from reviewkit.session import cut_lineage, written


def all_nodes(edges: DataFrame) -> DataFrame:
    """(node): every user appearing as source or destination."""
    return (edges.select(F.col("src").alias("node"))
            .union(edges.select(F.col("dst").alias("node"))).distinct())


def simple_directed_edges(edges: DataFrame) -> DataFrame:
    """(src, dst): distinct edges without self-loops."""
    return edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def symmetric_edges(edges: DataFrame) -> DataFrame:
    """(src, dst) in both directions for the simple undirected graph."""
    und = undirected_edges(edges)
    return (und.select(F.col("a").alias("src"), F.col("b").alias("dst"))
            .union(und.select(F.col("b").alias("src"), F.col("a").alias("dst"))))


# Triangles -------------------------------------------------------------------

def triangle_count(edges: DataFrame) -> DataFrame:
    """(n_triangles) of the simple undirected graph.

    Each edge is oriented from the endpoint of lower (degree, id) to the
    higher one.  Every node then has at most sqrt(2m) out-neighbours, hubs
    included.  A triangle is counted at its lowest node u: each pair v, w of
    u's out-neighbours that is also an edge.  So no hub is the key of a join
    that forms pairs, and these number at most m*sqrt(m/2).  Users are numbered
    before, as pairs of numbers are shuffled at less cost than pairs of ids.
    """
    und = written(undirected_edges(edges), "friend-pairs")
    users = written(und.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("d"))
                    .select("node", F.struct("d", F.monotonically_increasing_id().alias("id")).alias("by")), "degrees")
    for end in ("a", "b"):
        und = und.join(users.select(F.col("node").alias(end), F.col("by").alias(f"by_{end}")), end).drop(end)
    o = written(und.select(F.least("by_a", "by_b").getField("id").alias("u"), F.greatest("by_a", "by_b").getField("id").alias("v")),
                "oriented-pairs")
    pairs = o.alias("x").join(o.alias("y"), "u").where("x.v < y.v").select("x.v", F.col("y.v").alias("w"))
    closing = o.select(F.least("u", "v").alias("v"), F.greatest("u", "v").alias("w"))
    return pairs.join(closing, ["v", "w"], "left_semi").agg(F.count("*").alias("n_triangles"))


# Connected components ----------------------------------------------------------

def _large_star(e: DataFrame) -> DataFrame:
    mins = written(e.groupBy("src").agg(F.min("dst").alias("mn")), "least-neighbours")
    m = F.least(F.col("src"), F.col("mn"))
    return (e.join(mins, "src").where(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("a"), m.alias("b")))


def _small_star(e: DataFrame) -> DataFrame:
    lower = e.where(F.col("dst") < F.col("src"))
    mins = written(lower.groupBy("src").agg(F.min("dst").alias("m")), "least-neighbours")
    moved = (lower.join(mins, "src").where(F.col("dst") != F.col("m"))
             .select(F.col("dst").alias("a"), F.col("m").alias("b")))
    centre = mins.select(F.col("src").alias("a"), F.col("m").alias("b"))
    return moved.union(centre)


def _rounds(limit: int | None) -> Iterator[int]:
    """1, 2, 3, ... for loops that end when nothing changes; an error beyond a caller's limit."""
    for number in itertools.count(1):
        if limit is not None and number > limit:
            raise RuntimeError(f"not finished after {limit} rounds; the limit is max_rounds")
        yield number


def _symmetrise(pairs: DataFrame) -> DataFrame:
    return (pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"))
            .union(pairs.select(F.col("b").alias("src"), F.col("a").alias("dst")))
            .where(F.col("src") != F.col("dst")).distinct())


def friend_components(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(node, component): connected components ignoring direction.

    Alternating large-star and small-star rounds (Kiveris et al., 2014)
    turn every component into a star around its smallest id in
    O(log^2 n) rounds; ``component`` is that smallest id.
    """
    e = cut_lineage(symmetric_edges(edges))
    for _ in _rounds(max_rounds):
        nxt = cut_lineage(_symmetrise(_small_star(_symmetrise(_large_star(e)))))
        changed = nxt.join(e, ["src", "dst"], "left_anti").limit(1).count()
        same_size = nxt.count() == e.count()
        e = nxt
        if changed == 0 and same_size:
            break
    centre = e.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("m"))
    nodes = all_nodes(edges)
    return (nodes.join(centre, "node", "left")
            .select("node", F.least(F.col("node"), F.coalesce("m", F.col("node"))).alias("component")))


# Hops from the best-connected user --------------------------------------------

def friend_hops(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(node, hops): directed breadth-first distance from the top out-degree user.

    One join per level from the current frontier; the visited set is
    materialised each level so the plan does not grow with the depth.
    """
    source = top_k(out_degrees(edges), 1, F.desc("degree"), F.asc("node")).select("node")
    e = simple_directed_edges(edges)
    e = cut_lineage(e)
    visited = cut_lineage(source.select("node", F.lit(0).alias("hops")))
    frontier = source
    for level in _rounds(max_rounds):
        nxt = (frontier.join(e, frontier["node"] == e["src"]).select(F.col("dst").alias("node"))
               .distinct().join(visited, "node", "left_anti"))
        nxt = cut_lineage(nxt)
        if nxt.limit(1).count() == 0:
            break
        visited = cut_lineage(visited.union(nxt.select("node", F.lit(level).alias("hops"))))
        frontier = nxt
    return visited.select("node", F.col("hops").cast("int"))


# PageRank ------------------------------------------------------------------------

def friend_pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-9,
                    max_rounds: int | None = None) -> DataFrame:
    """(node, rank): PageRank with dangling users spreading their rank evenly.

    Power iteration on distinct non-loop edges; stops when the largest
    relative change of a rank drops below ``tol``.  Ranks sum to 1.
    """
    names = written(all_nodes(edges).withColumn("id", F.monotonically_increasing_id()), "numbered-users")
    ends = [names.select(F.col("node").alias(end), F.col("id").alias(f"{end}_id")) for end in ("src", "dst")]
    e = written(simple_directed_edges(edges).join(ends[0], "src").join(ends[1], "dst").select("src_id", "dst_id"), "numbered-edges")
    outdeg = e.groupBy(F.col("src_id").alias("id")).agg(F.count("*").alias("outdeg"))
    n = max(1, names.count())
    # Edges and ranks stay where their user's number puts them, so a round moves only what flows along the edges.
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    e = e.repartition(parts, "src_id").persist()
    rank = written(names.select("id").join(outdeg, "id", "left").withColumn("rank", F.lit(1.0 / n)), "ranks")
    dangling = rank.where("outdeg is null").agg(F.sum("rank")).first()[0] or 0.0
    rank, kept = rank.repartition(parts, "id"), None
    for round_no in _rounds(max_rounds):
        flows = (e.join(rank, F.col("src_id") == F.col("id")).groupBy(F.col("dst_id").alias("id"))
                 .agg(F.sum(F.col("rank") / F.col("outdeg")).alias("inflow")))
        new = rank.join(flows, "id", "left").select(
            "id", "outdeg", F.col("rank").alias("old"),
            (F.lit((1 - damping) / n + damping * dangling / n) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"))
        # Every fifth round is saved in the checkpoint folder; those between stay in executor storage.
        new = cut_lineage(new).repartition(parts, "id").persist() if round_no % 5 == 0 else new.persist()
        delta, dangling = new.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")),
                                  F.coalesce(F.sum(F.when(F.isnull("outdeg"), F.col("rank"))), F.lit(0.0))).first()
        if kept is not None:
            kept.unpersist()
        kept, rank = new, new.select("id", "outdeg", "rank")
        if delta is None or delta < tol:
            break
    found = written(rank.join(names, "id").select("node", "rank"), "pagerank")
    for df in (e, kept):
        df.unpersist()
    return found


# Core numbers ---------------------------------------------------------------

def kcore_numbers(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(node, core): core numbers of the simple undirected graph.

    Starts from degrees and repeatedly replaces each node's value by the
    h-index of its neighbours' values (Montresor et al., 2013) until
    nothing changes.  The h-index is taken from a per-node histogram of
    neighbour values capped at the node's own value, so no node's
    neighbour list is ever gathered in one place.
    """
    sym = cut_lineage(symmetric_edges(edges))
    deg = sym.groupBy(F.col("src").alias("node")).agg(F.count("*").alias("core"))
    core = cut_lineage(all_nodes(edges).join(deg, "node", "left")
                       .select("node", F.coalesce("core", F.lit(0)).alias("core")))
    for _ in _rounds(max_rounds):
        own = core.select(F.col("node").alias("src"), F.col("core").alias("own"))
        nb = core.select(F.col("node").alias("dst"), F.col("core").alias("nbv"))
        vals = (sym.join(own, "src").join(nb, "dst")
                .select("src", F.least("nbv", "own").alias("v"))
                .groupBy("src", "v").agg(F.count("*").alias("cnt")))
        w = Window.partitionBy("src").orderBy(F.desc("v")).rowsBetween(Window.unboundedPreceding, 0)
        h = (vals.withColumn("cum", F.sum("cnt").over(w))
             .groupBy(F.col("src").alias("node")).agg(F.max(F.least("v", "cum")).alias("h")))
        new = (core.join(h, "node", "left")
               .select("node", F.coalesce("h", F.lit(0)).cast("bigint").alias("core"),
                       F.col("core").alias("old")))
        new = cut_lineage(new)
        changed = new.where(F.col("core") != F.col("old")).limit(1).count()
        core = new.select("node", "core")
        if changed == 0:
            break
    return core.select("node", F.col("core").cast("int"))


# Friend recommendations ---------------------------------------------------------

HUB_PATHS = 1_000_000     # paths that a task follows at once; a user with more of them is followed alone
BLOCK_EDGES = 2_000_000   # edges that a task holds of each of its two blocks


def _suggested(cell: pa.Table, k: int, hub_paths: int) -> pa.Table:
    """(u, w, n): the best ``k`` candidates of each user among those of one block."""
    a, b = cell["a"].to_numpy(), cell["b"].to_numpy()
    base, listing = int(max(a.max(), b.max())) + 1, cell["listing"].to_numpy()
    edges, second = np.sort((a * base + b)[listing]), np.sort((a * base + b)[~listing])
    (u, v), w = np.divmod(edges, base), second % base
    first = np.searchsorted(second, v * base)
    counts = np.searchsorted(second, (v + 1) * base) - first

    users, starts = np.unique(u, return_index=True)
    if not len(users) or not len(second):
        return pa.table({"u": users[:0], "w": users[:0], "n": users[:0]})
    sizes = np.diff(starts, append=len(u))
    top = np.lexsort((counts, u))[starts + sizes - 1]
    # The largest friend alone gives one common friend at most, so of its list the first k that are new will do.
    listed = np.add.reduceat(among(np.repeat(v[top], sizes) * base + v, second).astype(np.int64), starts)
    needed = np.minimum(counts[top], listed + 1 + k)
    others = counts.copy()
    others[top] = 0

    best = []
    for i, j in steps(np.add.reduceat(others, starts) + needed, hub_paths):
        rows = slice(starts[i], starts[j - 1] + sizes[j - 1])
        of, place = spread(first[rows], others[rows])
        paths = u[rows][of] * base + w[place]
        of, place = spread(first[top[i:j]], needed[i:j])
        sure = users[i:j][of] * base + w[place]
        found, n = np.unique(np.concatenate([paths, sure]), return_counts=True)
        who, candidate = np.divmod(found, base)
        n += among(v[top][np.searchsorted(users, who)] * base + candidate, second)
        n -= among(found, sure)
        new = (who != candidate) & ~among(found, edges)
        who, candidate, n = who[new], candidate[new], n[new]
        order = np.lexsort((-n, who))     # keeps candidates of equal counts in order
        _, begin, many = np.unique(who, return_index=True, return_counts=True)
        kept = order[spread(begin, np.minimum(many, k))[1]]
        best.append((who[kept], candidate[kept], n[kept]))
    return pa.table(dict(zip(("u", "w", "n"), map(np.concatenate, zip(*best)))))


def friend_recommendations(edges: DataFrame, k: int = 5, hub_paths: int = HUB_PATHS, block: int = BLOCK_EDGES) -> DataFrame:
    """(user_id, rank, candidate, n_common): friends-of-friends not yet listed.

    Paths u->v->w are far more than edges, so they are never stored.  Users are
    numbered in the order of their ids and dealt into blocks of about ``block``
    edges, once by what they list and once by who lists them.  A task holds one block
    of each kind, follows the paths from one to the other, and passes on the best
    ``k`` candidates of each user.

    Most paths lead through the friend who lists the most users.  They are only
    followed to candidates that other friends list as well, and to the first ones in
    order, since all others have that one friend in common.
    """
    e = written(simple_directed_edges(edges), "friends")
    names = written(global_rank(all_nodes(e), [F.col("node")], "number"), "numbered-users")
    for end in ("src", "dst"):
        e = e.join(names.select(F.col("node").alias(end), F.col("number").alias(f"{end}_number")), end).drop(end)
    e = written(e.toDF("a", "b"), "numbered-friends")
    blocks = max(1, -(-e.count() // block))

    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    cells = (e.select((F.col("a") % blocks).cast("int").alias("i"), every.alias("j"), F.lit(True).alias("listing"), "a", "b")
             .unionByName(e.select(every.alias("i"), (F.col("b") % blocks).cast("int").alias("j"), F.lit(False).alias("listing"), "a", "b")))
    found = cells.groupBy("i", "j").applyInArrow(lambda cell: _suggested(cell, k, hub_paths), "u long, w long, n long")
    win = Window.partitionBy("u").orderBy(F.desc("n"), F.asc("w"))
    best = found.withColumn("rank", F.row_number().over(win)).where(F.col("rank") <= k)
    return (best.join(names.select(F.col("number").alias("u"), F.col("node").alias("user_id")), "u")
            .join(names.select(F.col("number").alias("w"), F.col("node").alias("candidate")), "w")
            .select("user_id", F.col("rank").cast("int"), "candidate", F.col("n").alias("n_common")))


# Label propagation ------------------------------------------------------------

def label_propagation_communities(edges: DataFrame, rounds: int = 5) -> DataFrame:
    """(node, community): synchronous label propagation on the undirected graph.

    Each round a user adopts the label most frequent among its neighbours
    (ties to the smallest label); users start with their own id.  Label
    counts per (user, label) are partially aggregated, so a hub's
    neighbourhood is summarised map-side.
    """
    sym = cut_lineage(symmetric_edges(edges))
    labels = cut_lineage(all_nodes(edges).select("node", F.col("node").alias("label")))
    for _ in range(rounds):
        msgs = sym.join(labels.select(F.col("node").alias("dst"), "label"), "dst")
        counts = msgs.groupBy("src", "label").agg(F.count("*").alias("cnt"))
        best = counts.groupBy(F.col("src").alias("node")).agg(
            F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("label"))).alias("b"))
        labels = cut_lineage(labels.join(best, "node", "left")
                             .select("node", F.coalesce("b.label", "label").alias("label")))
    return labels.select("node", F.col("label").alias("community"))


# Strongly connected components -------------------------------------------------

def _propagate_min(colour: DataFrame, e: DataFrame, max_rounds: int | None) -> DataFrame:
    """Forward-propagate the minimum colour along edges until stable."""
    for _ in _rounds(max_rounds):
        incoming = (e.join(colour.select(F.col("node").alias("src"), F.col("c").alias("cs")), "src")
                    .groupBy(F.col("dst").alias("node")).agg(F.min("cs").alias("cin")))
        new = (colour.join(incoming, "node", "left")
               .select("node", F.least("c", F.coalesce("cin", "c")).alias("c"), F.col("c").alias("old")))
        new = cut_lineage(new)
        changed = new.where(F.col("c") != F.col("old")).limit(1).count()
        colour = new.select("node", "c")
        if changed == 0:
            break
    return colour


def _on_cycles(e: DataFrame) -> DataFrame:
    """The edges whose start is entered and whose end is left by some edge."""
    return (e.join(e.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
            .join(e.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi").select("src", "dst"))


def _chains(e: DataFrame, max_rounds: int | None) -> DataFrame:
    """(node, start, end) of users with one edge in and one out, by pointer jumping.

    ``start`` and ``end`` are the users between whom the chain of such users runs.
    On a ring of nothing else, both are the ring's smallest id.
    """
    into = e.groupBy(F.col("dst").alias("node")).agg(F.count("*").alias("n_in"), F.min("src").alias("before"))
    out = e.groupBy(F.col("src").alias("node")).agg(F.count("*").alias("n_out"), F.min("dst").alias("after"))
    links = written(into.join(out, "node").where("n_in = 1 and n_out = 1").select("node", "before", "after"), "chain-links")
    inner = links.select(F.col("node").alias("after"), F.lit(True).alias("goes_on"))
    # ``to`` runs ahead to the chain's last link, doubling its distance; ``low`` is the smallest id passed.
    jumps = written(links.join(inner, "after", "left").select(
        "node", F.when(F.col("goes_on"), F.col("after")).otherwise(F.col("node")).alias("to"),
        F.col("node").alias("low"), F.col("goes_on").isNull().alias("ended")), "chain-jumps")
    left = None
    for _ in _rounds(max_rounds):
        ahead = jumps.select(F.col("node").alias("to"), F.col("to").alias("next_to"), F.col("low").alias("next_low"),
                             F.col("ended").alias("next_ended"))
        new = written(jumps.join(ahead, "to").select(
            "node", F.col("next_to").alias("to"), F.least("low", "next_low").alias("low"), F.col("next_ended").alias("ended"),
            (F.col("next_low") < F.col("low")).alias("lower")), "chain-jumps")
        open_links, lower = new.agg(F.count_if(~F.col("ended")), F.count_if(~F.col("ended") & F.col("lower"))).first()
        jumps = new.drop("lower")
        if open_links == 0 or (open_links == left and lower == 0):  # what is open now runs in rings
            break
        left = open_links
    placed = written(links.join(jumps, "node"), "chain-ends")
    heads = placed.join(links.select(F.col("node").alias("before")), "before", "left_anti").select("to", F.col("before").alias("start"))
    tails = placed.where("ended and node = to").select("to", F.col("after").alias("end"))
    return (placed.where("ended").select("node", "to").join(heads, "to").join(tails, "to").select("node", "start", "end")
            .unionByName(placed.where("not ended").select("node", F.col("low").alias("start"), F.col("low").alias("end"))))


def _reaching_smallest(e: DataFrame, max_rounds: int | None) -> DataFrame:
    """(node, component) of the users that reach the smallest id of all that reach them."""
    nodes = all_nodes(e)
    colour = _propagate_min(nodes.select("node", F.col("node").alias("c")), e, max_rounds)
    same = cut_lineage(e.join(colour.select(F.col("node").alias("src"), "c"), "src")
                       .join(colour.select(F.col("node").alias("dst"), "c"), ["dst", "c"]))
    reached = step = cut_lineage(colour.where(F.col("node") == F.col("c")))
    for _ in _rounds(max_rounds):
        step = cut_lineage(same.join(step.withColumnRenamed("node", "dst"), ["dst", "c"])
                           .select(F.col("src").alias("node"), "c").distinct()
                           .join(reached, ["node", "c"], "left_anti"))
        if step.isEmpty():
            break
        reached = cut_lineage(reached.union(step))
    return reached.select("node", F.col("c").alias("component"))


def strong_components(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(node, component): strongly connected components, labelled by smallest id.

    Users without an edge in or out are on no cycle and leave the graph.  A chain
    of users with one edge in and one out becomes a single edge between its two
    ends: its users share a component with the ends if these share one, and are
    alone otherwise.  Long chains and trees therefore end in few rounds.

    What is left is coloured: every user takes the smallest id that can reach it,
    and those that reach this id in turn are its component.  They leave the graph,
    and the rest goes round again.
    """
    e = cut_lineage(simple_directed_edges(edges))
    size = e.count()
    found = cut_lineage(all_nodes(edges).limit(0).select("node", F.col("node").alias("component")))
    folded = []
    for _ in _rounds(max_rounds):
        if size == 0:
            break
        e = cut_lineage(_on_cycles(e))
        chains = written(_chains(e, max_rounds), "chains")
        if not chains.isEmpty():
            folded.append(chains)
            inner = chains.select("node")
            kept = (e.join(inner.withColumnRenamed("node", "src"), "src", "left_anti")
                    .join(inner.withColumnRenamed("node", "dst"), "dst", "left_anti").select("src", "dst"))
            joined = chains.where("start <> end").select(F.col("start").alias("src"), F.col("end").alias("dst"))
            e = cut_lineage(kept.union(joined).distinct())
        before, size = size, e.count()
        if 0 < size == before:
            component = _reaching_smallest(e, max_rounds)
            found = cut_lineage(found.union(component))
            for end in ("src", "dst"):
                e = e.join(component.select(F.col("node").alias(end)), end, "left_anti")
            e = cut_lineage(e.select("src", "dst"))
            size = e.count()
    # Chains that were folded last have their ends settled first.
    for chains in reversed(folded):
        ends = [found.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}")) for end in ("start", "end")]
        of_start, of_end = F.coalesce("of_start", "start"), F.coalesce("of_end", "end")
        settled = chains.join(ends[0], "start", "left").join(ends[1], "end", "left").where(of_start == of_end)
        found = cut_lineage(found.union(settled.select("node", of_start.alias("component"))))
    # A component may be named after any of its users so far, and that user itself may be missing.
    whole = found.union(found.select("component", "component")).distinct()
    names = written(whole.groupBy("component").agg(F.min("node").alias("name")), "component-names")
    named = whole.join(names, "component").select("node", F.col("name").alias("component"))
    return (all_nodes(edges).join(named, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


# DuckDB SQL stating the same results over the raw tables.
TRIANGLE_COUNT_SQL = """
WITH u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM friendships WHERE src <> dst)
SELECT count(*) AS n_triangles FROM u x JOIN u y ON y.a = x.b JOIN u z ON z.a = x.a AND z.b = y.b
"""

FRIEND_RECOMMENDATIONS_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM friendships WHERE src <> dst),
c AS (SELECT a.src AS u, b.dst AS w, count(*) AS n_common FROM e a JOIN e b ON b.src = a.dst
      WHERE b.dst <> a.src AND NOT EXISTS (SELECT 1 FROM e x WHERE x.src = a.src AND x.dst = b.dst)
      GROUP BY 1, 2),
r AS (SELECT u, w, n_common, row_number() OVER (PARTITION BY u ORDER BY n_common DESC, w) AS rank FROM c)
SELECT u AS user_id, CAST(rank AS INTEGER) AS rank, w AS candidate, n_common FROM r WHERE rank <= 5
"""
