"""Degree statistics of the directed friendship graph (src -> dst).

Degrees count every edge row: repeated edges and self-loops included, and
users without an edge in a direction are absent from that direction.
Degree counts use partial aggregation, so a user who is the source of a
large share of all edges is summed map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewkit.operators.common import top_k

DIRECTIONS = (("out", "src"), ("in", "dst"))


def _degrees(edges: DataFrame, column: str) -> DataFrame:
    return edges.groupBy(F.col(column).alias("node")).agg(F.count("*").alias("degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """(node, degree): outgoing edge rows per source user."""
    return _degrees(edges, "src")


def in_degrees(edges: DataFrame) -> DataFrame:
    """(node, degree): incoming edge rows per destination user."""
    return _degrees(edges, "dst")


def top_out_degree(edges: DataFrame, k: int = 10) -> DataFrame:
    """The k users with most outgoing edges, ties to the smallest id."""
    return top_k(out_degrees(edges), k, F.desc("degree"), F.asc("node"))


def top_in_degree(edges: DataFrame, k: int = 10) -> DataFrame:
    """The k users with most incoming edges, ties to the smallest id."""
    return top_k(in_degrees(edges), k, F.desc("degree"), F.asc("node"))


def degrees_both_directions(edges: DataFrame) -> DataFrame:
    """(direction, node, degree) for 'out' and 'in' in one pass over the edges."""
    return _both_directions(edges)


def _both_directions(edges: DataFrame) -> DataFrame:
    """(direction, node, degree) for both directions in one pass over the edges."""
    sides = F.explode(F.array(
        F.struct(F.lit("out").alias("direction"), F.col("src").alias("node")),
        F.struct(F.lit("in").alias("direction"), F.col("dst").alias("node")),
    ))
    return (edges.select(sides.alias("s"))
            .groupBy("s.direction", "s.node").agg(F.count("*").alias("degree")))


def mean_degrees(edges: DataFrame) -> DataFrame:
    """(direction, n_nodes, mean_degree): edge rows over users with an edge that way."""
    return (_both_directions(edges).groupBy("direction")
            .agg(F.count("*").alias("n_nodes"), F.avg("degree").alias("mean_degree")))


def degree_histogram(edges: DataFrame) -> DataFrame:
    """(direction, degree, n_nodes): how many users have each degree."""
    return (_both_directions(edges).groupBy("direction", "degree")
            .agg(F.count("*").alias("n_nodes")))


def median_degrees(edges: DataFrame) -> DataFrame:
    """(direction, node, half_rank_degree, median_degree).

    ``half_rank_degree`` is the degree at 1-based position floor(n/2) when
    the n degrees are ordered descending (null for n = 1), and ``node`` the
    smallest id with that degree; ``median_degree`` is the ordinary median.

    Everything is computed from the degree histogram: E edges allow at most
    about sqrt(2E) distinct degrees, so the windows below run over a small
    table rather than over all users.
    """
    return medians_from_degrees(_both_directions(edges))


def medians_from_degrees(deg: DataFrame) -> DataFrame:
    """``median_degrees`` from a (direction, node, degree) table."""
    hist = (deg.groupBy("direction", "degree")
            .agg(F.count("*").alias("cnt"), F.min("node").alias("min_node")))
    by_dir = Window.partitionBy("direction")
    desc_run = Window.partitionBy("direction").orderBy(F.desc("degree")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    asc_run = Window.partitionBy("direction").orderBy(F.asc("degree")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    h = (hist.withColumn("n", F.sum("cnt").over(by_dir))
         .withColumn("desc_hi", F.sum("cnt").over(desc_run))
         .withColumn("asc_hi", F.sum("cnt").over(asc_run)))
    h = h.withColumn("desc_lo", F.col("desc_hi") - F.col("cnt") + 1)
    h = h.withColumn("asc_lo", F.col("asc_hi") - F.col("cnt") + 1)
    half = F.floor(F.col("n") / 2)
    # Ascending positions of the middle values: (n+1)/2 rounded down and up.
    lo_pos = F.floor((F.col("n") + 1) / 2)
    hi_pos = F.floor(F.col("n") / 2) + 1
    h = h.select(
        "direction", "degree", "min_node", "n",
        ((half >= 1) & (F.col("desc_lo") <= half) & (half <= F.col("desc_hi"))).alias("is_half"),
        ((F.col("asc_lo") <= lo_pos) & (lo_pos <= F.col("asc_hi"))).alias("is_lo"),
        ((F.col("asc_lo") <= hi_pos) & (hi_pos <= F.col("asc_hi"))).alias("is_hi"),
    )
    out = h.groupBy("direction").agg(
        F.max(F.when(F.col("is_half"), F.struct("degree", "min_node"))).alias("half"),
        F.max(F.when(F.col("is_lo"), F.col("degree"))).alias("lo"),
        F.max(F.when(F.col("is_hi"), F.col("degree"))).alias("hi"),
    )
    return out.select(
        "direction",
        F.col("half.min_node").alias("node"),
        F.col("half.degree").alias("half_rank_degree"),
        ((F.col("lo") + F.col("hi")) / 2).cast("double").alias("median_degree"),
    )


def mutual_friendships(edges: DataFrame) -> DataFrame:
    """(user_a, user_b), user_a < user_b, for pairs listing each other.

    Each edge is keyed by its unordered pair and marked with its direction;
    a pair is mutual when both directions occur.  One shuffle, no self-join.
    """
    e = edges.where(F.col("src") != F.col("dst"))
    a = F.least("src", "dst")
    b = F.greatest("src", "dst")
    forward = F.col("src") < F.col("dst")
    return (e.groupBy(a.alias("user_a"), b.alias("user_b"))
            .agg(F.max(forward.cast("int")).alias("f"), F.min(forward.cast("int")).alias("r"))
            .where((F.col("f") == 1) & (F.col("r") == 0))
            .select("user_a", "user_b"))


def undirected_edges(edges: DataFrame) -> DataFrame:
    """(a, b) with a < b: the simple undirected graph of the friendships."""
    e = edges.where(F.col("src") != F.col("dst"))
    return e.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


# DuckDB SQL stating the same results over the raw tables.
OUT_DEGREES_SQL = "SELECT src AS node, count(*) AS degree FROM friendships GROUP BY src"

IN_DEGREES_SQL = "SELECT dst AS node, count(*) AS degree FROM friendships GROUP BY dst"

TOP_OUT_DEGREE_SQL = f"SELECT * FROM ({OUT_DEGREES_SQL}) ORDER BY degree DESC, node LIMIT 10"

TOP_IN_DEGREE_SQL = f"SELECT * FROM ({IN_DEGREES_SQL}) ORDER BY degree DESC, node LIMIT 10"

_BOTH_SQL = f"""
SELECT 'out' AS direction, node, degree FROM ({OUT_DEGREES_SQL})
UNION ALL SELECT 'in' AS direction, node, degree FROM ({IN_DEGREES_SQL})
"""

MEAN_DEGREES_SQL = f"""
SELECT direction, count(*) AS n_nodes, avg(degree) AS mean_degree FROM ({_BOTH_SQL}) GROUP BY direction
"""

DEGREE_HISTOGRAM_SQL = f"""
SELECT direction, degree, count(*) AS n_nodes FROM ({_BOTH_SQL}) GROUP BY direction, degree
"""

MEDIAN_DEGREES_SQL = f"""
WITH d AS ({_BOTH_SQL}),
o AS (SELECT direction, node, degree,
             row_number() OVER (PARTITION BY direction ORDER BY degree DESC, node) AS pos,
             count(*) OVER (PARTITION BY direction) AS n FROM d),
h AS (SELECT direction, degree FROM o WHERE pos = n // 2)
SELECT m.direction,
       (SELECT min(node) FROM d WHERE d.direction = m.direction AND d.degree = h.degree) AS node,
       h.degree AS half_rank_degree,
       CAST(m.med AS DOUBLE) AS median_degree
FROM (SELECT direction, median(degree) AS med FROM d GROUP BY direction) m
LEFT JOIN h USING (direction)
"""

MUTUAL_FRIENDSHIPS_SQL = """
SELECT DISTINCT f.src AS user_a, f.dst AS user_b FROM friendships f
JOIN friendships g ON g.src = f.dst AND g.dst = f.src
WHERE f.src < f.dst
"""
