"""Degree statistics and graph algorithms against plain-Python versions."""

from __future__ import annotations

import random
from collections import Counter

import pandas as pd
import pytest

from reviewkit.operators import graph as G
from reviewkit.operators import graph_algorithms as GA
from reviewkit.session import cut_lineage
from tests import edge_tables as E
from tests import graph_brute as GB
from tests.test_plans import _plan


def _median_rows(spark, degrees):
    edges = [(f"s{i}", f"d{i}_{j}") for i, d in enumerate(degrees) for j in range(d)]
    df = spark.createDataFrame(edges, "src string, dst string")
    return {r.direction: r for r in G.median_degrees(df).collect()}["out"]


def test_median_examples(spark):
    r = _median_rows(spark, [4, 3, 2, 1])
    assert (r.half_rank_degree, r.median_degree, r.node) == (3, 2.5, "s1")
    r = _median_rows(spark, [3, 2, 1])
    assert (r.half_rank_degree, r.median_degree) == (3, 2.0)
    r = _median_rows(spark, [1])
    assert (r.half_rank_degree, r.median_degree, r.node) == (None, 1.0, None)


def test_degrees_on_edge_table(spark):
    e = E.edges(spark)
    assert {(r.node, r.degree) for r in G.out_degrees(e).collect()} == {("a", 3), ("b", 2), ("c", 1)}
    assert {(r.node, r.degree) for r in G.in_degrees(e).collect()} == {("c", 3), ("b", 2), ("d", 1)}
    means = {r.direction: (r.n_nodes, r.mean_degree) for r in G.mean_degrees(e).collect()}
    assert means == {"out": (3, 2.0), "in": (3, 2.0)}
    med = {r.direction: (r.half_rank_degree, r.median_degree) for r in G.median_degrees(e).collect()}
    assert med == {"out": (3, 2.0), "in": (3, 2.0)}
    hist = {(r.direction, r.degree): r.n_nodes for r in G.degree_histogram(e).collect()}
    assert hist == {("out", 3): 1, ("out", 2): 1, ("out", 1): 1, ("in", 3): 1, ("in", 2): 1, ("in", 1): 1}


@pytest.fixture(scope="module")
def odd_edges(spark, odd_dir):
    pdf = pd.read_parquet(f"{odd_dir}/friendships.parquet")
    return list(zip(pdf.src, pdf.dst)), spark.read.parquet(f"{odd_dir}/friendships.parquet")


def test_mutual_and_triangles(odd_edges):
    edges, df = odd_edges
    pairs = {(a, b) for a, b in edges if a != b}
    want = {(min(a, b), max(a, b)) for a, b in pairs if (b, a) in pairs}
    assert {(r.user_a, r.user_b) for r in G.mutual_friendships(df).collect()} == want
    assert GA.triangle_count(df).first().n_triangles == GB.triangles(edges)


def test_triangles_around_hubs_and_odd_edges(spark):
    pick = random.Random(5)
    edges = [(f"u{pick.randrange(40)}", f"u{pick.randrange(40)}") for _ in range(250)]
    edges += [(hub, f"u{i}") for hub in ("hub", "other") for i in range(40)] + [("hub", "other"), ("other", "hub"), ("hub", "hub")]
    odd = [*edges, *edges[:30], (None, "u1"), ("u2", None), (None, None)]
    df = spark.createDataFrame(odd, "src string, dst string")
    assert GA.triangle_count(df).first().n_triangles == GB.triangles(edges) > 100
    assert GA.triangle_count(df.limit(0)).first().n_triangles == 0


def test_triangles_pair_numbers_not_ids(spark, odd_edges):
    plan = _plan(GA.triangle_count(odd_edges[1]))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans and all("bigint" in line and "string" not in line for line in scans)


def test_components(odd_edges):
    edges, df = odd_edges
    got = {r.node: r.component for r in GA.friend_components(df).collect()}
    assert got == GB.components(edges)


def test_strong_components(odd_edges):
    edges, df = odd_edges
    got = {r.node: r.component for r in GA.strong_components(df).collect()}
    assert got == GB.strong_components(edges)


def test_hops(odd_edges):
    edges, df = odd_edges
    out = Counter(a for a, _ in edges)
    source = min(out, key=lambda v: (-out[v], v))
    got = {r.node: r.hops for r in GA.friend_hops(df).collect()}
    assert got == GB.hops(edges, source)


def test_pagerank(odd_edges):
    edges, df = odd_edges
    want = GB.pagerank(edges)
    got = {r.node: r.rank for r in GA.friend_pagerank(df).collect()}
    assert set(got) == set(want)
    assert max(abs(got[v] - want[v]) / want[v] for v in want) < 1e-4
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_a_round_of_pagerank_moves_rows_once(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(GA, "cut_lineage", lambda df: rounds.append(df._jdf.queryExecution().toString()) or cut_lineage(df))
    monkeypatch.setattr(GA, "_rounds", lambda limit: iter([1, 5]))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        GA.friend_pagerank(E.edges(spark))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan, depth, moves = rounds[-1].split("== Physical Plan ==")[1], None, 0
    for line in plan.splitlines():
        at = len(line) - len(line.lstrip(" :+-"))
        if depth is None or at <= depth:   # what is below a stored table is not done again
            depth = at if "InMemoryRelation" in line else None
            moves += "Exchange hashpartitioning" in line
    assert moves == 1


def test_core_numbers(odd_edges):
    edges, df = odd_edges
    got = {r.node: r.core for r in GA.kcore_numbers(df).collect()}
    assert got == GB.core_numbers(edges)


@pytest.mark.parametrize("hub_paths", [0, 20, GA.HUB_PATHS])
def test_recommendations(odd_edges, hub_paths):
    edges, df = odd_edges
    got = {(r.user_id, r.rank): (r.candidate, r.n_common)
           for r in GA.friend_recommendations(df, hub_paths=hub_paths).collect()}
    assert got == GB.recommendations(edges)


def _frame(spark, edges):
    return spark.createDataFrame(pd.DataFrame(edges, columns=["src", "dst"]))


def test_recommendations_through_many_hubs(spark):
    rnd = random.Random(5)
    edges = [(f"u{rnd.randrange(60):02}", f"u{int(60 * rnd.random() ** 3):02}") for _ in range(500)]
    got = {(r.user_id, r.rank): (r.candidate, r.n_common)
           for r in GA.friend_recommendations(_frame(spark, edges), hub_paths=50).collect()}
    assert got == GB.recommendations(edges)


@pytest.mark.parametrize("block", [40, 200])
def test_recommendations_across_blocks(spark, block):
    rnd = random.Random(6)
    edges = [(f"u{rnd.randrange(60):02}", f"u{int(60 * rnd.random() ** 3):02}") for _ in range(500)]
    got = {(r.user_id, r.rank): (r.candidate, r.n_common)
           for r in GA.friend_recommendations(_frame(spark, edges), hub_paths=100, block=block).collect()}
    assert got == GB.recommendations(edges)


def test_recommendations_store_no_paths(spark, monkeypatch):
    stored, written = [], GA.written
    monkeypatch.setattr(GA, "written", lambda df, name: stored.append(written(df, name)) or stored[-1])
    rnd = random.Random(7)
    edges = [(f"h{h}", f"u{u:03}") for h in range(12) for u in rnd.sample(range(300), 200)]
    edges += [(f"u{u:03}", f"h{h}") for u in range(100) for h in rnd.sample(range(12), 4)]
    got = {(r.user_id, r.rank): (r.candidate, r.n_common)
           for r in GA.friend_recommendations(_frame(spark, edges), hub_paths=50).collect()}
    assert got == GB.recommendations(edges)
    assert max(df.count() for df in stored) <= len(edges)


def test_long_chains_and_rings_end_in_few_rounds(spark):
    chain = [(f"c{i * 7919 % 10_000:05}", f"c{(i + 1) * 7919 % 10_000:05}") for i in range(9_999)]
    ring = [(f"r{i:04}", f"r{(i + 1) % 3_000:04}") for i in range(3_000)]
    # A second ring that a chain of 500 users leaves and enters again, and one it never comes back from.
    detour = ([("m0", "m1"), ("m1", "m2"), ("m2", "m0"), ("m0", "a000"), ("a499", "m1"), ("m2", "b000")]
              + [(f"{x}{i:03}", f"{x}{i + 1:03}") for x in "ab" for i in range(499)])
    edges = chain + ring + detour
    got = {r.node: r.component for r in GA.strong_components(_frame(spark, edges), max_rounds=20).collect()}
    assert got == GB.strong_components(edges)


def test_strong_components_of_random_graphs(spark):
    rnd = random.Random(3)
    edges = [(f"{g}-{rnd.randrange(40):02}", f"{g}-{rnd.randrange(40):02}") for g in range(12) for _ in range(30 + 3 * g)]
    got = {r.node: r.component for r in GA.strong_components(_frame(spark, edges)).collect()}
    assert got == GB.strong_components(edges)
