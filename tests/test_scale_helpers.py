"""Ranks over many partitions, round limits, empty graphs, and columns bound by position."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewkit.operators import graph_algorithms as GA
from reviewkit.operators.common import global_rank
from reviewkit.operators.profiles import business_rating_drift
from reviewkit.session import cut_lineage, scratch_path
from reviewkit.sources.tables import BUSINESS_SCHEMA, FRIENDSHIP_SCHEMA, read_table


def test_global_rank_keeps_every_row(spark):
    rows = spark.range(0, 70_000, numPartitions=7).select(
        F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 200).alias("payload"))
    ranked = global_rank(rows, [F.asc("key")]).select("key", "rank").collect()
    assert [r["rank"] for r in sorted(ranked)] == list(range(1, 70_001))


def test_round_limits_raise(spark):
    chain = spark.createDataFrame([(f"u{i}", f"u{i + 1}") for i in range(7)], "src string, dst string")
    assert GA.friend_hops(chain).count() == 8
    with pytest.raises(RuntimeError, match="3 rounds"):
        GA.friend_hops(chain, max_rounds=3)


def test_empty_graphs(spark):
    none = spark.createDataFrame([], "src string, dst string")
    assert GA.strong_components(none).count() == 0
    assert GA.friend_pagerank(none).count() == 0


def test_columns_are_bound_by_position(spark):
    path = scratch_path(spark, "renamed")
    spark.createDataFrame([("a", "b")], "from_user string, to_user string").write.parquet(path)
    assert [tuple(r) for r in read_table(spark, path, FRIENDSHIP_SCHEMA).collect()] == [("a", "b")]
    with pytest.raises(ValueError, match="2 columns"):
        read_table(spark, path, BUSINESS_SCHEMA)
    path = scratch_path(spark, "numbers")
    spark.createDataFrame([("a", 1)], "src string, dst int").write.parquet(path)
    with pytest.raises(ValueError, match="dst is int"):
        read_table(spark, path, FRIENDSHIP_SCHEMA)


def test_rating_drift(spark):
    # Reviews made up for the test.
    reviews = spark.sql("""SELECT * FROM VALUES ('b', 'awful place', timestamp'2015-03-01'), ('b', 'fine', timestamp'2015-04-01'),
        ('b', 'good good', timestamp'2016-01-01'), ('b', 'good', null), ('x', 'good', timestamp'2015-01-01'),
        ('n', 'good', timestamp'2015-01-01') AS t(business_id, review_text, review_date)""")
    businesses = spark.createDataFrame([("b", 4.0), ("b", 4.0), ("n", None)], "business_id string, stars double")
    stops = spark.createDataFrame([("the",)], "word string")
    lexicon = spark.createDataFrame([("good", 3), ("awful", -3)], "word string, score int")
    found = {tuple(r) for r in business_rating_drift(businesses, reviews, stops, lexicon).collect()}
    assert found == {("b", 2015, 2, -1.5, 4.0, True), ("b", 2016, 1, 6.0, 4.0, False), ("n", 2015, 1, 3.0, None, None)}


def test_estimated_sizes_do_not_grow_with_rounds(spark):
    rows = spark.range(100).selectExpr("id", "id as value")
    for _ in range(12):
        other = rows.selectExpr("id", "value as other")
        rows = cut_lineage(rows.join(other, "id").selectExpr("id", "value + other as value"))
    assert int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 1 << 40
