"""Long-form statistics reports: (section, label, item, value) rows.

Each report gathers several operator results into one table that can be
appended to a report folder (``reviewkit.sources.sinks.append_report``)
run after run.  Values are doubles; items name the row's subject.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewkit.operators import businesses as B
from reviewkit.operators import graph as G
from reviewkit.operators import reviews as R
from reviewkit.operators.common import top_k
from reviewkit.session import cut_lineage


def _rows(df: DataFrame, section: str, label: str, item, value) -> DataFrame:
    item_col = F.lit(None).cast("string") if item is None else F.col(item).cast("string")
    return df.select(F.lit(section).alias("section"), F.lit(label).alias("label"),
                     item_col.alias("item"), F.col(value).cast("double").alias("value"))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def review_statistics_report(reviews: DataFrame) -> DataFrame:
    """Reviewers, mean length, top businesses, yearly counts, first and last
    review (as Unix seconds) and the activity-length correlation.

    The texts are decoded once into a compact table of ids, instants and
    byte lengths, written to the shared checkpoint folder; every section
    reads that table instead of the texts.
    """
    reviews = cut_lineage(R.compact_reviews(reviews))
    mean_length = reviews.agg(F.avg("n_bytes").alias("avg_bytes"))
    first = R.first_review(reviews).select(
        "review_id", F.unix_micros("review_date").alias("us"))
    last = R.last_review(reviews).select(
        "review_id", F.unix_micros("review_date").alias("us"))
    return _union([
        _rows(R.distinct_reviewers(reviews), "2a", "distinct_users", None, "n_users"),
        _rows(mean_length.where(F.col("avg_bytes").isNotNull()),
              "2b", "avg_review_length", None, "avg_bytes"),
        _rows(R.top_businesses_by_reviews(reviews, 10), "2c", "top_business", "business_id", "n_reviews"),
        _rows(R.reviews_per_year(reviews), "2d", "reviews_per_year", "year", "n_reviews"),
        _rows(first.withColumn("s", F.col("us") / 1e6), "2e", "first_review", "review_id", "s"),
        _rows(last.withColumn("s", F.col("us") / 1e6), "2e", "last_review", "review_id", "s"),
        _rows(R.activity_length_correlation(reviews), "2f", "pearson_r", None, "pearson_r"),
    ])


def business_statistics_report(businesses: DataFrame) -> DataFrame:
    """Mean stars per city, top categories and postal-code centroids, every group."""
    cent = B.postal_code_centroids(businesses)
    return _union([
        _rows(B.avg_stars_by_city(businesses), "3a", "avg_stars", "city", "avg_stars"),
        _rows(B.top_categories(businesses, 10), "3b", "top_category", "category", "n"),
        _rows(cent, "3c", "centroid_latitude", "postal_code", "latitude"),
        _rows(cent, "3c", "centroid_longitude", "postal_code", "longitude"),
    ])


def friendship_degree_report(edges: DataFrame) -> DataFrame:
    """Top out- and in-degree users, mean degrees and middle degrees.

    The degree table (one row per user and direction) is computed in one
    pass over the edges and written to the shared checkpoint folder; every
    section of the report reads that much smaller table.
    """
    deg = cut_lineage(G.degrees_both_directions(edges))
    out_deg = deg.where(F.col("direction") == "out").select("node", "degree")
    in_deg = deg.where(F.col("direction") == "in").select("node", "degree")
    means = deg.groupBy("direction").agg(F.avg("degree").alias("mean_degree"))
    medians = G.medians_from_degrees(deg)
    top = [F.desc("degree"), F.asc("node")]
    return _union([
        _rows(top_k(out_deg, 10, *top), "4a", "top_out_degree", "node", "degree"),
        _rows(top_k(in_deg, 10, *top), "4a", "top_in_degree", "node", "degree"),
        _rows(means.where(F.col("direction") == "out"), "4b", "mean_out_degree", None, "mean_degree"),
        _rows(means.where(F.col("direction") == "in"), "4b", "mean_in_degree", None, "mean_degree"),
        _rows(medians.where(F.col("direction") == "out"), "4b", "median_out_degree", "node", "half_rank_degree"),
        _rows(medians.where(F.col("direction") == "in"), "4b", "median_in_degree", "node", "half_rank_degree"),
        _rows(medians.where(F.col("direction") == "out"), "4b", "true_median_out_degree", None, "median_degree"),
        _rows(medians.where(F.col("direction") == "in"), "4b", "true_median_in_degree", None, "median_degree"),
    ])
