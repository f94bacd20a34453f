"""Bounded-error estimates and samples of review and graph statistics.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-
Khanna summaries; both are mergeable, so they are built per partition and
combined after the shuffle with state that does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewkit.functions.decode import utf8_length
from reviewkit.operators.graph import _both_directions

QUANTILES = (0.5, 0.9, 0.99)
# Relative standard deviation of the sketches: 1% for one global count, 1.5%
# (8,192 registers per group) for a count per business.
GLOBAL_RSD = 0.01
GROUP_RSD = 0.015
# Rank accuracy of approximate percentiles: 1 / 10,000 of the population.
QUANTILE_ACCURACY = 10_000


def approx_distinct_reviewers(reviews: DataFrame) -> DataFrame:
    """(n_users): estimated distinct non-null user ids."""
    return reviews.agg(F.approx_count_distinct("user_id", GLOBAL_RSD).cast("double").alias("n_users"))


def approx_business_reviewers(reviews: DataFrame) -> DataFrame:
    """(business_id, n_reviewers): estimated distinct reviewers per business."""
    return (reviews.groupBy("business_id")
            .agg(F.approx_count_distinct("user_id", GROUP_RSD).cast("double").alias("n_reviewers")))


def _quantile_rows(df: DataFrame, value: str, name: str, *keys: str) -> DataFrame:
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    est = F.percentile_approx(value, list(QUANTILES), QUANTILE_ACCURACY)
    return (df.groupBy(*keys).agg(est.alias("_v"))
            .select(*keys, F.explode(F.arrays_zip(qs.alias("q"), F.col("_v").alias(name))).alias("z"))
            .select(*keys, F.col("z.q").alias("q"), F.col(f"z.{name}").cast("bigint").alias(name)))


def approx_review_length_quantiles(reviews: DataFrame) -> DataFrame:
    """(q, length_bytes) for the median, 90th and 99th percentile of text length."""
    lengths = reviews.select(utf8_length("review_text").alias("n")).where(F.col("n").isNotNull())
    return _quantile_rows(lengths, "n", "length_bytes")


def approx_degree_quantiles(edges: DataFrame) -> DataFrame:
    """(direction, q, degree) for the median, 90th and 99th percentile degree."""
    return _quantile_rows(_both_directions(edges), "degree", "degree", "direction")


def approx_top_businesses(reviews: DataFrame, share: float = 0.01) -> DataFrame:
    """(business_id, n_reviews) for businesses named by at least ``share`` of rows.

    Counts are partially aggregated per business before the shuffle, so
    they are exact at the cost of one small shuffle; the total comes in as
    a scalar subquery.
    """
    total = reviews.agg(F.count("*")).scalar()
    counts = reviews.groupBy("business_id").agg(F.count("*").alias("n"))
    return (counts.where(F.col("n") >= F.lit(share) * total)
            .select("business_id", F.col("n").cast("double").alias("n_reviews")))


def sample_reviews_by_year(reviews: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A Bernoulli sample of dated reviews: each row kept with probability ``fraction``.

    Every row is an independent draw, so each year's sample is a binomial
    share of that year's rows; no per-year quota is needed.
    """
    dated = reviews.where(F.col("review_date").isNotNull())
    return (dated.where(F.rand(seed) < F.lit(fraction))
            .select(F.year("review_date").alias("year"), "review_id", "user_id", "business_id",
                    "review_text", "review_date", "ingested_at"))
