"""Joins exposed to SQL, and SQL over named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewkit.sources.tables import LOAD_BUSINESSES_SQL, LOAD_REVIEWS_SQL

REVIEW_COLUMNS = ["review_id", "user_id", "review_text", "review_date", "ingested_at"]
BUSINESS_COLUMNS = ["name", "address", "city", "state", "postal_code", "latitude",
                    "longitude", "stars", "review_count", "categories"]


def join_reviews_businesses(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Inner equi-join on business_id keeping every column once (16 columns).

    Adaptive execution picks the strategy at run time; a business holding a
    large share of the reviews is split by the skew-join handling.
    """
    joined = reviews.join(businesses, "business_id", "inner")
    return joined.select("business_id", *REVIEW_COLUMNS, *BUSINESS_COLUMNS)


def sql_over_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register each keyword argument as a temp view under its name, then run ``query``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


# DuckDB SQL stating the join over the raw tables.
REVIEW_BUSINESS_JOIN_SQL = f"""
SELECT r.business_id, r.review_id, r.user_id, r.review_text, r.review_date, r.ingested_at,
       b.name, b.address, b.city, b.state, b.postal_code, b.latitude, b.longitude, b.stars,
       b.review_count, b.categories
FROM ({LOAD_REVIEWS_SQL}) r JOIN ({LOAD_BUSINESSES_SQL}) b USING (business_id)
"""
