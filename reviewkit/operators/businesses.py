"""Business-directory statistics over typed businesses (``load_businesses``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewkit.operators.common import top_k
from reviewkit.sources.tables import LOAD_BUSINESSES_SQL

CATEGORY_SEPARATOR = ", "

# White space removed around city names when looking for spelling variants.
CITY_TRIM = " \t\r\n"


def unique_businesses(businesses: DataFrame) -> DataFrame:
    """One row per business_id; repeated rows of the export are copies."""
    return businesses.dropDuplicates(["business_id"])


def avg_stars_by_city(businesses: DataFrame) -> DataFrame:
    """(city, avg_stars): unweighted mean stars per exact city string."""
    return businesses.groupBy("city").agg(F.avg("stars").alias("avg_stars"))


def postal_code_centroids(businesses: DataFrame) -> DataFrame:
    """(postal_code, latitude, longitude): arithmetic mean coordinates per code."""
    return (businesses.groupBy("postal_code")
            .agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude")))


def business_categories(businesses: DataFrame) -> DataFrame:
    """(business_id, category): one row per listed category, repeats kept."""
    pieces = F.split(F.col("categories"), CATEGORY_SEPARATOR, -1)
    return (businesses.where(F.col("categories").isNotNull())
            .select("business_id", F.explode(pieces).alias("category"))
            .where(F.col("category") != ""))


def top_categories(businesses: DataFrame, k: int = 10) -> DataFrame:
    """(category, n) of the k most frequent categories."""
    counts = business_categories(businesses).groupBy("category").agg(F.count("*").alias("n"))
    return top_k(counts, k, F.desc("n"), F.asc("category"))


def business_preview(businesses: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` businesses in business_id order, all columns."""
    return top_k(businesses, n, F.asc("business_id"))


def star_histogram(businesses: DataFrame) -> DataFrame:
    """(stars, n_businesses) per star rating, businesses taken once."""
    return (unique_businesses(businesses).groupBy("stars")
            .agg(F.count("*").alias("n_businesses")))


def city_name_variants(businesses: DataFrame) -> DataFrame:
    """(city_key, n_variants, n_businesses) for cities spelt in several ways.

    The key trims surrounding white space and lower-cases; only keys with at
    least two distinct raw spellings are reported.
    """
    b = unique_businesses(businesses).where(F.col("city").isNotNull() & (F.col("city") != ""))
    key = F.lower(F.btrim(F.col("city"), F.lit(CITY_TRIM)))
    return (b.groupBy(key.alias("city_key"))
            .agg(F.count_distinct("city").alias("n_variants"),
                 F.count("*").alias("n_businesses"))
            .where(F.col("n_variants") >= 2))


def clean_directory(businesses: DataFrame) -> DataFrame:
    """One corrected row for each business of the directory.

    Cities that differ only in case or surrounding white space take the spelling
    that most businesses use, of equally frequent ones the smallest.  Coordinates
    that are incomplete, off the globe or (0, 0) are emptied, and categories
    become a list without repeats.
    """
    b = unique_businesses(businesses).withColumn("city", F.btrim("city", F.lit(CITY_TRIM)))
    b = b.withColumn("city", F.when(F.col("city") != "", F.col("city"))).withColumn("key", F.lower("city"))
    spellings = (b.where("city is not null").groupBy("key", "city").agg((-F.count("*")).alias("rarity"))
                 .groupBy("key").agg(F.min(F.struct("rarity", "city")).getField("city").alias("spelling")))
    on_globe = (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180) & ((F.col("latitude") != 0) | (F.col("longitude") != 0))
    listed = F.array_distinct(F.filter(F.split(F.coalesce("categories", F.lit("")), CATEGORY_SEPARATOR, -1), lambda c: c != ""))
    changed = {"city": F.col("spelling"), "latitude": F.when(on_globe, F.col("latitude")),
               "longitude": F.when(on_globe, F.col("longitude")), "categories": listed}
    return b.join(spellings, "key", "left").select(*[changed.get(c, F.col(c)).alias(c) for c in businesses.columns])


def top_businesses_per_city(businesses: DataFrame, reviews: DataFrame, k: int = 3) -> DataFrame:
    """(city, rank, business_id, n_reviews): the k most-reviewed businesses per city.

    Review counts are aggregated per business first, so the join carries one
    row per business.  The ranking window is partitioned by city; a city
    holds at most its own businesses, which the directory bounds.
    """
    counts = reviews.groupBy("business_id").agg(F.count("*").alias("n_reviews"))
    b = unique_businesses(businesses).select("business_id", "city")
    joined = (b.join(counts, "business_id", "left")
              .select("city", "business_id", F.coalesce("n_reviews", F.lit(0)).alias("n_reviews")))
    w = Window.partitionBy("city").orderBy(F.desc("n_reviews"), F.asc("business_id"))
    return (joined.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("city", "rank", "business_id", "n_reviews"))


# DuckDB SQL stating the same results over the raw tables.
_B = LOAD_BUSINESSES_SQL

AVG_STARS_BY_CITY_SQL = f"WITH b AS ({_B}) SELECT city, avg(stars) AS avg_stars FROM b GROUP BY city"

POSTAL_CODE_CENTROIDS_SQL = f"""
WITH b AS ({_B})
SELECT postal_code, avg(latitude) AS latitude, avg(longitude) AS longitude FROM b GROUP BY postal_code
"""

BUSINESS_CATEGORIES_SQL = f"""
WITH b AS ({_B})
SELECT business_id, category FROM (
  SELECT business_id, unnest(string_split(categories, ', ')) AS category FROM b
  WHERE categories IS NOT NULL)
WHERE category <> ''
"""

TOP_CATEGORIES_SQL = f"""
WITH c AS ({BUSINESS_CATEGORIES_SQL})
SELECT category, count(*) AS n FROM c GROUP BY category ORDER BY n DESC, category LIMIT 10
"""

BUSINESS_PREVIEW_SQL = f"WITH b AS ({_B}) SELECT * FROM b ORDER BY business_id LIMIT 20"

STAR_HISTOGRAM_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM ({_B}))
SELECT stars, count(*) AS n_businesses FROM b GROUP BY stars
"""

CITY_NAME_VARIANTS_SQL = f"""
WITH b AS (SELECT DISTINCT business_id, city FROM ({_B}) WHERE city IS NOT NULL)
SELECT lower(trim(city, ' ' || chr(9) || chr(13) || chr(10))) AS city_key,
       count(DISTINCT city) AS n_variants, count(*) AS n_businesses
FROM b GROUP BY 1 HAVING count(DISTINCT city) >= 2
"""

TOP_BUSINESSES_PER_CITY_SQL = f"""
WITH b AS (SELECT DISTINCT business_id, city FROM ({_B})),
n AS (SELECT business_id, count(*) AS n FROM reviews GROUP BY business_id),
j AS (SELECT b.city, b.business_id, coalesce(n.n, 0) AS n_reviews,
             row_number() OVER (PARTITION BY b.city ORDER BY coalesce(n.n, 0) DESC, b.business_id) AS rank
      FROM b LEFT JOIN n USING (business_id))
SELECT city, CAST(rank AS INTEGER) AS rank, business_id, n_reviews FROM j WHERE rank <= 3
"""

CLEAN_DIRECTORY_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM ({_B})),
t AS (SELECT *, nullif(trim(city, ' ' || chr(9) || chr(13) || chr(10)), '') AS c FROM b),
n AS (SELECT lower(c) AS key, c, row_number() OVER (PARTITION BY lower(c) ORDER BY count(*) DESC, c) AS place
      FROM t WHERE c IS NOT NULL GROUP BY 1, 2),
g AS (SELECT *, latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0) AS ok FROM t)
SELECT business_id, name, address, n.c AS city, state, postal_code, CASE WHEN ok THEN latitude END AS latitude,
       CASE WHEN ok THEN longitude END AS longitude, stars, review_count,
       list_filter(string_split(coalesce(categories, ''), ', '),
                   lambda x, i: x <> '' AND list_position(string_split(coalesce(categories, ''), ', '), x) = i) AS categories
FROM g LEFT JOIN n ON n.key = lower(g.c) AND n.place = 1
"""
