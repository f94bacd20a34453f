"""Operators combining reviews with the directory or the friendship graph.

Reviews are always reduced to one row per business (or user) before they
meet the other table, so joins carry per-key summaries rather than review
rows, and a business holding a large share of reviews is collapsed by
partial aggregation first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewkit.functions.decode import utf8_length
from reviewkit.operators.businesses import CITY_TRIM, business_categories, unique_businesses
from reviewkit.operators.common import safe_pearson
from reviewkit.operators.sentiment import _TOKENS_SQL, business_review_summary, scored_review_rows
from reviewkit.session import written
from reviewkit.sources.tables import LOAD_BUSINESSES_SQL


def business_profile(businesses: DataFrame, reviews: DataFrame, stopwords: DataFrame,
                     lexicon: DataFrame) -> DataFrame:
    """One row per directory business with review volume, reviewers, length,
    sentiment and review date range.

    Review measures come from a single pass over the tokens: the one entry
    per review row that carries the row's own columns, plus scored tokens.
    """
    rows = reviews.select("business_id", "user_id", "review_date",
                          utf8_length("review_text").alias("n_bytes"), "review_text")
    scored = scored_review_rows(rows, stopwords, lexicon,
                                "business_id", "user_id", "review_date", "n_bytes")
    first = F.col("one") == 1
    # Two levels of aggregation: per (business, user) first, so a business
    # with a large share of the rows is spread over its reviewers, then per
    # business, where the reviewers are counted without a distinct aggregate.
    per_user = scored.groupBy("business_id", "user_id").agg(
        F.sum("one").alias("n"),
        F.sum(F.when(first, F.col("n_bytes"))).alias("bytes"),
        F.count(F.when(first, F.col("n_bytes"))).alias("texts"),
        F.sum("score").alias("s"),
        F.min(F.when(first, F.col("review_date"))).alias("lo"),
        F.max(F.when(first, F.col("review_date"))).alias("hi"),
    )
    summary = per_user.groupBy("business_id").agg(
        F.sum("n").alias("n_reviews"),
        F.count("user_id").alias("n_reviewers"),
        F.try_divide(F.sum("bytes").cast("double"), F.sum("texts").cast("double")).alias("avg_length"),
        F.sum("s").alias("sentiment"),
        F.min("lo").alias("first_review"),
        F.max("hi").alias("last_review"),
    )
    b = unique_businesses(businesses).select("business_id", "name", "city", "stars")
    return (b.join(summary, "business_id", "left")
            .select("business_id", "name", "city", "stars",
                    F.coalesce("n_reviews", F.lit(0)).cast("bigint").alias("n_reviews"),
                    F.coalesce("n_reviewers", F.lit(0)).cast("bigint").alias("n_reviewers"),
                    "avg_length",
                    F.coalesce("sentiment", F.lit(0)).cast("bigint").alias("sentiment"),
                    "first_review", "last_review"))


def _group_sentiment(members: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Per ``key`` group: businesses, reviews, total and mean polarity."""
    joined = members.join(summary, "business_id", "left")
    return (joined.groupBy(key)
            .agg(F.count("*").alias("n_businesses"),
                 F.coalesce(F.sum("n_reviews"), F.lit(0)).cast("bigint").alias("n_reviews"),
                 F.coalesce(F.sum("total_polarity"), F.lit(0)).cast("bigint").alias("total_polarity"))
            .withColumn("mean_polarity", F.try_divide(F.col("total_polarity").cast("double"),
                                                      F.col("n_reviews").cast("double"))))


def city_sentiment(businesses: DataFrame, reviews: DataFrame, stopwords: DataFrame,
                   lexicon: DataFrame) -> DataFrame:
    """(city, n_businesses, n_reviews, total_polarity, mean_polarity) per exact city."""
    members = unique_businesses(businesses).select("business_id", "city")
    summary = business_review_summary(reviews, stopwords, lexicon)
    return _group_sentiment(members, summary, "city")


def category_sentiment(businesses: DataFrame, reviews: DataFrame, stopwords: DataFrame,
                       lexicon: DataFrame) -> DataFrame:
    """(category, n_businesses, n_reviews, total_polarity, mean_polarity) per category.

    A business belongs once to each distinct category it lists, and its
    reviews count once in each of them.
    """
    members = business_categories(unique_businesses(businesses)).distinct()
    summary = business_review_summary(reviews, stopwords, lexicon)
    return _group_sentiment(members, summary, "category")


def stars_sentiment_correlation(businesses: DataFrame, reviews: DataFrame,
                                stopwords: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(n_businesses, pearson_r) of stars against mean review polarity per business."""
    summary = business_review_summary(reviews, stopwords, lexicon).where(F.col("n_reviews") > 0)
    b = unique_businesses(businesses).where(F.col("stars").isNotNull()).select("business_id", "stars")
    pairs = b.join(summary, "business_id").select(
        F.col("stars").alias("x"),
        (F.col("total_polarity") / F.col("n_reviews")).alias("y"))
    return pairs.agg(F.count("*").alias("n_businesses"), safe_pearson("x", "y").alias("pearson_r"))


def business_rating_drift(businesses: DataFrame, reviews: DataFrame,
                          stopwords: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(business_id, year, n_reviews, mean_polarity, stars, turned) per business and review year.

    ``turned`` tells whether the reviews of the year contradict the directory
    rating: positive for less than 3 stars, or negative for more.
    """
    dated = reviews.where(F.col("review_date").isNotNull()).withColumn("year", F.year("review_date"))
    yearly = (scored_review_rows(dated, stopwords, lexicon, "business_id", "year").groupBy("business_id", "year")
              .agg(F.sum("one").alias("n_reviews"), (F.sum("score") / F.sum("one")).alias("mean_polarity")))
    stars = unique_businesses(businesses).select("business_id", "stars")
    return yearly.join(stars, "business_id").select(
        "business_id", "year", "n_reviews", "mean_polarity", "stars",
        ((F.col("stars") - 3) * F.col("mean_polarity") < 0).alias("turned"))


def reviewer_social_activity(reviews: DataFrame, edges: DataFrame) -> DataFrame:
    """(user_id, n_reviews, out_degree, in_degree) for every reviewer.

    Both degrees come from one pass over the edges: each edge adds one to
    its source's out-degree and one to its destination's in-degree, summed
    per user with partial aggregation before the shuffle.
    """
    counts = (reviews.where(F.col("user_id").isNotNull())
              .groupBy("user_id").agg(F.count("*").alias("n_reviews")))
    sides = F.explode(F.array(
        F.struct(F.col("src").alias("user_id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("dst").alias("user_id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
    ))
    degrees = (edges.select(sides.alias("s")).groupBy("s.user_id")
               .agg(F.sum("s.o").alias("out_degree"), F.sum("s.i").alias("in_degree")))
    return (counts.join(degrees, "user_id", "left")
            .select("user_id", "n_reviews",
                    F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
                    F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree")))


def locals_and_visitors(businesses: DataFrame, reviews: DataFrame, stopwords: DataFrame,
                        lexicon: DataFrame) -> DataFrame:
    """(city, visitor, n_reviews, n_users, mean_polarity): what locals and visitors write about each city's businesses.

    A user is local to the city whose businesses they review most, of several the
    smallest, and a visitor to all others.  Cities that differ in case or
    surrounding white space are one.
    """
    scored = scored_review_rows(reviews.where("user_id is not null"), stopwords, lexicon, "user_id", "business_id")
    written_by = written(scored.groupBy("user_id", "business_id").agg(F.sum("one").alias("n"), F.sum("score").alias("total")), "reviews-by-user")
    city = F.lower(F.btrim("city", F.lit(CITY_TRIM)))
    cities = unique_businesses(businesses).select("business_id", city.alias("city")).where("city <> ''")
    visits = written(written_by.join(cities, "business_id").groupBy("user_id", "city")
                     .agg(F.sum("n").alias("n"), F.sum("total").alias("total")), "visits")
    homes = visits.groupBy("user_id").agg(F.min(F.struct(-F.col("n"), "city")).getField("city").alias("home"))
    return (visits.join(homes, "user_id").groupBy("city", (F.col("city") != F.col("home")).alias("visitor"))
            .agg(F.sum("n").cast("long").alias("n_reviews"), F.count("*").alias("n_users"), (F.sum("total") / F.sum("n")).alias("mean_polarity")))


def friends_shared_businesses(edges: DataFrame, reviews: DataFrame) -> DataFrame:
    """(src, dst, n_shared): businesses reviewed by both ends of each distinct edge.

    The reviewed-business sets are distinct (user, business) pairs.  Each
    edge is expanded through the business set of whichever end reviewed
    fewer businesses, then kept where the other end reviewed the same
    business: the work per edge is the smaller of the two sets, so a user
    with many reviews and many friends is never crossed with all of them.
    """
    e = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    ub = reviews.select("user_id", "business_id").where(F.col("user_id").isNotNull()).distinct()
    sizes = ub.groupBy("user_id").agg(F.count("*").alias("nb"))
    e = (e.join(sizes.select(F.col("user_id").alias("src"), F.col("nb").alias("nb_src")), "src")
         .join(sizes.select(F.col("user_id").alias("dst"), F.col("nb").alias("nb_dst")), "dst"))
    via_src = F.col("nb_src") <= F.col("nb_dst")
    oriented = e.select("src", "dst",
                        F.when(via_src, F.col("src")).otherwise(F.col("dst")).alias("small"),
                        F.when(via_src, F.col("dst")).otherwise(F.col("src")).alias("large"))
    expanded = oriented.join(ub.select(F.col("user_id").alias("small"), "business_id"), "small")
    both = expanded.join(ub.select(F.col("user_id").alias("large"), "business_id"),
                         ["large", "business_id"], "left_semi")
    return both.groupBy("src", "dst").agg(F.count("*").alias("n_shared"))


# DuckDB SQL stating the same results over the raw tables.
_UB = f"SELECT DISTINCT * FROM ({LOAD_BUSINESSES_SQL})"

BUSINESS_PROFILE_SQL = f"""
WITH {_TOKENS_SQL},
s AS (SELECT business_id, count(*) AS n_reviews, count(DISTINCT user_id) AS n_reviewers,
             avg(strlen(review_text)) AS avg_length, sum(polarity) AS sentiment,
             min(review_date) AS first_review, max(review_date) AS last_review
      FROM pol GROUP BY business_id)
SELECT b.business_id, b.name, b.city, b.stars,
       coalesce(s.n_reviews, 0) AS n_reviews, coalesce(s.n_reviewers, 0) AS n_reviewers,
       s.avg_length, CAST(coalesce(s.sentiment, 0) AS BIGINT) AS sentiment,
       s.first_review, s.last_review
FROM ({_UB}) b LEFT JOIN s USING (business_id)
"""

_GROUP_SQL = """
SELECT {key}, count(*) AS n_businesses, CAST(coalesce(sum(s.n), 0) AS BIGINT) AS n_reviews,
       CAST(coalesce(sum(s.t), 0) AS BIGINT) AS total_polarity,
       CASE WHEN coalesce(sum(s.n), 0) > 0 THEN coalesce(sum(s.t), 0) / sum(s.n) END AS mean_polarity
FROM m LEFT JOIN (SELECT business_id, count(*) AS n, sum(polarity) AS t FROM pol GROUP BY business_id) s
USING (business_id) GROUP BY {key}
"""

CITY_SENTIMENT_SQL = f"""
WITH {_TOKENS_SQL}, m AS (SELECT business_id, city FROM ({_UB}))
{_GROUP_SQL.format(key="city")}
"""

CATEGORY_SENTIMENT_SQL = f"""
WITH {_TOKENS_SQL},
m AS (SELECT DISTINCT business_id, category FROM (
        SELECT business_id, unnest(string_split(categories, ', ')) AS category FROM ({_UB})
        WHERE categories IS NOT NULL) WHERE category <> '')
{_GROUP_SQL.format(key="category")}
"""

STARS_SENTIMENT_CORRELATION_SQL = f"""
WITH {_TOKENS_SQL},
s AS (SELECT business_id, avg(polarity) AS y FROM pol GROUP BY business_id),
j AS (SELECT b.stars AS x, s.y FROM ({_UB}) b JOIN s USING (business_id) WHERE b.stars IS NOT NULL)
SELECT count(*) AS n_businesses,
       CASE WHEN count(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0
            THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS pearson_r
FROM j
"""

REVIEWER_SOCIAL_ACTIVITY_SQL = """
SELECT u.user_id, u.n AS n_reviews, coalesce(o.d, 0) AS out_degree, coalesce(i.d, 0) AS in_degree
FROM (SELECT user_id, count(*) AS n FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id) u
LEFT JOIN (SELECT src, count(*) AS d FROM friendships GROUP BY src) o ON o.src = u.user_id
LEFT JOIN (SELECT dst, count(*) AS d FROM friendships GROUP BY dst) i ON i.dst = u.user_id
"""

FRIENDS_SHARED_BUSINESSES_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM friendships WHERE src <> dst),
ub AS (SELECT DISTINCT user_id, business_id FROM reviews WHERE user_id IS NOT NULL)
SELECT e.src, e.dst, count(*) AS n_shared
FROM e JOIN ub a ON a.user_id = e.src JOIN ub b ON b.user_id = e.dst AND b.business_id = a.business_id
GROUP BY e.src, e.dst
"""

LOCALS_AND_VISITORS_SQL = f"""
WITH {_TOKENS_SQL},
c AS (SELECT DISTINCT business_id, lower(trim(city, ' ' || chr(9) || chr(13) || chr(10))) AS city FROM businesses),
v AS (SELECT pol.user_id, c.city, pol.polarity FROM pol JOIN c USING (business_id) WHERE c.city <> ''),
h AS (SELECT user_id, city AS home, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, city) AS place FROM v GROUP BY 1, 2)
SELECT city, city <> home AS visitor, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users, avg(polarity) AS mean_polarity
FROM v JOIN h USING (user_id) WHERE place = 1 GROUP BY 1, 2
"""
