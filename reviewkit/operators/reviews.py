"""Review statistics over typed reviews (see ``reviewkit.sources.decode_reviews``).

Every aggregate groups on one key with partial aggregation before the
shuffle, so a business or author holding a large share of the rows is
collapsed map-side and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewkit.functions.decode import utf8_length
from reviewkit.operators.common import safe_pearson, top_k
from reviewkit.session import written
from reviewkit.sources.tables import DECODED_REVIEWS_SQL as _R
from reviewkit.sources.tables import decode_reviews, review_quarantine


def _text_bytes(reviews: DataFrame):
    """UTF-8 length of the decoded text, or a precomputed ``n_bytes`` column."""
    return F.col("n_bytes") if "n_bytes" in reviews.columns else utf8_length("review_text")


def compact_reviews(reviews: DataFrame) -> DataFrame:
    """Typed reviews without their text, keeping its byte length as ``n_bytes``.

    Several statistics read only ids, instants and lengths; a compact table
    is a small fraction of the text's size and can be materialised once
    for all of them.
    """
    return reviews.select("review_id", "user_id", "business_id", "review_date",
                          utf8_length("review_text").alias("n_bytes"))


def distinct_reviewers(reviews: DataFrame) -> DataFrame:
    """(n_users): number of distinct non-null user ids, compared exactly."""
    return reviews.agg(F.count_distinct("user_id").alias("n_users"))


def mean_review_length(reviews: DataFrame) -> DataFrame:
    """(avg_bytes, avg_chars) over non-null decoded texts, repeats included."""
    return reviews.agg(
        F.avg(utf8_length("review_text")).alias("avg_bytes"),
        F.avg(F.char_length("review_text")).cast("double").alias("avg_chars"),
    )


def reviews_per_year(reviews: DataFrame) -> DataFrame:
    """(year, n_reviews) per UTC year of the review instant, ordered by year."""
    return (reviews.where(F.col("review_date").isNotNull())
            .groupBy(F.year("review_date").alias("year"))
            .agg(F.count("*").alias("n_reviews"))
            .orderBy("year"))


def first_review(reviews: DataFrame) -> DataFrame:
    """(review_id, review_date) of the earliest instant; ties to the smallest id."""
    dated = reviews.where(F.col("review_date").isNotNull())
    best = F.min(F.struct("review_date", "review_id"))
    return (dated.agg(best.alias("b"))
            .where(F.col("b").isNotNull())
            .select("b.review_id", "b.review_date"))


def last_review(reviews: DataFrame) -> DataFrame:
    """(review_id, review_date) of the latest instant; ties to the smallest id."""
    dated = reviews.where(F.col("review_date").isNotNull())
    # Largest instant first, then smallest id: negate the instant in the key.
    key = F.struct((-F.unix_micros("review_date")).alias("k"), "review_id", "review_date")
    return (dated.agg(F.min(key).alias("b"))
            .where(F.col("b").isNotNull())
            .select("b.review_id", "b.review_date"))


def user_review_stats(reviews: DataFrame) -> DataFrame:
    """(user_id, n_reviews, avg_length): rows per user and mean byte length."""
    return (reviews.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count("*").alias("n_reviews"),
                 F.avg(_text_bytes(reviews)).alias("avg_length")))


def activity_length_correlation(reviews: DataFrame) -> DataFrame:
    """(pearson_r) of n_reviews and avg_length over users, each weighted equally."""
    stats = user_review_stats(reviews).where(F.col("avg_length").isNotNull())
    return stats.agg(safe_pearson("n_reviews", "avg_length").alias("pearson_r"))


def top_businesses_by_reviews(reviews: DataFrame, k: int = 10) -> DataFrame:
    """(business_id, n_reviews) of the k businesses with most review rows."""
    counts = reviews.groupBy("business_id").agg(F.count("*").alias("n_reviews"))
    return top_k(counts, k, F.desc("n_reviews"), F.asc("business_id"))


def top_reviewers(reviews: DataFrame, k: int = 20) -> DataFrame:
    """(number_of_reviews, user_id) of the k users with most reviews."""
    counts = (reviews.where(F.col("user_id").isNotNull())
              .groupBy("user_id")
              .agg(F.count("review_id").alias("number_of_reviews")))
    return top_k(counts.select("number_of_reviews", "user_id"), k,
                 F.desc("number_of_reviews"), F.asc("user_id"))


def length_by_year(reviews: DataFrame) -> DataFrame:
    """(year, n_reviews, avg_bytes) per UTC year of the review instant."""
    return (reviews.where(F.col("review_date").isNotNull())
            .groupBy(F.year("review_date").alias("year"))
            .agg(F.count("*").alias("n_reviews"),
                 F.avg(utf8_length("review_text")).alias("avg_bytes"))
            .orderBy("year"))


def business_year_counts(reviews: DataFrame) -> DataFrame:
    """(business_id, year, n_reviews) for every business and UTC year with rows."""
    return (reviews.where(F.col("review_date").isNotNull())
            .groupBy("business_id", F.year("review_date").alias("year"))
            .agg(F.count("*").alias("n_reviews")))


def user_activity_span(reviews: DataFrame) -> DataFrame:
    """(user_id, n_reviews, first_review, last_review, active_days) per user."""
    return (reviews.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count("*").alias("n_reviews"),
                 F.min("review_date").alias("first_review"),
                 F.max("review_date").alias("last_review"),
                 F.count_distinct(F.to_date("review_date")).alias("active_days")))


def monthly_review_counts(reviews: DataFrame) -> DataFrame:
    """(month, n_reviews, cumulative) per UTC month, with a running total.

    The running total is a window over the monthly counts, at most twelve
    rows a year, so the un-partitioned window stays small.
    """
    months = (reviews.where(F.col("review_date").isNotNull())
              .groupBy(F.trunc(F.to_date("review_date"), "month").alias("month"))
              .agg(F.count("*").alias("n_reviews")))
    running = F.sum("n_reviews").over(
        Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return months.select("month", "n_reviews", running.cast("bigint").alias("cumulative")).orderBy("month")


def invalid_review_rows(raw_reviews: DataFrame) -> DataFrame:
    """Raw rows whose text or date is present but undecodable, per failing column."""
    return review_quarantine(raw_reviews)


def duplicate_reviews(raw_reviews: DataFrame) -> DataFrame:
    """(review_id, n_rows, n_deliveries, n_texts) for ids delivered more than once."""
    counts = raw_reviews.groupBy("review_id").agg(F.count("*").alias("n_rows")).where(F.col("n_rows") > 1)
    # Only rows of these ids go on, with digests for their texts.
    repeated = (raw_reviews.select("review_id", "ingested_at", F.sha2(F.col("review_text").cast("binary"), 256).alias("text"))
                .join(written(counts.select("review_id"), "repeated-reviews"), "review_id", "left_semi"))
    return counts.join(repeated.groupBy("review_id").agg(F.count_distinct("ingested_at").alias("n_deliveries"),
                                                         F.count_distinct("text").alias("n_texts")), "review_id")


def unknown_business_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """(business_id, n_reviews) for business ids missing from the directory.

    Counts are taken per business before the anti-join, so only one row per
    business crosses the join.
    """
    counts = reviews.groupBy("business_id").agg(F.count("*").alias("n_reviews"))
    known = businesses.select("business_id").distinct()
    return counts.join(known, "business_id", "left_anti")


def current_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Latest delivery of every review id, decoded.

    The winner is the row with the greatest ingested_at, then the greatest raw
    review_text, then the greatest raw review_date (nulls lowest).  The
    choice depends only on the set of rows, so merging batches in any order,
    or one batch twice, gives the same table.
    """
    return decode_reviews(latest_deliveries(raw_reviews))


def delivery_order(prefix: str = "") -> Column:
    """What decides between deliveries of one review: the greatest wins, and null is lowest."""
    return F.struct(*[F.col(prefix + c).alias(c) for c in ("ingested_at", "review_text", "review_date", "user_id", "business_id")])


def latest_deliveries(raw_reviews: DataFrame) -> DataFrame:
    """The raw row that wins for each review_id (see ``current_reviews``)."""
    return (raw_reviews.groupBy("review_id").agg(F.max(delivery_order()).alias("w"))
            .select("review_id", "w.user_id", "w.business_id", "w.review_text", "w.review_date", "w.ingested_at"))


MICROS_30_DAYS = 30 * 86_400 * 1_000_000


def review_sessions(reviews: DataFrame) -> DataFrame:
    """(user_id, session_start, session_end, length_seconds, n_reviews) per reviewer and session.

    A session ends where the next review of its user is 30 days or more later.
    Rows without a review instant are left out; repeats count.
    """
    ordered = Window.partitionBy("user_id").orderBy("at")
    rows = (reviews.where("review_date is not null")
            .select("user_id", "review_date", F.unix_micros("review_date").alias("at")))
    begins = F.coalesce((F.col("at") - F.lag("at").over(ordered) >= MICROS_30_DAYS).cast("int"), F.lit(1))
    numbered = (rows.withColumn("begins", begins)
                .withColumn("session", F.sum("begins").over(ordered.rowsBetween(Window.unboundedPreceding, 0))))
    return (numbered.groupBy("user_id", "session")
            .agg(F.min("review_date").alias("session_start"), F.max("review_date").alias("session_end"),
                 ((F.max("at") - F.min("at")) / 1e6).alias("length_seconds"), F.count("*").alias("n_reviews"))
            .drop("session"))


def late_delivery_report(reviews: DataFrame) -> DataFrame:
    """(year, n_deliveries, n_late) per UTC year of the review instant.

    A delivery is late if it landed more than 30 days after its review instant.
    """
    delay = F.unix_micros("ingested_at") - F.unix_micros("review_date")
    return (reviews.where("review_date is not null").groupBy(F.year("review_date").alias("year"))
            .agg(F.count("*").alias("n_deliveries"), F.count_if(delay > MICROS_30_DAYS).alias("n_late")))


def reviewer_retention(reviews: DataFrame) -> DataFrame:
    """(start_year, year, n_active, n_reviews, retention) of the users who started in a year.

    ``retention`` is the share of them that wrote in ``year`` (UTC years of review instants).
    """
    # A user has a row for each year, so the window over them stays small however much one wrote.
    years = (reviews.where("review_date is not null and user_id is not null")
             .groupBy("user_id", F.year("review_date").alias("year")).agg(F.count("*").alias("n"))
             .withColumn("start_year", F.min("year").over(Window.partitionBy("user_id"))))
    cohorts = years.groupBy("start_year", "year").agg(F.count("*").alias("n_active"), F.sum("n").alias("n_reviews"))
    started = F.max(F.when(F.col("year") == F.col("start_year"), F.col("n_active"))).over(Window.partitionBy("start_year"))
    return cohorts.withColumn("retention", F.col("n_active") / started)


# DuckDB SQL stating the same results over the raw tables.

DISTINCT_REVIEWERS_SQL = "SELECT count(DISTINCT user_id) AS n_users FROM reviews"

MEAN_REVIEW_LENGTH_SQL = f"""
WITH r AS ({_R})
SELECT avg(strlen(review_text)) AS avg_bytes, avg(length(review_text)) AS avg_chars FROM r
"""

REVIEWS_PER_YEAR_SQL = f"""
WITH r AS ({_R})
SELECT CAST(year(review_date) AS INTEGER) AS year, count(*) AS n_reviews
FROM r WHERE review_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

FIRST_REVIEW_SQL = f"""
WITH r AS ({_R})
SELECT review_id, review_date FROM r WHERE review_date IS NOT NULL
ORDER BY review_date, review_id LIMIT 1
"""

LAST_REVIEW_SQL = f"""
WITH r AS ({_R})
SELECT review_id, review_date FROM r WHERE review_date IS NOT NULL
ORDER BY review_date DESC, review_id LIMIT 1
"""

USER_REVIEW_STATS_SQL = f"""
WITH r AS ({_R})
SELECT user_id, count(*) AS n_reviews, avg(strlen(review_text)) AS avg_length
FROM r WHERE user_id IS NOT NULL GROUP BY user_id
"""

ACTIVITY_LENGTH_CORRELATION_SQL = f"""
WITH r AS ({_R}),
u AS (SELECT user_id, count(*) AS n, avg(strlen(review_text)) AS l FROM r
      WHERE user_id IS NOT NULL GROUP BY user_id HAVING avg(strlen(review_text)) IS NOT NULL)
SELECT CASE WHEN count(*) >= 2 AND stddev_pop(n) > 0 AND stddev_pop(l) > 0
            THEN covar_pop(n, l) / (stddev_pop(n) * stddev_pop(l)) END AS pearson_r
FROM u
"""

TOP_BUSINESSES_BY_REVIEWS_SQL = """
SELECT business_id, count(*) AS n_reviews FROM reviews GROUP BY business_id
ORDER BY n_reviews DESC, business_id LIMIT 10
"""

TOP_REVIEWERS_SQL = """
SELECT count(review_id) AS number_of_reviews, user_id FROM reviews WHERE user_id IS NOT NULL
GROUP BY user_id ORDER BY number_of_reviews DESC, user_id LIMIT 20
"""

LENGTH_BY_YEAR_SQL = f"""
WITH r AS ({_R})
SELECT CAST(year(review_date) AS INTEGER) AS year, count(*) AS n_reviews,
       avg(strlen(review_text)) AS avg_bytes
FROM r WHERE review_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

BUSINESS_YEAR_COUNTS_SQL = f"""
WITH r AS ({_R})
SELECT business_id, CAST(year(review_date) AS INTEGER) AS year, count(*) AS n_reviews
FROM r WHERE review_date IS NOT NULL GROUP BY 1, 2
"""

USER_ACTIVITY_SPAN_SQL = f"""
WITH r AS ({_R})
SELECT user_id, count(*) AS n_reviews, min(review_date) AS first_review,
       max(review_date) AS last_review, count(DISTINCT CAST(review_date AS DATE)) AS active_days
FROM r WHERE user_id IS NOT NULL GROUP BY user_id
"""

MONTHLY_REVIEW_COUNTS_SQL = f"""
WITH r AS ({_R}),
m AS (SELECT CAST(date_trunc('month', review_date) AS DATE) AS month, count(*) AS n_reviews
      FROM r WHERE review_date IS NOT NULL GROUP BY 1)
SELECT month, n_reviews, CAST(sum(n_reviews) OVER (ORDER BY month) AS BIGINT) AS cumulative
FROM m ORDER BY month
"""

DUPLICATE_REVIEWS_SQL = """
SELECT review_id, count(*) AS n_rows, count(DISTINCT ingested_at) AS n_deliveries,
       count(DISTINCT review_text) AS n_texts
FROM reviews GROUP BY review_id HAVING count(*) > 1
"""

UNKNOWN_BUSINESS_REVIEWS_SQL = """
SELECT business_id, count(*) AS n_reviews FROM reviews
WHERE business_id NOT IN (SELECT business_id FROM businesses)
GROUP BY business_id
"""

UPSERT_REVIEWS_SQL = f"""
WITH r AS ({_R})
SELECT review_id, user_id, business_id, review_text, review_date, ingested_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY review_id
    ORDER BY ingested_at DESC, raw_text DESC NULLS LAST, raw_date DESC NULLS LAST,
             user_id DESC, business_id DESC) AS k
  FROM r)
WHERE k = 1
"""

REVIEW_SESSIONS_SQL = f"""
WITH r AS (SELECT user_id, review_date AS made FROM ({_R}) WHERE review_date IS NOT NULL),
b AS (SELECT *, CASE WHEN made - lag(made) OVER w < INTERVAL 30 DAY THEN 0 ELSE 1 END AS begins FROM r WINDOW w AS (PARTITION BY user_id ORDER BY made)),
s AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY made ROWS UNBOUNDED PRECEDING) AS session FROM b)
SELECT user_id, min(made) AS session_start, max(made) AS session_end,
       (epoch_us(max(made)) - epoch_us(min(made))) / 1e6 AS length_seconds, count(*) AS n_reviews
FROM s GROUP BY user_id, session
"""

LATE_DELIVERY_REPORT_SQL = f"""
SELECT CAST(year(review_date) AS INTEGER) AS year, count(*) AS n_deliveries,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(review_date) > {MICROS_30_DAYS}) AS n_late
FROM ({_R}) WHERE review_date IS NOT NULL GROUP BY 1
"""

REVIEWER_RETENTION_SQL = f"""
WITH y AS (SELECT user_id, CAST(year(review_date) AS INTEGER) AS year FROM ({_R}) WHERE review_date IS NOT NULL),
s AS (SELECT user_id, min(year) AS start_year FROM y GROUP BY 1),
n AS (SELECT start_year, count(*) AS n FROM s GROUP BY 1)
SELECT start_year, year, count(DISTINCT user_id) AS n_active, count(*) AS n_reviews, count(DISTINCT user_id) / any_value(n.n) AS retention
FROM y JOIN s USING (user_id) JOIN n USING (start_year) GROUP BY 1, 2
"""
