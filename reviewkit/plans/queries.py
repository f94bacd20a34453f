"""Named queries: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding ``reviews``, ``businesses``,
``friendships``, ``lexicon`` and ``stopwords`` as Parquet.  These functions
are thin: they read the inputs and call the operators, so the operators
stay reusable on any DataFrame of the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewkit.operators import businesses as B
from reviewkit.operators.common import row_counts
from reviewkit.operators import graph as G
from reviewkit.operators import graph_algorithms as GA
from reviewkit.operators import overlaps as O
from reviewkit.operators import profiles as P
from reviewkit.operators import reviews as R
from reviewkit.operators import estimates as X
from reviewkit.operators import sentiment as S
from reviewkit.operators import text as TX
from reviewkit.plans import merges
from reviewkit.session import scratch_path, written
from reviewkit.sources.tables import InputTables, review_quarantine


def _t(spark: SparkSession, data_dir: str) -> InputTables:
    return InputTables(spark, data_dir)


# Loading -----------------------------------------------------------------

def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed reviews: decoded text and review instants, one row per delivery."""
    return _t(spark, data_dir).reviews()


def load_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed businesses, empty text read as null."""
    return _t(spark, data_dir).businesses()


def load_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed friendship edges."""
    return _t(spark, data_dir).friendships()


def load_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """One polarity score per lexicon word, the later line winning."""
    return _t(spark, data_dir).lexicon()


def load_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trimmed stop-word set."""
    return _t(spark, data_dir).stopwords()


def input_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(table_name, n_rows) of the three input tables, as given."""
    t = _t(spark, data_dir)
    return row_counts(reviews=t.raw("reviews"), businesses=t.raw("businesses"),
                      friendships=t.raw("friendships"))


# Reviews ------------------------------------------------------------------

def distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """(n_users): number of distinct non-null user ids, compared exactly."""
    return R.distinct_reviewers(_t(spark, data_dir).reviews())


def mean_review_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """(avg_bytes, avg_chars) over non-null decoded texts, repeats included."""
    return R.mean_review_length(_t(spark, data_dir).reviews())


def reviews_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """(year, n_reviews) per UTC year of the review instant, ordered by year."""
    return R.reviews_per_year(_t(spark, data_dir).reviews())


def first_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, review_date) of the earliest instant; ties to the smallest id."""
    return R.first_review(_t(spark, data_dir).reviews())


def last_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, review_date) of the latest instant; ties to the smallest id."""
    return R.last_review(_t(spark, data_dir).reviews())


def user_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, n_reviews, avg_length): rows per user and mean byte length."""
    return R.user_review_stats(_t(spark, data_dir).reviews())


def activity_length_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """(pearson_r) of n_reviews and avg_length over users, each weighted equally."""
    return R.activity_length_correlation(_t(spark, data_dir).reviews())


def top_businesses_by_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """(business_id, n_reviews) of the k businesses with most review rows."""
    return R.top_businesses_by_reviews(_t(spark, data_dir).reviews(), 10)


def top_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """(number_of_reviews, user_id) of the k users with most reviews."""
    return R.top_reviewers(_t(spark, data_dir).reviews(), 20)


def length_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """(year, n_reviews, avg_bytes) per UTC year of the review instant."""
    return R.length_by_year(_t(spark, data_dir).reviews())


def business_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(business_id, year, n_reviews) for every business and UTC year with rows."""
    return R.business_year_counts(_t(spark, data_dir).reviews())


def user_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, n_reviews, first_review, last_review, active_days) per user."""
    return R.user_activity_span(_t(spark, data_dir).reviews())


def monthly_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(month, n_reviews, cumulative) per UTC month, with a running total."""
    return R.monthly_review_counts(_t(spark, data_dir).reviews())


def invalid_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose text or date is present but undecodable, one per failing column."""
    return review_quarantine(_t(spark, data_dir).raw("reviews"))


def duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, n_rows, n_deliveries, n_texts) for ids delivered more than once."""
    return R.duplicate_reviews(_t(spark, data_dir).raw("reviews"))


def unknown_business_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """(business_id, n_reviews) for business ids missing from the directory."""
    t = _t(spark, data_dir)
    return R.unknown_business_reviews(t.reviews(), t.businesses())


def upsert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-reviews table into which every delivery in the folder was merged."""
    table = scratch_path(spark, "current-reviews")
    merges.merge_reviews(_t(spark, data_dir).raw("reviews"), table)
    return merges.current_reviews(spark, table)


def refresh_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and polarity per business and year, after the deliveries of three periods were applied in turn."""
    t, table = _t(spark, data_dir), scratch_path(spark, "yearly-summary")
    deliveries = t.raw("reviews")
    first, last = deliveries.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    period = F.floor(3 * F.try_divide(F.unix_micros("ingested_at") - F.unix_micros(F.lit(first)),
                                      F.unix_micros(F.lit(last)) - F.unix_micros(F.lit(first))))
    for k in range(3):
        batch = deliveries.where(F.least(F.coalesce(period, F.lit(0)), F.lit(2)) == k)
        merges.refresh_summary(batch, t.stopwords(), t.lexicon(), table)
    return merges.yearly_summary(spark, table)


def review_business_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded reviews joined with their businesses, registered as view ``review_business``."""
    from reviewkit.plans.sql import join_reviews_businesses
    t = _t(spark, data_dir)
    joined = join_reviews_businesses(t.reviews(), t.businesses())
    joined.createOrReplaceTempView("review_business")
    return joined


# Businesses ---------------------------------------------------------------

def avg_stars_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """(city, avg_stars): unweighted mean stars per exact city string."""
    return B.avg_stars_by_city(_t(spark, data_dir).businesses())


def postal_code_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """(postal_code, latitude, longitude): arithmetic mean coordinates per code."""
    return B.postal_code_centroids(_t(spark, data_dir).businesses())


def business_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """(business_id, category): one row per listed category, repeats kept."""
    return B.business_categories(_t(spark, data_dir).businesses())


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """(category, n) of the k most frequent categories."""
    return B.top_categories(_t(spark, data_dir).businesses(), 10)


def business_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ``n`` businesses in business_id order, all columns."""
    return B.business_preview(_t(spark, data_dir).businesses(), 20)


def star_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """(stars, n_businesses) per star rating, businesses taken once."""
    return B.star_histogram(_t(spark, data_dir).businesses())


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """(city_key, n_variants, n_businesses) for cities spelt in several ways."""
    return B.city_name_variants(_t(spark, data_dir).businesses())


def top_businesses_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """(city, rank, business_id, n_reviews): the k most-reviewed businesses per city."""
    t = _t(spark, data_dir)
    return B.top_businesses_per_city(t.businesses(), t.reviews(), 3)


# Friendship graph ---------------------------------------------------------

def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """(node, degree): outgoing edge rows per source user."""
    return G.out_degrees(_t(spark, data_dir).friendships())


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """(node, degree): incoming edge rows per destination user."""
    return G.in_degrees(_t(spark, data_dir).friendships())


def mean_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """(direction, n_nodes, mean_degree): edge rows over users with an edge that way."""
    return G.mean_degrees(_t(spark, data_dir).friendships())


def median_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """(direction, node, half_rank_degree, median_degree)."""
    return G.median_degrees(_t(spark, data_dir).friendships())


def top_out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k users with most outgoing edges, ties to the smallest id."""
    return G.top_out_degree(_t(spark, data_dir).friendships(), 10)


def top_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k users with most incoming edges, ties to the smallest id."""
    return G.top_in_degree(_t(spark, data_dir).friendships(), 10)


def degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """(direction, degree, n_nodes): how many users have each degree."""
    return G.degree_histogram(_t(spark, data_dir).friendships())


def mutual_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_a, user_b), user_a < user_b, for pairs listing each other."""
    return G.mutual_friendships(_t(spark, data_dir).friendships())


# Sentiment ----------------------------------------------------------------

def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, ingested_at, tokens) for every review row, repeats kept."""
    t = _t(spark, data_dir)
    return S.review_tokens(t.reviews(), t.stopwords())


def token_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, ingested_at, pos, word, score) for every kept token."""
    t = _t(spark, data_dir)
    return S.token_polarity(t.reviews(), t.stopwords(), t.lexicon())


def review_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, business_id, ingested_at, polarity) per review row, repeats kept."""
    t = _t(spark, data_dir)
    return S.review_polarity(t.reviews(), t.stopwords(), t.lexicon())


def business_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """(business_id, score): summed polarity of each reviewed business's rows."""
    t = _t(spark, data_dir)
    return S.business_sentiment(t.reviews(), t.stopwords(), t.lexicon())


def top_sentiment_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten businesses with the highest summed review polarity (flagship)."""
    return S.top_sentiment_businesses(business_sentiment(spark, data_dir), 10)


def sentiment_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(business_id, score, rank) for every reviewed business."""
    return S.sentiment_ranking(business_sentiment(spark, data_dir))


def most_positive_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k review rows with the highest polarity."""
    return S.most_positive_reviews(review_polarity(spark, data_dir), 10)


def most_negative_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k review rows with the lowest polarity."""
    return S.most_negative_reviews(review_polarity(spark, data_dir), 10)


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, n) of the k most frequent kept tokens."""
    t = _t(spark, data_dir)
    return S.top_words(t.reviews(), t.stopwords(), 100)


def lexicon_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, score, n) for lexicon words that occur among kept tokens."""
    t = _t(spark, data_dir)
    return S.lexicon_hits(t.reviews(), t.stopwords(), t.lexicon())


def yearly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """(year, n_reviews, mean_polarity) per UTC year of the review instant."""
    t = _t(spark, data_dir)
    return S.yearly_sentiment(t.reviews(), t.stopwords(), t.lexicon())


def business_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review polarity per business and year against its star rating."""
    t = _t(spark, data_dir)
    return P.business_rating_drift(t.businesses(), t.reviews(), t.stopwords(), t.lexicon())


def review_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of each reviewer, parted by 30 days without a review."""
    return R.review_sessions(_t(spark, data_dir).reviews())


def late_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries per review year, and how many came more than 30 days late."""
    return R.late_delivery_report(_t(spark, data_dir).reviews())


def reviewer_overlap_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses with two or more common reviewers, and how similar their sets of reviewers are."""
    return O.reviewer_overlap(_t(spark, data_dir).raw("reviews"))


def friend_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose friends review the same businesses after them."""
    t = _t(spark, data_dir)
    return O.friend_influence(t.friendships(), t.reviews())


def coordinated_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of users who keep reviewing the same businesses within days of each other."""
    return O.coordinated_reviewers(_t(spark, data_dir).reviews())


def lexicon_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the lexicon lacks, with the star ratings of the businesses they are used for."""
    t = _t(spark, data_dir)
    return S.lexicon_candidates(t.reviews(), t.businesses(), t.stopwords(), t.lexicon())


def review_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-word phrases that reviews use far more often than chance."""
    return TX.review_phrases(_t(spark, data_dir).reviews())


def reviewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many reviewers who started in a year still write in each later one."""
    return R.reviewer_retention(_t(spark, data_dir).reviews())


def city_locals_and_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """What locals and visitors write about the businesses of each city."""
    t = _t(spark, data_dir)
    return P.locals_and_visitors(t.businesses(), t.reviews(), t.stopwords(), t.lexicon())


def clean_business_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corrected directory, written as a table and read back."""
    return written(B.clean_directory(_t(spark, data_dir).businesses()), "business-directory")


# Reports --------------------------------------------------------------------

def review_statistics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review report rows: reviewers, mean length, top businesses, yearly counts,
    first and last review, activity-length correlation."""
    from reviewkit.plans.reports import review_statistics_report as report
    return report(_t(spark, data_dir).reviews())


def business_statistics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business report rows: mean stars per city, top categories, postal-code centroids."""
    from reviewkit.plans.reports import business_statistics_report as report
    return report(_t(spark, data_dir).businesses())


def friendship_degree_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph report rows: top degrees, mean degrees, half-rank and true medians."""
    from reviewkit.plans.reports import friendship_degree_report as report
    return report(_t(spark, data_dir).friendships())


# Reviews with the directory and the graph -----------------------------------

def business_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per directory business with review volume, reviewers, length,"""
    t = _t(spark, data_dir)
    return P.business_profile(t.businesses(), t.reviews(), t.stopwords(), t.lexicon())


def city_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """(city, n_businesses, n_reviews, total_polarity, mean_polarity) per exact city."""
    t = _t(spark, data_dir)
    return P.city_sentiment(t.businesses(), t.reviews(), t.stopwords(), t.lexicon())


def category_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """(category, n_businesses, n_reviews, total_polarity, mean_polarity) per category."""
    t = _t(spark, data_dir)
    return P.category_sentiment(t.businesses(), t.reviews(), t.stopwords(), t.lexicon())


def stars_sentiment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """(n_businesses, pearson_r) of stars against mean review polarity per business."""
    t = _t(spark, data_dir)
    return P.stars_sentiment_correlation(t.businesses(), t.reviews(), t.stopwords(), t.lexicon())


def reviewer_social_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, n_reviews, out_degree, in_degree) for every reviewer."""
    t = _t(spark, data_dir)
    return P.reviewer_social_activity(t.reviews(), t.friendships())


def friends_shared_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """(src, dst, n_shared): businesses reviewed by both ends of each distinct edge."""
    t = _t(spark, data_dir)
    return P.friends_shared_businesses(t.friendships(), t.reviews())


# Graph algorithms ---------------------------------------------------------

def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """(n_triangles) of the simple undirected graph."""
    return GA.triangle_count(_t(spark, data_dir).friendships())


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """(node, component): connected components ignoring direction."""
    return GA.friend_components(_t(spark, data_dir).friendships())


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """(node, component): strongly connected components, labelled by smallest id."""
    return GA.strong_components(_t(spark, data_dir).friendships())


def friend_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """(node, hops): directed breadth-first distance from the top out-degree user."""
    return GA.friend_hops(_t(spark, data_dir).friendships())


def friend_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """(node, rank): PageRank with dangling users spreading their rank evenly."""
    return GA.friend_pagerank(_t(spark, data_dir).friendships())


def kcore_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """(node, core): core numbers of the simple undirected graph."""
    return GA.kcore_numbers(_t(spark, data_dir).friendships())


def friend_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, rank, candidate, n_common): friends-of-friends not yet listed."""
    return GA.friend_recommendations(_t(spark, data_dir).friendships(), 5)


def label_propagation_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """(node, community): synchronous label propagation on the undirected graph."""
    return GA.label_propagation_communities(_t(spark, data_dir).friendships())


# Estimates, samples and text ------------------------------------------------

def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """(n_users): estimated distinct non-null user ids."""
    return X.approx_distinct_reviewers(_t(spark, data_dir).reviews())


def approx_business_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """(business_id, n_reviewers): estimated distinct reviewers per business."""
    return X.approx_business_reviewers(_t(spark, data_dir).reviews())


def approx_review_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """(q, length_bytes) for the median, 90th and 99th percentile of text length."""
    return X.approx_review_length_quantiles(_t(spark, data_dir).reviews())


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """(direction, q, degree) for the median, 90th and 99th percentile degree."""
    return X.approx_degree_quantiles(_t(spark, data_dir).friendships())


def approx_top_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """(business_id, n_reviews) for businesses named by at least ``share`` of rows."""
    return X.approx_top_businesses(_t(spark, data_dir).reviews())


def sample_reviews_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Bernoulli sample of dated reviews: each row kept with probability ``fraction``."""
    return X.sample_reviews_by_year(_t(spark, data_dir).reviews())


def tfidf_business_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """(business_id, rank, word, tfidf): each business's k most distinctive words."""
    t = _t(spark, data_dir)
    return TX.tfidf_business_keywords(t.reviews(), t.stopwords(), 5)


def near_duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id_a, review_id_b, similarity) for different reviews with nearly the same words."""
    t = _t(spark, data_dir)
    return TX.near_duplicate_reviews(t.reviews(), t.stopwords())


# Learned models -------------------------------------------------------------


# DuckDB SQL stating the same results over the raw tables.
INPUT_ROW_COUNTS_SQL = """
SELECT 'reviews' AS table_name, count(*) AS n_rows FROM reviews
UNION ALL SELECT 'businesses', count(*) FROM businesses
UNION ALL SELECT 'friendships', count(*) FROM friendships
"""
