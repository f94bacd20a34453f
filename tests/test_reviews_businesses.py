"""Review and business statistics on the hand-made tables."""

from __future__ import annotations

import datetime as dt

from reviewkit.operators import businesses as B
from reviewkit.operators import reviews as R
from reviewkit.plans.sql import join_reviews_businesses, sql_over_views
from reviewkit.sources import tables as T
from tests import edge_tables as E


def _reviews(spark, rows=E.REVIEWS):
    return T.decode_reviews(E.raw_reviews(spark, rows))


def test_review_statistics(spark):
    r = _reviews(spark)
    assert R.distinct_reviewers(r).first().n_users == 3
    m = R.mean_review_length(r).first()
    assert abs(m.avg_bytes - 11.6) < 1e-9 and abs(m.avg_chars - 11.2) < 1e-9
    assert [(x.year, x.n_reviews) for x in R.reviews_per_year(r).collect()] == [(2004, 1), (2005, 2), (2017, 2)]
    assert R.first_review(r).first().review_id == "r1"
    last = R.last_review(r).first()
    assert (last.review_id, last.review_date) == ("r4", dt.datetime(2017, 7, 14, 2, 40))


def test_user_stats_and_correlation(spark):
    r = _reviews(spark)
    got = {x.user_id: (x.n_reviews, round(x.avg_length, 6)) for x in R.user_review_stats(r).collect()}
    assert got == {"7u": (1, 5.0), "u1": (3, 13.333333), "u2": (1, 13.0)}
    assert abs(R.activity_length_correlation(r).first().pearson_r - 0.530281) < 1e-6


def test_correlation_is_null_without_spread(spark):
    rows = [("a", "u1", "b", "xx", "1"), ("b", "u2", "b", "yy", "1")]
    assert R.activity_length_correlation(_reviews(spark, rows)).first().pearson_r is None


def test_first_and_last_skip_null_dates_and_break_ties_by_id(spark):
    rows = [("z", "u", "b", "x", "5"), ("y", "u", "b", "x", "5"), ("w", "u", "b", "x", None)]
    r = _reviews(spark, rows)
    assert R.first_review(r).first().review_id == "y"
    assert R.last_review(r).first().review_id == "y"
    empty = _reviews(spark, [("w", "u", "b", "x", "NaN")])
    assert R.first_review(empty).count() == 0


def test_top_lists(spark):
    r = _reviews(spark)
    assert [(x.business_id, x.n_reviews) for x in R.top_businesses_by_reviews(r, 10).collect()] == [
        ("b1", 2), ("b2", 2), ("b9", 1)]
    assert [(x.number_of_reviews, x.user_id) for x in R.top_reviewers(r, 2).collect()] == [(3, "u1"), (1, "7u")]


def test_business_statistics(spark):
    b = T.load_businesses(E.businesses(spark))
    assert {x.city: x.avg_stars for x in B.avg_stars_by_city(b).collect()} == {"Alder": 3.75, "Birch": 5.0}
    cent = {x.postal_code: (x.latitude, x.longitude) for x in B.postal_code_centroids(b).collect()}
    assert cent == {"01234": (11.0, 21.0), None: (30.0, -40.0)}
    assert [(x.category, x.n) for x in B.top_categories(b, 10).collect()] == [("Food", 2), ("Bars", 1)]


def test_categories_keep_repeats_and_drop_empty_pieces(spark):
    b = T.load_businesses(E.businesses(spark, [("b1", "c", "1", 0.0, 0.0, 1.0, "A, A, , B,")]))
    assert sorted(x.category for x in B.business_categories(b).collect()) == ["A", "A", "B,"]


def test_city_variants_and_per_city_top(spark):
    rows = [("b1", "Ros", None, 0.0, 0.0, 1.0, None), ("b2", "ros ", None, 0.0, 0.0, 1.0, None),
            ("b3", "ROS", None, 0.0, 0.0, 1.0, None), ("b4", "Elm", None, 0.0, 0.0, 1.0, None),
            ("b4", "Elm", None, 0.0, 0.0, 1.0, None)]
    b = T.load_businesses(E.businesses(spark, rows))
    got = [(x.city_key, x.n_variants, x.n_businesses) for x in B.city_name_variants(b).collect()]
    assert got == [("ros", 3, 3)]
    r = _reviews(spark, [("r1", "u", "b2", "x", "1"), ("r2", "u", "b2", "x", "1"), ("r3", "u", "b4", "x", "1")])
    top = {(x.city, x.rank): (x.business_id, x.n_reviews) for x in B.top_businesses_per_city(b, r, 3).collect()}
    assert top == {("Ros", 1): ("b1", 0), ("ros ", 1): ("b2", 2), ("ROS", 1): ("b3", 0), ("Elm", 1): ("b4", 1)}


def test_join_keeps_each_column_once_and_is_queryable(spark):
    r = _reviews(spark)
    b = T.load_businesses(E.businesses(spark))
    joined = join_reviews_businesses(r, b)
    assert len(joined.columns) == 16 and joined.count() == 4
    out = sql_over_views(spark, "SELECT count(*) AS n FROM rb WHERE city = 'Alder'", rb=joined)
    assert out.first().n == 4


def test_current_reviews_is_order_independent(spark):
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)
    rows = [("r", "u", "b", "aGk=", "1", t1), ("r", "u", "b", "aGVsbG8=", "2", t2),
            ("r", "u", "b", "YQ==", "3", t2), ("s", "u", "b", None, "1", t1)]
    df = spark.createDataFrame(rows, T.REVIEW_LANDING_SCHEMA)
    got = {x.review_id: (x.review_text, x.ingested_at) for x in R.current_reviews(df).collect()}
    assert got == {"r": ("hello", t2), "s": (None, t1)}
    again = R.current_reviews(df.union(df).orderBy("review_date")).collect()
    assert {x.review_id: x.review_text for x in again} == {"r": "hello", "s": None}


def test_quality_reports(spark):
    t = dt.datetime(2020, 1, 1)
    rows = [("r", "u", "b1", "aGk=", "1", t), ("r", "u", "b1", "aGk=", "1", t),
            ("r", "u", "b1", "YQ==", "1", dt.datetime(2020, 1, 2)), ("s", "u", "zz", None, "1", t)]
    raw = spark.createDataFrame(rows, T.REVIEW_LANDING_SCHEMA)
    dup = [(x.review_id, x.n_rows, x.n_deliveries, x.n_texts) for x in R.duplicate_reviews(raw).collect()]
    assert dup == [("r", 3, 2, 2)]
    b = T.load_businesses(E.businesses(spark))
    unk = [(x.business_id, x.n_reviews) for x in R.unknown_business_reviews(T.decode_reviews(raw), b).collect()]
    assert unk == [("zz", 1)]
