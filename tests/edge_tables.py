"""Small hand-made tables with the awkward cases the operators must handle."""

from __future__ import annotations

import datetime as dt

from tests.conftest import b64

INGESTED = dt.datetime(2020, 1, 1)

# review_id, user_id, business_id, decoded text, raw date
REVIEWS = [
    ("r1", "u1", "b1", "Good food, GOOD staff!", "1104537599"),
    ("r2", "u1", "b2", "not good\nbad.", "1104537600.0"),
    ("r3", "u2", "b1", "good? £café", "1104537600.5"),
    ("r4", "7u", "b9", "no  a", "1500000000"),
    ("r5", "u1", "b2", "(bad)", "1500000000"),
]

BUSINESSES = [
    ("b1", "Alder", "01234", 10.0, 20.0, 4.0, "Food, Bars"),
    ("b2", "Alder", "01234", 12.0, 22.0, 3.5, "Food"),
    ("b3", "Birch", None, 30.0, -40.0, 5.0, None),
]

EDGES = [("a", "b"), ("a", "b"), ("a", "c"), ("b", "c"), ("b", "d"), ("c", "c")]

LEXICON = [(1, "good", 2), (2, "bad", -3), (3, "café", 1), (4, "no", -1), (5, "not good", -5)]

STOPWORDS = ["a", "no", "not"]


def raw_reviews(spark, rows=REVIEWS):
    data = [(rid, uid, bid, b64(text) if text is not None else None, date, INGESTED)
            for rid, uid, bid, text, date in rows]
    return spark.createDataFrame(
        data, "review_id string, user_id string, business_id string, review_text string, "
              "review_date string, ingested_at timestamp")


def businesses(spark, rows=BUSINESSES):
    data = [(bid, f"name {bid}", "addr", city, "ST", pc, lat, lon, stars, 1, cats)
            for bid, city, pc, lat, lon, stars, cats in rows]
    return spark.createDataFrame(
        data, "business_id string, name string, address string, city string, state string, "
              "postal_code string, latitude double, longitude double, stars double, "
              "review_count int, categories string")


def edges(spark, rows=EDGES):
    return spark.createDataFrame(rows, "src string, dst string")


def lexicon(spark, rows=LEXICON):
    return spark.createDataFrame(rows, "line_no bigint, word string, score int")


def stopwords(spark, words=STOPWORDS):
    return spark.createDataFrame([(w,) for w in words], "word string")
