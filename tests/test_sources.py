"""Loading and decoding of the landing tables."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from reviewkit.functions.decode import row_digest
from reviewkit.sources import tables as T
from tests import brute
from tests import edge_tables as E


def _decode_one(spark, text=None, date=None):
    df = spark.createDataFrame([("r", "u", "b", text, date, dt.datetime(2020, 1, 1))],
                               T.REVIEW_LANDING_SCHEMA)
    return T.decode_reviews(df).collect()[0]


def test_text_decoding_edge_cases(spark):
    assert _decode_one(spark, text="aGk=").review_text == "hi"
    assert _decode_one(spark, text='"aGk="').review_text == "hi"
    for bad in ["a", "/w==", "", None, "aGk=\n", "aGk", "aG=k", "aGk==="]:
        assert _decode_one(spark, text=bad).review_text is None, bad
    assert _decode_one(spark, text="w6k=").review_text == "é"


def test_date_decoding_edge_cases(spark):
    assert _decode_one(spark, date="1.5e9").review_date == dt.datetime(2017, 7, 14, 2, 40)
    assert _decode_one(spark, date="1423958400.5").review_date == dt.datetime(2015, 2, 15, 0, 0, 0, 500000)
    for bad in ["x", "NaN", "Infinity", "1e30", "-", "null", "", None, "2015-02-15", " 12"]:
        assert _decode_one(spark, date=bad).review_date is None, bad


def test_quarantine_names_failing_columns(spark):
    rows = [("r1", "u", "b", "a", "x", dt.datetime(2020, 1, 1)),
            ("r2", "u", "b", "aGk=", "12", dt.datetime(2020, 1, 1)),
            ("r3", "u", "b", "", None, dt.datetime(2020, 1, 1)),
            ("r4", "u", "b", "/w==", "1", dt.datetime(2020, 1, 1))]
    df = spark.createDataFrame(rows, T.REVIEW_LANDING_SCHEMA)
    got = sorted((r.review_id, r.column, r.raw_value) for r in T.review_quarantine(df).collect())
    assert got == [("r1", "review_date", "x"), ("r1", "review_text", "a"), ("r4", "review_text", "/w==")]


def test_decoding_matches_plain_python_on_odd_table(spark, odd_dir):
    raw = pd.read_parquet(f"{odd_dir}/reviews.parquet")
    typed = T.InputTables(spark, odd_dir).reviews().toPandas()
    assert len(typed) == len(raw)
    want_text = sorted((r or "") for r in map(brute.decode_text, raw.review_text))
    got_text = sorted((r or "") for r in typed.review_text.where(typed.review_text.notna(), None))
    assert want_text == got_text
    want_dates = sorted(d for d in map(brute.decode_date, raw.review_date) if d is not None)
    got_dates = sorted(pd.Timestamp(x).to_pydatetime().replace(tzinfo=None)
                       for x in typed.review_date.dropna())
    assert want_dates == got_dates


def test_lexicon_later_line_wins(spark):
    lex = E.lexicon(spark, [(1, "good", 2), (7, "good", 3), (3, "Bad", -1), (4, "of the", 2)])
    got = {r.word: r.score for r in T.load_lexicon(lex).collect()}
    assert got == {"good": 3, "Bad": -1, "of the": 2}


def test_stopwords_are_trimmed_and_distinct(spark):
    sw = E.stopwords(spark, [" the", "the ", "a", "\t", "No"])
    assert sorted(r.word for r in T.load_stopwords(sw).collect()) == ["No", "a", "the"]


def test_businesses_empty_text_is_null(spark):
    b = E.businesses(spark, [("b1", "", "", 1.0, 2.0, None, "")])
    row = T.load_businesses(b).collect()[0]
    assert row.city is None and row.postal_code is None and row.categories is None
    assert row.latitude == 1.0


def test_input_tables_read_declared_schema(spark, odd_dir):
    t = T.InputTables(spark, odd_dir)
    assert t.raw("businesses").schema == T.BUSINESS_SCHEMA
    assert [f.name for f in t.reviews().schema] == [
        "review_id", "user_id", "business_id", "review_text", "review_date", "ingested_at"]


def test_row_digests_tell_rows_apart(spark):
    rows = [(a, b) for a in (None, "", "-", "1:a", "a") for b in (None, "", "-", "1:a", "a", "ab")]
    found = spark.createDataFrame(rows * 2, "a string, b string").select(row_digest("a", "b").alias("d")).distinct().collect()
    assert len(found) == len(rows) and {len(r.d) for r in found} == {32}
