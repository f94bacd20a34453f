"""Tokenising and lexicon scoring."""

from __future__ import annotations

from collections import Counter

import pandas as pd

from reviewkit.operators import sentiment as S
from reviewkit.sources import tables as T
from tests import brute
from tests import edge_tables as E


def _inputs(spark):
    reviews = T.decode_reviews(E.raw_reviews(spark))
    return reviews, T.load_stopwords(E.stopwords(spark)), T.load_lexicon(E.lexicon(spark))


def test_tokens_follow_the_splitting_rule(spark):
    reviews, stops, _ = _inputs(spark)
    got = {r.review_id: r.tokens for r in S.review_tokens(reviews, stops).collect()}
    assert got["r1"] == ["good", "food", "good", "staff"]
    assert got["r2"] == ["good", "bad"]
    assert got["r3"] == ["good?", "café"]
    assert got["r4"] == []
    assert got["r5"] == ["bad"]


def test_glued_punctuation_and_carriage_returns_do_not_match(spark):
    rows = [("x1", "u", "b", "good,bad", "1"), ("x2", "u", "b", "good\r\nbad", "1"),
            ("x3", "u", "b", "\"good\"\tgood", "1"), ("x4", "u", "b", None, "1")]
    reviews = T.decode_reviews(E.raw_reviews(spark, rows))
    _, stops, lex = _inputs(spark)
    got = {r.review_id: r.polarity for r in S.review_polarity(reviews, stops, lex).collect()}
    assert got == {"x1": 0, "x2": -3, "x3": 0, "x4": 0}


def test_business_sentiment_on_edge_table(spark):
    reviews, stops, lex = _inputs(spark)
    got = {r.business_id: r.score for r in S.business_sentiment(reviews, stops, lex).collect()}
    assert got == {"b1": 5, "b9": 0, "b2": -4}


def test_ranking_and_top_k_order(spark):
    reviews, stops, lex = _inputs(spark)
    scores = S.business_sentiment(reviews, stops, lex)
    ranked = [(r.business_id, r.score, r.rank) for r in S.sentiment_ranking(scores).orderBy("rank").collect()]
    assert ranked == [("b1", 5, 1), ("b9", 0, 2), ("b2", -4, 3)]
    top = [(r.business_id, r.score) for r in S.top_sentiment_businesses(scores, 2).collect()]
    assert top == [("b1", 5), ("b9", 0)]


def test_repeated_review_ids_count_once_per_row(spark):
    rows = E.REVIEWS + [("r1", "u1", "b1", "Good food, GOOD staff!", "1104537599")]
    reviews = T.decode_reviews(E.raw_reviews(spark, rows))
    _, stops, lex = _inputs(spark)
    got = {r.business_id: r.score for r in S.business_sentiment(reviews, stops, lex).collect()}
    assert got["b1"] == 9
    pol = S.review_polarity(reviews, stops, lex)
    assert pol.count() == 6


def test_token_polarity_positions(spark):
    reviews, stops, lex = _inputs(spark)
    got = sorted((r.review_id, r.pos, r.word, r.score)
                 for r in S.token_polarity(reviews, stops, lex).collect() if r.review_id == "r3")
    assert got == [("r3", 0, "good?", 0), ("r3", 1, "café", 1)]


def _odd_python(odd_dir):
    raw = pd.read_parquet(f"{odd_dir}/reviews.parquet")
    stops = brute.stopword_set(pd.read_parquet(f"{odd_dir}/stopwords.parquet").word)
    lexdf = pd.read_parquet(f"{odd_dir}/lexicon.parquet")
    lex = brute.lexicon_map(zip(lexdf.line_no, lexdf.word, lexdf.score))
    texts = [brute.decode_text(t) for t in raw.review_text]
    return raw, stops, lex, texts


def test_scores_match_plain_python_on_odd_table(spark, odd_dir):
    raw, stops, lex, texts = _odd_python(odd_dir)
    want = Counter()
    for bid, text in zip(raw.business_id, texts):
        want[bid] += brute.polarity(text, stops, lex)
    t = T.InputTables(spark, odd_dir)
    got = {r.business_id: r.score
           for r in S.business_sentiment(t.reviews(), t.stopwords(), t.lexicon()).collect()}
    assert got == dict(want)
    per_row = sorted(brute.polarity(x, stops, lex) for x in texts)
    got_rows = sorted(r.polarity for r in S.review_polarity(t.reviews(), t.stopwords(), t.lexicon()).collect())
    assert got_rows == per_row


def test_top_words_and_hits_match_plain_python(spark, odd_dir):
    raw, stops, lex, texts = _odd_python(odd_dir)
    counts = Counter(tok for x in texts for tok in brute.tokens(x, stops))
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:100]
    t = T.InputTables(spark, odd_dir)
    got = [(r.word, r.n) for r in S.top_words(t.reviews(), t.stopwords(), 100).collect()]
    assert got == want
    hits = {r.word: (r.score, r.n) for r in S.lexicon_hits(t.reviews(), t.stopwords(), t.lexicon()).collect()}
    assert hits == {w: (lex[w], n) for w, n in counts.items() if w in lex}


def test_tokenize_then_remove_stopwords_equals_review_tokens(spark, odd_dir):
    t = T.InputTables(spark, odd_dir)
    two_step = S.remove_stopwords(S.tokenize(t.reviews()), t.stopwords())
    one_step = S.review_tokens(t.reviews(), t.stopwords()).select("review_id", "tokens")
    assert sorted(two_step.collect()) == sorted(one_step.collect())


def test_attach_scores_equals_business_sentiment(spark, odd_dir):
    t = T.InputTables(spark, odd_dir)
    pol = S.review_polarity(t.reviews(), t.stopwords(), t.lexicon())
    once = pol.groupBy("review_id").agg({"polarity": "max"}).withColumnRenamed("max(polarity)", "polarity")
    unique = t.reviews().groupBy("review_id").count().where("count = 1").select("review_id")
    reviews = t.reviews().join(unique, "review_id", "left_semi")
    joined = S.attach_scores(reviews, once).groupBy("business_id").sum("polarity").collect()
    direct = S.business_sentiment(reviews, t.stopwords(), t.lexicon()).collect()
    assert {r[0]: r[1] for r in joined} == {r.business_id: r.score for r in direct}


def test_long_stop_word_lists(spark):
    stops = spark.range(200_000).selectExpr("concat('word', id) as word").union(E.stopwords(spark))
    reviews = T.decode_reviews(E.raw_reviews(spark, [("r1", "u", "b", "word5 Good, word200000 not a word199999", "1")]))
    assert [r["tokens"] for r in S.review_tokens(reviews, stops).collect()] == [["good", "word200000"]]
