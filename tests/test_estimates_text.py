"""Estimates against exact answers, and text analytics against plain Python."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

import pandas as pd
import pytest

from reviewkit.operators import estimates as X
from reviewkit.operators import text as TX
from reviewkit.sources import tables as T
from tests import brute


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    t = T.InputTables(spark, odd_dir)
    raw = pd.read_parquet(f"{odd_dir}/reviews.parquet")
    stops = brute.stopword_set(pd.read_parquet(f"{odd_dir}/stopwords.parquet").word)
    texts = [brute.decode_text(x) for x in raw.review_text]
    return t, raw, stops, texts


def test_distinct_estimates(odd):
    t, raw, _, _ = odd
    exact = raw.user_id.nunique()
    est = X.approx_distinct_reviewers(t.reviews()).first().n_users
    assert abs(est - exact) <= 0.05 * exact
    per = raw.groupby("business_id").user_id.nunique().to_dict()
    for r in X.approx_business_reviewers(t.reviews()).collect():
        want = per[r.business_id]
        assert abs(r.n_reviewers - want) <= (1 if want < 20 else 0.05 * want)
    assert X.approx_business_reviewers(t.reviews()).count() == len(per)


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo = values.index(got) + 1
    hi = n - values[::-1].index(got)
    return lo - 0.01 * n <= target <= hi + 0.01 * n


def test_length_quantiles(odd):
    t, _, _, texts = odd
    lengths = [len(x.encode("utf-8")) for x in texts if x is not None]
    rows = X.approx_review_length_quantiles(t.reviews()).collect()
    assert sorted(r.q for r in rows) == [0.5, 0.9, 0.99]
    for r in rows:
        assert _rank_ok(lengths, r.q, r.length_bytes)


def test_heavy_hitters_and_sample(odd):
    t, raw, _, _ = odd
    n = len(raw)
    counts = raw.business_id.value_counts().to_dict()
    got = {r.business_id: r.n_reviews for r in X.approx_top_businesses(t.reviews()).collect()}
    assert {b for b, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[b] >= 0.005 * n and abs(c - counts[b]) <= 0.001 * n for b, c in got.items())
    sample = X.sample_reviews_by_year(t.reviews())
    assert sample.where("review_date is null").count() == 0
    assert sample.count() <= 4 * math.sqrt(0.01 * n) + 1 + 0.01 * n


def test_tfidf_matches_plain_python(odd):
    t, raw, stops, texts = odd
    docs = defaultdict(Counter)
    for bid, x in zip(raw.business_id, texts):
        docs[bid].update(brute.tokens(x, stops))
    docs = {b: c for b, c in docs.items() if c}
    n = len(docs)
    df = Counter(w for c in docs.values() for w in c)
    want = {}
    for b, c in docs.items():
        scored = [(w, tf * math.log(n / df[w])) for w, tf in c.items() if tf * math.log(n / df[w]) > 0]
        scored.sort(key=lambda p: (-p[1], p[0].encode("utf-8")))
        for i, (w, s) in enumerate(scored[:5], 1):
            want[(b, i)] = (w, s)
    got = {(r.business_id, r.rank): (r.word, r.tfidf)
           for r in TX.tfidf_business_keywords(t.reviews(), t.stopwords()).collect()}
    assert set(got) == set(want)
    for key, (w, s) in want.items():
        assert got[key][0] == w and abs(got[key][1] - s) < 1e-9


def test_near_duplicates_match_plain_python(odd):
    t, raw, stops, texts = odd
    sets = defaultdict(set)
    for rid, x in zip(raw.review_id, texts):
        ws = frozenset(brute.tokens(x, stops))
        if ws:
            sets[rid].add(ws)
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        s = max(len(x & y) / len(x | y) for x in sets[a] for y in sets[b])
        if s >= 0.8:
            want[(a, b)] = s
    got = {(r.review_id_a, r.review_id_b): r.similarity
           for r in TX.near_duplicate_reviews(t.reviews(), t.stopwords()).collect()}
    assert want, "the odd table holds near copies"
    assert len(set(got) & set(want)) >= 0.9 * len(want)
    assert all(abs(got[p] - want.get(p, 0)) <= 0.1 for p in got)
